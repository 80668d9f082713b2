"""Tables hash-partitioned by key, and the indexes stored in them.

Lookups and updates touch only the buckets that contain their keys. The bucket count grows with the table
while bucket size stays bounded, so the cost of a small batch is independent of table size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from venuelake.operators import id_ranges
from venuelake.operators.relational import last_per_key, lookup_join
from venuelake.session import run_concurrently
from venuelake.sources.catalog import DataDirectory, Snapshot, Transaction
from venuelake.sources.workspace import materialize, release

# Every lookup scans an index's entire backlog, so merge it into the index once it exceeds this many folders.
MAX_BACKLOG = 16


@dataclass(frozen=True)
class BucketedTable:
    """A catalog table bucketed by ``key``, with one folder per bucket."""

    name: str
    key: Sequence[str]

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose key appears in ``keys_df``."""
        if keys_df is None:
            return snapshot.read(self.name)
        df = snapshot.read(self.name, self._folders_of(snapshot, keys_df))
        return lookup_join(
            df,
            keys_df.select(*self.key).distinct(),
            self.key,
            "left_semi",
            nulls_match=True,
        )

    def upsert(
        self, txn: Transaction, df: DataFrame, within_key: Sequence[str] = ()
    ) -> None:
        """Upsert rows, matching on the bucket key plus ``within_key``. The operation is idempotent."""

        def keep_latest(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            union_df = existing_df.withColumn("is new", lit(False)).unionByName(
                new_df.withColumn("is new", lit(True))
            )
            return last_per_key(union_df, [*self.key, *within_key], "is new").drop(
                "is new"
            )

        self.merge_in(txn, df, keep_latest)

    def merge_in(
        self,
        txn: Transaction,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the buckets affected by ``df`` with ``merge_fn`` applied to their existing rows and ``df``."""
        txn.widen(self.name, df.schema.toNullable())
        staged_df = materialize(df) if self._n_buckets(txn) > 1 else df
        folders = self._folders_of(txn, staged_df)
        rows_per_bucket = self._overwrite(
            txn, folders, merge_fn(txn.read(self.name, folders), staged_df)
        )
        if staged_df is not df:
            release(staged_df)
        # Hashing makes the written buckets representative. The bucket count at least doubles, so rebucketing is rare.
        if rows_per_bucket > txn.partition_rows:
            growth_factor = 2 ** (rows_per_bucket // txn.partition_rows).bit_length()
            txn.marks[f"buckets of {self.name}"] = growth_factor * self._n_buckets(txn)
            self._overwrite(txn, txn.folders(self.name), txn.read(self.name))

    def _overwrite(
        self, txn: Transaction, folders: list[DataDirectory], df: DataFrame
    ) -> int:
        result = txn.write(self.name, df, self._bucket(txn))
        txn.remove(self.name, folders)
        txn.add(
            self.name,
            [DataDirectory(path, bucket) for (bucket,), path in result.paths.items()],
            result.schema,
        )
        return result.count // max(len(result.paths), 1)

    def _folders_of(self, snapshot: Snapshot, df: DataFrame) -> list[DataDirectory]:
        if self._n_buckets(snapshot) == 1:
            return snapshot.folders(self.name)
        bucket_ids = {
            bucket
            for (bucket,) in df.select(self._bucket(snapshot)).distinct().collect()
        }
        return [
            folder
            for folder in snapshot.folders(self.name)
            if folder.partition in bucket_ids
        ]

    def _bucket(self, snapshot: Snapshot) -> Column:
        return pmod(xxhash64(*self.key), lit(self._n_buckets(snapshot)))

    def _n_buckets(self, snapshot: Snapshot) -> int:
        return snapshot.marks.get(f"buckets of {self.name}", 1)


@dataclass(frozen=True)
class Index:
    """A bucketed aggregate of source tables. Lookups also read the unindexed backlog, so they are never stale.

    ``sources`` maps each table to a function that converts its rows to index entries. ``summarise`` aggregates the
    entries per ``key`` into the same schema, and must give the same result applied all at once or incrementally.
    """

    name: str
    key: str
    sources: Mapping[str, Callable[[Snapshot, DataFrame], DataFrame]]
    summarise: Callable[[DataFrame], DataFrame]

    def look_up(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the aggregated entries for the keys in ``keys_df``."""
        distinct_keys_df = keys_df.select(self.key).distinct()
        entries_df = lookup_join(
            self._backlog(snapshot), distinct_keys_df, self.key, "left_semi"
        )
        if snapshot.has(self.name):
            entries_df = entries_df.unionByName(
                BucketedTable(self.name, [self.key]).read(snapshot, distinct_keys_df)
            )
        return self.summarise(entries_df)

    def is_due(self, snapshot: Snapshot, max_backlog: int = MAX_BACKLOG) -> bool:
        """Return whether any source has rows but was never indexed, or has a backlog exceeding ``max_backlog``."""
        return any(
            len(snapshot.backlog(source, self.name))
            > (max_backlog if snapshot.is_followed(source, self.name) else 0)
            for source in self.sources
        )

    def _absorb_backlog(self, txn: Transaction) -> None:
        entries_df = self._backlog(txn).filter(col(self.key).isNotNull())
        table = BucketedTable(self.name, [self.key])
        table.merge_in(
            txn,
            entries_df,
            lambda existing_df, new_df: self.summarise(existing_df.unionByName(new_df)),
        )

    def _backlog(self, snapshot: Snapshot) -> DataFrame:
        entry_dfs = (
            build_entries(
                snapshot, snapshot.read(source, snapshot.backlog(source, self.name))
            )
            for source, build_entries in self.sources.items()
        )
        return reduce(DataFrame.unionByName, entry_dfs)


def refresh_indexes(
    txn: Transaction, indexes: Sequence[Index], max_backlog: int = MAX_BACKLOG
) -> None:
    """Concurrently merge the backlog into each index that is due for a refresh."""
    due_indexes = [index for index in indexes if index.is_due(txn, max_backlog)]
    if due_indexes:
        id_ranges.measure_ids(txn)
        run_concurrently(
            txn.spark, *(partial(index._absorb_backlog, txn) for index in due_indexes)
        )
    for index in due_indexes:
        for source in filter(txn.has, index.sources):
            txn.catch_up(source, index.name)
