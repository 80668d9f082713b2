"""Secondary indexes for looking up rows in the three main tables by merge or upsert key without a full scan."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from venuelake.functions import geo, text
from venuelake.operators import id_ranges
from venuelake.operators.buckets import Index
from venuelake.operators.relational import lookup_join
from venuelake.sources.catalog import Snapshot


@dataclass(frozen=True)
class TableKeyIndex:
    """A table's lookup key definitions, and an index from each key to the id ranges that contain it.

    Entries are only hints and are verified against the rows, so they need no cleanup when a row is updated
    or deleted. Even a heavily skewed key has just one entry per range.
    """

    table: str
    kinds: Mapping[str, Callable[[], Column]]

    @property
    def index(self) -> Index:
        def build_entries(snapshot: Snapshot, df: DataFrame) -> DataFrame:
            return self.keys_of(
                df,
                *self.kinds,
                beside=[id_ranges.id_range_index(snapshot).alias("id_range")],
            )

        return Index(
            f"keys_of_{self.table}",
            "key",
            {self.table: build_entries},
            lambda df: df.distinct(),
        )

    def keys_of(
        self, df: DataFrame, *kinds: str, beside: Sequence[Column] = ()
    ) -> DataFrame:
        """Return a hashed ``key`` for each row's non-null keys of the given kinds, plus the ``beside`` columns."""
        key_exprs = {kind: self.kinds[kind]() for kind in kinds}
        hashes = [
            when(expr.isNotNull(), xxhash64(lit(kind), expr))
            for kind, expr in key_exprs.items()
        ]
        return df.select(explode(array(hashes)).alias("key"), *beside).filter(
            col("key").isNotNull()
        )

    def rows_with(
        self, snapshot: Snapshot, keys_df: DataFrame, *kinds: str
    ) -> DataFrame:
        """Return the rows with a key of the given kinds in ``keys_df``, reading only the matching id ranges.

        Partition pruning is skipped until the index is built, as it would add a shuffle of every key in the table.
        """
        folders = snapshot.folders(self.table)
        if snapshot.has(self.index.name):
            folders = id_ranges.find_folders_in_ranges(
                snapshot,
                self.table,
                self.index.look_up(snapshot, keys_df).select("id_range"),
            )
        df = snapshot.read(self.table, folders)
        matched_df = lookup_join(
            self.keys_of(df, *kinds, beside=[col("id")]),
            keys_df.distinct(),
            "key",
            "left_semi",
        )
        return df.join(matched_df.select("id"), "id", "left_semi")


@cache
def folded_name_and_address() -> tuple[Column, Column]:
    return text.fold("name"), text.fold("address")


def _name_address_hash() -> Column:
    return when(
        isnotnull("name") & isnotnull("address"), xxhash64(*folded_name_and_address())
    )


KEY_INDEXES = {
    "restaurants": TableKeyIndex(
        "restaurants",
        {
            "point": geo.location,
            "spelling": _name_address_hash,
            "uuid": lambda: col("uuid"),
        },
    ),
    "menu_items": TableKeyIndex(
        "menu_items",
        {
            "uuid": lambda: col("uuid"),
            "id without uuid": lambda: when(isnull("uuid"), col("id")),
            "parent": lambda: col("restaurant_id"),
        },
    ),
    "rating_log": TableKeyIndex("rating_log", {"parent": lambda: col("restaurant_id")}),
}
