"""A versioned catalog of Parquet tables with atomic multi-table commits.

Jobs write new directories and never modify existing ones. A small JSON manifest per version lists the
directories of each table, and publishing the next manifest is the commit. A job that fails before then
leaves only unreferenced directories behind, so it is safe to rerun. Only one writer is supported at a
time; if two jobs overlap, the later commit fails.

The catalog only tracks metadata. Jobs are responsible for partitioning, joining and rewriting rows.
"""

import copy
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, to_json
from pyspark.sql.types import StructField, StructType

from venuelake.schemas import JOB_SCHEMAS, SCHEMAS
from venuelake.sources.files import HadoopPath

# Key in ``marks`` that counts how many times external data has been registered.
ADOPTIONS = "adoptions"
# Target number of rows per partition, unless overridden when the catalog is created.
ROWS_PER_PARTITION = 2**20

_FORMAT_VERSION = 2
_ROWS_PER_PARTITION_KEY = "rows per partition"
_DECLARED_SCHEMAS = SCHEMAS | JOB_SCHEMAS


class DataDirectory(NamedTuple):
    """A directory of Parquet files. ``partition`` is set if all its rows belong to a single partition."""

    path: str
    partition: int | None = None


class WriteResult(NamedTuple):
    """The result of a write: the row count and the output directory for each tuple of partition values."""

    spark: SparkSession
    schema: StructType
    count: int
    paths: dict[tuple, str]

    @property
    def rows(self) -> DataFrame:
        return _read_parquet(self.spark, self.schema, list(self.paths.values()))


class _Table(NamedTuple):
    schema: dict
    folders: Sequence = ()
    backlogs: dict[str, Sequence] = {}


class Snapshot:
    """One version of the catalog. ``marks`` are named counters that are committed with the tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        manifest_path = HadoopPath(spark, f"{root}/versions/*.json").last_match()
        manifest = (
            json.loads(HadoopPath(spark, manifest_path).read_text())
            if manifest_path
            else {}
        )
        if manifest_path and manifest.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"{root} has manifests of an older format; start a new catalog that adopts its tables"
            )
        self.version: int = manifest.get("version", 0)
        self.marks: dict[str, int] = manifest.get("marks", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    @property
    def partition_rows(self) -> int:
        return self.marks.get(_ROWS_PER_PARTITION_KEY, ROWS_PER_PARTITION)

    def names(self) -> list[str]:
        return list(self._tables)

    def has(self, name: str) -> bool:
        return name in self._tables

    def schema(self, name: str) -> StructType:
        if self.has(name):
            return StructType.fromJson(self._tables[name].schema)
        if name not in _DECLARED_SCHEMAS:
            raise LookupError(f"no job has written the table {name!r} to {self.root}")
        return StructType.fromDDL(_DECLARED_SCHEMAS[name])

    def folders(self, name: str) -> list[DataDirectory]:
        return (
            [DataDirectory(*entry) for entry in self._tables[name].folders]
            if self.has(name)
            else []
        )

    def is_followed(self, name: str, consumer: str) -> bool:
        """Return whether the consumer has caught up with the table since it was created or last replaced."""
        return self.has(name) and consumer in self._tables[name].backlogs

    def backlog(self, name: str, consumer: str) -> list[DataDirectory]:
        """Return directories with rows added or changed since the consumer caught up, or all for a new consumer."""
        if not self.is_followed(name, consumer):
            return self.folders(name)
        return [
            DataDirectory(*entry) for entry in self._tables[name].backlogs[consumer]
        ]

    def read(
        self, name: str, directories: Sequence[DataDirectory] | None = None
    ) -> DataFrame:
        """Read a table, or only the given directories. A declared table that was never written reads as empty."""
        paths = [
            directory.path
            for directory in (
                self.folders(name) if directories is None else directories
            )
        ]
        return _read_parquet(self.spark, self.schema(name), paths)

    def unseen(self, name: str, df: DataFrame, join_keys: list[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not already in the table."""
        return (
            df.join(self.read(name).select(*join_keys), join_keys, "left_anti")
            if self.has(name)
            else df
        )


class Transaction(Snapshot):
    """The next version of the catalog. It reads its own writes, which are invisible to others until the commit.

    Different tables may be modified from different threads.
    """

    def so_far(self) -> Snapshot:
        """Return a snapshot of the tables' current state, isolated from later changes."""
        snapshot = copy.copy(self)
        snapshot._tables = dict(self._tables)
        return snapshot

    def write(
        self, name: str, df: DataFrame, *partition_by: Column, rebalance: bool = True
    ) -> WriteResult:
        """Write rows to a new, unregistered directory. Partition values must be numbers or path-safe strings.

        ``rebalance`` is unnecessary if each task already holds only a few of the output partitions.
        """
        output_dir = f"{self.root}/tables/{name}/v{self.version + 1}-{uuid.uuid4().hex}"
        # The hyphen prevents these names from colliding with columns added by a payload.
        partition_cols = {
            f"part-{level}": column for level, column in enumerate(partition_by)
        }
        observation = Observation()
        metric_exprs = [F.count("*").alias("count")]
        if partition_cols:
            output_df = df.withColumns(partition_cols)
            output_df = (
                output_df.hint("rebalance", *map(col, partition_cols))
                if rebalance
                else output_df
            )
            metric_exprs.append(
                to_json(collect_set(struct(*partition_cols))).alias("parts")
            )
            output_df.observe(observation, *metric_exprs).write.partitionBy(
                *partition_cols
            ).parquet(output_dir)
        else:
            df.observe(observation, *metric_exprs).write.parquet(output_dir)
        metrics = observation.get
        paths = {
            tuple(spec.values()): "/".join(
                [
                    output_dir,
                    *(f"{col_name}={value}" for col_name, value in spec.items()),
                ]
            )
            for spec in json.loads(metrics.get("parts", "[{}]"))
            if metrics["count"]
        }
        return WriteResult(self.spark, df.schema.toNullable(), metrics["count"], paths)

    def add(
        self,
        name: str,
        directories: Sequence[DataDirectory],
        schema: StructType,
        is_news: bool = True,
    ) -> None:
        """Register directories with a table and append them to its consumers' backlogs.

        Pass ``is_news=False`` to skip the backlogs when the directories only contain rewritten existing rows.
        A declared table keeps its schema, ignoring extra columns in the files. Other tables merge in ``schema``.
        """
        self.widen(name, () if name in _DECLARED_SCHEMAS else schema)
        table = self._tables[name]
        backlogs = {
            consumer: [*pending, *(directories if is_news else ())]
            for consumer, pending in table.backlogs.items()
        }
        self._tables[name] = table._replace(
            folders=[*table.folders, *directories], backlogs=backlogs
        )

    def remove(self, name: str, directories: Iterable[DataDirectory]) -> None:
        """Unregister directories from a table without deleting their files."""
        removed_dirs = set(directories)
        if removed_dirs:
            remaining_dirs = [
                directory
                for directory in self.folders(name)
                if directory not in removed_dirs
            ]
            self._tables[name] = self._tables[name]._replace(folders=remaining_dirs)

    def widen(self, name: str, fields: Iterable[StructField]) -> None:
        """Merge fields into a table's schema. As in Parquet schema merging, new fields are null in older files."""
        current_schema = (
            self.schema(name)
            if self.has(name) or name in _DECLARED_SCHEMAS
            else StructType()
        )
        existing_names = set(current_schema.names)
        merged = StructType(
            [
                *current_schema,
                *(field for field in fields if field.name not in existing_names),
            ]
        ).jsonValue()
        self._tables[name] = self._tables.get(name, _Table(merged))._replace(
            schema=merged
        )

    def catch_up(self, name: str, consumer: str) -> None:
        """Mark a consumer as up to date by clearing its backlog."""
        self.widen(name, ())
        self._tables[name] = self._tables[name]._replace(
            backlogs=self._tables[name].backlogs | {consumer: []}
        )

    def clear(self, name: str) -> None:
        """Truncate a table, keeping its schema and resetting its consumers' progress."""
        if self.has(name):
            self._tables[name] = _Table(self._tables[name].schema)

    def drop(self, name: str) -> None:
        self._tables.pop(name, None)

    def adopt(self, name: str, path: str) -> None:
        """Register existing Parquet files with a declared table without copying them."""
        self.add(
            name,
            [DataDirectory(HadoopPath(self.spark, path).absolute())],
            self.schema(name),
        )
        self.marks[ADOPTIONS] = self.marks.get(ADOPTIONS, 0) + 1

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table as a single directory and return a DataFrame over the written files."""
        result = self.write(name, df)
        self.add(
            name, [DataDirectory(path) for path in result.paths.values()], result.schema
        )
        return result.rows

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written files."""
        self.clear(name)
        return self.append(name, df)

    def _manifest(self) -> str:
        tables = {name: table._asdict() for name, table in self._tables.items()}
        return json.dumps(
            {
                "format": _FORMAT_VERSION,
                "version": self.version + 1,
                "marks": self.marks,
                "tables": tables,
            }
        )


class Catalog:
    """A set of versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopPath(spark, root).absolute()

    def snapshot(self) -> Snapshot:
        """Return the latest version. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes on exit, unless the block raises."""
        txn = Transaction(self.spark, self.root)
        initial_manifest = txn._manifest()
        yield txn
        if txn._manifest() != initial_manifest:
            path = f"{self.root}/versions/{txn.version + 1:012d}.json"
            HadoopPath(self.spark, path).publish_text(txn._manifest())

    def adopt(
        self,
        data_dir: str,
        tables: Iterable[str],
        partition_rows: int = ROWS_PER_PARTITION,
    ) -> "Catalog":
        """Register tables from a data directory, skipping any that are already in the catalog.

        ``partition_rows`` only applies to a new catalog. Small partitions make small changes cheaper, while
        large ones keep the manifest short.
        """
        with self.transaction() as txn:
            if not txn.version:
                txn.marks[_ROWS_PER_PARTITION_KEY] = partition_rows
            for name in tables:
                if not txn.has(name):
                    txn.adopt(name, f"{data_dir}/{name}.parquet")
        return self


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    # limit(0) tells the optimizer that the relation is empty.
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
