"""Sync tables to a relational database over JDBC and read them back.

The database stores a digest of each exported id range in ``export_digests``. An export compares these with
the source digests, reads back only the ranges that differ, and writes only the rows that differ within them:
new rows are inserted, and changed rows are upserted through a staging table with one ``MERGE`` per range.

Tables are flattened for storage. ``location`` becomes ``location_x`` and ``location_y``, and an existing column with
either name gets the prefix ``added ``. Any other point ``p`` becomes ``p x`` and ``p y``. Columns that exceed the
database's column count or name length limit are packed into a single JSON column, ``EXTRA_FIELDS``.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    conv,
    count,
    count_if,
    from_json,
    inline,
    isnull,
    lit,
    md5,
    nullif,
    shiftright,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from venuelake.sources.dialects import DIALECTS, Dialect
from venuelake.sources.workspace import (
    is_local,
    materialize_with_metrics,
    new_staging_path,
    release,
)

JDBC_URL_KEY = "spark.venuelake.jdbc.url"
EXTRA_FIELDS = "more fields"
# Metadata key that maps a string column to the database's native ``json`` or ``point`` type.
NATIVE_TYPE_KEY = "native_kind"

_DIGESTS_TABLE = "export_digests"
_MAX_SYNC_ATTEMPTS = 3
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxStringLen": "2000000000",
}


class _PendingChanges(NamedTuple):
    """Work remaining for a table after the upsert: stale rows to delete and digests to save."""

    table: str
    digests: dict[int, str | None]
    rows: DataFrame
    n_stale: int


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``properties`` holds additional connection properties, such as the user.

    Each digest covers ``2 ** range_bits`` consecutive ids. After changing ``range_bits``, export once with ``verify``.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    range_bits: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession, **options) -> "Database":
        """Return the database configured by ``spark.venuelake.jdbc.url``.

        A local session without that setting falls back to a new embedded Derby database. This is useful
        for testing an export, but remote executors would not be able to reach it.
        """
        url = spark.conf.get(JDBC_URL_KEY, None)
        if url:
            return cls(spark, url, **options)
        if not is_local(spark):
            raise RuntimeError(
                f"set {JDBC_URL_KEY} to a database that every executor can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(
            spark,
            f"jdbc:derby:{urlparse(new_staging_path(spark, 'database')).path};create=true",
            **options,
        )

    @property
    def dialect(self) -> Dialect:
        return DIALECTS.get(self.url.split(":")[1], Dialect())

    def sync(
        self,
        tables: Mapping[str, DataFrame],
        start_ids: Mapping[str, int] | None = None,
        verify: bool = False,
    ) -> None:
        """Sync the database to match ``tables``, keyed by ``id``. Missing tables and columns are created first.

        Rows are upserted in table order and deleted in reverse order, so foreign keys to earlier tables stay valid
        throughout. Repeating an export reads back and writes no rows, and an interrupted export resumes.
        ``start_ids`` limits a table to the range containing the given id and all later ranges. ``verify`` reads
        everything back regardless of the digests, which repairs external modifications.
        """
        pending_changes = [
            self._put(name, df, (start_ids or {}).get(name), verify)
            for name, df in tables.items()
        ]
        for table, digests, diff_df, stale_count in filter(
            None, reversed(pending_changes)
        ):
            if stale_count:
                id_col = self.dialect.name("id")
                with self._staged(
                    diff_df.filter(isnull("own digest")).select("id")
                ) as staging_table:
                    self._execute(
                        [
                            f"DELETE FROM {table} WHERE {id_col} IN (SELECT {id_col} FROM {staging_table})"
                        ]
                    )
            self._save_digests(table, digests)
            release(diff_df)

    def range_start(self, row_id: int) -> int:
        """Return the first id of the range containing ``row_id``."""
        return row_id >> self.range_bits << self.range_bits

    def prepare(self, table: str, df: DataFrame) -> DataFrame:
        """Create the table or add its missing columns, and return ``df`` flattened to the stored schema."""
        point_cols = get_point_columns(df.schema)
        coord_cols = {
            point: [col(point)[axis].alias(f"{point} {axis}") for axis in "xy"]
            for point in point_cols
        }
        flat_df = df.select(
            [column for name in df.columns for column in coord_cols.get(name, [name])]
        )
        flat_df = flat_df.withColumnsRenamed(_get_stored_column_names(df.schema))

        db_cols = self._columns(table)
        missing_cols = [
            name
            for name in flat_df.columns
            if name not in db_cols and len(name) <= self.dialect.max_name_length
        ]
        # Reserve the last column for overflow fields.
        stored_cols = {
            *db_cols,
            *missing_cols[
                : max(self.dialect.max_columns - 1 - len(db_cols - {EXTRA_FIELDS}), 0)
            ],
        }
        if extra_cols := [name for name in flat_df.columns if name not in stored_cols]:
            flat_df = flat_df.withColumn(
                EXTRA_FIELDS,
                nullif(to_json(struct(*extra_cols), _JSON_OPTIONS), lit("{}")),
            )
            flat_df = flat_df.drop(*extra_cols)

        new_cols = {
            name: dtype
            for name, dtype in _get_column_types(flat_df.schema).items()
            if name not in db_cols
        }
        if db_cols:
            definitions = (
                self.dialect.definition(*column) for column in new_cols.items()
            )
            self._execute(
                f"ALTER TABLE {table} ADD COLUMN {definition}"
                for definition in definitions
            )
        else:
            self._execute([self.dialect.create(table, new_cols)])
        return flat_df

    def require_parent(self, table: str, column: str, parent_table: str) -> None:
        """Add a foreign key from ``column`` to the parent table's ``id``, unless the table has any foreign key."""
        with self._statement() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            foreign_keys = metadata.getImportedKeys(
                connection.getCatalog(), None, stored_name
            )
            has_foreign_key = foreign_keys.next()
            foreign_keys.close()
            if not has_foreign_key:
                reference = f"({self.dialect.name(column)}) REFERENCES {parent_table} ({self.dialect.name('id')})"
                statement.executeUpdate(
                    f"ALTER TABLE {table} ADD FOREIGN KEY {reference}"
                )

    def read(self, table: str) -> DataFrame:
        """Read a table with its stored schema, in parallel by ``id`` range."""
        min_id, max_id = self.id_range(table) or (0, 0)
        return self.spark.read.jdbc(
            self.url,
            table,
            "id",
            min_id,
            max_id,
            self.connections,
            properties=self._read_options,
        )

    def read_as(
        self, table: str, schema: StructType, *derived_cols: Column
    ) -> DataFrame:
        """Read a table with its exported columns under their original names, excluding point columns.

        ``derived_cols`` are additional columns, evaluated against the stored rows.
        """
        stored_df = self.read(table)
        stored_names = _get_stored_column_names(schema)
        db_cols = set(stored_df.columns)
        point_cols = get_point_columns(schema)
        select_cols = []
        extra_schema = StructType()
        stored_extra_schema = StructType()
        for column in schema:
            stored_name = stored_names.get(column.name, column.name)
            if stored_name in db_cols:
                select_cols.append(col(stored_name).alias(column.name))
            elif column.name not in point_cols:
                extra_schema.add(column.name, column.dataType)
                stored_extra_schema.add(stored_name, column.dataType)
        if extra_schema:
            select_cols.append(
                inline(
                    array(
                        from_json(
                            EXTRA_FIELDS, stored_extra_schema, _JSON_OPTIONS
                        ).cast(extra_schema)
                    )
                )
            )
        return stored_df.select(*select_cols, *derived_cols)

    def read_ranges(
        self, table: str, schema: StructType, ranges: Iterable[int]
    ) -> DataFrame:
        """Read the stored columns in ``schema`` for the given id ranges, with native types cast to text."""
        query = f"({self.dialect.select(table, _get_column_types(schema))}) held"
        id_col = self.dialect.name("id")
        predicates = [
            f"{id_col} BETWEEN {min_id} AND {max_id}"
            for min_id, max_id in map(self._bounds, ranges)
        ]
        df = self.spark.read.jdbc(
            self.url, query, predicates=predicates, properties=self._read_options
        )
        return df.coalesce(self.connections)

    def id_range(self, table: str) -> tuple[int, int] | None:
        """Return the minimum and maximum id, or ``None`` if the table is empty."""
        with self._statement() as statement:
            bounds = []
            # Query MIN and MAX separately so that each is a primary key index lookup.
            for aggregate in ("MIN", "MAX"):
                result = statement.executeQuery(
                    f"SELECT {aggregate}({self.dialect.name('id')}) FROM {table}"
                )
                result.next()
                bounds.append(result.getObject(1))
        return None if None in bounds else tuple(map(int, bounds))

    def _put(
        self, table: str, df: DataFrame, start_id: int | None, verify: bool
    ) -> _PendingChanges | None:
        """Upsert the rows in the ranges whose digests differ."""
        df = self.prepare(table, df)
        digests = self._changed_ranges(table, df, start_id, verify)
        if not digests:
            return None
        # Invalidate the digests first so that, after an interruption, these ranges match neither old nor new data.
        self._save_digests(table, dict.fromkeys(digests, "changing"))
        df = df.filter(self._range_no().isin(list(digests)))
        for attempts_left in reversed(range(_MAX_SYNC_ATTEMPTS)):
            try:
                return _PendingChanges(
                    table, digests, *self._send_difference(table, df, digests)
                )
            except Py4JJavaError:
                # A task lost just after committing is retried and fails with duplicate primary keys.
                if not attempts_left:
                    raise

    def _changed_ranges(
        self, table: str, df: DataFrame, start_id: int | None, verify: bool
    ) -> dict[int, str | None]:
        """Map each changed range to its expected digest, or to ``None`` if the range should be empty."""
        if not self._columns(_DIGESTS_TABLE):
            column_defs = "table_name VARCHAR(128) NOT NULL, range_no BIGINT NOT NULL, digest VARCHAR(128)"
            self._execute(
                [
                    f"CREATE TABLE {_DIGESTS_TABLE} ({column_defs}, PRIMARY KEY (table_name, range_no))"
                ]
            )
        query = f"(SELECT range_no, digest FROM {_DIGESTS_TABLE} WHERE table_name = '{table}') saved"
        saved_df = self.spark.read.jdbc(
            self.url, query, properties=self._read_options
        ).toDF("range_no", "saved")
        has_rows = self.id_range(table) is not None
        if verify or not has_rows or saved_df.isEmpty():
            target_ranges_df = (
                self.read(table).select(self._range_no())
                if has_rows
                else saved_df.select("range_no")
            )
            saved_df = (
                saved_df.select("range_no")
                .union(target_ranges_df)
                .distinct()
                .withColumn("saved", lit("unknown"))
            )

        # Sums are independent of row order and allow partial aggregation before the shuffle.
        hashed_df = df.select(
            self._range_no().alias("range_no"), row_digest(df.columns).alias("digest")
        )
        sums = (
            F.sum(conv(substring("digest", pos, 16), 16, 10).cast("decimal(20)"))
            for pos in (1, 17)
        )
        expected_df = hashed_df.groupBy("range_no").agg(
            concat_ws(" ", count("*"), *sums).alias("digest")
        )
        diff_df = expected_df.join(saved_df, "range_no", "full").filter(
            ~col("digest").eqNullSafe(col("saved"))
        )
        if start_id is not None:
            diff_df = diff_df.filter(col("range_no") >= start_id >> self.range_bits)
        return dict(diff_df.select("range_no", "digest").collect())

    def _send_difference(
        self, table: str, df: DataFrame, ranges: Iterable[int]
    ) -> tuple[DataFrame, int]:
        """Upsert new and changed rows in the ranges. Return the row diff and the count of database-only rows."""
        column_types = _get_column_types(df.schema)
        digest = row_digest(df.columns)
        target_df = (
            self.read_ranges(table, df.schema, ranges)
            if self.id_range(table)
            else df.limit(0)
        )
        target_digests_df = target_df.select("id", digest.alias("held digest"))
        joined_df = df.withColumn("own digest", digest).join(
            target_digests_df, "id", "full"
        )
        # Native types must be converted by the database, so tables that use them also load new rows via MERGE.
        can_insert_directly = self.dialect.native_types.keys().isdisjoint(
            column_types.values()
        )
        is_stale = isnull("own digest")
        is_insert = isnull("held digest") & lit(can_insert_directly)
        diff_df, metrics = materialize_with_metrics(
            joined_df.filter(~col("own digest").eqNullSafe(col("held digest"))),
            stale=count_if(is_stale),
            inserts=count_if(is_insert),
            merged_ranges=collect_set(when(~is_stale & ~is_insert, self._range_no())),
        )
        if metrics["merged_ranges"]:
            with self._staged(
                diff_df.filter(~is_stale & ~is_insert).select(df.columns)
            ) as staging_table:
                for range_no in metrics["merged_ranges"]:
                    self._execute(
                        [
                            self.dialect.merge(
                                table,
                                staging_table,
                                column_types,
                                *self._bounds(range_no),
                            )
                        ]
                    )
        if metrics["inserts"]:
            self._insert(table, diff_df.filter(is_insert).select(df.columns))
        return diff_df, metrics["stale"]

    def _save_digests(self, table: str, digests: Mapping[int, str | None]) -> None:
        deletes = [
            f"DELETE FROM {_DIGESTS_TABLE} WHERE table_name = '{table}' AND range_no = {n}"
            for n in digests
        ]
        inserts = [
            f"INSERT INTO {_DIGESTS_TABLE} VALUES ('{table}', {n}, '{digest}')"
            for n, digest in digests.items()
            if digest
        ]
        self._execute(deletes + inserts)

    def _range_no(self) -> Column:
        return shiftright("id", self.range_bits)

    def _bounds(self, range_no: int) -> tuple[int, int]:
        return range_no << self.range_bits, (range_no + 1 << self.range_bits) - 1

    @property
    def _read_options(self) -> dict[str, str]:
        return {**self.properties, "fetchsize": "10000", "preferTimestampNTZ": "true"}

    def _columns(self, table: str) -> set[str]:
        """Return a table's column names, or an empty set if the table does not exist."""
        with self._statement() as statement:
            try:
                metadata = statement.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
            except Py4JJavaError:
                return set()
            return {
                metadata.getColumnName(index + 1)
                for index in range(metadata.getColumnCount())
            }

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name, and drop it on exit."""
        staging_table = f"staging_{uuid.uuid4().hex[:12]}"
        self._execute([self.dialect.create(staging_table, dict(df.dtypes))])
        try:
            self._insert(staging_table, df)
            yield staging_table
        finally:
            self._execute([f"DROP TABLE {staging_table}"])

    def _insert(self, table: str, df: DataFrame) -> None:
        options = {
            **self.properties,
            "batchsize": "10000",
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, "append", options)

    def _execute(self, statements: Iterable[str]) -> None:
        """Execute SQL statements in a single transaction."""
        with self._statement() as statement:
            connection = statement.getConnection()
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _statement(self) -> Iterator[JavaObject]:
        """Yield a raw JDBC statement for operations that Spark's connector does not support."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def row_digest(columns: list[str]) -> Column:
    """Hash the given columns for row comparison. Column order and null columns do not affect the digest."""
    return md5(to_json(struct(*sorted(columns)), _JSON_OPTIONS))


def get_point_columns(schema: StructType) -> list[str]:
    return [column.name for column in schema if isinstance(column.dataType, StructType)]


def _get_stored_column_names(schema: StructType) -> dict[str, str]:
    """Map the ``location`` coordinates, and any columns that collide with them, to their stored names."""
    if "location" not in get_point_columns(schema):
        return {}
    coord_names = {f"location {axis}": f"location_{axis}" for axis in "xy"}
    return {
        name: f"added {name}"
        for name in schema.names
        if name.lower() in coord_names.values()
    } | coord_names


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {
        column.name: column.metadata.get(
            NATIVE_TYPE_KEY, column.dataType.simpleString()
        )
        for column in schema
    }
