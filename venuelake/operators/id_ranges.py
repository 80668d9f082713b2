"""Tables that are partitioned by ranges of ids, and the ids that they issue.

Ids are consecutive in arrival order and never reused. A change reads and rewrites only the ranges that hold
its ids, in one partitioned write. Adopted files belong to no range, so the first change lays them out.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    floor,
    lit,
    split,
    struct,
    when,
)

from venuelake.operators.relational import with_matches_by_id, with_row_number
from venuelake.schemas import CATALOG_TABLES
from venuelake.sources.catalog import (
    ADOPTIONS,
    DataDirectory,
    Snapshot,
    Transaction,
    WriteResult,
)

# With a space in their names, these columns cannot clash with one that a payload adds.
IS_REMOVED = "is removed"
EDIT_NO = "edit no"
_VERSION_COLUMN = "row version"

_ADOPTIONS_SEEN_MARK = "adoptions seen by the last ids"
_IDS_PER_RANGE_MARK = "ids per range"


def measure_ids(changes: Transaction) -> None:
    """Look up the highest ids of adopted tables, once. Ratings outlive their restaurants, so they count too.

    The first look also fixes the width of a range, which is greater where the ids have gaps.
    """
    adoptions = changes.marks.get(ADOPTIONS, 0)
    if changes.marks.get(_ADOPTIONS_SEEN_MARK) == adoptions:
        return
    issued = changes.read("rating_log").select(
        col("id").alias("rating_log"), col("restaurant_id").alias("restaurants")
    )
    for table in ("restaurants", "menu_items"):
        issued = issued.unionByName(
            changes.read(table).select(col("id").alias(table)), allowMissingColumns=True
        )
    spans = (
        struct(F.min(table), F.max(table), F.count(table)) for table in CATALOG_TABLES
    )
    spacing = 1
    for table, (lowest, highest, count) in zip(
        CATALOG_TABLES, issued.agg(*spans).first()
    ):
        known = [
            last
            for last in (highest, changes.marks.get(_last_id_mark(table)))
            if last is not None
        ]
        changes.marks[_last_id_mark(table)] = max(known, default=0)
        if count:
            spacing = max(spacing, (highest - lowest) // count)
    changes.marks.setdefault(_IDS_PER_RANGE_MARK, changes.partition_rows * spacing)
    changes.marks[_ADOPTIONS_SEEN_MARK] = adoptions


def last_id(changes: Transaction, table: str) -> int:
    measure_ids(changes)
    return changes.marks[_last_id_mark(table)]


def advance_id_sequence(changes: Transaction, table: str, count: int) -> None:
    changes.marks[_last_id_mark(table)] = last_id(changes, table) + count


def _last_id_mark(table: str) -> str:
    return f"last id of {table}"


def with_next_ids(
    changes: Transaction, table: str, rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Number rows with the table's next ids. Follow it with :func:`append_numbered`."""
    return with_row_number(rows, "id", order, after=last_id(changes, table))


def id_range_index(tables: Snapshot, column: str = "id") -> Column:
    return floor(col(column) / float(tables.marks[_IDS_PER_RANGE_MARK]))


def find_folders_in_ranges(
    tables: Snapshot, table: str, ranges: DataFrame
) -> list[DataDirectory]:
    """The table's folders that may hold rows of these ranges. With one range or none, no job is needed to tell."""
    folders = tables.folders(table)
    if len({folder.partition for folder in folders} - {None}) <= 1:
        return folders
    wanted = {None, *(number for (number,) in ranges.distinct().collect())}
    return [folder for folder in folders if folder.partition in wanted]


def read_matching_ranges(
    tables: Snapshot, table: str, rows: DataFrame, column: str = "id"
) -> DataFrame:
    """The table's rows in the ranges that hold the ids in a column of other rows."""
    return tables.read(
        table,
        find_folders_in_ranges(
            tables, table, rows.select(id_range_index(tables, column))
        ),
    )


def read_from_id(tables: Snapshot, table: str, lowest_id: int) -> DataFrame:
    """The table's rows from an id on."""
    first = math.floor(lowest_id / float(tables.marks[_IDS_PER_RANGE_MARK]))
    folders = [
        folder
        for folder in tables.folders(table)
        if folder.partition is None or folder.partition >= first
    ]
    return tables.read(table, folders).filter(col("id") >= lowest_id)


def append_with_ids(
    changes: Transaction, table: str, rows: DataFrame, log: str | None = None
) -> WriteResult:
    """Append rows that have the table's next ids, and use those up.

    The table ``log`` lists the same files with all their columns, and keeps them when ``table`` is rewritten.
    """
    measure_ids(changes)
    written = changes.write(table, rows, id_range_index(changes))
    for name in filter(None, (table, log)):
        changes.add(
            name,
            [DataDirectory(path, number) for (number,), path in written.paths.items()],
            written.schema,
        )
    advance_id_sequence(changes, table, written.count)
    return written


def upsert_rows(
    changes: Transaction,
    table: str,
    rows: DataFrame,
    replaced: DataFrame | None,
    by: str = "id",
) -> None:
    """Add rows to a table that is partitioned ``by`` a column of ids, in place of those with the ``replaced`` ids."""
    measure_ids(changes)
    versions = rows.withColumn(_VERSION_COLUMN, lit("new"))
    folders = []
    if replaced is not None:
        folders = find_folders_in_ranges(
            changes, table, replaced.select(id_range_index(changes, by))
        )
        kept = changes.read(table, folders).join(replaced.select(by), by, "left_anti")
        versions = kept.withColumn(_VERSION_COLUMN, lit("kept")).unionByName(
            versions, allowMissingColumns=True
        )
    _replace_folders(changes, table, folders, versions, by)


def edit_rows(
    changes: Transaction, table: str, edits: DataFrame, history: str, edit_no: int
) -> None:
    """Apply edits: an ``id``, whether its row ``IS_REMOVED``, and otherwise its new values for some columns.

    The same write keeps each edited row as it was in the table ``history``, with ``IS_REMOVED`` and ``EDIT_NO``.
    """
    measure_ids(changes)
    folders = find_folders_in_ranges(
        changes, table, edits.select(id_range_index(changes))
    )
    columns = edits.drop("id", IS_REMOVED).columns
    edit = col("row edit")
    versions = (
        when(edit.isNull(), "kept").when(edit[IS_REMOVED], "old").otherwise("old new")
    )
    values = {
        name: when(col(_VERSION_COLUMN) == "new", edit[name]).otherwise(col(name))
        for name in columns
    }
    edited = (
        with_matches_by_id(changes.read(table, folders), edits, "row edits")
        .withColumn("row edit", explode_outer("row edits"))
        .withColumn(_VERSION_COLUMN, explode(split(versions, " ")))
        .withColumns(values | {IS_REMOVED: edit[IS_REMOVED], EDIT_NO: lit(edit_no)})
        .drop("row edits", "row edit")
    )
    written = _replace_folders(changes, table, folders, edited, rebalance=False)
    changes.add(
        history,
        _folders_of(written, "old"),
        edited.drop(_VERSION_COLUMN).schema.toNullable(),
    )


def lay_out(changes: Transaction, table: str) -> None:
    """Rewrite a table's adopted files by ranges."""
    measure_ids(changes)
    if loose := [
        folder for folder in changes.folders(table) if folder.partition is None
    ]:
        _replace_folders(
            changes,
            table,
            loose,
            changes.read(table, loose).withColumn(_VERSION_COLUMN, lit("kept")),
        )


def _replace_folders(
    changes: Transaction,
    table: str,
    folders: list[DataDirectory],
    versions: DataFrame,
    by: str = "id",
    rebalance: bool = True,
) -> WriteResult:
    """Rows that are new get folders of their own, so that the table's readers need look at no others."""
    written = changes.write(
        table,
        versions,
        col(_VERSION_COLUMN),
        id_range_index(changes, by),
        rebalance=rebalance,
    )
    changes.remove(table, folders)
    for version in ("kept", "new"):
        changes.add(
            table,
            _folders_of(written, version),
            changes.schema(table),
            is_news=version == "new",
        )
    return written


def _folders_of(written: WriteResult, version: str) -> list[DataDirectory]:
    return [
        DataDirectory(path, number)
        for (own, number), path in written.paths.items()
        if own == version
    ]
