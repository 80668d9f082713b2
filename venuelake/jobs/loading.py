"""Load spider records into the catalog by append or upsert.

In addition to the three main tables, the loader maintains ``loaded_restaurants`` and ``loaded_menu_items``
(every loaded row with its record id) and ``record_quarantine``. Each record is written to exactly one of them
and skipped afterwards, so loads are idempotent across redeliveries and reruns.

An upsert returns the full updated table with an ``action`` of ``inserted``, ``updated`` or ``kept``, and
reapplying the same records changes no rows. Each table's last id is committed with the table, so ids are
never reused.

Parents, geocodes and rows to update are looked up in bucketed indexes. As long as these are up to date
(see ``upkeep``), the amount of data a small batch reads is independent of table size.
"""

import math
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    to_json,
    when,
)

from venuelake.functions import geo, text
from venuelake.functions.columns import constant
from venuelake.functions.strict_json import NO_LIMIT_OPTIONS
from venuelake.jobs import record_tables
from venuelake.jobs.geocoding import BEST_GEOCODE_INDEX, geocode_records, with_geocode
from venuelake.operators import id_ranges, wide_rows
from venuelake.operators import records as feed
from venuelake.operators.buckets import BucketedTable, Index
from venuelake.operators.id_ranges import append_with_ids, last_id, with_next_ids
from venuelake.operators.relational import last_per_key, lookup_join
from venuelake.operators.table_keys import KEY_INDEXES
from venuelake.operators.wide_rows import BLANK_KEY, SOURCE_RECORD, TableColumn
from venuelake.schemas import CATALOG_TABLES, SCHEMAS
from venuelake.session import run_concurrently
from venuelake.sources.catalog import Catalog, Snapshot, Transaction
from venuelake.sources.geocoder import Service
from venuelake.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_staging_path,
    release,
)

# Maps each uuid to its parent id. A survivor has a lower id than the rows merged into it, so the lowest id ever
# associated with a uuid, directly or through a merge, always belongs to an existing restaurant.
PARENT_INDEX = Index(
    "menu_parents",
    "uuid",
    {
        "restaurants": lambda _, rows: rows.select("uuid", "id"),
        "former_uuids": lambda _, rows: rows.select(
            "uuid", col("survivor_id").alias("id")
        ),
    },
    lambda entries: entries.groupBy("uuid").agg(F.min("id").alias("id")),
)

# After a merge, a menu row's restaurant_id no longer identifies its original parent, so that uuid is stored in the
# load log and in a table of the latest upserts. The space in the name prevents collisions with added columns.
NAMED_PARENT = "named parent"
UPSERTED_PARENTS = BucketedTable("upserted_menu_parents", ["id"])

_LOAD_LOG_TABLES = {
    "restaurants": "loaded_restaurants",
    "menu_items": "loaded_menu_items",
}
_RECORD_WATERMARK_KEY = "highest record id"


class Batch(NamedTuple):
    """A materialized batch of parsed records that no earlier load has processed."""

    records: DataFrame
    lowest_id: int | None
    highest_id: int | None
    has_other_sheets: bool


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed into the three main tables and return the new restaurants."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*CATALOG_TABLES, "geocodes"]
    )
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    load(catalog, records)
    return parse_json_arrays(
        catalog.read("loaded_restaurants"), "types", "images"
    ).select(
        source_record_id(),
        *(
            "id",
            "provider",
            "uuid",
            "name",
            "address",
            "description",
            "rating",
            "types",
            "url",
        ),
        *("images", "scraping_date", "latitude", "longitude", "open_closed_time"),
    )


def load_menu_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the loader's menu step: append the menu records with their parent ids and return them."""
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    parsed = materialize(feed.parse(records, feed.MENU_COLUMNS, feed.SHEETS))
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, CATALOG_TABLES
    )
    with catalog.transaction() as txn:
        parents = _assign_parent_ids(
            txn, parsed.filter(feed.is_valid_for_sheets("restaurants"))
        )
        written = append_menu(
            txn, resolve_menu_parents(txn.read("restaurants"), parsed, parents)
        )
    return parse_json_arrays(written, "images").select(
        *(
            "record_id",
            "id",
            "uuid",
            "restaurant_uuid",
            "name",
            "description",
            "images",
        ),
        *("scraping_date", "rating", "restaurant_id"),
    )


def record_rating_history(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Run only the loader's rating step: append and return one observation per restaurant record."""
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    parsed = materialize(feed.parse(records, feed.RESTAURANT_COLUMNS, ["restaurants"]))
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, ["restaurants", "rating_log", "geocodes"]
    )
    with catalog.transaction() as txn:
        restaurants = build_restaurant_rows(txn, parsed)
        return append_ratings(txn, restaurants, last_id(txn, "restaurants"), loaded_at)


def orphan_menu_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphan menu records the loader would drop. Those with a late-arriving parent can be replayed."""
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    parsed = feed.parse(records, ["parent_uuid"], feed.SHEETS)
    keys = materialize(
        parsed.select("record_id", "spider", "sheet", "uuid", "parent_uuid")
    )
    # Only the existence of a parent matters here, so incoming restaurants get a placeholder id.
    incoming = keys.filter(col("sheet") == "restaurants").withColumn(
        "id", col("record_id")
    )
    existing = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    resolved = with_earlier_parent_id(
        keys.filter(col("sheet") == "menu_items"), existing, incoming
    )
    return find_orphan_rows(resolved).select(
        "record_id", "spider", "uuid", "parent_uuid", "reason", "parent_record_id"
    )


def replay_orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, replay its orphan records and return the recovered menu rows."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*CATALOG_TABLES, "geocodes"]
    )
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    load(catalog, records)
    return replay_orphans(catalog).select(
        "record_id", "id", "uuid", "name", "restaurant_id"
    )


def upsert_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert restaurants by uuid and return the updated table."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, ["restaurants", "rating_log", "geocodes"]
    )
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    return upsert_restaurant_records(catalog, records).select(
        *(
            "id",
            "action",
            "provider",
            "uuid",
            "name",
            "address",
            "description",
            "rating",
            "scraping_date",
        ),
        *("latitude", "longitude", "url"),
    )


def upsert_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert menu rows by uuid and return the updated table."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, ["restaurants", "menu_items"]
    )
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    return upsert_menu_records(catalog, records).select(
        "id",
        "action",
        "uuid",
        "restaurant_uuid",
        "name",
        "description",
        "scraping_date",
        "restaurant_id",
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the restaurant records, adding columns for their new fields, and return the added cells."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, ["restaurants"]
    )
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    parsed = materialize(feed.parse(records, feed.RESTAURANT_COLUMNS, ["restaurants"]))
    with catalog.transaction() as txn:
        rows = build_restaurant_rows(txn, parsed).withColumnRenamed(
            "record_id", SOURCE_RECORD
        )
        widened = _widen_table(txn, "restaurants", rows, parsed, blank_keys=True)
        append_with_ids(
            txn, "restaurants", widened, log=_LOAD_LOG_TABLES["restaurants"]
        )
    return added_cells(catalog.snapshot(), "restaurants").select(
        "record_id", "column_name", "value"
    )


def load(
    catalog: Catalog,
    records: DataFrame,
    loaded_at: datetime | None = None,
    widen: bool = False,
    other_sheets: bool = False,
    service: Service | None = None,
    max_requests: int = 3,
) -> None:
    """Append the records' restaurants, menu rows and ratings in a single commit.

    With ``widen``, unknown fields of loaded records are added to the table schema as string columns. With
    ``other_sheets``, each additional sheet gets its own table instead of being rejected. If a ``service`` is
    given, new restaurant addresses are geocoded first, with at most ``max_requests`` requests per record.
    """
    if service is None:
        with catalog.transaction() as txn:
            return load_tables(txn, records, loaded_at, widen, other_sheets)
    batch = parse_new_records(catalog.snapshot(), records)
    points = geocode_records(
        catalog,
        batch.records.filter(feed.is_valid_for_sheets("restaurants")),
        service,
        max_requests,
    )
    with catalog.transaction() as txn:
        _load_batch(txn, batch, loaded_at, widen, other_sheets, points)


def load_tables(
    txn: Transaction,
    records: DataFrame,
    loaded_at: datetime | None = None,
    widen: bool = False,
    other_sheets: bool = False,
) -> None:
    """Load records within an existing transaction."""
    batch, _ = run_concurrently(
        txn.spark,
        lambda: parse_new_records(txn, records),
        lambda: id_ranges.measure_ids(txn),
    )
    _load_batch(txn, batch, loaded_at, widen, other_sheets)


def parse_new_records(tables: Snapshot, records: DataFrame) -> Batch:
    """Parse the records, excluding those already loaded or quarantined.

    Records usually arrive in order, in which case the record id watermark shows that all are new. Otherwise,
    filtering on the batch's lowest id lets the Parquet scan skip nearly all of the history.
    """
    parsed, metrics = materialize_with_metrics(
        feed.parse(records, [*feed.RESTAURANT_COLUMNS, *feed.MENU_COLUMNS]),
        lowest=F.min("record_id"),
        highest=F.max("record_id"),
        others=count_if(_is_for_other_sheet()),
    )
    if metrics["lowest"] is not None and metrics["lowest"] <= tables.marks.get(
        _RECORD_WATERMARK_KEY, -math.inf
    ):
        history = outcomes(tables).filter(col("record_id") >= metrics["lowest"])
        unfiltered = parsed
        parsed = materialize(parsed.join(history, "record_id", "left_anti"))
        release(unfiltered)
    return Batch(parsed, metrics["lowest"], metrics["highest"], metrics["others"] > 0)


def _is_for_other_sheet() -> Column:
    return col("reason").isNull() & ~feed.is_valid_for_sheets(*feed.SHEETS)


def _load_batch(
    txn: Transaction,
    batch: Batch,
    loaded_at: datetime | None,
    widen: bool,
    other_sheets: bool,
    points: DataFrame | None = None,
) -> None:
    parsed = batch.records
    base_snapshot = txn.so_far()
    prev_last_id = last_id(txn, "restaurants")
    incoming = parsed.filter(feed.is_valid_for_sheets("restaurants"))
    # Id assignment is deterministic, so menus can load without waiting for their parents to be written.
    new_parents = _assign_parent_ids(txn, incoming)
    invalid = parsed.filter(
        col("reason").isNotNull()
        if other_sheets
        else ~feed.is_valid_for_sheets(*feed.SHEETS)
    )

    def load_restaurants() -> None:
        append_ratings(
            txn,
            append_restaurants(txn, incoming, widen, points),
            prev_last_id,
            loaded_at,
        )

    def load_menus() -> None:
        menu = resolve_menu_parents(
            lookup_parents(base_snapshot, parsed), parsed, new_parents
        )
        run_concurrently(
            txn.spark,
            lambda: append_menu(txn, menu, widen_from=parsed if widen else None),
            lambda: txn.append(
                "record_quarantine", _build_quarantine_records(invalid, parsed, menu)
            ),
        )
        release(menu)

    def load_other_sheets() -> None:
        if other_sheets and batch.has_other_sheets:
            loaded = base_snapshot.read("loaded_sheet_records").filter(
                col("record_id") >= batch.lowest_id
            )
            new_records = parsed.filter(_is_for_other_sheet()).join(
                loaded, "record_id", "left_anti"
            )
            cells = materialize(wide_rows.read_cells(new_records))
            record_tables.append_sheets(txn, cells)
            release(cells)

    run_concurrently(txn.spark, load_menus, load_restaurants, load_other_sheets)
    if batch.highest_id is not None:
        txn.marks[_RECORD_WATERMARK_KEY] = max(
            batch.highest_id, txn.marks.get(_RECORD_WATERMARK_KEY, -math.inf)
        )
    release(parsed)


def _assign_parent_ids(txn: Transaction, restaurant_records: DataFrame) -> DataFrame:
    uuids = restaurant_records.select(
        "record_id", text.stored_form("uuid").alias("uuid")
    )
    return with_next_ids(txn, "restaurants", uuids, ["record_id"])


def replay_orphans(catalog: Catalog) -> DataFrame:
    """Load and return the quarantined menu records whose parent has since arrived, even if it was merged.

    Their new fields are added as columns if any earlier load has widened a table.
    """
    with catalog.transaction() as txn:
        quarantine = txn.read("record_quarantine")
        orphans = materialize(
            feed.parse(quarantine.filter(col("outcome") == "orphan"), feed.MENU_COLUMNS)
        )
        resolved = materialize(with_parent_id(orphans, lookup_parents(txn, orphans)))
        should_widen = any(
            wide_rows.payload_columns(txn.schema(table)) for table in feed.SHEETS
        )
        recovered = append_menu(
            txn, resolved, widen_from=resolved if should_widen else None
        )
        txn.replace(
            "record_quarantine", quarantine.join(recovered, "record_id", "left_anti")
        )
    release(orphans, resolved)
    return recovered


def lookup_parents(
    tables: Snapshot, menu: DataFrame, parent_uuid_col: str = "parent_uuid"
) -> DataFrame:
    """Look up ``(uuid, id)`` for the restaurants that menu rows reference, including by pre-merge uuid."""
    return PARENT_INDEX.look_up(tables, menu.select(col(parent_uuid_col).alias("uuid")))


def build_restaurant_rows(
    txn: Transaction, restaurant_records: DataFrame, points: DataFrame | None = None
) -> DataFrame:
    """Convert restaurant records to table rows and assign the next ids.

    Coordinates are joined from ``points`` on ``record_id`` if given, and otherwise looked up by address.
    """
    rows = restaurant_records.select("record_id", *feed.RESTAURANT_COLUMNS)
    rows_with_ids = with_next_ids(txn, "restaurants", rows, ["record_id"])
    if points is None:
        return conform_restaurants(
            with_geocode(rows_with_ids, BEST_GEOCODE_INDEX.look_up(txn, rows))
        )
    geocoded = rows_with_ids.join(
        points.select("record_id", "latitude", "longitude"), "record_id"
    )
    return conform_restaurants(geocoded.withColumn("location", geo.location()))


def append_restaurants(
    txn: Transaction,
    restaurant_records: DataFrame,
    widen: bool = False,
    points: DataFrame | None = None,
) -> DataFrame:
    """Append restaurant records and return the written rows' standard columns and ``record_id``."""
    rows = build_restaurant_rows(txn, restaurant_records, points)
    return _append_records(
        txn, "restaurants", rows, restaurant_records if widen else None
    )


def _append_records(
    txn: Transaction, table: str, rows: DataFrame, widen_from: DataFrame | None
) -> DataFrame:
    output_rows = rows.withColumnRenamed("record_id", SOURCE_RECORD)
    if widen_from is not None:
        output_rows = _widen_table(txn, table, output_rows, widen_from)
    written = append_with_ids(txn, table, output_rows, log=_LOAD_LOG_TABLES[table])
    return written.rows.select(source_record_id(), *rows.drop("record_id").columns)


def source_record_id() -> Column:
    """Return the source ``record_id`` column of ``loaded_restaurants`` or ``loaded_menu_items``."""
    return col(SOURCE_RECORD).alias("record_id")


def _widen_table(
    txn: Transaction,
    table: str,
    rows: DataFrame,
    records: DataFrame,
    blank_keys: bool = False,
) -> DataFrame:
    """Add a string column to the table for each unknown record field, and return ``rows`` with all added columns.

    No files are rewritten: the schemas are merged, and new columns are null for existing rows and for records
    before the field's first occurrence. Blank keys are ignored unless ``blank_keys`` maps them to ``BLANK_KEY``.
    """
    cells = wide_rows.read_cells(records, [table])
    existing_names = {name.lower() for name in txn.schema(table).names}
    first_id_by_new_column = {
        TableColumn(name or BLANK_KEY, name.lower()): first_record_id
        for _, first_record_id, _, name in sorted(
            wide_rows.first_mentions(cells).collect()
        )
        if (name or blank_keys) and (name or BLANK_KEY).lower() not in existing_names
    }
    txn.widen(table, (column.field() for column in first_id_by_new_column))
    columns = wide_rows.payload_columns(txn.schema(table))
    if not columns:
        return rows

    column_start_ids = [
        {"key": column.key, "since": first_id_by_new_column.get(column)}
        for column in columns
    ]
    active_columns = F.filter(
        constant(column_start_ids, "array<struct<key: string, since: bigint>>"),
        lambda column: column.since.isNull() | (column.since <= col(SOURCE_RECORD)),
    )
    joined = rows.join(
        cells.select(col("record_id").alias(SOURCE_RECORD), "cells"), SOURCE_RECORD
    )
    added_values = wide_rows.stored_row(col("cells"), columns, active_columns["key"])
    return joined.select(*rows.columns, added_values.alias("added")).select(
        *rows.columns, "added.*"
    )


def added_cells(tables: Snapshot, table: str) -> DataFrame:
    """Unpivot the table's added columns into one row per loaded record and column, with the stored ``value``."""
    cells = wide_rows.cells_of(wide_rows.payload_columns(tables.schema(table)))
    return (
        tables.read(table)
        .select("id", cells.alias("cells"))
        .join(
            tables.read(_LOAD_LOG_TABLES[table]).select("id", source_record_id()), "id"
        )
        .select(lit(table).alias("table_name"), "id", "record_id", inline("cells"))
        .drop("column_type")
    )


def resolve_menu_parents(
    existing: DataFrame, parsed: DataFrame, new_restaurants: DataFrame
) -> DataFrame:
    """Return the valid menu records in ``parsed`` with their parent's ``restaurant_id``, which is null for orphans."""
    items = parsed.filter(feed.is_valid_for_sheets("menu_items")).select(
        "record_id", *feed.MENU_COLUMNS
    )
    return materialize(with_earlier_parent_id(items, existing, new_restaurants))


def append_menu(
    txn: Transaction, resolved: DataFrame, widen_from: DataFrame | None = None
) -> DataFrame:
    """Append menu records that have a parent and return the written rows' standard columns and ``record_id``.

    If ``widen_from`` provides their payloads, unknown fields are added to the table schema.
    """
    rows = resolved.filter(col("restaurant_id").isNotNull()).select(
        "record_id", "restaurant_id", *feed.MENU_COLUMNS
    )
    rows_with_ids = with_next_ids(
        txn,
        "menu_items",
        rows.withColumnRenamed("parent_uuid", NAMED_PARENT),
        ["record_id"],
    )
    if widen_from is not None:
        widen_from = widen_from.join(rows.select("record_id"), "record_id", "left_semi")
    return _append_records(
        txn, "menu_items", conform_menu_records(rows_with_ids), widen_from
    ).drop(NAMED_PARENT)


def append_ratings(
    txn: Transaction,
    new_restaurants: DataFrame,
    prev_last_id: int,
    loaded_at: datetime | None,
) -> DataFrame:
    """Log one rating per new restaurant (ids after ``prev_last_id``), at ``loaded_at`` or the current time."""
    offset = last_id(txn, "rating_log") - prev_last_id
    ratings = build_rating_rows(new_restaurants, offset, loaded_at or datetime.now(UTC))
    return append_with_ids(txn, "rating_log", ratings).rows


def _build_quarantine_records(
    invalid: DataFrame, parsed: DataFrame, resolved_menu: DataFrame
) -> DataFrame:
    columns = ["record_id", "spider", "reason", "payload"]
    rejected = invalid.select(*columns).fillna({"reason": "unknown_sheet"})
    reasons = find_orphan_rows(resolved_menu).select("record_id", "reason")
    orphans = parsed.drop("reason").join(reasons, "record_id").select(*columns)
    return rejected.withColumn("outcome", lit("rejected")).unionByName(
        orphans.withColumn("outcome", lit("orphan"))
    )


def outcomes(tables: Snapshot) -> DataFrame:
    """Return the outcome of each processed record: ``restaurant``, ``menu_item``, ``orphan`` or ``rejected``.

    Records loaded into an additional sheet's table are tracked in ``loaded_sheet_records`` instead.
    """
    restaurants = tables.read("loaded_restaurants").select(
        source_record_id(), lit("restaurant").alias("outcome"), "id"
    )
    menu = tables.read("loaded_menu_items").select(
        source_record_id(), lit("menu_item").alias("outcome"), "id", "restaurant_id"
    )
    quarantined = tables.read("record_quarantine").select("record_id", "outcome")
    return restaurants.unionByName(menu, allowMissingColumns=True).unionByName(
        quarantined, allowMissingColumns=True
    )


def upsert_restaurant_records(
    catalog: Catalog, records: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Upsert restaurants. Ratings are logged for inserts only."""
    parsed = feed.parse(records, feed.RESTAURANT_COLUMNS, ["restaurants"])
    rows = materialize(parsed.select("record_id", *feed.RESTAURANT_COLUMNS))
    with catalog.transaction() as txn:
        prev_last_id = last_id(txn, "restaurants")
        conformed = conform_restaurants(
            with_geocode(rows, BEST_GEOCODE_INDEX.look_up(txn, rows))
        )
        upserted = _upsert(txn, "restaurants", conformed)
        append_ratings(
            txn, upserted.filter(col("action") == "inserted"), prev_last_id, loaded_at
        )
    release(rows)
    return _with_actions(catalog.read("restaurants"), upserted)


def upsert_menu_records(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Upsert menu rows. Records with no existing or merged parent go to ``skipped_menu_records``."""
    parsed = feed.parse(records, feed.MENU_COLUMNS, ["menu_items"]).select(
        "record_id", *feed.MENU_COLUMNS
    )
    conformed = materialize(conform_menu_records(parsed))
    with catalog.transaction() as txn:
        rows = materialize(with_parent_id(conformed, lookup_parents(txn, conformed)))
        skipped = txn.unseen(
            "skipped_menu_records",
            rows.filter(col("restaurant_id").isNull()),
            ["record_id"],
        )
        txn.append("skipped_menu_records", skipped)
        upserted = _upsert(
            txn, "menu_items", rows.filter(col("restaurant_id").isNotNull())
        )
        if txn.has("former_uuids"):
            parent_refs = upserted.select(
                "id", "restaurant_id", col("parent_uuid").alias(NAMED_PARENT)
            )
            UPSERTED_PARENTS.upsert(txn, parent_refs)
    release(conformed, rows)
    return _with_actions(catalog.read("menu_items"), upserted)


def _upsert(txn: Transaction, table: str, records: DataFrame) -> DataFrame:
    """Upsert records into a table keyed by ``uuid`` and return the upserted rows with ``id`` and ``action``.

    The latest record per uuid overwrites the existing row with that uuid and the lowest id (``updated``), or gets
    a new id in order of each uuid's first record (``inserted``). Only the updated rows' id ranges are rewritten.
    """
    latest = materialize(
        last_per_key(
            records, ["uuid"], "record_id", F.min("record_id").alias("first_record_id")
        )
    )
    target_ids = (
        _lookup_by_uuid(txn, table, latest).groupBy("uuid").agg(F.min("id").alias("id"))
    )
    joined, counts = materialize_with_metrics(
        lookup_join(latest, target_ids, "uuid"), uuids=count("*"), updates=count("id")
    )
    updates = joined.filter(col("id").isNotNull()).withColumn("action", lit("updated"))
    inserts = with_next_ids(
        txn, table, joined.filter(col("id").isNull()).drop("id"), ["first_record_id"]
    )
    upserted = materialize(
        updates.unionByName(inserts.withColumn("action", lit("inserted")))
    )

    rows = upserted.drop("record_id", "first_record_id", "parent_uuid", "action")
    id_ranges.upsert_rows(
        txn, table, rows, replaced=updates if counts["updates"] else None
    )
    id_ranges.advance_id_sequence(txn, table, counts["uuids"] - counts["updates"])
    release(latest, joined)
    return upserted


def _lookup_by_uuid(txn: Transaction, table: str, lookup_keys: DataFrame) -> DataFrame:
    id_ranges.measure_ids(txn)
    return KEY_INDEXES[table].rows_with(
        txn, KEY_INDEXES[table].keys_of(lookup_keys, "uuid"), "uuid"
    )


def _with_actions(df: DataFrame, upserted: DataFrame) -> DataFrame:
    return (
        df.drop("action")
        .join(upserted.select("id", "action"), "id", "left")
        .fillna({"action": "kept"})
    )


def conform_restaurants(rows: DataFrame) -> DataFrame:
    """Normalize text for storage and serialize arrays as JSON. Geocode first, as geocoding uses the raw address."""
    text_cols = {
        name: text.stored_form(name)
        for name in ("provider", "uuid", "name", "address", "description", "url")
    }
    return rows.withColumns(
        text_cols | {name: to_json(name) for name in ("types", "images")}
    )


def conform_menu_records(rows: DataFrame) -> DataFrame:
    text_cols = {
        name: text.stored_form(name)
        for name in ("uuid", "restaurant_uuid", "name", "description")
    }
    return rows.withColumns({**text_cols, "images": to_json("images")})


def parse_json_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Parse JSON columns written by this library back into arrays."""
    return df.withColumns(
        {name: from_json(name, "array<string>", NO_LIMIT_OPTIONS) for name in columns}
    )


def with_parent_id(
    menu: DataFrame, restaurants: DataFrame, parent_uuid_col: str = "parent_uuid"
) -> DataFrame:
    """Add ``restaurant_id``: the lowest id matching the parent uuid across all providers, or null for orphans."""
    parents = restaurants.groupBy(col("uuid").alias(parent_uuid_col)).agg(
        F.min("id").alias("restaurant_id")
    )
    return lookup_join(menu, parents, parent_uuid_col)


def with_earlier_parent_id(
    menu_records: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Like :func:`with_parent_id`, but an incoming restaurant only matches records that follow it in the feed.

    Also adds ``parent_record_id``, the id of the first incoming record with the parent uuid.
    """
    existing_keys = existing.select("uuid", "id")
    candidates = existing_keys.unionByName(
        incoming.select("uuid", "id", "record_id"), allowMissingColumns=True
    )
    parents = candidates.groupBy(col("uuid").alias("parent_uuid")).agg(
        F.min("id").alias("restaurant_id"),
        F.min("record_id").alias("parent_record_id"),
        bool_or(col("record_id").isNull()).alias("_stored"),
    )
    parent_id = when(
        col("_stored") | (col("parent_record_id") < col("record_id")),
        col("restaurant_id"),
    )
    return (
        lookup_join(menu_records, parents, "parent_uuid")
        .withColumn("restaurant_id", parent_id)
        .drop("_stored")
    )


def find_orphan_rows(resolved: DataFrame) -> DataFrame:
    """Return the rows left unmatched by :func:`with_earlier_parent_id`, with a ``reason`` column."""
    reason = (
        when(col("parent_uuid").isNull(), "no_parent_key")
        .when(col("parent_record_id").isNotNull(), "parent_later")
        .otherwise("parent_unknown")
    )
    return resolved.filter(col("restaurant_id").isNull()).withColumn("reason", reason)


def build_rating_rows(
    new_restaurants: DataFrame, id_offset: int, loaded_at: datetime
) -> DataFrame:
    """Build one rating row per new restaurant, even if unrated. Its id is the restaurant id plus ``id_offset``."""
    if loaded_at.tzinfo:
        loaded_at = loaded_at.astimezone(UTC).replace(tzinfo=None)
    return new_restaurants.select(
        (col("id") + id_offset).alias("id"),
        text.content_key("uuid").alias("uuid"),
        "provider",
        "rating",
        col("id").alias("restaurant_id"),
        col("uuid").alias("restaurant_uuid"),
        "latitude",
        "longitude",
        lit(loaded_at.isoformat()).cast("timestamp_ntz").alias("created_at"),
    )
