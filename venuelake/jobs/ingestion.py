"""Ingest captured pages into the catalog.

In addition to the three main tables, the job maintains ``ingested_restaurants`` and ``ingested_menu_items``
(every loaded row with its source capture), ``capture_quarantine`` and ``orphan_menu_items``.
Rows already in these tables are skipped, so the job is safe to rerun, with or without new captures.
``ingested_runs`` tracks each crawl run's captures, and only runs whose captures changed are parsed again.
Page bodies of unchanged runs are not read at all if the captures are partitioned by provider and run, or sorted
by run. A page that was refetched after it was loaded counts as a new load.
"""

from collections.abc import Collection
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    to_json,
    when,
    xxhash64,
)

from venuelake.functions import hours, text
from venuelake.jobs import loading, merging
from venuelake.jobs.geocoding import (
    BEST_GEOCODE_INDEX,
    load_replay_service,
    geocode_addresses,
    with_geocode,
)
from venuelake.jobs.pages import RESTAURANT_CONTENTS, assemble_restaurants, menu_rows
from venuelake.operators import captures as capture_ops
from venuelake.operators import id_ranges
from venuelake.operators import records as feed
from venuelake.operators.relational import lookup_join
from venuelake.providers import PROVIDERS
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

_OUTPUT_COLUMNS = (
    "capture_id pos uuid name address description rating types url images scraping_date latitude longitude"
).split()

_SOURCE_KEY = ["capture_id", "pos"]
_RUN_KEY = ["provider", "run_id"]
_MAX_BROADCAST_RUNS = 1_000_000


def ingest_google(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest google_restaurant pages and return the new restaurants, one per complete detail page."""
    return _ingest(
        spark, data_dir, "google_restaurant", ("restaurants", "rating_log")
    ).drop("pos")


def ingest_grubhub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest grubhub responses and return the new restaurants, keeping the first listing of each per run."""
    return _ingest(spark, data_dir, "grubhub")


def ingest_tripadvisor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tripadvisor pages and return the new restaurants, one per detail page with a complete gallery."""
    return _ingest(spark, data_dir, "tripadvisor").drop("pos")


def ingest_ubereats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ubereats feeds and store pages and return the new restaurants, one per feed entry, excluding shops."""
    return _ingest(spark, data_dir, "ubereats")


def ingest_yelp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest yelp_com pages and return the new restaurants, one per search entry with a complete gallery."""
    return _ingest(spark, data_dir, "yelp_com")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all providers and merge duplicates. Return the surviving restaurants with their ``new_rows`` counts."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*CATALOG_TABLES, "geocodes"]
    )
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    ingest(catalog, captures, then_merge=True)
    tables = catalog.snapshot()
    ingested = (
        tables.read("ingested_restaurants")
        .select("id")
        .join(tables.read("id_map"), "id", "left")
    )
    new_rows = ingested.groupBy(coalesce("survivor_id", "id").alias("id")).agg(
        count("*").alias("new_rows")
    )
    return (
        merging.summarize_restaurants(tables)
        .join(new_rows, "id", "left")
        .fillna({"new_rows": 0})
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every restaurant listing and detail page that ingestion rejects, with its quarantine reason."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog"))
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    ingest(catalog, captures)
    return (
        catalog.read("capture_quarantine")
        .filter(col("pos") >= 0)
        .select(
            "capture_id",
            "pos",
            "provider",
            "run_id",
            "kind",
            col("entity_key").alias("entity"),
            "reason",
        )
    )


def update_merged_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode, load and merge records into already merged tables, replaying recorded geocoder responses.

    Returns the surviving restaurants with three counts: how many of their ``merged_rows`` are new, how many of
    those the service geocoded, and how many menu records were loaded for any of the merged rows.
    """
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*CATALOG_TABLES, "geocodes"]
    )
    update_catalog(catalog, records, load_replay_service(spark, data_dir))

    tables = catalog.snapshot()
    hits = tables.read("geocoder_requests").filter(col("outcome") == "found")
    geocoded = (
        feed.parse(records, ["address"], ["restaurants"])
        .join(hits, "address")
        .select("record_id", "outcome")
    )
    restaurants = (
        tables.read("loaded_restaurants")
        .select(loading.source_record_id(), col("id").alias("restaurant_id"))
        .join(geocoded, "record_id", "left")
    )
    loaded = restaurants.unionByName(
        tables.read("loaded_menu_items").select("restaurant_id"),
        allowMissingColumns=True,
    )
    counts = (
        merging.with_survivor_id(loaded, tables.read("id_map"))
        .groupBy(coalesce("survivor_id", "restaurant_id").alias("id"))
        .agg(
            count("record_id").alias("new_rows"),
            count("outcome").alias("service_rows"),
            count_if(col("record_id").isNull()).alias("new_menu_rows"),
        )
    )
    merged = merging.summarize_restaurants(tables)
    count_cols = counts.columns[1:]
    return (
        merged.join(counts, "id", "left")
        .fillna(0, count_cols)
        .select(*merged.columns[:-1], *count_cols, "menu_count")
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    provider: str,
    tables: tuple[str, ...] = CATALOG_TABLES,
) -> DataFrame:
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*tables, "geocodes"]
    )
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    ingest(catalog, captures, [provider])
    return loading.parse_json_arrays(
        catalog.read("ingested_restaurants"), "types", "images"
    ).select(*_OUTPUT_COLUMNS)


def ingest(
    catalog: Catalog,
    captures: DataFrame,
    providers: Collection[str] = PROVIDERS,
    loaded_at: datetime | None = None,
    service: Service | None = None,
    then_merge: bool = False,
) -> None:
    """Append the restaurants, menus and ratings of one or more providers in a single commit.

    If a geocoding ``service`` is given, new addresses are geocoded first. With ``then_merge``, duplicates are
    merged in the same commit, so readers never see them.
    """
    tables = catalog.snapshot()
    captures = _filter_to_changed_runs(
        tables, captures.filter(col("provider").isin(*providers))
    )
    if captures is None:
        if then_merge:
            merging.merge(catalog)
        return

    contents = [*RESTAURANT_CONTENTS, "menu"]
    (current_captures, runs), parser = run_concurrently(
        catalog.spark,
        lambda: _summarize_captures(captures),
        lambda: capture_ops.build_content_parser(
            catalog.spark, contents, capture_ops.select_readers(contents, providers)
        ),
    )
    # Materialize so that pages are parsed only once for all downstream steps.
    pages = materialize(
        lookup_join(current_captures.parse(parser), runs.drop("checksum"), _RUN_KEY)
    )

    @cache
    def get_new_restaurants() -> DataFrame:
        return materialize(
            tables.unseen(
                "ingested_restaurants", assemble_restaurants(pages), _SOURCE_KEY
            )
        )

    if service:
        geocode_addresses(
            catalog, get_new_restaurants().filter(col("reason").isNull()), service
        )

    with catalog.transaction() as txn:
        new_restaurants, prev_last_id = run_concurrently(
            txn.spark,
            get_new_restaurants,
            lambda: id_ranges.last_id(txn, "restaurants"),
        )
        valid = new_restaurants.filter(col("reason").isNull())
        rows_with_ids = id_ranges.with_next_ids(txn, "restaurants", valid, _SOURCE_KEY)
        base_snapshot = txn.so_far()

        def append_restaurants() -> None:
            rows = rows_with_ids.withColumn(
                "open_closed_time", hours.week_to_json("hours")
            ).drop("kind", "hours", "reason")
            conformed = loading.conform_restaurants(
                with_geocode(rows, BEST_GEOCODE_INDEX.look_up(base_snapshot, valid))
            )
            written = id_ranges.append_with_ids(
                txn, "restaurants", conformed, log="ingested_restaurants"
            )
            loading.append_ratings(txn, written.rows, prev_last_id, loaded_at)

        def append_quarantine_and_runs() -> None:
            rejected = _build_quarantine_rows(
                current_captures.pages, pages, new_restaurants
            )
            txn.append(
                "capture_quarantine",
                base_snapshot.unseen(
                    "capture_quarantine", rejected, [*_SOURCE_KEY, "reason"]
                ),
            )
            txn.append("ingested_runs", runs)

        run_concurrently(
            txn.spark,
            lambda: _append_menus(txn, base_snapshot, pages, rows_with_ids),
            append_restaurants,
            append_quarantine_and_runs,
        )
        if then_merge:
            merging.merge_tables(txn)
    release(current_captures.pages, runs, pages, new_restaurants)


def _summarize_captures(
    captures: DataFrame,
) -> tuple[capture_ops.CurrentCaptureFilter, DataFrame]:
    """Return the current captures and each run's checksum and date. Each invalid capture gets its own page row."""
    faulty_id = when(col("fault").isNotNull(), col("capture_id"))
    validated = capture_ops.with_validation_error(captures).withColumn(
        "faulty_id", faulty_id
    )
    aggregates = _checksum().alias("checksum"), F.min("fetched_at").cast("date").alias(
        "day"
    )
    attempts = materialize(
        capture_ops.to_pages(validated, *aggregates, split_by=["fault", "faulty_id"])
    )
    runs = attempts.groupBy(*_RUN_KEY).agg(
        bit_xor("checksum").alias("checksum"), F.min("day").alias("scraping_date")
    )
    tasks = lambda: capture_ops.CurrentCaptureFilter(
        captures, attempts
    ), lambda: materialize(runs)
    return tuple(run_concurrently(captures.sparkSession, *tasks))


def _checksum() -> Column:
    return bit_xor(xxhash64("capture_id"))


def _filter_to_changed_runs(tables: Snapshot, captures: DataFrame) -> DataFrame | None:
    """Return the captures of runs that are new or changed since their last load, or None if there are none.

    Change detection reads only ids. The changed runs' providers and run id bounds are pushed down to the scan,
    and the join enables dynamic partition pruning on a partitioned table.
    """
    if not tables.has("ingested_runs"):
        return captures
    runs = captures.groupBy(*_RUN_KEY).agg(_checksum().alias("checksum"))
    changed_runs, metrics = materialize_with_metrics(
        tables.unseen("ingested_runs", runs, runs.columns).select(*_RUN_KEY),
        runs=count("*"),
        providers=collect_set("provider"),
        first=F.min("run_id"),
        last=F.max("run_id"),
    )
    if not metrics["runs"]:
        release(changed_runs)
        return None
    in_bounds = col("provider").isin(*metrics["providers"]) & col("run_id").between(
        metrics["first"], metrics["last"]
    )
    if metrics["runs"] > _MAX_BROADCAST_RUNS:
        # Too many runs to broadcast. Unchanged runs may be reparsed, but their already loaded rows are skipped.
        return captures.filter(in_bounds)
    return captures.filter(in_bounds).join(
        broadcast(changed_runs.filter(in_bounds)), _RUN_KEY, "left_semi"
    )


def update_catalog(
    catalog: Catalog, records: DataFrame, service: Service, max_requests: int = 3
) -> None:
    """Load spider records into a merged catalog and merge again, in a single commit.

    New addresses are geocoded first, so their restaurants can be merged by location right away. Geocoder responses
    are committed as they arrive. The first merge is a no-op if the catalog is already merged.
    """
    geocode_addresses(
        catalog,
        feed.parse(records, ["address"], ["restaurants"]),
        service,
        max_requests,
    )
    with catalog.transaction() as txn:
        merging.merge_tables(txn)
        loading.load_tables(txn, records)
        merging.merge_tables(txn)


def _append_menus(
    txn: Transaction,
    base_snapshot: Snapshot,
    pages: DataFrame,
    new_restaurants: DataFrame,
) -> None:
    items = txn.unseen("ingested_menu_items", menu_rows(pages), _SOURCE_KEY)
    items = items.withColumn("images", to_json("images"))
    new_parents = new_restaurants.select(text.stored_form("uuid"), "id")
    parents = loading.lookup_parents(base_snapshot, items, "restaurant_uuid").union(
        new_parents
    )
    resolved = materialize(loading.with_parent_id(items, parents, "restaurant_uuid"))
    matched = resolved.filter(col("restaurant_id").isNotNull())
    rows_with_ids = id_ranges.with_next_ids(txn, "menu_items", matched, _SOURCE_KEY)
    orphans = txn.unseen(
        "orphan_menu_items", resolved.filter(col("restaurant_id").isNull()), _SOURCE_KEY
    )
    run_concurrently(
        txn.spark,
        lambda: id_ranges.append_with_ids(
            txn, "menu_items", rows_with_ids, log="ingested_menu_items"
        ),
        lambda: txn.append("orphan_menu_items", orphans),
    )
    release(resolved)


def _build_quarantine_rows(
    attempts: DataFrame, pages: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build quarantine rows for invalid or malformed captures (at position -1) and incomplete restaurants."""
    page_cols = [*capture_ops.ENTITY_KEY, "kind"]
    return (
        restaurants.select(*page_cols, "capture_id", "pos", "reason")
        .union(attempts.select(*page_cols, "faulty_id", lit(-1), "fault"))
        .union(
            pages.select(
                *page_cols, "capture_id", lit(-1), when(col("malformed"), "malformed")
            )
        )
        .filter(col("reason").isNotNull())
    )
