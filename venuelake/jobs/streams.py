"""Structured Streaming jobs that incrementally update catalog tables as files arrive.

Each job checkpoints inside the catalog and processes micro-batches idempotently. It stops once all available
data is processed, unless ``every`` sets a trigger interval such as ``"1 minute"``. The queries replay a
stored table through a job and return its output table.

Aggregations have no watermark, because arbitrarily late rows must be included. State therefore grows with the
number of keys, so use the RocksDB state store on a cluster (``spark.sql.streaming.stateStore.providerClass``).
"""

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    percentile_approx,
    size,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from venuelake.jobs import merging, upkeep
from venuelake.jobs.geocoding import load_replay_service
from venuelake.jobs.loading import added_cells, load, outcomes, source_record_id
from venuelake.jobs.pages import RESTAURANT_KINDS
from venuelake.operators import captures as capture_ops
from venuelake.operators.buckets import BucketedTable
from venuelake.operators.relational import lookup_join
from venuelake.schemas import CATALOG_TABLES, SCHEMAS
from venuelake.sources.catalog import Catalog
from venuelake.sources.files import HadoopPath
from venuelake.sources.workspace import materialize, new_staging_path, release

# An hourly window raises an alert if its percentage of usable fetches is below this threshold.
HEALTHY_PERCENT = 80

_RESTAURANT_KEY = ("run_id", "entity_key")

_MIN_TASK_BYTES = 256 * 2**10
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

CRAWL_HEALTH = BucketedTable("crawl_health", ("provider", "hour_start"))
CURRENT_RATINGS = BucketedTable("current_ratings", ("provider", "uuid"))
DISTINCT_MENU_ITEMS = BucketedTable("distinct_menu_items", ("uuid", "unkeyed_id"))


def stream_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's load outcome, restarting the streaming loader for every delivery."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*CATALOG_TABLES, "geocodes"]
    )
    for record_stream in replay_record_deliveries(spark, data_dir):
        follow_records(record_stream, catalog).awaitTermination()
    return outcomes(catalog.snapshot())


def stream_widen_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of the restaurant and menu columns added by schema evolution across loader restarts."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*CATALOG_TABLES, "geocodes"]
    )
    for record_stream in replay_record_deliveries(spark, data_dir):
        follow_records(record_stream, catalog, widen=True).awaitTermination()
    snapshot = catalog.snapshot()
    return added_cells(snapshot, "restaurants").union(
        added_cells(snapshot, "menu_items")
    )


def stream_geocode_records(
    spark: SparkSession, data_dir: str, max_requests: int = 3
) -> DataFrame:
    """Geocode incoming records with the replay service and return each restaurant's coordinates.

    ``outcome`` is ``no_address``, ``known`` (already cached), ``found`` or ``miss`` (looked up for this record or
    an earlier one), or ``failed``. ``requests`` is the number of requests made for this record.
    """
    catalog = Catalog(spark, new_staging_path(spark, "catalog")).adopt(
        data_dir, [*CATALOG_TABLES, "geocodes"]
    )
    service = load_replay_service(spark, data_dir)
    for record_stream in replay_record_deliveries(spark, data_dir):
        follow_records(
            record_stream, catalog, service=service, max_requests=max_requests
        ).awaitTermination()
    snapshot = catalog.snapshot()
    return (
        snapshot.read("loaded_restaurants")
        .select(source_record_id(), "id")
        .join(snapshot.read("restaurants").select("id", "latitude", "longitude"), "id")
        .join(
            snapshot.read("record_geocodes").select("record_id", "outcome", "requests"),
            "record_id",
        )
        .select("record_id", "id", "outcome", "latitude", "longitude", "requests")
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch, block and failure counts per provider and hour, with an alert flag for unhealthy hours."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog"))
    watch_crawl_health(
        replay_as_stream(spark, data_dir, "captures"), catalog
    ).awaitTermination()
    return CRAWL_HEALTH.read(catalog.snapshot())


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest rating from a stream of out-of-order rating rows."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog"))
    track_current_ratings(
        replay_as_stream(spark, data_dir, "rating_log"), catalog
    ).awaitTermination()
    return CURRENT_RATINGS.read(catalog.snapshot())


def stream_dedup_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of menu items and return the resulting table."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog"))
    dedup_menu(
        replay_as_stream(spark, data_dir, "menu_items"), catalog
    ).awaitTermination()
    deduplicated = DISTINCT_MENU_ITEMS.read(catalog.snapshot())
    return deduplicated.select(
        "id", "uuid", "restaurant_id", "name", "copies", "last_seen"
    )


def stream_assemble_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each yelp_com restaurant is ready to load or, if not, which kind of page is missing."""
    catalog = Catalog(spark, new_staging_path(spark, "catalog"))
    assemble_restaurants(
        replay_as_stream(spark, data_dir, "captures"), catalog
    ).awaitTermination()
    return progress_table("yelp_com").read(catalog.snapshot())


def follow_records(
    records: DataFrame,
    catalog: Catalog,
    every: str | None = None,
    after_batch: Callable[[], object] = lambda: None,
    **load_options,
) -> StreamingQuery:
    """Run :func:`load` with ``load_options`` on each micro-batch of a record stream.

    All state is in the catalog, which tracks processed records, so replaying a batch after a crash is
    idempotent. Parents and geocodes are looked up in the catalog's bucketed indexes, which the stream
    maintains, so the data read per batch does not grow with table size.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        upkeep.maintain(catalog, upkeep.LOADER_INDEXES)
        load(catalog, batch, **load_options)
        after_batch()

    return _start_query(
        records.writeStream.foreachBatch(process_batch), catalog, "load_records", every
    )


def _start_query(
    writer: DataStreamWriter, catalog: Catalog, name: str, every: str | None
) -> StreamingQuery:
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{catalog.root}/streams/{name}"
    )
    return checkpointed_writer.trigger(
        processingTime=every, availableNow=None if every else True
    ).start()


def _start_upsert_stream(
    table: BucketedTable, aggregates: DataFrame, catalog: Catalog, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table with the same key. Each batch rewrites only the affected buckets."""

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with catalog.transaction() as txn:
            table.upsert(txn, batch)

    return _start_query(
        aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch),
        catalog,
        table.name,
        every,
    )


def watch_crawl_health(
    captures: DataFrame, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Count usable, blocked and failed fetches per provider and hour."""
    hourly = (
        captures.withColumn("fault", capture_ops.fault())
        .groupBy("provider", window("fetched_at", "1 hour"))
        .agg(
            count("*").alias("attempts"),
            count_if(col("fault").isNull()).alias("usable"),
            count_if(col("fault") == "blocked").alias("blocked"),
        )
    )
    health = hourly.select(
        "provider",
        col("window.start").alias("hour_start"),
        "attempts",
        "usable",
        "blocked",
        (col("attempts") - col("usable") - col("blocked")).alias("failed"),
        (col("usable") * 100 < col("attempts") * HEALTHY_PERCENT).alias("alert"),
    )
    return _start_upsert_stream(CRAWL_HEALTH, health, catalog, every)


def track_current_ratings(
    ratings: DataFrame, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Maintain each listing's latest and mean rating. Late-arriving rows never overwrite a newer rating."""
    listings = ratings.groupBy("provider", "uuid").agg(
        F.max(struct("created_at", col("id").alias("rating_id"), "rating")).alias(
            "newest"
        ),
        count("*").alias("observations"),
        avg("rating").alias("mean_rating"),
    )
    current_ratings = listings.select(
        "provider",
        "uuid",
        "newest.rating_id",
        "newest.rating",
        "newest.created_at",
        "observations",
        "mean_rating",
    )
    return _start_upsert_stream(CURRENT_RATINGS, current_ratings, catalog, every)


def dedup_menu(
    menu: DataFrame, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Keep the lowest id per menu uuid regardless of arrival order, and track ``copies`` and ``last_seen``."""
    deduplicated = merging.dedup_menu_items(
        menu, (), F.max("scraping_date").alias("last_seen")
    )
    keyed = deduplicated.withColumn("unkeyed_id", when(col("uuid").isNull(), col("id")))
    return _start_upsert_stream(DISTINCT_MENU_ITEMS, keyed, catalog, every)


def progress_table(provider: str) -> BucketedTable:
    return BucketedTable(f"{provider}_progress", _RESTAURANT_KEY)


def assemble_restaurants(
    captures: DataFrame,
    catalog: Catalog,
    every: str | None = None,
    provider: str = "yelp_com",
) -> StreamingQuery:
    """Maintain each restaurant's ``state``: ``no_listing``, ``no_detail``, ``gallery_incomplete`` or ``ready``.

    The state store holds one small row per page, regardless of how often the page is fetched. Each batch
    recomputes the restaurants whose pages changed, using all of their stored pages.
    """
    pages_table = BucketedTable(f"{provider}_pages", _RESTAURANT_KEY)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        pages = materialize(batch)
        with catalog.transaction() as txn:
            pages_table.upsert(txn, pages, within_key=["kind", "page_no"])
            progress_table(provider).upsert(
                txn, _progress(pages_table.read(txn, pages))
            )
        release(pages)

    summaries = _summarize_pages(captures, provider)
    return _start_query(
        summaries.writeStream.outputMode("update").foreachBatch(upsert_batch),
        catalog,
        pages_table.name,
        every,
    )


def _summarize_pages(captures: DataFrame, provider: str) -> DataFrame:
    """Aggregate captures to one row per restaurant page, plus one per restaurant for all listings that mention it."""
    fields = ["entries", "images", "has_next"]
    provider_captures = captures.filter(
        (col("provider") == provider) & col("kind").isin(*RESTAURANT_KINDS)
    )
    usable = provider_captures.filter(capture_ops.fault().isNull())
    readers = capture_ops.select_readers(fields, [provider])
    parsed = usable.transform(
        capture_ops.build_content_parser(captures.sparkSession, fields, readers)
    )
    entity_keys = when(col("kind") == "listing", col("entries.entity_key")).otherwise(
        array("entity_key")
    )
    mentions = parsed.select(
        "run_id",
        explode(entity_keys).alias("entity_key"),
        "kind",
        when(col("kind") == "photos", col("page_no")).alias("page_no"),
        struct("capture_id", "has_next", size("images").alias("image_count")).alias(
            "capture"
        ),
    )
    summaries = mentions.groupBy(*_RESTAURANT_KEY, "kind", "page_no").agg(
        F.min("capture.capture_id").alias("first_capture_id"),
        F.max("capture").alias("current"),
    )
    return summaries.select(
        *_RESTAURANT_KEY, "kind", "page_no", "first_capture_id", "current.*"
    )


def _progress(pages: DataFrame) -> DataFrame:
    """Compute each restaurant's crawl progress from its page summaries.

    A gallery is complete if every page is present up to the first one where ``has_next`` is false.
    """
    is_photo_page = (col("kind") == "photos") & (col("page_no") >= 1)
    terminal_pages = pages.filter(is_photo_page & ~col("has_next"))
    last_pages = terminal_pages.groupBy(*_RESTAURANT_KEY).agg(
        F.min("page_no").alias("last_page")
    )
    in_gallery = is_photo_page & (col("page_no") <= col("last_page"))
    restaurants = (
        lookup_join(pages, last_pages, _RESTAURANT_KEY)
        .groupBy(*_RESTAURANT_KEY)
        .agg(
            F.min(when(col("kind") == "listing", col("first_capture_id"))).alias(
                "listing_capture_id"
            ),
            F.max(when(col("kind") == "detail", col("capture_id"))).alias(
                "detail_capture_id"
            ),
            count_if(in_gallery).eqNullSafe(F.max("last_page")).alias("complete"),
            F.sum(when(in_gallery, col("image_count"))).cast("int").alias("images"),
        )
    )
    state = (
        when(col("listing_capture_id").isNull(), "no_listing")
        .when(col("detail_capture_id").isNull(), "no_detail")
        .when(~col("complete"), "gallery_incomplete")
        .otherwise("ready")
    )
    return restaurants.select(
        *_RESTAURANT_KEY,
        "listing_capture_id",
        "detail_capture_id",
        when(col("complete"), col("images")).alias("image_count"),
        state.alias("state"),
    )


def replay_as_stream(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``n_batches`` micro-batches, in no particular order.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a staging directory.
    """
    source_dir = f"{data_dir}/{table}.parquet"
    df = spark.read.schema(SCHEMAS[table]).parquet(source_dir)
    max_tasks = math.ceil(
        HadoopPath(spark, source_dir).size() / n_batches / _MIN_TASK_BYTES
    )
    if len(df.inputFiles()) < n_batches:
        n_files = n_batches * min(max_tasks, spark.sparkContext.defaultParallelism)
        source_dir = new_staging_path(spark, "inbox")
        df.repartition(n_files, df.columns[0]).write.parquet(source_dir)
        df = spark.read.schema(SCHEMAS[table]).parquet(source_dir)
    session = _with_max_shuffle_partitions(spark, max_tasks)
    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / n_batches))
    return (
        session.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _with_max_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> SparkSession:
    """Clone the session and cap its shuffle partitions, since every micro-batch commits state for each partition."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS_CONF,
        min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))),
    )
    return session


def replay_record_deliveries(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Copy stored records to a landing directory in chunks, yielding a stream over it after each delivery."""
    landing_dir = new_staging_path(spark, "inbox")
    records = spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{data_dir}/spider_records.parquet"
    )
    for _ in deliver_in_order(records, "record_id", landing_dir):
        yield spark.readStream.schema(SCHEMAS["spider_records"]).parquet(landing_dir)


def deliver_in_order(
    df: DataFrame, key: str, landing_dir: str, n_deliveries: int = 3
) -> Iterator[None]:
    """Append rows to a landing directory in consecutive key ranges, yielding after each range.

    A file stream orders files by arrival time, so each range needs a separate write to preserve the order.
    """
    quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
    boundaries = df.agg(percentile_approx(key, quantiles, 100)).first()[0] or []
    for boundary in boundaries:
        df.filter(col(key) <= boundary).write.mode("append").parquet(landing_dir)
        df = df.filter(col(key) > boundary)
        yield
    df.write.mode("append").parquet(landing_dir)
    yield
