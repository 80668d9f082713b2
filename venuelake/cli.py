"""Run jobs against a persistent catalog: ``python -m venuelake <command> --help``."""

import argparse
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuelake.jobs import (
    all_queries,
    crawls,
    cuisine,
    geocoding,
    ingestion,
    loading,
    merging,
    publishing,
    quality,
    record_tables,
    retraction,
    streams,
    upkeep,
    venues,
)
from venuelake.jobs.crawls import read_archive
from venuelake.jobs.quality import JSON_RULES
from venuelake.jobs.streams import follow_records
from venuelake.operators.records import filter_within_run_limits
from venuelake.providers import PROVIDERS
from venuelake.schemas import CATALOG_TABLES, SCHEMAS
from venuelake.session import build_session
from venuelake.sources.catalog import ROWS_PER_PARTITION, Catalog
from venuelake.sources.database import JDBC_URL_KEY, Database
from venuelake.sources.geocoder import RateLimit, Service, http_service

# Stream name -> (source table, streaming job).
STREAMS = {
    "records": ("spider_records", follow_records),
    "widening-records": ("spider_records", partial(follow_records, widen=True)),
    "all-sheets": (
        "spider_records",
        partial(follow_records, widen=True, other_sheets=True),
    ),
    "publish": ("spider_records", publishing.follow_into_database),
    "crawl-health": ("captures", streams.watch_crawl_health),
    "assembly": ("captures", streams.assemble_restaurants),
    "ratings": ("rating_log", streams.track_current_ratings),
    "menus": ("menu_items", streams.dedup_menu),
}
# These commands are followed by catalog maintenance: index refresh and compaction, as needed.
WRITE_COMMANDS = (
    "ingest",
    "refresh",
    "load",
    "upsert",
    "sheets",
    "update",
    "merge",
    "retract",
    "geocode",
)


def init_catalog(catalog: Catalog, options: argparse.Namespace) -> None:
    """Initialize a catalog from existing Parquet tables without copying them."""
    catalog.adopt(options.data, options.tables, options.partition_rows)


def ingest_captures(catalog: Catalog, options: argparse.Namespace) -> None:
    """Ingest captured pages for the selected providers (all by default)."""
    ingestion.ingest(
        catalog, _captures(catalog, options), options.provider or PROVIDERS
    )


def refresh_catalog(catalog: Catalog, options: argparse.Namespace) -> None:
    """Ingest captured pages for all providers, then merge duplicates."""
    ingestion.ingest(
        catalog,
        _captures(catalog, options),
        service=_create_service(options),
        then_merge=True,
    )


def update_from_records(catalog: Catalog, options: argparse.Namespace) -> None:
    """Geocode new addresses in the spider records, load the records, and merge duplicates."""
    records = catalog.spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{options.data}/spider_records.parquet"
    )
    ingestion.update_catalog(
        catalog, records, _create_service(options), options.max_requests
    )


def append_other_sheets(catalog: Catalog, options: argparse.Namespace) -> None:
    """Load each additional sheet's records into its own typed table."""
    records = catalog.spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{options.data}/spider_records.parquet"
    )
    record_tables.load_sheets(catalog, records)


def append_records(catalog: Catalog, options: argparse.Namespace) -> None:
    """Append spider records to the restaurant, menu and rating tables."""
    records = catalog.spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{options.data}/spider_records.parquet"
    )
    loading.load(
        catalog,
        filter_within_run_limits(records) if options.run_limits else records,
        widen=options.widen,
        other_sheets=options.all_sheets,
        service=_create_service(options),
        max_requests=options.max_requests,
    )
    if options.replay_orphans:
        loading.replay_orphans(catalog)


def upsert_records(catalog: Catalog, options: argparse.Namespace) -> None:
    """Upsert spider records by uuid."""
    records = catalog.spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{options.data}/spider_records.parquet"
    )
    loading.upsert_restaurant_records(catalog, records)
    loading.upsert_menu_records(catalog, records)


def merge_catalog(catalog: Catalog, options: argparse.Namespace) -> None:
    """Merge duplicate restaurants and drop duplicate menu rows."""
    merging.merge(catalog, options.menus_per_restaurant)


def retract_loads(catalog: Catalog, options: argparse.Namespace) -> None:
    """Retract a provider's loads within a date range and revert their effect on merges."""
    retraction.retract(
        catalog,
        options.provider,
        options.first_date,
        options.last_date,
        options.menus_per_restaurant,
    )


def lay_out_catalog(catalog: Catalog, _options: argparse.Namespace) -> None:
    """Copy adopted tables into id-range partitions and refresh all indexes."""
    upkeep.lay_out(catalog)


def geocode_addresses(catalog: Catalog, options: argparse.Namespace) -> None:
    """Geocode new addresses, then backfill missing restaurant coordinates."""
    records = catalog.spark.read.schema(SCHEMAS["spider_records"]).parquet(
        f"{options.data}/spider_records.parquet"
    )
    results_df = geocoding.process_backlog(
        catalog, records, _create_service(options), options.max_requests
    )
    results_df.groupBy("status").count().show()
    geocoding.backfill_restaurant_coordinates(catalog)


def audit_catalog(catalog: Catalog, options: argparse.Namespace) -> int:
    """Validate the JSON columns. Exit with status 1 if any value is invalid."""
    summary_df = quality.audit_json(
        _tables(catalog, JSON_RULES), options.report
    ).cache()
    summary_df.show(truncate=False)
    return 0 if summary_df.filter(~col("passed")).isEmpty() else 1


def export_catalog(catalog: Catalog, options: argparse.Namespace) -> None:
    """Sync the three core tables and all additional sheets to the database configured by spark.venuelake.jdbc.url."""
    tables = publishing.published_tables(catalog.snapshot())
    database = _create_database(catalog, options)
    job = (
        partial(publishing.export_native, output=options.native_types)
        if options.native_types
        else publishing.export
    )
    job(tables, database=database, refused=options.foreign_key, verify=options.verify)


def archive_captures(catalog: Catalog, options: argparse.Namespace) -> None:
    """Append captures to the catalog's JSON Lines archive and quarantine malformed lines."""
    captures = catalog.spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{options.data}/captures.parquet"
    )
    crawls.archive_and_verify(captures, _archive_path(catalog), options.report)


def follow_stream(catalog: Catalog, options: argparse.Namespace) -> None:
    """Process files as they arrive in a directory, resuming from the last checkpoint."""
    table, job = STREAMS[options.job]
    reader = catalog.spark.readStream.schema(SCHEMAS[table])
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    if table == "spider_records":
        job = partial(
            job, service=_create_service(options), max_requests=options.max_requests
        )
    if options.job == "publish":
        job = partial(job, database=_create_database(catalog, options))
    job(reader.parquet(options.inbox), catalog, options.every).awaitTermination()


def train_model(catalog: Catalog, options: argparse.Namespace) -> None:
    """Train the duplicate matcher or the cuisine model, or run entity resolution for venues."""
    snapshot = catalog.snapshot()
    if options.model == "cuisine":
        cuisine.train_cuisine(
            snapshot.read("restaurants"), snapshot.read("menu_items"), options.output
        )
    else:
        job = (
            venues.train_matcher if options.model == "matcher" else venues.write_venues
        )
        job(
            snapshot.read("restaurants"), snapshot.read("match_reviews"), options.output
        )


def store_captures(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add captures to a dataset partitioned by provider and run, so that ingestion reads only new runs."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{options.data}/captures.parquet"
    )
    crawls.write_partitioned_by_run(captures, f"{options.output}/captures.parquet")


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a data directory and show or save the result."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _create_service(options: argparse.Namespace) -> Service | None:
    return (
        http_service(options.url, RateLimit(options.calls_per_second))
        if options.url
        else None
    )


def _create_database(catalog: Catalog, options: argparse.Namespace) -> Database:
    return Database(
        catalog.spark,
        catalog.spark.conf.get(JDBC_URL_KEY),
        connections=options.connections,
    )


def _archive_path(catalog: Catalog) -> str:
    return f"{catalog.root}/archive"


def _captures(catalog: Catalog, options: argparse.Namespace) -> DataFrame:
    if options.data:
        return catalog.spark.read.schema(SCHEMAS["captures"]).parquet(
            f"{options.data}/captures.parquet"
        )
    return read_archive(catalog.spark, _archive_path(catalog)).captures


def _tables(catalog: Catalog, names: Sequence[str]) -> dict[str, DataFrame]:
    snapshot = catalog.snapshot()
    return {name: snapshot.read(name) for name in names}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="venuelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, needs_data: bool = False
    ) -> argparse.ArgumentParser:
        def run_with_catalog(
            spark: SparkSession, args: argparse.Namespace
        ) -> int | None:
            catalog = Catalog(spark, args.catalog)
            status = handler(catalog, args)
            if name in WRITE_COMMANDS:
                upkeep.maintain(catalog)
            return status

        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=run_with_catalog)
        subparser.add_argument("--catalog", required=True, help="the catalog's folder")
        if needs_data:
            subparser.add_argument(
                "--data", required=True, help="a folder of <table>.parquet inputs"
            )
        return subparser

    init_parser = add_command("init", init_catalog, needs_data=True)
    init_parser.add_argument(
        "--tables", nargs="+", default=[*CATALOG_TABLES, "geocodes"]
    )
    init_parser.add_argument(
        "--partition-rows",
        type=int,
        default=ROWS_PER_PARTITION,
        help="the least that a change rewrites",
    )
    add_command("lay-out", lay_out_catalog)

    ingest_parser = add_command("ingest", ingest_captures)
    refresh_parser = add_command("refresh", refresh_catalog)
    ingest_parser.add_argument(
        "--provider", action="append", choices=list(PROVIDERS), help="default: all"
    )
    for subparser in (ingest_parser, refresh_parser):
        subparser.add_argument(
            "--data", help="a folder with captures.parquet; default: replay the archive"
        )

    load_parser = add_command("load", append_records, needs_data=True)
    load_parser.add_argument(
        "--widen", action="store_true", help="add unknown fields as text columns"
    )
    load_parser.add_argument(
        "--all-sheets", action="store_true", help="give every further sheet a table too"
    )
    load_parser.add_argument(
        "--run-limits",
        action="store_true",
        help="skip records beyond their spider's limit per run",
    )
    load_parser.add_argument(
        "--replay-orphans",
        action="store_true",
        help="then load dishes that preceded their parent",
    )
    add_command("upsert", upsert_records, needs_data=True)
    add_command("sheets", append_other_sheets, needs_data=True)

    retract_parser = add_command("retract", retract_loads)
    retract_parser.add_argument("--provider", required=True)
    for name in ("--first-date", "--last-date"):
        retract_parser.add_argument(
            name, required=True, type=date.fromisoformat, help="YYYY-MM-DD, included"
        )
    for subparser in (add_command("merge", merge_catalog), retract_parser):
        subparser.add_argument(
            "--menus-per-restaurant", action="store_true", help="rather than table-wide"
        )

    for subparser in (
        add_command("audit", audit_catalog),
        add_command("archive", archive_captures, needs_data=True),
    ):
        subparser.add_argument(
            "--report", required=True, help="a new folder for the rows that fail"
        )
    export_parser = add_command("export", export_catalog)
    export_parser.add_argument(
        "--verify",
        action="store_true",
        help="read everything back, to undo others' changes",
    )
    export_parser.add_argument(
        "--native-types",
        metavar="FOLDER",
        help="use JSON and point types, and write refused values to this new folder",
    )
    export_parser.add_argument(
        "--foreign-key",
        metavar="FOLDER",
        help="tie menus to restaurants, and write refused rows to this new folder",
    )

    stream_parser = add_command("stream", follow_stream)
    stream_parser.add_argument("job", choices=list(STREAMS))
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    for subparser in (export_parser, stream_parser):
        subparser.add_argument(
            "--connections",
            type=int,
            default=Database.connections,
            help="to the database",
        )

    update_parser = add_command("update", update_from_records, needs_data=True)
    geocode_parser = add_command("geocode", geocode_addresses, needs_data=True)
    for subparser in (
        update_parser,
        geocode_parser,
        refresh_parser,
        load_parser,
        stream_parser,
    ):
        url_required = subparser in (update_parser, geocode_parser)
        subparser.add_argument(
            "--url",
            required=url_required,
            help="a geocoder's URL, with {address} in it",
        )
        subparser.add_argument(
            "--calls-per-second", type=float, default=RateLimit.calls_per_second
        )
        if subparser is not refresh_parser:
            subparser.add_argument(
                "--max-requests",
                type=int,
                default=3,
                help="how often to try if requests fail",
            )

    train_parser = add_command("train", train_model)
    train_parser.add_argument("model", choices=["matcher", "venues", "cuisine"])
    train_parser.add_argument(
        "--output", required=True, help="a new folder for the model and its report"
    )

    store_parser = subparsers.add_parser(
        "store", help=store_captures.__doc__, description=store_captures.__doc__
    )
    store_parser.set_defaults(run=store_captures)
    store_parser.add_argument(
        "--data", required=True, help="a folder with captures.parquet"
    )
    store_parser.add_argument(
        "--output", required=True, help="the data folder to add them to"
    )

    query_parser = subparsers.add_parser(
        "query", help=run_query.__doc__, description=run_query.__doc__
    )
    query_parser.set_defaults(run=run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="a folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output", help="a new Parquet folder for the whole result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    return options.run(build_session(), options) or 0
