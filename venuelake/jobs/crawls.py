"""Crawl jobs: capture validation, link extraction, coverage reporting and archiving."""

from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    posexplode,
    size,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from venuelake.functions import json_leaves
from venuelake.jobs.pages import explode_listing_entries
from venuelake.operators import graph
from venuelake.operators.captures import (
    ENTITY_KEY,
    PAGE_KEY,
    SEARCH_KINDS,
    CurrentCaptureFilter,
    classify,
    read_pages,
    to_pages,
    with_validation_error,
)
from venuelake.operators.relational import (
    first_per_key,
    id_bucket,
    lookup_join,
    with_row_number,
)
from venuelake.providers import grubhub
from venuelake.schemas import SCHEMAS
from venuelake.sources.files import HadoopPath
from venuelake.sources.workspace import materialize, new_staging_path

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n"}
_REQUIRED_COLUMNS = (
    "capture_id",
    "run_id",
    "entity_key",
    "page_no",
    "url",
    "fetched_at",
)

# Fields whose keys are ids rather than names.
ID_KEYED_FIELDS = ("hovercardData",)


class ArchiveContents(NamedTuple):
    captures: DataFrame
    unreadable: DataFrame


def classify_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined captures to separate partitions, and return each capture's state."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    classified = triage(captures, new_staging_path(spark, "triage"))
    return classified.select("capture_id", "provider", "kind", "state")


def archive_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive captures as JSON Lines, then read them back and return them with each body's size and MD5."""
    staging_dir = new_staging_path(spark, "archive")
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    restored = archive_and_verify(
        captures, f"{staging_dir}/captures", f"{staging_dir}/unreadable"
    )
    return restored.withColumns(
        {"body_bytes": octet_length("body").cast("bigint"), "body_md5": md5("body")}
    ).drop("body")


def match_search_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location suggestions that match one of the provider's configured search places."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    places = spark.read.schema(SCHEMAS["search_places"]).parquet(
        f"{data_dir}/search_places.parquet"
    )
    return get_seed_suggestions(captures, places).drop("run_id")


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing links of listing and menu pages."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    links = extract_page_links(captures)
    return links.select("capture_id", "link_kind", "pos", "provider", "run_id", "url")


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the google_restaurant detail page work list, deduplicated per run and numbered in first-seen order."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    links = build_work_list(captures, "google_restaurant")
    return links.select(
        "run_id", "url", "first_capture_id", "first_pos", "visit_order", "times_seen"
    )


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pagination gaps in listings and galleries, for resuming an interrupted crawl."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    gaps = find_pagination_gaps(captures)
    return gaps.select(
        "capture_id",
        "provider",
        "run_id",
        "kind",
        "entity_key",
        "missing_page_no",
        "failed_attempts",
    )


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listed restaurant to its detail page, showing which are dropped because that page is missing."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    is_detail = col("kind") == "detail"
    details = to_pages(with_validation_error(captures.filter(is_detail)))
    pages = read_pages(captures, ["entries"], kinds=["listing"]).unionByName(
        details, allowMissingColumns=True
    )
    entity_keys = when(is_detail, array("entity_key")).otherwise(
        col("entries.entity_key")
    )
    entity_pages = pages.withColumn("entity_key", explode(entity_keys)).filter(
        col("entity_key").isNotNull()
    )
    coverage = entity_pages.groupBy(*ENTITY_KEY).agg(
        count_if(~is_detail).alias("entries"),
        F.min(when(~is_detail, col("capture_id"))).alias("first_listing_id"),
        F.max(when(is_detail, col("capture_id"))).alias("detail_capture_id"),
        F.sum(when(is_detail, col("attempts")).otherwise(0)).alias("detail_attempts"),
    )
    return coverage.filter(col("entries") > 0)


def fallback_coordinates(
    spark: SparkSession, data_dir: str, provider: str = grubhub.PROVIDER.name
) -> DataFrame:
    """Return listing entry coordinates (grubhub by default), falling back to the search centre where missing."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    search_key = ["run_id", "entity_key", "chain"]
    listings = read_pages(captures, ["entries"], [provider])
    entries = listings.select(
        *search_key, "capture_id", explode("entries").alias("entry")
    ).select(
        *search_key,
        "capture_id",
        "entry.pos",
        "entry.facts.uuid",
        "entry.facts.latitude",
        "entry.facts.longitude",
    )
    centres = (
        read_pages(captures, ["centre"], [provider])
        .filter(col("page_no") == 1)
        .select(*search_key, "centre")
    )
    uses_fallback = [
        col(axis).isNull() & col("centre")[axis].isNotNull()
        for axis in ("latitude", "longitude")
    ]
    return lookup_join(entries, centres, search_key, nulls_match=True).select(
        "capture_id",
        "pos",
        "uuid",
        coalesce("latitude", "centre.latitude").alias("latitude"),
        coalesce("longitude", "centre.longitude").alias("longitude"),
        (uses_fallback[0] | uses_fallback[1]).alias("from_centre"),
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch, retry, block and failure metrics by provider, run and page kind."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    pages = to_pages(
        with_validation_error(captures),
        count_if(col("fault") == "blocked").alias("blocked"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return pages.groupBy("provider", "run_id", "kind").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("blocked").alias("blocked"),
        count("*").alias("pages"),
        count_if(col("attempts") > 1).alias("retried_pages"),
        count_if(col("capture_id").isNull()).alias("lost_pages"),
        F.max("attempts").alias("max_attempts"),
        F.sum("body_bytes").alias("body_bytes"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (JSON fields added or removed between crawls) before it breaks extraction."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )

    def with_paths(df: DataFrame) -> DataFrame:
        flattened = json_leaves.with_leaves(df, "body", ID_KEYED_FIELDS)
        return flattened.withColumn("paths", col("leaves.key")).drop("leaves")

    pages = CurrentCaptureFilter(captures).parse(with_paths)
    # The null path represents the document root, so its row covers all runs for its provider and kind.
    paths = pages.select(
        "provider",
        "kind",
        "run_id",
        explode(concat("paths", array(lit(None)))).alias("path"),
    )
    path_stats = materialize(
        paths.groupBy("provider", "kind", "path").agg(
            count("*").alias("captures"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
    )
    run_bounds = path_stats.filter(col("path").isNull()).select(
        "provider",
        "kind",
        col("first_run").alias("earliest"),
        col("last_run").alias("latest"),
    )
    fields = lookup_join(
        path_stats.filter(col("path").isNotNull()), run_bounds, ["provider", "kind"]
    )
    return fields.select(
        *path_stats.columns,
        (col("first_run") > col("earliest")).alias("appeared"),
        (col("last_run") < col("latest")).alias("vanished"),
    )


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL's link depth from the seed pages and its fetch status, per tripadvisor crawl."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    return compute_link_depths(captures, "tripadvisor")


def delisted_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants missing from later searches of their places; the loader itself never deletes rows.

    A search is complete (``is_sound``) if it has results, all its pages are valid for extraction, and it has
    no pagination gaps. A restaurant missing from a later complete search is ``delisted``, and likely closed.
    If all later searches were incomplete, it is ``unconfirmed``.
    """
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    search_key = ["provider", "run_id", "place"]
    pages = read_pages(
        captures,
        ["entries", "has_next", "malformed"],
        kinds=["listing"],
        with_lost=True,
    )
    is_valid = col("capture_id").isNotNull() & ~col("malformed").eqNullSafe(True)
    entities = array_compact("entries.entity_key").alias("entities")
    pages = materialize(
        pages.withColumnRenamed("entity_key", "place").select(
            *search_key,
            "chain",
            "page_no",
            "has_next",
            entities,
            is_valid.alias("is_fit"),
        )
    )

    next_pages = pages.select(
        *search_key,
        "chain",
        (col("page_no") - 1).alias("page_no"),
        lit(True).alias("is_followed"),
    )
    has_gap = col("has_next").eqNullSafe(True) & col("is_followed").isNull()
    searches = (
        lookup_join(
            pages, next_pages, [*search_key, "chain", "page_no"], nulls_match=True
        )
        .groupBy(*search_key)
        .agg(
            (bool_and(col("is_fit") & ~has_gap) & bool_or(size("entities") > 0)).alias(
                "is_sound"
            )
        )
    )

    entries = pages.select(*search_key, explode("entities").alias("entity"))
    run_bounds = entries.groupBy("provider", "entity").agg(
        F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run")
    )
    places = lookup_join(
        entries.select("provider", "entity", "place").distinct(),
        run_bounds,
        ["provider", "entity"],
        "inner",
    )
    # The window input has one row per place and run, regardless of how many restaurants were last seen in that run.
    place_run_key = ["provider", "place", "last_run"]
    later_runs_window = Window.partitionBy("provider", "place").orderBy(
        desc("last_run")
    )
    later_runs_window = later_runs_window.rowsBetween(Window.unboundedPreceding, -1)
    later_search_counts = (
        searches.withColumnRenamed("run_id", "last_run")
        .unionByName(places.select(*place_run_key), allowMissingColumns=True)
        .groupBy(*place_run_key)
        .agg(bool_or("is_sound").alias("is_sound"))
        .select(
            *place_run_key,
            count("is_sound").over(later_runs_window).alias("searches"),
            count_if("is_sound").over(later_runs_window).alias("sound"),
        )
        .filter(col("searches") > 0)
    )
    return (
        lookup_join(places, later_search_counts, place_run_key, "inner")
        .groupBy("provider", "entity", "first_run", "last_run")
        .agg(
            F.sum("searches").alias("later_searches"),
            F.sum("sound").alias("sound_searches"),
        )
        .withColumn(
            "status",
            when(col("sound_searches") > 0, "delisted").otherwise("unconfirmed"),
        )
    )


def search_place_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage across all runs for each place that a spider was configured to search or actually searched.

    ``listed`` counts the restaurants in the place's listings, ``detailed`` those whose detail page was fetched in a
    run that listed them there, and ``exclusive`` those listed for no other place. ``status`` is ``never_searched``,
    ``no_results``, ``redundant`` (no exclusive restaurants) or ``productive``.
    """
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    planned = spark.read.schema(SCHEMAS["search_places"]).parquet(
        f"{data_dir}/search_places.parquet"
    )
    place = col("entity_key").alias("place")
    restaurant_key = ["provider", "entity_key"]
    searched = (
        captures.filter(col("kind").isin(*SEARCH_KINDS))
        .select("provider", place, "run_id")
        .distinct()
    )

    listings = read_pages(captures, ["entries"], kinds=["listing"])
    entities = explode(array_compact("entries.entity_key")).alias("entity_key")
    entries = listings.select("provider", "run_id", place, entities)
    details = with_validation_error(captures.filter(col("kind") == "detail")).filter(
        col("fault").isNull()
    )
    fetched = details.select(*ENTITY_KEY, lit(True).alias("has_detail")).distinct()
    listed = materialize(
        lookup_join(entries, fetched, ENTITY_KEY)
        .groupBy(*restaurant_key, "place")
        .agg(F.max("has_detail").alias("has_detail"))
    )
    sources = listed.groupBy(*restaurant_key).agg(
        F.min("place").alias("place"), (count("*") == 1).alias("is_exclusive")
    )

    coverage_inputs = (
        searched,
        listed,
        sources.drop("entity_key"),
        planned.withColumn("is_planned", lit(True)),
    )
    coverage = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), coverage_inputs
        )
        .groupBy("provider", "place")
        .agg(
            (count("is_planned") > 0).alias("planned"),
            count("run_id").alias("runs"),
            F.max("run_id").alias("last_run"),
            count("entity_key").alias("listed"),
            count("has_detail").alias("detailed"),
            count_if("is_exclusive").alias("exclusive"),
        )
    )
    status = (
        when(col("runs") == 0, "never_searched")
        .when(col("listed") == 0, "no_results")
        .when(col("exclusive") == 0, "redundant")
    )
    return coverage.withColumn("status", status.otherwise("productive"))


def write_partitioned_by_run(captures: DataFrame, path: str) -> None:
    """Append new captures to a Parquet table, partitioned by provider and run so that ingestion can skip runs."""
    spark = captures.sparkSession
    if HadoopPath(spark, path).exists():
        existing_ids = (
            spark.read.schema(SCHEMAS["captures"]).parquet(path).select("capture_id")
        )
        captures = captures.join(existing_ids, "capture_id", "left_anti")
    captures.write.mode("append").partitionBy("provider", "run_id").parquet(path)


def triage(captures: DataFrame, output: str) -> DataFrame:
    """Write captures to a new directory, partitioned into ``verdict=ok`` and ``verdict=quarantine``.

    Every row keeps its body and gets a ``state`` column. Returns both partitions, read back from the output.
    """
    verdict = when(col("state") == "ok", "ok").otherwise("quarantine")
    classified = classify(captures).withColumn("verdict", verdict)
    classified.write.partitionBy("verdict").parquet(output)
    return captures.sparkSession.read.schema(classified.schema).parquet(output)


def archive_and_verify(captures: DataFrame, path: str, rejects_path: str) -> DataFrame:
    """Archive the captures and read the archive back. Corrupt records go to the new directory ``rejects_path``."""
    write_archive(captures, path)
    contents = read_archive(captures.sparkSession, path)
    contents.unreadable.write.parquet(rejects_path)
    return contents.captures


def write_archive(captures: DataFrame, path: str, compression: str = "gzip") -> None:
    """Append new captures to the archive, partitioned by provider and kind.

    The write is append-only and idempotent, so it is safe to rerun on the same table or after rows are added.
    """
    spark = captures.sparkSession
    if HadoopPath(spark, path).exists():
        captures = captures.join(
            read_archive(spark, path).captures.select("capture_id"),
            "capture_id",
            "left_anti",
        )
    captures.write.mode("append").partitionBy("provider", "kind").options(
        **_JSON_OPTIONS
    ).json(path, compression=compression)


def read_archive(spark: SparkSession, path: str) -> ArchiveContents:
    """Read the archive, returning valid captures and, separately, corrupt records with their source file paths."""
    reader = spark.read.schema(f"{SCHEMAS['captures']}, line string")
    df = reader.options(
        **_JSON_OPTIONS, columnNameOfCorruptRecord="line", maxStringLen=2_000_000_000
    ).json(path)
    columns = StructType.fromDDL(SCHEMAS["captures"]).names
    is_valid = reduce(and_, map(isnotnull, _REQUIRED_COLUMNS), col("line").isNull())
    # Empty partition values read back as null. These two columns are never null, so restore the empty strings.
    captures = df.filter(is_valid).select(*columns).fillna("", ["provider", "kind"])
    line = coalesce("line", to_json(struct(*columns))).alias("line")
    return ArchiveContents(
        captures, df.filter(~is_valid).select("_metadata.file_path", line)
    )


def read_saved_pages(
    spark: SparkSession, path: str, pattern: str = "*.html"
) -> DataFrame:
    """Recursively read UTF-8 files, such as pages saved from a browser, as ``(url, html)`` rows."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(path)
    )
    return files.select(
        col("path").alias("url"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
    )


def find_matching_suggestions(pages: DataFrame) -> DataFrame:
    """Return the suggestions on these pages that match the searched place."""
    suggestions = pages.select(
        *ENTITY_KEY, "capture_id", posexplode("suggestions").alias("pos", "suggestion")
    )
    return suggestions.filter(col("suggestion.matches")).select(
        "capture_id",
        "pos",
        "provider",
        "run_id",
        col("entity_key").alias("place"),
        "suggestion.target",
    )


def get_seed_suggestions(captures: DataFrame, search_places: DataFrame) -> DataFrame:
    """Return the crawl seeds for each provider's configured search places."""
    matches = find_matching_suggestions(read_pages(captures, ["suggestions"]))
    return lookup_join(matches, search_places, ["provider", "place"], "left_semi")


def extract_page_links(captures: DataFrame) -> DataFrame:
    """Extract all links from current listing and menu pages."""
    return read_pages(captures, ["links"]).select(
        "capture_id", "provider", "run_id", inline("links")
    )


def build_work_list(captures: DataFrame, provider: str) -> DataFrame:
    """Deduplicate restaurant links per run and number them by first occurrence in the listings."""
    entries = explode_listing_entries(
        read_pages(captures, ["entries"], [provider])
    ).filter(col("entity_key").isNotNull())
    links = entries.select(
        "run_id",
        col("entity_key").alias("url"),
        col("capture_id").alias("first_capture_id"),
        col("pos").alias("first_pos"),
    )
    order_cols = ["first_capture_id", "first_pos"]
    deduplicated = first_per_key(
        links, ["run_id", "url"], struct(*order_cols), count("*").alias("times_seen")
    )
    return with_row_number(
        materialize(deduplicated), "visit_order", order_cols, within=["run_id"]
    )


def find_pagination_gaps(captures: DataFrame) -> DataFrame:
    """Find pages that have no valid capture although the previous page has ``has_next`` set.

    Each page emits a row for its own key and one for the next page's, marking whether that page is expected.
    Grouping these rows finds the gaps without parsing the captures a second time for a self-join.
    """
    current_page_row = (
        col("page_no"),
        col("attempts"),
        col("capture_id").isNotNull(),
        lit(None),
    )
    referrer_id = when(col("has_next"), col("capture_id"))
    next_page_row = (col("page_no") + 1, lit(0).cast("long"), lit(False), referrer_id)
    stacked = stack(lit(2), *current_page_row, *next_page_row).alias(
        "page_no", "attempts", "fetched", "announcer"
    )
    page_rows = read_pages(captures, ["has_next"], with_lost=True).select(
        *PAGE_KEY[:-1], stacked
    )
    pages = page_rows.groupBy(*PAGE_KEY).agg(
        F.max("announcer").alias("capture_id"),
        F.sum("attempts").alias("failed_attempts"),
        bool_or("fetched").alias("fetched"),
    )
    gaps = pages.filter(col("capture_id").isNotNull() & ~col("fetched"))
    return gaps.withColumnRenamed("page_no", "missing_page_no").drop("fetched")


def compute_link_depths(captures: DataFrame, provider: str) -> DataFrame:
    """Return each URL reachable from a run's seed pages, its minimum link depth, and whether it was fetched."""
    pages = materialize(read_pages(captures, ["suggestions", "links"], [provider]))
    seeds = (
        find_matching_suggestions(pages)
        .filter(col("target").isNotNull())
        .select("run_id", col("target").alias("url"))
    )
    listings = pages.filter((col("kind") == "listing") & col("capture_id").isNotNull())
    links = listings.select(
        "run_id",
        "entity_key",
        "chain",
        "page_no",
        "url",
        explode("links.url").alias("target"),
    )
    # Most links point to leaf pages. Exclude those from the graph traversal and add them back afterwards.
    listing_urls = listings.select("run_id", col("url").alias("target")).distinct()
    edges = lookup_join(links, listing_urls, ["run_id", "target"], "left_semi").select(
        struct("run_id", "url").alias("source"),
        struct("run_id", col("target").alias("url")).alias("target"),
        xxhash64("run_id", "entity_key", "chain", id_bucket("page_no")).alias(
            "neighbourhood"
        ),
    )
    depths = graph.compute_hop_counts(
        seeds.select(struct("run_id", "url").alias("node")), edges
    ).select("node.*", "depth")
    reachable_links = lookup_join(links, depths, ["run_id", "url"], "inner")
    candidate_depths = depths.unionByName(
        reachable_links.select(
            "run_id", col("target").alias("url"), (col("depth") + 1).alias("depth")
        )
    )
    min_depths = candidate_depths.groupBy("run_id", "url").agg(
        F.min("depth").alias("depth")
    )

    valid_captures = with_validation_error(
        captures.filter(col("provider") == provider)
    ).filter(col("fault").isNull())
    fetched = valid_captures.select(
        "run_id", "url", lit(True).alias("captured")
    ).distinct()
    return lookup_join(min_depths, fetched, ["run_id", "url"]).fillna(
        {"captured": False}
    )
