"""Extract menus, opening hours, galleries, restaurants and raw fields from captured pages.

Provider-specific parsing is defined in ``venuelake.providers``. The steps here are shared by all providers.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from venuelake.functions import flat_html, hours, html_fields, json_leaves, urls
from venuelake.functions.columns import let
from venuelake.functions.html_fields import every, first
from venuelake.operators.captures import ENTITY_KEY, read_pages
from venuelake.operators.relational import lookup_join
from venuelake.providers import PROVIDERS
from venuelake.providers.base import ATTRIBUTE_TYPES, RowGrain
from venuelake.schemas import SCHEMAS
from venuelake.sources.workspace import materialize

PAGE_OUTLINE = {
    "title": first("title", default=""),
    "heading": first("h1", default=""),
    "lang": first("html", "@lang", default=""),
    "advert": first("div[class=ad]", default=""),
    "links": every("nav a", "@href"),
    "link_texts": every("nav a[href]"),
}

RESTAURANT_KINDS = ("listing", "detail", "photos")
RESTAURANT_CONTENTS = (
    "malformed",
    "entries",
    "facts",
    "defect",
    "hours",
    "images",
    "has_next",
)


def grubhub_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract menu items from grubhub detail responses."""
    return _menu(spark, data_dir, "grubhub")


def tripadvisor_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract menu items embedded in tripadvisor pages, one row per priced variant."""
    return _menu(spark, data_dir, "tripadvisor")


def ubereats_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract menu items from the app state of ubereats store pages, excluding retail shops."""
    return _menu(spark, data_dir, "ubereats")


def yelp_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract menu items from yelp_com menu and sub-menu pages."""
    return _menu(spark, data_dir, "yelp_com")


def google_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract opening hours from the hours table on google_restaurant pages."""
    return _first_shift_as_hours(_hours(spark, data_dir, "google_restaurant"))


def google_hours_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract opening hours from the one-line weekly summary on google_restaurant pages."""
    return _first_shift_as_hours(
        _hours(spark, data_dir, "google_restaurant", "label_hours")
    )


def grubhub_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first grubhub availability range for each day, in local time."""
    return _first_shift_as_hours(_hours(spark, data_dir, "grubhub"))


def tripadvisor_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tripadvisor opening hours, with each day's shifts concatenated into one label."""
    return _first_shift_as_hours(_hours(spark, data_dir, "tripadvisor"))


def ubereats_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand ubereats opening ranges into an array of shifts per weekday."""
    return _hours(spark, data_dir, "ubereats")


def yelp_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hours table from yelp_com business pages as arrays of shifts."""
    return _hours(spark, data_dir, "yelp_com")


def collect_galleries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each restaurant's photos into an ordered array and flag whether every page was fetched."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    return assemble_galleries(
        read_pages(captures, ["images", "has_next"], kinds=["photos"], with_lost=True)
    )


def extract_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run extraction for all providers, returning each restaurant with its rejection reason, if any."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    pages = read_pages(captures, RESTAURANT_CONTENTS, kinds=RESTAURANT_KINDS)
    runs = captures.groupBy("provider", "run_id").agg(
        F.min("fetched_at").cast("date").alias("scraping_date")
    )
    restaurants = assemble_restaurants(
        materialize(lookup_join(pages, runs, ["provider", "run_id"]))
    )
    return restaurants.withColumn("open_closed_time", hours.week_to_json("hours")).drop(
        "hours"
    )


def flatten_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON responses to one row per leaf, for exploring payloads with an unknown schema."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    return json_leaves.with_leaves(captures, "body").select(
        "capture_id", inline("leaves").alias("path", "value")
    )


def extract_html_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, html_fields.Field] = PAGE_OUTLINE,
) -> DataFrame:
    """Extract columns from any site's raw HTML by selector, as the first step in adding a provider."""
    pages = spark.read.schema(SCHEMAS["pages"]).parquet(f"{data_dir}/pages.parquet")
    return flat_html.with_fields(pages, "html", fields).select("page_id", "fields.*")


def url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse map coordinates and provider ids from each capture's final URL."""
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    parsed_urls = captures.select(
        "capture_id",
        urls.map_point("final_url").alias("point"),
        urls.review_ids("final_url").alias("ids"),
    )
    return parsed_urls.select("capture_id", "point.*", "ids.*")


def _menu(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    pages = read_pages(captures, ["menu"], [provider])
    provider_captures = captures.filter(col("provider") == provider)
    runs = provider_captures.groupBy("provider", "run_id").agg(
        F.min("fetched_at").cast("date").alias("scraping_date")
    )
    return menu_rows(lookup_join(pages, runs, ["provider", "run_id"]))


def _hours(
    spark: SparkSession, data_dir: str, provider: str, hours_column: str = "hours"
) -> DataFrame:
    captures = spark.read.schema(SCHEMAS["captures"]).parquet(
        f"{data_dir}/captures.parquet"
    )
    pages = read_pages(captures, [hours_column], [provider])
    return hours_rows(pages, hours_column).select(
        "capture_id", "day", "day_no", "shifts"
    )


def _first_shift_as_hours(daily_hours: DataFrame) -> DataFrame:
    return daily_hours.withColumn("hours", col("shifts")[0]).drop("shifts")


def menu_rows(pages: DataFrame) -> DataFrame:
    """Explode ``menu`` to one row per item, with its ``scraping_date`` and position ``pos`` in the capture."""
    items = pages.select(
        "capture_id", "scraping_date", posexplode("menu").alias("pos", "item")
    )
    return items.select("capture_id", "pos", "item.*", "scraping_date")


def hours_rows(pages: DataFrame, hours_column: str = "hours") -> DataFrame:
    """Explode opening hours to one row per page and weekday, with that day's ``shifts``."""
    daily_hours = pages.select(*ENTITY_KEY, "capture_id", inline(hours_column))
    return daily_hours.withColumn("day", hours.day_name("day_no"))


def explode_listing_entries(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode listing pages to one row per entry. The output ``entity_key`` is the restaurant's, not the listing's."""
    return pages.filter(col("kind") == "listing").select(
        "provider", "run_id", "capture_id", *extra_columns, inline("entries")
    )


def follow_gallery_pagination(photo_pages: Column) -> Column:
    """Traverse pages from page 1 until ``has_next`` is false or a page is missing.

    Accepts structs in any order. Each must have ``page_no`` as its first field and include ``has_next``.
    Returns ``struct<visited, complete>``.
    """

    def traverse_pages(sorted_pages: Column) -> Column:
        contiguous_pages = F.filter(
            sorted_pages, lambda page, index: page.page_no == index + 1
        )
        last_page_no = array_position(contiguous_pages.has_next, False).cast("int")
        visited = when(
            last_page_no > 0, F.slice(sorted_pages, 1, last_page_no)
        ).otherwise(contiguous_pages)
        return struct(visited.alias("visited"), (last_page_no > 0).alias("complete"))

    return let(
        sort_array(F.filter(photo_pages, lambda page: page.page_no >= 1)),
        traverse_pages,
    )


def assemble_galleries(pages: DataFrame) -> DataFrame:
    """Combine each restaurant's photo pages into an ``images`` array, with a ``pages`` count and ``complete`` flag.

    Refetched pages are deduplicated upstream, so each group holds only the pages of a single gallery.
    """
    fetched = when(
        col("capture_id").isNotNull(), struct("page_no", "has_next", "images")
    )
    galleries = (
        pages.filter(col("kind") == "photos")
        .groupBy(*ENTITY_KEY)
        .agg(collect_list(fetched).alias("walk"))
    )
    return galleries.withColumn("walk", follow_gallery_pagination(col("walk"))).select(
        *ENTITY_KEY,
        size("walk.visited").alias("pages"),
        "walk.complete",
        flatten("walk.visited.images").alias("images"),
    )


def assemble_restaurants(pages: DataFrame) -> DataFrame:
    """Join listing entries, detail pages and galleries into restaurant records.

    ``pages`` must include the ``RESTAURANT_CONTENTS`` columns and ``scraping_date``. Each output row is identified
    by its source ``capture_id`` and ``pos``, and carries the source page's ``kind``. ``reason`` holds the rejection
    reason, or null for a valid row. For providers with one row per detail page, a listing entry appears only if
    it has no matching detail page. Coordinates are left as the provider reported them.
    """

    def has_row_grain(grain: RowGrain) -> Column:
        return col("provider").isin(
            [name for name, provider in PROVIDERS.items() if provider.row_per is grain]
        )

    details = pages.filter(
        (col("kind") == "detail") & col("capture_id").isNotNull()
    ).select(
        *ENTITY_KEY,
        "kind",
        "capture_id",
        "scraping_date",
        col("facts").alias("detailed"),
        "defect",
        "hours",
    )
    details = details.withColumn("has_detail", lit(True))
    entries = explode_listing_entries(pages, "kind", "scraping_date").withColumnRenamed(
        "facts", "listed"
    )
    entry_position = struct("capture_id", "pos")
    first_positions = (
        entries.filter(has_row_grain(RowGrain.FIRST_LISTING_ENTRY))
        .groupBy(*ENTITY_KEY)
        .agg(F.min(entry_position).alias("first"))
    )
    entries = lookup_join(entries, first_positions, ENTITY_KEY)
    listing_rows = lookup_join(
        entries, details.drop("kind", "capture_id", "scraping_date"), ENTITY_KEY
    )
    listing_rows = listing_rows.filter(
        ~has_row_grain(RowGrain.DETAIL_PAGE) | col("has_detail").isNull()
    )
    detail_rows = details.filter(has_row_grain(RowGrain.DETAIL_PAGE)).withColumn(
        "pos", lit(0)
    )
    candidates = listing_rows.unionByName(detail_rows, allowMissingColumns=True)

    galleries = (
        assemble_galleries(pages)
        .filter(col("complete"))
        .select(*ENTITY_KEY, col("images").alias("gallery"))
    )
    gallery_providers = [
        name for name, provider in PROVIDERS.items() if provider.needs_complete_gallery
    ]
    rejection_reason = (
        when(col("entity_key").isNull(), "no_entity")
        .when(col("has_detail").isNull(), "no_detail")
        .when(col("defect").isNotNull(), col("defect"))
        .when(entry_position != col("first"), "repeat")
        .when(
            col("provider").isin(gallery_providers) & col("gallery").isNull(),
            "gallery_incomplete",
        )
    )
    attributes = {
        name: coalesce(f"listed.{name}", f"detailed.{name}") for name in ATTRIBUTE_TYPES
    }
    attributes["types"] = coalesce(attributes["types"], array())
    attributes["images"] = coalesce("gallery", attributes["images"], array())
    return lookup_join(candidates, galleries, ENTITY_KEY).select(
        *ENTITY_KEY,
        "kind",
        "capture_id",
        "pos",
        *(value.alias(name) for name, value in attributes.items()),
        coalesce("hours", array()).alias("hours"),
        "scraping_date",
        rejection_reason.alias("reason"),
    )
