"""Catalog reports on venues, providers, rankings, opening hours and changes over time.

Rows are pre-aggregated by day or bucket before any window sorts a full series. This prevents a skewed key,
such as a restaurant loaded a million times, from sending all its rows to one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    stack,
    struct,
    transform,
    trunc,
    unix_date,
    when,
)

from venuelake.functions import geo, hours, strict_json, text
from venuelake.jobs import merging
from venuelake.operators.relational import (
    first_per_key,
    id_bucket,
    last_per_key,
    lookup_join,
)
from venuelake.schemas import SCHEMAS
from venuelake.sources.workspace import materialize

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_SERIES_KEY = ("provider", "uuid")


def venue_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each merged venue from all providers' rows, rather than only its oldest row."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    survivors = materialize(
        merging.assign_survivors(restaurants).select("id", "survivor_id")
    )
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    return build_venue_profiles(restaurants, menu, survivors)


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the venues shared by each pair of providers and those exclusive to one provider."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    return count_provider_overlap(restaurants, merging.assign_survivors(restaurants))


def latest_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded restaurant row for each uuid."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    with_uuid = restaurants.filter(col("uuid").isNotNull())
    latest = last_per_key(
        with_uuid,
        ["uuid"],
        "id",
        F.min("id").alias("first_id"),
        count("*").alias("loads"),
    )
    return latest.withColumnRenamed("id", "latest_id").select(
        "uuid",
        "latest_id",
        "first_id",
        "loads",
        "provider",
        "name",
        "address",
        "rating",
        "scraping_date",
    )


def top_rated_by_type(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each provider's ``top_n`` highest-rated restaurants per cuisine or category.

    Providers are ranked separately, so their rating scales are never mixed.
    """
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    listings = restaurants.filter(col("uuid").isNotNull()).select(
        "provider", "uuid", "id", "name", "rating", "types"
    )
    rated = last_per_key(listings, ["provider", "uuid"], "id").filter(col("rating") > 0)
    categories = array_distinct(
        transform(
            strict_json.parse_string_array("types"), lambda name: text.label_key(name)
        )
    )
    entries = rated.withColumn("category", explode(categories)).filter(
        col("category").isNotNull()
    )
    # Spark applies the limit within each task before the shuffle, so large categories do not cause skew.
    rank = row_number().over(
        Window.partitionBy("provider", "category").orderBy(desc("rating"), "id")
    )
    ranked = entries.select(
        "provider", "category", rank.alias("place"), "id", "name", "rating"
    )
    return ranked.filter(col("place") <= top_n)


def opening_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all providers' opening hours to minute intervals, for querying what is open at a given time."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    days = restaurants.select(
        "id", inline(hours.parse_stored_days("open_closed_time"))
    ).filter(col("day_no") >= 0)
    labels = transform(
        split(array_join("shifts", ","), ","), lambda label: text.trim(label)
    )
    intervals = array_distinct(transform(labels, hours.minute_interval))
    shifts = days.select("id", "day_no", explode(intervals).alias("shift"))
    return shifts.filter(col("shift").isNotNull()).select("id", "day_no", "shift.*")


def rating_trends(
    spark: SparkSession, data_dir: str, window_days: int = 28
) -> DataFrame:
    """Return each listing's daily rating, with its previous value and a rolling mean over ``window_days``.

    A rating of zero means unrated and is excluded.
    """
    ratings = spark.read.schema(SCHEMAS["rating_log"]).parquet(
        f"{data_dir}/rating_log.parquet"
    )
    rated = ratings.filter(col("created_at").isNotNull() & (col("rating") > 0))
    daily_ratings = rated.groupBy(
        *_SERIES_KEY, col("created_at").cast("date").alias("day")
    ).agg(max_by("rating", struct("created_at", "id")).alias("rating"))
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("_day_no")
    trend_columns = {
        "previous_rating": lag("rating").over(series_window),
        "days_since": col("_day_no") - lag("_day_no").over(series_window),
        f"mean_{window_days}d": avg("rating").over(
            series_window.rangeBetween(1 - window_days, 0)
        ),
    }
    return (
        daily_ratings.withColumn("_day_no", unix_date("day"))
        .withColumns(trend_columns)
        .drop("_day_no")
    )


def listing_history(
    spark: SparkSession,
    data_dir: str,
    tracked_columns: tuple[str, ...] = ("name", "address", "open_closed_time"),
) -> DataFrame:
    """Build an SCD Type 2 history of each listing's ``tracked_columns``, with a validity period per version.

    Changes are first counted within buckets of ids from the same day. One summary row per bucket then determines
    its version offset and whether it continues the previous bucket's last version.
    """
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    bucket_key = [*_SERIES_KEY, "scraping_date", "block"]
    loads = restaurants.filter(
        col("uuid").isNotNull() & col("scraping_date").isNotNull()
    ).select(
        *_SERIES_KEY,
        "scraping_date",
        id_bucket("id").alias("block"),
        "id",
        struct(*tracked_columns).alias("state"),
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("id")
    changes = loads.withColumn(
        "changed", col("state") != lag("state").over(bucket_window)
    )
    bucket_versions = materialize(
        changes.withColumn("changes", count_if("changed").over(bucket_window))
        .groupBy(*bucket_key, "changes", "state")
        .agg(F.min("id").alias("id"), count("*").alias("loads"))
    )

    summaries = bucket_versions.groupBy(*bucket_key).agg(
        min_by("state", "id").alias("first_state"),
        max_by("state", "id").alias("last_state"),
        F.max("changes").alias("block_changes"),
    )
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("scraping_date", "block")
    starts_new_version = ~col("first_state").eqNullSafe(
        lag("last_state").over(series_window)
    )
    version_offsets = summaries.withColumn(
        "started", starts_new_version.cast("int") + col("block_changes")
    ).select(
        *bucket_key,
        "block_changes",
        (F.sum("started").over(series_window) - col("block_changes")).alias(
            "first_version"
        ),
        lead("scraping_date").over(series_window).alias("next_block_date"),
    )

    sort_key = struct("scraping_date", "id")
    is_superseded_in_bucket = col("changes") < col("block_changes")
    next_date = when(is_superseded_in_bucket, col("scraping_date")).otherwise(
        col("next_block_date")
    )
    return (
        bucket_versions.join(version_offsets, bucket_key)
        .groupBy(
            *_SERIES_KEY,
            (col("first_version") + col("changes")).cast("int").alias("version"),
            "state",
        )
        .agg(
            min_by("id", sort_key).alias("first_id"),
            F.sum("loads").alias("loads"),
            F.min("scraping_date").alias("valid_from"),
            max_by(next_date, sort_key).alias("valid_to"),
        )
        .select(
            *_SERIES_KEY,
            "version",
            "first_id",
            "state.*",
            "loads",
            "valid_from",
            "valid_to",
        )
    )


def menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect items added, removed or edited between consecutive loads of each menu."""
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    valid_items = menu.filter(
        col("restaurant_id").isNotNull()
        & col("uuid").isNotNull()
        & col("scraping_date").isNotNull()
    )
    load_key = ["restaurant_id", "scraping_date"]
    load_window = Window.partitionBy("restaurant_id").orderBy("scraping_date")
    item_window = Window.partitionBy("restaurant_id", "uuid").orderBy("scraping_date")
    prev_date = lag("scraping_date")
    next_date = lead("scraping_date")
    loads = valid_items.select(*load_key).distinct()
    load_dates = loads.withColumns(
        {
            "previous_load": prev_date.over(load_window),
            "next_load": next_date.over(load_window),
        }
    )
    items = valid_items.select(
        *load_key, "uuid", "id", struct("name", "description").alias("dish")
    )
    item_history = first_per_key(items, [*load_key, "uuid"], "id").withColumns(
        {
            "seen_before": prev_date.over(item_window),
            "seen_next": next_date.over(item_window),
            "differs": col("dish") != lag("dish").over(item_window),
        }
    )
    is_new = ~col("seen_before").eqNullSafe(col("previous_load"))
    upsert_event = (
        when(is_new, "added").when(col("differs"), "edited"),
        "scraping_date",
        "previous_load",
    )
    delete_event = (
        when(~col("seen_next").eqNullSafe(col("next_load")), "removed"),
        "next_load",
        "scraping_date",
    )
    events = stack(lit(2), *upsert_event, *delete_event).alias(
        "change", "scraping_date", "previous_date"
    )
    changes = lookup_join(item_history, load_dates, load_key).select(
        "restaurant_id", "uuid", "dish.name", events
    )
    return changes.filter(col("change").isNotNull()).select(
        *load_key, "uuid", "change", "previous_date", "name"
    )


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct menu uuids and dishes per provider and month, with totals that avoid double counting."""
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    provider_lookup = restaurants.select(col("id").alias("restaurant_id"), "provider")
    items = lookup_join(
        menu.filter(col("scraping_date").isNotNull()),
        provider_lookup,
        "restaurant_id",
        "inner",
    )
    monthly = items.groupBy(
        "provider", trunc("scraping_date", "month").alias("month")
    ).agg(
        count("*").alias("menu_rows"),
        hll_sketch_agg("uuid", _SKETCH_BITS).alias("uuids"),
        hll_sketch_agg(text.label_key("name"), _SKETCH_BITS).alias("dishes"),
    )
    aggregations = (
        coalesce(F.sum("menu_rows"), lit(0)).alias("menu_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
            for name in ("uuids", "dishes")
        ),
    )
    # Unlike a rollup, this returns a grand total row even for an empty table. The three levels share one scan.
    return (
        monthly.groupBy("provider", "month")
        .agg(*aggregations)
        .unionByName(
            monthly.groupBy("provider").agg(*aggregations), allowMissingColumns=True
        )
        .unionByName(monthly.agg(*aggregations), allowMissingColumns=True)
    )


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly rating quantiles per provider, to compare scales and detect drift."""
    ratings = spark.read.schema(SCHEMAS["rating_log"]).parquet(
        f"{data_dir}/rating_log.parquet"
    )
    rated = ratings.filter(col("created_at").isNotNull() & (col("rating") > 0))
    monthly = rated.groupBy(
        "provider", trunc(col("created_at").cast("date"), "month").alias("month")
    ).agg(
        count("*").alias("ratings"),
        percentile_approx("rating", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias("p"),
    )
    return monthly.select(
        "provider",
        "month",
        "ratings",
        col("p")[0].alias("p10"),
        col("p")[1].alias("p50"),
        col("p")[2].alias("p90"),
    )


def frequent_dishes(
    spark: SparkSession, data_dir: str, inverse_min_support: int = 500
) -> DataFrame:
    """Return dishes that appear in at least ``1 / inverse_min_support`` of menu rows (0.2% by default).

    These are the most affected by deduplication by name. Exact counts cost one pre-aggregated shuffle.
    """
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    counts = (
        menu.groupBy(text.label_key("name").alias("dish"))
        .count()
        .filter(col("dish").isNotNull())
    )
    total = counts.agg(F.sum("count")).scalar()
    frequencies = counts.select(
        "dish", col("count").alias("estimated_rows"), total.alias("total_rows")
    )
    return frequencies.filter(
        col("estimated_rows") * inverse_min_support >= col("total_rows")
    )


def reconcile_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly schedule per merged venue from each provider's latest hours, showing where they disagree.

    Each row is a maximal interval in which the same ``open_providers`` report the venue as open. Minutes are
    counted from the start of Sunday, and a shift that runs past the end of the week wraps around to 0.
    """
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    intervals = materialize(opening_intervals(spark, data_dir))
    latest = (
        restaurants.select("id", "provider")
        .join(intervals, "id", "left_semi")
        .join(merging.assign_survivors(restaurants), "id")
        .groupBy(col("survivor_id").alias("venue_id"), "provider")
        .agg(F.max("id").alias("id"))
    )

    week_minutes = 7 * hours.MINUTES_PER_DAY
    start, end = (
        col("day_no") * hours.MINUTES_PER_DAY + col(name)
        for name in ("open_minute", "close_minute")
    )
    bounds = when(
        end > week_minutes, array(start, lit(week_minutes), lit(0), end - week_minutes)
    ).otherwise(array(start, end))
    # A running count of each provider's open shifts merges overlapping and adjacent intervals.
    open_shifts = F.sum("step").over(
        Window.partitionBy("venue_id", "provider").orderBy("minute")
    )
    transitions = (
        intervals.join(latest, "id")
        .select("venue_id", "provider", posexplode(bounds).alias("pos", "minute"))
        .groupBy("venue_id", "provider", "minute")
        .agg(F.sum(when(col("pos") % 2 == 0, 1).otherwise(-1)).alias("step"))
        .withColumn("is_switch", (open_shifts > 0) != (open_shifts - col("step") > 0))
        .filter(col("is_switch"))
    )

    # A venue has at most one transition per provider and minute of the week, so the collected arrays are bounded.
    venues = (
        transitions.groupBy("venue_id", "provider")
        .agg(collect_list("minute").alias("switches"))
        .groupBy("venue_id")
        .agg(collect_list(struct("provider", "switches")).alias("reports"))
        .withColumn("cuts", sort_array(array_distinct(flatten("reports.switches"))))
    )

    def is_open(schedule: Column) -> Column:
        return (
            size(
                F.filter(
                    schedule.switches, lambda minute: minute <= col("start_minute")
                )
            )
            % 2
            == 1
        )

    return (
        venues.select("*", posexplode("cuts").alias("pos", "start_minute"))
        .select(
            "venue_id",
            "start_minute",
            get("cuts", col("pos") + 1).alias("end_minute"),
            sort_array(F.filter("reports", is_open).provider).alias("open_providers"),
            size("reports").alias("reporting"),
        )
        .filter(size("open_providers") > 0)
        .withColumn("majority", size("open_providers") * 2 > col("reporting"))
    )


def calibrate_provider_ratings(
    spark: SparkSession, data_dir: str, baseline: str = "google_restaurant"
) -> DataFrame:
    """Fit a linear regression that maps each provider's ratings onto the ``baseline`` provider's scale."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    join_key = ["latitude", "longitude"]
    rated = restaurants.filter(geo.has_coordinates() & (col("rating") > 0))
    latest = rated.groupBy("provider", *join_key).agg(max_by("rating", "id").alias("x"))
    is_baseline = col("provider") == baseline
    pairs = latest.filter(~is_baseline).join(
        latest.filter(is_baseline).select(*join_key, col("x").alias("y")), join_key
    )
    has_variance = F.min("x") < F.max("x")
    residual_sum_squares = regr_syy("y", "x") - regr_slope("y", "x") * regr_sxy(
        "y", "x"
    )
    return pairs.groupBy("provider").agg(
        count("*").alias("pairs"),
        when(has_variance, regr_slope("y", "x")).alias("slope"),
        when(has_variance, regr_intercept("y", "x")).alias("intercept"),
        when(
            has_variance, sqrt(greatest(residual_sum_squares, lit(0.0)) / count("*"))
        ).alias("rmse"),
    )


def build_venue_profiles(
    restaurants: DataFrame, menu: DataFrame, survivors: DataFrame
) -> DataFrame:
    """Aggregate each venue's rows into one profile. ``survivors`` maps every ``id`` to its ``survivor_id``."""

    def get_latest_non_blank(name: str) -> Column:
        return max_by(name, when(text.has_content(name), col("id"))).alias(name)

    def tag_values(column: str) -> Column:
        tag = lit(column).alias("kind")
        return transform(
            strict_json.parse_string_array(column),
            lambda value: struct(tag, value.alias("value")),
        )

    venue_rows = restaurants.join(survivors, "id")
    base_profiles = venue_rows.groupBy("survivor_id").agg(
        *map(get_latest_non_blank, ("name", "address", "description")),
        sort_array(collect_set("provider")).alias("providers"),
        F.max("scraping_date").alias("last_seen"),
    )
    venue_menu = lookup_join(
        menu,
        survivors.withColumnRenamed("id", "restaurant_id"),
        "restaurant_id",
        "inner",
    )
    dishes = venue_menu.select(
        "survivor_id",
        lit("dishes").alias("kind"),
        text.label_key("name").alias("value"),
    )
    tagged_values = venue_rows.select(
        "survivor_id", inline(concat(tag_values("types"), tag_values("images")))
    ).union(dishes)
    # distinct() first spreads the values across partitions, so each venue's task only has to sum partial counts.
    value_summaries = (
        tagged_values.distinct()
        .groupBy("survivor_id")
        .agg(
            sort_array(collect_list(when(col("kind") == "types", col("value")))).alias(
                "types"
            ),
            count_if((col("kind") == "images") & (col("value") != "")).alias("images"),
            count_if((col("kind") == "dishes") & col("value").isNotNull()).alias(
                "dishes"
            ),
        )
    )
    return base_profiles.join(value_summaries, "survivor_id", "left").select(
        col("survivor_id").alias("id"),
        "name",
        "address",
        "description",
        "providers",
        coalesce("types", array()).alias("types"),
        coalesce("images", lit(0)).alias("images"),
        coalesce("dishes", lit(0)).alias("dishes"),
        "last_seen",
    )


def count_provider_overlap(restaurants: DataFrame, survivors: DataFrame) -> DataFrame:
    """For each ordered pair of providers, count the venues they share and those exclusive to the first."""
    provider_set = sort_array(collect_set("provider")).alias("line_up")
    venues = (
        restaurants.select("id", "provider")
        .join(survivors, "id")
        .groupBy("survivor_id")
        .agg(provider_set)
    )
    # Generate pairs per combination of providers, not per venue. Add the set of all providers with a
    # count of zero so that pairs with no shared venues also appear.
    combinations = (
        venues.groupBy("line_up")
        .count()
        .unionByName(restaurants.agg(provider_set).withColumn("count", lit(0)))
    )
    pairs = combinations.withColumn("provider", explode("line_up")).withColumn(
        "other_provider", explode("line_up")
    )
    counts = pairs.groupBy("provider", "other_provider").agg(
        F.sum("count").alias("shared"),
        F.sum(when(size("line_up") == 1, col("count")).otherwise(0)).alias("alone"),
    )
    # A provider's overlap with itself equals its total venue count.
    provider_window = Window.partitionBy("provider")
    other_window = Window.partitionBy("other_provider")
    totals = counts.withColumns(
        {
            "venues": F.max("shared").over(provider_window),
            "exclusive": F.max("alone").over(provider_window),
            "other": F.max("shared").over(other_window),
        }
    )
    return totals.filter(col("provider") != col("other_provider")).select(
        "provider",
        "other_provider",
        "venues",
        "shared",
        "exclusive",
        (col("shared") / (col("venues") + col("other") - col("shared"))).alias(
            "jaccard"
        ),
    )
