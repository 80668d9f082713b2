"""Data quality checks and cleaning jobs for the stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    flatten,
    forall,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from venuelake.functions import geo, hours, strict_json, text
from venuelake.functions.columns import let
from venuelake.operators.relational import lookup_join
from venuelake.schemas import SCHEMAS
from venuelake.sources.workspace import new_staging_path

# Each table's JSON columns and their expected top-level types (None allows any type).
JSON_RULES = {
    "restaurants": {"open_closed_time": None, "images": "list", "types": "list"},
    "menu_items": {"images": "list"},
}


def audit_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that hours are valid JSON and that images and types are JSON arrays, and write out the failing rows."""
    tables = {
        name: spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
        for name in JSON_RULES
    }
    return audit_json(tables, new_staging_path(spark, "json-failures"))


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referential integrity violations between restaurants, menu items and ratings."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    ratings = spark.read.schema(SCHEMAS["rating_log"]).parquet(
        f"{data_dir}/rating_log.parquet"
    )
    key_columns = [col("id").alias("row_id"), "restaurant_id", "restaurant_uuid"]
    menu_refs = menu.select(lit("menu").alias("kind"), *key_columns)
    children = menu_refs.union(
        ratings.select(lit("rating").alias("kind"), *key_columns)
    )
    parents = restaurants.select(
        col("id").alias("restaurant_id"), "uuid", lit(True).alias("found")
    )
    violations = lookup_join(children, parents, "restaurant_id").filter(
        col("found").isNull() | ~col("uuid").eqNullSafe(col("restaurant_uuid"))
    )
    unrated = parents.join(
        ratings.select("restaurant_id").distinct(), "restaurant_id", "left_anti"
    )
    rule = concat(
        "kind", when(col("found"), "_stale_uuid").otherwise("_without_parent")
    )
    return violations.select(rule.alias("rule"), "row_id", "restaurant_id").union(
        unrated.select(
            lit("restaurant_without_rating"),
            col("restaurant_id").alias("row_id"),
            "restaurant_id",
        )
    )


def provider_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure restaurant field completeness per provider and scraping date.

    A sudden drop indicates a broken spider.
    """
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )

    def has_non_empty_element(column: str) -> Column:
        return exists(strict_json.parse_string_array(column), lambda value: value != "")

    completeness_checks = {
        "with_name": text.has_content("name"),
        "with_address": text.has_content("address"),
        "with_description": text.has_content("description"),
        "with_rating": col("rating") > 0,
        "with_point": geo.has_coordinates(),
        "with_types": has_non_empty_element("types"),
        "with_images": has_non_empty_element("images"),
        "with_hours": size(
            strict_json.read("open_closed_time", {"*": strict_json.NOT_NULL})
        )
        > 0,
    }
    return restaurants.groupBy("provider", "scraping_date").agg(
        count("*").alias("loads"),
        count_distinct("uuid").alias("distinct_uuids"),
        *(
            count(when(condition, 1)).alias(name)
            for name, condition in completeness_checks.items()
        ),
    )


def encode_json_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode stored lists and opening hours as normalized, valid JSON for export."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    encoded = normalize_json_columns(restaurants)
    return encoded.select("id", "types", "images", "open_closed_time")


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML markup from restaurant descriptions."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    return restaurants.select("id", text.html_to_text("description").alias("text"))


def squash_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace and line breaks in restaurant names, addresses and descriptions."""
    columns = ["name", "address", "description"]
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    restaurants = restaurants.select("id", *columns)
    return restaurants.withColumns(
        {name: text.squash_whitespace(name) for name in columns}
    )


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in menu item names and descriptions."""
    columns = ["name", "description"]
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    original = menu.select("id", *columns, array(*columns).alias("before"))
    repaired = original.withColumns(
        {name: text.repair_encoding(name) for name in columns}
    )
    return repaired.withColumn("repaired", array(*columns) != col("before")).drop(
        "before"
    )


def audit_json(tables: Mapping[str, DataFrame], report_path: str) -> DataFrame:
    """Write invalid JSON values with their id and failed rule to a new directory, and return a per-column summary."""
    failures = json_failures(tables)
    failures.write.parquet(report_path)
    return summarize_json_failures(
        tables, failures.sparkSession.read.schema(failures.schema).parquet(report_path)
    )


def json_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per value that fails a validation ``rule``: ``null``, ``malformed`` or ``wrong_type``."""

    def validate_column(column: str, expected_type: str | None) -> Column:
        def get_failed_rule(actual_type: Column) -> Column:
            failed_rule = when(col(column).isNull(), "null").when(
                actual_type.isNull(), "malformed"
            )
            return (
                failed_rule.when(actual_type != expected_type, "wrong_type")
                if expected_type
                else failed_rule
            )

        rule = let(strict_json.shape(column), get_failed_rule)
        return struct(
            lit(column).alias("column_name"),
            rule.alias("rule"),
            col(column).alias("text"),
        )

    def validate_table(name: str) -> DataFrame:
        checks = array(
            *(
                validate_column(column, json_type)
                for column, json_type in JSON_RULES[name].items()
            )
        )
        return tables[name].select(lit(name).alias("table_name"), "id", inline(checks))

    return reduce(DataFrame.union, map(validate_table, tables)).filter(
        col("rule").isNotNull()
    )


def summarize_json_failures(
    tables: Mapping[str, DataFrame], failures: DataFrame
) -> DataFrame:
    """Return failure counts by rule and a ``passed`` flag for each validated column, even if its table is empty."""
    totals = (
        df.agg(count("*").alias("total")).select(
            lit(name).alias("table_name"),
            explode(lit(list(JSON_RULES[name]))).alias("column_name"),
            "total",
        )
        for name, df in tables.items()
    )
    rule = col("rule")
    return (
        reduce(DataFrame.union, totals)
        .unionByName(failures, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            F.max("total").alias("total"),
            count_if(rule == "null").alias("nulls"),
            count_if(rule == "malformed").alias("malformed"),
            count_if(rule == "wrong_type").alias("wrong_type"),
            F.min("id").alias("first_bad_id"),
            (count(rule) == 0).alias("passed"),
        )
    )


def normalize_json_columns(restaurants: DataFrame) -> DataFrame:
    """Rewrite lists and hours as compact, valid JSON with the days in order. Invalid values become null."""

    def has_no_nulls(strings: Column) -> Column:
        return forall(strings, isnotnull)

    def encode_list(parsed: Column) -> Column:
        return when(
            (parsed["shape"] == "list") & has_no_nulls(parsed["value"]),
            to_json(parsed["value"]),
        )

    def encode_hours(days: Column) -> Column:
        return when(
            has_no_nulls(flatten(days.shifts)),
            hours.week_to_json(hours.build_week_keep_last(days)),
        )

    json_lists = {
        name: let(strict_json.parse(name, [strict_json.STRING]), encode_list)
        for name in ("types", "images")
    }
    json_hours = let(hours.parse_stored_days("open_closed_time"), encode_hours)
    return restaurants.withColumns({**json_lists, "open_closed_time": json_hours})
