"""The spiders' record feed: one JSON object per restaurant or menu item, tagged with its target table."""

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, when

from venuelake.functions import strict_json, text
from venuelake.functions.strict_json import CONTAINER, NUMBER, TEXT, TEXTS, Leaf
from venuelake.operators.relational import with_computed_column, with_row_number

SHEET_KEY = "SHEET"
SHEETS = ("restaurants", "menu_items")
# Maximum number of records per run for each spider.
RUN_LIMITS = {"tripadvisor": 20_000, "yelp_com": 20_000}

# Maps each column name to its payload key and field type.
_FIELDS = {
    "sheet": (SHEET_KEY, TEXT),
    "uuid": ("uuid", TEXT),
    "provider": ("provider", TEXT),
    "name": ("name", TEXT),
    "address": ("address", TEXT),
    "description": ("description", TEXT),
    "rating": ("rating", NUMBER),
    "scraping_date": ("scraping date", TEXT),
    "latitude": ("latitude", NUMBER),
    "longitude": ("longitude", NUMBER),
    "url": ("url", TEXT),
    "types": ("types", TEXTS),
    "images": ("images", TEXTS),
    "open_closed_time": ("open_closed_time", CONTAINER),
    "restaurant_uuid": ("restaurant uuid", TEXT),
    "parent_uuid": ("restaurant_id", TEXT),
    "price": ("price", TEXT),
    "phone_number": ("phone number", TEXT),
}
_SHARED_COLUMNS = ("uuid", "name", "description", "rating", "scraping_date", "images")
RESTAURANT_COLUMNS = (
    *_SHARED_COLUMNS,
    "provider",
    "address",
    "url",
    "types",
    "open_closed_time",
)
MENU_COLUMNS = (*_SHARED_COLUMNS, "restaurant_uuid", "parent_uuid")


def parse(
    records_df: DataFrame,
    columns: Collection[str] = (),
    sheets: Collection[str] | None = None,
) -> DataFrame:
    """Deduplicate and parse records, adding a ``deliveries`` count, ``sheet``, ``uuid`` and the given payload columns.

    ``reason`` is ``bad_json``, ``no_sheet`` or ``no_uuid`` for an invalid record. If ``sheets`` is given,
    only valid records for those tables are returned.
    """
    return _parse(records_df, *_declared_fields(tuple(columns)), sheets)


def parse_members(
    records_df: DataFrame, sheets: Collection[str] | None = None, **readings: Leaf
) -> DataFrame:
    """Parse records like :func:`parse` when the payload schema is not known in advance.

    ``members`` lists every field except the sheet tag as ``(key, value)``; ``value`` has one field per entry
    in ``readings``.
    """
    return _parse(records_df, *_free_fields(**readings), sheets)


# Cached because these expressions are slow to build and a stream reuses them in every micro-batch.
@cache
def _declared_fields(columns: tuple[str, ...]) -> tuple[Column, dict[str, Column]]:
    fields = {name: _FIELDS[name] for name in ("sheet", "uuid", *columns)}
    field_exprs = {
        name: _converted(name, col(f"_record.value.`{key}`"))
        for name, (key, _) in fields.items()
    }
    return strict_json.parse("payload", dict(fields.values())), field_exprs


@cache
def _free_fields(**readings: Leaf) -> tuple[Column, dict[str, Column]]:
    members = col("_record.value")

    def get_text(key: str) -> Column:
        return get(F.filter(members, lambda member: member.key == key), 0)["value"].text

    field_exprs = {
        "sheet": get_text(SHEET_KEY),
        "uuid": get_text("uuid"),
        "members": F.filter(members, lambda member: member.key != SHEET_KEY),
    }
    return (
        strict_json.parse("payload", {"*": strict_json.views(text=TEXT, **readings)}),
        field_exprs,
    )


def _parse(
    df: DataFrame,
    record_expr: Column,
    field_exprs: dict[str, Column],
    sheets: Collection[str] | None,
) -> DataFrame:
    if sheets:
        # Before parsing, drop payloads that contain neither a requested sheet name nor a Unicode-escaped letter.
        df = df.filter(col("payload").rlike("|".join([*sheets, r"\\u00[5-7]"])))
    deduplicated_df = df.groupBy("record_id", "spider", "payload").agg(
        count("*").alias("deliveries")
    )
    parsed_df = with_computed_column(
        deduplicated_df, "_record", record_expr
    ).withColumns(field_exprs)
    rejection_reason = (
        when(~col("_record.shape").eqNullSafe("object"), "bad_json")
        .when(text.null_to_empty("sheet") == "", "no_sheet")
        .when(text.null_to_empty("uuid") == "", "no_uuid")
    )
    validated_df = parsed_df.withColumn("reason", rejection_reason).drop("_record")
    return validated_df.filter(is_valid_for_sheets(*sheets)) if sheets else validated_df


def _converted(name: str, value: Column) -> Column:
    if name == "scraping_date":
        return text.to_date(value)
    if name == "open_closed_time":
        return when(value.startswith("{"), value).otherwise("{}")
    return value


def is_valid_for_sheets(*sheets: str) -> Column:
    """Return whether a parsed record is valid and targets one of the given tables."""
    return col("reason").isNull() & col("sheet").isin(*sheets)


def apply_run_limits(
    records_df: DataFrame, limits: Mapping[str, int] = RUN_LIMITS
) -> DataFrame:
    """Return each record's ``position`` in its spider's run, with ``kept`` true if it is within that spider's limit."""
    distinct_df = records_df.select("record_id", "spider", "run_id").distinct()
    numbered_df = with_row_number(
        distinct_df, "position", ["record_id"], within=["spider", "run_id"]
    )
    limit_checks = (
        when(col("spider") == spider, col("position") <= limit)
        for spider, limit in limits.items()
    )
    return numbered_df.select(
        *distinct_df.columns,
        "position",
        coalesce(*limit_checks, lit(True)).alias("kept"),
    )


def filter_within_run_limits(
    records_df: DataFrame, limits: Mapping[str, int] = RUN_LIMITS
) -> DataFrame:
    """Drop the records that :func:`apply_run_limits` flags as over the limit."""
    return records_df.join(
        apply_run_limits(records_df, limits).filter(~col("kept")),
        "record_id",
        "left_anti",
    )
