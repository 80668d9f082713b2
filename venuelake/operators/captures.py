"""Validate captures (fetch attempts), deduplicate them into pages and parse their contents.

A *page* groups all captures for one provider, run, kind, entity and page number. Its *current*
capture is the latest valid one. A narrow aggregate finds its id, and a bitmap of those ids then filters
the scan. Bodies are parsed map-side and never shuffled.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cache, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from venuelake.functions import html_fields, strict_json
from venuelake.operators.relational import with_computed_column
from venuelake.providers import PROVIDERS, grubhub, yelp
from venuelake.providers.base import PAGE_FIELD_TYPES, PageReader
from venuelake.session import run_concurrently
from venuelake.sources.files import repartition_small_scan
from venuelake.sources.workspace import materialize_with_count

PAGE_KEY = ("provider", "run_id", "kind", "entity_key", "chain", "page_no")
ENTITY_KEY = ("provider", "run_id", "entity_key")
SEARCH_KINDS = ("suggest", "geocode", "listing")
KINDS = (*SEARCH_KINDS, "detail", "photos", "menu")

# Each bitmap word covers 64 consecutive ids, so this allows a 256 MB broadcast for half a billion captures.
MAX_BITMAP_WORDS = 2**23


@cache
def fault() -> Column:
    """Return a capture's validation error (``blocked``, ``no_answer``, ``http_error``, ``empty``), or null if valid."""
    status, body = col("status"), col("body")
    return (
        when(
            (col("provider") == yelp.PROVIDER.name) & yelp.is_blocked(status, body),
            "blocked",
        )
        .when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(body.isNull() | (body == ""), "empty")
    )


def with_validation_error(captures: DataFrame) -> DataFrame:
    """Add the ``fault`` column and null out the ``PAGE_KEY`` columns that do not apply to a capture's kind."""
    return _with_page_key(captures).withColumn("fault", fault())


def _with_page_key(captures: DataFrame) -> DataFrame:
    kind = col("kind")
    chain = when(kind.isin(*SEARCH_KINDS), col("chain"))
    page_no = when(kind != "detail", col("page_no"))
    return captures.withColumns({"chain": chain, "page_no": page_no})


def select_readers(
    fields: Collection[str],
    providers: Iterable[str] = PROVIDERS,
    kinds: Collection[str] = KINDS,
) -> list[PageReader]:
    """Return the readers for the given providers and page kinds that extract any of ``fields``."""
    return [
        reader_cls(name)
        for name in providers
        for reader_cls in PROVIDERS[name].readers
        if reader_cls.kind in kinds
        and any(hasattr(reader_cls, field) for field in fields)
    ]


def build_content_parser(
    spark: SparkSession, fields: Sequence[str], readers: Sequence[PageReader]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds one column per page field, parsing each ``body`` only once.

    A field is null if the row has no body or no reader extracts that field for it.
    """
    has_body = isnotnull("body")

    def build_exprs(reader: PageReader) -> dict[str, Column]:
        reader_fields = (field for field in fields if hasattr(reader, field))
        field_exprs = {
            field: when(has_body & reader.applies, getattr(reader, field)())
            for field in reader_fields
        }
        return field_exprs | {
            doc.column: when(reader.applies, doc.parsed())
            for doc in reader.used_documents
        }

    # Building these expressions takes thousands of JVM calls, so process the readers concurrently.
    reader_exprs = run_concurrently(
        spark, *(partial(build_exprs, reader) for reader in readers)
    )
    document_exprs = {
        name: expr
        for exprs in reader_exprs
        for name, expr in exprs.items()
        if name not in fields
    }
    field_exprs = [
        coalesce(
            *(exprs[name] for exprs in reader_exprs if name in exprs),
            lit(None).cast(PAGE_FIELD_TYPES[name]),
        ).alias(name)
        for name in fields
    ]
    html_exprs = {}
    if html_readers := [reader for reader in readers if reader.used_selectors]:
        layout = when(
            has_body,
            coalesce(*(when(reader.applies, reader.key) for reader in html_readers)),
        )
        html = when(_any_applies(html_readers), col("body"))
        selectors = {reader.key: reader.used_selectors for reader in html_readers}
        html_exprs["_html"] = html_fields.select_by_layout(layout, html, selectors)

    def parse(df: DataFrame) -> DataFrame:
        parsed_df = df.withColumns(html_exprs)
        # The analyzer traverses a whole projection once per nesting level, so give each document its own projection.
        for name, expr in document_exprs.items():
            parsed_df = parsed_df.withColumn(name, expr)
        return with_computed_column(
            parsed_df, "_contents", struct(*field_exprs)
        ).select(*df.columns, "_contents.*")

    return parse


def _any_applies(readers: Sequence[PageReader]) -> Column:
    return reduce(or_, (reader.applies for reader in readers), lit(False))


def to_pages(
    captures: DataFrame, *aggregations: Column, split_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate :func:`with_validation_error` output to one row per page, with its current ``capture_id``, if any."""
    current_id = F.max(when(col("fault").isNull(), col("capture_id")))
    grouped = captures.groupBy(*PAGE_KEY, *split_by)
    return grouped.agg(
        count("*").alias("attempts"), current_id.alias("capture_id"), *aggregations
    )


class CurrentCaptureFilter:
    """A scan filter that keeps the current capture of each page.

    Uses a bitmap of ids, broadcast as a table of 64-bit words. Above ``MAX_BITMAP_WORDS`` words, the bitmap
    wraps around and is no longer ``exact``: some superseded captures pass as false positives.
    """

    def __init__(self, captures: DataFrame, pages: DataFrame | None = None):
        self.captures = captures
        self.pages = (
            to_pages(with_validation_error(captures)) if pages is None else pages
        )
        self._ids = self.pages.select("capture_id").filter(
            col("capture_id").isNotNull()
        )
        self._word_no = shiftright("capture_id", 6)
        self._bit = call_function(
            "shiftleft",
            lit(1).cast("long"),
            col("capture_id").bitwiseAND(63).cast("int"),
        )
        bitmap_df = self._ids.groupBy(self._word_no.alias("word_no")).agg(
            bit_or(self._bit).alias("bits")
        )
        bitmap_df, word_count = materialize_with_count(bitmap_df)
        self.exact = word_count <= MAX_BITMAP_WORDS
        if not self.exact:
            self._word_no, wrapped_index = (
                pmod(index, lit(MAX_BITMAP_WORDS))
                for index in (self._word_no, "word_no")
            )
            bitmap_df = bitmap_df.groupBy(wrapped_index.alias("word_no")).agg(
                bit_or("bits").alias("bits")
            )
        self._words = broadcast(bitmap_df)

    def parse(self, parser: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Parse the current captures, returning their ``PAGE_KEY``, id, URLs and the columns added by ``parser``.

        False positives from an inexact bitmap are parsed too, then removed by a join after the bodies are dropped.
        """
        candidates_df = self._tested(self.captures.filter(col("status") == 200)).filter(
            col("is_current")
        )
        parsed_df = parser(_with_page_key(candidates_df))
        added_columns = (
            name for name in parsed_df.columns if name not in candidates_df.columns
        )
        parsed_df = parsed_df.select(
            *PAGE_KEY, "capture_id", "url", "final_url", *added_columns
        )
        # Use an inner join because the optimizer would push a semi join below the parsing step.
        return (
            parsed_df
            if self.exact
            else parsed_df.join(self._ids.hint("merge"), "capture_id")
        )

    def mark(self) -> DataFrame:
        """Add ``is_current`` to all captures; it is meaningful for valid ones. An inexact bitmap requires a shuffle."""
        if self.exact:
            return self._tested(self.captures)
        current_ids_df = self._ids.withColumn("is_current", lit(True)).hint(
            "shuffle_hash"
        )
        return self.captures.join(current_ids_df, "capture_id", "left")

    def _tested(self, captures: DataFrame) -> DataFrame:
        joined_df = repartition_small_scan(captures, "capture_id").join(
            self._words, self._word_no == col("word_no"), "left"
        )
        return joined_df.select(
            *captures.columns,
            (col("bits").bitwiseAND(self._bit) != 0).alias("is_current"),
        )


def read_pages(
    captures: DataFrame,
    fields: Sequence[str],
    providers: Iterable[str] = PROVIDERS,
    kinds: Collection[str] = KINDS,
    with_lost: bool = False,
) -> DataFrame:
    """Return the current captures that provide any of ``fields``, with the parsed fields in place of their bodies.

    The filter on provider and kind is pushed down to the scan. ``with_lost`` also includes pages that have
    no valid capture, with their ``attempts`` count and nulls in the other non-key columns.
    """
    spark = captures.sparkSession
    readers = select_readers(fields, providers, kinds)
    filtered_df = captures.filter(_any_applies(readers))
    capture_filter, parser = run_concurrently(
        spark,
        lambda: CurrentCaptureFilter(filtered_df),
        lambda: build_content_parser(spark, fields, readers),
    )
    parsed_df = capture_filter.parse(parser)
    failed_pages_df = capture_filter.pages.filter(isnull("capture_id"))
    return (
        parsed_df.unionByName(failed_pages_df, allowMissingColumns=True)
        if with_lost
        else parsed_df
    )


def classify(captures: DataFrame) -> DataFrame:
    """Add ``state`` to every capture: its validation error, ``superseded``, ``malformed`` or ``ok``."""
    capture_filter, parser = run_concurrently(
        captures.sparkSession,
        lambda: CurrentCaptureFilter(captures),
        lambda: build_content_parser(
            captures.sparkSession, ["malformed"], select_readers(["malformed"])
        ),
    )
    state = coalesce(fault(), when(col("is_current"), None).otherwise("superseded"))
    states_df = capture_filter.mark().select(*captures.columns, state.alias("state"))

    current_body = when(col("state").isNull(), col("body"))
    masked_df = states_df.withColumns({"original": col("body"), "body": current_body})
    parsed_df = parser(masked_df).withColumn("body", col("original"))
    # Some responses must be JSON even though no reader extracts fields from them.
    must_be_json = col("kind").isin("suggest", "geocode") | (
        col("provider") == grubhub.PROVIDER.name
    )
    is_not_json = coalesce(strict_json.shape("body") == "scalar", lit(True))
    parse_state = when(
        coalesce("malformed", must_be_json & is_not_json), "malformed"
    ).otherwise("ok")
    return parsed_df.select(
        *captures.columns, coalesce("state", parse_state).alias("state")
    )
