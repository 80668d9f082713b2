"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.expected import QUERIES
from venuelake.operators.captures import (
    CurrentCaptureFilter,
    classify,
    to_pages,
    with_validation_error,
)
from venuelake.schemas import SCHEMAS

SINGLE_PASS_QUERIES = [
    "listing_links",
    "missing_pages",
    "attach_details",
    "collect_galleries",
    "tripadvisor_hours",
]
PAIRWISE_QUERIES = [
    "nearby_duplicates",
    "nearest_restaurants",
    "provider_overlap",
    "frequent_dishes",
    "menu_changes",
]


@pytest.fixture
def plan_of(spark, small_data_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffles_of(spark, small_data_dir, settings, capsys, monkeypatch):
    """Return a function that lists the columns of each shuffle in a query's writes, with auto-broadcast disabled."""

    def explain_and_write(writer, *args, original=DataFrameWriter.parquet):
        writer._df.explain("formatted")
        original(writer, *args)

    def get_shuffle_columns(name: str) -> list[set[str]]:
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            QUERIES[name](spark, small_data_dir)
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


def operators(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize("max_words", [2**20, 1])
@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_pages_are_parsed_once_and_bodies_are_never_shuffled(
    plan_of, settings, monkeypatch, name, max_words
):
    monkeypatch.setattr("venuelake.operators.captures.MAX_BITMAP_WORDS", max_words)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(name)
    # One scan reads the bodies and one builds the bitmap. Additional scans count the fetches of unparsed pages,
    # or verify matches when the bitmap wraps around.
    expected_scans = (
        2 + (name not in ("listing_links", "tripadvisor_hours")) + (max_words == 1)
    )
    assert (
        operators(plan).count("Scan"),
        operators(plan).count("ArrowEvalPython"),
    ) == (expected_scans, 1)
    assert not re.search(r"\) (Sort\w*|\w*Exchange)\nInput .*body#", plan)


@pytest.mark.parametrize(("max_words", "n_parsed"), [(2**20, 8), (1, 11)])
def test_bitmap_filter_skips_parsing_superseded_captures_without_changing_results(
    spark, monkeypatch, max_words, n_parsed
):
    monkeypatch.setattr("venuelake.operators.captures.MAX_BITMAP_WORDS", max_words)
    captures = refetched_captures(spark, [*range(-4, 4), *range(65, 73)])
    parsed_rows = []

    def spy_parse(df):
        parsed_rows.extend(df.collect())
        return df.withColumn("echo", col("capture_id"))

    pages = CurrentCaptureFilter(captures).parse(spy_parse).collect()
    assert (
        sorted(page.echo for page in pages) == [-3, -1, 1, 3, 66, 68, 70, 72]
        and len(parsed_rows) == n_parsed
    )


def refetched_captures(spark, ids: list[int]):
    """Create a captures DataFrame in which each page is fetched twice."""
    defaults = {
        "run_id": 1,
        "provider": "grubhub",
        "kind": "suggest",
        "page_no": 1,
        "status": 200,
        "body": "[]",
    }
    rows = [
        {**defaults, "capture_id": capture_id, "entity_key": str(i // 2)}
        for i, capture_id in enumerate(ids)
    ]
    return spark.createDataFrame(rows, SCHEMAS["captures"])


@pytest.mark.parametrize(("max_words", "shuffles_bodies"), [(100, False), (2, True)])
def test_superseded_captures_are_marked_without_sorting_bodies(
    spark, settings, capsys, monkeypatch, max_words, shuffles_bodies
):
    monkeypatch.setattr("venuelake.operators.captures.MAX_BITMAP_WORDS", max_words)
    # These IDs fall on or near bitmap word boundaries.
    ids = [
        -40_000,
        -64,
        -63,
        -1,
        0,
        1,
        62,
        63,
        64,
        65,
        127,
        128,
        65_537,
        65_538,
        2**62,
        2**62 + 1,
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified_df = classify(refetched_captures(spark, ids))
        classified_df.explain("formatted")
        assert [row.state for row in sorted(classified_df.collect())] == [
            "superseded",
            "ok",
        ] * 8
    plan = capsys.readouterr().out
    assert not re.search(r"\) Sort\w*\nInput .*body#", plan)
    assert bool(re.search(r"\) Exchange\nInput .*body#", plan)) == shuffles_bodies


@pytest.mark.parametrize("name", PAIRWISE_QUERIES)
def test_pairwise_queries_avoid_cartesian_and_nested_loop_joins(plan_of, name):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        operators(plan_of(name))
    )


def test_page_filters_are_pushed_down_and_refetches_are_aggregated_before_shuffle(
    spark, plan_of, capsys
):
    plan = plan_of("yelp_hours")
    assert re.search(
        r"PushedFilters: .*EqualTo\(provider,yelp_com\), EqualTo\(kind,detail\)", plan
    )
    to_pages(with_validation_error(refetched_captures(spark, [1, 2]))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    (exchange_input,) = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\(provider", plan
    )
    assert "partial_max(" in plan and "body#" not in exchange_input


def test_rankings_apply_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_rated_by_type")


def test_full_rows_are_shuffled_once_per_merge_and_once_per_retraction(shuffles_of):
    shuffles = shuffles_of("retract_loads")
    for table_specific_columns in (
        {"open_closed_time"},
        {"description", "restaurant_uuid"},
        {"created_at"},
    ):
        assert sum(table_specific_columns <= columns for columns in shuffles) == 3
