"""Tests that run every query against sample, fuzzed and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import EXACT_QUERY_NAMES, QUERIES, expected_rows
from tests.helpers import assert_same_rows, collect_rows, write_tables
from tests.odd_tables import write_fuzzed_tables


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, data_dir, small_data_dir) -> dict[str, str]:
    return {
        "sample": data_dir,
        "odd": write_fuzzed_tables(tmp_path_factory.mktemp("odd"), small_data_dir),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def running(spark, request, folders):
    """Run the selected tests' queries concurrently, since a single query on small data leaves most cores idle."""

    def run_query(tables: str, name: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, folders[tables]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_query_returns_expected_rows(running, folders, tables, name):
    expected = expected_rows(name, folders[tables])
    assert expected
    assert_same_rows(running[tables, name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_input(running, tables, name):
    rows = running[tables, name].result()
    if name == "audit_json_columns":
        assert [(row["total"], row["passed"]) for row in rows] == [(0, True)] * 4
    elif name == "approx_catalog_counts":
        assert [tuple(row.values()) for row in rows] == [(None, None, 0, 0, 0)]
    else:
        assert rows == []
