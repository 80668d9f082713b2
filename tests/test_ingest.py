"""Tests for the additional tables that ingestion writes, and for its failure recovery and idempotency."""

import json
from datetime import datetime

import pyarrow.parquet as pq

from tests.brute_force import pages
from tests.brute_force import values as v
from tests.brute_force.crawl import Crawl
from tests.helpers import (
    capture,
    column,
    collect_tables,
    parquet_files,
    collect_rows,
    stored,
    table,
    write_tables,
)
from venuelake.jobs import crawls, ingestion
from venuelake.jobs.pages import extract_restaurants, flatten_json, ubereats_menu
from venuelake.schemas import CATALOG_TABLES, SCHEMAS

LOADED_AT = datetime(2024, 3, 10, 2, 30)
ALL_TABLES = (*CATALOG_TABLES, "capture_quarantine", "orphan_menu_items")


def listing(*keys):
    address = {
        "street_address": "1 Oak",
        "address_locality": "Elm",
        "address_region": "XA",
        "postal_code": "1",
    }
    return {
        "results": [
            {"restaurant_id": key, "name": f"Diner\\ {key}", "address": address}
            for key in keys
        ]
    }


def detail(*parent_uuids):
    items = [
        {"id": f"dish {n}", "restaurant_id": uuid, "name": "Soup"}
        for n, uuid in enumerate(parent_uuids)
    ]
    return {
        "restaurant_availability": {
            "available_hours": [{"day_of_week": 7, "time_ranges": ["15:00-03:30"]}]
        },
        "restaurant": {"menu_category_list": [{"menu_item_list": items}]},
    }


CAPTURES = [
    capture(
        1, "grubhub", "listing", "Elm", listing("new", "old", "new", "late", "cut")
    ),
    capture(2, "grubhub", "detail", "new", detail("stale")),
    capture(3, "grubhub", "detail", "new", detail("new", "nobody", "old")),
    capture(4, "grubhub", "detail", "new", "", status=500),
    capture(5, "grubhub", "detail", "old", detail()),
    # Intentionally truncated JSON.
    capture(6, "grubhub", "detail", "cut", '{"restaurant": '),
    capture(7, "yelp_com", "detail", "other provider", "", status=503),
]


def test_ingestion_writes_all_tables_exactly_once_across_failures_and_reruns(
    spark, catalog, tmp_path, stop_at_commit
):
    input_dir = write_tables(
        tmp_path / "data",
        restaurants=[{"id": 4, "uuid": "old"}],
        menu_items=[{"id": 70}],
        rating_log=[{"id": 30, "restaurant_id": 9}],
        geocodes=[
            {"address": "1 Oak Elm, XA 1", "rank": 1, "latitude": 1.0, "longitude": 2.0}
        ],
    )
    catalog.adopt(input_dir, [*CATALOG_TABLES, "geocodes"])

    def run_ingestion(captures):
        ingestion.ingest(
            catalog, table(spark, "captures", captures), ["grubhub"], LOADED_AT
        )
        return collect_tables(catalog, ALL_TABLES)

    with stop_at_commit():
        run_ingestion(CAPTURES)
    tables = run_ingestion(CAPTURES)

    _, new, reloaded = tables["restaurants"]
    assert (new["id"], new["name"], reloaded["id"], reloaded["uuid"]) == (
        10,
        "Diner new",
        11,
        "old",
    )
    assert (new["location"], new["images"]) == ({"x": 1.0, "y": 2.0}, '[""]')
    assert new["open_closed_time"] == '{"Sunday":"10am - 10:30PM"}'
    assert [(row["id"], row["restaurant_id"]) for row in tables["menu_items"][1:]] == [
        (71, 10),
        (72, 4),
    ]
    log_rows = [
        (row["id"], row["restaurant_id"], row["uuid"], row["created_at"])
        for row in tables["rating_log"][1:]
    ]
    assert log_rows == [
        (31, 10, v.content_key("new"), LOADED_AT),
        (32, 11, v.content_key("old"), LOADED_AT),
    ]
    assert [row["restaurant_uuid"] for row in tables["orphan_menu_items"]] == ["nobody"]
    assert sorted(
        (row["capture_id"], row["entity_key"], row["reason"])
        for row in tables["capture_quarantine"]
    ) == [
        (1, "cut", "malformed"),
        (1, "late", "no_detail"),
        (1, "new", "repeat"),
        (4, "new", "http_error"),
        (6, "cut", "malformed"),
    ]

    updated_tables = run_ingestion(
        [*CAPTURES, capture(8, "grubhub", "detail", "late", detail("late"))]
    )
    assert {
        name: rows[: len(tables[name])] for name, rows in updated_tables.items()
    } == tables
    added_ids = {
        name: [row["id"] for row in rows[len(tables[name]) :]]
        for name, rows in updated_tables.items()
    }
    assert list(added_ids.values()) == [[12], [73], [33], [], []]


def test_dry_run_matches_loaded_rows_and_detail_page_hours(spark, data_dir):
    crawl = Crawl(data_dir)
    jobs = (
        crawl.ingest_google,
        crawl.ingest_grubhub,
        crawl.ingest_tripadvisor,
        crawl.ingest_ubereats,
        crawl.ingest_yelp,
    )
    loaded_keys = sorted(
        (row["capture_id"], row.get("pos", 0)) for job in jobs for row in job()
    )
    extracted_rows = collect_rows(extract_restaurants(spark, data_dir))
    accepted_rows = [row for row in extracted_rows if row["reason"] is None]
    assert (
        sorted((row["capture_id"], row["pos"]) for row in accepted_rows) == loaded_keys
    )
    assert {"shop", "no_detail", "gallery_incomplete"} < {
        row["reason"] for row in extracted_rows
    }

    current_ids = {
        row["capture_id"] for row in crawl.classify_captures() if row["state"] == "ok"
    }
    details = [
        c
        for c in stored(data_dir, "captures")
        if c["kind"] == "detail" and c["capture_id"] in current_ids
    ]
    hours_by_page = {
        (c["provider"], c["run_id"], c["entity_key"]): pages.hours(c) for c in details
    }
    for row in accepted_rows:
        weekly_hours = hours_by_page[row["provider"], row["run_id"], row["entity_key"]]
        expected = [
            (day, shifts[0] if len(shifts) == 1 else shifts)
            for day, shifts in weekly_hours.items()
        ]
        assert list(json.loads(row["open_closed_time"]).items()) == expected


def test_menu_item_joins_to_new_parent_on_stored_uuid(spark, catalog):
    captures = [capture(1, "grubhub", "listing", "Elm", listing("a\\b"))]
    captures.append(capture(2, "grubhub", "detail", "a\\b", detail("a\\b", "ab")))
    ingestion.ingest(catalog, table(spark, "captures", captures), ["grubhub"])
    assert catalog.read("menu_items").select(
        "restaurant_uuid", "restaurant_id"
    ).collect() == [("ab", 1)]


def test_incremental_ingestion_reads_bodies_only_for_new_runs(spark, catalog, tmp_path):
    def make_captures(run_id: int) -> list[dict]:
        run_pages = [
            ("listing", "Elm", listing(str(run_id))),
            ("detail", str(run_id), detail()),
        ]
        return [
            capture(10 * run_id + n, "grubhub", *page, run_id=run_id)
            for n, page in enumerate(run_pages)
        ]

    def ingest_runs(*run_ids: int) -> None:
        captures_df = table(
            spark,
            "captures",
            [row for run_id in run_ids for row in make_captures(run_id)],
        )
        crawls.write_partitioned_by_run(captures_df, str(tmp_path / "store"))
        ingestion.ingest(
            catalog,
            spark.read.schema(SCHEMAS["captures"]).parquet(str(tmp_path / "store")),
            ["grubhub"],
        )

    ingest_runs(2)
    # Intentionally make the old run's bodies unreadable. Its ID is between the new runs, so only the join can prune it.
    for file in parquet_files(str(tmp_path / "store")):
        arrow_table = pq.ParquetFile(file).read()
        pq.write_table(
            arrow_table.drop_columns("body").append_column(
                "body", arrow_table["capture_id"]
            ),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink()
    ingest_runs(1, 2, 3)
    assert column(catalog.read("restaurants"), "uuid") == ["2", "1", "3"]


def test_extracts_menu_from_21_million_character_query_state(spark, tmp_path):
    section = {
        "payload": {
            "standardItemsPayload": {"catalogItems": [{"uuid": "u", "title": "Soup"}]}
        }
    }
    query = {
        "queryHash": "getStoreV1",
        "state": {"data": {"catalogSectionsMap": {"a": [section]}}},
    }
    state = json.dumps({"padding": "x" * 21_000_000, "queries": [query]})
    page = f'<main id="main-content"><script>{{}}</script></main><script id="__REACT_QUERY_STATE__">{state}</script>'
    input_dir = write_tables(
        tmp_path / "data", captures=[capture(1, "ubereats", "detail", "store", page)]
    )
    assert [row["name"] for row in collect_rows(ubereats_menu(spark, input_dir))] == [
        "Soup"
    ]


def test_flatten_json_handles_40_000_nesting_levels(spark, tmp_path):
    # All but the first two bodies are intentionally malformed.
    bodies = [
        '{"a":[' * 20_000 + "1.50" + "]}" * 20_000,
        '{"a": [1], "]": [[]], "a": {"b": "["}}',
    ]
    bodies += ["[1]]", "[1][2]", "[1] [", "[[1]", '{"a": [1}]', "[[1] [2]]", '["1]']
    captures = [
        capture(n, "grubhub", "detail", str(n), body) for n, body in enumerate(bodies)
    ]
    actual = collect_rows(
        flatten_json(spark, write_tables(tmp_path / "data", captures=captures))
    )
    assert sorted(tuple(row.values()) for row in actual) == [
        (0, ".".join(["a.0"] * 20_000), "1.50"),
        (1, "a.b", "["),
    ]


def test_flatten_json_returns_same_leaves_at_any_depth(spark, tmp_path):
    # Covers duplicate keys, colliding paths, and strings that look like other JSON values.
    document = r"""{"a.0": 1, "a": [2], "b": {"c": 1}, "b.d": 3, "b": {"d": 1E2, "": null},
        "=": ["=1", "[1]", "", true, {}, "\"\u00e9", "\ud800"]}"""
    leaves = {
        "a.0": "2",
        "b.d": "1E2",
        "b.": None,
        "=.0": "=1",
        "=.1": "[1]",
        "=.2": "",
        "=.3": "true",
    }
    leaves |= {"=.5": '"é', "=.6": "?"}
    depths = (0, 29, 31, 2000)
    captures = [
        capture(n, "grubhub", "detail", str(n), "[" * n + document + "]" * n)
        for n in depths
    ]
    actual = collect_rows(
        flatten_json(spark, write_tables(tmp_path / "data", captures=captures))
    )
    expected = [
        (depth, "0." * depth + path, value)
        for depth in depths
        for path, value in leaves.items()
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)
