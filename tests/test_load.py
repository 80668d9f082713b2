"""Tests for the output, failure recovery and idempotency of the record loading jobs."""

import json
from datetime import UTC, date, datetime, timedelta, timezone

import pytest

from tests.brute_force import values as v
from tests.expected import expected_rows
from tests.helpers import (
    assert_same_rows,
    column,
    collect_tables,
    dish,
    create_records_df,
    record,
    restaurant,
    collect_rows,
    stored,
    table,
    write_tables,
)
from venuelake.jobs import loading, merging, quality
from venuelake.jobs.loading import record_rating_history
from venuelake.operators import id_ranges
from venuelake.operators import records as feed
from venuelake.schemas import CATALOG_TABLES


@pytest.fixture
def stocked(catalog, tmp_path):
    restaurants = [
        {"id": 3, "uuid": "old", "name": "Old", "types": "[1]"},
        {"id": 5, "uuid": "old", "name": "Again"},
    ]
    input_dir = write_tables(
        tmp_path / "data",
        restaurants=restaurants,
        menu_items=[{"id": 7, "uuid": "soup"}],
    )
    return catalog.adopt(input_dir, CATALOG_TABLES)


def test_every_record_is_loaded_or_quarantined_exactly_once(
    spark, stocked, stop_at_commit
):
    # The last payload is intentionally malformed.
    payloads = [
        dish("a", "new"),
        restaurant("new", rating="4"),
        dish("b", "new"),
        dish("c", "old"),
        {"SHEET": "x", "uuid": 1},
        "{",
    ]
    with stop_at_commit():
        loading.load(stocked, create_records_df(spark, *payloads))
    loading.load(stocked, create_records_df(spark, *payloads))
    tables = collect_tables(stocked, [*CATALOG_TABLES, "record_quarantine"])
    assert [row["id"] for row in tables["restaurants"]] == [3, 5, 6]
    assert [(row["id"], row["restaurant_id"]) for row in tables["menu_items"]] == [
        (7, None),
        (8, 6),
        (9, 3),
    ]
    assert [
        (row["id"], row["restaurant_id"], row["rating"]) for row in tables["rating_log"]
    ] == [(1, 6, 4.0)]
    assert [
        (row["record_id"], row["reason"], row["payload"])
        for row in tables["record_quarantine"]
    ] == [
        (1, "parent_later", json.dumps(payloads[0])),
        (5, "unknown_sheet", json.dumps(payloads[4])),
        (6, "bad_json", "{"),
    ]

    loading.load(stocked, create_records_df(spark, *payloads))
    assert collect_tables(stocked, tables) == tables

    assert column(loading.replay_orphans(stocked), "restaurant_id") == [6]
    assert loading.replay_orphans(stocked).isEmpty()
    assert column(loading.outcomes(stocked.snapshot()), "id", order="record_id") == [
        10,
        6,
        8,
        9,
        None,
        None,
    ]


def test_id_sequence_continues_from_table_adopted_after_load(spark, catalog, tmp_path):
    loading.load(catalog, create_records_df(spark, restaurant("a")))
    input_dir = write_tables(tmp_path / "data", restaurants=[{"id": 40}])
    with catalog.transaction() as txn:
        txn.adopt("restaurants", f"{input_dir}/restaurants.parquet")
        assert [id_ranges.last_id(txn, name) for name in CATALOG_TABLES] == [40, 0, 1]


def test_schema_evolution_adds_columns_and_reuses_them_in_later_loads(spark, stocked):
    loading.load(
        stocked,
        create_records_df(
            spark, restaurant("a"), restaurant("b", **{"Phone no.": "1"})
        ),
        widen=True,
    )
    loading.load(
        stocked,
        create_records_df(
            spark,
            restaurant("c", seats=4),
            restaurant("d", **{"phone-no ?": 0, "phone no:": "2"}),
            first_id=3,
        ),
        widen=True,
    )
    evolved_df = stocked.read("restaurants")
    assert evolved_df.columns[15:] == ["Phone_no_", "seats", "phone_no__"]
    assert column(evolved_df, "Phone_no_") == [None, None, None, "1", "", "2"]
    assert column(evolved_df, "name")[:2] == ["Old", "Again"]


def test_upserts_replace_lowest_id_match_and_are_idempotent(spark, stocked):
    records = create_records_df(
        spark,
        *(
            restaurant("new", name="First"),
            restaurant("old", url="u"),
            restaurant("new", name="Last"),
        ),
        *(dish("soup", "new"), dish("tea", "old"), dish("stray", "nobody")),
    )

    def run_upserts():
        loading.upsert_restaurant_records(stocked, records)
        loading.upsert_menu_records(stocked, records)
        return collect_tables(stocked, [*CATALOG_TABLES, "skipped_menu_records"])

    tables = run_upserts()
    assert [
        (row["id"], row["name"], row["types"]) for row in tables["restaurants"]
    ] == [(3, "", "[]"), (5, "Again", None), (6, "Last", "[]")]
    assert [row["restaurant_id"] for row in tables["rating_log"]] == [6]
    assert [(row["id"], row["restaurant_id"]) for row in tables["menu_items"]] == [
        (7, 6),
        (8, 3),
    ]
    assert [row["uuid"] for row in tables["skipped_menu_records"]] == ["stray"]
    assert run_upserts() == tables


def test_rating_history_matches_loaded_restaurants(spark, data_dir):
    loaded_at = datetime(2024, 7, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    restaurants = sorted(
        expected_rows("load_records", data_dir), key=lambda row: row["id"]
    )
    expected = [
        {name: row[name] for name in ("provider", "rating", "latitude", "longitude")}
        | {
            "id": n,
            "uuid": v.content_key(row["uuid"]),
            "restaurant_id": row["id"],
            "restaurant_uuid": row["uuid"],
        }
        | {"created_at": loaded_at.astimezone(UTC).replace(tzinfo=None)}
        for n, row in enumerate(
            restaurants, max(row["id"] for row in stored(data_dir, "rating_log")) + 1
        )
    ]
    assert_same_rows(record_rating_history(spark, data_dir, loaded_at), expected)


def test_all_fields_are_physical_columns_after_loading_record_with_5000_keys(
    spark, stocked
):
    fields = {f"key_{n}": str(n) for n in range(5000)}
    loading.load(
        stocked, create_records_df(spark, restaurant("a", **fields)), widen=True
    )
    loading.load(
        stocked,
        create_records_df(
            spark, restaurant("b", **{"phone number": "555"}), first_id=2
        ),
        widen=True,
    )
    snapshot = stocked.snapshot()
    assert snapshot.read("restaurants").columns[15:] == [*fields, "phone_number"]
    assert column(
        snapshot.read("restaurants").select("id", "phone_number"), "phone_number"
    ) == [None, None, None, "555"]
    cells = collect_rows(loading.added_cells(snapshot, "restaurants"))
    assert {
        cell["column_name"]: cell["value"] for cell in cells if cell["value"]
    } == fields | {"phone_number": "555"}

    # External readers get the same table by reading its Parquet files with schema merging.
    merged_df = spark.read.parquet(
        *(folder.path for folder in snapshot.folders("restaurants")), mergeSchema=True
    )
    assert dict(merged_df.drop("source record").dtypes) == dict(
        snapshot.read("restaurants").dtypes
    )
    assert quality.json_failures(
        {"restaurants": merged_df.filter(merged_df["id"] > 5)}
    ).isEmpty()


def test_replayed_orphan_resolves_to_merged_parent(spark, catalog):
    duplicates = [restaurant(uuid, name="Diner", address="1 Oak") for uuid in "ab"]
    loading.load(catalog, create_records_df(spark, dish("early", "b"), *duplicates))
    merging.merge(catalog)
    assert column(loading.replay_orphans(catalog), "restaurant_id") == [1]


def test_run_limits_apply_per_spider_and_run(spark):
    rows = [
        record(1, None, "a"),
        record(1, None, "a"),
        record(2, None, "a"),
        record(3, None, "a", 2),
        record(4, None, "b"),
        record(5, None, "b"),
    ]
    flagged_df = feed.apply_run_limits(table(spark, "spider_records", rows), {"a": 1})
    assert column(flagged_df, "kept", order="record_id") == [
        True,
        False,
        True,
        True,
        True,
    ]
    filtered_df = feed.filter_within_run_limits(
        table(spark, "spider_records", rows), {"a": 1}
    )
    assert column(filtered_df, "record_id", order="record_id") == [1, 1, 3, 4, 5]
