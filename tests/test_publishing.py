"""Tests that syncing to a relational database is correct and minimizes reads and writes."""

from dataclasses import replace
from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import (
    assert_same_rows,
    column,
    dish,
    create_records_df,
    restaurant,
    table,
)
from venuelake.jobs import loading
from venuelake.sources.database import EXTRA_FIELDS, Database


def test_sync_tolerates_task_retries_after_commit(spark, monkeypatch):
    def insert_twice(database, name, rows, original=Database._insert):
        original(database, name, rows.filter(col("id") < 5))
        original(database, name, rows)

    database = Database.from_settings(spark)
    source_df = spark.range(10)
    monkeypatch.setattr(Database, "_insert", insert_twice)
    database.sync({"numbers": source_df})
    assert_same_rows(database.read("numbers"), source_df)


@pytest.fixture
def calls(monkeypatch) -> dict[str, list]:
    """Record the ID ranges read and the SQL statements executed by any Database."""
    recorded_calls = {"ranges": [], "statements": []}

    def spy_read_ranges(database, name, schema, ranges, original=Database.read_ranges):
        recorded_calls["ranges"].extend(ranges)
        return original(database, name, schema, ranges)

    def spy_execute(database, statements, original=Database._execute):
        recorded_calls["statements"].extend(statements := list(statements))
        original(database, statements)

    monkeypatch.setattr(Database, "read_ranges", spy_read_ranges)
    monkeypatch.setattr(Database, "_execute", spy_execute)
    return recorded_calls


def test_sync_reads_only_changed_ranges_and_runs_one_merge_per_updated_range(
    spark, calls
):
    database = Database.from_settings(spark, range_bits=4)
    source_df = spark.range(-16, 160).withColumn("name", lit("old"))
    for _ in range(2):
        database.sync({"numbers": source_df})
    assert calls["ranges"] == []

    updated_df = (
        spark.range(-16, 170)
        .filter((col("id") != 70) & ~col("id").between(96, 111))
        .withColumn("name", when(col("id").isin(-1, 33, 34), "new").otherwise("old"))
        .withColumn("unfilled", lit(None).cast("string"))
    )
    database.sync({"numbers": updated_df})
    assert sorted(calls["ranges"]) == [-1, 2, 4, 6, 10]
    assert sum(statement.startswith("MERGE") for statement in calls["statements"]) == 2
    assert_same_rows(database.read("numbers"), updated_df)


def test_sync_recovers_from_interrupted_export_and_external_changes(spark, monkeypatch):
    database = Database.from_settings(spark, range_bits=2)
    source_df = spark.range(8).withColumn("name", lit("old"))
    database.sync({"numbers": source_df})

    def send_then_fail(*args, original=Database._send_difference):
        original(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Database, "_send_difference", send_then_fail)
        database.sync({"numbers": spark.range(20).withColumn("name", lit("new"))})
    database.sync({"numbers": source_df})
    assert_same_rows(database.read("numbers"), source_df)

    database._execute(
        ['DELETE FROM numbers WHERE "id" = 1', 'INSERT INTO numbers ("id") VALUES (99)']
    )
    database.sync({"numbers": source_df}, verify=True)
    assert_same_rows(database.read("numbers"), source_df)


def test_sync_preserves_added_fields_beyond_database_column_limits(spark, catalog):
    fields = {"location_x": "own", "x" * 200: "long name"} | {
        f"key_{n}": str(n) for n in range(520)
    }
    database = Database.from_settings(spark)
    loading.load(
        catalog,
        create_records_df(
            spark, restaurant("a", **fields), restaurant("b", phone_number="555")
        ),
        widen=True,
    )
    loaded_df = catalog.read("restaurants")
    for restaurants in (loaded_df, loaded_df.replace("555", "556")):
        database.sync({"restaurants": restaurants})
        assert_same_rows(
            database.read_as("restaurants", restaurants.schema),
            restaurants.drop("location"),
        )
    stored_columns = database.read("restaurants").columns
    assert len(stored_columns) == database.dialect.max_columns
    assert {"location_x", "added location_x", "key_0", EXTRA_FIELDS} < set(
        stored_columns
    )


# All rows but the first contain intentionally invalid values.
TYPED_RESTAURANTS = [
    {
        "id": 1,
        "types": '["é", "b"]',
        "images": "[]",
        "open_closed_time": '{"Monday": "9am"}',
        "location": (1.5, -2.0),
    },
    {
        "id": 2,
        "types": "[1] x",
        "images": "['a']",
        "open_closed_time": '{"a": 1, "a": 2}',
        "location": (1.5, None),
    },
    {"id": 3, "types": "", "images": '"a.jpg"', "location": (91.0, 0.0)},
]
