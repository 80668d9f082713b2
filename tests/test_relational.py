import random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.helpers import assert_same_rows, collect_rows, table
from venuelake.operators import relational

FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_splits_skewed_key_when_joining_own_aggregate(spark, settings, how):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(FORCE_SKEW_JOIN_CONF):
        joined_df = relational.lookup_join(df, df.groupBy("key").count(), "key", how)
        rows = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    assert len(rows) == 60_000
    assert len({row["task"] for row in rows if row["key"] == -1}) >= 4


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = table(spark, "key int", [{"key": 0}, {"key": None}])
    lookup_df = table(
        spark,
        "key int, name string",
        [{"key": 0, "name": "zero"}, {"key": None, "name": "null"}],
    )
    assert {
        row["name"]
        for row in collect_rows(relational.lookup_join(df, lookup_df, "key"))
    } == {"zero", None}
    assert {
        row["name"]
        for row in collect_rows(
            relational.lookup_join(df, lookup_df, "key", nulls_match=True)
        )
    } == {"zero", "null"}


def test_first_and_last_per_key_preserve_nulls_in_selected_row(spark):
    df = table(
        spark,
        "key int, id int, name string",
        [{"key": 1, "id": 1}, {"key": 1, "id": 2, "name": "b"}],
    )
    assert collect_rows(relational.first_per_key(df, ["key"], "id")) == [
        {"key": 1, "id": 1, "name": None}
    ]
    assert collect_rows(relational.last_per_key(df, ["key"], "id")) == [
        {"key": 1, "id": 2, "name": "b"}
    ]


def test_row_numbers_are_consecutive_for_dense_sparse_and_negative_ids(spark):
    rng = random.Random(5)
    ids = {
        *range(-20_000, 20_000, 7),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
        -(2**63),
        2**63 - 1,
    }
    rows = [
        {"run": id % 2, "id": id, "pos": pos} for id in sorted(ids) for pos in range(2)
    ]
    expected = [
        {**row, "n": n}
        for run in (0, 1)
        for n, row in enumerate((row for row in rows if row["run"] == run), start=101)
    ]
    shuffled_df = table(
        spark, "run int, id bigint, pos int", rng.sample(rows, len(rows))
    )
    assert_same_rows(
        relational.with_row_number(
            shuffled_df, "n", ["id", "pos"], within=["run"], after=100
        ),
        expected,
    )


def test_final_plan_shows_skew_join(spark, settings, capsys):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    with settings(FORCE_SKEW_JOIN_CONF):
        joined_df = relational.lookup_join(df, df.groupBy("key").count(), "key")
        joined_df.collect()
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
