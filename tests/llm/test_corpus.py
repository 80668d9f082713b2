"""Test that sharded jobs return the same results regardless of partitioning."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from venuelake.llm import corpus
from venuelake.llm.language_model import ClusteringConfig, score_documents
from venuelake.llm.near_duplicates import near_duplicate_groups
from venuelake.llm.repeats import remove_repeated_passages


def rounded_scores(documents, **options):
    scores = score_documents(
        documents,
        col("doc_id") % 7 == 2,
        ClusteringConfig(n_classes=8, n_frequent=64),
        **options,
    )
    return scores.select("doc_id", "n_tokens", "n_known", F.round("score", 4))


@pytest.mark.parametrize(
    "job", [remove_repeated_passages, near_duplicate_groups, rounded_scores]
)
def test_results_unchanged_with_multiple_shards_per_task(
    spark, small_data_dir, monkeypatch, job
):
    documents = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    expected = sorted(job(documents).collect())

    monkeypatch.setattr(corpus, "MAX_TASKS", 3)
    shards, n_shards, _ = corpus.shard_documents(documents, shard_bytes=2**13)
    assert n_shards > 20 and shards.select(spark_partition_id()).distinct().count() == 3
    assert sorted(job(documents, shard_bytes=2**13).collect()) == expected
