import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, when

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    ascii_lower,
    generate_text,
    create_df_with_conflicting_columns,
)
from venuelake.llm import exact_copies

LONG_TEXT = generate_text(1, 200_000)
ROWS = [(1, "Été OK"), (2, "Été ok"), (3, "été ok"), (4, None), (5, ""), (6, " ")]
ROWS += [
    (7, LONG_TEXT),
    (8, LONG_TEXT + "."),
    (9, LONG_TEXT),
    (None, "été OK"),
    (None, "nameless"),
    (10, "twice"),
    (10, "twice"),
]
# Cover group sizes around the overflow boundaries of a single counter and of a whole lane.
ROWS += [
    (1000 * size + i, f"group {size}")
    for size in [*range(1, 70), 256, 257, 513]
    for i in range(size)
]


@pytest.mark.parametrize("max_broadcast_blocks", [10**6, 0])
def test_duplicate_groups_match_direct_text_comparison(
    spark, settings, max_broadcast_blocks
):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[ascii_lower(text)].append(doc_id)
    max_id_by_text = {
        text: max(ids, key=lambda doc_id: doc_id or 0)
        for text, ids in ids_by_text.items()
    }
    expected = [
        (
            doc_id,
            max_id_by_text[text],
            len(ids),
            doc_id == max_id_by_text[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    documents_df = create_df_with_conflicting_columns(spark, ROWS).withColumn(
        "text_sha256", lit("own")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = exact_copies.find_exact_duplicates(
            documents_df, max_broadcast_blocks
        ).collect()
        deduplicated_rows = exact_copies.drop_exact_duplicates(
            documents_df, max_broadcast_blocks
        ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert Counter(
        (ascii_lower(row.text), row.doc_id) for row in deduplicated_rows
    ) == Counter(max_id_by_text.items())
    assert {row[2:] for row in deduplicated_rows} == {(*CONFLICTING_COLUMNS, "own")}


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    text_col = when(col("id") < 10_000, "hot").when(
        col("id") < 12_000, F.hex(col("id") % 1000)
    )
    hashed_df = spark.range(30_000).withColumn(
        "text_sha256", sha2(text_col.otherwise(F.hex("id")), 256)
    )
    candidates_df, unique_df = exact_copies.DuplicateBloomFilter(
        hashed_df, 30_000
    ).split(hashed_df)
    n_unique, min_unique_id = unique_df.agg(count("*"), F.min("id")).first()
    assert (
        min_unique_id >= 12_000
        and n_unique > 0.98 * 18_000
        and candidates_df.count() == 30_000 - n_unique
    )


def test_sample_dedup_matches_sql_and_uses_no_python_udfs(spark, data_dir, capsys):
    result_df = exact_copies.exact_dedup(spark, data_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        assert sorted(map(tuple, result_df.collect())) == sorted(
            conn.sql(exact_copies.EXACT_DEDUP_SQL).fetchall()
        )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and not any(node in plan for node in ("Python", "Arrow"))


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert (
        exact_copies.find_exact_duplicates(empty_df).collect()
        == exact_copies.drop_exact_duplicates(empty_df).collect()
        == []
    )
