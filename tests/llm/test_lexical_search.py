import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    create_df_with_conflicting_columns,
)
from venuelake.llm import lexical_search
from venuelake.llm.lexical_search import NormBucket

QUERY_SCHEMA = "item_id long, text string"


def brute_force_search(documents: list, queries: list, k: int) -> list[tuple]:
    def count_terms(text):
        return Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text)))

    doc_vectors = [
        (doc_id, term_freqs)
        for doc_id, text in documents
        if (term_freqs := count_terms(text))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_vectors for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_vectors)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_vectors) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    terms_by_query, rows = defaultdict(set), []
    for item_id, text in queries:
        terms_by_query[item_id] |= set(count_terms(text))
    for item_id, query_terms in terms_by_query.items():
        scored_docs = []
        for doc_id, term_freqs in doc_vectors:
            length_norm = 10 + 90 * term_freqs.total() * len(doc_vectors) // total_terms
            score = sum(
                idf[term]
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + 8 * length_norm)
                )
                for term in query_terms & set(term_freqs)
            )
            scored_docs += [(-score, doc_id)] * (score > 0 and doc_id is not None)
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scored_docs)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("k", "bucket_rows", "block_terms"), [(10, 1024, 10**6), (3, 7, 150)]
)
def test_ranking_matches_brute_force(spark, settings, k, bucket_rows, block_terms):
    rng = random.Random(1)

    def generate_skewed_text(n_words):
        return " ".join(f"W{int(rng.paretovariate(0.4))}" for _ in range(n_words))

    documents = [
        (i, generate_skewed_text(rng.choice([1, 3, 20, 200]))) for i in range(900)
    ]
    documents += [(2000 - i, "a tie, among COPIES") for i in range(300)]
    documents += [
        (-1, None),
        (-2, ""),
        (-3, "?!_"),
        (None, "a tie"),
        (-4, "É é\N{NO-BREAK SPACE}x_1"),
        (-5, "rare"),
    ]
    documents += [(-5, "rare"), (-6, generate_skewed_text(200_000))]
    queries = [(i, generate_skewed_text(rng.randint(1, 30))) for i in range(30)]
    queries += [
        (30, "Tie tie copies"),
        (31, None),
        (32, ""),
        (33, "absent"),
        (None, "É 1"),
        (34, "rare"),
        (34, "w9"),
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "90"}):
        input_dfs = create_df_with_conflicting_columns(
            spark, documents
        ), create_df_with_conflicting_columns(spark, queries, QUERY_SCHEMA)
        actual = lexical_search.search(
            *input_dfs, k, bucket_rows=bucket_rows, block_terms=block_terms
        ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_search(documents, queries, k)
    )


def test_skips_low_norm_buckets_and_rescores_few_documents(monkeypatch):
    # Documents 0 to 99 have high-norm vectors; only the first five contain the query's highest-weighted term.
    terms = [[0, 1] if doc_id < 5 else [1, 2] for doc_id in range(1000)]
    vectors = pa.record_batch({"doc_id": np.arange(1000), "terms": terms})
    buckets = lexical_search.build_norm_buckets(
        vectors, np.where(np.arange(2000) < 200, 900_000, 1000), bucket_rows=100
    )
    scanned_buckets, rescored_ids = [], []

    def score_bounds_spy(bucket, *args, original=NormBucket.score_bounds):
        scanned_buckets.append(bucket)
        return original(bucket, *args)

    def exact_scores_spy(
        bucket, columns, weights, rows, original=NormBucket.exact_scores
    ):
        rescored_ids.extend(bucket.doc_ids[rows])
        return original(bucket, columns, weights, rows)

    monkeypatch.setattr(NormBucket, "score_bounds", score_bounds_spy)
    monkeypatch.setattr(NormBucket, "exact_scores", exact_scores_spy)
    top_k = lexical_search.TopDocuments({0: 5000, 1: 10}, k=3)
    top_k.scan(buckets)
    assert (scanned_buckets, rescored_ids) == (buckets[:1], [0, 1, 2, 3, 4])
    assert (list(top_k.doc_ids), list(top_k.scores)) == (
        [0, 1, 2],
        [5010 * 900_000] * 3,
    )


def test_sample_search_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = sorted(conn.sql(lexical_search.BENCHMARK_SEARCH_SQL).fetchall())
    assert (
        sorted(map(tuple, lexical_search.benchmark_search(spark, data_dir).collect()))
        == expected
        != []
    )


@pytest.mark.parametrize(
    ("documents", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(
    spark, documents, queries
):
    input_dfs = spark.createDataFrame(
        documents, DOCUMENT_SCHEMA
    ), spark.createDataFrame(queries, QUERY_SCHEMA)
    assert lexical_search.search(*input_dfs).collect() == []
