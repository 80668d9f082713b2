"""Ranked keyword search with integer BM25 scores, implemented as maximum inner product search.

A query is a vector of term weights, and a document is a vector of term *impacts*. Each task sorts its
documents by vector norm and splits them into buckets (Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval
of Large Entries in a Matrix Product", 2015). A bucket is pruned when its Cauchy-Schwarz bound is below the
query's current k-th best score. In the remaining buckets, the highest-weighted query terms are used to bound
each document's score, and candidates that can still enter the top k are scored exactly in integer arithmetic.

Let N be the number of documents with at least one term, L their total term count, n the document length,
df the document frequency and tf the term frequency:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    impact = 10**9 * tf // (1000 * tf + k1_tenths * (100 - b_percent + b_percent * n * N // L))
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from venuelake.llm.corpus import ascii_lower, ranges, split_words, slice_text_batches
from venuelake.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# A term is a run of ASCII letters, ASCII digits or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = np.frombuffer(
    bytes(v if v > 127 or chr(v).isalnum() else 32 for v in range(256)).lower(),
    np.uint8,
)

# A query's focus terms are the highest-weighted (rarest) terms that cover this fraction of its total weight.
_FOCUS_SHARE = 0.85
# Bounds are computed as doubles. This margin prevents rounding errors from pruning a valid candidate.
_ROUNDING_MARGIN = 1 + 1e-9
_SLICE_BYTES = 2 * 2**20


class BM25Params(NamedTuple):
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 8
    b_percent: int = 90


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 10,
    params: BM25Params = BM25Params(),
    bucket_rows: int = 1024,
    block_terms: int = 500_000,
) -> DataFrame:
    """Find the top ``k`` documents (``doc_id``, ``text``) with a positive score for each query (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``, breaking ties by lowest ``doc_id``. Terms
    are ASCII-lowercased and deduplicated within each query. Queries are broadcast in blocks of about
    ``block_terms`` terms, with one corpus scan per block. Neither ``block_terms`` nor ``bucket_rows`` affects the
    result. Text is never shuffled, and a very long text needs about fifteen times its size in task memory.

    A null or empty text has no terms, and an empty input returns no rows. Queries with the same ID, which may be
    null, are merged. Duplicate documents are counted and ranked separately. Documents with a null ID contribute
    to the corpus statistics but are not returned. Extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    terms = regexp_extract_all(ascii_lower(col("text")), lit(TERM_PATTERN), 0)
    query_terms_df, n_terms = materialize_with_count(
        queries.select("item_id", explode(terms).alias("term")).distinct()
    )
    n_blocks = n_terms // block_terms + 1
    keyed_df = query_terms_df.withColumn("query", to_json(struct("item_id")))
    texts_df = documents.select(col("doc_id").cast("long"), "text")

    hits_df = None
    for block_id in range(n_blocks):
        block_df = keyed_df.filter(
            pmod(xxhash64("query"), lit(n_blocks)) == block_id
        ).select("query", "term")
        block_hits_df = _search_block(
            texts_df, block_df.toArrow(), k, params, bucket_rows
        )
        hits_df = block_hits_df if hits_df is None else hits_df.union(block_hits_df)
    query_ids_df = keyed_df.select("query", "item_id").distinct()
    return hits_df.join(query_ids_df, "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _search_block(
    texts_df: DataFrame, block: pa.Table, k: int, params: BM25Params, bucket_rows: int
) -> DataFrame:
    """Return the ranked hits for one block of ``(query, term)`` rows."""
    sc = texts_df.sparkSession.sparkContext
    encoded_terms = block["term"].combine_chunks().dictionary_encode()
    vocabulary_bc = sc.broadcast(encoded_terms.dictionary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_terms(batch, vocabulary_bc.value)
            for batch in slice_text_batches(batches, _SLICE_BYTES)
        )

    vectors_df, metrics = materialize_with_metrics(
        texts_df.mapInArrow(
            count_terms, "doc_id long, n long, terms array<int>, counts array<int>"
        ),
        documents=count_if(col("n") > 0),
        terms=F.sum("n"),
    )
    n_documents = metrics["documents"]
    n_terms = metrics["terms"]
    doc_freqs = dict(
        vectors_df.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    idf = {
        term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    query_weights: dict[str, dict[int, int]] = {}
    for query, term in zip(
        block["query"].to_pylist(), encoded_terms.indices.to_pylist()
    ):
        if idf.get(term):
            query_weights.setdefault(query, {})[term] = idf[term]
    query_weights_bc = sc.broadcast(query_weights)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        collectors = {
            query: TopDocuments(term_weights, k)
            for query, term_weights in query_weights_bc.value.items()
        }
        for batch in batches:
            buckets = build_norm_buckets(
                batch,
                _compute_impacts(batch, params, n_documents, n_terms),
                bucket_rows,
            )
            for collector in collectors.values():
                collector.scan(buckets)
        if collectors:
            hit_counts = [len(collector.scores) for collector in collectors.values()]
            yield pa.record_batch(
                {
                    "query": pa.array(list(collectors)).take(
                        np.arange(len(hit_counts)).repeat(hit_counts)
                    ),
                    "doc_id": np.concatenate(
                        [collector.doc_ids for collector in collectors.values()]
                    ),
                    "score": np.concatenate(
                        [collector.scores for collector in collectors.values()]
                    ),
                }
            )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    hits_df = materialize(
        vectors_df.filter(col("doc_id").isNotNull() & (size("terms") > 0))
        .mapInArrow(search_partition, "query string, doc_id long, score long")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    release(vectors_df)
    vocabulary_bc.destroy()
    query_weights_bc.destroy()
    return hits_df


def _count_terms(batch: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Compute each document's length and its term frequencies for the terms in ``vocabulary``."""
    texts = pa.concat_arrays([batch["text"].fill_null("")])
    validity, offsets, data = texts.buffers()
    normalised = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, np.uint8)])
    words, n_words = split_words(
        pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, normalised])
    )

    term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    doc_indices = np.arange(len(texts)).repeat(n_words)
    doc_term_keys, counts = np.unique(
        (doc_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    list_offsets = np.searchsorted(
        doc_term_keys >> 32, np.arange(len(texts) + 1)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n": n_words,
            "terms": pa.ListArray.from_arrays(
                list_offsets, doc_term_keys.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(list_offsets, counts.astype(np.int32)),
        }
    )


def _compute_impacts(
    vectors: pa.RecordBatch, params: BM25Params, n_documents: int, n_terms: int
) -> np.ndarray:
    """Return the BM25 impact of each (document, term) pair as a flat array."""
    length_norms = (
        100
        - params.b_percent
        + params.b_percent * vectors["n"].to_numpy() * n_documents // n_terms
    )
    term_freqs = vectors["counts"].flatten().to_numpy().astype(np.int64)
    doc_indices = pc.list_parent_indices(vectors["counts"]).to_numpy()
    return (
        10**9
        * term_freqs
        // (1000 * term_freqs + params.k1_tenths * length_norms[doc_indices])
    )


class NormBucket:
    """An inverted index of impact vectors with similar norms, with postings sorted by term and then by row."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
    ):
        order = np.argsort(terms, kind="stable")
        self.doc_ids = doc_ids
        self.impacts = impacts[order]
        self.rows = np.arange(len(doc_ids)).repeat(sizes)[order]
        self.terms, self.starts, self.lengths = np.unique(
            terms[order], return_index=True, return_counts=True
        )
        self.highest_impacts = np.maximum.reduceat(self.impacts, self.starts)
        self.cells = (
            np.arange(len(self.terms)).repeat(self.lengths) * len(doc_ids) + self.rows
        )
        self.squared_norms = _ROUNDING_MARGIN * np.bincount(self.rows, self.impacts**2)
        self.longest = math.sqrt(self.squared_norms.max())

    def coordinates(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and weights of the query terms present in this bucket."""
        columns = np.searchsorted(self.terms[:-1], terms)
        is_present = self.terms[columns] == terms
        return columns[is_present], weights[is_present]

    def score_bounds(
        self, columns: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per row, reading only the leading, highest-weighted terms' postings.

        The contribution of the remaining terms is bounded by both the product of the two residual norms and
        the weighted sum of the bucket's maximum impacts for those terms.
        """
        n_focus = np.searchsorted(weights.cumsum(), _FOCUS_SHARE * weights.sum()) + 1
        lengths = self.lengths[columns[:n_focus]]
        residual_weights = weights[n_focus:]
        posting_indices = ranges(self.starts[columns[:n_focus]], lengths)
        rows = self.rows[posting_indices]
        impacts = self.impacts[posting_indices]
        focus_scores = np.bincount(
            rows, weights[:n_focus].repeat(lengths) * impacts, len(self.doc_ids)
        )
        residual_norms = np.sqrt(
            self.squared_norms - np.bincount(rows, impacts**2, len(self.doc_ids))
        )
        max_impact_bound = residual_weights @ self.highest_impacts[columns[n_focus:]]
        residual_bounds = np.minimum(
            np.linalg.norm(residual_weights) * residual_norms, max_impact_bound
        )
        return (
            focus_scores / _ROUNDING_MARGIN,
            (focus_scores + residual_bounds) * _ROUNDING_MARGIN,
        )

    def exact_scores(
        self, columns: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        lookup_keys = columns[:, None] * len(self.doc_ids) + rows
        posting_indices = np.searchsorted(self.cells[:-1], lookup_keys)
        return weights @ np.where(
            self.cells[posting_indices] == lookup_keys, self.impacts[posting_indices], 0
        )


def build_norm_buckets(
    vectors: pa.RecordBatch, impacts: np.ndarray, bucket_rows: int
) -> list[NormBucket]:
    """Split a batch of documents into buckets by descending norm. Every document must have non-empty ``terms``."""
    doc_ids = vectors["doc_id"].to_numpy()
    terms = vectors["terms"].flatten().to_numpy()
    sizes = pc.list_value_length(vectors["terms"]).to_numpy()
    starts = sizes.cumsum() - sizes
    norm_order = np.argsort(
        -np.add.reduceat(impacts.astype(float) ** 2, starts), kind="stable"
    )
    buckets = []
    for rows in np.split(norm_order, range(bucket_rows, len(sizes), bucket_rows)):
        posting_indices = ranges(starts[rows], sizes[rows])
        buckets.append(
            NormBucket(
                doc_ids[rows],
                sizes[rows],
                terms[posting_indices],
                impacts[posting_indices],
            )
        )
    return buckets


class TopDocuments:
    """Collects the top ``k`` documents for one query across all scanned buckets."""

    def __init__(self, term_weights: dict[int, int], k: int):
        self.terms, self.weights = np.array(
            sorted(term_weights.items(), key=lambda entry: -entry[1])
        ).T
        self.norm = np.linalg.norm(self.weights)
        self.k = k
        self.doc_ids, self.scores = np.empty((2, 0), np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score needed to enter the top k. A tied document enters only if it has a lower ID."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def scan(self, buckets: list[NormBucket]) -> None:
        for bucket in buckets:
            if self.norm * bucket.longest < self.threshold:
                break
            columns, weights = bucket.coordinates(self.terms, self.weights)
            lower_bounds, upper_bounds = bucket.score_bounds(columns, weights)
            kth_lower_bound = (
                np.partition(lower_bounds, -self.k)[-self.k]
                if len(lower_bounds) >= self.k
                else 0
            )
            candidates = np.flatnonzero(
                upper_bounds >= max(self.threshold, kth_lower_bound)
            )
            if len(candidates):
                doc_ids = np.append(self.doc_ids, bucket.doc_ids[candidates])
                scores = np.append(
                    self.scores, bucket.exact_scores(columns, weights, candidates)
                )
                top_indices = np.lexsort((doc_ids, -scores))[
                    : min(self.k, np.count_nonzero(scores))
                ]
                self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return search(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"), k=10)


BENCHMARK_SEARCH_SQL = f"""
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{TERM_PATTERN}')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), scored AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
