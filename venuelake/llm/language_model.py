"""Score documents with a class-based bigram model (Brown et al., "Class-Based n-gram Models", 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | class of word)

Exchange clustering assigns each word to the class that maximises the training likelihood. The classes are
seeded by clustering the most frequent words sequentially on a fixed-size bigram matrix. All words are then
reassigned in parallel iterations using their exact gains (Uszkoreit and Brants, "Distributed Word Clustering
for Large Scale Class-Based Language Modeling", 2008). After each iteration the class bigrams are recounted
over the full training set, and clustering stops once the likelihood gain is too small.

Texts are tokenised once. After that, packed arrays of word IDs, classes and counts are shuffled between
document *shards* and word hash *buckets*. The vocabulary grows with the corpus and is never collected.

Tokenisation splits on ASCII whitespace, lowercases A-Z and appends one end token per text.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, desc, lit, posexplode, shiftleft

from venuelake.llm.corpus import (
    SHARD_BYTES,
    freeing_shuffles,
    hash_words,
    shard_documents,
)
from venuelake.sources.workspace import materialize, materialize_step, release

# The end token cannot collide with a real word. It has a dedicated class, which is also the start-of-text context.
END_TOKEN = ""
END_CLASS = 0
# Class for out-of-vocabulary words and words too infrequent to cluster reliably.
RARE_CLASS = 1

_SMOOTHING_PSEUDOCOUNT = 0.5
_WORDS_PER_BATCH = 1024
# Simultaneous reassignments cancel out each other's gains, so words are updated in this many alternating groups.
_TURNS = 2

# Each pass emits two row types so that its input is read only once. Each type leaves the other's columns null.
_TEXTS_AND_WORDS_SCHEMA = "shard int, doc_id long, held_out boolean, tokens binary, bucket int, words string, counts binary"
_LOOKUPS_AND_VOCABULARY_SCHEMA = "bucket int, shard int, numbers binary, counts binary, classes binary, number int, word string, count long"
_CONTEXTS_AND_PAIRS_SCHEMA = (
    "shard int, bucket int, numbers binary, classes binary, lengths binary, contexts binary, counts binary, "
    "cell long, count long"
)
_LOOKUPS_AND_CLASSES_SCHEMA = (
    "bucket int, shard int, numbers binary, classes binary, word_classes array<int>"
)


class ClusteringConfig(NamedTuple):
    """Word clustering parameters.

    The ``n_frequent`` most frequent words seed the classes in up to ``max_sweeps`` sweeps; driver memory is
    quadratic in ``n_frequent``. All words with at least ``min_count`` occurrences are then reassigned until an
    iteration gains less than ``min_gain`` nats per token. Ties are broken by lowest word and lowest class.
    """

    n_classes: int = 64
    n_frequent: int = 1024
    min_count: int = 2
    max_sweeps: int = 8
    min_gain: float = 0.02


def score_documents(
    documents: DataFrame,
    held_out: Column,
    config: ClusteringConfig = ClusteringConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``held_out`` is false and score every row with it.

    Returns one row per input row with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one unigram baseline), ``score``
    (log10 probability under the model) and ``perplexity``.

    A null or blank text yields only the end token. A very long text needs about twenty times its size in task
    memory. With no training rows, every text has probability 1. Rows are not deduplicated, ``doc_id`` may be null,
    and a null ``held_out`` is treated as true. Extra columns are ignored.
    """

    def compute_scores() -> DataFrame:
        corpus = TokenisedCorpus(documents, coalesce(held_out, lit(True)), shard_bytes)
        return _score_corpus(corpus, *_fit_word_classes(corpus, config))

    with freeing_shuffles(documents.sparkSession):
        return materialize_step(compute_scores)


def cluster_words(
    documents: DataFrame,
    config: ClusteringConfig = ClusteringConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``word``, ``count`` and ``word_class`` for each distinct token in the documents (``doc_id``, ``text``)."""

    def build_vocabulary() -> DataFrame:
        corpus = TokenisedCorpus(documents, lit(False), shard_bytes)
        assignments_df, _ = _fit_word_classes(corpus, config)
        return corpus.classified_words(assignments_df)

    with freeing_shuffles(documents.sparkSession):
        return materialize_step(build_vocabulary)


class Shard:
    """A shard's texts, encoded as indices into its local vocabulary (the lookups in ``answers``, sorted by bucket)."""

    def __init__(self, texts: pa.Table, lookups: pa.Table):
        self.texts = texts
        self.answers = lookups.sort_by("bucket")
        self.tokens = _unpack(texts["tokens"], np.int32)
        self.n_tokens = _packed_lengths(texts["tokens"], np.int32)
        self.training = self.tokens[~texts["held_out"].to_numpy().repeat(self.n_tokens)]
        self.classes = _unpack(self.answers["classes"], np.uint8)
        self.n_words = _packed_lengths(self.answers["classes"], np.uint8)


class TokenisedCorpus:
    """A dictionary-encoded corpus, stored as three materialized tables.

    ``texts`` holds each row's ``tokens``. ``vocabulary`` holds each ``word`` with its ``bucket``, its ID within
    that bucket (``number``) and its training ``count``. ``answers`` is a lookup table of word IDs (``numbers``),
    ``counts`` and initial ``classes``, keyed by shard and bucket.
    """

    def __init__(
        self, documents: DataFrame, held_out: Column, shard_bytes: int = SHARD_BYTES
    ):
        input_df = documents.select(
            col("doc_id").cast("long"), "text", held_out.alias("held_out")
        )
        sharded_df, n_buckets, self._n_tasks = shard_documents(input_df, shard_bytes)

        def tokenise_shard(shard: pa.Table) -> pa.Table:
            words, tokens, offsets = _tokenize(shard["text"].combine_chunks())
            buckets = (hash_words(words) % n_buckets).astype(np.int32)
            order = np.argsort(buckets)
            used_buckets, n_words = np.unique(buckets, return_counts=True)
            tokens = np.argsort(order).astype(np.int32)[tokens]
            n_tokens = np.diff(offsets)
            counts = np.bincount(
                tokens[~shard["held_out"].to_numpy().repeat(n_tokens)],
                minlength=len(words),
            )
            words_by_bucket = pa.ListArray.from_arrays(
                np.append(0, n_words.cumsum()), words.take(order)
            )
            return _concat_tables(
                shard.select(["shard", "doc_id", "held_out"]).append_column(
                    "tokens", _pack(tokens, n_tokens)
                ),
                {
                    "shard": np.full_like(used_buckets, shard["shard"][0].as_py()),
                    "bucket": used_buckets,
                    "words": pc.binary_join(words_by_bucket, " "),
                    "counts": _pack(counts.astype(np.int32), n_words),
                },
            )

        def assign_word_ids(bucket: pa.Table) -> pa.Table:
            word_lists = pc.split_pattern(bucket["words"].combine_chunks(), " ")
            words = word_lists.flatten().dictionary_encode()
            n_words = pc.list_value_length(word_lists).to_numpy()
            word_ids = words.indices.to_numpy()
            counts = np.bincount(word_ids, _unpack(bucket["counts"], np.int32)).astype(
                np.int64
            )
            is_end = np.logical_and(pc.equal(words.dictionary, END_TOKEN), counts > 0)
            classes = np.where(is_end, END_CLASS, RARE_CLASS).astype(np.uint8)
            lookups = {
                "numbers": word_ids,
                "counts": counts[word_ids],
                "classes": classes[word_ids],
            }
            return _concat_tables(
                {"bucket": bucket["bucket"], "shard": bucket["shard"]}
                | {name: _pack(values, n_words) for name, values in lookups.items()},
                {
                    "bucket": pa.repeat(bucket["bucket"][0], len(counts)),
                    "number": np.arange(len(counts), dtype=np.int32),
                    "word": words.dictionary,
                    "count": counts,
                },
            )

        tokenised_df = materialize(
            sharded_df.groupBy("shard").applyInArrow(
                tokenise_shard, _TEXTS_AND_WORDS_SCHEMA
            )
        )
        words_df = tokenised_df.select("shard", "bucket", "words", "counts")
        indexed_df = materialize(
            self.per_bucket(words_df, assign_word_ids, _LOOKUPS_AND_VOCABULARY_SCHEMA)
        )
        self.texts = tokenised_df.filter(col("bucket").isNull()).select(
            "shard", "doc_id", "held_out", "tokens"
        )
        self.vocabulary = indexed_df.filter(col("count") > 0).select(
            "bucket", "number", "word", "count"
        )
        self.answers = indexed_df.select(
            "shard", "bucket", "numbers", "counts", "classes"
        )

    def per_shard(
        self, lookups: DataFrame, func: Callable[[Shard], pa.Table], schema: str
    ) -> DataFrame:
        texts, lookups = (
            df.filter(col("shard").isNotNull())
            .repartitionById(self._n_tasks, "shard")
            .groupBy("shard")
            for df in (self.texts, lookups.drop("word_classes"))
        )
        return texts.cogroup(lookups).applyInArrow(
            lambda left, right: func(Shard(left, right)), schema
        )

    def per_bucket(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        partitioned_df = df.filter(col("bucket").isNotNull()).repartitionById(
            self._n_tasks, "bucket"
        )
        return partitioned_df.groupBy("bucket").applyInArrow(func, schema)

    def classified_words(self, assignments_df: DataFrame) -> DataFrame:
        """Return each training ``word`` with its ``count`` and ``word_class`` from :func:`reassign_word_classes`."""
        classes_df = assignments_df.select(
            "bucket", posexplode("word_classes").alias("number", "word_class")
        )
        return self.vocabulary.join(classes_df, ["bucket", "number"]).select(
            "word", "count", "word_class"
        )


def _fit_word_classes(
    corpus: TokenisedCorpus, config: ClusteringConfig
) -> tuple[DataFrame, np.ndarray]:
    """Iterate :func:`reassign_word_classes` and return the highest-likelihood assignments and their bigram counts."""
    if not 3 <= config.n_classes <= 256:
        raise ValueError("n_classes must be between 3 and 256")
    seeded_df, seed_threshold = seed_classes(corpus, config)
    contexts_df, class_bigrams = count_contexts(corpus, seeded_df, config.n_classes)

    def is_eligible(iteration: int, counts: np.ndarray) -> np.ndarray:
        # Freeze the seed words in the first iteration, until the remaining words have been assigned classes.
        is_scheduled = (
            counts % _TURNS == iteration % _TURNS
            if iteration
            else counts < seed_threshold
        )
        return is_scheduled & (counts >= config.min_count)

    best_df = None
    best_bigrams = None
    best_likelihood = -np.inf
    for iteration in itertools.count():
        current_df = materialize(
            reassign_word_classes(
                corpus, contexts_df, class_bigrams, partial(is_eligible, iteration)
            )
        )
        release(contexts_df)
        contexts_df, class_bigrams = count_contexts(
            corpus, current_df, config.n_classes
        )
        likelihood = (
            _n_log_n(class_bigrams).sum()
            - 2 * _n_log_n(class_bigrams.sum(axis=0)).sum()
        )
        if likelihood - best_likelihood <= config.min_gain * class_bigrams.sum():
            release(contexts_df)
            return (
                (current_df, class_bigrams)
                if likelihood > best_likelihood
                else (best_df, best_bigrams)
            )
        if best_df is not None:
            release(best_df)
        best_df = current_df
        best_bigrams = class_bigrams
        best_likelihood = likelihood


def seed_classes(
    corpus: TokenisedCorpus, config: ClusteringConfig
) -> tuple[DataFrame, int]:
    """Cluster only the most frequent words and return the corpus lookup table updated with their classes.

    Also returns a count threshold that only those seed words reach.
    """
    top_words = (
        corpus.vocabulary.filter(col("word") != END_TOKEN)
        .orderBy(desc("count"), "word")
        .limit(config.n_frequent + 1)
        .select(
            (shiftleft(col("bucket").cast("long"), 32) + col("number")).alias("place"),
            "count",
        )
        .toArrow()
    )
    seed_keys = top_words["place"][: config.n_frequent].combine_chunks()
    seed_threshold = (
        max(top_words["count"][config.n_frequent :].to_pylist(), default=0) + 1
    )
    n_symbols = 2 + len(seed_keys)

    def encode_symbols(lookups: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Map words to symbol IDs, using 0 for the end token and 1 for all non-seed words to match their class IDs."""
        buckets = (
            lookups["bucket"]
            .to_numpy()
            .astype(np.int64)
            .repeat(_packed_lengths(lookups["numbers"], np.int32))
        )
        indices = (
            pc.index_in(
                buckets << 32 | _unpack(lookups["numbers"], np.int32), seed_keys
            )
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(indices < 0, _unpack(lookups["classes"], np.uint8), 2 + indices)

    def count_symbol_bigrams(shard: Shard) -> pa.Table:
        return pa.table(
            _count_bigrams(encode_symbols(shard.answers)[shard.training], n_symbols)
        )

    lookups_df = corpus.answers.filter(col("shard").isNotNull()).drop("counts")
    bigrams = _collect_count_matrix(
        corpus.per_shard(lookups_df, count_symbol_bigrams, "cell long, count long"),
        n_symbols,
    )
    symbol_classes = run_exchange_clustering(
        bigrams, config.n_classes, config.max_sweeps
    )[0].astype(np.uint8)

    def apply_seed_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = _pack(
                symbol_classes[encode_symbols(batch)],
                _packed_lengths(batch["classes"], np.uint8),
            )
            yield batch.drop_columns("classes").append_column("classes", classes)

    return lookups_df.mapInArrow(apply_seed_classes, lookups_df.schema), seed_threshold


def count_contexts(
    corpus: TokenisedCorpus, assignments_df: DataFrame, n_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized table of word context counts per shard and bucket, and the class bigram counts.

    A word's *contexts* are its preceding classes, indexed from 0, and its following classes, indexed from
    ``n_classes``. Self-bigrams (a word following itself) are counted under one extra, final context instead.
    """
    n_contexts = 2 * n_classes + 1

    def count_shard_contexts(shard: Shard) -> pa.Table:
        tokens = shard.training.astype(
            np.min_scalar_type(len(shard.classes) * n_contexts + 2**16)
        )
        token_classes = shard.classes[tokens].astype(tokens.dtype)
        prev_tokens = np.roll(tokens, 1)
        left_cells = tokens * n_contexts + np.where(
            tokens == prev_tokens, n_contexts - 1, np.roll(token_classes, 1)
        )
        right_cells = (prev_tokens * n_contexts + n_classes + token_classes)[
            tokens != prev_tokens
        ]
        cells, counts = np.unique(
            np.append(left_cells, right_cells), return_counts=True
        )
        lengths = np.bincount(cells // n_contexts, minlength=len(shard.classes))
        n_cells = np.add.reduceat(lengths, shard.n_words.cumsum() - shard.n_words)
        context_columns = {
            "lengths": _pack(lengths.astype(np.uint16), shard.n_words),
            "contexts": _pack(
                (cells % n_contexts).astype(np.min_scalar_type(n_contexts)), n_cells
            ),
            "counts": _pack(counts.astype(np.int32), n_cells),
        }
        word_columns = {
            name: shard.answers[name]
            for name in ("shard", "bucket", "numbers", "classes")
        }
        return _concat_tables(
            word_columns | context_columns, _count_bigrams(token_classes, n_classes)
        )

    counts_df = materialize(
        corpus.per_shard(
            assignments_df, count_shard_contexts, _CONTEXTS_AND_PAIRS_SCHEMA
        )
    )
    return counts_df, _collect_count_matrix(
        counts_df.filter(col("cell").isNotNull()), n_classes
    )


def reassign_word_classes(
    corpus: TokenisedCorpus,
    contexts_df: DataFrame,
    class_bigrams: np.ndarray,
    is_eligible: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Run one parallel iteration, assigning each eligible word its best class with all other words held fixed.

    ``is_eligible`` is a predicate on word counts. Words are never moved back to the rare class. Returns the
    updated shard lookups, plus one row per bucket with the ``word_classes`` of all its words.
    """
    n_contexts = 2 * len(class_bigrams) + 1

    def reassign_bucket(bucket: pa.Table) -> pa.Table:
        word_ids = _unpack(bucket["numbers"], np.int32)
        classes = np.zeros(word_ids.max() + 1, np.uint8)
        classes[word_ids] = _unpack(bucket["classes"], np.uint8)
        cell_word_ids = word_ids.repeat(_unpack(bucket["lengths"], np.uint16))
        context_ids = _unpack(bucket["contexts"], np.min_scalar_type(n_contexts))
        counts = _unpack(bucket["counts"], np.int32)

        batch_ids = (cell_word_ids // _WORDS_PER_BATCH).astype(
            np.min_scalar_type(len(classes) // _WORDS_PER_BATCH)
        )
        cells_by_batch = np.split(
            np.argsort(batch_ids, kind="stable"), np.bincount(batch_ids).cumsum()[:-1]
        )
        for batch_classes, cells in zip(
            np.split(classes, range(_WORDS_PER_BATCH, len(classes), _WORDS_PER_BATCH)),
            cells_by_batch,
        ):
            flat_indices = (
                cell_word_ids[cells] % _WORDS_PER_BATCH * n_contexts
                + context_ids[cells]
            )
            context_counts = np.bincount(
                flat_indices, counts[cells], len(batch_classes) * n_contexts
            ).reshape(-1, n_contexts)
            eligible = (batch_classes != END_CLASS) & is_eligible(
                (context_counts.sum(axis=1) + context_counts[:, -1]) // 2
            )
            gains = compute_exchange_gains(
                class_bigrams, batch_classes[eligible], context_counts[eligible]
            )
            gains[batch_classes[eligible] != RARE_CLASS, RARE_CLASS] = -np.inf
            batch_classes[eligible] = RARE_CLASS + gains[:, RARE_CLASS:].argmax(axis=1)

        packed_classes = _pack(
            classes[word_ids], _packed_lengths(bucket["classes"], np.uint8)
        )
        return _concat_tables(
            bucket.select(["bucket", "shard", "numbers"]).append_column(
                "classes", packed_classes
            ),
            {
                "bucket": bucket["bucket"][:1],
                "word_classes": [classes.astype(np.int32)],
            },
        )

    return corpus.per_bucket(
        contexts_df.drop("cell", "count"), reassign_bucket, _LOOKUPS_AND_CLASSES_SCHEMA
    )


def compute_exchange_gains(
    class_bigrams: np.ndarray, classes: np.ndarray, context_counts: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each word to each class after removing it from its current class."""
    word_indices = np.arange(len(classes))
    n_classes = len(class_bigrams)
    preceding, following, self_bigrams = np.split(
        context_counts, [n_classes, 2 * n_classes], axis=1
    )

    def n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + increments) - _n_log_n(counts)

    def compute_leave_one_out_gains(
        totals: np.ndarray, increments: np.ndarray
    ) -> np.ndarray:
        gains = n_log_n_delta(totals, increments)
        removed = np.broadcast_to(increments, preceding.shape)[word_indices, classes]
        gains[word_indices, classes] = n_log_n_delta(totals[classes] - removed, removed)
        return gains

    def compute_off_diagonal_gains(
        bigrams: np.ndarray, incoming: np.ndarray, outgoing: np.ndarray
    ) -> np.ndarray:
        """Compute the gain in the target class's column of ``bigrams``, excluding the diagonal cell."""
        gains = np.zeros(incoming.shape)
        context_mask = incoming > 0
        same_class_rows = np.flatnonzero(context_mask[word_indices, classes])
        source = classes[same_class_rows]
        gains[same_class_rows] = n_log_n_delta(
            bigrams[source] - outgoing[same_class_rows],
            incoming[same_class_rows, source, None],
        )

        # Most words co-occur with a class only once or twice, so compute deltas once per distinct (class, count).
        context_mask[word_indices, classes] = False
        (word_rows, context_classes), counts = (
            context_mask.nonzero(),
            incoming[context_mask],
        )
        keys, key_indices = np.unique(
            counts.astype(np.int64) * n_classes + context_classes, return_inverse=True
        )
        deltas = n_log_n_delta(bigrams[keys % n_classes], keys[:, None] // n_classes)
        deltas[np.arange(len(keys)), keys % n_classes] = 0
        row_starts = np.flatnonzero(np.diff(word_rows, prepend=-1))
        gains[word_rows[row_starts]] += np.add.reduceat(deltas[key_indices], row_starts)

        reinsertion_gains = n_log_n_delta(
            bigrams[context_classes, classes[word_rows]] - counts, counts
        )
        gains[word_indices, classes] = np.bincount(
            word_rows, reinsertion_gains, len(word_indices)
        )
        return gains

    return (
        compute_off_diagonal_gains(class_bigrams, preceding, following)
        + compute_off_diagonal_gains(class_bigrams.T, following, preceding)
        + compute_leave_one_out_gains(
            class_bigrams.diagonal(), preceding + following + self_bigrams
        )
        - 2
        * compute_leave_one_out_gains(
            class_bigrams.sum(axis=0),
            preceding.sum(axis=1, keepdims=True) + self_bigrams,
        )
    )


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster symbols from their bigram count matrix and return their classes and the class bigram counts.

    Each symbol in turn is removed from its class and assigned to the class with the highest likelihood gain
    (Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering", 1998). The first two
    classes are reserved for the first two symbols.
    """
    classes = np.append(
        [END_CLASS, RARE_CLASS], 2 + np.arange(len(bigrams) - 2) % (n_classes - 2)
    )
    membership = np.eye(n_classes)[classes]
    class_bigrams = membership.T @ bigrams @ membership
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for symbol in range(2, len(bigrams)):
            old_class = classes[symbol]
            self_bigrams = bigrams[symbol, symbol]
            preceding = np.bincount(classes, bigrams[:, symbol], n_classes)
            following = np.bincount(classes, bigrams[symbol], n_classes)
            symbol_count = preceding.sum()
            class_totals = class_bigrams.sum(axis=0)

            preceding[old_class] -= self_bigrams
            following[old_class] -= self_bigrams
            class_totals[old_class] -= symbol_count
            class_bigrams[:, old_class] -= preceding
            class_bigrams[old_class] -= following
            class_bigrams[old_class, old_class] -= self_bigrams

            # Column k of deltas holds the gains in class k's column and row if the symbol is assigned to it.
            baseline = _n_log_n(class_bigrams)
            deltas = _n_log_n(class_bigrams + preceding[:, None]) - baseline
            deltas += (_n_log_n(class_bigrams + following) - baseline).T
            diagonal = (
                _n_log_n(
                    class_bigrams.diagonal() + preceding + following + self_bigrams
                )
                - baseline.diagonal()
            )
            np.fill_diagonal(deltas, diagonal)
            gains = deltas.sum(axis=0) - 2 * (
                _n_log_n(class_totals + symbol_count) - _n_log_n(class_totals)
            )

            new_class = classes[symbol] = 2 + gains[2:].argmax()
            class_bigrams[:, new_class] += preceding
            class_bigrams[new_class] += following
            class_bigrams[new_class, new_class] += self_bigrams
        if (classes == prev_classes).all():
            break
    return classes, class_bigrams


def _score_corpus(
    corpus: TokenisedCorpus, assignments_df: DataFrame, class_bigrams: np.ndarray
) -> DataFrame:
    n_classes = len(class_bigrams)
    class_totals = class_bigrams.sum(axis=0)
    words_per_class = np.zeros(n_classes)
    for word_class, n_words in (
        corpus.classified_words(assignments_df).groupBy("word_class").count().collect()
    ):
        words_per_class[word_class] = n_words
    # Additive smoothing: one pseudocount per word, plus one shared by all out-of-vocabulary words.
    class_mass = class_totals + _SMOOTHING_PSEUDOCOUNT * (
        words_per_class + (np.arange(n_classes) == RARE_CLASS)
    )
    smoothed = class_bigrams + n_classes * class_mass / class_mass.sum()
    # Fold the emission denominator into the transition probability. Transitions into empty classes never occur.
    transitions = (
        smoothed
        / smoothed.sum(axis=1, keepdims=True)
        / np.maximum(class_mass, _SMOOTHING_PSEUDOCOUNT)
    )
    log_transitions = np.log10(
        transitions, out=np.zeros_like(transitions), where=transitions > 0
    )
    add_one_total = class_totals.sum() + words_per_class.sum() + 1

    def score_shard(shard: Shard) -> pa.Table:
        def sum_by_document(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, shard.n_tokens.cumsum() - shard.n_tokens)

        counts = _unpack(shard.answers["counts"], np.int64)
        token_classes = shard.classes[shard.tokens]
        log_emissions = np.log10(counts + _SMOOTHING_PSEUDOCOUNT)[shard.tokens]
        return pa.table(
            {
                "doc_id": shard.texts["doc_id"],
                "held_out": shard.texts["held_out"],
                "n_tokens": shard.n_tokens.astype(np.int64),
                "n_known": sum_by_document(np.sign(counts)[shard.tokens]),
                "train_tokens": np.full(len(shard.texts), class_totals.sum(), np.int64),
                "base_score": sum_by_document(
                    np.log10((counts + 1) / add_one_total)[shard.tokens]
                ),
                "score": sum_by_document(
                    log_emissions
                    + log_transitions[np.roll(token_classes, 1), token_classes]
                ),
            }
        )

    lookups_df = corpus.answers.select("shard", "bucket", "counts").join(
        assignments_df.drop("numbers"), ["shard", "bucket"]
    )
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    perplexity = F.pow(lit(10), -col("score") / col("n_tokens"))
    return corpus.per_shard(lookups_df, score_shard, schema).withColumn(
        "perplexity", perplexity
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise the texts and return the token dictionary, the flattened token indices and the per-text offsets."""
    # Splitting on a trailing space produces an empty string, which serves as the end token.
    padded_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("")), END_TOKEN, " "
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded_texts))
    tokens = token_lists.flatten().dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), token_lists.offsets.to_numpy()


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_bigrams(sequence: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Return each observed bigram's ``cell`` (flat index into a ``size`` x ``size`` matrix) and ``count``."""
    counts = np.bincount(
        np.roll(sequence, 1).astype(np.int64) * size + sequence.astype(np.int64)
    )
    return {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}


def _collect_count_matrix(partial_counts_df: DataFrame, size: int) -> np.ndarray:
    """Aggregate partial ``(cell, count)`` rows in Spark and collect them as a dense ``size`` x ``size`` matrix."""
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    matrix = np.zeros(size * size)
    matrix[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix.reshape(size, size)


def _pack(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` into one binary value each, which Spark shuffles as opaque bytes."""
    offsets = pa.array(
        np.append(0, sizes.cumsum()) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def _unpack(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _packed_lengths(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return pc.binary_length(packed).to_numpy() // np.dtype(dtype).itemsize


def _concat_tables(*tables: pa.Table | dict) -> pa.Table:
    return pa.concat_tables(map(pa.table, tables), promote_options="default")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 6/7 of the documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(
        documents, held_out=crc32(col("doc_id").cast("string")) % 7 == 2
    )
