"""An interpretable text quality classifier: an additive model with pairwise interactions.

The log-odds that a text is high quality are a sum of lookup table entries, with one table per feature and
one for each of a few feature pairs. Cyclic boosting adds a shallow tree to each table in turn (Lou et al.,
"Accurate Intelligible Models with Pairwise Interactions", 2013). Features are derived from the text alone
and are language-agnostic.
"""

import string
from collections import Counter
from dataclasses import dataclass
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, xxhash64

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+<=>@[\\]^_`{|}~",
    "white_space": string.whitespace.encode(),
    "non_ascii": bytes(range(128, 256)),
}
_IN_CLASS = np.array(
    [[value in members for value in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURES = (
    *(f"{name}_bytes" for name in _BYTE_CLASSES),
    "words",
    "word_length",
    "line_length",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "distinct_lines",
    "finished_lines",
)

_BINS = 256
# Interaction tables merge this many adjacent bins of each feature.
_PAIR_COARSENING = 8
_L2_PENALTY = 5.0


@dataclass
class AdditiveModel:
    """An additive model with bin ``edges`` per feature and log-odds ``tables`` per feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_flat_bin_indices(bins, term))
        return _logistic(log_odds)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    cycles: int = 60,
    n_pairs: int = 6,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit the model to the documents labelled in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labels are sampled by a hash of their ids. This bounds both the broadcast size
    and the number of feature rows collected to the driver, and makes training deterministic.

    Labels that are null, or whose id is null or matches no document, are dropped. Duplicate rows count
    once and conflicting labels are both kept. With no labels, every text scores 0.5. Extra columns
    are ignored.
    """

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    sampled_labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_rows)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", featurize(col("text").cast("binary")).alias("features")
        )
        .distinct()
        .orderBy(xxhash64("doc_id"), "quality", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        features, examples["quality"].to_numpy(), cycles, n_pairs, learning_rate
    )


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Return the probability that the full text is high quality. Null text is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return score(text.cast("binary"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``FEATURES`` for each UTF-8 text. All but the three size features are fractions."""
    features = np.empty((len(texts), len(FEATURES)))
    for row, value in zip(features, texts):
        text = value.as_py() or b""
        words = text.lower().split()
        lines = [line for line in map(bytes.strip, text.splitlines()) if line]
        word_counts = Counter(words)
        n_words = max(len(words), 1)
        n_lines = max(len(lines), 1)
        row[:] = (
            *_IN_CLASS
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1),
            len(words),
            len(text) / n_words,
            len(words) / n_lines,
            len(word_counts) / n_words,
            (max(word_counts.values(), default=1) - 1) / n_words,
            (len(set(pairwise(words))) + 1) / n_words,
            len(set(lines)) / n_lines,
            sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        )
    return features


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    cycles: int,
    n_pairs: int,
    learning_rate: float,
) -> AdditiveModel:
    """Fit the main effects by boosting, then the ``n_pairs`` interactions that best explain the residuals.

    Ties in gain are broken by the lowest split point, or by the first pair.
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), [], {}
    )
    if not len(labels):
        return model
    model.edges = [
        np.unique(np.quantile(values, np.arange(1, _BINS) / _BINS))
        for values in features.T
    ]
    bins = model.bins(features)
    log_odds = np.full(len(labels), model.intercept)

    def grow_tree(
        term: tuple[int, ...], bin_indices: np.ndarray
    ) -> tuple[np.ndarray, float]:
        shape = (_BINS,) if len(term) == 1 else (_BINS // _PAIR_COARSENING,) * 2
        predicted = _logistic(log_odds)
        gradients = np.bincount(
            bin_indices, labels - predicted, np.prod(shape)
        ).reshape(shape)
        hessians = np.bincount(
            bin_indices, predicted * (1 - predicted), np.prod(shape)
        ).reshape(shape)
        return _fit_shallow_tree(gradients, hessians)

    def boost(terms: list[tuple[int, ...]]) -> None:
        bin_indices = {term: _flat_bin_indices(bins, term) for term in terms}
        for _ in range(cycles):
            for term in terms:
                step = learning_rate * grow_tree(term, bin_indices[term])[0]
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step.take(bin_indices[term])

    boost([(feature,) for feature in range(len(bins))])
    gains = {
        pair: grow_tree(pair, _flat_bin_indices(bins, pair))[1]
        for pair in combinations(range(len(bins)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:n_pairs])
    return model


def _fit_shallow_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per histogram axis. Return its table of Newton steps and its gain."""
    # Gradient and Hessian sums per leaf, for every combination of split points.
    leaves = [np.stack([gradients, hessians])]
    for axis in range(1, gradients.ndim + 1):
        children = [
            (sums.cumsum(axis), sums.sum(axis, keepdims=True) - sums.cumsum(axis))
            for sums in leaves
        ]
        leaves = [child for pair in children for child in pair]
    gains = sum(gradient**2 / (hessian + _L2_PENALTY) for gradient, hessian in leaves)
    splits = np.unravel_index(gains.argmax(), gains.shape)

    steps = np.empty(gradients.shape)
    regions = product(*((slice(split + 1), slice(split + 1, None)) for split in splits))
    for region, (gradient, hessian) in zip(regions, leaves):
        steps[region] = gradient[splits] / (hessian[splits] + _L2_PENALTY)
    return steps, gains[splits]


def _flat_bin_indices(bins: list[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
    """Return each row's index into the flattened table for a feature or feature pair."""
    if len(term) == 1:
        return bins[term[0]]
    first, second = (bins[feature] // _PAIR_COARSENING for feature in term)
    return first * (_BINS // _PAIR_COARSENING) + second


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-500, 500)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and classify it at a threshold of 0.3, holding out 20% of the labels from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_classifier(documents, labels.filter(~is_held_out))
    return documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        quality_score(model, col("text")).alias("score"),
    ).withColumn("predicted", (col("score") >= 0.3).cast("int"))
