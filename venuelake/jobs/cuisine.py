"""Naive Bayes classifier that predicts a restaurant's main category from the words on its menu.

The model is a table of document frequencies per word and label, so training is an aggregation and
prediction a lookup, with no limit on vocabulary or menu size. Leave-one-out prediction is exact and
needs no retraining: subtracting a restaurant's own word counts gives the model trained without it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    explode,
    get,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from venuelake.functions import strict_json, text
from venuelake.functions.columns import let
from venuelake.operators.relational import lookup_join
from venuelake.schemas import SCHEMAS
from venuelake.sources.workspace import materialize, new_staging_path

# Sentinel word added to every menu, so its count for a label is that label's number of menus.
_ANY_MENU = ""
_SMOOTHING = 0.5
_WORDS_PER_SHARD = 500_000
_PREDICTION_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "label": pa.string(),
        "predicted": pa.string(),
        "confidence": pa.float64(),
    }
)


@dataclass(frozen=True)
class CuisineModel:
    """Naive Bayes ``counts`` per word and cuisine: document frequency (``menus``) and smoothed cuisine word ``total``."""

    counts: DataFrame

    @classmethod
    def train(cls, words: DataFrame, path: str) -> "CuisineModel":
        """Train on the labelled rows from :func:`extract_menu_words`, and save the model to a new directory."""
        labelled = words.filter(col("label").isNotNull()).withColumnRenamed(
            "label", "cuisine"
        )
        vocab_size = words.agg(count_distinct("word")).scalar()
        totals = labelled.groupBy("cuisine").agg(count("*").alias("total"))
        totals = totals.withColumn("total", col("total") + vocab_size * _SMOOTHING)
        counts = labelled.groupBy("word", "cuisine").agg(count("*").alias("menus"))
        lookup_join(counts, totals, "cuisine").write.parquet(path)
        return cls.load(words.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CuisineModel":
        return cls(spark.read.parquet(path))

    def predict(self, words: DataFrame, leave_out_own: bool = False) -> DataFrame:
        """Return ``(id, label, predicted, confidence)``. Set ``leave_out_own`` when scoring the training data.

        Menus are hash-partitioned into shards. Each shard looks up a word's counts once, as a sparse vector over
        the cuisines, and sums the vectors per menu. This avoids materializing a row per menu, word and cuisine.
        """

        def predict_shard(menus: pa.Table, model: pa.Table) -> pa.Table:
            model = model.sort_by([("word", "ascending"), ("cuisine", "descending")])
            cuisines = model.filter(pc.equal(model["word"], _ANY_MENU))
            labels, priors, totals = (
                cuisines[column].to_numpy() for column in ("cuisine", "menus", "total")
            )
            label_indices = pc.index_in(
                model["cuisine"], cuisines["cuisine"]
            ).to_numpy()
            counts = model["menus"].to_numpy()
            vocabulary, lengths = pc.value_counts(model["word"]).flatten()
            vectors = pa.ListArray.from_arrays(
                np.append(0, lengths.to_numpy().cumsum()), np.arange(model.num_rows)
            )

            indexed = menus.append_column(
                "vector", pc.index_in(menus["word"], vocabulary)
            ).sort_by("vector")
            rows = (
                indexed.group_by(["id", "label"], use_threads=False)
                .aggregate([("vector", "list")])
                .to_pylist()
            )
            for row in rows:
                holdout_mask = (labels == row["label"]) & leave_out_own
                n_words = len(row["vector_list"])
                candidates = np.flatnonzero(priors > holdout_mask)
                if len(candidates):
                    entries = (
                        vectors.take(pa.array(row["vector_list"], pa.int32()))
                        .flatten()
                        .to_numpy()
                    )
                    weights = np.log1p(
                        (counts[entries] - holdout_mask[label_indices[entries]])
                        / _SMOOTHING
                    )
                    scores = np.log((priors - holdout_mask)[candidates])
                    scores += np.bincount(label_indices[entries], weights, len(labels))[
                        candidates
                    ]
                    scores += n_words * np.log(
                        _SMOOTHING / (totals - holdout_mask * n_words)[candidates]
                    )
                    row["predicted"] = labels[candidates[scores.argmax()]]
                    row["confidence"] = round(
                        1 / np.exp(scores - scores.max()).sum(), 6
                    )
            return pa.Table.from_pylist(rows, _PREDICTION_SCHEMA)

        n_shards = max(
            math.ceil(words.count() / _WORDS_PER_SHARD),
            words.sparkSession.sparkContext.defaultParallelism,
        )
        sharded = words.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
        shard_counts = materialize(
            lookup_join(
                sharded.select("shard", "word").distinct(), self.counts, "word", "inner"
            )
        )
        return (
            sharded.groupBy("shard")
            .cogroup(shard_counts.groupBy("shard"))
            .applyInArrow(
                predict_shard,
                "id long, label string, predicted string, confidence double",
            )
        )


def learn_cuisine_from_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the cuisine model, and return each restaurant's category predicted from its menu alone."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    menu_items = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    return train_cuisine(restaurants, menu_items, new_staging_path(spark, "cuisine"))


def train_cuisine(
    restaurants: DataFrame, menu_items: DataFrame, output: str
) -> DataFrame:
    """Save a trained model to ``model`` and its leave-one-out accuracy to ``report``, and return the predictions."""
    words = extract_menu_words(menu_items, restaurants)
    model = CuisineModel.train(words, f"{output}/model")
    model.predict(words, leave_out_own=True).write.parquet(f"{output}/predictions")
    predictions = restaurants.sparkSession.read.parquet(f"{output}/predictions")
    accuracy(predictions).write.json(f"{output}/report")
    return predictions


def extract_menu_words(
    menu_items: DataFrame, restaurants: DataFrame, min_dishes: int = 3
) -> DataFrame:
    """Return distinct ``(id, label, word)`` rows for restaurants with at least ``min_dishes``; ``label`` may be null."""
    items = menu_items.select(
        col("restaurant_id").alias("id"), "name", "description"
    ).distinct()
    dish_counts = items.groupBy("id").agg(
        count_distinct(text.label_key("name")).alias("dishes")
    )
    label = let(
        get(strict_json.parse_string_array("types"), 0),
        lambda first_type: when(first_type != "", first_type),
    )
    eligible = restaurants.join(
        dish_counts.filter(col("dishes") >= min_dishes), "id"
    ).select("id", label.alias("label"))
    # A word is more informative in a dish's name than in its description, so count them as separate features.
    description_words = transform(
        text.words("description"), lambda word: concat(lit("with "), word)
    )
    all_words = concat(array(lit(_ANY_MENU)), text.words("name"), description_words)
    words = items.select("id", explode(all_words).alias("word")).distinct()
    return materialize(lookup_join(words, eligible, "id", "inner"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled predictions and the fraction that match their label."""
    return predictions.filter(col("label").isNotNull()).agg(
        count("*").alias("restaurants"),
        avg(col("predicted").eqNullSafe(col("label")).cast("int")).alias("accuracy"),
    )
