"""Entity resolution for restaurants: train a matcher on labelled pairs and cluster all rows into venues.

The matcher is a logistic regression on symmetric similarity features. Training writes the model and
its results to a new output directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    regexp_replace,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from venuelake.functions import geo, text
from venuelake.functions.columns import let
from venuelake.jobs.merging import build_edges_by_key, with_clusters
from venuelake.operators.blocking import find_connected_components
from venuelake.operators.relational import lookup_join, with_computed_column
from venuelake.schemas import SCHEMAS
from venuelake.session import run_concurrently
from venuelake.sources.workspace import materialize, new_staging_path

# Affixes that providers add to a name: a leading article, or a trailing branch, town or tag list.
_NAME_DECORATION = r"(?isU)\A\s*+the\s|\s[-|]\s.*|\([^()]*+\)"
# Distance at which the closeness score decays to 1/e (about a third).
_NEARBY_M = 100.0
_SIMILARITY_MEASURES = ("spelling", "wording", "locality", "doorstep", "closeness")

PROFILE_COLUMNS = ("core_name", "name_words", "address_words", "latitude", "longitude")

# Blocking cell widths: about 2 km, and about 200 m for blocks that do not require matching addresses.
_CELL_DEGREES = 0.02
_FINE_CELL_DEGREES = 0.002


@dataclass(frozen=True)
class Matcher:
    model: LogisticRegressionModel

    @classmethod
    def train(cls, labelled_pairs: DataFrame) -> "Matcher":
        """Fit a matcher on pairs with ``features`` and a ``same_venue`` label, skipping null labels."""
        # One synthetic example per class keeps the fit well defined when there are no labels or only one class.
        synthetic = labelled_pairs.sparkSession.range(2, numPartitions=1).select(
            array_repeat(col("id") * 2.0 - 1, len(_SIMILARITY_MEASURES) + 1).alias(
                "features"
            ),
            (col("id") == 1).alias("same_venue"),
        )
        examples = (
            labelled_pairs.filter(col("same_venue").isNotNull())
            .select("features", "same_venue")
            .unionByName(synthetic)
        )
        training = examples.select(
            array_to_vector("features").alias("features"),
            col("same_venue").cast("double").alias("label"),
        )
        return cls(LogisticRegression(regParam=0.01, tol=1e-4).fit(training))

    @classmethod
    def load(cls, path: str) -> "Matcher":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.model.write().save(path)

    def probability(self) -> Column:
        """Return a native column expression that computes a pair's match probability from ``features``."""
        terms = (
            col("features")[index] * float(weight)
            for index, weight in enumerate(self.model.coefficients)
        )
        return F.round(1 / (1 + exp(-sum(terms, lit(self.model.intercept)))), 6)


def learn_duplicate_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the duplicate matcher, and return each reviewed pair's held-out probability."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    reviews = spark.read.schema(SCHEMAS["match_reviews"]).parquet(
        f"{data_dir}/match_reviews.parquet"
    )
    return train_matcher(restaurants, reviews, new_staging_path(spark, "matcher"))


def resolve_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each restaurant to a venue, merging spelling variants but not distinct businesses at one address."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    reviews = spark.read.schema(SCHEMAS["match_reviews"]).parquet(
        f"{data_dir}/match_reviews.parquet"
    )
    return write_venues(restaurants, reviews, new_staging_path(spark, "venues"))


def train_matcher(restaurants: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Train a duplicate matcher, saving it as ``model`` and its held-out precision and recall as ``report``.

    Returns the reviews with the out-of-fold probabilities used for the report.
    """
    pairs = reviews.select("review_id", "left_id", "right_id", "same_venue")
    labelled_pairs = materialize(
        with_features(pairs, build_restaurant_profiles(restaurants))
    )
    predictions, _ = run_concurrently(
        labelled_pairs.sparkSession,
        lambda: predict_out_of_fold(labelled_pairs).drop("features"),
        lambda: Matcher.train(labelled_pairs).save(f"{output}/model"),
    )
    precision_and_recall(predictions).write.json(f"{output}/report")
    return predictions


def write_venues(restaurants: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Train a matcher, apply it to the whole table, and write the id-to-venue mapping as ``venues``."""
    profiles = materialize(build_restaurant_profiles(restaurants))
    model = Matcher.train(materialize(with_features(reviews, profiles)))
    group_venues(restaurants, profiles, model).write.parquet(f"{output}/venues")
    return restaurants.sparkSession.read.parquet(f"{output}/venues")


def build_restaurant_profiles(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's ``id`` with the normalised ``PROFILE_COLUMNS`` used for matching."""
    return restaurants.select(
        "id",
        array_join(
            text.words(regexp_replace("name", _NAME_DECORATION, " ")), " "
        ).alias("core_name"),
        text.words("name").alias("name_words"),
        text.words("address").alias("address_words"),
        "latitude",
        "longitude",
    )


def with_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``features`` to ``(left_id, right_id)`` pairs, dropping those with a missing profile on either side.

    ``profiles`` is the output of :func:`build_restaurant_profiles`.
    """
    columns = pairs.columns
    for side in ("left", "right"):
        side_profiles = profiles.select(
            col("id").alias(f"{side}_id"), struct(*PROFILE_COLUMNS).alias(side)
        )
        pairs = lookup_join(pairs, side_profiles, f"{side}_id", "inner")
    return with_computed_column(
        pairs.withColumns(_similarities()), "features", _feature_vector()
    ).select(*columns, "features")


def _similarities() -> dict[str, Column]:
    """Return similarity scores from 0 to 1. A score is null if either side is missing the compared field."""

    def overlap_coefficient(field: str) -> Column:
        left = array_distinct(f"left.{field}")
        right = array_distinct(f"right.{field}")
        return try_divide(
            size(array_intersect(left, right)), least(size(left), size(right))
        )

    lengths = (length("left.core_name"), length("right.core_name"))
    edit_distance = levenshtein("left.core_name", "right.core_name")
    distance = geo.distance_m(
        "left.latitude", "left.longitude", "right.latitude", "right.longitude"
    )
    return {
        "spelling": when(
            least(*lengths) > 0, (1 - edit_distance / greatest(*lengths)) ** 4
        ),
        "wording": overlap_coefficient("name_words"),
        "locality": overlap_coefficient("address_words") ** 2,
        "doorstep": arrays_overlap(
            extract_street_addresses("left.address_words"),
            extract_street_addresses("right.address_words"),
        ).cast("double"),
        "closeness": exp(-distance / _NEARBY_M),
    }


def extract_street_addresses(address_words: str) -> Column:
    """Extract each house number and the street word after it, since these are consistent across providers.

    The last word is never treated as a street, because it is often the country after a postal code. Falls
    back to the full address if no such pair is found, and returns null if there is no address.
    """

    def street_address_at(word: Column, position: Column) -> Column:
        street = get(address_words, position + 1)
        is_street_address = (
            word.rlike(r"\A\d")
            & street.rlike(r"\D")
            & (position + 2 < size(address_words))
        )
        return when(is_street_address, concat_ws(" ", word, street))

    street_addresses = array_distinct(
        array_compact(transform(address_words, street_address_at))
    )
    full_address = when(size(address_words) > 0, array(array_join(address_words, " ")))
    return let(
        street_addresses,
        lambda addresses: when(size(addresses) > 0, addresses).otherwise(full_address),
    )


def _feature_vector() -> Column:
    """Return the similarities and a name-location interaction term, scaled to [-1, 1] with nulls imputed as 0."""
    interaction = least("spelling", greatest("doorstep", "closeness"))
    return array(
        *(
            coalesce(measure * 2 - 1, lit(0.0))
            for measure in (*map(col, _SIMILARITY_MEASURES), interaction)
        )
    )


def predict_out_of_fold(labelled_pairs: DataFrame, n_folds: int = 3) -> DataFrame:
    """Add out-of-fold ``probability`` and ``predicted`` columns. Both orderings of a pair share a fold to avoid leakage."""
    fold = pmod(
        xxhash64(least("left_id", "right_id"), greatest("left_id", "right_id")),
        lit(n_folds),
    )

    models = run_concurrently(
        labelled_pairs.sparkSession,
        *(
            partial(Matcher.train, labelled_pairs.filter(fold != i))
            for i in range(n_folds)
        ),
    )
    probability = coalesce(
        *(when(fold == i, model.probability()) for i, model in enumerate(models))
    )
    return labelled_pairs.withColumn("probability", probability).withColumn(
        "predicted", col("probability") >= 0.5
    )


def precision_and_recall(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled pair count and the precision, recall and accuracy of ``predicted``."""
    return predictions.filter(col("same_venue").isNotNull()).select(
        count("*").alias("pairs"),
        try_divide(
            count_if(col("predicted") & col("same_venue")), count_if("predicted")
        ).alias("precision"),
        try_divide(
            count_if(col("predicted") & col("same_venue")), count_if("same_venue")
        ).alias("recall"),
        avg((col("predicted") == col("same_venue")).cast("int")).alias("accuracy"),
    )


def group_venues(
    restaurants: DataFrame,
    profiles: DataFrame,
    model: Matcher,
    min_probability: float = 0.85,
) -> DataFrame:
    """Return ``(id, venue_id, venue_size)`` for every restaurant, using :func:`build_restaurant_profiles` output.

    Rows with the same provider and uuid always share a venue. Other rows are candidate pairs if their names
    differ by at most a typo and they are either close together or share a street address and grid cell,
    where both have them. The model scores the candidates. Matches are transitive, so the default threshold
    is stricter than 0.5.
    """
    distinct_profiles = materialize(
        profiles.groupBy(*PROFILE_COLUMNS).agg(F.min("id").alias("id"))
    )

    def filter_matches(pairs: DataFrame) -> DataFrame:
        pair_features = with_features(pairs, profiles)
        return pair_features.filter(model.probability() >= min_probability).select(
            "left_id", "right_id"
        )

    # Identical profiles share one representative for blocking, but only merge if the model scores them as a match.
    representatives = distinct_profiles.filter(_is_identifiable()).withColumnRenamed(
        "id", "left_id"
    )
    with_representative = lookup_join(
        profiles, representatives, PROFILE_COLUMNS, "inner", nulls_match=True
    )
    provider_id_edges = build_edges_by_key(
        restaurants.filter(col("uuid") != ""), ["provider", "uuid"]
    )
    duplicate_edges = filter_matches(
        with_representative.filter(col("id") != col("left_id")).select(
            "left_id", col("id").alias("right_id")
        )
    )
    edges = provider_id_edges.union(duplicate_edges).union(
        find_connected_components(_assign_blocks(distinct_profiles), filter_matches)
    )
    return with_clusters(restaurants.select("id"), edges).toDF(
        "id", "venue_id", "venue_size"
    )


def _is_identifiable() -> Column:
    return (col("core_name") != "") & (
        (size("address_words") > 0) | geo.has_coordinates()
    )


def _assign_blocks(distinct_profiles: DataFrame) -> DataFrame:
    """Assign each profile a blocking key per name variant and location.

    Every row is indexed by its street, its cell and both combined, where available, but only probes (``seeks``)
    with its most specific keys and its fine cells. Candidate pairs therefore nearly always match, and neither
    a restaurant chain nor a widely shared address produces an expensive block.
    """

    def location_key(
        key: Sequence[Column], is_available: Column, is_probe: Column
    ) -> Column:
        return when(
            is_available, struct(xxhash64(*key).alias("place"), is_probe.alias("seeks"))
        )

    def cell_key(width: float, offset: float) -> list[Column]:
        indices = (
            floor(col(axis) / width + offset) for axis in ("latitude", "longitude")
        )
        return [lit(width), lit(offset), *indices]

    has_street = size("address_words") > 0
    has_coordinates = geo.has_coordinates()
    always = lit(True)
    # Offset grids catch nearby points that fall on opposite sides of a cell boundary in the first grid.
    cells = [cell_key(_CELL_DEGREES, offset) for offset in (0.0, 0.5)]
    fine_cells = [
        cell_key(_FINE_CELL_DEGREES, offset) for offset in (0.0, 1 / 3, 2 / 3)
    ]

    def street_location_keys(street: Column) -> Column:
        street_cell_keys = (
            location_key([*key, street], has_coordinates, is_probe=always)
            for key in cells
        )
        return array(
            location_key([street], always, is_probe=~has_coordinates), *street_cell_keys
        )

    location_keys = concat(
        array(
            [location_key(key, has_coordinates, is_probe=~has_street) for key in cells]
        ),
        array(
            [location_key(key, has_coordinates, is_probe=always) for key in fine_cells]
        ),
        flatten(
            transform(
                coalesce(extract_street_addresses("address_words"), array()),
                street_location_keys,
            )
        ),
    )
    keyed = distinct_profiles.filter(_is_identifiable()).select(
        "id", "core_name", inline(array_compact(location_keys))
    )
    # Exploding name variants multiplies the rows, so first prune locations that cannot produce a candidate pair.
    candidate_locations = (
        keyed.groupBy("place")
        .agg(((count("*") > 1) & bool_or("seeks")).alias("visited"))
        .filter(col("visited"))
    )
    candidates = materialize(
        lookup_join(keyed, candidate_locations, "place", "left_semi")
    )
    name_variants = candidates.withColumn(
        "spelling", explode(text.typo_keys("core_name"))
    )
    return name_variants.select(
        "id", xxhash64("place", "spelling").alias("block"), "seeks"
    )
