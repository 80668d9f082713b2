"""Tests that evaluate the models on held-out match reviews and cuisine labels."""

from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from tests.brute_force import values as v
from tests.brute_force.tables import group
from tests.helpers import assert_same_rows, column, collect_rows, stored, table
from venuelake.jobs import cuisine, venues
from venuelake.schemas import SCHEMAS


def test_matcher_predicts_held_out_labels_and_scores_new_pairs_after_reload(
    spark, data_dir, tmp_path
):
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    reviews = spark.read.schema(SCHEMAS["match_reviews"]).parquet(
        f"{data_dir}/match_reviews.parquet"
    )
    predictions = collect_rows(
        venues.train_matcher(restaurants, reviews, str(tmp_path / "first"))
    )
    known_ids = set(column(restaurants, "id"))
    assert len(predictions) == sum(
        {r["left_id"], r["right_id"]} <= known_ids
        for r in stored(data_dir, "match_reviews")
    )
    assert all(0 <= row["probability"] <= 1 for row in predictions)
    accuracy = fmean(
        row["predicted"] == row["same_venue"]
        for row in predictions
        if row["same_venue"] is not None
    )
    report = spark.read.json(str(tmp_path / "first" / "report")).first()
    assert (
        report.accuracy == pytest.approx(accuracy)
        and min(accuracy, report.precision, report.recall) >= 0.9
    )

    swapped_reviews = reviews.withColumns(
        {"left_id": reviews.right_id, "right_id": reviews.left_id}
    ).repartition(3)
    swapped_predictions = venues.train_matcher(
        restaurants, swapped_reviews, str(tmp_path / "second")
    )
    assert column(swapped_predictions, "probability", "review_id") == [
        r["probability"] for r in sorted(predictions, key=lambda r: r["review_id"])
    ]

    location = {"address": "12 Oak St, Elm", "latitude": 1.0, "longitude": 1.0}
    unseen_rows = [
        {"id": 1, "name": "The Zeta Café", **location},
        {"id": 2, "name": "ZETA CAFE - Elm", **location},
        {"id": 3, "name": "Wok Orly", **location},
        {"id": 4},
    ]
    pairs = spark.range(2, 5).select(
        lit(1).cast("long").alias("left_id"), col("id").alias("right_id")
    )
    features = venues.with_features(
        pairs,
        venues.build_restaurant_profiles(table(spark, "restaurants", unseen_rows)),
    )
    model = venues.Matcher.load(str(tmp_path / "first" / "model"))
    p_match, p_neighbour, p_unknown = column(
        features.withColumn("p", model.probability()), "p", "right_id"
    )
    assert p_neighbour < 0.5 < p_match and 0 < p_unknown < p_match


def test_venue_clusters_agree_with_held_out_labels(spark, data_dir, tmp_path):
    reviews = spark.read.schema(SCHEMAS["match_reviews"]).parquet(
        f"{data_dir}/match_reviews.parquet"
    )
    train_df = reviews.filter((col("left_id") + col("right_id")) % 2 == 0)
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    assignments = collect_rows(
        venues.write_venues(restaurants, train_df, str(tmp_path / "out"))
    )
    venue_ids = {row["id"]: row["venue_id"] for row in assignments}
    restaurants = stored(data_dir, "restaurants")
    assert len(assignments) == len(venue_ids) == len(restaurants)
    for venue_id, members in group(assignments, lambda row: row["venue_id"]).items():
        assert venue_id == min(row["id"] for row in members) and members[0][
            "venue_size"
        ] == len(members)
    for (_, uuid), duplicates in group(
        restaurants, lambda row: (row["provider"], row["uuid"])
    ).items():
        assert not uuid or len({venue_ids[row["id"]] for row in duplicates}) == 1

    reviews = [
        r
        for r in stored(data_dir, "match_reviews")
        if {r["left_id"], r["right_id"]} <= venue_ids.keys()
    ]
    held_out = group(
        (r for r in reviews if (r["left_id"] + r["right_id"]) % 2),
        lambda r: r["same_venue"],
    )
    for label in (True, False):
        assert (
            fmean(
                (venue_ids[r["left_id"]] == venue_ids[r["right_id"]]) == label
                for r in held_out[label]
            )
            >= 0.9
        )


def test_predicts_cuisines_for_held_out_restaurants(spark, data_dir, tmp_path):
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    menu = spark.read.schema(SCHEMAS["menu_items"]).parquet(
        f"{data_dir}/menu_items.parquet"
    )
    predictions = collect_rows(
        cuisine.train_cuisine(restaurants, menu, str(tmp_path / "out"))
    )
    items_by_restaurant = group(
        stored(data_dir, "menu_items"), lambda row: row["restaurant_id"]
    )
    labels = {
        row["id"]: v.at(v.loads(row["types"]), 0) or None
        for row in stored(data_dir, "restaurants")
        if len(
            {v.dish(item["name"]) for item in items_by_restaurant[row["id"]]} - {None}
        )
        >= 3
    }
    assert {row["id"]: row["label"] for row in predictions} == labels
    assert all(
        row["predicted"] in v.present(labels.values()) and 0 < row["confidence"] <= 1
        for row in predictions
    )
    accuracy = fmean(
        row["predicted"] == row["label"] for row in predictions if row["label"]
    )
    assert spark.read.json(
        str(tmp_path / "out" / "report")
    ).first().accuracy == pytest.approx(accuracy)
    assert accuracy >= 0.6


def test_restaurant_label_does_not_leak_into_its_prediction(spark, tmp_path):
    labels = {1: '["Thai"]', 2: '["Greek"]', 3: None}
    words = {1: "noodle", 2: "olive", 3: "olive"}
    restaurants = table(
        spark, "restaurants", [{"id": n, "types": types} for n, types in labels.items()]
    )
    menu = table(
        spark,
        "menu_items",
        [
            {"restaurant_id": n, "name": f"{words[n]} {dish}"}
            for n in words
            for dish in "abc"
        ],
    )
    predictions = cuisine.train_cuisine(restaurants, menu, str(tmp_path / "out"))
    assert column(predictions, "predicted") == ["Greek", "Thai", "Greek"]

    model = cuisine.CuisineModel.load(spark, str(tmp_path / "out" / "model"))
    is_unlabelled = col("id") == 3
    assert_same_rows(
        model.predict(
            cuisine.extract_menu_words(menu, restaurants.filter(is_unlabelled))
        ),
        predictions.filter(is_unlabelled),
    )


def test_transitive_matches_and_suite_address_variants_each_form_one_venue(
    spark, data_dir, tmp_path
):
    chain = [
        {"id": -n, "name": "Zeta Grill", "address": "7 Yew St", "latitude": n / 10_000}
        for n in range(1, 61)
    ]
    suites = [
        {"id": -100 - n, "name": "Wok Orly", "address": address, "latitude": 5.0}
        for n, address in enumerate(["12 Oak St", "Suite 4, 12 Oak St"])
    ]
    extra_df = table(
        spark,
        "restaurants",
        [row | {"provider": "grubhub", "longitude": 1.0} for row in chain + suites],
    )
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    reviews = spark.read.schema(SCHEMAS["match_reviews"]).parquet(
        f"{data_dir}/match_reviews.parquet"
    )
    assignments = collect_rows(
        venues.write_venues(
            restaurants.unionByName(extra_df), reviews, str(tmp_path / "out")
        )
    )
    assert {
        (row["venue_id"], row["venue_size"]) for row in assignments if row["id"] < 0
    } == {(-60, 60), (-101, 2)}


def test_cuisine_classifier_handles_thousands_of_classes(spark, tmp_path):
    restaurants = table(
        spark,
        "restaurants",
        [{"id": n, "types": f'["c{n // 2}"]'} for n in range(4000)],
    )
    dishes = [
        {"restaurant_id": n, "name": f"house {dish}{n // 2}"}
        for n in range(4000)
        for dish in "abc"
    ]
    predictions = collect_rows(
        cuisine.train_cuisine(
            restaurants, table(spark, "menu_items", dishes), str(tmp_path / "out")
        )
    )
    assert sum(row["predicted"] == row["label"] for row in predictions) == 4000
