import hashlib
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, pmod

from tests.brute_force.tables import merged_tables
from tests.helpers import (
    assert_same_rows,
    column,
    collect_tables,
    dish,
    create_records_df,
    collect_rows,
    table,
    write_tables,
)
from venuelake.jobs import loading, merging, retraction
from venuelake.operators import id_ranges
from venuelake.schemas import CATALOG_TABLES
from venuelake.sources.catalog import Catalog

RESTAURANTS = [
    dict(
        zip(("id", "uuid", "name", "address", "rating", "latitude", "longitude"), row),
        url=f"u{row[0]}",
    )
    for row in [
        (1, "a", "Alder Grill", "1 Oak St", 4.0, 35.0, -97.0),
        (2, "b", "Alder Grill & Bar", "1 Oak Street", 5.0, 35.0, -97.0),
        (3, "c", "Birch Deli", "2 Elm St", None, 0.0, -96.0),
        (4, "d", "Cedar Tacos", "2 Elm St", None, -0.0, -96.0),
        (5, "e", "ALDER GRÍLL", "1 Oak St", 3.0, None, -97.0),
        (6, "f", "Cedar Tacos", "2 Elm St", 2.0, None, None),
        (9, "i", "Gull Bar", "5 Yew St", 4.0, 38.0, -94.0),
        (10, "j", "Gull Bar", "5 Yew St", None, 38.0, -94.0),
        (7, "k", None, "6 Bay St", 1.0, None, None),
        (8, "l", None, "6 Bay St", 2.0, None, None),
    ]
]
MENU = [
    dict(zip(("id", "uuid", "restaurant_id"), row), restaurant_uuid="as loaded")
    for row in [
        (1, "fries", 2),
        (2, "fries", 1),
        (3, "fries", 10),
        (4, None, 5),
        (5, None, 5),
        (6, "soup", 99),
    ]
]
RATINGS = [
    {"id": n, "restaurant_id": n, "restaurant_uuid": "as loaded"} for n in (1, 2, 5, 6)
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture
def data(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "data", restaurants=RESTAURANTS, menu_items=MENU, rating_log=RATINGS
    )


def test_merge_is_atomic_and_idempotent(catalog, data, stop_at_commit):
    before = collect_tables(catalog.adopt(data, CATALOG_TABLES))
    with stop_at_commit():
        merging.merge(catalog)
    assert collect_tables(catalog) == before

    merging.merge(catalog)
    merged = collect_tables(catalog)
    assert [
        (row["id"], row["uuid"], row["rating"], row["url"])
        for row in merged["restaurants"]
    ] == [
        (1, md5("1, 5"), 3.75, "u1"),
        (3, md5("3, 4"), None, "u3"),
        (6, "f", 2.0, "u6"),
        (7, "k", 1.0, "u7"),
        (8, "l", 2.0, "u8"),
        (9, md5("9, 10"), 4.0, "u9"),
    ]
    assert [(row["id"], row["restaurant_id"]) for row in merged["menu_items"]] == [
        (1, 1),
        (4, 1),
        (5, 1),
        (6, 99),
    ]
    assert {row["restaurant_uuid"] for row in merged["menu_items"]} == {"as loaded"}
    rating_uuids = {
        row["restaurant_id"]: row["restaurant_uuid"] for row in merged["rating_log"]
    }
    assert rating_uuids == {
        1: md5("1, 5"),
        2: md5("1, 5"),
        5: md5("1, 5"),
        6: "as loaded",
    }

    merging.merge(catalog)
    assert collect_tables(catalog) == merged
    with catalog.transaction() as txn:
        assert id_ranges.last_id(txn, "restaurants") == 10


def test_menus_can_be_deduplicated_per_merged_restaurant(catalog, data):
    merging.merge(catalog.adopt(data, CATALOG_TABLES), menus_per_restaurant=True)
    fries_rows = [
        row for row in collect_tables(catalog)["menu_items"] if row["uuid"] == "fries"
    ]
    assert [(row["id"], row["restaurant_id"]) for row in fries_rows] == [(1, 1), (3, 9)]


def test_later_merge_remaps_child_rows_of_previously_merged_restaurants(
    spark, catalog, data, stop_at_commit
):
    catalog.adopt(data, ["menu_items", "rating_log"])
    location = {"latitude": 1.0, "longitude": 1.0}
    first_df, second_df = (
        table(spark, "restaurants", [{"id": n, **location} for n in ids])
        for ids in ([2, 5], [1])
    )
    merging.merge_load(catalog, first_df, "first")
    with stop_at_commit():
        merging.merge_load(catalog, second_df, "second")
    merging.merge_load(catalog, first_df, "first")
    merging.merge_load(catalog, second_df, "second")

    tables = collect_tables(catalog, [*CATALOG_TABLES, "id_map"])
    assert [tuple(row.values()) for row in tables["id_map"]] == [(2, 1, 2), (5, 1, 1)]
    assert [row["restaurant_id"] for row in tables["menu_items"]] == [1, 1, 1, 99]
    assert [row["restaurant_uuid"] for row in tables["rating_log"]] == [
        md5("1, 2")
    ] * 3 + ["as loaded"]


def test_merged_uuid_is_consistent_above_large_group_threshold(spark):
    group_size = merging.LARGE_GROUP_THRESHOLD + 20_000
    large_groups_df = spark.range(-10, 2 * group_size - 10).select(
        "id",
        pmod("id", lit(2.0)).alias("latitude"),
        lit(0.0).alias("longitude"),
        col("id").cast("string").alias("name"),
        lit("").alias("address"),
        lit(2.0).alias("rating"),
    )
    updates = collect_rows(
        merging.build_survivor_updates(merging.assign_survivors(large_groups_df))
    )
    expected = {
        min_id: md5(", ".join(map(str, range(min_id, 2 * group_size - 10, 2))))
        for min_id in (-10, -9)
    }
    assert {row["id"]: row["merged_uuid"] for row in updates} == expected


def generate_load_batch(rng: random.Random, ids: list[int]) -> dict[str, list[dict]]:
    """Generate a batch with the given restaurant IDs and many duplicate keys.

    Menu items and ratings may reference any restaurant, including one from a later batch.
    """
    choices = {
        "provider": ["grubhub", "ubereats"],
        "uuid": [None, *"abcdef"],
        "name": [None, "Café", "CAFE", *map(str, range(25))],
        "address": ["1 Oak", "2 Elm"],
        "rating": [None, 1.0, 4.0],
        "latitude": [None, None, None, -0.0, *map(float, range(30))],
        "longitude": [1.0, 2.0],
        "scraping_date": [None, date(2024, 1, 1), date(2024, 2, 1)],
    }

    def make_child_row(row_id: int, **values) -> dict:
        return {
            "id": row_id,
            "restaurant_id": rng.choice([None, *range(120)]),
            "restaurant_uuid": "own",
            **values,
        }

    def make_menu_row(row_id: int) -> dict:
        uuid = rng.choice([None, "fries", str(rng.randrange(40)), str(row_id)])
        return make_child_row(
            row_id, uuid=uuid, scraping_date=rng.choice(choices["scraping_date"])
        )

    return {
        "restaurants": [
            {"id": n, **{name: rng.choice(values) for name, values in choices.items()}}
            for n in ids
        ],
        "menu_items": [
            make_menu_row(3 * n + offset) for n in ids for offset in range(3)
        ],
        "rating_log": [
            make_child_row(2 * n + offset) for n in ids for offset in range(2)
        ],
    }


@pytest.mark.parametrize("per_restaurant", [False, True])
def test_incremental_merge_matches_full_merge(spark, catalog, per_restaurant):
    rng, expected = random.Random(per_restaurant), dict.fromkeys(CATALOG_TABLES, [])
    ids = rng.sample(range(120), 120)
    catalog.adopt("nowhere", [], partition_rows=64)
    for batch_ids in (ids[:70], ids[70:100], ids[100:104]):
        with catalog.transaction() as txn:
            for name, rows in generate_load_batch(rng, batch_ids).items():
                id_ranges.upsert_rows(
                    txn, name, table(spark, name, rows), replaced=None
                )
                expected[name] = expected[name] + rows
        merging.merge(catalog, per_restaurant)
        expected = merged_tables(expected, per_restaurant)
        for name, rows in expected.items():
            projected_rows = [
                {key: value for key, value in row.items() if key != "absorbed"}
                for row in rows
            ]
            assert_same_rows(
                catalog.read(name).select(*projected_rows[0]), projected_rows
            )
        survivors = {
            member_id: row["id"]
            for row in expected["restaurants"]
            for member_id in row["absorbed"][1:]
        }
        assert sorted(
            catalog.read("id_map").select("id", "survivor_id").collect()
        ) == sorted(survivors.items())
        assert set(
            column(catalog.read("former_uuids"), "survivor_id", "survivor_id")
        ) == set(survivors.values())


def test_retraction_matches_rebuild_from_remaining_loads(
    spark, catalog, tmp_path, stop_at_commit
):
    rng = random.Random(5)
    retracted_date = date(2024, 1, 1)
    first_batch = generate_load_batch(rng, list(range(40, 120)))
    second_batch = generate_load_batch(rng, list(range(40)))
    merging.merge(
        catalog.adopt(write_tables(tmp_path / "first", **first_batch), CATALOG_TABLES)
    )
    merging.merge_load(
        catalog, table(spark, "restaurants", second_batch["restaurants"]), "second"
    )
    with stop_at_commit():
        retraction.retract(catalog, "ubereats", retracted_date, retracted_date)
    retraction.retract(catalog, "ubereats", retracted_date, retracted_date)

    loaded = first_batch | {
        "restaurants": second_batch["restaurants"] + first_batch["restaurants"]
    }
    provider_rows = {
        row["id"]: row for row in loaded["restaurants"] if row["provider"] == "ubereats"
    }
    retracted_ids = {
        key
        for key, row in provider_rows.items()
        if row["scraping_date"] == retracted_date
    }
    replacements = {
        row["uuid"]: key
        for key, row in reversed(provider_rows.items())
        if key not in retracted_ids and row["uuid"]
    }
    id_remap = {
        key: replacements[provider_rows[key]["uuid"]]
        for key in retracted_ids
        if provider_rows[key]["uuid"] in replacements
    }
    menu = [
        row for row in loaded["menu_items"] if row["restaurant_id"] in provider_rows
    ]
    reasons = {
        "restaurants": dict.fromkeys(retracted_ids, "withdrawn"),
        "menu_items": {
            row["id"]: "no_parent_left"
            for row in menu
            if row["restaurant_id"] in retracted_ids - id_remap.keys()
        }
        | {
            row["id"]: "withdrawn"
            for row in menu
            if row["scraping_date"] == retracted_date
        },
        "rating_log": {
            row["id"]: "withdrawn"
            for row in loaded["rating_log"]
            if row["restaurant_id"] in retracted_ids
        },
    }
    for name in CATALOG_TABLES:
        assert (
            dict(
                catalog.read(f"withdrawn_{name}")
                .select("id", retraction.REASON_COLUMN)
                .collect()
            )
            == reasons[name]
        )
    assert id_remap and "no_parent_left" in reasons["menu_items"].values()

    for row in menu:
        row["restaurant_id"] = id_remap.get(row["restaurant_id"], row["restaurant_id"])
    remaining = {
        name: [row for row in rows if row["id"] not in reasons[name]]
        for name, rows in loaded.items()
    }
    rebuilt = Catalog(spark, str(tmp_path / "clean")).adopt(
        write_tables(tmp_path / "rest", **remaining), CATALOG_TABLES
    )
    merging.merge(rebuilt)
    assert collect_tables(catalog) == collect_tables(rebuilt)

    version = catalog.snapshot().version
    retraction.retract(catalog, "ubereats", retracted_date, retracted_date)
    assert catalog.snapshot().version == version

    # Late-arriving menu items also resolve to the same parents in both catalogs.
    for target in (catalog, rebuilt):
        loading.load(
            target, create_records_df(spark, *(dish("late", uuid) for uuid in "abcdef"))
        )
    assert (
        len(
            {
                tuple(column(target.read("loaded_menu_items"), "restaurant_id"))
                for target in (catalog, rebuilt)
            }
        )
        == 1
    )


@pytest.fixture
def shared_venue(catalog, tmp_path) -> Catalog:
    """Return a catalog where restaurant 2 has been merged into restaurant 1 from a different provider."""
    columns = ("id", "provider", "uuid", "latitude")
    rows = [
        (1, "grubhub", "g", 1.0),
        (2, "ubereats", "u", 1.0),
        (3, "yelp_com", "y", 2.0),
    ]
    restaurants = [
        dict(zip(columns, row), longitude=1.0, scraping_date=date(2024, 1, 1))
        for row in rows
    ]
    menu = [
        {"id": 1, "uuid": "soup", "restaurant_id": 2, "scraping_date": date(2024, 1, 1)}
    ]
    input_dir = write_tables(
        tmp_path / "data", restaurants=restaurants, menu_items=menu
    )
    with catalog.adopt(input_dir, CATALOG_TABLES).transaction() as txn:
        merging.merge_tables(txn)
    return catalog


def make_menu_records(scraping_date: date, **parents: str) -> list[dict]:
    return [
        dish(uuid, parent, **{"scraping date": scraping_date.isoformat()})
        for uuid, parent in parents.items()
    ]


def parent_ids(catalog: Catalog, table_name: str = "menu_items") -> dict[str, int]:
    return dict(catalog.read(table_name).select("uuid", "restaurant_id").collect())


def test_late_menu_item_is_retracted_by_source_provider_not_survivor_provider(
    spark, shared_venue
):
    first_date = date(2024, 2, 1)
    second_date = date(2024, 3, 1)
    late_items = [
        *make_menu_records(first_date, tea="g", pie="u"),
        *make_menu_records(second_date, bun="g", jam="u"),
    ]
    loading.load(shared_venue, create_records_df(spark, *late_items))
    assert set(parent_ids(shared_venue).values()) == {1}

    retraction.retract(shared_venue, "ubereats", first_date, first_date)
    assert parent_ids(shared_venue) == {"soup": 1, "tea": 1, "bun": 1, "jam": 1}
    retraction.retract(shared_venue, "grubhub", date(2024, 1, 1), second_date)
    assert parent_ids(shared_venue) == {"soup": 2, "jam": 2}
    assert parent_ids(shared_venue, "withdrawn_menu_items") == {
        "pie": 2,
        "tea": 1,
        "bun": 1,
    }


def test_upsert_resolves_merged_parent_and_persists_after_retraction(
    spark, shared_venue
):
    scraping_date = date(2024, 2, 1)
    loading.upsert_menu_records(
        shared_venue,
        create_records_df(
            spark, *make_menu_records(scraping_date, tea="g", pie="u", soup="y")
        ),
    )
    assert parent_ids(shared_venue) == {"soup": 3, "tea": 1, "pie": 1}

    retraction.retract(shared_venue, "grubhub", date(2024, 1, 1), scraping_date)
    assert parent_ids(shared_venue) == {"soup": 3, "pie": 2}
