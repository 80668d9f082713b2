"""Compare neighbour searches with brute-force implementations on spatial grid edge cases."""

import random

import pytest

from tests.brute_force import tables
from tests.expected import QUERIES
from tests.helpers import assert_same_rows, write_tables

# Latitude, longitude, spread in degrees and number of points.
POINT_CLUSTERS = [
    (40.0, -100.0, 0.0015, 450),
    (40.001, -100.0, 0.00002, 120),
    (40.0, -100.001, 0.00000002, 40),
    (40.0, -100.0, 0.02, 250),
    (0.0, 180.0, 0.004, 100),
    (0.0, 0.0, 0.004, 60),
    (-65.0, 20.0, 0.006, 80),
]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(7)
    points = [
        (
            lat + rng.uniform(-spread, spread),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread, count in POINT_CLUSTERS
        for _ in range(count)
    ]
    points += [(90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)) for _ in range(50)]
    points += [(-90.0, float(lon)) for lon in range(30)]
    points += [(10.0, 10 + step * 0.0005) for step in range(200)]
    rows = [
        {
            "id": restaurant_id,
            "name": rng.choice(["Café", "CAFE", *map(str, range(20))]),
            "latitude": lat,
            "longitude": lon,
        }
        for restaurant_id, (lat, lon) in enumerate(
            rng.sample(points + points[:100], len(points) + 100)
        )
    ]
    return write_tables(tmp_path_factory.mktemp("points"), restaurants=rows)


@pytest.mark.parametrize(
    "name", ["nearby_duplicates", "nearest_restaurants", "dining_districts"]
)
def test_matches_brute_force_for_dense_clusters_poles_and_antimeridian(
    spark, awkward_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), getattr(tables, name)(awkward_dir)
    )
