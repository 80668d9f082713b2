"""Exact neighbour searches between restaurant locations, implemented as equi-joins on grid cells.

The grid uses 3D Cartesian coordinates, so the poles and the date line need no special handling. Rows
with the same coordinates are first deduplicated into a *site*, and the grid is refined wherever sites
are dense, which avoids an all-pairs comparison in areas such as town centres.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from venuelake.functions import geo, text
from venuelake.operators import graph
from venuelake.operators.relational import lookup_join
from venuelake.schemas import SCHEMAS
from venuelake.sources.workspace import materialize

_AXES = ("x", "y", "z")
_POSITION = ("latitude", "longitude", *_AXES)
# Each refinement level divides the cell width by this factor.
_GRID_REFINEMENT_FACTOR = 4
# Tolerance in metres, well above the floating-point error of a position.
_DISTANCE_TOLERANCE_M = 1e-6
# Cells with more sites than this get a bounding-box check before any per-site comparison.
_DENSE_CELL_THRESHOLD = 16


def nearby_duplicates(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Find pairs of same-name locations within the radius (default 100 m), which the exact merge misses."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    named_sites = sites(
        restaurants.filter(text.has_content("name")).withColumn(
            "name", text.fold("name")
        ),
        ["name"],
    )
    width = lit(2 * radius_m)
    grid_index = named_sites.select(
        "name", _grid_cell(width).alias("cell"), _other_site_struct()
    )
    pairs = lookup_join(
        _with_candidate_cells(named_sites, lit(radius_m), width),
        grid_index,
        ["name", "cell"],
        "inner",
    )
    distances = pairs.filter(col("site_id") < col("other.site_id")).select(
        col("site_id").alias("left_id"),
        col("other.site_id").alias("right_id"),
        _distance().alias("distance_m"),
    )
    return distances.filter(col("distance_m") <= radius_m)


def nearest_restaurants(
    spark: SparkSession, data_dir: str, count: int = 5, radius_m: float = 1000.0
) -> DataFrame:
    """Find the k nearest neighbours of each restaurant location (by default, five within 1 km).

    First computes an upper bound on each site's k-th neighbour distance, then searches the grid level
    whose cell width is close to that bound.
    """
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    search_radius = least(col("sure_within") + 0.002, lit(radius_m))
    level = floor(log(float(_GRID_REFINEMENT_FACTOR), 2 * radius_m / search_radius))
    bounded = _with_knn_distance_bound(sites(restaurants), count)
    query_sites = materialize(
        bounded.select(
            "site_id", *_POSITION, search_radius.alias("reach"), level.alias("level")
        )
    )

    width = 2 * radius_m / F.pow(float(_GRID_REFINEMENT_FACTOR), "level")
    levels_in_use = query_sites.agg(collect_set("level")).scalar()
    indexed = query_sites.withColumn("levels", levels_in_use).withColumn(
        "level", explode("levels")
    )
    grid_index = indexed.select(
        "level", _grid_cell(width).alias("cell"), _other_site_struct()
    )
    pairs = lookup_join(
        _with_candidate_cells(query_sites, col("reach"), width),
        grid_index,
        ["level", "cell"],
        "inner",
    )
    neighbours = (
        pairs.filter(col("site_id") != col("other.site_id"))
        .withColumn("distance_m", _distance())
        .filter(col("distance_m") <= col("reach"))
    )
    distance_window = Window.partitionBy("site_id").orderBy(
        floor(col("distance_m") * 1000 + 0.5), "other.site_id"
    )
    ranked = neighbours.withColumn("place", row_number().over(distance_window)).filter(
        col("place") <= count
    )
    return ranked.select(
        "site_id", "place", col("other.site_id").alias("neighbour_id"), "distance_m"
    )


def dining_districts(
    spark: SparkSession, data_dir: str, radius_m: float = 150.0, min_neighbours: int = 4
) -> DataFrame:
    """Cluster restaurant locations with DBSCAN (by default, a core site has at least four neighbours within 150 m)."""
    restaurants = spark.read.schema(SCHEMAS["restaurants"]).parquet(
        f"{data_dir}/restaurants.parquet"
    )
    edges = _count_sites_within_radius(
        sites(restaurants), radius_m, max(_DENSE_CELL_THRESHOLD, min_neighbours)
    )
    neighbour_counts = materialize(
        edges.groupBy("site_id").agg((F.sum("sites") - 1).alias("neighbours"))
    )
    is_core = col("neighbours") >= min_neighbours
    core_sites = neighbour_counts.filter(is_core).select("site_id")
    edges_to_cores = lookup_join(
        edges, core_sites.withColumnRenamed("site_id", "anchor"), "anchor", "left_semi"
    )
    roots = graph.find_component_roots(
        edges_to_cores.join(core_sites, "site_id", "left_semi").select(
            "site_id", "anchor"
        )
    )
    candidate_districts = lookup_join(
        edges_to_cores, roots.withColumnRenamed("id", "anchor"), "anchor"
    )
    assignments = candidate_districts.groupBy("site_id").agg(
        F.min(coalesce("root", "anchor")).alias("district_id")
    )
    role = (
        when(is_core, "core")
        .when(col("district_id").isNotNull(), "border")
        .otherwise("isolated")
    )
    return neighbour_counts.join(assignments, "site_id", "left").select(
        "site_id", role.alias("role"), "district_id", "neighbours"
    )


def sites(restaurants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate restaurants on their coordinates and ``by`` columns, using the lowest id as ``site_id``."""
    points = restaurants.filter(geo.has_coordinates()).groupBy(
        "latitude", "longitude", *by
    )
    return points.agg(F.min("id").alias("site_id")).withColumns(geo.to_cartesian())


def _with_knn_distance_bound(points: DataFrame, count: int) -> DataFrame:
    """Add ``sure_within``: a radius guaranteed to contain at least ``count`` other sites, or null.

    Any ``count`` other sites give a valid upper bound. Sites that are adjacent on a Z-order curve are
    usually close in space, so using them keeps the bound tight.
    """

    def spread_bits(coordinate_col: str) -> Column:
        scaled = floor(pmod(coordinate_col, lit(360.0)) / 360 * (2**31 - 1))
        return conv(F.bin(scaled), 4, 10).cast("bigint")

    with_z_order = points.withColumn(
        "_curve", spread_bits("latitude") * 2 + spread_bits("longitude")
    )
    partitioned = with_z_order.repartitionByRange("_curve", "site_id").withColumn(
        "_stretch", spark_partition_id()
    )
    z_order_window = (
        Window.partitionBy("_stretch").orderBy("_curve").rowsBetween(-count, count)
    )
    nearby = partitioned.withColumn(
        "_nearby", collect_list(struct("latitude", "longitude")).over(z_order_window)
    )
    distances = transform(
        "_nearby",
        lambda point: geo.distance_m(
            "latitude", "longitude", point.latitude, point.longitude
        ),
    )
    return nearby.select(
        *points.columns, get(sort_array(distances), count).alias("sure_within")
    )


def _count_sites_within_radius(
    points: DataFrame, radius_m: float, dense_threshold: int
) -> DataFrame:
    """Count the sites within the radius of each site, including itself, as ``(site_id, anchor, sites)``.

    Counts are grouped by ``anchor``. A site's anchor is its own id, except in a dense cell half the radius
    wide, where all sites are mutual neighbours and share the lowest id. Dense cells entirely inside or
    outside the radius are resolved by bounding box; only those crossing the boundary are subdivided.
    """
    width = 2 * radius_m
    query_sites = _with_candidate_cells(points, lit(radius_m), lit(width))
    candidates = points.withColumn("anchor", lit(None).cast("bigint"))
    chord_m = geo.chord_length_m(radius_m)
    level_counts = []
    while True:
        grid_index, candidates = _build_grid_index(candidates, width, dense_threshold)
        pairs = lookup_join(query_sites, grid_index, "cell", "inner")
        within_radius = coalesce(
            _distance() <= radius_m,
            _distance_to_box(farthest=True) <= chord_m - _DISTANCE_TOLERANCE_M,
        )
        intersects = col("part").isNotNull() & (
            _distance_to_box(farthest=False) <= chord_m + _DISTANCE_TOLERANCE_M
        )
        matches = pairs.filter(within_radius | intersects).withColumn(
            "cell", when(~within_radius, col("part"))
        )
        matches = materialize(
            matches.groupBy("site_id", *_POSITION, "anchor", "cell").agg(
                F.sum("sites").alias("sites")
            )
        )
        level_counts.append(
            matches.filter(col("cell").isNull()).select("site_id", "anchor", "sites")
        )
        query_sites = matches.filter(col("cell").isNotNull()).drop("anchor", "sites")
        if query_sites.isEmpty():
            return reduce(DataFrame.union, level_counts)
        width /= _GRID_REFINEMENT_FACTOR


def _build_grid_index(
    candidates: DataFrame, width: float, dense_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Index sites by ``cell``, with one bounding box per dense subcell (``part``) and one row per remaining site.

    Also returns the sites in dense subcells, which are the candidates for the next refinement level.
    """
    with_cells = candidates.withColumns(
        {
            "cell": _grid_cell(lit(width)),
            "part": _grid_cell(lit(width / _GRID_REFINEMENT_FACTOR)),
        }
    )
    subcells = with_cells.groupBy("part").agg(
        F.count("*").alias("sites"), F.min("site_id").alias("lowest")
    )
    dense_subcells = subcells.filter(
        (col("sites") > dense_threshold) & lit(width > _DISTANCE_TOLERANCE_M)
    ).drop("sites")
    anchor = coalesce("anchor", "lowest", "site_id")
    anchored = materialize(
        lookup_join(with_cells, dense_subcells, "part").withColumn("anchor", anchor)
    )
    sparse_sites = anchored.filter(col("lowest").isNull()).select(
        "cell", "anchor", lit(1).alias("sites"), _other_site_struct()
    )
    dense_sites = anchored.filter(col("lowest").isNotNull()).drop("lowest")
    boxes = dense_sites.groupBy("cell", "part", "anchor").agg(
        F.count("*").alias("sites"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    return sparse_sites.unionByName(boxes, allowMissingColumns=True), dense_sites


def _grid_cell(width: Column) -> Column:
    return struct(*(floor(col(axis) / width).alias(axis) for axis in _AXES))


def _with_candidate_cells(
    points: DataFrame, radius: Column, width: Column
) -> DataFrame:
    """Explode each point into one row per ``cell`` that may intersect its search radius."""
    for axis in _AXES:
        low, high = (
            floor((col(axis) + sign * (radius + _DISTANCE_TOLERANCE_M)) / width)
            for sign in (-1, 1)
        )
        points = points.withColumn(f"_{axis}", explode(sequence(low, high)))
    cell = struct(*(col(f"_{axis}").alias(axis) for axis in _AXES))
    return points.withColumn("cell", cell).drop(*(f"_{axis}" for axis in _AXES))


def _other_site_struct() -> Column:
    return struct("site_id", "latitude", "longitude").alias("other")


def _distance() -> Column:
    return geo.distance_m("latitude", "longitude", "other.latitude", "other.longitude")


def _distance_to_box(farthest: bool) -> Column:
    """Return the Euclidean distance to the farthest or nearest point of a bounding box."""
    squared_distance = lit(0.0)
    for axis in _AXES:
        above_low = col(axis) - col(f"low_{axis}")
        below_high = col(f"high_{axis}") - col(axis)
        delta = (
            greatest(above_low, below_high)
            if farthest
            else greatest(-above_low, -below_high, lit(0.0))
        )
        squared_distance += delta**2
    return sqrt(squared_distance)
