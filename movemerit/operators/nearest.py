"""Exact nearest-neighbour search on the globe, at any distance and any point density.

Points are indexed in a hierarchical 3D grid, so the poles and the date line need no special cases.
Each query traverses the grid with one join per level, pruning cells that lie beyond its best
distance so far. That bound is initialised from the query's neighbours on a Z-order curve, so the
search starts at a level whose cell size is close to their distance rather than at the root.
"""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movemerit.functions import geo
from movemerit.functions.numbers import clamp
from movemerit.operators.skew import skew_aware_join
from movemerit.session import run_concurrently
from movemerit.sources.scratch import materialize

# The largest cubes are the eight octants of the globe.
_CUBE_SIZES_KM = (16384, 2048, 256, 32, 4, 0.5)
_POINTS_PER_CUBE = 512
_Z_ORDER_BITS = 30
_AXES = "xyz"
_ROUNDING_TOLERANCE_KM = 1e-6


def find_nearest_points(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Find the nearest of ``points`` for each distinct ``lat`` and ``lon`` in ``queries``.

    The ``nearest`` column is a struct of lat and lon. Ties are broken by lowest latitude, then
    lowest longitude. Rows without valid coordinates are ignored in both inputs.
    """
    spots = materialize(_get_distinct_coordinates(points))
    bounded_queries = materialize(
        _with_initial_distance_bound(
            materialize(_get_distinct_coordinates(queries)), spots
        )
    )
    best_distance = F.col("seen")
    search_radius = F.col("seen") + _ROUNDING_TOLERANCE_KM
    levels = _build_grid_levels(_with_cartesian_coordinates(spots))
    # Start each query at the finest level where its search radius spans at most two cubes per axis.
    start_km = F.least(
        *(F.when(2 * search_radius < size, float(size)) for size in levels)
    )

    def join_children(frontier: DataFrame, children: DataFrame) -> DataFrame:
        return skew_aware_join(
            _with_cartesian_coordinates(frontier),
            children,
            "parent",
            "inner",
            spread_by=["lat", "lon"],
        )

    frontier = bounded_queries.filter(start_km.isNull()).withColumn(
        "parent", _cube_key(None)
    )
    for size, cubes in levels.items():
        candidates = (
            join_children(frontier, cubes)
            .withColumn("gap", _euclidean_distance(F.col("low"), F.col("high")))
            .filter(F.col("gap") <= search_radius)
            .withColumn(
                "seen", F.least(best_distance, _euclidean_distance(F.col("sample")))
            )
            .withColumn(
                "seen", F.min(best_distance).over(Window.partitionBy("lat", "lon"))
            )
            .filter(F.col("gap") <= search_radius)
            .select(*bounded_queries.columns, F.col("cube").alias("parent"))
        )
        new_queries = _with_cartesian_coordinates(
            bounded_queries.filter(start_km == size)
        )
        neighbor_key = F.explode(_neighbor_cube_keys(search_radius, size))
        frontier = materialize(
            candidates.union(new_queries.select(*bounded_queries.columns, neighbor_key))
        )
    leaves = _with_cartesian_coordinates(spots).select(
        _cube_key(min(levels)).alias("parent"),
        F.array(*_AXES).alias("sample"),
        F.struct("lat", "lon").alias("nearest"),
    )
    return (
        join_children(frontier, leaves)
        .withColumn("gap", _euclidean_distance(F.col("sample")))
        .filter(F.col("gap") <= search_radius)
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("gap", "nearest")).nearest.alias("nearest"))
    )


def z_order_index(bits: int) -> Column:
    """Compute the Z-order index by interleaving ``bits`` bits each of ``lon`` and ``lat``."""

    def spread_bits(col_name: str) -> Column:
        quantized = F.floor(clamp(F.col(col_name) / 360 + 0.5, 0, 1) * 2**bits)
        return F.conv(F.bin(quantized), 4, 10).cast("long")

    return 2 * spread_bits("lat") + spread_bits("lon")


def _get_distinct_coordinates(df: DataFrame) -> DataFrame:
    return (
        df.filter(geo.is_valid_position(F.col("lat"), F.col("lon")))
        .select("lat", "lon")
        .distinct()
    )


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    coordinates = {
        axis: geo.EARTH_RADIUS_KM * component
        for axis, component in zip(_AXES, unit_vector, strict=True)
    }
    return df.withColumns(coordinates)


def _with_initial_distance_bound(queries: DataFrame, spots: DataFrame) -> DataFrame:
    """Add ``seen``: the distance to the closer Z-order neighbour, or infinity if there is none."""
    partitioned = (
        queries.withColumn("is_point", F.lit(False))
        .union(spots.withColumn("is_point", F.lit(True)))
        .withColumn("curve", z_order_index(_Z_ORDER_BITS))
        .repartitionByRange("curve")
        .withColumn("stretch", F.spark_partition_id())
        .repartition("stretch")
    )
    last_point = F.last(F.when(F.col("is_point"), F.array(*_AXES)), ignorenulls=True)
    window = Window.partitionBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    neighbors = {
        "before": last_point.over(window.orderBy("curve", "is_point")),
        "after": last_point.over(window.orderBy(F.desc("curve"), F.desc("is_point"))),
    }
    best_distance = F.least(
        *(_euclidean_distance(F.col(name)) for name in neighbors), F.lit(float("inf"))
    )
    with_neighbors = (
        _with_cartesian_coordinates(partitioned)
        .withColumns(neighbors)
        .filter(~F.col("is_point"))
    )
    return with_neighbors.select("lat", "lon", best_distance.alias("seen"))


def _build_grid_levels(spots: DataFrame) -> dict[float, DataFrame]:
    """Build the grid levels from coarse to fine, subdividing while any cube has too many points."""
    builders = {
        size: partial(_aggregate_cubes, spots, parent_size, size)
        for parent_size, size in zip(
            (None, *_CUBE_SIZES_KM), _CUBE_SIZES_KM, strict=False
        )
    }
    levels, size = run_concurrently(spots.sparkSession, builders), _CUBE_SIZES_KM[-1]
    exceeds_capacity = F.col("n_points") > _POINTS_PER_CUBE
    while (
        size > _ROUNDING_TOLERANCE_KM
        and not levels[size].filter(exceeds_capacity).isEmpty()
    ):
        levels[size / 8] = _aggregate_cubes(spots, size, size / 8)
        size /= 8
    return levels


def _cube_key(size_km: float | None) -> Column:
    """Return the row's cube key, or the root key for ``None``. Hash collisions are harmless."""
    if size_km is None:
        return F.lit(0).cast("long")
    return F.xxhash64(*(F.floor(F.col(axis) / size_km) for axis in _AXES))


def _neighbor_cube_keys(radius: Column, size_km: float) -> Column:
    """Return the keys of cubes within ``radius`` per axis; it must be under half the cube size."""
    axis_bounds = (
        [F.floor((F.col(axis) + offset) / size_km) for offset in (-radius, radius)]
        for axis in _AXES
    )
    return F.array_distinct(
        F.array(*(F.xxhash64(*corner) for corner in product(*axis_bounds)))
    )


def _aggregate_cubes(
    spots: DataFrame, parent_km: float | None, size_km: float
) -> DataFrame:
    """Compute the bounding box, a ``sample`` point and the point count of each non-empty cube."""
    return materialize(
        spots.groupBy(
            _cube_key(parent_km).alias("parent"), _cube_key(size_km).alias("cube")
        ).agg(
            F.array(*map(F.min, _AXES)).alias("low"),
            F.array(*map(F.max, _AXES)).alias("high"),
            F.array(*map(F.first, _AXES)).alias("sample"),
            F.count("*").alias("n_points"),
        )
    )


def _euclidean_distance(low: Column, high: Column | None = None) -> Column:
    """Return the 3D distance to a point or bounding box; it ranks like great-circle distance."""
    high, point = low if high is None else high, list(map(F.col, _AXES))
    deltas = (
        F.greatest(low[i] - point[i], point[i] - high[i], F.lit(0)) for i in range(3)
    )
    return F.when(low.isNotNull(), F.sqrt(sum(delta**2 for delta in deltas)))
