"""Find the office location that minimises each business unit's mean commute (geometric median).

Gradient methods need dozens of passes over all homes. Instead, each pass bins the homes into a
log-polar grid centred on the current estimate. The number of cells is bounded regardless of the
unit's headcount. Replacing each cell's homes with their centroid never increases the mean
distance, so solving the reduced problem gives both the next estimate and a lower bound. Iteration
stops once the exact mean distance at the estimate is within tolerance of that bound, typically
after two or three passes.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.geo import Position
from movemerit.functions.numbers import clamp
from movemerit.operators.keyed import union_by_name
from movemerit.operators.skew import skew_aware_join, with_reliable_size_estimate
from movemerit.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kilometres per degree of latitude and longitude in a planar projection of the office's region.
KM_PER_DEGREE = (111.19, 80.57)

# Cell size is both the angle in radians and the radial width relative to the radius. Rings range
# from a nanometre to beyond any distance on Earth, giving at most 158 x 1,001 cells.
_CELL_SIZE = 0.04
_RING_INDEX_RANGE = (-700, 300)
_MAX_SOLVER_ITERATIONS = 600
_MIN_IMPROVEMENT = 1e-7

_SOLUTION_SCHEMA = """
    business_unit string, n_homes bigint, office_mean_km double, site_lat double, site_lon double,
    site_mean_km double, least_possible_km double, step_north double, step_east double,
    earlier_mean_km double"""


def find_optimal_sites(
    employees: DataFrame, office: tuple[float, float], tolerance: float = 0.0009
) -> DataFrame:
    """Find a site per unit whose mean distance is provably within ``tolerance`` of the optimum.

    ``employees`` has employee_id, business_unit, lat and lon. Rows without coordinates are ignored.
    If the tolerance is too tight for the grid, a unit stops once a pass brings no improvement.
    """
    homes = materialize(
        employees.where(F.col("lat").isNotNull()).select(
            "employee_id", F.struct("business_unit").alias("unit"), "lat", "lon"
        )
    )
    estimates = with_reliable_size_estimate(
        homes.groupBy("unit").agg(
            _stable_mean("lat").alias("site_lat"), _stable_mean("lon").alias("site_lon")
        )
    )
    has_converged = F.col("site_mean_km") <= F.col("least_possible_km") * (
        1 + tolerance
    )
    has_stalled = F.col("site_mean_km") >= F.col("earlier_mean_km") * (
        1 - _MIN_IMPROVEMENT
    )
    estimates = estimates.withColumn("earlier_mean_km", F.lit(math.inf))
    results = []
    while True:
        cells = _aggregate_grid_cells(
            skew_aware_join(
                homes, estimates, "unit", "inner", spread_by=["employee_id"]
            ),
            office,
        )
        solutions = materialize(
            cells.groupBy("business_unit").applyInPandas(_solve_unit, _SOLUTION_SCHEMA)
        )
        results.append(
            solutions.where(has_converged | has_stalled).select(*solutions.columns[:6])
        )
        estimates = solutions.where(~(has_converged | has_stalled)).select(
            F.struct("business_unit").alias("unit"),
            (F.col("site_lat") + F.col("step_north") / KM_PER_DEGREE[0]).alias(
                "site_lat"
            ),
            (F.col("site_lon") + F.col("step_east") / KM_PER_DEGREE[1]).alias(
                "site_lon"
            ),
            F.col("site_mean_km").alias("earlier_mean_km"),
        )
        if estimates.isEmpty():
            return union_by_name(results)


def compute_geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weighted geometric median and a lower bound on its weighted mean distance.

    Uses the ellipsoid method. Unlike Weiszfeld's algorithm, it does not slow down when the median
    coincides with an input point, which happens when many employees share an address.
    """
    weights = weights / weights.sum()
    centre = weights @ points
    axes = np.eye(2) * 2 * (weights @ np.hypot(*(centre - points).T))
    best_point = centre
    upper_bound = math.inf
    lower_bound = 0.0
    for _ in range(_MAX_SOLVER_ITERATIONS):
        offsets = centre - points
        distances = np.hypot(*offsets.T)
        mean_distance = weights @ distances
        if mean_distance < upper_bound:
            best_point, upper_bound = centre, mean_distance
        inverse_distance_weights = np.divide(
            weights, distances, out=np.zeros_like(weights), where=distances > 0
        )
        scaled_gradient = axes.T @ (inverse_distance_weights @ offsets)
        max_improvement = math.hypot(*scaled_gradient)
        lower_bound = max(
            lower_bound, min(mean_distance - max_improvement, upper_bound)
        )
        if upper_bound - lower_bound <= 1e-6 * upper_bound:
            break
        direction = scaled_gradient / max_improvement
        step = axes @ direction
        centre = centre - step / 3
        axes = 2 / math.sqrt(3) * axes + (2 / 3 - 2 / math.sqrt(3)) * np.outer(
            step, direction
        )
    return best_point, lower_bound


def _stable_mean(col_name: str) -> Column:
    """Return the mean clamped to the column's range, so it is exact when all values are equal."""
    return clamp(F.avg(col_name), F.min(col_name), F.max(col_name))


def _offsets_km(origin: Position) -> tuple[Column, Column]:
    north = (F.col("lat") - origin[0]) * KM_PER_DEGREE[0]
    return north, (F.col("lon") - origin[1]) * KM_PER_DEGREE[1]


def _aggregate_grid_cells(homes: DataFrame, office: tuple[float, float]) -> DataFrame:
    north, east = _offsets_km((F.col("site_lat"), F.col("site_lon")))
    radius = F.hypot(north, east)
    return homes.groupBy(
        F.col("unit.business_unit").alias("business_unit"),
        "site_lat",
        "site_lon",
        "earlier_mean_km",
        clamp(F.floor(F.log(radius) / _CELL_SIZE), *_RING_INDEX_RANGE).alias("ring"),
        F.floor(F.atan2(north, east) / _CELL_SIZE).alias("sector"),
    ).agg(
        F.count("*").alias("n_homes"),
        F.avg(north).alias("north"),
        F.avg(east).alias("east"),
        F.sum(radius).alias("km_to_site"),
        F.sum(F.hypot(*_offsets_km(office))).alias("km_to_office"),
    )


def _solve_unit(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values(["ring", "sector"])
    step, lower_bound = compute_geometric_median(
        cells[["north", "east"]].to_numpy(), cells.n_homes.to_numpy()
    )
    n_homes = cells.n_homes.sum()
    return cells.iloc[:1][
        ["business_unit", "site_lat", "site_lon", "earlier_mean_km"]
    ].assign(
        n_homes=n_homes,
        office_mean_km=cells.km_to_office.sum() / n_homes,
        site_mean_km=cells.km_to_site.sum() / n_homes,
        least_possible_km=lower_bound,
        step_north=step[0],
        step_east=step[1],
    )
