"""K-means clustering of employees by their mix of sports.

Most employees have one main sport, so initializing clusters from it converges in a few iterations
of Lloyd's algorithm. MLlib's k-means does not accept this initialization, and its random one
produces less compact clusters that vary with how the data is partitioned.

Sport mixes and centroids are sparse, with one row per observed sport, to support any catalog size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.operators.activities import deduplicate_activities, with_catalog
from movemerit.operators.skew import join_small_dimension
from movemerit.sources.scratch import materialize

# Convergence tolerance: the maximum share of employees closer to another segment's centroid.
_MISPLACED_SHARE = 0.002


def segment_employees(
    activities: DataFrame, employees: DataFrame, catalog: DataFrame, n_segments: int = 6
) -> DataFrame:
    """Return each active employee's ``segment`` and ``squared_distance`` to its centroid."""
    catalog_activities = deduplicate_activities(
        with_catalog(activities, catalog, "left_semi"), "employee_id", "sport_type"
    )
    profiles = materialize(
        catalog_activities.groupBy("employee_id", "sport_type")
        .count()
        .groupBy("employee_id")
        .agg(
            F.sum("count").alias("n_activities"),
            F.collect_list(F.struct("count", "sport_type")).alias("mix"),
        )
        .join(employees, "employee_id", "left_semi")
    )
    assignments = profiles.withColumn(
        "segment", _segment_by_main_sport(profiles, n_segments)
    )
    assigned_distance = F.element_at("distances", F.col("segment"))
    min_distance = F.array_min("distances")
    while True:
        with_distances = materialize(_with_centroid_distances(assignments, n_segments))
        n_employees, n_misassigned = with_distances.agg(
            F.count("*"), F.count_if(assigned_distance > min_distance + 1e-9)
        ).first()
        if n_misassigned <= n_employees * _MISPLACED_SHARE:
            result = with_distances.withColumn("squared_distance", assigned_distance)
            return result.select(
                "employee_id", "n_activities", "segment", "squared_distance"
            )
        reassigned = with_distances.withColumn(
            "segment", F.array_position("distances", min_distance).cast("int")
        )
        assignments = reassigned.drop("distances")


def _segment_by_main_sport(profiles: DataFrame, n_segments: int) -> Column:
    """Assign a segment to each of the most common main sports, and the last one to all others."""
    main_sport = F.array_max("mix").sport_type
    ranked_sports = (
        profiles.groupBy(main_sport.alias("main"))
        .count()
        .orderBy(F.desc("count"), "main")
    )
    top_sports = F.lit([row.main for row in ranked_sports.take(n_segments - 1)]).cast(
        "array<string>"
    )
    return F.coalesce(
        F.nullifzero(F.array_position(top_sports, main_sport)), F.lit(n_segments)
    ).cast("int")


def _with_centroid_distances(assignments: DataFrame, n_segments: int) -> DataFrame:
    """Add the squared ``distances`` to all centroids, with null for empty segments.

    Each distance is the centroid's squared norm, adjusted for the few sports the employee records.
    """
    segments = range(1, n_segments + 1)
    sizes = dict(assignments.groupBy("segment").count().collect())
    share = F.col("count") / F.col("n_activities")
    sport_counts = assignments.select(
        "employee_id", "segment", "n_activities", F.inline("mix")
    )
    means = (
        _deterministic_sum(F.when(F.col("segment") == n, share).otherwise(0))
        / sizes.get(n)
        for n in segments
    )
    centroids = materialize(
        sport_counts.groupBy("sport_type").agg(F.array(*means).alias("means"))
    )
    mean = {n: F.col("means")[n - 1] for n in segments}
    squared_norms = centroids.agg(
        *(_deterministic_sum(mean[n] ** 2) for n in segments)
    ).first()
    distances = (
        F.abs(_deterministic_sum(share * (share - 2 * mean[n])) + squared_norms[n - 1])
        for n in segments
    )
    joined = join_small_dimension(
        sport_counts, centroids, "sport_type", "inner", spread_by=["employee_id"]
    )
    employee_distances = joined.groupBy("employee_id").agg(
        F.array(*distances).alias("distances")
    )
    return assignments.join(employee_distances, "employee_id")


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals, so the result does not depend on task completion order."""
    return F.sum(value.cast("decimal(17,15)")).cast("double")
