"""Transformations for the activity feed: by far the largest table, with duplicates and a hot key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.dates import month_start, add_seconds, seconds_between
from movemerit.functions.numbers import is_out_of_bounds, positive_part
from movemerit.functions.text import fix_label, null_if_empty
from movemerit.operators.cleaning import UNKNOWN_EMPLOYEE
from movemerit.operators.constraints import activity_constraints, first_broken, orphans
from movemerit.operators.skew import (
    transform_by_key,
    skew_aware_join,
    join_small_dimension,
    with_reliable_size_estimate,
)
from movemerit.policy import DISTANCE_RANGE, DURATION_RANGE, SPORT_LABEL_FIXES


def deduplicate_activities(activities: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per activity, with ``activity_id`` and the given columns.

    Rows that share an id are exact duplicates, so a hash aggregate removes them, including
    map-side before the shuffle.
    """
    return activities.select("activity_id", *columns).distinct()


def join_employees(
    activities: DataFrame, employees: DataFrame, *columns: Column | str
) -> DataFrame:
    """Inner-join deduplicated activities to employees, keeping ``columns`` and employee columns."""
    assigned_activities = activities.filter(F.col("employee_id").isNotNull())
    facts = deduplicate_activities(assigned_activities, "employee_id", *columns)
    return skew_aware_join(
        facts,
        employees,
        "employee_id",
        "inner",
        spread_by=["activity_id"],
        profile=assigned_activities,
    )


def count_activities(activities: DataFrame, has_duplicates: bool = True) -> DataFrame:
    """Compute ``nb_activities`` per employee. ``has_duplicates=False`` avoids shuffling the ids."""
    count = F.count_distinct("activity_id") if has_duplicates else F.count("*")
    assigned_activities = activities.filter(F.col("employee_id").isNotNull())
    return assigned_activities.groupBy("employee_id").agg(count.alias("nb_activities"))


def with_catalog(
    activities: DataFrame, catalog: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the sport catalog, without shuffling the activities if the catalog is small."""
    return join_small_dimension(
        activities, catalog, "sport_type", how, spread_by=["activity_id"]
    )


def speed() -> Column:
    """Return speed in metres per second, or null unless distance and duration are both positive."""
    distance = F.col("distance_m")
    seconds = F.col("elapsed_seconds")
    return F.when((distance > 0) & (seconds > 0), distance / seconds)


def fill_missing_fields(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalize sport labels and derive missing fields from the recorded values.

    A missing duration is derived from the end date, falling back to distance divided by the sport's
    usual speed. A missing end date is derived from the duration. Distance is set to null for sports
    where it does not apply.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    distance = F.col("distance_m")
    usual_speed = F.col("usual_speed")
    derived_seconds = F.when(
        end.isNotNull(), seconds_between(start, end).try_cast("int")
    ).when((distance > 0) & (usual_speed > 0), (distance / usual_speed).try_cast("int"))
    return (
        feed.withColumn("sport_type", fix_label(F.col("sport_type"), SPORT_LABEL_FIXES))
        .transform(with_catalog, catalog)
        .withColumn(
            "distance_m", F.when(F.coalesce("has_distance", F.lit(True)), distance)
        )
        .withColumn("elapsed_seconds", F.coalesce("elapsed_seconds", derived_seconds))
        .withColumn(
            "end_date", F.coalesce(end, add_seconds(start, F.col("elapsed_seconds")))
        )
        .withColumn("comment_text", null_if_empty(F.col("comment_text")))
        .select(*feed.columns)
    )


def validate_activities(
    feed: DataFrame, catalog: DataFrame, employees: DataFrame
) -> DataFrame:
    """Fill missing fields, deduplicate, and add a rejection ``reason`` (null for valid rows).

    An activity with a null employee id is valid; one that references an unknown employee is not.
    The feed is joined to the small set of unknown ids rather than the full employee table, so its
    wide rows are usually shuffled only once, for deduplication.
    """
    unknown_ids = with_reliable_size_estimate(orphans(feed, employees))
    filled = fill_missing_fields(feed, catalog)
    spread_by = ["activity_id", F.spark_partition_id()]
    flagged = skew_aware_join(
        filled, unknown_ids, "employee_id", spread_by=spread_by, profile=feed
    )
    reason = F.coalesce(
        first_broken(activity_constraints()),
        F.when(F.col("n_rows") > 0, UNKNOWN_EMPLOYEE),
    )
    return flagged.select(*feed.columns, reason.alias("reason")).distinct()


def implausibility_reason() -> Column:
    """Return the first plausibility check an activity fails, or null. Requires catalog columns."""
    return (
        F.when(is_out_of_bounds(F.col("distance_m"), DISTANCE_RANGE), "distance_range")
        .when(
            is_out_of_bounds(F.col("elapsed_seconds"), DURATION_RANGE), "duration_range"
        )
        .when(F.col("end_date") < F.col("start_date"), "ends_before_start")
        .when(speed() > F.col("max_speed"), "too_fast")
        .when(speed() < F.col("min_speed"), "too_slow")
    )


def find_implausible_activities(activities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return activities that fail a plausibility check, with their speed and the failure reason."""
    reason = implausibility_reason()
    implausible = with_catalog(activities, catalog).filter(reason.isNotNull())
    return deduplicate_activities(
        implausible,
        "employee_id",
        "sport_type",
        speed().alias("speed"),
        reason.alias("reason"),
    )


def rollup(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate activities, distinct employees, metres and seconds by unit, sport and month.

    All subtotals are included. ``totalled`` is a bitmask of the rolled-up dimensions: 4 for unit,
    2 for sport, 1 for month. Each employee belongs to one unit, so distinct employee counts are
    additive across units. Only the four grouping sets of sport and month are therefore computed per
    employee, and the other four are derived from the small aggregated result.
    """
    subtotal_keys = ["totalled", "sport_type", "activity_month"]
    activity_measures = ["n_activities", "total_distance_m", "total_seconds"]
    employee_units = employees.select("employee_id", "business_unit")

    def aggregate_by_employee(df: DataFrame) -> DataFrame:
        deduplicated = df.distinct().withColumns(
            {"totalled": F.lit(0), "n_activities": F.lit(1)}
        )
        base_totals = _sum_measures(
            deduplicated, ["employee_id", *subtotal_keys], activity_measures
        )
        subtotals = _with_subtotal(
            _with_subtotal(base_totals, "activity_month", 1), "sport_type", 2
        )
        return _sum_measures(
            subtotals, ["employee_id", *subtotal_keys], activity_measures
        ).join(employee_units, "employee_id")

    facts = activities.select(
        "activity_id",
        "employee_id",
        "sport_type",
        month_start(F.col("start_date")).alias("activity_month"),
        positive_part("distance_m").alias("total_distance_m"),
        positive_part("elapsed_seconds").alias("total_seconds"),
    )
    employee_totals = transform_by_key(
        facts, "employee_id", aggregate_by_employee
    ).withColumn("n_employees", F.lit(1))
    group_keys = ["totalled", "business_unit", "sport_type", "activity_month"]
    measures = ["n_activities", "n_employees", "total_distance_m", "total_seconds"]
    unit_totals = _sum_measures(employee_totals, group_keys, measures)
    return _sum_measures(
        _with_subtotal(unit_totals, "business_unit", 4), group_keys, measures
    )


def _sum_measures(
    df: DataFrame, group_keys: list[str], measures: list[str]
) -> DataFrame:
    return df.groupBy(*group_keys).agg(*(F.sum(name).alias(name) for name in measures))


def _with_subtotal(df: DataFrame, dimension: str, bit: int) -> DataFrame:
    """Add a copy of each row with a null ``dimension``. Unlike ``cube``, preserves partitioning."""
    return df.withColumn("bit", F.explode(F.lit([0, bit]))).withColumns(
        {
            "totalled": F.col("totalled") + F.col("bit"),
            dimension: F.when(F.col("bit") == 0, F.col(dimension)),
        }
    )
