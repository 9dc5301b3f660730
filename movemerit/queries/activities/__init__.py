"""Queries for wellness eligibility, activity aggregates and activity feed profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from movemerit.operators import activities, profiling, wellness
from movemerit.queries.common import PEOPLE_TABLES, POLICY, CURRENT_RUN
from movemerit.sources.tables import Tables


def wellness_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wellness days over a trailing 12-month window and flag who would lose eligibility."""
    return wellness.compute_trailing_eligibility(
        *_load_people_tables(spark, data_dir), CURRENT_RUN
    )


def wellness_rolling_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each sport declarer first and last met the activity minimum in a rolling year."""
    return wellness.compute_rolling_qualification(
        *_load_people_tables(spark, data_dir), POLICY.min_activities
    )


def overlap_adjusted_wellness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify employees who meet the minimum only through duplicate or split activities."""
    return wellness.compute_overlap_adjusted_eligibility(
        *_load_people_tables(spark, data_dir), POLICY
    )


def declared_vs_practised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared and recorded sports; flag employees who only lack a declaration to qualify."""
    return wellness.compare_declared_and_practised(
        *_load_people_tables(spark, data_dir), POLICY
    )


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activities by business unit, sport and month, with all subtotals."""
    tables = Tables(spark, data_dir)
    return activities.rollup(tables["activities"], tables["employees"])


def approx_active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active employees for each sport by month, by year and overall."""
    return profiling.estimate_active_employees(Tables(spark, data_dir)["activities"])


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance and duration quantiles per sport."""
    activities_df = Tables(spark, data_dir)["activities"]
    return profiling.estimate_quantiles_by_sport(
        activities_df, ["distance_m", "elapsed_seconds"]
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with roughly 1% or more of a sport's activities."""
    tables = Tables(spark, data_dir)
    return profiling.find_heavy_hitters(tables["activities"], tables["sport_catalog"])


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts per column and load month to detect drift."""
    profile_df = profiling.profile_by_month(
        Tables(spark, data_dir)["activities"], "loaded_at"
    )
    return profile_df.withColumnRenamed("month", "load_month")


def _load_people_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [Tables(spark, data_dir)[name] for name in PEOPLE_TABLES]
