"""Audit wellness day eligibility against recorded activities."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.functions.benefits import is_wellness_eligible
from movemerit.functions.dates import interval_literal
from movemerit.functions.numbers import positive_part
from movemerit.functions.text import fix_label
from movemerit.operators.activities import deduplicate_activities
from movemerit.operators.cleaning import get_sport_declarers, with_declared_sport
from movemerit.operators.ordering import BlockedWindow
from movemerit.operators.rewards import in_trailing_months
from movemerit.operators.skew import transform_by_key
from movemerit.operators.timelines import (
    activity_span,
    apply_employee_window,
    mark_session_starts,
)
from movemerit.policy import SPORT_LABEL_FIXES, Policy, Run


def compute_trailing_eligibility(
    employees: DataFrame,
    sports: DataFrame,
    activities: DataFrame,
    run: Run,
    months: int = 12,
) -> DataFrame:
    """Compute wellness days from activities in the trailing ``months`` only.

    ``lapsed`` flags employees who qualify only when older activities are included.
    """
    is_recent = in_trailing_months(run.at, months).alias("recent")
    counts = (
        deduplicate_activities(activities, "employee_id", is_recent)
        .groupBy("employee_id")
        .agg(F.count("*").alias("n_all"), F.count_if("recent").alias("n_trailing"))
    )
    sport = F.col("declared_sport")
    min_activities = run.policy.min_activities
    eligible = is_wellness_eligible(sport, F.col("n_trailing"), min_activities)
    return _join_employee_metrics(employees, sports, counts).select(
        "employee_id",
        sport.isNotNull().alias("declared"),
        "n_all",
        "n_trailing",
        eligible.alias("eligible_wellness"),
        F.when(eligible, run.policy.wellness_days).otherwise(0).alias("wellness_days"),
        (is_wellness_eligible(sport, F.col("n_all"), min_activities) & ~eligible).alias(
            "lapsed"
        ),
    )


def compute_rolling_qualification(
    employees: DataFrame,
    sports: DataFrame,
    activities: DataFrame,
    min_activities: int,
    period: timedelta = timedelta(days=365),
) -> DataFrame:
    """Compute each employee's peak rolling activity count and first and last qualifying times.

    Only employees with a declared sport are included. Each activity emits +1 at its start and -1
    one ``period`` later. The rolling count is the running sum of these deltas, which takes linear
    time, whereas a sliding window frame would be quadratic.
    """
    start = F.col("start_date")
    deltas = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(
            (start + interval_literal(period)).alias("at"), F.lit(-1).alias("change")
        ),
    )
    qualified_at = F.when(F.col("rolling") >= min_activities, F.col("at"))

    def summarize(starts: DataFrame, window: BlockedWindow) -> DataFrame:
        net_deltas = (
            starts.distinct()
            .select("employee_id", F.inline(deltas))
            .groupBy("employee_id", "at")
            .agg(
                F.sum("change").alias("change"),
                F.bool_or(F.col("change") > 0).alias("is_start"),
            )
        )
        return (
            window.sum_so_far(net_deltas, rolling=F.col("change"))
            .filter("is_start")
            .groupBy("employee_id")
            .agg(
                F.max("rolling").alias("peak_count"),
                F.min(qualified_at).alias("first_qualified_at"),
                F.max(qualified_at).alias("last_qualified_at"),
            )
        )

    activity_starts = activities.select("activity_id", "employee_id", start)
    summary = apply_employee_window(activity_starts, "at", summarize)
    declarers = get_sport_declarers(employees, sports)
    return declarers.join(summary, "employee_id", "left").fillna(0, "peak_count")


def compute_overlap_adjusted_eligibility(
    employees: DataFrame, sports: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Compute eligibility with overlapping or back-to-back activities counted as one session."""
    non_overlapping_seconds = (F.col("end") - F.greatest("start", "reach")).cast(
        "decimal(18,6)"
    )

    def count_sessions(activity_spans: DataFrame, window: BlockedWindow) -> DataFrame:
        spans = (
            activity_spans.distinct()
            .groupBy("employee_id", "start")
            .agg(F.max("end").alias("end"), F.count("*").alias("n_activities"))
        )
        return (
            mark_session_starts(spans, window, timedelta())
            .groupBy("employee_id")
            .agg(
                F.sum("n_activities").alias("n_activities"),
                F.count_if("opens").alias("n_outings"),
                F.sum(positive_part(non_overlapping_seconds))
                .cast("bigint")
                .alias("active_seconds"),
            )
        )

    activity_spans = activities.select("activity_id", "employee_id", *activity_span())
    counts = apply_employee_window(activity_spans, "start", count_sessions)
    sport = F.col("declared_sport")
    min_activities = policy.min_activities
    return _join_employee_metrics(employees, sports, counts).select(
        *counts.columns,
        is_wellness_eligible(sport, F.col("n_activities"), min_activities).alias(
            "eligible_recorded"
        ),
        is_wellness_eligible(sport, F.col("n_outings"), min_activities).alias(
            "eligible_adjusted"
        ),
    )


def compare_declared_and_practised(
    employees: DataFrame, sports: DataFrame, activities: DataFrame, policy: Policy
) -> DataFrame:
    """Compare each employee's declared sport with their most recorded one and add a ``verdict``."""
    sport = fix_label(F.col("sport_type"), SPORT_LABEL_FIXES).alias("sport")
    declared_sport = F.col("declared_sport")
    n_activities = F.col("n_activities")
    frequency_sort_key = F.when(
        F.col("sport").isNotNull(), F.struct(-F.col("count"), "sport")
    )

    def summarize(df: DataFrame) -> DataFrame:
        sport_counts = df.distinct().groupBy("employee_id", "sport").count()
        return (
            with_declared_sport(sport_counts, sports)
            .groupBy("employee_id")
            .agg(
                F.min(frequency_sort_key).sport.alias("main_sport"),
                F.sum("count").alias("n_activities"),
                F.sum(F.when(F.col("sport") == declared_sport, F.col("count"))).alias(
                    "n_in_declared"
                ),
            )
        )

    normalized_activities = activities.select("activity_id", "employee_id", sport)
    summary = transform_by_key(normalized_activities, "employee_id", summarize)
    verdict = (
        F.when(
            declared_sport.isNull() & (n_activities >= policy.min_activities),
            "missed_benefit",
        )
        .when(declared_sport.isNull(), "undeclared")
        .when(n_activities == 0, "inactive")
        .when(declared_sport == F.col("main_sport"), "match")
        .otherwise("other_sport")
    )
    return _join_employee_metrics(employees, sports, summary).withColumn(
        "verdict", verdict
    )


def _join_employee_metrics(
    employees: DataFrame, sports: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Left join ``metrics`` to each employee's id and declared sport, filling numeric nulls with 0."""
    employee_sports = with_declared_sport(employees.select("employee_id"), sports)
    return employee_sports.join(metrics, "employee_id", "left").fillna(0)
