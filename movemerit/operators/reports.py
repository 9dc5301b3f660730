"""Build a run's report tables. A ``snapshot`` is the rewards table filtered to one run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.functions.benefits import is_bonus_rejected
from movemerit.functions.dates import fractional_years, whole_years
from movemerit.functions.numbers import TOTAL_TYPE, safe_divide, zero_if_null
from movemerit.operators.cleaning import with_declared_sport
from movemerit.operators.keyed import union_by_name
from movemerit.operators.kpis import count_both_benefits, kpi_aggregates
from movemerit.operators.ordering import number_newest_first, with_row_numbers
from movemerit.operators.rewards import filter_by_run
from movemerit.operators.run_log import extract_stored_reports
from movemerit.operators.skew import detect_hot_keys
from movemerit.policy import Run

IDENTITY_COLUMNS = (
    "employee_id",
    "last_name",
    "first_name",
    "business_unit",
    "contract_type",
)


def build_employee_details(
    roster: DataFrame, sports: DataFrame, snapshot: DataFrame, today: date
) -> DataFrame:
    """Join a commute-validated roster to sports and rewards. Rewards are null if not in the run."""
    return (
        with_declared_sport(roster, sports)
        .join(snapshot, "employee_id", "left")
        .select(
            *IDENTITY_COLUMNS,
            "gross_salary",
            whole_years(F.col("birth_date"), today).alias("age"),
            fractional_years(F.col("hire_date"), today).alias("seniority_years"),
            "transport_mode",
            "distance_km",
            "geo_status",
            "geo_reason",
            "declared_sport",
            "nb_activities",
            "eligible_prime",
            "prime_amount",
            "geo_alert_prime",
            "eligible_wellness",
            "wellness_days",
            "reward_category",
            "row_hash",
            "job_version",
            F.col("created_at").alias("run_date"),
        )
    )


def bonus_list(employees: DataFrame) -> DataFrame:
    """List employees eligible for the bonus, numbered by descending amount."""
    return with_row_numbers(
        employees.filter("eligible_prime"), F.desc("prime_amount"), "employee_id"
    )


def wellness_list(employees: DataFrame) -> DataFrame:
    """List employees eligible for wellness days, numbered by descending activity count."""
    return with_row_numbers(
        employees.filter("eligible_wellness"), F.desc("nb_activities"), "employee_id"
    )


def geo_alert_list(roster: DataFrame) -> DataFrame:
    """List employees with an implausibly long active commute, ordered by id."""
    columns = ("last_name", "first_name", "transport_mode", "distance_km", "geo_reason")
    rejected = roster.filter(is_bonus_rejected(F.col("geo_status")))
    return rejected.select("employee_id", *columns).orderBy("employee_id")


def build_kpi_summary(employees: DataFrame, run_log: DataFrame, run: Run) -> DataFrame:
    """Build the dashboard's KPI rows (label, value text and unit) from employees with rewards."""
    quality_metrics = extract_stored_reports(filter_by_run(run_log, run.run_id)).drop(
        "run_id"
    )
    partial_metrics = union_by_name(
        [employees.agg(*kpi_aggregates(), count_both_benefits()), quality_metrics]
    )
    metrics = partial_metrics.agg(
        *(zero_if_null(F.max(name)).alias(name) for name in partial_metrics.columns)
    )
    mean_bonus = zero_if_null(
        safe_divide(F.col("total_cost_eur"), F.col("n_prime"), 2)
    ).cast(TOTAL_TYPE)
    # The dashboard expects these labels and units, in this order.
    indicators = (
        ("Total salariés", F.col("n_employees"), "personnes"),
        (f"Éligibles prime {run.policy.rate_label}", F.col("n_prime"), "personnes"),
        ("dont alertes géo exclues", F.col("n_geo_alerts"), "personnes"),
        ("Éligibles bien-être", F.col("n_wellness"), "personnes"),
        ("Éligibles DEUX avantages", F.col("n_both"), "personnes"),
        ("Coût total primes/an", F.col("total_cost_eur"), "EUR"),
        ("Prime moyenne/bénéf.", mean_bonus, "EUR"),
        ("Score Data Quality", F.col("score"), "/100"),
        (
            "Expectations passées",
            F.concat_ws("/", "rules_passed", "rules_total"),
            "checks",
        ),
        ("Version", F.lit(run.policy.job_version), ""),
        ("Run ID", F.lit(run.run_id), ""),
    )
    rows = (
        F.struct(
            F.lit(row_no).alias("row_no"),
            F.lit(label).alias("indicator"),
            value.cast("string").alias("value_text"),
            F.lit(unit).alias("unit"),
        )
        for row_no, (label, value, unit) in enumerate(indicators, 1)
    )
    return metrics.select(F.inline(F.array(*rows)))


def activity_log(activities: DataFrame, has_duplicates: bool = True) -> DataFrame:
    """Return deduplicated activities, numbered newest first.

    Range partitioning for the sort also co-locates duplicates. Only hot activity ids are
    deduplicated beforehand, to avoid skewing a single partition.
    """
    is_hot_key = detect_hot_keys(activities, "activity_id") if has_duplicates else None
    if is_hot_key is not None:
        activities = activities.filter(~is_hot_key).union(
            activities.filter(is_hot_key).distinct()
        )
    return number_newest_first(
        activities, "start_date", "activity_id", distinct=has_duplicates
    )


def run_history(rewards: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the rewards of all runs with current employee names, numbered newest first."""
    names = employees.select("employee_id", "last_name", "first_name")
    rewards_with_names = rewards.join(names, "employee_id").select(
        "run_id",
        "employee_id",
        "last_name",
        "first_name",
        "eligible_prime",
        "prime_amount",
        "eligible_wellness",
        "wellness_days",
        "nb_activities",
        "reward_category",
        "row_hash",
        "job_version",
        "created_at",
    )
    return number_newest_first(
        rewards_with_names, "created_at", "employee_id", "run_id", profile=rewards
    )
