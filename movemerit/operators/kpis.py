"""Headcount, eligibility and cost KPIs.

Partial aggregation before the shuffle prevents large business units from causing skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movemerit.functions.geo import rounded_km
from movemerit.functions.numbers import TOTAL_TYPE, safe_divide, total_euros


def kpi_aggregates() -> list[Column]:
    """Return the five run-level KPI aggregates over rewards. Nulls are treated as false or 0."""
    return [
        F.count("*").alias("n_employees"),
        F.count_if("eligible_prime").alias("n_prime"),
        F.count_if("eligible_wellness").alias("n_wellness"),
        total_euros("prime_amount").alias("total_cost_eur"),
        F.count_if("geo_alert_prime").alias("n_geo_alerts"),
    ]


def count_both_benefits() -> Column:
    """Count the employees eligible for both benefits."""
    return F.count_if(F.col("eligible_prime") & F.col("eligible_wellness")).alias(
        "n_both"
    )


def compute_kpis_by_run(rewards: DataFrame) -> DataFrame:
    """Compute the KPIs for each run."""
    return rewards.groupBy("run_id").agg(*kpi_aggregates())


def summarize_commute_statuses(roster: DataFrame) -> DataFrame:
    """Compute the headcount and mean distance per business unit and commute status."""
    return roster.groupBy("business_unit", "geo_status").agg(
        F.count("*").alias("n_employees"),
        rounded_km(safe_divide(F.sum("distance_km"), F.count("distance_km"), 2)).alias(
            "mean_km"
        ),
    )


def compute_kpis_by_business_unit(
    rewards: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute KPIs per run and current business unit, excluding former employees' rewards."""
    return (
        rewards.join(employees.select("employee_id", "business_unit"), "employee_id")
        .groupBy("run_id", "business_unit")
        .agg(
            F.count("*").alias("n_employees"),
            F.count_if("eligible_prime").alias("n_eligible_prime"),
            F.count_if("eligible_wellness").alias("n_eligible_wellness"),
            F.sum("prime_amount").cast(TOTAL_TYPE).alias("total_prime_cost"),
            F.sum("wellness_days").alias("total_wellness_days"),
        )
    )


def compute_company_kpis(rewards: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compute company-wide KPIs per run, with its date, version and quality score if logged."""
    kpis = rewards.groupBy("run_id").agg(
        F.count("*").alias("total_employees"),
        F.count_if("eligible_prime").alias("n_eligible_prime"),
        F.count_if("eligible_wellness").alias("n_eligible_wellness"),
        count_both_benefits(),
        F.sum("prime_amount").cast(TOTAL_TYPE).alias("total_annual_cost"),
        F.count_if("geo_alert_prime").alias("n_geo_alerts"),
    )
    run_columns = ["run_id", "run_date", "job_version", "dq_score"]
    enriched = kpis.join(run_log.select(*run_columns), "run_id", "left")
    return enriched.select(*run_columns, *kpis.columns[1:])


def compute_eligibility_rates(rewards: DataFrame) -> DataFrame:
    """Compute the number and percentage of employees eligible for each benefit, per run."""

    def to_percentage(count_col: str) -> Column:
        return safe_divide(F.col(count_col) * 100, F.col("n_employees"), 1).cast(
            "decimal(4,1)"
        )

    return compute_kpis_by_run(rewards).select(
        "run_id",
        "n_employees",
        "n_prime",
        to_percentage("n_prime").alias("pct_prime"),
        "n_wellness",
        to_percentage("n_wellness").alias("pct_wellness"),
    )


def compute_category_distribution(rewards: DataFrame) -> DataFrame:
    """Compute the number and share of employees in each reward category, per run."""
    counts = rewards.groupBy("run_id", "reward_category").agg(
        F.count("*").alias("n_employees")
    )
    run_total = F.sum("n_employees").over(Window.partitionBy("run_id"))
    return counts.withColumn("share", F.col("n_employees") / run_total)
