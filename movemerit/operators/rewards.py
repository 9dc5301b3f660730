"""Compute each employee's commute bonus and wellness days."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions import benefits
from movemerit.functions.dates import timestamp_literal, subtract_months
from movemerit.functions.numbers import zero_if_null
from movemerit.operators.cleaning import with_declared_sport
from movemerit.operators.keyed import conform_to_schema
from movemerit.policy import Policy, Run
from movemerit.sources.schemas import SCHEMAS


def filter_by_run(rewards: DataFrame, run_id: str) -> DataFrame:
    """Return the reward rows for the given run."""
    return rewards.filter(F.col("run_id") == run_id)


def in_trailing_months(as_of: datetime, months: int) -> Column:
    """Return whether ``start_date`` is in the trailing ``months`` up to ``as_of`` (exclusive)."""
    return (F.col("start_date") >= subtract_months(as_of, months)) & (
        F.col("start_date") < timestamp_literal(as_of)
    )


def filter_qualifying_activities(activities: DataFrame, run: Run) -> DataFrame:
    """Return the activities that count towards wellness days under the run's policy."""
    months = run.policy.trailing_months
    return (
        activities
        if months is None
        else activities.filter(in_trailing_months(run.at, months))
    )


def build_reward_inputs(
    employees: DataFrame, sports: DataFrame, activity_counts: DataFrame
) -> DataFrame:
    """Add ``declared_sport`` and ``nb_activities`` to each employee, filling missing counts with 0."""
    return (
        with_declared_sport(employees, sports)
        .join(activity_counts, "employee_id", "left")
        .withColumn("nb_activities", zero_if_null("nb_activities"))
    )


def compute_bonus(policy: Policy) -> Column:
    """Compute the bonus amount from the ``geo_status`` and ``gross_salary`` columns."""
    eligible = benefits.earns_bonus(F.col("geo_status"))
    return benefits.bonus_amount(eligible, F.col("gross_salary"), policy.bonus_rate)


def row_hash() -> Column:
    """Return the change detection hash for a row of ``build_reward_inputs``."""
    input_cols = (
        "employee_id",
        "gross_salary",
        "transport_mode",
        "declared_sport",
        "nb_activities",
    )
    return benefits.input_fingerprint(*map(F.col, input_cols))


def build_rewards_snapshot(inputs: DataFrame, run: Run) -> DataFrame:
    """Build the run's snapshot from ``build_reward_inputs`` output with validated commutes."""
    policy = run.policy
    bonus_eligible = benefits.earns_bonus(F.col("geo_status"))
    wellness_eligible = benefits.is_wellness_eligible(
        F.col("declared_sport"), F.col("nb_activities"), policy.min_activities
    )
    rewards = inputs.withColumns(
        {
            "run_id": F.lit(run.run_id),
            "eligible_prime": bonus_eligible,
            "prime_amount": compute_bonus(policy),
            "eligible_wellness": wellness_eligible,
            "wellness_days": F.when(wellness_eligible, policy.wellness_days).otherwise(
                0
            ),
            "reward_category": benefits.reward_category(
                bonus_eligible, wellness_eligible
            ),
            "geo_alert_prime": benefits.is_bonus_rejected(F.col("geo_status")),
            "row_hash": row_hash(),
            "job_version": F.lit(policy.job_version),
            "created_at": timestamp_literal(run.at),
        }
    )
    return conform_to_schema(rewards, SCHEMAS["rewards"])


def detect_input_changes(inputs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each employee's current row hash, marked new, same or changed against the snapshot."""
    stored_hashes = snapshot.select("employee_id", F.struct("row_hash").alias("stored"))
    change_kind = (
        F.when(F.col("stored").isNull(), "new")
        .when(F.col("stored.row_hash") == F.col("row_hash"), "same")
        .otherwise("changed")
    )
    return (
        inputs.select("employee_id", row_hash().alias("row_hash"))
        .join(stored_hashes, "employee_id", "left")
        .select("employee_id", "row_hash", change_kind.alias("change_kind"))
    )
