"""Queries that compute rewards, compare runs and simulate alternative policies."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.functions.numbers import total_euros, zero_if_null
from movemerit.operators import history, scenarios
from movemerit.operators.keyed import union_by_name
from movemerit.operators.rewards import detect_input_changes, filter_by_run
from movemerit.plans import rewards
from movemerit.policy import Policy, Run
from movemerit.queries.common import (
    GEO_TABLES,
    LAST_RUN,
    NOW,
    PEOPLE_TABLES,
    CURRENT_RUN,
    build_current_inputs,
    get_latest_snapshot,
    build_roster_with_commutes,
    scratch_store,
)
from movemerit.sources.tables import Tables


def compute_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rewards stage on the stored tables and return the current run's snapshot."""
    store = scratch_store(Tables(spark, data_dir), *PEOPLE_TABLES, *GEO_TABLES)
    rewards.compute_rewards(store, CURRENT_RUN)
    return rewards.read_snapshot(store, CURRENT_RUN.run_id).drop("created_at")


def replay_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the latest stored run in place, then return summary metrics for every run."""
    store = scratch_store(
        Tables(spark, data_dir), "rewards", *PEOPLE_TABLES, *GEO_TABLES
    )
    rewards.compute_rewards(store, LAST_RUN)
    return (
        store.read("rewards")
        .groupBy("run_id")
        .agg(
            (F.col("run_id") == LAST_RUN.run_id).alias("replaced"),
            F.count("*").alias("n_rows"),
            F.count_distinct("employee_id").alias("n_employees"),
            F.count_if("eligible_prime").alias("n_prime"),
            F.count_if("eligible_wellness").alias("n_wellness"),
            zero_if_null(F.sum("nb_activities")).alias("total_activities"),
            total_euros("prime_amount").alias("total_cost_eur"),
        )
    )


def reprocess_with_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a run with a 7% bonus and one with a 10-activity minimum, and return both snapshots."""
    store = scratch_store(
        Tables(spark, data_dir), "rewards", *PEOPLE_TABLES, *GEO_TABLES
    )
    runs = [
        Run("rate_7", NOW, Policy(bonus_rate=0.07)),
        Run("minimum_10", NOW, Policy(min_activities=10)),
    ]
    rewards.reprocess(store, runs)
    return union_by_name(rewards.read_snapshot(store, run.run_id) for run in runs).drop(
        "created_at"
    )


def reward_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs that determine each employee's rewards, to explain eligibility."""
    tables = Tables(spark, data_dir)
    commute_cols = ("transport_mode", "distance_km", "geo_status", "geo_reason")
    inputs_df = build_current_inputs(tables, build_roster_with_commutes(tables))
    return inputs_df.select(
        "employee_id", "gross_salary", *commute_cols, "declared_sport", "nb_activities"
    )


def row_hash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect employees whose reward inputs have changed since the latest stored run."""
    tables = Tables(spark, data_dir)
    return detect_input_changes(
        build_current_inputs(tables, tables["employees"]), get_latest_snapshot(tables)
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the April 2025 manual run with the preceding run, per employee."""
    rewards_df = Tables(spark, data_dir)["rewards"]
    before_df = filter_by_run(rewards_df, "20250401020000")
    after_df = filter_by_run(rewards_df, "manual_20250409")
    return history.compare_snapshots(before_df, after_df)


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reward category transitions between runs and their cost impact."""
    return history.category_transitions(Tables(spark, data_dir)["rewards"])


def reward_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the reward snapshots into periods of unchanged entitlement."""
    return history.build_entitlement_periods(Tables(spark, data_dir)["rewards"])


def policy_cost_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of 36 policy scenarios per business unit.

    Each scenario is a combination of bonus rate, activity minimum and distance limit.
    """
    tables = Tables(spark, data_dir)
    policies = [
        Policy(
            rate_pct / 100,
            min_activities=min_activities,
            walk_limit_km=km,
            cycle_limit_km=km + 10,
        )
        for rate_pct, min_activities, km in product(
            (3, 5, 7, 10), (10, 15, 20), (10, 15, 20)
        )
    ]
    inputs_df = build_current_inputs(tables, build_roster_with_commutes(tables))
    return scenarios.compute_policy_costs(inputs_df, policies).select(
        F.rint(F.col("bonus_rate") * 100).cast("int").alias("rate_pct"),
        "min_activities",
        F.col("walk_limit_km").cast("int"),
        "business_unit",
        "n_employees",
        "n_prime",
        "n_wellness",
        "total_cost_eur",
        "n_geo_alerts",
    )


def budget_bonus_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each business unit's highest bonus rate within the cost of the latest stored run."""
    tables = Tables(spark, data_dir)
    return scenarios.find_max_affordable_rate(
        build_roster_with_commutes(tables), get_latest_snapshot(tables)
    )
