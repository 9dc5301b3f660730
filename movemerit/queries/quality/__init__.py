"""Queries that score data quality and identify invalid records."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators import activities, expectations, run_log
from movemerit.operators.expectations import Rule, between, in_set, not_null, unique
from movemerit.operators.keyed import union_by_name
from movemerit.operators.matching import link_persons, suggest_labels
from movemerit.operators.quality import score_by_file
from movemerit.plans.quality import RunBlocked, score_run
from movemerit.policy import DISTANCE_RANGE, VALID_MODES
from movemerit.queries.common import (
    GEO_TABLES,
    PEOPLE_TABLES,
    POLICY,
    TODAY,
    CURRENT_RUN,
    scratch_store,
)
from movemerit.sources.tables import Tables


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality stage and return its seven checks and overall result from the run log."""
    store = scratch_store(Tables(spark, data_dir), *PEOPLE_TABLES, *GEO_TABLES)
    with suppress(RunBlocked):
        score_run(store, CURRENT_RUN)
    log_df = store.read("run_log")
    return run_log.with_stored_report(
        run_log.build_check_history(log_df), log_df
    ).select(
        "check_no",
        "n_found",
        "weight",
        "status",
        "score",
        (F.col("score") < POLICY.quality_threshold).alias("blocking"),
        "rules_total",
        "rules_passed",
    )


def standard_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the thirteen standard expectations and return the failing row count for each."""
    results_df = expectations.evaluate_standard_suites(
        **Tables(spark, data_dir).pick(*PEOPLE_TABLES)
    )
    return results_df.drop("n_checked", "suite_passed")


def expectation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a custom expectation suite with failure tolerances on the activity feed.

    The last two rules are invalid: one uses a missing column, the other an unknown rule kind.
    """
    tables = Tables(spark, data_dir)
    rules = [
        not_null("start_date"),
        not_null("employee_id", mostly=0.99),
        unique("activity_id", mostly=0.98),
        between("distance_m", *DISTANCE_RANGE, mostly=0.99),
        between("elapsed_seconds", 600, 14_400, mostly=0.99),
        in_set("sport_type", tables["sport_catalog"].select("sport_type"), mostly=0.95),
        not_null("heart_rate"),
        Rule("is_pretty", "comment_text"),
    ]
    return expectations.evaluate(tables["activities"], rules).drop(
        "rule_kind", "column_name"
    )


def delivery_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quality score per raw HR file to show which sites would block a run."""
    return score_by_file(
        Tables(spark, data_dir)["hr_rows"], TODAY, POLICY.quality_threshold
    )


def label_fix_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest valid label for unknown transport modes and sports in the raw data."""
    tables = Tables(spark, data_dir)
    sports_df = tables["sport_catalog"].select("sport_type")
    modes_df = spark.range(1).select(F.explode(F.lit(list(VALID_MODES))))
    return union_by_name(
        [
            suggest_labels(tables["hr_rows"], "moyen_deplacement", modes_df),
            suggest_labels(tables["sport_rows"], "pratique_sport", sports_df),
            suggest_labels(tables["activities"], "sport_type", sports_df),
        ]
    )


def implausible_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible activities, which would still count towards wellness days."""
    tables = Tables(spark, data_dir)
    return activities.find_implausible_activities(
        tables["activities"], tables["sport_catalog"]
    )


def duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people listed under multiple employee IDs, who could be rewarded twice."""
    return link_persons(Tables(spark, data_dir)["employees"])
