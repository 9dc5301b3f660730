"""Queries that write, read and monitor the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators import run_log
from movemerit.operators.keyed import union_by_name
from movemerit.plans import publishing, quality, rewards, runs
from movemerit.plans.reconciling import compare_outputs
from movemerit.policy import Run
from movemerit.queries.common import (
    GEO_TABLES,
    LAST_RUN,
    NOW,
    PEOPLE_TABLES,
    POLICY,
    CURRENT_RUN,
    scratch_store,
)
from movemerit.sources.scratch import create_scratch_dir
from movemerit.sources.tables import Tables

_HEADER_COLUMNS = ("run_date", "job_version", "status")
_LOGGED_KPI_TYPES = {
    "n_employees": "int",
    "n_prime": "int",
    "n_wellness": "int",
    "cost_eur": "decimal(12,2)",
    "n_alerts": "int",
}


def finalize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize every logged run that has rewards and return the run log."""
    store = scratch_store(Tables(spark, data_dir), "run_log", "rewards")
    runs.finalize(store)
    return store.read("run_log").drop("details_json")


def record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to log every run that has rewards and return each run's outcome and log row."""
    store = scratch_store(Tables(spark, data_dir), "run_log", "rewards")
    outcomes_df = runs.record(store, CURRENT_RUN, create_scratch_dir(spark))
    kpi_cols = (
        "n_employees",
        "n_prime",
        "n_wellness",
        "total_cost_eur",
        "n_geo_alerts",
    )
    return outcomes_df.join(
        store.read("run_log").select("run_id", *_HEADER_COLUMNS, *kpi_cols), "run_id"
    )


def upsert_dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's data quality report for the current run and a rerun, and return the log."""
    store = scratch_store(
        Tables(spark, data_dir), "run_log", *PEOPLE_TABLES, *GEO_TABLES
    )
    quality.log_report(
        store,
        quality.assess_quality(store, CURRENT_RUN),
        CURRENT_RUN,
        Run("20250401020000", NOW),
    )
    report_cols = ("dq_score", "n_employees", "total_cost_eur", "details_json")
    return store.read("run_log").select("run_id", *_HEADER_COLUMNS, *report_cols)


def fetch_dq_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored data quality summary of every run that is logged or has rewards."""
    tables = Tables(spark, data_dir)
    reward_runs_df = tables["rewards"].select("run_id").distinct()
    return run_log.with_stored_report(reward_runs_df, tables["run_log"], "full")


def quality_check_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality check history, with one row per run and check."""
    return run_log.build_check_history(Tables(spark, data_dir)["run_log"])


def run_audit_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON audit record per logged run and read them back with the run log's types."""
    path = runs.write_audit(
        Tables(spark, data_dir)["run_log"], create_scratch_dir(spark), "all_runs"
    )
    return runs.read_audit(spark, path).select(
        "run_id",
        "run_date",
        "version",
        "status",
        "dq_score",
        "duration_seconds",
        *(
            F.col("kpis")[name].cast(dtype).alias(name)
            for name, dtype in _LOGGED_KPI_TYPES.items()
        ),
        "record",
    )


def reconcile_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a published run with a 7% bonus and reconcile outputs before and after republishing."""
    store = scratch_store(
        Tables(spark, data_dir), "rewards", "run_log", *PEOPLE_TABLES, *GEO_TABLES
    )
    outputs = publishing.Outputs(create_scratch_dir(spark))
    corrected_run = LAST_RUN.with_policy(bonus_rate=0.07)

    def publish(run: Run) -> None:
        runs.finalize(store)
        runs.write_audit(store.read("run_log"), outputs.audit, "all_runs")
        publishing.publish_report(store, run, outputs.reports)
        publishing.publish_tiers(store, run, outputs.tiers)

    def reconcile(phase: str) -> DataFrame:
        return compare_outputs(store, LAST_RUN.run_id, outputs).select(
            F.lit(phase).alias("phase"), "*"
        )

    publish(LAST_RUN)
    rewards.compute_rewards(store, corrected_run)
    replayed_df = reconcile("replayed")
    publish(corrected_run)
    return replayed_df.union(reconcile("republished"))


def run_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unfinished runs, low quality scores, headcount jumps and missed nightly runs."""
    return run_log.detect_health_alerts(
        Tables(spark, data_dir)["run_log"], POLICY.quality_threshold
    )


def purge_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge runs older than three years and return the run log."""
    store = scratch_store(Tables(spark, data_dir), "run_log")
    runs.purge(store, NOW, years=3)
    return store.read("run_log")


def reset_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the rewards and run log, and return every table's row counts before and after."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "rewards", "run_log", *PEOPLE_TABLES)
    runs.reset_results(store)

    def summarize_table(name: str) -> DataFrame:
        after_df = store.read(name)
        tagged_df = (
            tables[name]
            .select(F.lit(True).alias("old"))
            .union(after_df.select(F.lit(False)))
        )
        return tagged_df.agg(
            F.lit(name).alias("table_name"),
            F.count_if("old").alias("rows_before"),
            F.count_if(~F.col("old")).alias("rows_after"),
            F.lit(len(after_df.columns)).alias("n_columns"),
        )

    return union_by_name(map(summarize_table, store.names()))
