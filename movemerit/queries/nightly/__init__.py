"""End-to-end nightly job scenarios: passing the quality gate, failing it, and restarting."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.plans.journal import StageJournal
from movemerit.plans.nightly import (
    POST_GATE_STAGES,
    PRE_GATE_STAGES,
    LOOKUP_TABLES,
    STAGES,
    NightlyJob,
)
from movemerit.plans.quality import RunBlocked, get_log_entry
from movemerit.plans.runs import read_latest_audit
from movemerit.policy import Run
from movemerit.queries.common import CURRENT_RUN
from movemerit.sources.bundles import list_complete_bundles
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import create_scratch_dir
from movemerit.sources.store import Store
from movemerit.sources.tables import Tables

_LENIENT_RUN = CURRENT_RUN.with_policy(quality_threshold=55)
_DETAILS_SCHEMA = """
    volumes struct<employees bigint, sports bigint>, dq_checks array<string>,
    ge_summary struct<total int, passed int>, excel_path string"""


def rewards_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the raw sources with a quality threshold of 55 and return the stored rewards."""
    job = _job(spark, data_dir, create_scratch_dir(spark), _LENIENT_RUN)
    with suppress(RunBlocked):
        job.execute()
    log_entry = get_log_entry(job.store, job.run.run_id)
    outcome_columns = {name: F.lit(log_entry[name]) for name in ("dq_score", "status")}
    return job.store.read("rewards").drop("created_at").withColumns(outcome_columns)


def rewards_run_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with the default quality threshold and return its status and output counts."""
    job = _job(spark, data_dir, create_scratch_dir(spark), CURRENT_RUN)
    try:
        job.execute()
        blocked = False
    except RunBlocked:
        blocked = True
    table_names = ("employees", "activities", "rewards")
    return job.store.read("run_log").select(
        "run_id",
        "dq_score",
        F.lit(blocked).alias("blocked"),
        "status",
        *(
            _count_table_rows(job.store, table).cast("bigint").alias(f"n_{table}")
            for table in table_names
        ),
        *_count_bundles_and_messages(job),
    )


def rewards_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stage in a new job instance, repeating the rewards stage to simulate a restart."""
    folder = create_scratch_dir(spark)
    with suppress(RunBlocked):
        for stage in (*PRE_GATE_STAGES, "rewards", *POST_GATE_STAGES):
            _job(spark, data_dir, folder, _LENIENT_RUN).execute_stage(stage)
    job = _job(spark, data_dir, folder, _LENIENT_RUN)
    return job.store.read("run_log").select(
        "run_id",
        "status",
        "dq_score",
        *(
            F.col(name).cast("bigint")
            for name in ("n_employees", "n_prime", "n_wellness")
        ),
        F.col("total_cost_eur").cast("decimal(18,2)"),
        F.col("n_geo_alerts").cast("bigint"),
        *_count_bundles_and_messages(job),
    )


def complete_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stage in a new job instance and summarize the run's log entry and audit record."""
    folder = create_scratch_dir(spark)
    with suppress(RunBlocked):
        for stage in STAGES:
            _job(spark, data_dir, folder, _LENIENT_RUN).execute_stage(stage)
    job = _job(spark, data_dir, folder, _LENIENT_RUN)
    run_id = _LENIENT_RUN.run_id

    def summarize_record(kind: str, df: DataFrame, details_json: Column) -> DataFrame:
        successful_df = df.filter("status = 'SUCCESS'").withColumn(
            "own", F.from_json(details_json, _DETAILS_SCHEMA)
        )
        base_columns = F.lit(kind).alias("record_kind"), "run_id", "status", "dq_score"
        path_row = successful_df.select("own.excel_path").first()
        n_report_rows = (
            spark.read.parquet(f"{path_row[0]}/employee_report").count()
            if path_row
            else 0
        )
        run_seconds = F.col("duration_seconds")
        stage_seconds = round(StageJournal(job.store, run_id).seconds(), 2)
        return successful_df.select(
            *base_columns,
            F.col("own.volumes.employees").alias("loaded_employees"),
            F.col("own.volumes.sports").alias("loaded_sports"),
            F.size("own.dq_checks").alias("n_checks"),
            F.col("own.ge_summary.total").alias("rules_total"),
            F.col("own.ge_summary.passed").alias("rules_passed"),
            F.lit(n_report_rows).cast("bigint").alias("report_rows"),
            ((run_seconds > 0) & (run_seconds >= stage_seconds)).alias(
                "duration_covers_stages"
            ),
        )

    audit_df = read_latest_audit(spark, job.outputs.audit, run_id)
    return summarize_record(
        "run_log", job.store.read("run_log"), F.col("details_json")
    ).union(
        summarize_record(
            "audit_record", audit_df, F.get_json_object("record", "$.details")
        )
    )


def _job(spark: SparkSession, data_dir: str, folder: str, run: Run) -> NightlyJob:
    tables = Tables(spark, data_dir)
    store = Store(spark, f"{folder}/store", tables.pick(*LOOKUP_TABLES))
    return NightlyJob(tables, store, f"{folder}/output", run)


def _count_table_rows(store: Store, table: str) -> Column:
    return F.lit(store.read(table).count() if table in store.names() else 0)


def _count_bundles_and_messages(job: NightlyJob) -> list[Column]:
    bundles = list_complete_bundles(Folder(job.store.spark, job.outputs.reports))
    return [
        F.lit(len(bundles)).alias("n_bundles"),
        _count_table_rows(job.store, "outbox").alias("n_messages"),
    ]
