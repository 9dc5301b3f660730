"""The run log: one row per run with its status, data quality report and KPIs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.functions.dates import timestamp_literal, month_start, subtract_months
from movemerit.functions.details import parse_details, rule_count, extract_checks
from movemerit.functions.numbers import is_true, zero_if_null
from movemerit.operators.keyed import update_by_key, upsert
from movemerit.operators.kpis import kpi_aggregates
from movemerit.operators.ordering import BlockedWindow
from movemerit.operators.quality import QualityReport
from movemerit.policy import Run

# A run is logged as scored before the quality gate, and as finished after its last stage.
STATUS_SCORED = "DQ_CHECKED"
STATUS_FINISHED = "SUCCESS"

AUDIT_SCHEMA = """
    run_id string, run_date timestamp_ntz, version string, status string, dq_score int,
    duration_seconds decimal(8,2),
    kpis struct<n_employees bigint, n_prime bigint, n_wellness bigint, cost_eur decimal(18,2),
                n_alerts bigint>"""


@dataclass(frozen=True)
class Outcome:
    """The result of a run. Fields set to ``None`` are unknown and do not overwrite logged values."""

    status: str = STATUS_FINISHED
    dq_score: int | None = None
    duration_seconds: float | None = None
    details: Mapping[str, Any] | None = None

    def columns(self, unknown_as_null: bool) -> list[Column]:
        """Return the outcome as literal columns matching the run log schema."""
        details_json = (
            None
            if self.details is None
            else json.dumps(self.details, ensure_ascii=False)
        )
        column_specs = {
            "status": (self.status, "string"),
            "dq_score": (self.dq_score, "int"),
            "duration_seconds": (self.duration_seconds, "decimal(8,2)"),
            "details_json": (details_json, "string"),
        }
        return [
            F.lit(value).cast(data_type).alias(name)
            for name, (value, data_type) in column_specs.items()
            if unknown_as_null or value is not None
        ]


def build_scored_entry(
    spark: SparkSession, run: Run, report: QualityReport
) -> DataFrame:
    """Build the log entry for a run that has just received its data quality score."""
    return spark.range(1, numPartitions=1).select(
        F.lit(run.run_id).alias("run_id"),
        timestamp_literal(run.at).alias("run_date"),
        F.lit(run.policy.job_version).alias("job_version"),
        F.lit(STATUS_SCORED).alias("status"),
        F.lit(report.score).alias("dq_score"),
        F.lit(report.to_json()).alias("details_json"),
    )


def upsert_scored_entries(run_log: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert scored runs. A rerun keeps its existing date, version and KPIs."""
    return upsert(
        run_log, entries, "run_id", updates=["status", "dq_score", "details_json"]
    )


def finalize_entries(
    run_log: DataFrame, rewards: DataFrame, outcome: Outcome
) -> DataFrame:
    """Update the outcome and KPIs of the logged runs that appear in ``rewards``."""
    updates = rewards.groupBy("run_id").agg(
        *kpi_aggregates(), *outcome.columns(unknown_as_null=False)
    )
    return update_by_key(run_log, updates, "run_id")


def build_finished_entries(
    rewards: DataFrame, job_version: str, outcome: Outcome
) -> DataFrame:
    """Build a complete log entry for each run in ``rewards``, dated by its earliest reward."""
    status, score, *trailing_cols = outcome.columns(unknown_as_null=True)
    leading_cols = F.min("created_at").alias("run_date"), F.lit(job_version).alias(
        "job_version"
    )
    return rewards.groupBy("run_id").agg(
        *leading_cols, status, score, *kpi_aggregates(), *trailing_cols
    )


def apply_retention(run_log: DataFrame, now: datetime, years: int) -> DataFrame:
    """Keep only the runs that are at most ``years`` old."""
    return run_log.filter(F.col("run_date") >= subtract_months(now, 12 * years))


def extract_stored_reports(run_log: DataFrame) -> DataFrame:
    """Extract ``score``, ``rules_total``, ``rules_passed`` and ``n_checks`` for each logged run."""
    details = F.col("details")
    return _with_details(run_log).select(
        "run_id",
        F.col("dq_score").alias("score"),
        rule_count(details, "total").alias("rules_total"),
        rule_count(details, "passed").alias("rules_passed"),
        F.array_size(extract_checks(details)).alias("n_checks"),
    )


def with_stored_report(
    runs: DataFrame, run_log: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a ``logged`` flag and the ``extract_stored_reports`` columns, filling nulls with 0."""
    reports = extract_stored_reports(run_log).select(F.lit(True).alias("logged"), "*")
    metric_cols = ("score", "rules_total", "rules_passed", "n_checks")
    return runs.join(reports, "run_id", how).withColumns(
        {
            "logged": is_true(F.col("logged")),
            **{name: zero_if_null(name) for name in metric_cols},
        }
    )


def build_check_history(run_log: DataFrame) -> DataFrame:
    """Return one row per run and stored check, ordered by run id and position in the report."""

    def get_check_field(name: str, data_type: str) -> Column:
        return F.try_variant_get("check", f"$.{name}", data_type)

    checks = F.posexplode(extract_checks(F.col("details"))).alias("index", "check")
    return (
        _with_details(run_log)
        .select("run_id", "run_date", checks)
        .select(
            "run_id",
            (F.col("index") + 1).alias("check_no"),
            "run_date",
            get_check_field("name", "string").alias("check_name"),
            get_check_field("value", "bigint").alias("n_found"),
            get_check_field("status", "string").alias("status"),
            get_check_field("weight", "int").alias("weight"),
            get_check_field("detail", "string").alias("detail"),
        )
        .orderBy("run_id", "check_no")
    )


def build_audit_records(run_log: DataFrame) -> DataFrame:
    """Serialize each run as a single line of nested JSON in the ``record`` column."""
    kpis = F.struct(
        "n_employees",
        "n_prime",
        "n_wellness",
        F.col("total_cost_eur").alias("cost_eur"),
        F.col("n_geo_alerts").alias("n_alerts"),
    )
    record = F.struct(
        "run_id",
        F.translate(F.col("run_date").cast("string"), " ", "T").alias("run_date"),
        F.col("job_version").alias("version"),
        "status",
        "dq_score",
        "duration_seconds",
        kpis.alias("kpis"),
        "details",
    )
    return _with_details(run_log).select(F.to_json(record).alias("record"))


def detect_health_alerts(
    run_log: DataFrame, threshold: int, max_shift_pct: int = 10
) -> DataFrame:
    """Return one row per run and alert: unfinished, low quality, headcount shift or missed run."""
    order_cols = ["run_date", "run_id"]
    run_headcount = F.when(
        F.col("n_employees").isNotNull(), F.struct(*order_cols, "n_employees")
    )
    runs = BlockedWindow([], order_cols, month_start(F.col("run_date"))).max_before(
        run_log, previous_date=F.col("run_date"), last_counted=run_headcount
    )
    headcount = F.col("n_employees").cast("bigint")
    baseline = F.col("last_counted.n_employees")
    has_volume_shift = (
        F.abs(headcount - baseline) * 100 > baseline.cast("bigint") * max_shift_pct
    )
    gap_days = F.datediff(
        F.col("run_date").cast("date"), F.col("previous_date").cast("date")
    )
    alerts = F.array(
        _build_alert("not_finished", ~F.col("status").eqNullSafe(STATUS_FINISHED)),
        _build_alert(
            "low_quality", F.col("dq_score") < threshold, F.col("dq_score"), threshold
        ),
        _build_alert("volume_shift", has_volume_shift, headcount, baseline),
        _build_alert("missed_night", gap_days > 1, gap_days, 1),
    )
    triggered_alerts = runs.select(
        "run_id", "run_date", F.inline(F.array_compact(alerts))
    )
    return triggered_alerts.select(
        "run_id", "alert_kind", "run_date", "observed", "baseline"
    )


def _build_alert(
    kind: str,
    condition: Column,
    observed: Column | None = None,
    baseline: Column | int | None = None,
) -> Column:
    fields = (
        F.lit(kind).alias("alert_kind"),
        F.lit(observed).cast("bigint").alias("observed"),
        F.lit(baseline).cast("bigint").alias("baseline"),
    )
    return F.when(condition, F.struct(*fields))


def _with_details(run_log: DataFrame) -> DataFrame:
    return run_log.withColumn("details", parse_details(F.col("details_json")))
