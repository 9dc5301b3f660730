"""Reconcile a run's published outputs with its stored rewards, and republish them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.numbers import total_euros, zero_if_null
from movemerit.operators.keyed import conform_to_schema, union_by_name
from movemerit.operators.rewards import filter_by_run
from movemerit.plans import publishing, runs
from movemerit.plans.publishing import Outputs
from movemerit.plans.rewards import read_snapshot
from movemerit.policy import Run
from movemerit.sources.bundles import Format, read_published
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store, create_empty_df

_KPI_COLUMNS = ("n_prime", "n_wellness", "total_cost_eur")
_EMPLOYEE_REWARD_SCHEMA = (
    "eligible_prime boolean, eligible_wellness boolean, prime_amount decimal(10,2)"
)


class OutputsDisagree(Exception):
    """Raised when a published output does not match the run's stored rewards."""


def compare_outputs(store: Store, run_id: str, outputs: Outputs) -> DataFrame:
    """Return each output's current KPI totals and whether it ``agrees`` with the stored rewards.

    Missing outputs count as zero. The check is read-only.
    """
    spark = store.spark
    tiers = Folder(store.spark, outputs.tiers)
    empty_df = create_empty_df(spark, _EMPLOYEE_REWARD_SCHEMA)

    def read_view(name: str, *columns: str) -> DataFrame:
        if not tiers.holds(name):
            return empty_df
        return filter_by_run(spark.read.parquet(tiers.child(name)), run_id).select(
            *columns
        )

    bundle_path = publishing.find_latest_report(spark, outputs.reports, run_id)
    report_df = (
        read_published(spark, f"{bundle_path}/employee_report")
        if bundle_path
        else empty_df
    )
    audit_df = runs.read_latest_audit(spark, outputs.audit, run_id)
    output_dfs = {
        "rewards": conform_to_schema(
            read_snapshot(store, run_id), _EMPLOYEE_REWARD_SCHEMA
        ),
        "run_log": filter_by_run(store.read("run_log"), run_id).select(*_KPI_COLUMNS),
        "audit_record": audit_df.select(
            "kpis.n_prime", "kpis.n_wellness", "kpis.cost_eur"
        ),
        "report": conform_to_schema(report_df, _EMPLOYEE_REWARD_SCHEMA),
        "analyst_view": read_view("analyst/rewards_pseudo", *empty_df.columns),
        "manager_view": read_view(
            "manager/kpi_global",
            "n_eligible_prime",
            "n_eligible_wellness",
            "total_annual_cost",
        ),
    }
    totals_df = union_by_name(
        _aggregate_totals(name, df) for name, df in output_dfs.items()
    )
    expected_kpis = F.max(
        F.when(F.col("output_name") == "rewards", F.struct(*_KPI_COLUMNS))
    )
    return materialize(
        totals_df.agg(
            F.collect_list(F.struct("*")).alias("outputs"),
            expected_kpis.alias("stored"),
        )
        .select(F.inline("outputs"), "stored")
        .select(
            "output_name",
            *_KPI_COLUMNS,
            (F.struct(*_KPI_COLUMNS) == F.col("stored")).alias("agrees"),
        )
    )


def require_consistent_outputs(store: Store, run_id: str, outputs: Outputs) -> None:
    """Raise ``OutputsDisagree`` unless every output matches the run's stored rewards."""
    mismatches = (
        compare_outputs(store, run_id, outputs).filter(~F.col("agrees")).collect()
    )
    if mismatches:
        names = ", ".join(sorted(row.output_name for row in mismatches))
        raise OutputsDisagree(f"run {run_id} is out of date in: {names}")


def republish(
    store: Store,
    run: Run,
    outputs: Outputs,
    file_format: Format = "parquet",
    salt: str = "",
) -> None:
    """Refresh the run's log entry, audit record, report and access tiers from its stored rewards."""
    runs.finalize(store, run.run_id, duration_seconds=None)
    runs.audit_run(store, run.run_id, outputs.audit)
    publishing.publish_report(store, run, outputs.reports, file_format)
    publishing.publish_tiers(store, run, outputs.tiers, salt)


def _aggregate_totals(output_name: str, df: DataFrame) -> DataFrame:
    def sum_as_bigint(column: str) -> Column:
        return zero_if_null(F.sum(F.col(column).cast("bigint"))).alias(column)

    return df.toDF(*_KPI_COLUMNS).agg(
        F.lit(output_name).alias("output_name"),
        sum_as_bigint("n_prime"),
        sum_as_bigint("n_wellness"),
        total_euros("total_cost_eur").alias("total_cost_eur"),
    )
