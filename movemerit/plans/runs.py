"""Run log maintenance: finalization, backfill, audit trail, retention and reset."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators import run_log
from movemerit.operators.rewards import filter_by_run
from movemerit.operators.run_log import STATUS_FINISHED, Outcome
from movemerit.plans.rewards import read_snapshot
from movemerit.policy import Run
from movemerit.sources.bundles import list_complete_bundles, publish_bundle
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store, create_empty_df


def finalize(
    store: Store,
    run_id: str | None = None,
    duration_seconds: float | None = 0.0,
    *,
    status: str = STATUS_FINISHED,
    dq_score: int | None = None,
    details: Mapping[str, Any] | None = None,
) -> None:
    """Finalize one run, or all runs by default. Runs missing rewards or a log entry are skipped.

    Passing ``None`` for the duration, score or details preserves the logged value.
    """
    rewards_df = (
        store.read("rewards") if run_id is None else read_snapshot(store, run_id)
    )
    outcome = Outcome(status, dq_score, duration_seconds, details)
    store.replace(
        "run_log", run_log.finalize_entries(store.read("run_log"), rewards_df, outcome)
    )


def record(
    store: Store,
    run: Run,
    audit_folder: str,
    outcome: Outcome = Outcome(),
    run_id: str | None = None,
) -> DataFrame:
    """Backfill log entries and audit records for unlogged runs with rewards, or only for ``run_id``.

    Returns each attempted run id with its ``outcome``: inserted, or refused if already logged.
    """
    rewards_df = (
        store.read("rewards") if run_id is None else read_snapshot(store, run_id)
    )
    logged_df = store.read("run_log").select(
        "run_id", F.lit("refused").alias("outcome")
    )
    entries_df = run_log.build_finished_entries(
        rewards_df, run.policy.job_version, outcome
    )
    attempts_df = materialize(
        entries_df.join(logged_df, "run_id", "left").fillna("inserted", "outcome")
    )
    inserted_df = attempts_df.filter(F.col("outcome") == "inserted").drop("outcome")
    # Hash the run ids into the bundle name so only a call inserting the same runs overwrites it.
    min_run_id, digest = inserted_df.agg(
        F.min("run_id"), F.hex(F.bit_xor(F.xxhash64("run_id")))
    ).first()
    if min_run_id is not None:
        write_audit(
            inserted_df,
            audit_folder,
            f"recorded_from_{quote(min_run_id, safe='')}_{digest}",
        )
    store.append("run_log", inserted_df)
    return attempts_df.select("run_id", "outcome")


def audit_run(store: Store, run_id: str, folder: str) -> str:
    """Write an audit record from the run's current log entry and return its path."""
    entry_df = filter_by_run(store.read("run_log"), run_id)
    return write_audit(entry_df, folder, f"run_{quote(run_id, safe='')}")


def write_audit(entries_df: DataFrame, folder: str, name: str) -> str:
    """Write log entries as JSON Lines, overwriting any bundle named ``name``, and return the path."""
    builders = {"records": lambda: run_log.build_audit_records(entries_df)}
    path = publish_bundle(
        Folder(entries_df.sparkSession, folder), name, lambda: builders, "text"
    )
    return f"{path}/records"


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """Read audit records using the audit schema, keeping the raw JSON in ``record``."""
    return _parse_audit_lines(spark.read.text(path))


def read_latest_audit(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    """Read the run's most recently written audit record, if any."""
    paths = [
        f"{folder}/{name}/records"
        for name in list_complete_bundles(Folder(spark, folder))
    ]
    if not paths:
        return _parse_audit_lines(create_empty_df(spark, "value string"))
    run_lines_df = spark.read.text(paths).filter(
        F.get_json_object("value", "$.run_id") == run_id
    )
    return _parse_audit_lines(
        run_lines_df.orderBy(F.desc("_metadata.file_modification_time")).limit(1)
    )


def purge(store: Store, now: datetime, years: int = 3) -> None:
    """Remove log entries older than the retention period."""
    store.replace("run_log", run_log.apply_retention(store.read("run_log"), now, years))


def reset_results(store: Store) -> None:
    """Truncate only the rewards and run log tables, preserving their schemas."""
    for table in ("rewards", "run_log"):
        store.replace(table, store.read(table).limit(0))


def _parse_audit_lines(lines_df: DataFrame) -> DataFrame:
    parsed_df = lines_df.withColumn(
        "fields", F.from_json("value", run_log.AUDIT_SCHEMA)
    )
    return parsed_df.select("fields.*", F.col("value").alias("record"))
