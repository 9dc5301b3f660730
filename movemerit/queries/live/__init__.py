"""Queries that run the streaming jobs until all available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators.keyed import union_by_name
from movemerit.queries.common import scratch_store
from movemerit.sources.schemas import POSITION
from movemerit.sources.tables import Tables
from movemerit.streaming import employees, loading, monitoring


def stream_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the activity stream and return each row's route (stored or quarantined) and reason."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "employees")
    loading.ingest_activities(tables.stream("activities"), store).awaitTermination()
    routes = {"stored": loading.ACTIVITIES, "quarantined": loading.ACTIVITY_QUARANTINE}
    routed_df = union_by_name(
        table.read(store).withColumn("route", F.lit(route))
        for route, table in routes.items()
    )
    return routed_df.select(
        "activity_id", "employee_id", "start_date", "route", "reason", "is_late"
    )


def stream_hr_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the HR stream, keeping each employee's first row and flagging conflicts."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables)
    hr_df = tables.stream("hr_rows")
    queries = [
        loading.upsert_hr_rows(hr_df, store),
        loading.quarantine_hr_rows(hr_df, store),
    ]
    for query in queries:
        query.awaitTermination()
    hr_columns = ("nom", "prenom", "adresse", "salaire_brut", "moyen_deplacement")
    deduplicated_df = loading.HR_ROWS.read(store)
    return deduplicated_df.select(
        "employee_id", *POSITION, *hr_columns, "n_dropped", "conflicting"
    )


def stream_wellness_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sport declarer's progress towards the calendar-year activity minimum."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "employees", "employee_sports")
    employees.track_progress(tables.stream("activities"), store).awaitTermination()
    return employees.PROGRESS.read(store).drop("earliest")


def stream_activity_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one congratulation message per incoming activity and return the outbox."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, "employees", "sport_catalog")
    employees.congratulate(tables.stream("activities"), store).awaitTermination()
    return employees.OUTBOX.read(store)


def stream_daily_sport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily totals per sport, dropping activities that arrive more than a week late."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables)
    monitoring.total_by_day(tables.stream("activities"), store).awaitTermination()
    return monitoring.DAILY_TOTALS.read(store)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor data quality over a sliding one-day arrival window, alerting before the nightly gate."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables)
    monitoring.watch_quality(tables.stream("activities"), store).awaitTermination()
    return monitoring.QUALITY_WINDOWS.read(store)


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the activity stream into workouts."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables)
    employees.group_sessions(tables.stream("activities"), store).awaitTermination()
    sessions_df = employees.SESSIONS.read(store)
    return sessions_df.withColumnsRenamed(
        {"start": "session_start", "end": "session_end"}
    )
