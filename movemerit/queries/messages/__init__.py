"""Queries that build notifications for the company chat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators import notifications
from movemerit.operators.keyed import union_by_name
from movemerit.plans.notifying import notify
from movemerit.queries.common import LAST_RUN, POLICY, CURRENT_RUN, scratch_store
from movemerit.sources.tables import Tables


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the notification stage for the latest stored run and return its outbox."""
    required_tables = ("rewards", "employees", "activities", "run_log", "sport_catalog")
    store = scratch_store(Tables(spark, data_dir), *required_tables)
    notify(store, LAST_RUN)
    return store.read("outbox").drop("employee_id")


def featured_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activities to announce under each selection rule: most recent and lowest id."""
    tables = Tables(spark, data_dir)
    selectors = {
        "latest": notifications.latest_activities,
        "first": notifications.first_activities,
    }
    columns = ("activity_id", "employee_id", "start_date", "sport_type")
    return union_by_name(
        selector(
            tables["activities"], tables["employees"], POLICY.message_count
        ).select(
            F.lit(name).alias("pick"),
            "seq",
            *columns,
            "first_name",
            "last_name",
            "business_unit",
        )
        for name, selector in selectors.items()
    )


def activity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a congratulation message for every activity of a known employee."""
    tables = Tables(spark, data_dir)
    activities_df = notifications.with_authors(
        tables["activities"], tables["employees"]
    )
    messages_df = notifications.build_congratulations(
        activities_df, tables["sport_catalog"], POLICY.brand
    )
    return messages_df.select("activity_id", "employee_id", "duration", "message")


def recap_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recap and chat webhook JSON payload for every stored run."""
    tables = Tables(spark, data_dir)
    return notifications.build_recaps(
        tables["rewards"], tables["employees"], tables["run_log"], CURRENT_RUN
    )
