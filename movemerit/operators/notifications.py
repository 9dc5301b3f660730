"""Build company chat notifications: run recaps and congratulations for activities."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movemerit.functions import messages
from movemerit.functions.dates import second_text
from movemerit.functions.numbers import zero_if_null
from movemerit.functions.text import empty_if_null
from movemerit.operators.activities import (
    join_employees,
    deduplicate_activities,
    with_catalog,
)
from movemerit.operators.kpis import kpi_aggregates
from movemerit.operators.ordering import get_top_n
from movemerit.policy import Run
from movemerit.sources.scratch import checkpoint

DISPLAY_COLUMNS = (
    "start_date",
    "sport_type",
    "distance_m",
    "elapsed_seconds",
    "comment_text",
)
AUTHOR_COLUMNS = ("first_name", "last_name", "business_unit")

_BUCKET_BITS = 10


def with_authors(activities: DataFrame, employees: DataFrame) -> DataFrame:
    """Return deduplicated activities of known employees, with the columns used in messages."""
    authors = employees.select("employee_id", *AUTHOR_COLUMNS)
    return join_employees(activities, authors, *DISPLAY_COLUMNS)


def build_congratulations(
    activities: DataFrame, catalog: DataFrame, brand: str
) -> DataFrame:
    """Add duration, message, start_text, unit_text and payload to activities with authors."""
    text_columns = {
        "duration": messages.duration_text(F.col("elapsed_seconds")),
        "message": messages.format_congratulation(),
        "start_text": second_text(F.col("start_date")),
        "unit_text": empty_if_null("business_unit"),
    }
    return (
        with_catalog(activities, catalog)
        .withColumns(text_columns)
        .withColumn("payload", messages.build_activity_payload(brand))
    )


def latest_activities(
    activities: DataFrame, employees: DataFrame, count: int
) -> DataFrame:
    """Return known employees' ``count`` latest activities, ranked as ``seq``; ties sort by id."""

    def select_latest(df: DataFrame) -> DataFrame:
        return get_top_n(
            with_authors(df, employees), count, F.desc("start_date"), "activity_id"
        )

    is_recent = F.col("start_date") >= _estimate_top_n_cutoff(
        activities, F.max("start_date"), F.min
    )
    return _select_with_prefilter(activities, is_recent, select_latest, count)


def first_activities(
    activities: DataFrame, employees: DataFrame, count: int
) -> DataFrame:
    """Return the first ``count`` activities by id, with ``seq``. Unknown authors are left blank."""

    def select_lowest_ids(df: DataFrame) -> DataFrame:
        return get_top_n(
            deduplicate_activities(df, "employee_id", *DISPLAY_COLUMNS),
            count,
            "activity_id",
        )

    has_low_id = F.col("activity_id") <= _estimate_top_n_cutoff(
        activities, F.min("activity_id"), F.max
    )
    selected = _select_with_prefilter(activities, has_low_id, select_lowest_ids, count)
    authors = employees.select("employee_id", F.struct(*AUTHOR_COLUMNS).alias("author"))
    empty_author = F.struct(*(F.lit("").alias(name) for name in AUTHOR_COLUMNS))
    return (
        selected.join(authors, "employee_id", "left")
        .withColumn("author", F.coalesce("author", empty_author))
        .select(*selected.columns, "author.*")
    )


def build_recaps(
    rewards: DataFrame, employees: DataFrame, run_log: DataFrame, run: Run
) -> DataFrame:
    """Build a recap of each run in ``rewards``, covering current employees and dated ``run.at``."""
    return (
        rewards.join(employees, "employee_id", "left_semi")
        .groupBy("run_id")
        .agg(*kpi_aggregates())
        .join(run_log.select("run_id", "dq_score"), "run_id", "left")
        .select(
            "run_id",
            F.lit(run.clock_text).alias("date_text"),
            F.col("n_employees").alias("n_total"),
            "n_prime",
            "n_wellness",
            messages.yearly_cost_text(F.col("total_cost_eur")).alias("cost_text"),
            F.col("n_geo_alerts").alias("n_alerts"),
            zero_if_null("dq_score").alias("dq_score"),
        )
        .withColumn("payload", messages.build_recap_payload(run.policy))
    )


def build_outbox(
    recap: DataFrame, congratulations: DataFrame, run_id: str
) -> DataFrame:
    """Build a run's messages, keyed by run_id, kind and seq. A run without a recap yields none."""
    recap_message = recap.select(
        "run_id", F.lit("recap").alias("kind"), F.lit(0).alias("seq"), "payload"
    )
    outbox = congratulations.select(
        F.lit(run_id).alias("run_id"),
        F.lit("activity").alias("kind"),
        "seq",
        "activity_id",
        "employee_id",
        "message",
        "payload",
    ).unionByName(recap_message, allowMissingColumns=True)
    has_recap = F.bool_or(F.col("kind") == "recap").over(Window.partitionBy("run_id"))
    return (
        outbox.withColumn("has_recap", has_recap).filter("has_recap").drop("has_recap")
    )


def _estimate_top_n_cutoff(
    activities: DataFrame, bucket_agg: Column, cutoff_agg: Callable[[str], Column]
) -> Column:
    """Return the least extreme per-bucket extremum, a cutoff only a few thousand rows pass."""
    bucket = F.shiftright(F.hash("activity_id"), 32 - _BUCKET_BITS)
    bucket_extrema = activities.groupBy(bucket).agg(bucket_agg.alias("best"))
    (cutoff_text,) = bucket_extrema.agg(cutoff_agg("best").cast("string")).first()
    return F.lit(cutoff_text).cast(bucket_extrema.schema["best"].dataType)


def _select_with_prefilter(
    activities: DataFrame,
    prefilter: Column,
    select_top_n: Callable[[DataFrame], DataFrame],
    count: int,
) -> DataFrame:
    """Select the top rows using a pushed-down filter, falling back to a full scan if too few match.

    The result is the same either way, but this usually avoids deduplicating or joining all rows.
    """
    selected = checkpoint(select_top_n(activities.filter(prefilter)))
    return selected if selected.count() == count else select_top_n(activities)
