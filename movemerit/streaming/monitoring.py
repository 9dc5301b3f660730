"""Running totals and data quality alerts for the activity stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from movemerit.functions.numbers import is_out_of_bounds, positive_part
from movemerit.policy import DISTANCE_RANGE, DURATION_RANGE
from movemerit.sources.store import Store
from movemerit.streaming.loading import deduplicate_activities, is_late
from movemerit.streaming.sinks import LiveTable, start

DAILY_TOTALS = LiveTable(
    "daily_sport_totals",
    """activity_day date, sport_type string, n_activities bigint, n_late bigint,
    total_distance_m bigint, total_seconds bigint""",
    key=["activity_day", "sport_type"],
)
QUALITY_WINDOWS = LiveTable(
    "quality_windows",
    """window_start timestamp_ntz, window_end timestamp_ntz, n_rows bigint, n_incomplete bigint,
    n_bad_duration bigint, n_bad_distance bigint, n_bad bigint, alarm boolean""",
    key=["window_start"],
)


def total_by_day(
    activities: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Aggregate by day and sport into ``DAILY_TOTALS``. Late activities count only in ``n_late``."""
    is_on_time = ~F.col("late")
    totals_df = (
        deduplicate_activities(
            activities,
            F.col("start_date").cast("date").alias("activity_day"),
            "sport_type",
            is_late().alias("late"),
            "distance_m",
            "elapsed_seconds",
        )
        .groupBy("activity_day", "sport_type")
        .agg(
            F.count_if(is_on_time).alias("n_activities"),
            F.count_if("late").alias("n_late"),
            F.sum(positive_part(F.when(is_on_time, F.col("distance_m")))).alias(
                "total_distance_m"
            ),
            F.sum(positive_part(F.when(is_on_time, F.col("elapsed_seconds")))).alias(
                "total_seconds"
            ),
        )
    )
    return start(
        totals_df,
        store,
        DAILY_TOTALS.name,
        partial(DAILY_TOTALS.write, store),
        interval,
    )


def watch_quality(
    activities: DataFrame,
    store: Store,
    interval: str | None = None,
    max_bad_pct: int = 10,
) -> StreamingQuery:
    """Track data quality violation counts in ``QUALITY_WINDOWS``.

    Windows cover 24 hours of ingestion time and slide every six hours.
    """
    required_columns = ("employee_id", "end_date", "sport_type")
    violations = {
        "n_incomplete": F.greatest(
            *(F.col(name).isNull() for name in required_columns)
        ),
        "n_bad_duration": is_out_of_bounds(F.col("elapsed_seconds"), DURATION_RANGE),
        "n_bad_distance": is_out_of_bounds(F.col("distance_m"), DISTANCE_RANGE),
    }
    violations["n_bad"] = F.greatest(*violations.values())
    metrics_df = (
        activities.groupBy(F.window("loaded_at", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "alarm": F.col("n_bad") * 100 > F.col("n_rows") * max_bad_pct,
            }
        )
    )
    write_batch = partial(QUALITY_WINDOWS.write, store)
    return start(metrics_df, store, QUALITY_WINDOWS.name, write_batch, interval)
