"""Per-employee time windows for merging overlapping spans and sessionizing activities."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.dates import epoch_hour, interval_literal
from movemerit.functions.numbers import is_true
from movemerit.operators.ordering import BlockedWindow
from movemerit.operators.skew import transform_by_key


def apply_employee_window(
    df: DataFrame,
    time_col: str,
    transform: Callable[[DataFrame, BlockedWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with a window partitioned by employee and ordered by ``time_col``.

    Rows with a null ``employee_id`` are dropped. For hot keys, the window is split into hourly blocks.
    """
    window = BlockedWindow(["employee_id"], [time_col], block=None)
    hourly_window = replace(window, block=epoch_hour(F.col(time_col)))
    return transform_by_key(
        df,
        "employee_id",
        lambda regular_df: transform(regular_df, window),
        lambda hot_df: transform(hot_df, hourly_window),
    )


def activity_span() -> tuple[Column, Column]:
    """Return ``start`` and ``end`` columns. A null or earlier ``end_date`` gives a zero-length span."""
    return F.col("start_date").alias("start"), F.greatest(
        "start_date", "end_date"
    ).alias("end")


def mark_session_starts(
    spans: DataFrame, window: BlockedWindow, max_gap: timedelta
) -> DataFrame:
    """Add ``reach``, the latest end among earlier spans, and ``opens``, a session start flag.

    A span opens a session unless it starts no later than ``max_gap`` after ``reach``. ``spans`` must
    have the columns ``employee_id``, ``start`` and ``end``.
    """
    continues_session = is_true(
        F.col("start") <= F.col("reach") + interval_literal(max_gap)
    )
    return window.max_before(spans, reach=F.col("end")).withColumn(
        "opens", ~continues_session
    )


def merge_spans(
    spans: DataFrame, window: BlockedWindow, max_gap: timedelta, *sum_cols: str
) -> DataFrame:
    """Merge spans at most ``max_gap`` apart into one row per session, summing ``sum_cols``."""
    session_start = F.when(F.col("opens"), F.col("start"))
    return (
        window.max_so_far(
            mark_session_starts(spans, window, max_gap), opened_at=session_start
        )
        .groupBy("employee_id", F.col("opened_at").alias("start"))
        .agg(F.max("end").alias("end"), *(F.sum(name).alias(name) for name in sum_cols))
    )
