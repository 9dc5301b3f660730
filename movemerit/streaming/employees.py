"""Employee-facing streaming jobs: congratulation messages, wellness progress and workout sessions.

A stateful function keyed by employee would send a shared account's entire batch to one task.
To avoid this skew, progress and sessions are merged into their tables with regular batch operators.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from movemerit.functions.dates import interval_literal
from movemerit.functions.numbers import positive_part
from movemerit.operators.cleaning import get_sport_declarers
from movemerit.operators.keyed import union_by_name
from movemerit.operators.notifications import (
    AUTHOR_COLUMNS,
    DISPLAY_COLUMNS,
    build_congratulations,
)
from movemerit.operators.ordering import BlockedWindow, get_top_n_per_key
from movemerit.operators.skew import skew_aware_join
from movemerit.operators.timelines import (
    activity_span,
    apply_employee_window,
    merge_spans,
)
from movemerit.policy import Policy
from movemerit.sources.store import Store
from movemerit.streaming.loading import deduplicate_activities
from movemerit.streaming.sinks import LiveTable, reused, start

OUTBOX = LiveTable(
    "activity_outbox",
    """activity_id bigint, employee_id string, message string, start_text string,
    unit_text string, payload string""",
)
PROGRESS = LiveTable(
    "wellness_progress",
    """employee_id string, activity_year int, n_activities bigint, n_missing int,
    wellness_days int, qualified_at timestamp_ntz, earliest array<timestamp_ntz>""",
    key=["employee_id", "activity_year"],
    part="activity_year",
)
# Sessions are partitioned by start month. The rare sessions longer than a day could extend into
# any month, so they go to a dedicated partition that is never pruned.
_LONG_SESSION_BUCKET = -1
SESSIONS = LiveTable(
    "activity_sessions",
    """employee_id string, start timestamp_ntz, end timestamp_ntz, n_activities bigint,
    total_distance_m bigint""",
    key=["employee_id", "start"],
    part=f"IF(end > start + INTERVAL 1 DAY, {_LONG_SESSION_BUCKET}, year(start) * 12 + month(start))",
)


def congratulate(
    activities: DataFrame,
    store: Store,
    interval: str | None = None,
    policy: Policy = Policy(),
) -> StreamingQuery:
    """Append exactly one message to ``OUTBOX`` for each activity of a known employee."""

    def enqueue_messages(batch_df: DataFrame, batch_id: int) -> None:
        authors_df = store.read("employees").select("employee_id", *AUTHOR_COLUMNS)
        with reused(batch_df):
            enriched_df = skew_aware_join(
                batch_df, authors_df, "employee_id", "inner", spread_by=["activity_id"]
            )
            messages_df = build_congratulations(
                enriched_df, store.read("sport_catalog"), policy.brand
            )
            OUTBOX.write(store, messages_df, batch_id)

    deduplicated_df = deduplicate_activities(
        _drop_null_employee_ids(activities), "employee_id", *DISPLAY_COLUMNS
    )
    return start(deduplicated_df, store, OUTBOX.name, enqueue_messages, interval)


def track_progress(
    activities: DataFrame,
    store: Store,
    interval: str | None = None,
    policy: Policy = Policy(),
) -> StreamingQuery:
    """Track each employee's progress toward the calendar-year activity minimum in ``PROGRESS``.

    Each row stores only the earliest start times, up to the minimum count, which is enough to
    recompute the qualification date when late data arrives. Activities are counted only once the
    employee has declared a sport.
    """
    key_columns = list(PROGRESS.key)
    min_activities = max(policy.min_activities, 1)

    def upsert_progress(batch_df: DataFrame, batch_id: int) -> None:
        declarers_df = get_sport_declarers(
            store.read("employees"), store.read("employee_sports")
        )
        with reused(batch_df):
            counts_df = batch_df.groupBy(*key_columns).agg(
                F.count("*").alias("n_activities")
            )
            earliest_starts_df = get_top_n_per_key(
                batch_df, key_columns, ["start_date"], min_activities
            )
            batch_years = {
                year
                for (year,) in batch_df.select("activity_year").distinct().collect()
            }
            changes_df = PROGRESS.changes(
                store, batch_id, lambda year: year in batch_years
            )
            matched_changes_df = changes_df.join(counts_df, key_columns, "left_semi")
            partial_dfs = [
                counts_df,
                earliest_starts_df.select(
                    *key_columns, F.array("start_date").alias("earliest")
                ),
                PROGRESS.current(matched_changes_df),
            ]
            sorted_starts = F.sort_array(F.flatten(F.collect_list("earliest")))
            merged_df = (
                union_by_name(partial_dfs)
                .groupBy(*key_columns)
                .agg(
                    F.sum("n_activities").alias("n_activities"),
                    F.slice(sorted_starts, 1, min_activities).alias("earliest"),
                )
            )
            n_missing = positive_part(min_activities - F.col("n_activities"))
            progress_df = merged_df.join(
                declarers_df, "employee_id", "left_semi"
            ).withColumns(
                {
                    "n_missing": n_missing,
                    "wellness_days": F.when(
                        n_missing == 0, policy.wellness_days
                    ).otherwise(0),
                    "qualified_at": F.get("earliest", min_activities - 1),
                }
            )
            PROGRESS.write(store, progress_df, batch_id)

    activity_year = F.year("start_date").alias("activity_year")
    deduplicated_df = deduplicate_activities(
        _drop_null_employee_ids(activities), "employee_id", activity_year, "start_date"
    )
    return start(deduplicated_df, store, PROGRESS.name, upsert_progress, interval)


def group_sessions(
    activities: DataFrame,
    store: Store,
    interval: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each employee's activities into ``SESSIONS``, merging those at most ``gap`` apart.

    A late activity can bridge existing sessions. Sessions within ``gap`` of the time range of an
    employee's new activities are tombstoned and merged with them; all others are left unchanged.
    """

    def merge_sessions(spans_df: DataFrame, window: BlockedWindow) -> DataFrame:
        return merge_spans(spans_df, window, gap, "n_activities", "total_distance_m")

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        spans_by_start_df = batch_df.groupBy("employee_id", "start").agg(
            F.max("end").alias("end"),
            F.count("*").alias("n_activities"),
            F.sum(positive_part("distance_m")).alias("total_distance_m"),
        )
        with (
            reused(spans_by_start_df) as spans_df,
            reused(
                _read_adjacent_sessions(store, batch_id, spans_df, gap)
            ) as adjacent_df,
        ):
            merged_df = apply_employee_window(
                spans_df.unionByName(adjacent_df), "start", merge_sessions
            )
            tombstones_df = adjacent_df.withColumn("removed", F.lit(True))
            upserts_df = merged_df.withColumn("removed", F.lit(False))
            SESSIONS.write(store, upserts_df.unionByName(tombstones_df), batch_id)

    deduplicated_df = deduplicate_activities(
        _drop_null_employee_ids(activities),
        "employee_id",
        *activity_span(),
        "distance_m",
    )
    return start(deduplicated_df, store, SESSIONS.name, upsert_sessions, interval)


def _read_adjacent_sessions(
    store: Store, batch_id: int, spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read stored sessions within ``gap`` of the time range of each employee's new spans.

    A session's end never decreases, so filtering before ``current`` cannot drop a newer version.
    """
    bounds_df = spans_df.groupBy("employee_id").agg(
        (F.min("start") - interval_literal(gap)).alias("since"),
        (F.max("end") + interval_literal(gap)).alias("until"),
    )
    scan_bounds = (
        F.col("start") - interval_literal(gap + timedelta(days=1)),
        F.col("end") + interval_literal(gap),
    )
    first_month, last_month = (
        F.year(bound) * 12 + F.month(bound) for bound in scan_bounds
    )
    partition_ranges = [
        (_LONG_SESSION_BUCKET, _LONG_SESSION_BUCKET),
        *spans_df.groupBy(first_month).agg(F.max(last_month)).collect(),
    ]
    changes_df = SESSIONS.changes(
        store,
        batch_id,
        lambda n: any(low <= n <= high for low, high in partition_ranges),
    )
    joined_df = skew_aware_join(
        changes_df, bounds_df, "employee_id", "inner", spread_by=["start"]
    )
    adjacent_df = joined_df.filter(
        (F.col("start") <= F.col("until")) & (F.col("end") >= F.col("since"))
    )
    return SESSIONS.current(adjacent_df.drop("since", "until"))


def _drop_null_employee_ids(activities: DataFrame) -> DataFrame:
    return activities.filter(F.col("employee_id").isNotNull())
