"""Streaming ingestion of activities and HR rows."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from movemerit.functions.dates import interval_literal
from movemerit.operators.skew import skew_aware_join
from movemerit.sources.schemas import POSITION, SCHEMAS
from movemerit.sources.store import Store
from movemerit.streaming.sinks import LiveTable, reused, start

LATENESS_THRESHOLD = timedelta(days=7)

ACTIVITIES = LiveTable("live_activities", f"{SCHEMAS['activities']}, is_late boolean")
ACTIVITY_QUARANTINE = LiveTable(
    "live_activities_quarantine", f"{ACTIVITIES.schema}, reason string"
)
HR_ROWS = LiveTable(
    "live_hr_rows",
    f"employee_id string, {SCHEMAS['hr_rows']}, n_dropped bigint, conflicting boolean",
    key=["employee_id"],
)
HR_QUARANTINE = LiveTable("live_hr_rows_quarantine", SCHEMAS["hr_rows"])


def deduplicate_activities(activities: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``activity_id`` and ``columns``, keeping the first record received for each ID.

    Streaming deduplication has no map-side combine, so a device that re-sends one activity in a
    loop would overload one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["activity_id"], return_index=True)
            yield batch.take(first_indices)

    selected_df = activities.select("activity_id", *columns)
    return selected_df.mapInArrow(
        deduplicate_batches, selected_df.schema
    ).dropDuplicates(["activity_id"])


def is_late() -> Column:
    """Return whether an activity was loaded more than ``LATENESS_THRESHOLD`` after it started."""
    return F.col("loaded_at") > F.col("start_date") + interval_literal(
        LATENESS_THRESHOLD
    )


def ingest_activities(
    activities: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each activity once to ``ACTIVITIES`` or, if invalid, to ``ACTIVITY_QUARANTINE``.

    Quarantined rows include a rejection reason. The employees table is reloaded for every
    micro-batch. Late activities are flagged and kept.
    """
    rejection_reason = (
        F.when(F.col("end_date").isNull(), "no_end")
        .when(F.col("end_date") < F.col("start_date"), "ends_before_start")
        .when(F.col("elapsed_seconds") < 0, "negative_duration")
        .when(
            F.col("employee_id").isNotNull() & F.col("known").isNull(),
            "unknown_employee",
        )
    )

    def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
        employees_df = store.read("employees").select(
            "employee_id", F.lit(True).alias("known")
        )
        with reused(batch_df):
            flagged_df = skew_aware_join(
                batch_df, employees_df, "employee_id", spread_by=["activity_id"]
            ).withColumns({"reason": rejection_reason, "is_late": is_late()})
            ACTIVITIES.write(
                store, flagged_df.filter(F.col("reason").isNull()), batch_id
            )
            ACTIVITY_QUARANTINE.write(
                store, flagged_df.filter(F.col("reason").isNotNull()), batch_id
            )

    deduplicated_df = deduplicate_activities(
        activities, *activities.drop("activity_id").columns
    )
    return start(deduplicated_df, store, ACTIVITIES.name, validate_and_write, interval)


def upsert_hr_rows(
    hr_rows: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert each employee's first row in file order into ``HR_ROWS``, regardless of arrival order.

    The state per employee ID holds the first row so far, a row count, and the minimum and maximum
    (salary, commute mode) pairs. Rows conflict if and only if those two pairs differ.
    """
    data_columns = [name for name in hr_rows.columns if name not in POSITION]
    salary_and_mode = F.struct("salaire_brut", "moyen_deplacement")
    deduplicated_df = (
        hr_rows.filter(F.col("id_salarie").isNotNull())
        .groupBy(F.col("id_salarie").alias("employee_id"))
        .agg(
            F.min(F.struct(*POSITION, *data_columns)).alias("first"),
            (F.count("*") - 1).alias("n_dropped"),
            (F.min(salary_and_mode) != F.max(salary_and_mode)).alias("conflicting"),
        )
        .select("employee_id", "first.*", "n_dropped", "conflicting")
    )
    return start(
        deduplicated_df, store, HR_ROWS.name, partial(HR_ROWS.write, store), interval
    )


def quarantine_hr_rows(
    hr_rows: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append rows with a null employee ID, which ``upsert_hr_rows`` skips, to ``HR_QUARANTINE``."""
    missing_id_df = hr_rows.filter(F.col("id_salarie").isNull())
    return start(
        missing_id_df,
        store,
        HR_QUARANTINE.name,
        partial(HR_QUARANTINE.write, store),
        interval,
    )
