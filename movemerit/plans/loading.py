"""Load source data into the store. Invalid rows go to a quarantine table."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.operators import cleaning
from movemerit.operators.activities import validate_activities
from movemerit.operators.keyed import union_by_name
from movemerit.session import run_concurrently
from movemerit.sources import workbooks
from movemerit.sources.schemas import SCHEMAS, SPORT_COLUMNS
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store

log = logging.getLogger(__name__)

_DEDUPLICATED_FLAG = "once_each"


class LoadCounts(NamedTuple):
    """Row counts for a load: rows now in the table, duplicates dropped and rows rejected."""

    loaded: int
    repeated: int
    rejected: int


def load_workbooks(store: Store, files: DataFrame) -> None:
    """Write raw rows to ``workbook_rows`` and each file's status to ``workbook_checks``."""
    sheets = materialize(workbooks.read_sheets(files))
    error_counts = [
        F.count_if(F.col("status") == name).alias(name)
        for name in workbooks.HEADER_STATUS_MESSAGES
    ]
    writes = {
        "rows": lambda: store.replace(
            "workbook_rows", workbooks.extract_data_rows(sheets)
        ),
        "files": lambda: store.replace(
            "workbook_checks", workbooks.check_headers(sheets), *error_counts
        ),
    }
    row_metrics, file_metrics = run_concurrently(store.spark, writes).values()
    log.info(
        "read %d rows from %d workbooks", row_metrics["rows"], file_metrics["rows"]
    )
    for status, message in workbooks.HEADER_STATUS_MESSAGES.items():
        if file_metrics[status]:
            log.warning(
                "%d workbooks %s; see workbook_checks", file_metrics[status], message
            )


def load_roster(
    store: Store, hr_rows: DataFrame, sport_rows: DataFrame, loaded_at: datetime
) -> dict[str, LoadCounts]:
    """Overwrite the employees and their sport declarations from a full extract."""
    cleaning.require_columns(sport_rows, SPORT_COLUMNS)
    employee_counts = _store_validated_rows(
        store, "employees", cleaning.validate_employees(hr_rows, loaded_at)
    )
    sport_validation = cleaning.validate_sports(
        sport_rows, store.read("employees"), loaded_at
    )
    sport_counts = _store_validated_rows(store, "employee_sports", sport_validation)
    return {"employees": employee_counts, "employee_sports": sport_counts}


def merge_employees(store: Store, hr_rows: DataFrame, loaded_at: datetime) -> DataFrame:
    """Upsert HR rows into the roster and return it with each row's ``merge_action``."""
    incoming = cleaning.validate_employees(hr_rows, loaded_at)
    existing = store.read("employees", SCHEMAS["employees"])
    merged = materialize(cleaning.merge_roster(existing, incoming.accepted))
    roster = cleaning.with_postal_code(merged.drop("merge_action"))
    _store_validated_rows(
        store, "employees", cleaning.ValidationResult(roster, incoming.rejected)
    )
    return merged


def load_activities(store: Store, feed: DataFrame) -> LoadCounts:
    """Overwrite the activities with the enriched, validated and deduplicated feed.

    The wide rows are read and shuffled once, then routed to the table or quarantine in one write.
    """
    validated = validate_activities(
        feed, store.read("sport_catalog"), store.read("employees")
    )
    target_table = F.when(F.col("reason").isNull(), "activities").otherwise(
        "activities_quarantine"
    )
    columns = {"activities_quarantine": validated.columns, "activities": feed.columns}
    actions = {
        "delivered": feed.count,
        "stored": lambda: store.replace_routed(
            validated, target_table, columns, {_DEDUPLICATED_FLAG: True}
        ),
    }
    input_count, output_counts = run_concurrently(store.spark, actions).values()
    duplicate_count = input_count - sum(output_counts.values())
    counts = LoadCounts(
        output_counts["activities"],
        duplicate_count,
        output_counts["activities_quarantine"],
    )
    log.info("activities: %s", counts)
    return counts


def may_have_duplicates(store: Store) -> bool:
    """Return True unless a load flagged the stored activities as deduplicated."""
    return not store.facts("activities").get(_DEDUPLICATED_FLAG)


def summarize_quarantine(store: Store) -> DataFrame:
    """Count the rows quarantined by the last load, per table_name and reason."""
    reasons = union_by_name(
        store.read(f"{table}_quarantine").select(
            F.lit(table).alias("table_name"), "reason"
        )
        for table in ("employees", "employee_sports", "activities")
    )
    return reasons.groupBy("table_name", "reason").agg(F.count("*").alias("n_rows"))


def _store_validated_rows(
    store: Store, table: str, validation: cleaning.ValidationResult
) -> LoadCounts:
    duplicate_count = F.count_if(F.col("reason") == cleaning.DUPLICATE_EMPLOYEE).alias(
        "repeats"
    )
    writes = {
        "kept": partial(store.replace, table, validation.accepted),
        "left_out": partial(
            store.replace, f"{table}_quarantine", validation.rejected, duplicate_count
        ),
    }
    loaded, quarantined = run_concurrently(store.spark, writes).values()
    counts = LoadCounts(
        loaded["rows"],
        quarantined["repeats"],
        quarantined["rows"] - quarantined["repeats"],
    )
    log.info("%s: %s", table, counts)
    return counts
