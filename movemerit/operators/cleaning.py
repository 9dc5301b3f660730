"""From delivered text to a typed roster. Every delivered row is either accepted or rejected."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.dates import timestamp_literal, parse_date
from movemerit.functions.text import fix_label, parse_salary, postal_code
from movemerit.operators.constraints import (
    employee_constraints,
    first_broken,
    sport_constraints,
)
from movemerit.operators.keyed import conform_to_schema, join_before_after
from movemerit.operators.ordering import get_top_n_per_key
from movemerit.policy import SPORT_LABEL_FIXES
from movemerit.sources.schemas import HR_COLUMNS, POSITION, SCHEMAS, SPORT_COLUMNS
from movemerit.sources.scratch import materialize

log = logging.getLogger(__name__)

DUPLICATE_EMPLOYEE = "duplicate_key:employee_id"
UNKNOWN_EMPLOYEE = "foreign_key:employee_id"


class ValidationResult(NamedTuple):
    """The rows fit to be stored, and the others as delivered, with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def require_columns(delivery: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if a column or the row position is missing. No job is run."""
    if missing := sorted({*POSITION, *names}.difference(delivery.columns)):
        raise ValueError(f"the delivery lacks the columns {missing}")


def select_and_rename(delivery: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """The row positions and the required columns, renamed. Extra ones are logged and dropped."""
    require_columns(delivery, names)
    if extra := sorted(set(delivery.columns) - {*POSITION, *names}):
        log.warning("ignoring unexpected columns %s", extra)
    return delivery.select(
        *POSITION, *(F.col(old).alias(new) for old, new in names.items())
    )


def deduplicate_by_employee(rows: DataFrame) -> DataFrame:
    """Each employee's first row in file order."""
    return get_top_n_per_key(rows, ["employee_id"], POSITION)


def validate_employees(
    hr_rows: DataFrame, loaded_at: datetime, keep_position: bool = False
) -> ValidationResult:
    """One typed row per employee. Only an id's first row counts, even if it is the faulty one."""
    rows = select_and_rename(hr_rows, HR_COLUMNS)
    reason = first_broken(employee_constraints())
    judged = materialize(deduplicate_by_employee(rows).withColumn("reason", reason))
    typed = judged.filter(F.col("reason").isNull()).withColumns(
        {
            "birth_date": parse_date(F.col("birth_date")),
            "hire_date": parse_date(F.col("hire_date")),
            "gross_salary": parse_salary(F.col("gross_salary")),
        }
    )
    position = ", source_file string, source_row int" if keep_position else ""
    accepted = conform_to_schema(
        typed, SCHEMAS["employees"] + position, loaded_at=timestamp_literal(loaded_at)
    )
    return ValidationResult(
        with_postal_code(accepted), _get_rejected_rows(rows, judged)
    )


def validate_sports(
    sport_rows: DataFrame, employees: DataFrame, loaded_at: datetime
) -> ValidationResult:
    """One declaration per known employee, from the id's first row, with labels fixed."""
    rows = select_and_rename(sport_rows, SPORT_COLUMNS)
    known = employees.select("employee_id", F.lit(True).alias("known"))
    reason = F.coalesce(
        first_broken(sport_constraints()),
        F.when(F.col("known").isNull(), UNKNOWN_EMPLOYEE),
    )
    matched = deduplicate_by_employee(rows).join(known, "employee_id", "left")
    judged = materialize(matched.withColumn("reason", reason))
    fixed = judged.filter(F.col("reason").isNull()).withColumn(
        "declared_sport", fix_label(F.col("declared_sport"), SPORT_LABEL_FIXES)
    )
    accepted = conform_to_schema(
        fixed, SCHEMAS["employee_sports"], loaded_at=timestamp_literal(loaded_at)
    )
    return ValidationResult(accepted, _get_rejected_rows(rows, judged))


def with_postal_code(rows: DataFrame) -> DataFrame:
    """Add the postal code found in ``address``."""
    return rows.withColumn("postal_code", postal_code(F.col("address")))


def with_declared_sport(employees: DataFrame, sports: DataFrame) -> DataFrame:
    """Every employee, with ``declared_sport`` or null."""
    return employees.join(
        sports.select("employee_id", "declared_sport"), "employee_id", "left"
    )


def get_sport_declarers(employees: DataFrame, sports: DataFrame) -> DataFrame:
    """The ids of employees who declared a sport. Any text counts."""
    declared = sports.filter(F.col("declared_sport").isNotNull()).select("employee_id")
    return declared.join(employees, "employee_id", "left_semi")


def merge_roster(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The roster after an incremental load, with each row's ``merge_action``.

    Hires are inserted and changed people updated. Unchanged and absent people keep their row and
    its load time. Derived columns, such as the commute verdict, would be stale and are left out.
    """
    compared = [name for name in HR_COLUMNS.values() if name != "employee_id"]
    columns = [*compared, "loaded_at"]
    sides = (side.select("employee_id", *columns) for side in (stored, incoming))

    def facts(side: str) -> Column:
        return F.struct(*(F.col(side)[name].alias(name) for name in compared))

    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "absent")
        .when(facts("before") == facts("after"), "unchanged")
        .otherwise("updated")
    )
    winner = F.when(F.col("merge_action").isin("inserted", "updated"), F.col("after"))
    return (
        join_before_after(*sides, "employee_id")
        .withColumn("merge_action", action)
        .withColumn("winner", winner.otherwise(F.col("before")))
        .select("employee_id", *(f"winner.{name}" for name in columns), "merge_action")
    )


def _get_rejected_rows(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """Joined by position, which is unique, so a much repeated id is no hot key."""
    verdicts = judged.select(*POSITION, "reason", F.lit(True).alias("is_first"))
    reason = (
        F.when(F.col("is_first"), F.col("reason"))
        .when(F.col("employee_id").isNull(), "not_null:employee_id")
        .otherwise(DUPLICATE_EMPLOYEE)
    )
    explained = rows.join(verdicts, list(POSITION), "left").withColumn("reason", reason)
    return explained.filter(F.col("reason").isNotNull()).drop("is_first")
