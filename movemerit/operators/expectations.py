"""Declarative column-level data quality rules, evaluated together in a single aggregation."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from movemerit.functions.numbers import is_true, zero_if_null
from movemerit.operators.keyed import union_by_name
from movemerit.policy import DISTANCE_RANGE, DURATION_RANGE, SALARY_RANGE, VALID_MODES

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Rule:
    """An expectation that passes if at least the fraction ``mostly`` of checked rows satisfy it."""

    kind: str
    column: str
    values: tuple | DataFrame = ()
    mostly: float = 1.0


def not_null(column: str, mostly: float = 1.0) -> Rule:
    """Expect values to be non-null. All other rule kinds ignore nulls."""
    return Rule("not_null", column, mostly=mostly)


def unique(column: str, mostly: float = 1.0) -> Rule:
    """Expect values to be unique. Every occurrence of a duplicated value is a violation."""
    return Rule("unique", column, mostly=mostly)


def between(
    column: str, min_value: object, max_value: object, mostly: float = 1.0
) -> Rule:
    """Expect values to be within an inclusive range."""
    return Rule("between", column, (min_value, max_value), mostly)


def in_set(
    column: str, values: Iterable[object] | DataFrame, mostly: float = 1.0
) -> Rule:
    """Expect values to be in the given set, which may be a single-column DataFrame of any size."""
    allowed = values if isinstance(values, DataFrame) else tuple(values)
    return Rule("in_set", column, allowed, mostly)


STANDARD_SUITES = {
    "employees": (
        not_null("employee_id"),
        unique("employee_id"),
        not_null("gross_salary"),
        between("gross_salary", *SALARY_RANGE),
        in_set("transport_mode", VALID_MODES),
    ),
    "activities": (
        unique("activity_id"),
        *map(not_null, ("employee_id", "start_date", "end_date", "sport_type")),
        between("elapsed_seconds", *DURATION_RANGE),
        between("distance_m", *DISTANCE_RANGE),
    ),
    "employee_sports": (unique("employee_id"),),
}


def evaluate(
    df: DataFrame, rules: Sequence[Rule], unique_keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate a suite of rules and return one result row per rule.

    Output columns: rule_no, rule_kind, column_name, n_checked, n_bad, success, suite_passed.

    Row-level rules share one scan, and each uniqueness rule shuffles only its own column. A rule
    that cannot be evaluated fails with null counts without affecting the others. ``unique_keys``
    lists columns already known to be unique, which skip the shuffle.
    """
    if not rules:
        raise ValueError("a suite needs at least one rule")
    row_flags: list[Column] = []
    value_counts: list[DataFrame] = []
    results: list[Column] = []
    for rule_no, rule in enumerate(rules, 1):
        checked_col = f"checked_{rule_no}"
        bad_col = f"bad_{rule_no}"
        try:
            if rule.kind == "unique" and rule.column not in unique_keys:
                value_counts.append(
                    _count_duplicates(df, rule.column).toDF(checked_col, bad_col)
                )
            elif isinstance(rule.values, DataFrame):
                value_counts.append(
                    _count_not_in_set(df, rule).toDF(checked_col, bad_col)
                )
            else:
                is_checked, is_violation = _row_check_flags(df, rule)
                row_flags += [
                    is_checked.alias(checked_col),
                    is_violation.alias(bad_col),
                ]
            counts = zero_if_null(F.sum(checked_col)), zero_if_null(F.sum(bad_col))
        except (PySparkException, ValueError) as error:
            log.warning("rule %d cannot be evaluated: %s", rule_no, error)
            counts = F.lit(None), F.lit(None)
        results.append(_build_rule_result(rule_no, rule, *counts))

    row_checks = df.select(*row_flags).filter(F.lit(bool(row_flags)))
    n_passed = F.size(F.filter("results", lambda result: result.success))
    return (
        union_by_name([row_checks, *value_counts])
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"), n_passed.alias("suite_passed"))
    )


def evaluate_standard_suites(**tables: DataFrame) -> DataFrame:
    """Evaluate the standard suite for each named table, adding ``suite`` and ``suite_success``."""
    return union_by_name(
        evaluate(df, STANDARD_SUITES[name]).select(
            F.lit(name).alias("suite"),
            "*",
            (F.col("suite_passed") == len(STANDARD_SUITES[name])).alias(
                "suite_success"
            ),
        )
        for name, df in tables.items()
    )


def _resolve_column(df: DataFrame, column: str) -> Column:
    if column not in df.columns:
        raise ValueError(f"no column {column!r}")
    return F.col(f"`{column}`")


def _count_duplicates(df: DataFrame, column: str) -> DataFrame:
    return _value_counts(df, column).select(
        "count", F.when(F.col("count") > 1, F.col("count"))
    )


def _count_not_in_set(df: DataFrame, rule: Rule) -> DataFrame:
    counts = _value_counts(df, rule.column)
    allowed = rule.values.toDF("allowed").distinct()
    if (counts.dtypes[0][1] == "string") != (allowed.dtypes[0][1] == "string"):
        raise ValueError(
            f"{rule.column!r} cannot be compared with {allowed.dtypes[0][1]} values"
        )
    joined = counts.join(allowed, F.col("value") == F.col("allowed"), "left")
    return joined.select("count", F.when(F.col("allowed").isNull(), F.col("count")))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    value = _resolve_column(df, column)
    return df.filter(value.isNotNull()).groupBy(value.alias("value")).count()


def _row_check_flags(df: DataFrame, rule: Rule) -> tuple[Column, Column]:
    """Return 0/1 flags for whether each row is checked and whether it violates the rule."""
    value = _resolve_column(df, rule.column)
    is_string = isinstance(df.schema[rule.column].dataType, StringType)
    if any(isinstance(rule_value, str) != is_string for rule_value in rule.values):
        raise ValueError(f"{rule.column!r} cannot be compared with {rule.values}")
    match rule.kind, rule.values:
        case "not_null", _:
            is_checked = F.lit(True)
            is_violation = value.isNull()
        case "unique", _:
            is_checked = value.isNotNull()
            is_violation = F.lit(False)
        case "between", (low, high):
            is_checked = value.isNotNull()
            is_violation = ~value.between(low, high)
        case "in_set", allowed:
            is_checked = value.isNotNull()
            is_violation = ~value.isin(*allowed)
        case _:
            raise ValueError(f"unknown rule {rule.kind!r} with values {rule.values}")
    # Force analysis here so that a type error fails only this rule, not the whole suite.
    df.select(is_violation)
    return is_checked.cast("int"), (is_checked & is_violation).cast("int")


def _build_rule_result(
    rule_no: int, rule: Rule, n_checked: Column, n_bad: Column
) -> Column:
    n_checked = n_checked.cast("bigint")
    n_bad = n_bad.cast("bigint")
    return F.struct(
        F.lit(rule_no).alias("rule_no"),
        F.lit(rule.kind).alias("rule_kind"),
        F.lit(rule.column).alias("column_name"),
        n_checked.alias("n_checked"),
        n_bad.alias("n_bad"),
        is_true(n_checked - n_bad >= n_checked * Decimal(str(rule.mostly))).alias(
            "success"
        ),
    )
