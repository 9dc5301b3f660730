"""Exact currency arithmetic, number formatting and aggregation helpers."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(18,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero, preserving the column's type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def is_true(flag: Column) -> Column:
    """Return the flag with null treated as false."""
    return F.coalesce(flag, F.lit(False))


def is_out_of_bounds(value: Column, bounds: tuple[int, int]) -> Column:
    """Check whether a value is outside the inclusive bounds, returning false for null."""
    return is_true(~value.between(*bounds))


def total_euros(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def positive_part(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to an inclusive range. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def safe_divide(dividend: Column, count: Column, scale: int) -> Column:
    """Divide an amount by a count with half-even rounding, returning null if the count is 0.

    The decimal casts retain enough precision to avoid false rounding ties in the quotient.
    """
    quotient = F.try_divide(dividend.cast(TOTAL_TYPE), count.cast("decimal(16,0)"))
    return F.bround(quotient, scale)


def format_one_decimal(value: Column) -> Column:
    """Format a double to one decimal place. Unlike ``%.1f``, round its exact value half to even."""
    return F.call_function("format_number", value.cast("double"), F.lit("0.0"))


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON to avoid the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
