"""Column expressions for parsing raw strings and normalizing them for comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Five digits not adjacent to a Unicode letter, digit or underscore.
_POSTAL_CODE_PATTERN = r"(?<![\p{L}\p{N}_])[0-9]{5}(?![\p{L}\p{N}_])"

# An amount that fits decimal(10,2): digits only, with an optional decimal point.
_AMOUNT_PATTERN = r"\A[0-9]{1,8}(\.[0-9]{1,2})?\z"


def postal_code(address: Column) -> Column:
    """Extract the first standalone five-digit group, or null if there is no match."""
    return null_if_empty(F.regexp_extract(address, _POSTAL_CODE_PATTERN, 0))


def parse_salary(text: Column) -> Column:
    """Parse a positive amount in plain decimal notation, returning null for anything else."""
    amount = text.try_cast("decimal(10,2)")
    return F.when(text.rlike(_AMOUNT_PATTERN) & (amount > 0), amount)


def fix_label(label: Column, corrections: Mapping[str, str]) -> Column:
    """Correct labels that exactly match a known misspelling (case-sensitive)."""
    return F.coalesce(
        *(F.when(label == typo, corrected) for typo, corrected in corrections.items()),
        label,
    )


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_trim(text: Column) -> Column:
    """Lowercase a string and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase a string and remove all characters except a-z and 0-9."""
    return F.regexp_replace(F.lower(text), "[^a-z0-9]+", "")


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, casting each to string."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def pseudonym(employee_id: Column, salt: str = "") -> Column:
    """Pseudonymize an id as the first 16 hex digits of its salted SHA-256 hash.

    Without a secret salt, anyone who can guess an id can recompute its pseudonym.
    """
    return F.substring(F.sha2(F.concat(F.lit(salt), employee_id), 256), 1, 16)
