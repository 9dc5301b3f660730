"""Eligibility rules and amounts for the active commute bonus and wellness days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from movemerit.functions.geo import ALERT, OK

# Reward category labels used in reports.
BOTH = "Prime + Bien-être"
BONUS_ONLY = "Prime uniquement"
WELLNESS_ONLY = "Bien-être uniquement"
NO_BENEFIT = "Aucun avantage"


def earns_bonus(geo_status: Column) -> Column:
    """Check for an active commute within the distance limit. Only active modes get status OK."""
    return geo_status.eqNullSafe(OK)


def is_bonus_rejected(geo_status: Column) -> Column:
    """Check for an active commute that exceeds the distance limit."""
    return geo_status.eqNullSafe(ALERT)


def bonus_cents(salary: Column, rate: Column | float) -> Column:
    """Compute salary times rate in integer cents.

    Payroll figures require double precision, this multiplication order and half-even rounding.
    Decimal arithmetic gives a result that differs by one cent for about 2% of salaries.
    """
    return F.rint(salary.cast("double") * rate * 100).cast("bigint")


def cents_to_euros(cents: Column) -> Column:
    """Convert integer cents to an exact decimal amount in euros."""
    return cents.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")


def bonus_amount(is_eligible: Column, salary: Column, rate: Column | float) -> Column:
    """Compute the bonus in euros: 0 if ineligible, or null if eligible with a null salary."""
    return cents_to_euros(
        F.when(is_eligible, bonus_cents(salary, rate)).otherwise(0)
    ).cast("decimal(10,2)")


def is_wellness_eligible(
    declared_sport: Column, n_activities: Column, min_activities: Column | int
) -> Column:
    """Check that a sport is declared and the activity count meets the minimum."""
    return declared_sport.isNotNull() & (n_activities >= min_activities)


def reward_category(has_bonus: Column, has_wellness: Column) -> Column:
    """Map the bonus and wellness flags to a reward category label."""
    return (
        F.when(has_bonus & has_wellness, BOTH)
        .when(has_bonus, BONUS_ONLY)
        .when(has_wellness, WELLNESS_ONLY)
        .otherwise(NO_BENEFIT)
    )


def input_fingerprint(
    employee_id: Column,
    salary: Column,
    mode: Column,
    sport: Column,
    n_activities: Column,
) -> Column:
    """Compute the MD5 hash of an employee's reward inputs, excluding the policy.

    Keep the serialization stable so hashes stay comparable with stored runs: a null string is
    ``None``, a null salary is ``nan``, and salaries drop one trailing zero, as in ``50000.0``.
    """
    salary_text = F.regexp_replace(
        salary.cast("decimal(10,2)").cast("string"), "0$", ""
    )
    return F.md5(
        F.concat_ws(
            "|",
            F.coalesce(employee_id, F.lit("None")),
            F.coalesce(salary_text, F.lit("nan")),
            F.coalesce(mode, F.lit("None")),
            F.coalesce(sport, F.lit("None")),
            n_activities.cast("string"),
        )
    )
