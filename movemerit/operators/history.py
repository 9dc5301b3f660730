"""Change tracking for rewards across runs.

An employee has at most one row per run, so each per-employee window is bounded by the number of
runs rather than by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from movemerit.functions.numbers import total_euros, zero_if_null
from movemerit.operators.keyed import join_before_after

_OUTPUT_COLUMNS = (
    "eligible_prime",
    "prime_amount",
    "eligible_wellness",
    "wellness_days",
    "reward_category",
    "geo_alert_prime",
)
_ENTITLEMENT_COLUMNS = ("reward_category", "prime_amount", "wellness_days")


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the change type and cost delta for each employee in either snapshot.

    The row hash covers only inputs, so a policy change gives equal hashes with different outputs.
    """
    sides = (
        snapshot.select(
            "employee_id", "row_hash", F.struct(*_OUTPUT_COLUMNS).alias("outputs")
        )
        for snapshot in (before, after)
    )
    old, new = F.col("before"), F.col("after")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old.row_hash.eqNullSafe(new.row_hash), "inputs_changed")
        .when(old.outputs != new.outputs, "outputs_changed")
        .otherwise("same")
    )
    delta = zero_if_null(new.outputs.prime_amount) - zero_if_null(
        old.outputs.prime_amount
    )
    return join_before_after(*sides, "employee_id").select(
        "employee_id",
        change_kind.alias("change_kind"),
        old.outputs.reward_category.alias("category_before"),
        new.outputs.reward_category.alias("category_after"),
        old.outputs.prime_amount.alias("amount_before"),
        new.outputs.prime_amount.alias("amount_after"),
        delta.cast("decimal(11,2)").alias("cost_delta"),
    )


def category_transitions(rewards: DataFrame) -> DataFrame:
    """Count category transitions between each employee's consecutive runs and sum cost deltas."""
    amount = zero_if_null("prime_amount")
    transitions = rewards.select(
        F.lag("run_id").over(_employee_history_window()).alias("from_run"),
        F.col("run_id").alias("to_run"),
        F.lag("reward_category")
        .over(_employee_history_window())
        .alias("from_category"),
        F.col("reward_category").alias("to_category"),
        (amount - F.lag(amount).over(_employee_history_window())).alias("delta"),
    )
    return (
        transitions.filter(F.col("from_run").isNotNull())
        .groupBy("from_run", "to_run", "from_category", "to_category")
        .agg(
            F.count("*").alias("n_employees"), total_euros("delta").alias("cost_delta")
        )
    )


def build_entitlement_periods(rewards: DataFrame) -> DataFrame:
    """Collapse each employee's consecutive runs with the same entitlement into SCD Type 2 periods.

    Only the first row of each period is kept. The next such row gives the period's end and length,
    so all the windows share one shuffle and one sort.
    """
    entitlement = F.struct(*_ENTITLEMENT_COLUMNS)
    unbounded_window = _employee_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = rewards.withColumns(
        {
            "opens": ~entitlement.eqNullSafe(
                F.lag(entitlement).over(_employee_history_window())
            ),
            "position": F.row_number().over(_employee_history_window()),
            "past_last": F.count("*").over(unbounded_window) + 1,
        }
    ).filter("opens")
    next_position = F.coalesce(
        F.lead("position").over(_employee_history_window()), "past_last"
    )
    return period_starts.select(
        "employee_id",
        F.row_number().over(_employee_history_window()).alias("spell_no"),
        *_ENTITLEMENT_COLUMNS,
        F.col("run_id").alias("first_run_id"),
        F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(_employee_history_window()).alias("valid_to"),
        (next_position - F.col("position")).alias("n_runs"),
    )


def _employee_history_window() -> WindowSpec:
    return Window.partitionBy("employee_id").orderBy("created_at", "run_id")
