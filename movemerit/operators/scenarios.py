"""What-if analysis: the cost of alternative policies and the highest bonus rate within a budget."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions import benefits, geo
from movemerit.functions.numbers import TOTAL_TYPE, clamp, zero_if_null
from movemerit.operators.skew import skew_aware_join, with_reliable_size_estimate
from movemerit.policy import Policy

_BASIS_POINTS = 10_000

DistanceLimits = tuple[float, float]


def compute_policy_costs(inputs: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Compute beneficiaries and cost per policy and business unit from ``build_reward_inputs``.

    Policies may differ in rate, activity minimum and distance limits. To avoid cross joining
    employees with policies, each distinct metric is one column of a single aggregation, shared by
    policies with the same parameters for it. Only the per-unit result is exploded into rows.
    """
    metric_aliases: dict[tuple, str] = {}

    def register_metric(agg_fn: Callable[..., Column], *args: object) -> Column:
        return F.col(
            metric_aliases.setdefault((agg_fn, args), f"figure_{len(metric_aliases)}")
        )

    def build_policy_struct(policy: Policy) -> Column:
        limits = (float(policy.walk_limit_km), float(policy.cycle_limit_km))
        return F.struct(
            F.lit(float(policy.bonus_rate)).alias("bonus_rate"),
            F.lit(policy.min_activities).alias("min_activities"),
            F.lit(limits[0]).alias("walk_limit_km"),
            F.lit(limits[1]).alias("cycle_limit_km"),
            register_metric(_count_bonuses, limits).alias("n_prime"),
            register_metric(_count_wellness, policy.min_activities).alias("n_wellness"),
            register_metric(_total_cost, policy.bonus_rate, limits).alias(
                "total_cost_eur"
            ),
            register_metric(_count_alerts, limits).alias("n_geo_alerts"),
        )

    policy_structs = F.array(*map(build_policy_struct, policies))
    metrics = (
        agg_fn(*args).alias(name) for (agg_fn, args), name in metric_aliases.items()
    )
    return (
        inputs.groupBy("business_unit")
        .agg(F.count("*").alias("n_employees"), *metrics)
        .select("business_unit", "n_employees", F.inline(policy_structs))
    )


def find_max_affordable_rate(roster: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find each unit's highest rate, in basis points, that costs no more than its snapshot payout.

    Each bonus is rounded to a cent, so the total cost is within half a cent per employee of payroll
    times rate. For realistic salaries that leaves one or two candidate rates, which a second pass
    evaluates exactly. A binary search would scan the roster fourteen times.
    """
    eligible = benefits.earns_bonus(F.col("geo_status")) & (F.col("gross_salary") > 0)
    employees = with_reliable_size_estimate(
        roster.join(
            snapshot.select("employee_id", "prime_amount"), "employee_id", "left"
        ).select(
            "employee_id",
            F.struct("business_unit").alias("unit"),
            F.when(eligible, _to_cents(F.col("gross_salary"))).alias("salary"),
            _to_cents(zero_if_null("prime_amount")).alias("paid"),
        )
    )

    def cost_to_rate(cents: Column) -> Column:
        rate = F.floor(cents / F.sum("salary") * _BASIS_POINTS)
        return clamp(rate, 0, _BASIS_POINTS).cast("int")

    budget = F.sum("paid")
    rounding_margin = F.count("salary")
    rate_bounds = employees.groupBy("unit").agg(
        budget.alias("budget"),
        cost_to_rate(budget - rounding_margin).alias("surely"),
        cost_to_rate(budget + rounding_margin).alias("at_most"),
    )
    beneficiaries = employees.filter(F.col("salary").isNotNull())
    # Cents times basis points stays below 2**53, so double division detects rounding ties exactly.
    bonus = F.rint(F.col("salary") * F.col("rate_bp") / _BASIS_POINTS).cast("bigint")
    return (
        skew_aware_join(
            beneficiaries,
            with_reliable_size_estimate(rate_bounds),
            "unit",
            "inner",
            spread_by=["employee_id"],
        )
        .withColumn("rate_bp", F.explode(F.sequence("surely", "at_most")))
        .groupBy(
            F.col("unit.business_unit").alias("business_unit"), "budget", "rate_bp"
        )
        .agg(F.count("*").alias("n_beneficiaries"), F.sum(bonus).alias("cost"))
        .filter((F.col("cost") <= F.col("budget")) | (F.col("rate_bp") == 0))
        .groupBy("business_unit", "n_beneficiaries")
        .agg(
            benefits.cents_to_euros(F.max("budget"))
            .cast(TOTAL_TYPE)
            .alias("budget_eur"),
            F.max("rate_bp").alias("rate_bp"),
            benefits.cents_to_euros(F.max("cost")).cast(TOTAL_TYPE).alias("cost_eur"),
        )
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def _commute_status(limits: DistanceLimits) -> Column:
    limit = geo.distance_limit(F.col("transport_mode"), *limits)
    return geo.commute_status(F.col("distance_km"), limit)


def _count_bonuses(limits: DistanceLimits) -> Column:
    return F.count_if(benefits.earns_bonus(_commute_status(limits)))


def _count_alerts(limits: DistanceLimits) -> Column:
    return F.count_if(benefits.is_bonus_rejected(_commute_status(limits)))


def _count_wellness(minimum: int) -> Column:
    sport = F.col("declared_sport")
    n_activities = F.col("nb_activities")
    return F.count_if(benefits.is_wellness_eligible(sport, n_activities, minimum))


def _total_cost(rate: float, limits: DistanceLimits) -> Column:
    cents = benefits.bonus_cents(F.col("gross_salary"), rate)
    total = F.sum(F.when(benefits.earns_bonus(_commute_status(limits)), cents))
    return benefits.cents_to_euros(zero_if_null(total)).cast(TOTAL_TYPE)
