"""Anomaly scoring of activities against per-employee baselines, to detect fabricated records.

A baseline is the median and spread of an employee's duration and speed in one sport, plus their
usual time of day. Medians and quartiles keep multiple outliers from masking each other. Employees
with too few activities in a sport fall back to the population baseline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.benefits import is_wellness_eligible
from movemerit.functions.dates import seconds_between
from movemerit.functions.numbers import clamp, is_true, zero_if_null
from movemerit.functions.text import empty_if_null, fix_label
from movemerit.operators.activities import (
    implausibility_reason,
    deduplicate_activities,
    speed,
    with_catalog,
)
from movemerit.operators.cleaning import with_declared_sport
from movemerit.operators.skew import (
    skew_aware_join,
    join_small_dimension,
    with_reliable_size_estimate,
)
from movemerit.policy import SPORT_LABEL_FIXES, Policy
from movemerit.sources.scratch import materialize

# The score of a single feature five standard deviations from its baseline.
ANOMALY_THRESHOLD = 12.5

# Features compared on a log scale, each with a lower bound on its spread.
_MIN_SPREAD = {"duration": 0.1, "speed": 0.04}
_MIN_BASELINE_ACTIVITIES = 5
# The quartiles of a normal distribution lie this many standard deviations from its median.
_QUARTILE_Z_SCORE = 0.6745
# In small samples, the smaller median-to-quartile gap underestimates spread by about this factor.
_NARROWING_FACTOR = 1.5
# Pseudocount added to the employee's declared sport.
_DECLARED_WEIGHT = 3.0
# Spread of start times in hours, and the share of activities expected to start at any hour.
_HOUR_SPREAD, _ANY_HOUR_SHARE = 1.5, 0.02
_INCOMPLETE_PENALTY = 4.0
# Relative tolerance on both duration and speed for near-duplicates, and the score each one adds.
_TWIN_TOLERANCE, _TWIN_SURPRISE = 0.005, 6.25


def score_activities(
    activities: DataFrame,
    sports: DataFrame,
    catalog: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return an anomaly score and its ``main_reason`` for each distinct activity with an employee.

    The score, ``surprise``, is a negative log-likelihood. A feature three standard deviations from
    its baseline adds 4.5, as does a sport that the employee has a 1 in 90 chance of recording.
    Implausible activities are always flagged as suspicious. ``spare_activities`` is the employee's
    activity count above the minimum for wellness days, or null if they are not eligible.
    """
    features = materialize(
        _extract_features(activities.filter(F.col("employee_id").isNotNull()), catalog)
    )
    duplicate_counts = features.groupBy("shape").agg(
        (F.count("duration") - 1).alias("twins")
    )
    enriched = features
    for lookup, key in (_build_baselines(features, sports), "practice"), (
        duplicate_counts.filter("twins > 0"),
        "shape",
    ):
        enriched = skew_aware_join(
            enriched,
            with_reliable_size_estimate(lookup),
            key,
            spread_by=["activity_id"],
            profile=features,
        )

    components = {
        "impossible": F.when(F.col("plausible"), 0.0).otherwise(ANOMALY_THRESHOLD),
        "incomplete": F.when(F.col("duration").isNull(), _INCOMPLETE_PENALTY).otherwise(
            0.0
        ),
        "copied": _duplicate_score(),
        "unusual_sport": _rarity_score(),
        "unusual_hour": _time_of_day_score(),
        **{f"unusual_{feature}": _deviation_score(feature) for feature in _MIN_SPREAD},
    }
    scored_reasons = (
        F.struct(F.round(name, 6).alias("part"), F.lit(name).alias("reason"))
        for name in components
    )
    score = F.round(sum(map(F.col, components)), 6)
    n_activities = F.col("n_activities")
    is_eligible = is_wellness_eligible(
        F.col("declared_sport"), n_activities, policy.min_activities
    )
    return enriched.withColumns(components).select(
        "activity_id",
        "employee_id",
        "sport_type",
        score.alias("surprise"),
        (score >= ANOMALY_THRESHOLD).alias("suspicious"),
        F.greatest(*scored_reasons).reason.alias("main_reason"),
        F.when(is_eligible, n_activities - policy.min_activities).alias(
            "spare_activities"
        ),
    )


def precision_recall_by_threshold(
    scores: DataFrame, audited: DataFrame, thresholds: tuple[float, ...]
) -> DataFrame:
    """Compute precision and recall at each threshold, using the audit ``finding`` as the label."""
    findings = deduplicate_activities(
        audited.filter(F.col("finding").isNotNull()), "finding"
    )
    is_flagged = F.col("surprise") >= F.col("threshold")
    is_fabricated = F.col("finding") == "made_up"
    true_positives = F.count_if(is_flagged & is_fabricated)
    return (
        scores.join(findings, "activity_id")
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            F.count("*").alias("n_audited"),
            F.count_if(is_fabricated).alias("n_made_up"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.try_divide(true_positives, F.count_if(is_flagged)).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_fabricated)).alias("recall"),
        )
    )


def _extract_features(activities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extract features. Implausible rows are scored but excluded from duration/speed baselines."""
    start = F.col("start_date")
    seconds = F.coalesce("elapsed_seconds", seconds_between(start, F.col("end_date")))
    label = fix_label(F.col("sport_type"), SPORT_LABEL_FIXES)
    cleaned = activities.withColumns({"sport_type": label, "elapsed_seconds": seconds})
    sport = empty_if_null(
        F.when(F.col("has_distance").isNotNull(), F.col("sport_type"))
    )
    log_duration = F.log("elapsed_seconds")
    log_speed = F.log(speed())
    bins = (F.floor(feature / _TWIN_TOLERANCE) for feature in (log_duration, log_speed))
    return deduplicate_activities(
        with_catalog(cleaned, catalog),
        "employee_id",
        "sport_type",
        sport.alias("sport"),
        F.array("employee_id", sport).alias("practice"),
        F.xxhash64("employee_id", sport, *bins).alias("shape"),
        (
            implausibility_reason().isNull() & ~is_true(F.col("elapsed_seconds") == 0)
        ).alias("plausible"),
        log_duration.alias("duration"),
        log_speed.alias("speed"),
        ((F.hour(start) + F.minute(start) / 60) * (math.tau / 24)).alias("clock_angle"),
    )


def _build_baselines(features: DataFrame, sports: DataFrame) -> DataFrame:
    """Return ``n``, feature baselines and employee-level attributes per employee and sport."""

    def summarize_feature(feature: str) -> Column:
        value = F.when(F.col("plausible"), F.col(feature))
        quartiles = F.percentile_approx(value, [0.25, 0.5, 0.75], 1000)
        # Fabricated records skew one side, so the smaller median-to-quartile gap is more robust.
        quartile_gap = F.least(quartiles[1] - quartiles[0], quartiles[2] - quartiles[1])
        spread = F.when(
            F.count(value) >= _MIN_BASELINE_ACTIVITIES, quartile_gap / _QUARTILE_Z_SCORE
        )
        return F.struct(quartiles[1].alias("centre"), spread.alias("spread")).alias(
            feature
        )

    def summarize_population(feature: str) -> Column:
        """Weight employees equally, so a shared account cannot dominate the baseline."""
        individual = F.col(feature)
        return F.struct(
            F.avg(individual.centre).alias("centre"),
            F.stddev_pop(individual.centre).alias("across"),
            (_NARROWING_FACTOR * F.avg(individual.spread)).alias("within"),
        ).alias(f"common_{feature}")

    def resolve_baseline(feature: str, min_spread: float) -> Column:
        individual = F.col(feature)
        population = F.col(f"common_{feature}")
        within = F.greatest(individual.spread, population.within, F.lit(min_spread))
        centre = F.when(individual.spread.isNull(), population.centre).otherwise(
            individual.centre
        )
        spread = F.when(
            individual.spread.isNull(), F.hypot(within, population.across)
        ).otherwise(within)
        return F.struct(centre.alias("centre"), spread.alias("spread")).alias(
            f"usual_{feature}"
        )

    employee_sport_stats = materialize(
        features.groupBy("employee_id", "sport").agg(
            F.count("*").alias("n"),
            F.sum(F.sin("clock_angle")).alias("sines"),
            F.sum(F.cos("clock_angle")).alias("cosines"),
            *map(summarize_feature, _MIN_SPREAD),
        )
    )
    population_stats = employee_sport_stats.groupBy("sport").agg(
        *map(summarize_population, _MIN_SPREAD)
    )
    employee_stats = employee_sport_stats.groupBy("employee_id").agg(
        F.sum("n").alias("n_activities"),
        F.atan2(F.sum("sines"), F.sum("cosines")).alias("usual_angle"),
    )
    return (
        join_small_dimension(
            employee_sport_stats,
            materialize(population_stats),
            "sport",
            "inner",
            spread_by=["employee_id"],
        )
        .join(with_declared_sport(employee_stats, sports), "employee_id")
        .select(
            F.array("employee_id", "sport").alias("practice"),
            "n",
            "n_activities",
            "declared_sport",
            "usual_angle",
            *(resolve_baseline(*item) for item in _MIN_SPREAD.items()),
        )
    )


def _deviation_score(feature: str) -> Column:
    """Return half the squared z-score of a feature relative to its baseline."""
    baseline = F.col(f"usual_{feature}")
    return zero_if_null(
        F.pow((F.col(feature) - baseline.centre) / baseline.spread, 2) / 2
    )


def _time_of_day_score() -> Column:
    """Score the start time on a circular scale, bounded because occasional outliers are normal."""
    concentration = (24 / math.tau / _HOUR_SPREAD) ** 2
    similarity = F.exp(
        concentration * (F.cos(F.col("clock_angle") - F.col("usual_angle")) - 1)
    )
    return F.abs(F.log(_ANY_HOUR_SHARE + (1 - _ANY_HOUR_SHARE) * similarity))


def _duplicate_score() -> Column:
    """Score near-duplicates, which suggest repeated uploads of the same file.

    Matches that make up most of a history indicate a routine and score zero. Long histories get an
    allowance for chance matches.
    """
    excess_duplicates = clamp(F.col("twins") - F.floor(F.col("n") / 100), 0, 3)
    return F.when(
        2 * F.col("twins") < F.col("n"), _TWIN_SURPRISE * excess_duplicates
    ).otherwise(0.0)


def _rarity_score() -> Column:
    """Return the negative log-probability that the employee's next activity is of this sport."""
    pseudocount = (
        is_true(F.col("declared_sport") == F.col("sport")).cast("int")
        * _DECLARED_WEIGHT
    )
    return -F.log(
        (F.col("n") + pseudocount) / (F.col("n_activities") + _DECLARED_WEIGHT)
    )
