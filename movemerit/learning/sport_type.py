"""Naive Bayes sport classification from binned duration, speed and time of day.

Training computes one count per sport, feature and bin. Counts are exact, so the model does not
depend on partitioning, and missing or out-of-range values get their own bins. The model is kept as
a DataFrame to support any catalog size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.dates import timestamp_literal, seconds_between
from movemerit.functions.numbers import clamp, is_true
from movemerit.operators.activities import deduplicate_activities, with_catalog
from movemerit.operators.skew import skew_aware_join, join_small_dimension
from movemerit.sources.scratch import materialize

_BINS = 128
_SMOOTHING = 0.1

# Bin widths: log scale for duration and speed, hours for time of day.
_DURATION_STEP = 0.15
_SPEED_STEP = 0.08
_HOUR_STEP = 2


def infer_sports(
    activities: DataFrame, catalog: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on catalog sports before ``train_before`` and classify all other distinct activities.

    Activities with the same three bins get the same prediction, so only distinct bins are scored.
    """
    enriched = with_catalog(
        activities, catalog.select("sport_type", F.lit(True).alias("listed"))
    )
    is_training = is_true(F.col("listed")) & (
        F.col("start_date") < timestamp_literal(train_before)
    )
    binned = deduplicate_activities(
        enriched,
        "sport_type",
        _bin_features().alias("bins"),
        is_training.alias("training"),
    )
    binned = materialize(binned)
    inference_rows = binned.filter("NOT training")
    predictions = materialize(
        _predict_from_bins(
            inference_rows.select("bins").distinct(), binned.filter("training")
        )
    )
    classified = skew_aware_join(
        inference_rows, predictions, "bins", spread_by=["activity_id"]
    )
    return classified.select(
        "activity_id", "sport_type", "predicted_sport", "confidence"
    )


def _predict_from_bins(
    inference_rows: DataFrame, training_rows: DataFrame
) -> DataFrame:
    """Return the most likely sport for each ``bins`` value, with its normalized likelihood.

    A sport's likelihood is its ``base``, which assumes all bins are unseen, times a ``lift`` for
    each bin seen in training. Each row therefore joins only to the sports seen in its bins and the
    sport with the highest base. All other sports contribute through the sum of their bases.
    """
    feature_ids = F.transform(
        "bins", lambda bin_index, feature_index: feature_index * _BINS + bin_index
    )
    bin_counts = materialize(training_rows.groupBy("sport_type", "bins").count())
    class_counts = bin_counts.groupBy("sport_type").agg(F.sum("count").alias("size"))
    bases = class_counts.select(
        "sport_type", ((F.col("size") + _BINS * _SMOOTHING) ** -2).alias("base")
    )
    (base_sum,) = bases.agg(F.sum("base")).first()
    lifts = (
        bin_counts.select("sport_type", "count", F.explode(feature_ids).alias("clue"))
        .groupBy("sport_type", "clue")
        .agg((1 + F.sum("count") / _SMOOTHING).alias("lift"))
        .join(bases, "sport_type")
    )
    fallback = bases.orderBy(F.desc("base"), "sport_type").limit(1)
    model = lifts.unionByName(
        fallback.withColumns({"clue": F.lit(-1), "lift": F.lit(1.0)})
    )
    exploded = inference_rows.select(
        "bins", F.explode(F.array_append(feature_ids, -1)).alias("clue")
    )
    # Multiply in sorted order so that ties are preserved regardless of partitioning.
    likelihood = F.aggregate(
        F.sort_array(F.collect_list("lift")), F.col("base"), lambda acc, x: acc * x
    )
    total = F.sum(F.col("likelihood") - F.col("base")) + base_sum
    return (
        join_small_dimension(
            exploded, materialize(model), "clue", "inner", spread_by=["bins"]
        )
        .groupBy("bins", "sport_type", "base")
        .agg(likelihood.alias("likelihood"))
        .groupBy("bins")
        .agg(
            F.min(F.struct(-F.col("likelihood"), "sport_type")).sport_type.alias(
                "predicted_sport"
            ),
            F.round(F.max("likelihood") / total, 9).alias("confidence"),
        )
    )


def _bin_features() -> Column:
    """Bin duration, speed and time of day. Logs of non-positive values are null and go to bin 0."""
    wall_clock_seconds = seconds_between(F.col("start_date"), F.col("end_date"))
    log_seconds = F.coalesce(F.log("elapsed_seconds"), F.log(wall_clock_seconds))
    log_speed = F.log("distance_m") - log_seconds
    positions = (
        log_seconds / _DURATION_STEP,
        log_speed / _SPEED_STEP + _BINS / 2,
        F.hour("start_date") / _HOUR_STEP,
    )
    return F.array(
        *(clamp(position.cast("int"), 0, _BINS - 1) for position in positions)
    )
