"""A mid-year forecast of who will reach the activity minimum by December."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.dates import timestamp_literal
from movemerit.functions.numbers import clamp
from movemerit.operators.activities import deduplicate_activities
from movemerit.sources.scratch import materialize


def forecast_wellness(
    employees_with_sport: DataFrame,
    activities: DataFrame,
    year: int,
    min_activities: int,
) -> DataFrame:
    """Return each employee's ``n_first_half``, predicted ``probability`` and actual outcome.

    The model is an isotonic regression on the previous year's share of employees who reached the
    minimum from each first-half count. Data after June of ``year`` does not affect the forecast.
    """
    start = F.col("start_date")
    both_years = activities.filter(
        (start >= timestamp_literal(datetime(year - 1, 1, 1)))
        & (start < timestamp_literal(datetime(year + 1, 1, 1)))
    )
    is_current_year = F.col("current")
    is_first_half = F.col("early")
    counts = (
        deduplicate_activities(
            both_years,
            "employee_id",
            (F.year(start) == year).alias("current"),
            (F.month(start) <= 6).alias("early"),
        )
        .groupBy("employee_id")
        .agg(
            F.count_if(~is_current_year & is_first_half).alias("earlier_half"),
            F.count_if(~is_current_year).alias("earlier_year"),
            F.count_if(is_current_year & is_first_half).alias("n_first_half"),
            F.count_if(is_current_year).alias("n_year"),
        )
    )
    employee_counts = materialize(
        employees_with_sport.join(counts, "employee_id", "left").fillna(0)
    )

    def capped_progress(count_col: str) -> Column:
        return (
            F.least(count_col, F.lit(min_activities)).cast("double").alias("progress")
        )

    success_rates = employee_counts.groupBy(capped_progress("earlier_half")).agg(
        (F.count_if(F.col("earlier_year") >= min_activities) / F.count("*")).alias(
            "label"
        ),
        F.count("*").alias("weight"),
    )
    anchor_point = employee_counts.sparkSession.range(1).select(
        F.lit(float(min_activities)), F.lit(1.0), F.lit(1)
    )
    regression = IsotonicRegression(featuresCol="progress", weightCol="weight")
    model = regression.fit(success_rates.union(anchor_point))
    return model.transform(
        employee_counts.select("*", capped_progress("n_first_half"))
    ).select(
        "employee_id",
        "n_first_half",
        (F.col("n_year") >= min_activities).alias("reached"),
        clamp(F.round("prediction", 12), 0.0, 1.0).alias("probability"),
    )
