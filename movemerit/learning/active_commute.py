"""Predict active commuting from distance, age and declared sport."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.operators.cleaning import with_declared_sport
from movemerit.operators.commutes import km_to_office
from movemerit.policy import CYCLE, VALID_MODES, WALK, Run
from movemerit.sources.scratch import materialize

# Distance cap: larger values add no signal, and geocoding outliers must not dominate the fit.
_LONG_COMMUTE_KM = 50.0


def predict_active_commute(
    geocoded_df: DataFrame, sports_df: DataFrame, run: Run
) -> DataFrame:
    """Fit a logistic regression and return each employee's ``active`` flag and ``probability``.

    Employees missing coordinates, a birth date or a valid mode are excluded. With so few features,
    iteratively reweighted least squares converges to the maximum likelihood in a few iterations.
    """
    mode = F.col("transport_mode")
    valid_df = geocoded_df.filter(
        F.col("lat").isNotNull()
        & F.col("birth_date").isNotNull()
        & mode.isin(*VALID_MODES)
    )
    features = F.array(
        F.least(km_to_office(run.policy), F.lit(_LONG_COMMUTE_KM)),
        F.datediff(F.lit(run.at.date()), "birth_date").cast("double"),
        F.col("declared_sport").isNotNull().cast("double"),
    )
    features_df = materialize(
        with_declared_sport(valid_df, sports_df).select(
            "employee_id",
            mode.isin(WALK, CYCLE).alias("active"),
            features.alias("traits"),
        )
    )
    log_odds = F.lit(0.0)
    if not features_df.isEmpty():
        training_df = features_df.select(
            array_to_vector(F.col("traits")).alias("features"),
            F.col("active").cast("double").alias("label"),
        )
        model = GeneralizedLinearRegression(family="binomial", tol=1e-6).fit(
            training_df
        )
        terms = (
            F.col("traits")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        log_odds = sum(terms, F.lit(model.intercept))
    return features_df.select(
        "employee_id", "active", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )
