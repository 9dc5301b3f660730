"""Queries for prediction, clustering, anomaly detection and sampling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.learning.active_commute import predict_active_commute
from movemerit.learning.habits import (
    ANOMALY_THRESHOLD,
    precision_recall_by_threshold,
    score_activities,
)
from movemerit.learning.segments import segment_employees
from movemerit.learning.sport_type import infer_sports
from movemerit.learning.wellness_forecast import forecast_wellness
from movemerit.operators.cleaning import get_sport_declarers
from movemerit.operators.geocoding import join_address_lookup
from movemerit.operators.sampling import sample_per_group
from movemerit.queries.common import (
    POLICY,
    CURRENT_RUN,
    load_address_lookup,
    get_latest_snapshot,
)
from movemerit.sources.tables import Tables


def learn_sport_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sport for unlabelled activities and all activities from October 2025 onwards."""
    tables = Tables(spark, data_dir)
    catalog_df = tables["sport_catalog"]
    return infer_sports(
        tables["activities"], catalog_df, train_before=datetime(2025, 10, 1)
    )


def learn_wellness_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sport declarer's probability of meeting the 2025 activity minimum, as of mid-year."""
    tables = Tables(spark, data_dir)
    declarers_df = get_sport_declarers(tables["employees"], tables["employee_sports"])
    return forecast_wellness(
        declarers_df, tables["activities"], 2025, POLICY.min_activities
    )


def learn_active_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's predicted active commute probability alongside their declaration."""
    tables = Tables(spark, data_dir)
    geocoded_df = join_address_lookup(tables["employees"], load_address_lookup(tables))
    return predict_active_commute(geocoded_df, tables["employee_sports"], CURRENT_RUN)


def learn_practice_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into six segments by their mix of sports."""
    tables = Tables(spark, data_dir)
    return segment_employees(
        tables["activities"], tables["employees"], tables["sport_catalog"]
    )


def learn_suspicious_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each activity's anomaly score relative to the employee's own baseline."""
    tables = Tables(spark, data_dir)
    activities_df = tables["activities"]
    sports_df = tables["employee_sports"]
    return score_activities(activities_df, sports_df, tables["sport_catalog"])


def suspicion_against_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per anomaly threshold against the auditors' fabrication labels."""
    tables = Tables(spark, data_dir)
    audited_df = tables["audited_activities"]
    scores_df = score_activities(
        audited_df, tables["employee_sports"], tables["sport_catalog"]
    )
    return precision_recall_by_threshold(
        scores_df, audited_df, (5.0, 7.5, 10.0, ANOMALY_THRESHOLD, 20.0, 40.0)
    )


def bonus_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% random sample of bonus recipients per business unit for manual audit."""
    tables = Tables(spark, data_dir)
    recipients_df = tables["employees"].join(
        get_latest_snapshot(tables).filter("eligible_prime"), "employee_id"
    )
    return sample_per_group(
        recipients_df, "business_unit", "employee_id", one_in=20
    ).select(
        "business_unit",
        "draw_no",
        F.col("group_size").alias("n_recipients"),
        "employee_id",
        "prime_amount",
    )
