"""Evaluate models on held-out data or against a reference fit, and check for data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from movemerit.learning.active_commute import predict_active_commute
from movemerit.learning.habits import ANOMALY_THRESHOLD, score_activities
from movemerit.learning.segments import segment_employees
from movemerit.learning.sport_type import infer_sports
from movemerit.learning.wellness_forecast import forecast_wellness
from movemerit.operators.cleaning import get_sport_declarers
from movemerit.policy import CAR, WALK
from movemerit.queries import models
from movemerit.queries.sql import render_sql
from movemerit.sources.tables import Tables
from tests.builders import RUN, collect_by_key
from tests.comparison import connect_duckdb

CUT_OFF = datetime(2025, 10, 1)


def test_sport_classifier_is_accurate_without_label_leakage(spark, company_dir):
    tables = Tables(spark, company_dir)
    catalog_df = tables["sport_catalog"]
    sports = {row.sport_type for row in catalog_df.collect()}
    rows = models.learn_sport_type(spark, company_dir).collect()
    is_correct = [
        row.predicted_sport == row.sport_type
        for row in rows
        if row.sport_type in sports
    ]
    assert np.mean(is_correct) > 0.85

    masked_label = F.when(F.col("start_date") < str(CUT_OFF), F.col("sport_type"))
    predictions_df = infer_sports(
        tables["activities"].withColumn("sport_type", masked_label), catalog_df, CUT_OFF
    )
    predictions = collect_by_key(
        predictions_df, "activity_id", "predicted_sport", "confidence"
    )
    assert predictions == {row.activity_id: row[2:] for row in rows}


def test_sport_classifier_handles_outliers_and_ignores_duplicates(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    catalog_df = tables["sport_catalog"]
    activities_df = tables["activities"].distinct()
    sports = {row.sport_type for row in catalog_df.collect()}
    rows = sorted(models.learn_sport_type(spark, awkward_dir).collect())
    assert [row.activity_id for row in rows] == sorted(
        activity.activity_id
        for activity in activities_df.collect()
        if activity.start_date >= CUT_OFF or activity.sport_type not in sports
    )
    assert all(
        row.predicted_sport in sports and 0 < row.confidence <= 1 for row in rows
    )
    assert sorted(infer_sports(activities_df, catalog_df, CUT_OFF).collect()) == rows


def test_sport_prediction_is_null_without_training_data(table):
    predictions_df = infer_sports(
        table("activities", {}), table("sport_catalog"), CUT_OFF
    )
    assert predictions_df.first() == (1, "Running", None, None)


def test_forecast_beats_constant_baseline_without_temporal_leakage(spark, company_dir):
    rows = models.learn_wellness_forecast(spark, company_dir).collect()
    labels, probabilities = np.array([(row.reached, row.probability) for row in rows]).T
    assert np.mean((probabilities - labels) ** 2) < 0.5 * labels.var()
    assert {row.probability for row in rows if row.n_first_half >= 15} == {1.0}

    tables = Tables(spark, company_dir)
    declarers_df = get_sport_declarers(tables["employees"], tables["employee_sports"])
    history_df = tables["activities"].filter("start_date < '2025-07-01'")
    midyear_forecast_df = forecast_wellness(declarers_df, history_df, 2025, 15)
    full_data_forecast = {row.employee_id: row.probability for row in rows}
    assert (
        collect_by_key(midyear_forecast_df, "employee_id", "probability")
        == full_data_forecast
    )


def test_forecast_counts_and_labels_match_reference_sql(spark, awkward_dir):
    sql = f"""
        SELECT employee_id, count(*) FILTER (year(start_date) = 2025 AND month(start_date) < 7),
            count(*) FILTER (year(start_date) = 2025) >= 15
        FROM ({render_sql("employee_activities")}) WHERE declared_sport IS NOT NULL GROUP BY ALL"""
    rows = sorted(models.learn_wellness_forecast(spark, awkward_dir).collect())
    assert [row[:3] for row in rows] == sorted(
        connect_duckdb(awkward_dir).sql(sql).fetchall()
    )
    assert all(0 <= row.probability <= 1 for row in rows)


def test_commute_probabilities_match_maximum_likelihood_fit(spark, data_dir):
    sql = f"""
        WITH homes AS (FROM employees JOIN ({render_sql("geocode_enrich")}) USING (employee_id))
        SELECT employee_id, limit_km IS NOT NULL, 1, least(exact_km, 50),
            (DATE '2026-02-28' - birth_date) / 1e4, declared_sport IS NOT NULL
        FROM ({render_sql("judged_homes")}) LEFT JOIN employee_sports USING (employee_id)
        WHERE lat IS NOT NULL AND birth_date IS NOT NULL
            AND transport_mode IN ({render_sql("valid_modes")})"""
    employees = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    labels = np.array([row[1] for row in employees])
    features = np.array([row[2:] for row in employees], float)
    weights = np.zeros(4)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    rows = sorted(models.learn_active_commute(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [employee[:2] for employee in employees]
    assert [row.probability for row in rows] == pytest.approx(probabilities, abs=1e-8)


@pytest.mark.parametrize(
    "modes", [[WALK], [WALK, WALK, CAR], [WALK, CAR, WALK, CAR, CAR]]
)
def test_commute_probabilities_on_degenerate_data(table, modes):
    employees = (
        {
            "employee_id": str(n),
            "transport_mode": mode,
            "birth_date": date(1990 + n, 1, 1),
        }
        for n, mode in enumerate(modes)
    )
    geocoded_df = table("employees", *employees).withColumns(
        {"lat": F.lit(43.6), "lon": F.lit(3.9)}
    )
    rows = predict_active_commute(geocoded_df, table("employee_sports"), RUN).collect()
    base_rate = modes.count(WALK) / len(modes)
    assert np.mean([row.probability for row in rows]) == pytest.approx(
        base_rate, abs=1e-6
    )


def test_segments_are_compact_and_deterministic(spark, shuffling_spark, company_dir):
    sql = """
        PIVOT (SELECT DISTINCT activity_id, employee_id, sport_type FROM activities
               JOIN employees USING (employee_id) JOIN sport_catalog USING (sport_type))
        ON sport_type USING count(activity_id) ORDER BY employee_id"""
    counts = np.array(
        [row[1:] for row in connect_duckdb(company_dir).sql(sql).fetchall()]
    )
    sport_shares = counts / counts.sum(axis=1, keepdims=True)
    rows = sorted(models.learn_practice_segments(spark, company_dir).collect())
    segments = np.array([row.segment for row in rows]) - 1
    assert set(segments) == set(range(6))
    centroids = np.array(
        [sport_shares[segments == segment].mean(axis=0) for segment in range(6)]
    )
    sq_distances = ((sport_shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[range(len(rows)), segments]

    assert [row.n_activities for row in rows] == counts.sum(axis=1).tolist()
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_sq_distances
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((sport_shares - sport_shares.mean(axis=0)) ** 2).sum()
    )
    assert (
        sorted(models.learn_practice_segments(shuffling_spark, company_dir).collect())
        == rows
    )


def test_segmentation_with_fewer_employees_than_segments(table):
    catalog_df = table("sport_catalog", {"sport_type": "Judo"}, {})
    segments_df = segment_employees(
        table("activities", {}), table("employees", {}), catalog_df
    )
    assert segments_df.collect() == [("E1", 1, 1, 0.0)]


def test_fake_activities_score_higher_than_atypical_but_consistent_habits(table):
    rng = random.Random(1)

    def build_activity(employee_id, minutes, speed_mps, hour, **overrides):
        seconds = int(minutes * 60 * rng.uniform(0.9, 1.1))
        offset = timedelta(days=rng.randrange(300), seconds=rng.randrange(3600))
        start = datetime(2025, 1, 1, hour) + offset
        timing = {"start_date": start, "end_date": None, "elapsed_seconds": seconds}
        metres = int(seconds * speed_mps * rng.uniform(0.95, 1.05))
        return {"employee_id": employee_id, **timing, "distance_m": metres, **overrides}

    habits = {f"E{n}": (40, 3.0, 18) for n in range(10)} | {"quirky": (150, 4.6, 4)}
    genuine = [
        build_activity(employee_id, *habit)
        for employee_id, habit in habits.items()
        for _ in range(14)
    ]
    fakes = {
        "unusual_duration": build_activity("E1", 3, 3.0, 18),
        "unusual_speed": build_activity("E2", 40, 12.0, 18),
        "unusual_hour": build_activity("E3", 40, 3.0, 3),
        "unusual_sport": build_activity("E4", 40, 3.0, 18, sport_type="Voile"),
    }
    scores_df = score_activities(
        table("activities", *fakes.values(), *genuine, {"employee_id": None}),
        table("employee_sports", {}),
        table("sport_catalog", {}, {"sport_type": "Voile"}),
    )
    ranked = scores_df.orderBy(F.desc("surprise")).collect()
    assert len(ranked) == len(fakes) + len(genuine)
    assert [row.main_reason for row in sorted(ranked[:4])] == list(fakes)
    flagged_employees = {
        row.employee_id: row.spare_activities for row in ranked if row.suspicious
    }
    assert flagged_employees["E1"] == 0 and flagged_employees.keys() <= {
        "E1",
        "E2",
        "E3",
        "E4",
    }


def test_flags_zero_length_and_clustered_fakes_but_not_midnight_wraparound(table):
    def build_activity(employee_id, day_offset, **overrides):
        start = datetime(2025, 1, 1 + day_offset, 23, 50)
        seconds = 1700 + 20 * day_offset
        timing = {"start_date": start, "end_date": None, "elapsed_seconds": seconds}
        return {
            "employee_id": employee_id,
            **timing,
            "distance_m": 3 * seconds,
            **overrides,
        }

    fakes = [build_activity("empty", 14, elapsed_seconds=0, distance_m=0)]
    fakes += [
        build_activity("five", 10 + n, elapsed_seconds=58 + n, distance_m=180)
        for n in range(5)
    ]
    genuine_counts = {"empty": 14, "five": 10, "night owl": 14}
    genuine = [
        build_activity(employee_id, n)
        for employee_id, count in genuine_counts.items()
        for n in range(count)
    ]
    genuine.append(
        build_activity("night owl", 14, start_date=datetime(2025, 2, 1, 0, 5))
    )
    activities_df = table("activities", *fakes, *genuine)
    catalog_df = table("sport_catalog", {})
    flagged_df = score_activities(
        activities_df, table("employee_sports"), catalog_df
    ).filter("suspicious")
    reasons = collect_by_key(flagged_df, "activity_id", "main_reason")
    assert reasons == {
        1: "impossible",
        **dict.fromkeys(range(2, 7), "unusual_duration"),
    }


def test_anomaly_detection_precision_and_recall_against_audit_labels(
    spark, company_dir
):
    metrics_df = models.suspicion_against_audits(spark, company_dir)
    precision, recall = collect_by_key(metrics_df, "threshold", "precision", "recall")[
        ANOMALY_THRESHOLD
    ]
    assert precision > 0.6 and recall > 0.45


def test_every_activity_with_employee_id_gets_finite_anomaly_score(spark, awkward_dir):
    scores = collect_by_key(
        models.learn_suspicious_activity(spark, awkward_dir), "activity_id", "surprise"
    )
    attributed_activities = (
        Tables(spark, awkward_dir)["activities"]
        .filter("employee_id IS NOT NULL")
        .collect()
    )
    assert scores.keys() == {row.activity_id for row in attributed_activities}
    assert all(0 <= score < np.inf for score in scores.values())
