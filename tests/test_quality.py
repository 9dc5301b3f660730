"""Tests for the weighted data quality score, the quality gate and expectation rules."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from movemerit.operators.expectations import (
    Rule,
    between,
    evaluate,
    in_set,
    not_null,
    unique,
)
from movemerit.operators.quality import CHECK_WEIGHTS, QualityReport
from movemerit.plans.quality import RunBlocked, assess_quality, get_log_entry, score_run
from tests.builders import RUN, collect_by_key

INVALID_EMPLOYEE_FIELDS = {
    "gross_salary": Decimal(0),
    "transport_mode": None,
    "hire_date": date(2099, 1, 1),
}


@pytest.mark.parametrize(
    ("employees", "status", "sport_id", "metres", "findings", "score", "blocking"),
    [
        ([{}], "OK", "E1", None, (0, 0, 0, 0, 0, 0, 0), 100, False),
        ([{}, {}], "OK", "E1", 0, (1, 0, 0, 0, 0, 0, 0), 80, False),
        ([{}], "INCONNU", "E1", -1, (0, 0, 0, 0, 0, 1, 0), 90, False),
        ([{"gross_salary": None}], "ALERTE", "E1", 1, (0, 0, 1, 0, 0, 0, 1), 75, True),
        (
            [INVALID_EMPLOYEE_FIELDS] * 2,
            "ALERTE",
            "E2",
            -1,
            (1, 1, 2, 2, 2, 1, 2),
            25,
            True,
        ),
    ],
)
def test_failed_check_deducts_its_weight_once(
    table,
    stocked_store,
    monkeypatch,
    employees,
    status,
    sport_id,
    metres,
    findings,
    score,
    blocking,
):
    roster_df = table("employees", *employees).withColumn("geo_status", F.lit(status))
    monkeypatch.setattr("movemerit.plans.quality.checked_roster", lambda *_: roster_df)
    store = stocked_store(
        employee_sports=table("employee_sports", {"employee_id": sport_id}),
        activities=table("activities", {"distance_m": metres}),
    )
    report = assess_quality(store, RUN)
    actual_findings = tuple(report.findings[name] for name in CHECK_WEIGHTS)
    assert (actual_findings, report.score, report.blocking) == (
        findings,
        score,
        blocking,
    )


def test_check_severity_depends_on_weight():
    report = QualityReport(
        {**dict.fromkeys(CHECK_WEIGHTS, 1), "geo_alerts": 0}, threshold=80
    )
    statuses = [check["status"] for check in json.loads(report.to_json())["checks"]]
    assert statuses == [
        "ERREUR",
        "WARNING",
        "ERREUR",
        "WARNING",
        "WARNING",
        "WARNING",
        "OK",
    ]


def test_run_is_logged_before_quality_gate_raises(table, stocked_store):
    store = stocked_store(employees=table("employees", INVALID_EMPLOYEE_FIELDS))
    with pytest.raises(RunBlocked, match="scored 70"):
        score_run(store, RUN)
    entry = get_log_entry(store, RUN.run_id)
    assert (entry.status, entry.dq_score) == ("DQ_CHECKED", 70)
    assert json.loads(entry.details_json)["ge_summary"] == {"total": 13, "passed": 12}


def test_expectation_errors_do_not_abort_quality_checks(table, stocked_store):
    failing_expr = F.when(F.col("activity_id") > 0, F.raise_error("boom")).cast("int")
    activities_df = (
        table("activities", {})
        .repartition(1)
        .withColumn("elapsed_seconds", failing_expr)
    )
    store = stocked_store(activities=activities_df)
    report = score_run(store, RUN)
    assert (report.score, report.rules_passed, report.rules_total) == (100, 0, 0)


def test_mostly_threshold_is_exact_and_invalid_rules_fail_in_isolation(spark):
    values = [(1, "a"), (1, "b"), (2, ""), (9, None), (None, None)]
    df = spark.createDataFrame(values, "n int, t string")
    rules = [
        not_null("n", mostly=0.8),
        not_null("t", mostly=0.61),
        unique("n", mostly=0.5),
        unique("t"),
        between("n", 1, 2),
        in_set("t", []),
        between("t", 1, 2),
        between("n", date.min, date.max),
        unique("absent"),
        Rule("unheard_of", "n"),
    ]
    result_df = evaluate(df, rules)
    assert list(
        collect_by_key(result_df, "rule_no", "n_checked", "n_bad", "success").values()
    ) == [
        (5, 1, True),
        (5, 2, False),
        (4, 2, True),
        (3, 0, True),
        (4, 1, False),
        (3, 3, False),
        *[(None, None, False)] * 4,
    ]
    assert result_df.first().suite_passed == 3
    assert collect_by_key(evaluate(df, rules[-1:]), "rule_no", "success") == {1: False}
