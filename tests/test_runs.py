"""Tests for snapshots, the run log, the audit trail and the outbox."""

import json
from datetime import datetime
from decimal import Decimal

from movemerit.operators.notifications import latest_activities
from movemerit.operators.run_log import Outcome, extract_stored_reports
from movemerit.plans import runs
from movemerit.plans.notifying import SendCounts, notify
from movemerit.plans.rewards import compute_rewards, reprocess
from movemerit.policy import Policy, Run
from movemerit.queries.run_log import run_audit_json
from movemerit.sources.tables import Tables
from tests.builders import NOW, RUN, collect_by_key, collect_sorted


def test_reprocess_adds_one_run_per_policy_and_preserves_history(table, new_store):
    old = {"start_date": datetime(2025, 2, 28, 1)}
    recent = {"start_date": datetime(2025, 2, 28, 2)}
    default_tables = ("employees", "employee_sports", "gazetteer", "rewards")
    store = new_store(
        activities=table("activities", old, recent, {**recent, "activity_id": 2}),
        **{name: table(name, {}) for name in default_tables},
    )
    policies = {
        "lenient": Policy(min_activities=2, wellness_days=7),
        "last year": Policy(min_activities=2, trailing_months=12),
        "strict": Policy(cycle_limit_km=3),
    }
    metrics = reprocess(
        store, [Run(name, NOW, policy) for name, policy in policies.items()]
    )
    assert metrics["strict"]["n_geo_alerts"] == 1
    assert (
        compute_rewards(store, Run("lenient", NOW, policies["lenient"]))
        == metrics["lenient"]
    )
    reward_cols = ("nb_activities", "wellness_days", "prime_amount")
    assert collect_by_key(store.read("rewards"), "run_id", *reward_cols) == {
        "20260101020000": (None, None, None),
        "lenient": (2, 7, 2500),
        "last year": (1, 0, 2500),
        "strict": (2, 0, 0),
    }


def test_record_is_idempotent(spark, table, new_store, tmp_path):
    rewards_df = table(
        "rewards", {}, {"run_id": "007", "prime_amount": Decimal("1.50")}
    )
    store = new_store(rewards=rewards_df, run_log=table("run_log", {}))
    for expected_outcome in ("inserted", "refused"):
        outcomes = collect_by_key(
            runs.record(store, RUN, f"{tmp_path}/audit"), "run_id", "outcome"
        )
        assert outcomes == {"20260101020000": "refused", "007": expected_outcome}
    statuses = collect_by_key(store.read("run_log"), "run_id", "status")
    assert statuses == {"20260101020000": None, "007": "SUCCESS"}
    audit_df = runs.read_audit(spark, f"{tmp_path}/audit/*/records")
    assert collect_by_key(audit_df, "run_id", "kpis.cost_eur") == {
        "007": Decimal("1.50")
    }


def test_every_recorded_run_has_outcome_and_audit_record(
    spark, table, new_store, tmp_path
):
    store = new_store(rewards=table("rewards", {"run_id": "a"}, {"run_id": "b"}))
    runs.record(
        store,
        RUN,
        f"{tmp_path}/audit",
        Outcome("PARTIAL", 85, 12.5, {"note": "é"}),
        "b",
    )
    runs.record(store, RUN, f"{tmp_path}/audit")
    expected = {"a": ("SUCCESS", None, None), "b": ("PARTIAL", 85, 12.5)}
    for df in store.read("run_log"), runs.read_audit(
        spark, f"{tmp_path}/audit/*/records"
    ):
        assert (
            collect_by_key(df, "run_id", "status", "dq_score", "duration_seconds")
            == expected
        )
    record = runs.read_latest_audit(spark, f"{tmp_path}/audit", "b").first().record
    assert json.loads(record)["details"] == {"note": "é"}


def test_rerecording_purged_run_preserves_other_audit_records(
    spark, table, new_store, tmp_path
):
    store = new_store(rewards=table("rewards", {"run_id": "a"}, {"run_id": "b"}))
    runs.record(store, RUN, f"{tmp_path}/audit")
    store.replace("run_log", store.read("run_log").filter("run_id = 'b'"))
    runs.record(store, RUN, f"{tmp_path}/audit")
    audit_df = runs.read_audit(spark, f"{tmp_path}/audit/recorded*/records")
    assert {row.run_id for row in audit_df.collect()} == {"a", "b"}


def test_report_extraction_ignores_unrelated_duplicate_json_keys(table):
    details = '{"x": 1, "x": {"y": 1, "y": 2}, "checks": [{}, {}], "ge_summary": {"total": 13}}'
    (report,) = extract_stored_reports(
        table("run_log", {"details_json": details})
    ).collect()
    assert (report.n_checks, report.rules_total) == (2, 13)


def test_finalize_preserves_details_and_handles_large_totals(table, new_store):
    max_bonus = {"prime_amount": Decimal("99999999.99")}
    store = new_store(
        rewards=table(
            "rewards", *({**max_bonus, "employee_id": str(n)} for n in range(200))
        ),
        run_log=table("run_log", {"details_json": "{kept"}, {"run_id": "no rewards"}),
    )
    runs.finalize(store, duration_seconds=1.5)
    first_result = collect_sorted(store.read("run_log"))
    runs.finalize(store, duration_seconds=1.5)
    assert collect_sorted(store.read("run_log")) == first_result
    assert [(row.status, *row[-4:]) for row in first_result] == [
        ("SUCCESS", Decimal("19999999998.00"), 0, Decimal("1.50"), "{kept"),
        (None, None, None, None, None),
    ]


def test_audit_records_round_trip_run_log(spark, data_dir):
    def parse_json_object(text):
        try:
            details = json.loads(text)
        except (TypeError, ValueError):
            return {}
        return details if isinstance(details, dict) else {}

    logged_runs = sorted(Tables(spark, data_dir)["run_log"].collect())
    for run, audit in zip(
        logged_runs, sorted(run_audit_json(spark, data_dir).collect()), strict=True
    ):
        assert audit[:-1] == (*run[:5], run.duration_seconds, *run[5:10])
        record = json.loads(audit.record)
        assert datetime.fromisoformat(record["run_date"]) == run.run_date
        assert (record["run_id"], record["details"]) == (
            run.run_id,
            parse_json_object(run.details_json),
        )


def test_latest_activities_skips_many_newer_orphan_rows(table):
    orphan_rows = ({"employee_id": "nobody", "start_date": NOW} for _ in range(20_000))
    latest_df = latest_activities(
        table("activities", {}, *orphan_rows), table("employees", {}), 3
    )
    assert collect_by_key(latest_df, "seq", "activity_id") == {1: 1}


def test_notify_retries_only_failed_messages(table, stocked_store, tmp_path):
    sent_log = tmp_path / "posted"
    outage_flag = tmp_path / "outage"
    outage_flag.write_text("on")

    def fake_send(payload):
        if outage_flag.read_text() == "on" and "header" in payload:
            raise ConnectionError
        with sent_log.open("a") as log_file:
            log_file.write(json.loads(payload)["blocks"][0]["type"] + " ")

    default_tables = ("employees", "activities", "rewards")
    store = stocked_store(**{name: table(name, {}) for name in default_tables})
    run = Run("20260101020000", NOW)
    assert notify(store, run) == SendCounts(sent=0, failed=0)
    assert notify(store, run, fake_send) == SendCounts(sent=1, failed=1)
    outage_flag.write_text("off")
    assert notify(store, run, fake_send) == SendCounts(sent=1, failed=0)
    assert notify(store, RUN, fake_send) == SendCounts(sent=0, failed=0)
    assert sent_log.read_text() == "section header "
    assert store.read("outbox").count() == 2
