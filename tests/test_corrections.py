"""Reruns against the same directories: corrections, erasures and republishing."""

import json
import shutil
from decimal import Decimal
from hashlib import sha256

import duckdb
import pytest

from movemerit.cli import EXIT_BLOCKED, EXIT_UNSETTLED
from movemerit.plans.journal import StageJournal
from movemerit.plans.nightly import STAGES
from movemerit.plans.publishing import Outputs
from movemerit.plans.reconciling import compare_outputs
from movemerit.plans.rewards import read_snapshot
from tests.builders import HOME_ADDRESS, RUN, collect_by_key, write_tables


def find_files_containing(folder, *suffixes):
    """Return the Parquet files under ``folder`` with a value ending in any of the suffixes."""
    return [
        path
        for path in folder.rglob("*.parquet")
        for rows in [duckdb.read_parquet(str(path)).fetchall()]
        if any(str(value).endswith(suffixes) for row in rows for value in row)
    ]


def pseudonymize(employee_id):
    return sha256(employee_id.encode()).hexdigest()[:16]


def test_rerun_with_new_bonus_rate_propagates_to_all_outputs(
    cli, new_store, spark, tmp_path
):
    def get_output_costs():
        comparison_df = compare_outputs(
            new_store(), RUN.run_id, Outputs(f"{tmp_path}/output")
        )
        return list(
            collect_by_key(
                comparison_df.orderBy("output_name"), "output_name", "total_cost_eur"
            ).values()
        )

    assert cli("run") == cli("run", "--bonus-rate=0.07") == 0
    assert cli("reconcile") == EXIT_UNSETTLED
    assert cli("publish-tiers") == cli("reconcile") == 0
    assert get_output_costs() == [Decimal("6440.01")] * 6
    payroll_df = spark.read.parquet(f"{tmp_path}/output/reports/*/bonus_list")
    assert collect_by_key(payroll_df, "employee_id", "prime_amount")["both"] == 3500

    assert cli("reprocess") == 0
    assert cli("reconcile") == EXIT_UNSETTLED
    assert cli("reconcile", "--repair", "--report-format=csv") == 0
    assert get_output_costs() == [4600] * 6
    assert new_store().read("run_log").first().duration_seconds > 0


def test_stage_by_stage_run_writes_full_run_log_and_audit_record(
    cli, new_store, spark, tmp_path
):
    assert [cli("stage", stage) for stage in STAGES] == [0] * len(STAGES)
    log_entry = new_store().read("run_log").first()
    details = json.loads(log_entry.details_json)
    assert details["volumes"] == {"employees": 4, "sports": 4, "activities": 47}
    assert (len(details["dq_checks"]), details["ge_summary"]["total"]) == (7, 13)
    assert spark.read.parquet(f"{details['excel_path']}/employee_report").count() == 4
    assert (
        log_entry.duration_seconds
        >= StageJournal(new_store(), RUN.run_id).seconds()
        > 1
    )

    assert cli("stage", "finalize", "--duration=90.5") == 0
    (line,) = spark.read.text(f"{tmp_path}/output/audit/*/records").collect()
    record = json.loads(line.value)
    assert (record["details"], record["duration_seconds"]) == (details, 90.5)


def test_changing_office_or_geocoder_changes_bonus_eligibility(cli, new_store, table):
    store = new_store()
    assert cli("run", "--stop-after=quality") == 0
    nearby_entry = {"cache_key": "fallback::far", "coords": [43.6, 3.9]}
    store.append("geocode_cache", table("geocode_cache", nearby_entry))
    expected = {
        "--office=45.0,3.9": {"wellness"},
        "--geocoder=fallback": {"both", "bonus", "wellness"},
    }
    for option, employee_ids in expected.items():
        assert cli("reprocess", "--run-id=trial", option) == 0
        eligible_df = read_snapshot(store, "trial").filter("eligible_prime")
        assert {row.employee_id for row in eligible_df.collect()} == employee_ids


def test_duplicate_adopted_activity_does_not_count_toward_rewards(
    cli, new_store, tmp_path
):
    activities = [*[{}] * 14, {"activity_id": 1}]
    adopted_dir = write_tables(
        tmp_path / "old", employees=[{}], employee_sports=[{}], activities=activities
    )
    assert [
        cli("stage", stage, f"--adopt={adopted_dir}")
        for stage in ("quality", "rewards")
    ] == [0, 0]
    rewards_df = new_store().read("rewards")
    assert collect_by_key(
        rewards_df, "employee_id", "nb_activities", "wellness_days"
    ) == {"E1": (14, 0)}


def test_failed_quality_gate_blocks_all_reward_and_publish_commands(
    cli, new_store, tmp_path
):
    commands = [
        ["run"],
        ["reprocess"],
        ["reprocess", "--run-id=new"],
        ["publish-report"],
    ]
    for command in [*commands, ["reconcile", "--repair"]]:
        assert cli(*command, "--quality-threshold=96") == EXIT_BLOCKED
    assert "rewards" not in new_store().names() and not (tmp_path / "output").exists()


def test_quality_gate_applies_to_batch_loaded_after_scoring(cli, new_store, tmp_path):
    assert cli("run", "--stop-after=quality") == 0
    invalid_fields = {"date_embauche": "01/01/2099", "moyen_deplacement": "teleport"}
    hr_rows = [
        {"id_salarie": "new", **invalid_fields},
        {"id_salarie": "remote", "adresse": "far"},
    ]
    low_quality_dir = write_tables(tmp_path / "worse", hr_rows=hr_rows)
    assert cli("stage", "roster", f"--inputs={low_quality_dir}") == 0
    assert cli("stage", "rewards", "--quality-threshold=95") == EXIT_BLOCKED
    assert "rewards" not in new_store().names()
    assert (
        cli("stage", "roster") == cli("stage", "rewards", "--quality-threshold=95") == 0
    )


def test_republishing_tier_removes_stale_rows(cli, spark, tmp_path):
    analyst_dir = tmp_path / "output/tiers/analyst"
    assert cli("run", "--stop-after=rewards") == cli("publish-tiers") == 0
    assert find_files_containing(analyst_dir, pseudonymize("both"))
    assert cli("erase") == cli("publish-tiers") == 0
    assert not find_files_containing(analyst_dir, pseudonymize("both"))
    assert spark.read.parquet(f"{analyst_dir}/employees_pseudo").count() == 3


@pytest.mark.parametrize("made_here", [True, False])
def test_erasure_removes_all_personal_data_or_reports_remaining_paths(
    cli, new_store, tmp_path, capsys, made_here
):
    requests = [
        {"employee_id": employee_id, "request_kind": "erase"}
        for employee_id in ("wellness", "both")
    ]
    input_dir = write_tables(tmp_path / "requests", privacy_requests=requests)
    assert cli("run") == cli("publish-tiers") == 0
    root = (
        tmp_path
        if made_here
        else shutil.copytree(tmp_path, f"{tmp_path}-of-an-earlier-run")
    )
    store_dir, output_dir = (tmp_path / root / name for name in ("store", "output"))

    def find_pii_files():
        pii_values = ("wellness", pseudonymize("wellness"), "far")
        return find_files_containing(store_dir, *pii_values) + find_files_containing(
            output_dir, *pii_values
        )

    assert find_pii_files()
    exit_code = cli(
        "erase-everywhere",
        f"--inputs={input_dir}",
        f"--store={store_dir}",
        f"--output={output_dir}",
    )
    stdout_tokens = set(capsys.readouterr().out.split())
    assert (exit_code, bool(find_pii_files())) == (
        (0, False) if made_here else (EXIT_UNSETTLED, True)
    )
    assert {str(path.parent) for path in find_pii_files()} <= stdout_tokens
    assert new_store().read("geocode_cache").count() == (1 if made_here else 2)


def test_erasure_removes_previous_address_from_geocode_cache(cli, new_store, tmp_path):
    address_change = {"request_kind": "rectify", "new_address": "elsewhere"}
    requests = [
        {"employee_id": "wellness", **fields}
        for fields in (address_change, {"request_kind": "erase"})
    ]
    inputs_option = (
        f"--inputs={write_tables(tmp_path / 'requests', privacy_requests=requests)}"
    )
    assert cli("run", "--stop-after=commutes") == cli("rectify", inputs_option) == 0
    assert cli("erase-everywhere", inputs_option) == 0
    assert new_store().read("geocode_cache").collect() == [
        (f"primary::{HOME_ADDRESS}", [43.6, 3.9])
    ]
