"""End-to-end CLI tests for the nightly job and the other commands."""

import json
from decimal import Decimal

import pytest

from movemerit.cli import EXIT_BLOCKED, main
from movemerit.plans.rewards import read_snapshot
from movemerit.policy import WALK
from movemerit.sources.schemas import HR_HEADERS, SPORT_HEADERS
from tests.builders import HOME_ADDRESS, NOW, RUN, collect_by_key
from tests.spreadsheets import build_workbook

EXPECTED_REWARDS = {
    "both": (Decimal("2500.00"), 5, False, "Prime + Bien-être"),
    "bonus": (Decimal("2100.00"), 0, False, "Prime uniquement"),
    "wellness": (0, 5, True, "Bien-être uniquement"),
    "nothing": (0, 0, False, "Aucun avantage"),
}


def read_rewards(store):
    columns = ("prime_amount", "wellness_days", "geo_alert_prime", "reward_category")
    return collect_by_key(store.read("rewards"), "employee_id", *columns)


def test_stopped_run_resumes_without_reloading_or_duplicating_rows(
    cli, new_store, spark, tmp_path
):
    store = new_store()
    assert cli("run", "--stop-after=rewards") == 0
    assert not (tmp_path / "output").exists()
    loaded_versions = store.folder.names("{employees,activities,geocode_cache}/*")

    assert cli("run", "--at=2026-03-01", "--message-count=2") == 0
    for stage in ("report", "notify", "finalize"):
        assert cli("stage", stage, "--at=2026-03-02", "--message-count=2") == 0

    assert (
        store.folder.names("{employees,activities,geocode_cache}/*") == loaded_versions
    )
    assert read_rewards(store) == EXPECTED_REWARDS
    assert collect_by_key(store.read("outbox"), "seq", "kind") == {
        0: "recap",
        1: "activity",
        2: "activity",
    }
    (log_entry,) = store.read("run_log").collect()
    assert log_entry[:10] == (
        RUN.run_id,
        NOW,
        "3.1.0",
        "SUCCESS",
        95,
        4,
        2,
        2,
        Decimal(4600),
        1,
    )
    assert log_entry.duration_seconds > 0

    (report_dir,) = (tmp_path / "output/reports").iterdir()
    assert report_dir.name.endswith("20260228_020000")
    assert collect_by_key(
        spark.read.parquet(f"{report_dir}/bonus_list"), "row_no", "employee_id", "age"
    ) == {
        1: ("both", 35),
        2: ("bonus", 35),
    }
    (record,) = spark.read.text(f"{tmp_path}/output/audit/*/records").collect()
    assert json.loads(record.value)["kpis"]["cost_eur"] == 4600

    assert cli("reprocess", "--run-id=generous", "--bonus-rate=0.1") == 0
    assert cli("erase") == 0
    bonus_by_run = collect_by_key(
        store.read("rewards").filter("eligible_prime"), "run_id", "prime_amount"
    )
    assert bonus_by_run == {RUN.run_id: 2100, "generous": Decimal("4200.01")}
    assert store.read("outbox").filter("message IS NOT NULL").isEmpty()
    assert cli("reset") == 0
    assert [
        store.read(name).count() for name in ("rewards", "run_log", "employees")
    ] == [0, 0, 3]


def test_blocked_run_loads_and_logs_but_skips_downstream_stages(
    cli, new_store, tmp_path
):
    store = new_store()
    assert cli("stage", "rewards") == EXIT_BLOCKED
    assert cli("run", "--quality-threshold=96") == EXIT_BLOCKED
    assert cli("stage", "notify", "--quality-threshold=96") == EXIT_BLOCKED
    assert store.read("employees").count() == 4
    assert collect_by_key(store.read("run_log"), "status", "dq_score") == {
        "DQ_CHECKED": 95
    }
    assert not {"rewards", "outbox"} & set(store.names())
    assert not (tmp_path / "output").exists()

    assert cli("stage", "rewards", "--quality-threshold=95") == 0
    assert read_rewards(store) == EXPECTED_REWARDS


def test_validated_run_is_blocked_after_later_run_loads_new_batch(cli):
    assert cli("run", "--stop-after=quality") == 0
    assert cli("stage", "roster", "--run-id=next night", "--at=2026-03-01") == 0
    assert cli("run") == cli("stage", "rewards") == EXIT_BLOCKED


def test_leavers_are_deleted_only_after_quality_gate_passes(cli, new_store, table):
    store = new_store()
    store.replace(
        "rewards", table("rewards", {"employee_id": "both"}, {"employee_id": "leaver"})
    )

    def get_previous_run_employee_ids():
        return {
            row.employee_id for row in read_snapshot(store, "20260101020000").collect()
        }

    options = ("--forget-leavers", "--stop-after=rewards")
    assert cli("run", *options, "--quality-threshold=96") == EXIT_BLOCKED
    assert get_previous_run_employee_ids() == {"both", "leaver"}
    assert cli("run", *options) == 0
    assert get_previous_run_employee_ids() == {"both"}


def test_roster_loads_from_workbook_directory(cli, new_store, tmp_path):
    hr_row = [
        7,
        "Essai",
        "Camille",
        33010,
        43831,
        HOME_ADDRESS,
        "CDI",
        "Commerce",
        41250.5,
        WALK,
    ]
    (tmp_path / "inbox/site").mkdir(parents=True)
    (tmp_path / "inbox/site/staff.xlsx").write_bytes(
        build_workbook({1: list(HR_HEADERS), 2: hr_row})
    )
    sports_workbook = build_workbook({1: list(SPORT_HEADERS), 2: ["7", "Runing"]})
    (tmp_path / "inbox/Sports.xlsx").write_bytes(sports_workbook)

    assert cli("stage", "roster", f"--workbooks={tmp_path}/inbox") == 0
    (employee,) = new_store().read("employees").collect()
    assert (employee.employee_id, str(employee.birth_date)) == ("7", "1990-05-17")
    assert (employee.gross_salary, employee.postal_code) == (
        Decimal("41250.50"),
        "34970",
    )
    assert new_store().read("employee_sports").first().declared_sport == "Running"


def test_maintenance_commands_on_adopted_tables(
    spark, new_store, awkward_dir, tmp_path, capsys
):
    dirs = {"inputs": awkward_dir, "adopt": awkward_dir, "store": tmp_path / "store"}
    common_options = [
        f"--{name}={path}" for name, path in {**dirs, "output": tmp_path}.items()
    ]
    commands = [
        ["merge-employees"],
        ["rectify"],
        ["drop-leavers"],
        ["record-runs"],
        ["purge", "--years=1", f"--at={NOW}"],
        [
            "publish-report",
            "--run-id=007",
            "--report-format=csv",
            "--quality-threshold=25",
        ],
        ["publish-tiers"],
        ["export"],
        ["stream", "progress", "--min-activities=2"],
        ["query", "run_kpis", f"--save={tmp_path}/kpis"],
        ["superseded"],
    ]
    assert [main([*command, *common_options], spark) for command in commands] == [
        0
    ] * len(commands)

    expected_dirs = {"store", "audit", "reports", "tiers", "exports", "kpis"}
    assert {path.name for path in tmp_path.iterdir()} == expected_dirs
    assert len({path.parent for path in tmp_path.glob("reports/*/*/*.csv")}) == 8
    assert new_store().read("run_log").filter("run_date < '2025-02-28'").isEmpty()
    assert new_store().read("wellness_progress").filter("n_missing > 1").isEmpty()
    assert f"{tmp_path}/store/employees/000001-whole" in capsys.readouterr().out


def test_missing_input_raises_instead_of_returning_blocked_exit_code(cli, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        cli("run", f"--inputs={tmp_path}/missing")
