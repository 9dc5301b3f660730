"""Access tiers expose only their allowed columns, and data subject requests are fully applied."""

import pytest

from movemerit.cli import EXIT_UNSETTLED
from movemerit.plans import personal_data, publishing
from movemerit.plans.personal_data import PERSONAL_TABLES
from movemerit.policy import WALK, Policy
from movemerit.queries.common import GEO_TABLES, LAST_RUN
from movemerit.queries.sql import render_sql
from movemerit.sources.tables import Tables
from tests.builders import RUN, collect_by_key, collect_sorted, write_tables
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.fixture
def store(table, stocked_store):
    employees = ({}, {"employee_id": "E2"})
    return stocked_store(**{name: table(name, *employees) for name in PERSONAL_TABLES})


def test_publish_tier_rejects_disallowed_columns_before_any_write(store, table):
    datasets = {
        "fine": table("employees").select("business_unit"),
        "leak": table("employees"),
    }
    with pytest.raises(PermissionError, match="birth_date"):
        publishing.publish_tier(store.folder, "analyst", datasets)
    with pytest.raises(PermissionError, match="pseudo_id"):
        publishing.publish_tier(
            store.folder, "manager", publishing.build_shared_datasets(store, RUN)
        )
    assert store.folder.names() == []


def test_views_join_on_salted_pseudonyms(spark, store):
    publishing.create_views(store, RUN, salt="made-up salt")
    assert (
        spark.sql("FROM employees_pseudo JOIN rewards_pseudo USING (pseudo_id)").count()
        == 2
    )


def test_export_contains_all_columns_for_requester_only(store, table, tmp_path):
    requests_df = table(
        "privacy_requests", {"request_kind": "access"}, {"request_kind": "access"}
    )
    for name, exported_df in personal_data.export(
        store, requests_df, str(tmp_path), "export"
    ).items():
        assert exported_df.collect() == table(name, {}).collect()


def test_export_with_same_name_overwrites_previous_export(store, table, tmp_path):
    for employee_id in ("E1", "E2"):
        requests_df = table(
            "privacy_requests", {"request_kind": "access", "employee_id": employee_id}
        )
        exports = personal_data.export(store, requests_df, str(tmp_path), "export")
        assert {row.employee_id for df in exports.values() for row in df.collect()} == {
            employee_id
        }


def test_rectify_is_idempotent(store, table):
    request = {"request_kind": "rectify", "new_transport_mode": WALK}
    requests_df = table(
        "privacy_requests", {**request, "new_address": "earlier"}, request
    )
    personal_data.rectify(store, requests_df, Policy())
    first_result = collect_sorted(store.read("employees"))
    personal_data.rectify(store, requests_df, Policy())
    assert collect_sorted(store.read("employees")) == first_result
    assert (
        first_result[0].address,
        first_result[0].gross_salary,
        first_result[0].transport_mode,
    ) == (None, None, WALK)
    assert first_result[1][:11] == table("employees", {"employee_id": "E2"}).first()


def test_interrupted_erasure_completes_on_retry(store, table, monkeypatch):
    hr_df = table("hr_rows", {"id_salarie": "E2"})
    original_replace = store.replace

    def fail_on_rewards(name, df, **options):
        if name == "rewards":
            raise InterruptedError
        return original_replace(name, df, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "replace", fail_on_rewards)
        personal_data.drop_leavers(store, hr_df)
    removed_df = personal_data.drop_leavers(store, hr_df)
    assert collect_by_key(
        removed_df, "employee_id", "n_activity_rows", "n_reward_rows"
    ) == {"E1": (0, 1)}
    for name in PERSONAL_TABLES:
        assert [row.employee_id for row in store.read(name).collect()] == ["E2"]
    assert store.superseded() == []


def test_published_report_matches_reference_sql(
    spark, new_store, awkward_dir, tmp_path
):
    store = new_store(
        **Tables(spark, awkward_dir).pick("run_log", *PERSONAL_TABLES, *GEO_TABLES)
    )
    report_dir = publishing.publish_report(store, LAST_RUN, str(tmp_path))
    for name in (
        "employee_report",
        "bonus_list",
        "wellness_list",
        "activity_log",
        "run_history",
    ):
        connection = connect_duckdb(awkward_dir)
        expected = connection.sql(render_sql(name))
        published_sql = (
            f"SELECT {', '.join(expected.columns)} FROM '{report_dir}/{name}/*.parquet'"
        )
        assert_same_rows(
            expected.fetchall(), connection.sql(published_sql).fetchall(), ordered=True
        )


def test_erasure_reports_paths_of_previous_subject_access_export(cli, tmp_path, capsys):
    access_request = {"employee_id": "both", "request_kind": "access"}
    input_dir = write_tables(tmp_path / "requests", privacy_requests=[access_request])
    assert (
        cli("run", "--stop-after=commutes")
        == cli("export", f"--inputs={input_dir}")
        == 0
    )
    assert cli("erase-everywhere") == EXIT_UNSETTLED
    reported_paths = {
        token
        for token in capsys.readouterr().out.split()
        if token.startswith(str(tmp_path))
    }
    export_dir = f"{tmp_path}/output/exports/{RUN.file_stamp}"
    assert reported_paths == {
        f"{export_dir}/{name}"
        for name in ("employees", "employee_sports", "activities")
    }
