"""Every source row is loaded or quarantined, and loads are idempotent."""

from datetime import datetime

import pytest

from movemerit.plans.loading import (
    LoadCounts,
    load_activities,
    load_roster,
    merge_employees,
)
from movemerit.plans.onboarding import onboard
from movemerit.policy import WALK
from movemerit.sources.schemas import HR_HEADERS, SPORT_HEADERS
from tests.builders import HOME_ADDRESS, NOW, RUN, collect_by_key, collect_sorted
from tests.spreadsheets import build_workbook


def test_every_source_row_is_loaded_or_quarantined(table, new_store, caplog):
    hr_df = table(
        "hr_rows",
        {"nom": "Later file", "source_file": "b.xlsx"},
        {"nom": "First"},
        {"id_salarie": "E2", "salaire_brut": "0"},
        {"id_salarie": "E2"},
        {"id_salarie": None},
        {"id_salarie": None},
        {"id_salarie": "E3", "salaire_brut": ""},
    )
    sports_df = table(
        "sport_rows",
        {"pratique_sport": "Runing"},
        {"pratique_sport": "Judo"},
        {"id_salarie": "E2"},
        {"id_salarie": "E3", "pratique_sport": "x" * 65},
    )
    store = new_store()
    counts = load_roster(store, hr_df, sports_df, NOW)

    assert counts == {
        "employees": LoadCounts(2, 2, 3),
        "employee_sports": LoadCounts(1, 1, 2),
    }
    assert collect_by_key(
        store.read("employees"), "employee_id", "last_name", "loaded_at"
    ) == {
        "E1": ("First", NOW),
        "E3": ("Essai", NOW),
    }
    assert store.read("employee_sports").collect() == [("E1", "Running", NOW)]
    assert collect_by_key(
        store.read("employees_quarantine"), "source_row", "reason"
    ) == {
        1: "duplicate_key:employee_id",
        3: "check:gross_salary",
        4: "duplicate_key:employee_id",
        5: "not_null:employee_id",
        6: "not_null:employee_id",
    }
    assert collect_by_key(
        store.read("employee_sports_quarantine"), "source_row", "reason"
    ) == {
        2: "duplicate_key:employee_id",
        3: "foreign_key:employee_id",
        4: "too_long:declared_sport",
    }
    assert "remarque" in caplog.text


@pytest.mark.parametrize("column", ["nom", "pratique_sport"])
def test_missing_column_fails_before_any_write(table, new_store, column):
    source_dfs = (table(name, {}).drop(column) for name in ("hr_rows", "sport_rows"))
    with pytest.raises(ValueError, match=column):
        load_roster(new_store(), *source_dfs, NOW)
    assert new_store().names() == []


def test_activities_are_imputed_or_quarantined(table, new_store):
    missing_timing = {"end_date": None, "elapsed_seconds": None}
    activities_df = table(
        "activities",
        {**missing_timing, "sport_type": "Runing", "distance_m": 1001},
        {**missing_timing, "sport_type": "Escalade"},
        {"elapsed_seconds": None, "employee_id": None},
        {"employee_id": "nobody"},
        {"employee_id": "nobody", "activity_id": 4},
    )
    climbing = {"sport_type": "Escalade", "has_distance": False}
    store = new_store(
        employees=table("employees", {}),
        sport_catalog=table("sport_catalog", {}, climbing),
    )
    assert load_activities(store, activities_df) == LoadCounts(
        loaded=2, repeated=1, rejected=2
    )
    assert collect_by_key(
        store.read("activities"), "activity_id", "elapsed_seconds", "end_date"
    ) == {
        1: (333, datetime(2025, 6, 1, 8, 5, 33)),
        3: (1800, datetime(2025, 6, 1, 8, 30)),
    }
    assert collect_by_key(
        store.read("activities_quarantine"), "activity_id", "reason"
    ) == {
        2: "not_null:end_date",
        4: "foreign_key:employee_id",
    }


def test_merge_employees_is_idempotent(table, new_store):
    target_df = table(
        "employees", {}, {"employee_id": "moved"}, {"employee_id": "gone"}
    )
    source_df = table(
        "hr_rows", {}, {"id_salarie": "moved", "adresse": None}, {"id_salarie": "new"}
    )
    store = new_store(employees=target_df)

    first_actions = collect_by_key(
        merge_employees(store, source_df, NOW), "employee_id", "merge_action"
    )
    assert first_actions == {
        "E1": "unchanged",
        "moved": "updated",
        "gone": "absent",
        "new": "inserted",
    }
    roster = collect_sorted(store.read("employees"))
    second_merge_df = merge_employees(store, source_df, datetime(2026, 3, 1))
    assert {row.merge_action for row in second_merge_df.collect()} == {
        "unchanged",
        "absent",
    }
    assert collect_sorted(store.read("employees")) == roster


def test_onboarding_inserts_only_new_employees_and_is_idempotent(table, stocked_store):
    def build_workbook_record(name, headers, *rows):
        content = build_workbook(dict(enumerate([list(headers), *rows], 1)))
        kind = "sport" if headers is SPORT_HEADERS else "hr"
        return {"source_file": name, "sheet_kind": kind, "file_bytes": content}

    def build_hr_row(employee_id, salary=40_000, address=HOME_ADDRESS):
        return [
            employee_id,
            "Neuf",
            "Alix",
            33010,
            43831,
            address,
            "CDI",
            "Site",
            salary,
            WALK,
        ]

    workbooks_df = table(
        "workbooks",
        build_workbook_record(
            "b",
            HR_HEADERS,
            build_hr_row(7, 99_000),
            build_hr_row("N2", address="far"),
            build_hr_row("N3", 0),
        ),
        build_workbook_record("a", HR_HEADERS, build_hr_row("E1"), build_hr_row("7")),
        build_workbook_record("s", SPORT_HEADERS, ["E1", "Judo"], [7, "Runing"]),
        {"source_file": "broken", "file_bytes": b"not a workbook"},
    )
    store = stocked_store(
        employees=table("employees", {}),
        employee_sports=table(
            "employee_sports", {}, {"employee_id": "7", "declared_sport": None}
        ),
        gazetteer=table("gazetteer", {}, {"address": "far", "lat": 45.0}),
    )
    columns = (
        "source_file",
        "source_row",
        "declared_sport",
        "geo_status",
        "prime_amount",
    )
    assert collect_by_key(
        onboard(store, workbooks_df, RUN), "employee_id", *columns
    ) == {
        "7": ("a", 3, "Running", "OK", 2000),
        "N2": ("b", 3, None, "ALERTE", 0),
    }
    assert onboard(store, workbooks_df, RUN).isEmpty()
    names = collect_by_key(store.read("employees"), "employee_id", "last_name")
    assert names == {"E1": "Essai", "7": "Neuf", "N2": "Neuf"}
    sports = collect_by_key(
        store.read("employee_sports"), "employee_id", "declared_sport"
    )
    assert sports == {"E1": "Running", "7": "Running"}
    rejected = collect_by_key(
        store.read("onboarding_hr_quarantine"), "source_row", "source_file", "reason"
    )
    assert rejected == {
        2: ("b", "duplicate_key:employee_id"),
        4: ("b", "check:gross_salary"),
    }
    assert (
        collect_by_key(store.read("workbook_checks"), "source_file", "status")["broken"]
        == "unreadable"
    )
    assert store.read("geocode_cache").count() == 2
