"""Tests for parsing workbooks into string columns and reporting invalid files individually."""

from datetime import date, timedelta
from zipfile import BadZipFile

import pytest

from movemerit.plans.loading import load_workbooks
from movemerit.queries.loading import ingest_workbooks, source_contract
from movemerit.sources import workbooks
from movemerit.sources.schemas import HR_HEADERS, SPORT_HEADERS
from movemerit.sources.tables import Tables
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows
from tests.spreadsheets import parse_cells_with_regex, build_workbook

HR, SPORT = list(HR_HEADERS), list(SPORT_HEADERS)


@pytest.mark.parametrize("shared", [True, False])
def test_cells_are_parsed_as_strings(table, shared):
    identity_cells = ["007", (" Es", "sai"), "<Zoé>\n"]
    employee_cells = [
        *identity_cells,
        33010,
        "31/03/2020",
        "",
        None,
        43921,
        1.5,
        "a_x000D_",
    ]
    rows = {
        1: ["Note", *[None] * 20, *reversed(HR), "Nom"],
        2: [
            "ignored",
            *[None] * 20,
            *reversed(employee_cells),
            "second use of a header",
        ],
        3: [],
        4: ["only an extra column"],
        9: [*[None] * 26, 19850412, None, None, None, 7],
    }
    files_df = table(
        "workbooks", {"file_bytes": build_workbook(rows, shared), "sheet_kind": "other"}
    )
    first, second = workbooks.extract_data_rows(
        workbooks.read_sheets(files_df)
    ).collect()
    assert first == (
        *("a.xlsx", 2, "other", "007", " Essai", "<Zoé>\n", "1990-05-17", "31/03/2020"),
        *(None, None, "43921", "1.5", "a\r", None),
    )
    assert (second.source_row, second.employee_id, second.hire_date) == (
        9,
        "7",
        "19850412",
    )


def test_invalid_files_are_reported_without_blocking_valid_files(
    table, new_store, caplog
):
    data_rows = {2: ["E1", "Judo", "x", "y"]}
    valid_workbook = build_workbook({1: SPORT, **data_rows})
    # Synthetic files, most of them deliberately malformed.
    contents = {
        "sound": valid_workbook,
        "extra": build_workbook({1: [*SPORT, "é", "Nom"], **data_rows}),
        "misspelt": build_workbook({1: ["ID salarie", SPORT[1]], **data_rows}),
        "no header": build_workbook(data_rows),
        "cut off": valid_workbook[:-40],
        "no bytes": b"",
    }
    files = [
        {"source_file": name, "file_bytes": content, "sheet_kind": "sport"}
        for name, content in contents.items()
    ]
    store = new_store()
    load_workbooks(store, table("workbooks", *files))

    check_cols = ("status", "missing_headers", "extra_headers")
    assert collect_by_key(
        store.read("workbook_checks"), "source_file", *check_cols
    ) == {
        "sound": ("ok", "", ""),
        "extra": ("warning", "", "Nom|é"),
        "misspelt": ("rejected", "ID salarié", "ID salarie"),
        "no header": ("rejected", "ID salarié|Pratique d'un sport", ""),
        "cut off": ("unreadable", None, None),
        "no bytes": ("unreadable", None, None),
    }
    rows = collect_by_key(
        store.read("workbook_rows"), "source_file", "declared_sport", "last_name"
    )
    assert rows == {"sound": ("Judo", None), "extra": ("Judo", None)}
    assert "2 workbooks cannot be read" in caplog.text


def test_row_number_overflow_fails_only_affected_file(table, new_store):
    def build_file_record(row_no):
        content = build_workbook({1: list(SPORT_HEADERS), row_no: ["E1", "Judo"]})
        return {
            "source_file": str(row_no),
            "sheet_kind": "sport",
            "file_bytes": content,
        }

    store = new_store()
    load_workbooks(
        store, table("workbooks", build_file_record(2), build_file_record(2**31))
    )
    statuses = collect_by_key(store.read("workbook_checks"), "source_file", "status")
    assert statuses == {"2": "ok", "2147483648": "unreadable"}


def test_workbook_ingestion_matches_reference_parser(spark, company_dir):
    def convert_cell(name, text=None, is_number=False):
        is_serial_date = is_number and name.endswith("_date")
        return (
            str(date(1899, 12, 30) + timedelta(int(text))) if is_serial_date else text
        )

    result_df = ingest_workbooks(spark, company_dir)
    expected_rows, expected_checks = [], []
    for file in Tables(spark, company_dir)["workbooks"].collect():
        required = SPORT_HEADERS if file.sheet_kind == "sport" else HR_HEADERS
        try:
            sheet = parse_cells_with_regex(file.file_bytes)
        except BadZipFile:
            expected_checks.append((file.source_file, "unreadable", None, None))
            continue
        columns = {text: column for column, (text, _) in sheet.pop(1).items()}
        missing = sorted(required.keys() - columns)
        extra = sorted(columns.keys() - required)
        status = "rejected" if missing else "warning" if extra else "ok"
        expected_checks.append(
            (file.source_file, status, "|".join(missing), "|".join(extra))
        )
        for row_no, cells in {} if missing else sheet.items():
            cells_by_name = {
                name: cells.get(columns[header], ())
                for header, name in required.items()
            }
            values = [
                convert_cell(name, *cells_by_name.get(name, ()))
                for name in result_df.columns[3:]
            ]
            if any(values):
                expected_rows.append(
                    (file.source_file, row_no, file.sheet_kind, *values)
                )
    assert_same_rows(result_df.collect(), expected_rows)
    assert_same_rows(source_contract(spark, company_dir).collect(), expected_checks)
