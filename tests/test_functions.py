"""Test column expressions on handwritten cases and against Python results over value ranges."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from movemerit.functions import benefits, dates, geo, messages, numbers, text
from movemerit.policy import CYCLE, TRANSIT, WALK, Policy, Run


@pytest.fixture
def check(spark):
    """Provide ``check(function, types, cases)``, where each case is ``(*args, expected)``."""

    def assert_cases(function, types, cases):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(types.split())
        )
        df = spark.createDataFrame([case[:-1] for case in cases], schema).coalesce(1)
        results = df.select(function(*map(F.col, df.columns))).collect()
        assert [row[0] for row in results] == [case[-1] for case in cases]

    return assert_cases


def test_postal_code_extracts_first_standalone_five_digit_number(check):
    cases = [
        ("3 quai Neuf, 34200 Port", "34200"),
        ("CS 70001, 09000 Foix", "70001"),
        ("lot 100068, 34510", "34510"),
        ("é34970 34971б _34972 ٣34973", None),
        ("(34970)", "34970"),
        ("nowhere", None),
        (None, None),
    ]
    check(text.postal_code, "string", cases)


def test_parse_salary_accepts_only_positive_plain_decimals(check):
    valid_cases = [
        (value, Decimal(value)) for value in ("1", "0.01", "007.5", "99999999.99")
    ]
    invalid = [
        "0",
        "0.00",
        "-1",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "1,5",
        " 1",
        "1\n",
        "",
        None,
    ]
    check(
        text.parse_salary,
        "string",
        valid_cases + [(value, None) for value in [*invalid, "1" * 9]],
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(check):
    valid = ["2020-02-29", "29/02/2020", "2020-02-29 23:59:59"]
    invalid = [
        "2021-02-29",
        "02/29/2020",
        "2020-2-9",
        "2020-02-29T00:00:00",
        "0000-01-01",
        "2020",
    ]
    cases = [(value, date(2020, 2, 29)) for value in valid] + [
        (value, None) for value in invalid
    ]
    check(dates.parse_date, "string", cases)


def test_parses_excel_serial_dates(check):
    cases = [
        ("43921", date(2020, 3, 31)),
        ("43921.99", date(2020, 3, 31)),
        ("19850412", None),
    ]
    check(dates.serial_date, "string", cases)


def test_leap_day_anniversary_falls_on_march_first(check):
    cases = [
        (date(2000, 2, 28), 23),
        (date(2000, 2, 29), 22),
        (date(2024, 2, 27), 0),
        (date(2024, 2, 28), -1),
        (None, None),
    ]
    check(
        lambda start_date: dates.whole_years(start_date, date(2023, 2, 28)),
        "date",
        cases,
    )


def test_timestamps_ignore_session_timezone_dst(check):
    dst_gap_time = datetime(2025, 3, 30, 2, 30, 0, 700_000)
    check(dates.second_text, "timestamp_ntz", [(dst_gap_time, "2025-03-30 02:30:00")])
    cases = [(datetime(2025, 3, 30, 1), dst_gap_time, 5400)]
    check(dates.seconds_between, "timestamp_ntz timestamp_ntz", cases)


def test_great_circle_distances(check):
    cases = [
        (43.5657, 3.9001, 43.5657, 3.9001, 0.0),
        (43.0, 3.0, 44.0, 3.0, pytest.approx(111.19, abs=0.01)),
        (48.0, 2.0, 43.5, 3.9, pytest.approx(521.60, abs=0.01)),
        (43.5, 3.9, 48.0, 2.0, pytest.approx(521.60, abs=0.01)),
        (10.0, 20.0, -10.0, -160.0, pytest.approx(math.pi * 6371)),
        (None, 3.0, 44.0, 3.0, None),
    ]
    check(
        lambda lat1, lon1, lat2, lon2: geo.haversine_km((lat1, lon1), (lat2, lon2)),
        "double " * 4,
        cases,
    )


def test_commute_status_and_reason(check):
    def evaluate_commute(mode, km):
        limit = geo.distance_limit(mode, 15, 25)
        status = geo.commute_status(km, limit)
        return F.array(status, geo.commute_reason(status, km, limit))

    cases = [
        (WALK, 15.0, ["OK", "15.0 km <= 15.0 km"]),
        (WALK, 15.01, ["ALERTE", "15.0 km > 15.0 km — déclaration suspecte"]),
        (CYCLE, 20.0, ["OK", "20.0 km <= 25.0 km"]),
        (CYCLE, 12345.0, ["ALERTE", "12345.0 km > 25.0 km — déclaration suspecte"]),
        (WALK, math.nan, ["INCONNU", "Distance non calculable"]),
        (CYCLE, None, ["INCONNU", "Distance non calculable"]),
        (TRANSIT, 100.0, ["N/A", "Mode non contrôlé"]),
        (None, None, ["N/A", "Mode non contrôlé"]),
    ]
    check(evaluate_commute, "string double", cases)


@pytest.mark.parametrize("rate", [0.05, 0.07])
def test_bonus_rounding_matches_numpy(spark, rate):
    cents = np.arange(4_000_000, 4_030_000)
    salaries_df = spark.range(int(cents[0]), int(cents[-1]) + 1)
    amounts_df = salaries_df.select(
        benefits.bonus_amount(F.lit(True), benefits.cents_to_euros(F.col("id")), rate)
    )
    assert [float(row[0]) for row in amounts_df.collect()] == np.round(
        cents / 100 * rate, 2
    ).tolist()


def test_format_one_decimal_matches_python(spark):
    formatted = (
        spark.range(30_000)
        .select(numbers.format_one_decimal(F.col("id") / 1000))
        .collect()
    )
    assert [row[0] for row in formatted] == [
        f"{metres / 1000:.1f}" for metres in range(30_000)
    ]


def test_safe_divide_rounds_half_to_even_only_on_exact_ties(check):
    cases = [
        (25, 100, Decimal("0.2")),
        (35, 100, Decimal("0.4")),
        (10**13 + 1, 4 * 10**13, Decimal("0.3")),
        (1, 0, None),
    ]
    check(
        lambda dividend, divisor: numbers.safe_divide(dividend, divisor, 1),
        "bigint bigint",
        cases,
    )


def test_fingerprint_serialization_format(check):
    def md5(serialized):
        return hashlib.md5(serialized.encode()).hexdigest()

    cases = [
        ("1", Decimal(50_000), CYCLE, "Judo", 20, md5(f"1|50000.0|{CYCLE}|Judo|20")),
        ("2", Decimal("12500000.50"), "", "", 1, md5("2|12500000.5|||1")),
        ("3", Decimal("0.05"), WALK, None, 0, md5(f"3|0.05|{WALK}|None|0")),
        ("X", None, None, None, 0, "9b000035c1b24482090d9edcac2a3983"),
    ]
    check(benefits.input_fingerprint, "string decimal(10,2) string string int", cases)


def test_pseudonyms_depend_on_the_salt(check):
    check(text.pseudonym, "string", [("E001", "a6634568695c7bd7")])
    salted_hash = hashlib.sha256(b"made-up saltE001").hexdigest()[:16]
    check(
        lambda column: text.pseudonym(column, "made-up salt"),
        "string",
        [("E001", salted_hash)],
    )


def test_duration_formatting(check):
    cases = [
        (None, "0 min"),
        (-5, "0 min"),
        (3599, "59 min"),
        (3600, "1h00"),
        (90_999, "25h16"),
    ]
    check(messages.duration_text, "int", cases)


def test_yearly_costs_round_half_to_even(check):
    cases = [
        (Decimal("1234.50"), "1,234 EUR / an"),
        (Decimal("999999.50"), "1,000,000 EUR / an"),
    ]
    check(messages.yearly_cost_text, "decimal(18,2)", cases)


def test_run_timestamp_and_rate_formats():
    run = Run.starting(datetime(2026, 2, 28, 2, 0, 5), Policy(bonus_rate=0.07))
    assert (run.run_id, run.file_stamp) == ("20260228020005", "20260228_020005")
    assert (run.clock_text, run.policy.rate_label) == ("2026-02-28 02:00", "7 %")


@pytest.mark.parametrize("fields", [{"bonus_rate": 5}, {"min_activities": -1}])
def test_policy_rejects_invalid_values(fields):
    with pytest.raises(ValueError):
        Policy(**fields)
