"""Test catalog queries on small synthetic datasets against manually calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from movemerit.policy import CAR, WALK
from movemerit.queries.catalog import QUERIES
from tests.builders import write_tables

JAN, FEB, MAR, APR = (datetime(2025, month, 1) for month in range(1, 5))
HISTORY = [
    {
        "run_id": run_id,
        "created_at": created_at,
        "reward_category": category,
        "prime_amount": Decimal(amount),
    }
    for run_id, created_at, category, amount in [
        ("jan", JAN, "bonus", 100),
        ("feb", FEB, "bonus", 100),
        ("mar", MAR, "none", 0),
        ("apr", APR, "bonus", 100),
    ]
]
HISTORY += [{**HISTORY[i], "employee_id": "E2"} for i in (0, 2, 3)]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables and returns a set of rows."""
    return lambda name, **tables: set(
        QUERIES[name](spark, write_tables(tmp_path, **tables)).collect()
    )


def test_budget_bonus_rate_returns_highest_rate_within_budget(answer):
    # Two cyclists earn 80,000 in total, so each basis point costs 8.
    # 375 basis points cost 3,000, and 376 would exceed the budget.
    overrides = [{"gross_salary": Decimal(30_000)}, {"transport_mode": CAR}]
    assert answer(
        "budget_bonus_rate",
        employees=[
            {},
            *({"employee_id": f"O{i}", **fields} for i, fields in enumerate(overrides)),
        ],
        rewards=[
            {"prime_amount": Decimal(2500)},
            {"employee_id": "O1", "prime_amount": Decimal(507)},
        ],
        gazetteer=[{}],
    ) == {("Commerce", 2, 3007, 375, 3000)}


def test_policy_cost_grid_computes_cost_per_scenario(answer):
    # One employee who earns 50,000, walks 12.7 km to work and has 15 activities.
    assert answer(
        "policy_cost_grid",
        employees=[{"transport_mode": WALK}],
        employee_sports=[{}],
        activities=[{}] * 15,
        gazetteer=[{"lat": 43.68}],
    ) == {
        (
            rate,
            min_activities,
            max_km,
            "Commerce",
            1,
            n_bonus,
            n_wellness,
            n_bonus * amount,
            1 - n_bonus,
        )
        for rate, amount in [(3, 1500), (5, 2500), (7, 3500), (10, 5000)]
        for min_activities, n_wellness in [(10, 1), (15, 1), (20, 0)]
        for max_km, n_bonus in [(10, 0), (15, 1), (20, 1)]
    }


def test_compare_runs_classifies_each_change_type(answer):
    runs = {
        "20250401020000": [
            ("left", "a", 10),
            ("moved", "a", 20),
            ("raised", "a", 30),
            ("same", None, 5),
        ],
        "manual_20250409": [
            ("new", "a", 7),
            ("moved", "b", 0),
            ("raised", "a", 42),
            ("same", None, 5),
        ],
    }
    rewards = [
        {
            "run_id": run_id,
            "employee_id": employee_id,
            "row_hash": row_hash,
            "prime_amount": Decimal(amount),
        }
        for run_id, rows in runs.items()
        for employee_id, row_hash, amount in rows
    ]
    assert {
        (*row[:2], row.cost_delta) for row in answer("compare_runs", rewards=rewards)
    } == {
        ("left", "removed", -10),
        ("new", "added", 7),
        ("moved", "inputs_changed", -20),
        ("raised", "outputs_changed", 12),
        ("same", "same", 0),
    }


def test_reward_spells_starts_new_spell_when_entitlement_resumes(answer):
    assert answer("reward_spells", rewards=HISTORY[:4]) == {
        ("E1", 1, "bonus", 100, None, "jan", JAN, MAR, 2),
        ("E1", 2, "none", 0, None, "mar", MAR, APR, 1),
        ("E1", 3, "bonus", 100, None, "apr", APR, None, 1),
    }


def test_category_transitions_skip_runs_where_employee_is_missing(answer):
    assert answer("category_transitions", rewards=HISTORY) == {
        ("jan", "feb", "bonus", "bonus", 1, 0),
        ("jan", "mar", "bonus", "none", 1, -100),
        ("feb", "mar", "bonus", "none", 1, -100),
        ("mar", "apr", "none", "bonus", 2, 200),
    }


def test_run_health_alerts_trigger_just_beyond_thresholds(answer):
    nightly_runs = [(0, 80, 100), (1, 79, 110), (2, None, None), (5, 90, 98)]
    run_log = [
        {
            "run_id": f"day {day}",
            "run_date": JAN + timedelta(day),
            "status": "SUCCESS" if score else "FAILURE",
            "dq_score": score,
            "n_employees": headcount,
        }
        for day, score, headcount in nightly_runs
    ]
    assert {
        (*row[:2], *row[3:]) for row in answer("run_health_alerts", run_log=run_log)
    } == {
        ("day 1", "low_quality", 79, 80),
        ("day 2", "not_finished", None, None),
        ("day 5", "volume_shift", 98, 110),
        ("day 5", "missed_night", 3, 1),
    }


def test_activity_rollup_counts_distinct_employees_and_activities(answer):
    second_employee = {"employee_id": "E2", "business_unit": None}
    activities = [
        {},
        {"activity_id": 1},
        {"sport_type": "Judo", "distance_m": -1},
        {"employee_id": "E2"},
    ]
    rows = answer(
        "activity_rollup",
        employees=[{}, second_employee],
        activities=[*activities, {"employee_id": "?"}],
    )
    assert len(rows) == 16
    assert rows > {
        (7, None, None, None, 3, 2, 10_000, 5400),
        (5, None, "Running", None, 2, 2, 10_000, 3600),
        (3, "Commerce", None, None, 2, 1, 5000, 3600),
        (3, None, None, None, 1, 1, 5000, 1800),
        (0, "Commerce", "Judo", date(2025, 6, 1), 1, 1, 0, 1800),
    }


def test_overlap_adjusted_wellness_merges_overlapping_and_adjacent_activities(answer):
    # Twelve disjoint one-hour activities, plus three overlapping or adjacent ones over four hours.
    hour_intervals = [
        *((24 * day, 24 * day + 1) for day in range(1, 13)),
        (0, 2),
        (1, 3),
        (3, 4),
    ]
    activities = [
        {
            "start_date": JAN + timedelta(hours=start),
            "end_date": JAN + timedelta(hours=end),
        }
        for start, end in hour_intervals
    ]
    rows = answer(
        "overlap_adjusted_wellness",
        employees=[{}],
        employee_sports=[{}],
        activities=activities,
    )
    assert rows == {("E1", 15, 13, 16 * 3600, True, False)}
