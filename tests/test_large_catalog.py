"""Sport lookups use joins, so they scale to a large catalog."""

from datetime import datetime

import pytest

from movemerit.queries.models import learn_practice_segments, learn_sport_type
from movemerit.queries.quality import expectation_suite, label_fix_candidates
from tests.builders import collect_by_key, write_tables

SPORTS = [f"Sport {n:05d}" for n in range(10_001)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write one activity per sport; only the last has a long duration and a misspelled copy."""
    activities = [
        {"sport_type": sport, "employee_id": f"E{n % 9}"}
        for n, sport in enumerate(SPORTS)
    ]
    activities[-1]["elapsed_seconds"] = 20_000
    activities.append(
        {
            **activities[-1],
            "sport_type": "sprt 10000",
            "start_date": datetime(2026, 1, 1),
        }
    )
    return write_tables(
        tmp_path_factory.mktemp("catalog"),
        sport_catalog=[{"sport_type": sport} for sport in SPORTS],
        employees=[{"employee_id": f"E{n}"} for n in range(9)],
        activities=activities,
    )


def test_unknown_sports_are_counted_and_get_suggested_corrections(spark, folder):
    assert collect_by_key(
        expectation_suite(spark, folder), "rule_no", "n_checked", "n_bad"
    )[6] == (10_002, 1)
    suggestions_df = label_fix_candidates(spark, folder)
    assert collect_by_key(suggestions_df, "label", "suggestion", "n_edits") == {
        "sprt 10000": (SPORTS[-1], 1)
    }


def test_models_train_on_all_sports(spark, folder):
    assert [
        row.predicted_sport for row in learn_sport_type(spark, folder).collect()
    ] == SPORTS[-1:]
    segments = learn_practice_segments(spark, folder).collect()
    assert sum(row.n_activities for row in segments) == len(SPORTS)
