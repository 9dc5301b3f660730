"""Run constants and input helpers shared by the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from movemerit.operators.activities import count_activities
from movemerit.operators.commutes import check_commutes
from movemerit.operators.geocoding import build_address_lookup
from movemerit.operators.rewards import filter_by_run, build_reward_inputs
from movemerit.policy import Policy, Run
from movemerit.sources.scratch import create_scratch_dir
from movemerit.sources.store import Store
from movemerit.sources.tables import Tables

NOW = datetime(2026, 2, 28, 2)
TODAY = NOW.date()
POLICY = Policy()

CURRENT_RUN = Run.starting(NOW)
# The latest run in the stored rewards, evaluated as of NOW.
LAST_RUN = Run("20260101020000", NOW)

PEOPLE_TABLES = ("employees", "employee_sports", "activities")
GEO_TABLES = ("geocode_cache", "gazetteer")


def scratch_store(tables: Tables, *table_names: str) -> Store:
    """Create a scratch store seeded with the given tables."""
    return Store(
        tables.spark, create_scratch_dir(tables.spark), tables.pick(*table_names)
    )


def load_address_lookup(tables: Tables) -> DataFrame:
    """Build the address lookup from the geocode cache and the gazetteer."""
    return build_address_lookup(
        tables["geocode_cache"], tables["gazetteer"], POLICY.geocoder
    )


def build_roster_with_commutes(tables: Tables) -> DataFrame:
    """Return employees with their commute validation results."""
    return check_commutes(tables["employees"], load_address_lookup(tables), POLICY)


def build_current_inputs(tables: Tables, roster_df: DataFrame) -> DataFrame:
    """Enrich the roster with declared sports and activity counts."""
    return build_reward_inputs(
        roster_df, tables["employee_sports"], count_activities(tables["activities"])
    )


def get_latest_snapshot(tables: Tables) -> DataFrame:
    """Return the rewards snapshot of the latest stored run."""
    return filter_by_run(tables["rewards"], LAST_RUN.run_id)
