"""Rewards stage: write one snapshot per run. A rerun overwrites only its own snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from movemerit.operators.activities import count_activities
from movemerit.operators.commutes import validate_distances
from movemerit.operators.kpis import kpi_aggregates
from movemerit.operators.rewards import (
    filter_qualifying_activities,
    build_rewards_snapshot,
    build_reward_inputs,
)
from movemerit.plans.commutes import checked_roster
from movemerit.plans.loading import may_have_duplicates
from movemerit.policy import Run
from movemerit.session import run_concurrently
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store

log = logging.getLogger(__name__)


def compute_rewards(store: Store, run: Run) -> dict[str, Any]:
    """Write the run's rewards snapshot and return its KPIs."""
    return _store_snapshot(store, _inputs(store, run), run)


def reprocess(store: Store, runs: Sequence[Run]) -> dict[str, dict[str, Any]]:
    """Write a snapshot for each run under its own policy and return the KPIs by run id.

    Runs with the same activity window, office and geocoder share one materialized input.
    """
    inputs_cache: dict[tuple, DataFrame] = {}
    write_tasks = {}
    for run in runs:
        policy = run.policy
        cache_key = (run.at, policy.trailing_months, policy.office, policy.geocoder)
        if cache_key not in inputs_cache:
            inputs_cache[cache_key] = materialize(_inputs(store, run))
        write_tasks[run.run_id] = partial(
            _store_snapshot, store, inputs_cache[cache_key], run
        )
    return run_concurrently(store.spark, write_tasks)


def read_snapshot(store: Store, run_id: str) -> DataFrame:
    """Read the stored rewards for one run."""
    return store.read_slice("rewards", "run_id", run_id)


def _inputs(store: Store, run: Run) -> DataFrame:
    counts_df = count_activities(
        filter_qualifying_activities(store.read("activities"), run),
        may_have_duplicates(store),
    )
    roster_df = checked_roster(store, run.policy)
    employees_df = roster_df.select(
        "employee_id", "gross_salary", "transport_mode", "distance_km"
    )
    return build_reward_inputs(employees_df, store.read("employee_sports"), counts_df)


def _store_snapshot(store: Store, inputs: DataFrame, run: Run) -> dict[str, Any]:
    snapshot_df = build_rewards_snapshot(validate_distances(inputs, run.policy), run)
    kpis = store.replace_slice(
        "rewards", "run_id", run.run_id, snapshot_df, *kpi_aggregates()
    )
    pct_per_employee = 100 / max(kpis["n_employees"], 1)
    log.info(
        "run %s: %d bonuses (%.1f %%) costing %s EUR, %d wellness awards (%.1f %%), %d alerts",
        run.run_id,
        kpis["n_prime"],
        kpis["n_prime"] * pct_per_employee,
        kpis["total_cost_eur"],
        kpis["n_wellness"],
        kpis["n_wellness"] * pct_per_employee,
        kpis["n_geo_alerts"],
    )
    return kpis
