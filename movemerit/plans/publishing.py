"""Publish a run's dashboard report and the datasets for each access tier."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from movemerit.operators import kpis, privacy, reports
from movemerit.operators.rewards import filter_by_run
from movemerit.operators.run_log import build_check_history
from movemerit.operators.skew import fits_broadcast
from movemerit.plans.commutes import checked_roster
from movemerit.plans.loading import may_have_duplicates
from movemerit.plans.rewards import read_snapshot
from movemerit.policy import Run
from movemerit.session import run_concurrently
from movemerit.sources.buckets import choose_bucket_count, materialize_bucketed
from movemerit.sources.bundles import (
    Builders,
    Format,
    list_complete_bundles,
    publish_bundle,
)
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store
from movemerit.sources.tables import CODEC

log = logging.getLogger(__name__)

_AGGREGATE_COLUMNS = frozenset(
    """run_id run_date job_version dq_score business_unit n_employees total_employees
    n_eligible_prime n_eligible_wellness n_both n_geo_alerts total_prime_cost total_annual_cost
    total_wellness_days""".split()
)
_PSEUDONYMOUS_COLUMNS = frozenset(
    """pseudo_id contract_type age seniority_years gross_salary transport_mode distance_km
    geo_status nb_activities eligible_prime prime_amount eligible_wellness wellness_days
    reward_category row_hash created_at""".split()
)

# Column allowlist for each access tier.
ALLOWED_COLUMNS = {
    "analyst": _AGGREGATE_COLUMNS | _PSEUDONYMOUS_COLUMNS,
    "manager": _AGGREGATE_COLUMNS,
}
MANAGER_DATASETS = ("kpi_by_bu", "kpi_global")


@dataclass(frozen=True)
class Outputs:
    """Paths for each output type under a common root folder."""

    root: str

    @property
    def reports(self) -> str:
        """Folder for report bundles."""
        return f"{self.root}/reports"

    @property
    def audit(self) -> str:
        """Folder for audit records."""
        return f"{self.root}/audit"

    @property
    def tiers(self) -> str:
        """Folder for access tier datasets."""
        return f"{self.root}/tiers"

    @property
    def exports(self) -> str:
        """Folder for access request exports."""
        return f"{self.root}/exports"

    def leftovers(self, spark: SparkSession) -> list[str]:
        """List the paths of superseded or incomplete outputs."""
        roots = (self.reports, self.audit, self.tiers, self.exports)
        return [path for root in roots for path in Folder(spark, root).leftovers()]


def publish_report(
    store: Store, run: Run, folder: str, file_format: Format = "parquet"
) -> str:
    """Publish the run's eight tables as one timestamped bundle and return its path."""

    def make_table_builders() -> Builders:
        roster = checked_roster(store, run.policy)
        run_log = store.read("run_log")
        sports = store.read("employee_sports")
        snapshot = read_snapshot(store, run.run_id)
        employee_details = materialize(
            reports.build_employee_details(roster, sports, snapshot, run.at.date())
        )
        return {
            "employee_report": lambda: employee_details.orderBy("employee_id"),
            "bonus_list": lambda: reports.bonus_list(employee_details),
            "wellness_list": lambda: reports.wellness_list(employee_details),
            "geo_alert_list": lambda: reports.geo_alert_list(employee_details),
            "kpi_summary": lambda: reports.build_kpi_summary(
                employee_details, run_log, run
            ),
            "activity_log": lambda: reports.activity_log(
                store.read("activities"), may_have_duplicates(store)
            ),
            "quality_check_table": lambda: build_check_history(
                filter_by_run(run_log, run.run_id)
            ),
            "run_history": lambda: reports.run_history(
                _bucket_rewards_by_employee(store), employee_details
            ),
        }

    name = _format_report_name(run.run_id, run.file_stamp)
    path = publish_bundle(
        Folder(store.spark, folder), name, make_table_builders, file_format
    )
    log.info("report published at %s", path)
    return path


def find_latest_report(spark: SparkSession, folder: str, run_id: str) -> str | None:
    """Return the path of the run's latest complete report, or None if there is none."""
    names = list_complete_bundles(
        Folder(spark, folder), _format_report_name(run_id, "????????_??????")
    )
    return f"{folder}/{names[-1]}" if names else None


def build_shared_datasets(
    store: Store, run: Run, salt: str = "", rewards: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the four datasets shared outside HR. ``rewards`` is a copy of the stored table."""
    rewards = store.read("rewards") if rewards is None else rewards
    employees = store.read("employees")
    roster = checked_roster(store, run.policy)
    return {
        "employees_pseudo": privacy.pseudonymize_roster(roster, run.at.date(), salt),
        "rewards_pseudo": privacy.pseudonymize_rewards(rewards, employees, salt),
        "kpi_by_bu": kpis.compute_kpis_by_business_unit(rewards, employees),
        "kpi_global": kpis.compute_company_kpis(rewards, store.read("run_log")),
    }


def create_views(store: Store, run: Run, salt: str = "") -> None:
    """Register each shared dataset as a temporary view for ``spark.sql``."""
    for name, dataset in build_shared_datasets(store, run, salt).items():
        dataset.createOrReplaceTempView(name)


def publish_tiers(store: Store, run: Run, folder: str, salt: str = "") -> None:
    """Publish plain Parquet at ``<folder>/<tier>/<dataset>`` for storage-level access control.

    Managers get copies of the analysts' aggregates, so both always see the same figures.
    """
    tiers_folder = Folder(store.spark, folder)
    read_parquet = store.spark.read.parquet
    publish_tier(
        tiers_folder,
        "analyst",
        build_shared_datasets(store, run, salt, _bucket_rewards_by_employee(store)),
    )
    aggregates = {
        name: read_parquet(tiers_folder.child(f"analyst/{name}"))
        for name in MANAGER_DATASETS
    }
    publish_tier(tiers_folder, "manager", aggregates)


def publish_tier(
    tiers_folder: Folder, tier: str, datasets: Mapping[str, DataFrame]
) -> None:
    """Replace a tier's datasets. Nothing is written if any column is outside its allowlist.

    New datasets are staged outside the tier's folder, and previous versions are moved out of it.
    """
    for name, dataset in datasets.items():
        if disallowed_columns := sorted(set(dataset.columns) - ALLOWED_COLUMNS[tier]):
            raise PermissionError(
                f"{name} would show {disallowed_columns} to the {tier} tier"
            )
    with tiers_folder.staging() as staging_dir:
        writes = {
            name: partial(
                dataset.write.parquet,
                tiers_folder.child(f"{staging_dir}/{name}"),
                compression=CODEC,
            )
            for name, dataset in datasets.items()
        }
        run_concurrently(tiers_folder.spark, writes)
        for name in datasets:
            tiers_folder.swap_in(f"{staging_dir}/{name}", f"{tier}/{name}")


def read_published_tiers(
    spark: SparkSession, folder: str
) -> dict[tuple[str, str], DataFrame]:
    """Read the datasets published for dashboards, keyed by tier and dataset name."""
    tiers_folder = Folder(spark, folder)
    names = [
        name for tier in ALLOWED_COLUMNS for name in tiers_folder.names(f"{tier}/*")
    ]
    return {
        tuple(name.split("/")): spark.read.parquet(tiers_folder.child(name))
        for name in names
    }


def _bucket_rewards_by_employee(store: Store) -> DataFrame:
    """Return all runs' rewards, bucketed to avoid a shuffle if the roster cannot be broadcast."""
    rewards = store.read("rewards")
    if fits_broadcast(store.read("employees")):
        return rewards
    return materialize_bucketed(
        rewards, "employee_id", choose_bucket_count(store.spark, rewards.count())
    )


def _format_report_name(run_id: str, timestamp: str) -> str:
    return f"report_{quote(run_id, safe='')}_{timestamp}"
