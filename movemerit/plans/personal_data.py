"""Handle data subject requests and remove former employees' data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.operators import privacy
from movemerit.operators.cleaning import with_postal_code
from movemerit.operators.commutes import COMMUTE_COLUMNS
from movemerit.operators.constraints import orphans
from movemerit.operators.geocoding import Resolver, extract_cached_address
from movemerit.operators.keyed import union_by_name, update_by_key
from movemerit.operators.skew import with_reliable_size_estimate
from movemerit.plans.commutes import validate_commutes
from movemerit.policy import Policy
from movemerit.session import run_concurrently
from movemerit.sources.bundles import publish_bundle
from movemerit.sources.csv_files import read_csv
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import materialize
from movemerit.sources.store import Store

PERSONAL_TABLES = ("employees", "employee_sports", "activities", "rewards")


def export(
    store: Store, requests: DataFrame, folder: str, name: str
) -> dict[str, DataFrame]:
    """Export all records of employees with an access request as a bundle of CSV tables.

    Returns the tables as read back. Employees are identified by the ``employee_id`` column;
    partitioning by it would create millions of small files and one huge file for a shared account.
    """
    ids = with_reliable_size_estimate(privacy.get_requester_ids(requests, "access"))
    records = {
        table: privacy.filter_to_people(store.read(table), ids)
        for table in PERSONAL_TABLES
    }
    records["activities"] = records["activities"].distinct()
    builders = {
        table: partial(records[table].sortWithinPartitions, "employee_id")
        for table in records
    }
    path = publish_bundle(Folder(store.spark, folder), name, lambda: builders, "csv")
    return {
        table: read_csv(store.spark, f"{path}/{table}", records[table].schema)
        for table in records
    }


def rectify(
    store: Store, requests: DataFrame, policy: Policy, resolver: Resolver | None = None
) -> None:
    """Apply each employee's latest rectification to the roster, then revalidate commutes."""
    roster = store.read("employees").drop(*COMMUTE_COLUMNS)
    corrected = update_by_key(
        roster, privacy.get_latest_rectifications(requests), "employee_id"
    )
    if "postal_code" in roster.columns:
        corrected = with_postal_code(corrected)
    store.replace("employees", corrected)
    validate_commutes(store, policy, resolver)


def erase(store: Store, employees: DataFrame) -> None:
    """Delete the given employees from every stored table that has an ``employee_id``.

    This includes quarantine and outbox tables. Addresses that no remaining employee shares are
    purged from the geocode cache. The roster is rewritten last, so after an interruption it still
    lists the employees to erase. A retry completes the job and skips tables that are already clean.
    """
    ids = with_reliable_size_estimate(employees.select("employee_id"))

    def purge_table(table: str) -> None:
        df = store.read(table)
        if "employee_id" not in df.columns:
            return
        matched_ids = (
            df.select("employee_id").distinct().join(ids, "employee_id", "left_semi")
        )
        if not matched_ids.isEmpty():
            store.replace(
                table, privacy.exclude_people(df, ids), facts=store.facts(table)
            )

    def purge_cache() -> None:
        roster = store.read("employees")
        purge_cached_addresses(
            store, materialize(privacy.find_unshared_addresses(ids, roster, roster))
        )

    rewrites = {table: partial(purge_table, table) for table in store.names()}
    purge_roster = rewrites.pop("employees", None)
    if purge_roster and "geocode_cache" in rewrites:
        rewrites["geocode_cache"] = purge_cache
    run_concurrently(store.spark, rewrites)
    if purge_roster:
        purge_roster()


def purge_cached_addresses(store: Store, addresses: DataFrame) -> None:
    """Delete the geocode cache entries for each ``address``, across all providers."""
    cache = store.read("geocode_cache")
    join_condition = extract_cached_address() == F.col("address")
    if not cache.join(addresses, join_condition, "left_semi").isEmpty():
        store.replace(
            "geocode_cache", cache.join(addresses, join_condition, "left_anti")
        )


def drop_leavers(store: Store, hr_rows: DataFrame) -> DataFrame:
    """Erase employees missing from a full HR extract and return a deletion summary for each."""
    leavers = privacy.find_leavers(store.read("employees"), hr_rows)
    child_tables = (
        store.read(name) for name in ("employee_sports", "activities", "rewards")
    )
    summary = privacy.with_personal_data_summary(
        leavers.select("employee_id", "business_unit"), *child_tables
    )
    removed = materialize(summary)
    erase(store, removed)
    return removed


def forget_leavers(store: Store) -> None:
    """After a full load, delete the reward history of employees missing from the extract.

    Employees whose row was quarantined keep their history.
    """
    source_employees = union_by_name(
        store.read(name) for name in ("employees", "employees_quarantine")
    )
    history = store.read("rewards")
    leavers = materialize(orphans(history, source_employees))
    if not leavers.isEmpty():
        store.replace("rewards", privacy.exclude_people(history, leavers))
