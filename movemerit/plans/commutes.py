"""Commute stage: refresh the geocode cache and store each employee's commute status."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.functions.benefits import is_bonus_rejected
from movemerit.operators import geocoding
from movemerit.operators.commutes import check_commutes
from movemerit.operators.geocoding import Resolver
from movemerit.policy import Policy
from movemerit.sources.store import Store

log = logging.getLogger(__name__)


def refresh_cache(
    store: Store, employees: DataFrame, provider: str, resolver: Resolver | None = None
) -> DataFrame:
    """Geocode uncached employee addresses, cache the results and return the new entries.

    The resolver defaults to the stored gazetteer. A missing or unreadable cache is rebuilt, since
    every address in it can be geocoded again.
    """
    resolver = resolver or geocoding.make_gazetteer_resolver(store.read("gazetteer"))
    cache = store.read("geocode_cache")
    try:
        entries = geocoding.build_new_cache_entries(
            employees, cache, resolver, provider
        )
        metrics = store.append("geocode_cache", entries)
    except (Py4JJavaError, PySparkException):
        if not _is_corrupt(cache):
            raise
        log.warning("the geocode cache cannot be read; starting a new one")
        entries = geocoding.build_new_cache_entries(
            employees, cache.limit(0), resolver, provider
        )
        metrics = store.replace("geocode_cache", entries)
    log.info("geocode cache: %d addresses looked up", metrics["rows"])
    return store.last_written("geocode_cache")


def validate_commutes(
    store: Store, policy: Policy, resolver: Resolver | None = None
) -> int:
    """Store each employee's distance, status and reason, and return the number of alerts.

    Statuses are computed from the persisted cache, so a retry does not repeat any lookups.
    """
    employees = store.read("employees")
    refresh_cache(store, employees, policy.geocoder, resolver)
    coordinates = geocoding.get_cached_coordinates(
        store.read("geocode_cache"), policy.geocoder
    )
    alert_count = F.count_if(is_bonus_rejected(F.col("geo_status"))).alias("alerts")
    checked = check_commutes(employees, coordinates, policy)
    metrics = store.replace(
        "employees", checked, alert_count, facts=_get_commute_policy_params(policy)
    )
    log.info(
        "commutes: %d alerts among %d employees", metrics["alerts"], metrics["rows"]
    )
    return metrics["alerts"]


def checked_roster(store: Store, policy: Policy) -> DataFrame:
    """Return employees with commute statuses, reusing the stored ones if the policy matches."""
    employees = store.read("employees")
    if store.facts("employees") == _get_commute_policy_params(policy):
        return employees
    cache = store.read("geocode_cache")
    gazetteer = store.read("gazetteer")
    coordinates = geocoding.build_address_lookup(cache, gazetteer, policy.geocoder)
    return check_commutes(employees, coordinates, policy)


def _get_commute_policy_params(policy: Policy) -> dict[str, object]:
    """Return the policy parameters that affect commute validation."""
    limits = [policy.walk_limit_km, policy.cycle_limit_km]
    return {
        "office": list(policy.office),
        "geocoder": policy.geocoder,
        "limits_km": limits,
    }


def _is_corrupt(df: DataFrame) -> bool:
    try:
        df.write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException) as error:
        return "FAILED_READ_FILE" in str(error)
    return False
