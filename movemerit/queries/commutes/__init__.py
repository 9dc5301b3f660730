"""Queries for geocoding home addresses and validating declared commutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from movemerit.operators import commutes, geocoding, reports
from movemerit.operators.addresses import match_addresses
from movemerit.operators.office_sites import find_optimal_sites
from movemerit.operators.routes import check_commutes_by_road
from movemerit.plans import commutes as commute_stage
from movemerit.queries.common import (
    GEO_TABLES,
    POLICY,
    load_address_lookup,
    build_roster_with_commutes,
    scratch_store,
)
from movemerit.sources.tables import Tables


def validate_commutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the commute stage and return each employee's stored distance and validation result."""
    store = scratch_store(Tables(spark, data_dir), "employees", *GEO_TABLES)
    commute_stage.validate_commutes(store, POLICY)
    roster_df = store.read("employees")
    return roster_df.select("employee_id", "transport_mode", *commutes.COMMUTE_COLUMNS)


def geo_alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active commutes that exceed the distance limit, for HR review."""
    return reports.geo_alert_list(build_roster_with_commutes(Tables(spark, data_dir)))


def geocode_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's home coordinates and their source (cache or gazetteer)."""
    tables = Tables(spark, data_dir)
    resolver = geocoding.make_gazetteer_resolver(tables["gazetteer"])
    employees_df = tables["employees"]
    cache_df = tables["geocode_cache"]
    geocoded_df = geocoding.enrich_with_coordinates(
        employees_df, cache_df, resolver, POLICY.geocoder
    )
    return geocoded_df.select("employee_id", "origin", "lat", "lon")


def geocode_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache unseen addresses from the HR extract and return the full cache with new entries flagged."""
    tables = Tables(spark, data_dir)
    store = scratch_store(tables, *GEO_TABLES)
    addresses_df = tables["hr_rows"].select(F.col("adresse").alias("address"))
    added_df = commute_stage.refresh_cache(store, addresses_df, POLICY.geocoder)
    new_keys_df = added_df.select("cache_key", F.lit(True).alias("is_new"))
    entries_df = geocoding.parse_cache_entries(store.read("geocode_cache"))
    return entries_df.join(new_keys_df, "cache_key", "left").fillna(False, "is_new")


def geocoder_switch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify employees whose commute validation result would change with the fallback geocoder."""
    tables = Tables(spark, data_dir)
    employees_df = tables["employees"]
    cache_df = tables["geocode_cache"]
    return commutes.compare_geocoders(employees_df, cache_df, POLICY, "fallback")


def postal_code_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commutes from postal codes for addresses that could not be geocoded."""
    tables = Tables(spark, data_dir)
    lookup_df = load_address_lookup(tables)
    gazetteer_df = tables["gazetteer"]
    return commutes.estimate_from_postal_code(
        tables["employees"], lookup_df, gazetteer_df, POLICY
    )


def address_near_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match mistyped addresses against the gazetteer."""
    tables = Tables(spark, data_dir)
    return match_addresses(tables["employees"], tables["gazetteer"])


def best_office_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current office with the site that minimizes each business unit's mean commute."""
    tables = Tables(spark, data_dir)
    return find_optimal_sites(
        geocoding.join_address_lookup(tables["employees"], load_address_lookup(tables)),
        POLICY.office,
    )


def road_commute_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and validate straight-line and road distances for each active commuter."""
    tables = Tables(spark, data_dir)
    geocoded_df = geocoding.join_address_lookup(
        tables["employees"], load_address_lookup(tables)
    )
    return check_commutes_by_road(
        geocoded_df, tables["road_junctions"], tables["roads"], POLICY
    )
