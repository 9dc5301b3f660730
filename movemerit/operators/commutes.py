"""Validation of declared commutes against the distance from home to the office."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions import geo
from movemerit.functions.benefits import earns_bonus
from movemerit.functions.numbers import zero_if_null
from movemerit.operators.cleaning import with_postal_code
from movemerit.operators.geocoding import get_cached_coordinates, join_address_lookup
from movemerit.operators.skew import skew_aware_join, with_reliable_size_estimate
from movemerit.policy import Policy

COMMUTE_COLUMNS = ("distance_km", "geo_status", "geo_reason")


def km_to_office(policy: Policy) -> Column:
    """Return the unrounded haversine distance from the lat and lon columns to the office."""
    return geo.haversine_km((F.col("lat"), F.col("lon")), policy.office)


def limit_km(policy: Policy) -> Column:
    """Return the policy's distance limit for each row's transport_mode."""
    return geo.distance_limit(
        F.col("transport_mode"), policy.walk_limit_km, policy.cycle_limit_km
    )


def check_commutes(
    employees: DataFrame, address_lookup: DataFrame, policy: Policy
) -> DataFrame:
    """Set distance_km, geo_status and geo_reason on every employee, preserving other columns."""
    distance = geo.rounded_km(km_to_office(policy))
    geocoded = join_address_lookup(employees, address_lookup).withColumn(
        "distance_km", distance
    )
    return validate_distances(geocoded.drop("lat", "lon"), policy)


def validate_distances(employees: DataFrame, policy: Policy) -> DataFrame:
    """Set geo_status and geo_reason by checking distance_km against the transport_mode limit."""
    distance = F.col("distance_km")
    limit = limit_km(policy)
    validated = employees.withColumn("geo_status", geo.commute_status(distance, limit))
    return validated.withColumn(
        "geo_reason", geo.commute_reason(F.col("geo_status"), distance, limit)
    )


def compare_geocoders(
    employees: DataFrame, cache: DataFrame, policy: Policy, alternate_provider: str
) -> DataFrame:
    """Compare commute statuses under the policy's geocoder and an alternate provider.

    Only addresses cached for both providers are included. Distance and status columns are suffixed
    with the provider name, and ``bonus_effect`` shows how switching would affect eligibility.
    """
    providers = (policy.geocoder, alternate_provider)
    current, alternate = (
        get_cached_coordinates(cache, name).select(
            "address", geo.rounded_km(km_to_office(policy)).alias(f"km_{name}")
        )
        for name in providers
    )
    distances = with_reliable_size_estimate(
        current.join(alternate, "address").withColumn("in_both", F.lit(True))
    )
    statuses = {
        f"status_{name}": geo.commute_status(F.col(f"km_{name}"), limit_km(policy))
        for name in providers
    }
    eligible_before, eligible_after = map(earns_bonus, statuses.values())
    effect = (
        F.when(eligible_before == eligible_after, "none")
        .when(eligible_before, "lost")
        .otherwise("gained")
    )
    return (
        join_address_lookup(employees, distances)
        .filter("in_both")
        .withColumns({**statuses, "bonus_effect": effect})
        .select(
            "employee_id",
            *(f"km_{name}" for name in providers),
            *statuses,
            "bonus_effect",
        )
    )


def estimate_from_postal_code(
    employees: DataFrame,
    address_lookup: DataFrame,
    gazetteer: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Estimate the commute from the postal code centroid for addresses without coordinates."""
    centroids = (
        with_postal_code(
            gazetteer.filter(geo.is_valid_position(F.col("lat"), F.col("lon")))
        )
        .groupBy("postal_code")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
        )
    )
    enriched = with_postal_code(employees)
    unresolved = (
        join_address_lookup(enriched, address_lookup)
        .filter(F.col("lat").isNull())
        .drop("lat", "lon")
    )
    status = geo.commute_status(geo.rounded_km(F.col("distance_km")), limit_km(policy))
    return (
        skew_aware_join(
            unresolved,
            with_reliable_size_estimate(centroids),
            "postal_code",
            spread_by=["employee_id"],
            profile=enriched,
        )
        .withColumns(
            {"n_points": zero_if_null("n_points"), "distance_km": km_to_office(policy)}
        )
        .select(
            "employee_id",
            "postal_code",
            "n_points",
            "distance_km",
            status.alias("geo_status"),
        )
    )
