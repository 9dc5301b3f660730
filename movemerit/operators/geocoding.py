"""Geocoding of home addresses, calling a resolver only for uncached addresses.

The cache maps ``provider::address`` to ``[lat, lon]``, or to null if the address was not found
(negative caching). Lookups use exact matching, and a null address is treated as an empty string.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.geo import is_valid_position
from movemerit.functions.text import empty_if_null
from movemerit.operators.skew import skew_aware_join
from movemerit.sources.scratch import materialize

_SEPARATOR = "::"

# Resolver outcomes. Failures are not cached, so they are retried on the next lookup.
FOUND = "found"
NOT_FOUND = "not_found"
FAILED = "failed"

Resolver = Callable[[DataFrame], DataFrame]
"""Takes distinct rows of ``address`` and adds ``lat``, ``lon`` and ``outcome`` to each."""


def make_gazetteer_resolver(gazetteer: DataFrame) -> Resolver:
    """Return a resolver that geocodes addresses by joining to the gazetteer."""
    lookup = gazetteer.select("address", "lat", "lon", F.lit(FOUND).alias("outcome"))
    return lambda addresses: addresses.join(lookup, "address", "left").fillna(
        NOT_FOUND, "outcome"
    )


def make_service_resolver(
    geocode: Callable[[str], tuple[float, float] | None], max_connections: int = 8
) -> Resolver:
    """Return a resolver that calls a geocoding service from at most ``max_connections`` tasks."""

    @F.udf("lat double, lon double, outcome string", useArrow=True)
    def geocode_udf(address: str) -> tuple[float | None, float | None, str]:
        try:
            coords = geocode(address)
        except Exception as error:
            logging.getLogger(__name__).warning(
                "geocoding failed: %s", type(error).__name__
            )
            return None, None, FAILED
        return (*map(float, coords), FOUND) if coords else (None, None, NOT_FOUND)

    def resolve(addresses: DataFrame) -> DataFrame:
        result = geocode_udf.asNondeterministic()("address").alias("answer")
        return (
            addresses.repartition(max_connections)
            .select("*", result)
            .select("address", "answer.*")
        )

    return resolve


def parse_cache_entries(cache: DataFrame) -> DataFrame:
    """Split each cache key into provider and address, and extract validated lat and lon."""
    key_parts = F.split("cache_key", _SEPARATOR, 2)
    coords = F.when(F.size("coords") == 2, F.col("coords"))
    return cache.withColumns(
        {
            "provider": F.when(F.size(key_parts) == 2, key_parts[0]),
            "address": F.element_at(key_parts, -1),
            **_sanitize_coordinates(F.get(coords, 0), F.get(coords, 1)),
        }
    ).drop("coords")


def extract_cached_address() -> Column:
    """Extract the address from ``cache_key`` for any provider, or null if it has no separator."""
    return F.get(F.split("cache_key", _SEPARATOR, 2), 1)


def get_cached_coordinates(cache: DataFrame, provider: str) -> DataFrame:
    """Return a provider's cached address, lat and lon, including not-found entries."""
    prefix = provider + _SEPARATOR
    entries = parse_cache_entries(cache.filter(F.col("cache_key").startswith(prefix)))
    address = F.substr("cache_key", F.lit(len(prefix) + 1))
    return entries.select(address.alias("address"), "lat", "lon")


def build_address_lookup(
    cache: DataFrame, gazetteer: DataFrame, provider: str
) -> DataFrame:
    """Build an address-to-coordinates lookup from the cache, falling back to the gazetteer.

    Cache entries take precedence, including not-found entries.
    """
    cached = get_cached_coordinates(cache, provider)
    uncached = gazetteer.join(cached, "address", "left_anti")
    sanitized = uncached.withColumns(_sanitize_coordinates(F.col("lat"), F.col("lon")))
    return cached.unionByName(sanitized.select(*cached.columns))


def find_uncached_addresses(
    employees: DataFrame, cache: DataFrame, provider: str
) -> DataFrame:
    """Return the distinct addresses with no cache entry for the provider."""
    addresses = employees.select(empty_if_null("address").alias("address")).distinct()
    return addresses.join(
        get_cached_coordinates(cache, provider), "address", "left_anti"
    )


def build_new_cache_entries(
    employees: DataFrame, cache: DataFrame, resolver: Resolver, provider: str
) -> DataFrame:
    """Resolve uncached addresses into cache rows, including not-found results but not failures."""
    results = resolver(find_uncached_addresses(employees, cache, provider))
    lat, lon = F.col("lat"), F.col("lon")
    return results.filter(F.col("outcome") != FAILED).select(
        F.concat(F.lit(provider + _SEPARATOR), "address").alias("cache_key"),
        F.when(is_valid_position(lat, lon), F.array(lat, lon)).alias("coords"),
    )


def join_address_lookup(employees: DataFrame, address_lookup: DataFrame) -> DataFrame:
    """Left join employees to the address lookup, handling skew from shared addresses."""
    keyed = employees.withColumn("_address", empty_if_null("address"))
    entries = address_lookup.withColumnRenamed("address", "_address")
    return skew_aware_join(keyed, entries, "_address", spread_by=["employee_id"]).drop(
        "_address"
    )


def enrich_with_coordinates(
    employees: DataFrame, cache: DataFrame, resolver: Resolver, provider: str
) -> DataFrame:
    """Add lat, lon and their ``origin``: cache, gazetteer (the resolver) or none.

    Results are materialized before use so that downstream retries do not call the resolver again.
    """
    results = resolver(find_uncached_addresses(employees, cache, provider))
    found = materialize(
        results.filter(F.col("outcome") == FOUND).select("address", "lat", "lon")
    )
    sanitized = found.withColumns(_sanitize_coordinates(F.col("lat"), F.col("lon")))
    resolved = sanitized.withColumn("origin", F.lit("gazetteer"))
    cached = get_cached_coordinates(cache, provider).withColumn(
        "origin", F.lit("cache")
    )
    return join_address_lookup(employees, cached.unionByName(resolved)).fillna(
        "none", "origin"
    )


def _sanitize_coordinates(lat: Column, lon: Column) -> dict[str, Column]:
    is_valid = is_valid_position(lat, lon)
    return {"lat": F.when(is_valid, lat), "lon": F.when(is_valid, lon)}
