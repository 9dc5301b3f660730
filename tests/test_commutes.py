"""Test geocoding, fuzzy address matching and office site optimization."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from movemerit.operators.addresses import match_addresses
from movemerit.operators.geocoding import enrich_with_coordinates, make_service_resolver
from movemerit.operators.office_sites import KM_PER_DEGREE, find_optimal_sites
from movemerit.plans.commutes import validate_commutes
from movemerit.policy import Policy
from movemerit.queries.commutes import best_office_site
from movemerit.queries.sql import render_sql
from movemerit.sources.tables import Tables
from tests.builders import HOME_ADDRESS, collect_by_key, collect_sorted
from tests.comparison import connect_duckdb

POLICY = Policy()


@pytest.fixture
def service(tmp_path):
    """Return a fake geocoding resolver and a function that counts its calls per address."""
    call_log = tmp_path / "calls"
    call_log.touch()

    def geocode(address):
        with call_log.open("a") as log_file:
            log_file.write(f"{address}\n")
        if address == "flaky":
            raise TimeoutError
        return (43.6, 3.9) if address == "known" else None

    return make_service_resolver(geocode, 2), lambda: Counter(
        call_log.read_text().splitlines()
    )


@pytest.fixture
def people(table):
    addresses = ["known", "known", "cached", "flaky", "unknown", None]
    return table(
        "employees",
        *(
            {"employee_id": str(n), "address": address}
            for n, address in enumerate(addresses)
        ),
    )


def test_misses_are_cached_and_failures_are_retried(table, new_store, service, people):
    resolver, get_call_counts = service
    cache = table(
        "geocode_cache", {"cache_key": "primary::cached", "coords": [45.0, 3.9]}
    )
    store = new_store(employees=people, geocode_cache=cache)
    assert validate_commutes(store, POLICY, resolver) == 1
    first_run = [
        collect_sorted(store.read(name)) for name in ("employees", "geocode_cache")
    ]
    assert [row.geo_status for row in first_run[0]] == [
        "OK",
        "OK",
        "ALERTE",
        *["INCONNU"] * 3,
    ]

    validate_commutes(store, POLICY, resolver)
    assert [
        collect_sorted(store.read(name)) for name in ("employees", "geocode_cache")
    ] == first_run
    assert get_call_counts() == {"known": 1, "unknown": 1, "": 1, "flaky": 2}


def test_enrichment_calls_geocoder_once_per_uncached_address(table, service, people):
    resolver, get_call_counts = service
    cache = table("geocode_cache", {"cache_key": "primary::cached"})
    geocoded = enrich_with_coordinates(people, cache, resolver, "primary")
    for _ in range(2):
        origins = [row.origin for row in collect_sorted(geocoded)]
        assert origins == ["gazetteer", "gazetteer", "cache", "none", "none", "none"]
    assert get_call_counts() == {"known": 1, "unknown": 1, "": 1, "flaky": 1}


def test_corrupt_cache_is_rebuilt(spark, table, new_store, tmp_path):
    (tmp_path / "geocode_cache.parquet").write_text(
        "made-up bytes that are not Parquet"
    )
    store = new_store(
        employees=table("employees", {}),
        gazetteer=table("gazetteer", {}),
        geocode_cache=Tables(spark, str(tmp_path))["geocode_cache"],
    )
    validate_commutes(store, POLICY)
    assert store.read("geocode_cache").collect() == [
        (f"primary::{HOME_ADDRESS}", [43.6, 3.9])
    ]


def test_matches_addresses_with_single_edit_at_any_position(table):
    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        edits = product(splits, ["", "a", "b", "c"], (0, 1))
        return {
            head + letter + tail[n_deleted:]
            for (head, tail), letter, n_deleted in edits
        }

    rng = random.Random(1)
    known_addresses = {
        "".join(rng.choices("abc", k=size)) for size in [*range(1, 9)] * 3 + [70, 301]
    }
    input_addresses = {
        typo for text in known_addresses for typo in generate_single_edits(text)
    }
    input_addresses = (
        (input_addresses | {text[1:] + "cc" for text in input_addresses})
        - known_addresses
        - {""}
    )
    matches = match_addresses(
        table("employees", *({"address": text} for text in input_addresses)),
        table("gazetteer", *({"address": text} for text in known_addresses)),
    )
    variants = {text: generate_single_edits(text) for text in sorted(known_addresses)}
    expected = {
        text: next((address for address in variants if text in variants[address]), None)
        for text in input_addresses
    }
    assert collect_by_key(matches, "address", "matched_address") == expected


def test_very_long_address_is_compared_without_truncation(table):
    long_address = "".join(random.Random(1).choices("abc", k=40_000))
    input_addresses = {
        "one typo": f"{long_address[:-9]}z{long_address[-8:]}",
        "two typos": f"z{long_address}z",
    }
    employees = table(
        "employees", *({"address": text} for text in input_addresses.values())
    )
    matches = match_addresses(employees, table("gazetteer", {"address": long_address}))
    assert collect_by_key(matches, "address", "n_edits") == {
        input_addresses["one typo"]: 1,
        input_addresses["two typos"]: None,
    }


def test_prefers_exact_match_over_fuzzy_matches_that_sort_first(table):
    gazetteer = table(
        "gazetteer", *({"address": text} for text in ("ab", "ba", "bb", "b-b"))
    )
    matches = match_addresses(table("employees", {"address": "B.B"}), gazetteer)
    assert matches.collect() == [("B.B", 1, "b-b", 0)]


def mean_distance_km(homes, site):
    return np.hypot(*((np.array(homes) - site) * KM_PER_DEGREE).T).mean()


def assert_best_sites(sites, homes_by_unit):
    """Assert each site's mean distance is within 0.1% of the best reference candidate's.

    The candidates are the geometric median from Weiszfeld's algorithm and every home location.
    """
    assert {site.business_unit for site in sites} == homes_by_unit.keys()
    for site in sites:
        homes = np.array(homes_by_unit[site.business_unit])
        estimate = homes.mean(axis=0)
        for _ in range(500):
            weights = 1 / np.maximum(
                np.hypot(*((homes - estimate) * KM_PER_DEGREE).T), 1e-12
            )
            estimate = weights @ homes / weights.sum()
        min_mean_km = min(
            mean_distance_km(homes, candidate) for candidate in [estimate, *homes]
        )
        assert site.n_homes == len(homes)
        assert site.office_mean_km == pytest.approx(
            mean_distance_km(homes, POLICY.office)
        )
        assert site.site_mean_km == pytest.approx(
            mean_distance_km(homes, (site.site_lat, site.site_lon))
        )
        assert site.site_mean_km <= min_mean_km * 1.001


def test_best_office_site_minimizes_mean_distance(spark, data_dir):
    homes_by_unit = defaultdict(list)
    sql = f"""
        SELECT business_unit, lat, lon
        FROM employees JOIN ({render_sql("geocode_enrich")}) USING (employee_id)
        WHERE lat IS NOT NULL"""
    for unit, *coords in connect_duckdb(data_dir).sql(sql).fetchall():
        homes_by_unit[unit].append(coords)
    assert_best_sites(best_office_site(spark, data_dir).collect(), homes_by_unit)


def test_finds_optimal_sites_for_degenerate_inputs(spark):
    homes_by_unit = {
        "one place": [(43.1, 3.3)] * 7,
        "a line": [(43 + step**3 / 1000, 3.0) for step in range(8)],
        "a crowded home": [(43.0, 3.0)] * 50
        + [(43.5, 3.0 + step / 500) for step in range(49)],
        "an outlier": [(43.0, 3.0)] * 200 + [(-43.0, -177.0)],
        None: [(43.0, 3.0), (43.0 + 1e-6, 3.0)],
    }
    rows = [
        (str(n), unit, *home)
        for unit in homes_by_unit
        for n, home in enumerate(homes_by_unit[unit])
    ]
    geocoded = spark.createDataFrame(
        rows, ["employee_id", "business_unit", "lat", "lon"]
    )
    assert_best_sites(
        find_optimal_sites(geocoded, POLICY.office).collect(), homes_by_unit
    )


def test_zero_tolerance_still_returns_a_site_for_every_unit(spark):
    rng = random.Random(1)
    homes_by_unit = {
        unit: [(rng.gauss(43, 0.2), rng.gauss(3, 0.2)) for _ in range(300)]
        for unit in "ab"
    }
    rows = [
        (str(n), unit, *home)
        for unit in homes_by_unit
        for n, home in enumerate(homes_by_unit[unit])
    ]
    geocoded = spark.createDataFrame(
        rows, ["employee_id", "business_unit", "lat", "lon"]
    )
    assert_best_sites(
        find_optimal_sites(geocoded, POLICY.office, tolerance=0).collect(),
        homes_by_unit,
    )
