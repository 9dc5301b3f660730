"""Test road routing against a brute-force nearest-junction search and Dijkstra from each home."""

import heapq
import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from movemerit.operators.nearest import find_nearest_points
from movemerit.operators.routes import (
    check_commutes_by_road,
    compute_shortest_distances,
)
from movemerit.policy import CAR, CYCLE, WALK, Policy
from movemerit.queries.commutes import geocode_enrich, road_commute_distance
from movemerit.sources.tables import Tables
from tests.builders import collect_by_key

OFFICE = Policy().office
HOMES_SCHEMA = "employee_id string, transport_mode string, lat double, lon double"


def haversine_km(origin, points):
    (lat, lon), (lats, lons) = np.radians(origin), np.radians(points).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def shortest_route_km(home, mode, junctions, roads):
    coords = {row.junction_id: row[1:] for row in junctions}
    adjacency = defaultdict(list)
    for _, start, end, metres, may_walk, may_cycle, one_way in roads:
        is_valid = start != end and {start, end} <= coords.keys() and (metres or 0) >= 0
        if (
            is_valid
            and metres is not None
            and (may_walk if mode == WALK else may_cycle)
        ):
            adjacency[start].append((end, metres))
            adjacency[end] += [(start, metres)] * (mode == WALK or not one_way)
    candidates = np.array([node for node in adjacency if None not in coords[node]])
    home_km, office_km = (
        haversine_km(point, [coords[node] for node in candidates])
        for point in (home, OFFICE)
    )
    queue = [(0, node) for node in sorted(candidates[home_km == home_km.min()])]
    visited = set()
    targets = set(candidates[office_km == office_km.min()])
    while queue:
        metres, node = heapq.heappop(queue)
        if node in targets:
            return pytest.approx(
                home_km.min() + metres / 1000 + office_km.min(), abs=0.0051
            )
        if node not in visited:
            visited.add(node)
            for end, length in adjacency[node]:
                heapq.heappush(queue, (metres + length, end))
    return None


def assert_shortest_routes(result_df, homes, junctions_df, roads_df):
    network = junctions_df.collect(), roads_df.collect()
    actual = collect_by_key(result_df, "employee_id", result_df.road_km.cast("double"))
    assert actual == {
        employee_id: (
            None if lat is None else shortest_route_km((lat, lon), mode, *network)
        )
        for employee_id, mode, lat, lon in homes
        if mode in (WALK, CYCLE)
    }
    assert sum(km is not None for km in actual.values()) > len(actual) / 2


def test_company_routes_match_reference(spark, company_dir):
    tables = Tables(spark, company_dir)
    geocoded_df = tables["employees"].join(
        geocode_enrich(spark, company_dir), "employee_id"
    )
    homes = geocoded_df.select("employee_id", "transport_mode", "lat", "lon").collect()
    result_df = road_commute_distance(spark, company_dir)
    assert_shortest_routes(result_df, homes, tables["road_junctions"], tables["roads"])


def test_routes_match_reference_on_dirty_multi_tile_network_far_from_office(
    spark, table
):
    rng, grid_size = random.Random(1), 7
    coords = [
        (OFFICE[0] + 0.05 + n // grid_size * 0.02, OFFICE[1] + n % grid_size * 0.02)
        for n in range(grid_size**2)
    ]
    homes = [
        (f"{mode} {n}", mode, *point)
        for mode in (WALK, CYCLE, CAR)
        for n, point in enumerate(coords)
    ]
    homes += [
        ("off the map", CYCLE, 43.5, 3.9),
        ("far", WALK, 50.0, 3.0),
        ("lost", WALK, None, None),
    ]
    coords[9], coords[20] = (None, None), coords[21]
    junction_rows = (
        {"junction_id": n, "lat": lat, "lon": lon}
        for n, (lat, lon) in enumerate(coords)
    )
    road_rows = (
        {
            "from_junction": n,
            "to_junction": n + step,
            "length_m": rng.choice([None, -5, 0, *rng.sample(range(2300, 4000), 20)]),
            **{
                access_flag: rng.choice([None, False, *[True] * 12])
                for access_flag in ("may_walk", "may_cycle")
            },
            "one_way": rng.choice([None, False, False, True]),
        }
        for n, step in product(range(grid_size**2), (0, 1, -1, grid_size))
    )
    junctions_df = table("road_junctions", *junction_rows)
    roads_df = table("roads", *road_rows)
    result_df = check_commutes_by_road(
        spark.createDataFrame(homes, HOMES_SCHEMA), junctions_df, roads_df, Policy(), 45
    )
    assert_shortest_routes(result_df, homes, junctions_df, roads_df)
    statuses = collect_by_key(result_df, "employee_id", "road_status")
    assert [
        statuses[employee_id] for employee_id in ("off the map", "far", "lost")
    ] == ["OK", "ALERTE", "INCONNU"]


def test_finds_nearest_points_worldwide(shuffling_spark):
    def generate_points(seed):
        rng = np.random.default_rng(seed)
        cluster = rng.normal(OFFICE, 0.003, (200, 2))
        return [
            *map(
                tuple,
                np.vstack(
                    [cluster, rng.uniform((-90, -180), (90, 180), (200, 2))]
                ).tolist(),
            )
        ]

    origins = [*generate_points(1), (0.0, 179.9), (90.0, 0.0)]
    points = [*generate_points(2), (0.0, -179.9)]
    dfs = (
        shuffling_spark.createDataFrame(coords, "lat double, lon double")
        for coords in (origins, points)
    )
    actual = {
        (lat, lon): nearest for lat, lon, nearest in find_nearest_points(*dfs).collect()
    }
    assert actual == {
        origin: points[haversine_km(origin, points).argmin()] for origin in origins
    }


def test_finds_nearest_points_in_dense_cluster(spark):
    rng = np.random.default_rng(3)
    points = [*map(tuple, rng.normal(OFFICE, 0.0003, (3000, 2)).tolist())]
    std_devs = np.repeat([0.0003, 0.01, 5], 40)[:, None]
    origins = [*map(tuple, rng.normal(OFFICE, std_devs).tolist()), *points[:5]]
    dfs = (
        spark.createDataFrame(coords, "lat double, lon double")
        for coords in (origins, points)
    )
    actual = {
        (lat, lon): nearest for lat, lon, nearest in find_nearest_points(*dfs).collect()
    }
    assert actual == {
        origin: points[haversine_km(origin, points).argmin()] for origin in origins
    }


def test_tile_iterations_do_not_reshuffle_edges(spark, events):
    path_edges = [(node // 2, node, node + 1, 10) for node in range(10)]
    detour_edge = (0, 0, 8, 500)
    back_edge = (5, 9, 0, 0)
    disconnected_edge = (6, 20, 21, 1)
    edges_df = spark.createDataFrame(
        [*path_edges, detour_edge, back_edge, disconnected_edge],
        "tile long, node long, next_node long, length_m int",
    )
    with events.watching() as plan_nodes:
        distances = collect_by_key(
            compute_shortest_distances(spark.range(1).toDF("node"), edges_df),
            "node",
            "metres",
        )
    assert distances == {node: 10 * node for node in range(11)}
    scans = [node for node in plan_nodes if re.match(r"FileScan.*length_m", node)]
    assert len(scans) > 5 and all("Bucketed: true" in scan for scan in scans)
    assert not any(
        re.match(r"Exchange.*\(tile#.*ENSURE_REQUIREMENTS", node) for node in plan_nodes
    )
    assert not spark.catalog.listTables(pattern="movemerit_*")
