"""Compute commute distances over a road network instead of in a straight line.

All employees share one office, so a single reverse shortest-path search from the office per
transport mode covers everyone. Arcs are sorted along a Z-order curve and partitioned into tiles of
equal size, so dense areas produce more tiles rather than larger ones. Each iteration runs Dijkstra's
algorithm in every tile that just received a shorter distance, taking one iteration per tile crossed.
Arcs stay bucketed throughout, and an iteration writes only improved distances that leave a tile.
"""

from __future__ import annotations

import heapq
import math
import sys
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from movemerit.functions import geo
from movemerit.functions.numbers import is_true
from movemerit.operators.commutes import km_to_office, limit_km
from movemerit.operators.keyed import union_by_name
from movemerit.operators.nearest import z_order_index, find_nearest_points
from movemerit.operators.ordering import with_row_numbers
from movemerit.operators.skew import skew_aware_join
from movemerit.policy import CYCLE, WALK, Policy
from movemerit.session import run_concurrently
from movemerit.sources.buckets import materialize_bucketed, bucketed_table
from movemerit.sources.scratch import materialize
from movemerit.sources.store import create_empty_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_Z_ORDER_BITS = 20
_TILES_PER_BUCKET = 16
_UNREACHED = 2**62
_ARRIVALS_SCHEMA = "tile long, node long, metres long, step int"
_EXITS_SCHEMA = "node long, first_tile long, last_tile long, found_in long, metres long"


def check_commutes_by_road(
    geocoded: DataFrame,
    junctions: DataFrame,
    roads: DataFrame,
    policy: Policy,
    arcs_per_tile: int = 50_000,
) -> DataFrame:
    """Return the straight-line and road distance and status for employees who walk or cycle.

    Homes and the office connect by a straight line to the nearest junction that has a road for the
    transport mode. A road is excluded if its length or access flag is missing or invalid, or if
    either endpoint is unknown. Employees without a route get ``INCONNU``, unless the straight-line
    distance already exceeds the limit.
    """
    commuters = materialize(
        geocoded.filter(F.col("transport_mode").isin(WALK, CYCLE))
        .select("employee_id", "transport_mode", "lat", "lon")
        .withColumn("place", F.struct("transport_mode", "lat", "lon"))
    )

    def compute_routes(mode: str) -> DataFrame:
        homes = commuters.filter(F.col("transport_mode") == mode)
        arcs = materialize(
            _assign_tiles(_build_reverse_arcs(roads, mode), junctions, arcs_per_tile)
        )
        route_lengths = _compute_route_lengths(homes, junctions, arcs, policy.office)
        join_key = F.struct(F.lit(mode).alias("transport_mode"), "lat", "lon")
        return materialize(route_lengths.select(join_key.alias("place"), "route_km"))

    route_jobs = {
        WALK: lambda: compute_routes(WALK),
        CYCLE: lambda: compute_routes(CYCLE),
    }
    routes = union_by_name(run_concurrently(geocoded.sparkSession, route_jobs).values())
    straight_km = geo.rounded_km(km_to_office(policy))
    road_km = F.round("route_km", 2)
    straight_status, road_status = (
        geo.commute_status(km, limit_km(policy)) for km in (straight_km, road_km)
    )
    return skew_aware_join(
        commuters, routes, "place", spread_by=["employee_id"]
    ).select(
        "employee_id",
        "transport_mode",
        straight_km.alias("straight_km"),
        road_km.cast("decimal(18,2)").alias("road_km"),
        straight_status.alias("straight_status"),
        F.when(straight_status == geo.ALERT, straight_status)
        .otherwise(road_status)
        .alias("road_status"),
    )


def compute_shortest_distances(source_nodes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Compute the shortest distance in ``metres`` from any source ``node`` to each reachable one."""
    spark = arcs.sparkSession
    tile = F.col("tile").cast("long")
    # The outgoing arcs of a high-degree node may span several tiles.
    tile_ranges = materialize(
        arcs.groupBy("node").agg(
            F.min(tile).alias("first_tile"), F.max(tile).alias("last_tile")
        )
    )
    num_tiles = (tile_ranges.agg(F.max("last_tile")).first()[0] or 0) + 1
    num_buckets = max(
        min(num_tiles, spark.sparkContext.defaultParallelism),
        num_tiles // _TILES_PER_BUCKET,
    )
    next_tile_ranges = tile_ranges.withColumnRenamed("node", "next_node")
    enriched_arcs = skew_aware_join(
        arcs.withColumn("tile", tile), next_tile_ranges, "next_node", spread_by=["node"]
    )
    bucketed_arcs = materialize_bucketed(
        enriched_arcs.repartition(num_buckets, "tile"), "tile", num_buckets
    )

    def build_arrivals(exits: DataFrame, step: int, frontier: Observation) -> DataFrame:
        return (
            exits.withColumn("tile", F.explode(F.sequence("first_tile", "last_tile")))
            .filter("tile != found_in")
            .select("tile", "node", "metres", F.lit(step).alias("step"))
            .repartition(num_buckets, "tile")
            .observe(frontier, F.collect_set("tile").alias("tiles"))
        )

    origins = source_nodes.select(
        F.col("node").cast("long"), F.lit(0).cast("long").alias("metres")
    )
    frontier = Observation()
    initial_arrivals = build_arrivals(
        origins.join(tile_ranges, "node").withColumn("found_in", F.lit(-1)), 0, frontier
    )
    with bucketed_table(
        create_empty_df(spark, _ARRIVALS_SCHEMA), "tile", num_buckets
    ) as arrivals:

        def cogroup_by_tile(predicate: Column):
            tile_arcs, tile_arrivals = (
                df.filter(predicate) for df in (bucketed_arcs, spark.table(arrivals))
            )
            return tile_arcs.groupBy("tile").cogroup(tile_arrivals.groupBy("tile"))

        initial_arrivals.write.insertInto(arrivals)
        for step in count(1):
            if not frontier.get["tiles"]:
                break
            exits = cogroup_by_tile(tile.isin(frontier.get["tiles"])).applyInArrow(
                _find_improved_exits, _EXITS_SCHEMA
            )
            frontier = Observation()
            build_arrivals(exits, step, frontier).write.insertInto(arrivals)
        distances = cogroup_by_tile(F.lit(True)).applyInArrow(
            _compute_tile_distances, "node long, metres long"
        )
    return distances.union(origins).groupBy("node").agg(F.min("metres").alias("metres"))


def _compute_route_lengths(
    homes: DataFrame, junctions: DataFrame, arcs: DataFrame, office: tuple[float, float]
) -> DataFrame:
    """Compute ``route_km`` for each home location (``lat``, ``lon``) with a route to the office."""
    endpoints = arcs.select(
        F.explode(F.array("node", "next_node")).alias("node")
    ).distinct()
    routable_junctions = materialize(
        junctions.withColumnRenamed("junction_id", "node").join(endpoints, "node")
    )
    office_lat, office_lon = (F.lit(float(degrees)) for degrees in office)
    locations = homes.select("lat", "lon").union(
        homes.sparkSession.range(1).select(office_lat, office_lon)
    )
    junction_coords = (F.col("nearest.lat"), F.col("nearest.lon"))
    link_km = geo.haversine_km((F.col("lat"), F.col("lon")), junction_coords)
    links = materialize(
        find_nearest_points(locations, routable_junctions).withColumn(
            "link_km", link_km
        )
    )

    office_link = links.filter(
        (F.col("lat") == office_lat) & (F.col("lon") == office_lon)
    )
    (office_link_km,) = office_link.agg(F.min("link_km")).first()
    nodes = routable_junctions.select("node", F.struct("lat", "lon").alias("nearest"))
    distances = compute_shortest_distances(
        nodes.join(office_link, "nearest", "left_semi"), arcs
    ).join(nodes, "node")
    junction_distances = materialize(
        distances.groupBy("nearest").agg(F.min("metres").alias("metres"))
    )
    routes = skew_aware_join(
        links, junction_distances, "nearest", "inner", spread_by=["lat", "lon"]
    )
    return routes.withColumn(
        "route_km", F.col("link_km") + F.col("metres") / 1000 + office_link_km
    )


def _build_reverse_arcs(roads: DataFrame, mode: str) -> DataFrame:
    """Build the mode's reversed graph, with an arc from ``node`` to each predecessor ``next_node``."""
    is_allowed = F.col("may_walk" if mode == WALK else "may_cycle") & (
        F.col("length_m") >= 0
    )
    valid_roads = roads.filter(
        is_allowed & (F.col("from_junction") != F.col("to_junction"))
    )
    two_way_roads = (
        valid_roads if mode == WALK else valid_roads.filter(~is_true(F.col("one_way")))
    )
    arcs = valid_roads.select("to_junction", "from_junction", "length_m").union(
        two_way_roads.select("from_junction", "to_junction", "length_m")
    )
    renamed_arcs = arcs.toDF("node", "next_node", "length_m")
    return renamed_arcs.groupBy("node", "next_node").agg(
        F.min("length_m").alias("length_m")
    )


def _assign_tiles(
    arcs: DataFrame, junctions: DataFrame, arcs_per_tile: int
) -> DataFrame:
    z_index = z_order_index(_Z_ORDER_BITS).alias("curve")
    indexed_nodes = junctions.select(F.col("junction_id").alias("node"), z_index)
    next_nodes = indexed_nodes.select(F.col("node").alias("next_node"))
    arcs = materialize(arcs)
    indexed_arcs = skew_aware_join(
        arcs, indexed_nodes, "node", "inner", spread_by=["next_node"]
    )
    valid_arcs = skew_aware_join(
        indexed_arcs,
        next_nodes,
        "next_node",
        "left_semi",
        spread_by=["node"],
        profile=arcs,
    )
    tile = F.floor((F.col("row_no") - 1) / arcs_per_tile).alias("tile")
    return with_row_numbers(valid_arcs, "curve", "node", "next_node").select(
        tile, *arcs.columns
    )


def _find_improved_exits(arcs: pa.Table, arrivals: pa.Table) -> pa.Table:
    """Return the distances to nodes in other tiles that this tile's latest arrivals improved."""
    nodes, labels = _run_tile_dijkstra(arcs, arrivals)
    tile = pc.field("tile")
    boundary_arcs = arcs.filter(
        (pc.field("first_tile") != tile) | (pc.field("last_tile") != tile)
    )
    exit_nodes, first_indices = np.unique(
        boundary_arcs["next_node"].to_numpy(), return_index=True
    )
    exit_labels = labels[nodes.searchsorted(exit_nodes)]
    exits = {
        "node": exit_nodes.astype(np.int64),
        "first_tile": boundary_arcs["first_tile"].take(first_indices),
        "last_tile": boundary_arcs["last_tile"].take(first_indices),
        "found_in": boundary_arcs["tile"].take(first_indices),
        "metres": exit_labels // 2,
    }
    return pa.table(exits).filter(pa.array(exit_labels % 2 == 1))


def _compute_tile_distances(arcs: pa.Table, arrivals: pa.Table) -> pa.Table:
    """Compute the shortest distance to each node reachable from a tile's arrivals over its arcs."""
    nodes, labels = _run_tile_dijkstra(arcs, arrivals)
    is_reachable = labels < _UNREACHED
    return pa.table({"node": nodes[is_reachable], "metres": labels[is_reachable] // 2})


def _run_tile_dijkstra(
    arcs: pa.Table, arrivals: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Run multi-source Dijkstra from a tile's arrivals and return the sorted nodes and their labels.

    A label is twice the distance in metres, plus one if only an arrival from the latest step
    achieves that distance.
    """
    node_ids = [
        column.to_numpy()
        for column in (arcs["node"], arcs["next_node"], arrivals["node"])
    ]
    nodes, node_indices = np.unique(np.concatenate(node_ids), return_inverse=True)
    tails, heads, sources = np.split(node_indices, [len(arcs), 2 * len(arcs)])
    order = tails.argsort()
    offsets = tails[order].searchsorted(np.arange(len(nodes) + 1)).tolist()
    heads = heads[order].tolist()
    weights = (2 * arcs["length_m"].to_numpy().astype(np.int64))[order].tolist()

    steps = arrivals["step"].to_numpy()
    source_labels = 2 * arrivals["metres"].to_numpy() + (steps == steps.max(initial=0))
    labels = np.full(len(nodes), _UNREACHED)
    np.minimum.at(labels, sources, source_labels)
    best_labels = labels.tolist()
    queue = sorted((best_labels[node], node) for node in np.unique(sources).tolist())
    while queue:
        label, node = heapq.heappop(queue)
        if label > best_labels[node]:
            continue
        for arc in range(offsets[node], offsets[node + 1]):
            if (candidate := label + weights[arc]) < best_labels[heads[arc]]:
                best_labels[heads[arc]] = candidate
                heapq.heappush(queue, (candidate, heads[arc]))
    return nodes, np.array(best_labels, np.int64)
