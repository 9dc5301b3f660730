"""Connected components of a graph given as edges from a ``high`` id to a ``low`` one.

Edges are first contracted within each partition. Components that span partitions are resolved by
the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which shorten long chains geometrically without adding edges.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movemerit.operators.skew import skew_aware_join
from movemerit.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, max_nodes_in_memory: int = 1_000_000
) -> DataFrame:
    """Map each non-root node (``high``) to its root (``low``), the minimum id in its component.

    The result is independent of partitioning, but convergence is faster when each component's edges
    are in the same partition.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _contract_edges(batches, max_nodes_in_memory)

    edges = edges.select("high", "low")
    while True:
        edges = materialize(edges.mapInArrow(contract_partition, edges.schema))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's higher neighbours to its lowest neighbour."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "low"), "low", spread_by=["high"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and its lower neighbours, to the lowest of them."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "high"), "high", spread_by=["low"]
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges using union-find.

    Flushing at ``max_nodes`` preserves connectivity and only reduces the amount of contraction.
    """
    parents: dict = {}

    def find_root(node: object) -> object:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        star_edges = pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )
        parents.clear()
        return star_edges

    for batch in batches:
        for endpoints in zip(*batch.to_pydict().values(), strict=True):
            low, high = sorted(map(find_root, endpoints))
            if low != high:
                parents[high] = low
            if len(parents) >= max_nodes:
                yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)
