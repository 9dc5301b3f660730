"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

A bucket may hold a third of the corpus, so candidate pairs are never materialized:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket's *pivot* is the member with the largest total bucket size. Buckets with the same
   pivot form a *candidate group*, so a cluster of duplicates is compared once, not once per band.
3. Each group is hash-partitioned into blocks of bounded size. Each block plus the pivot is compared
   on full shingle sets, yielding a spanning forest of the similarity graph. This resolves most
   groups.
4. In larger groups, members not yet connected to the pivot are compared with all other blocks,
   unless too many of their shingles are unique to them. This ensures no candidate is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from movemerit.llm.batches import (
    Batches,
    map_arrow_batches,
    to_list_array,
    lengths_to_offsets,
    run_bounds,
    slice_by_size,
    rebatch_by_key,
)
from movemerit.llm.frames import (
    KEY_COLUMNS,
    document_key,
    pack_columns,
    settle,
    unpack_columns,
    text_or_empty,
)
from movemerit.llm.superminhash import (
    band_keys,
    rows_per_band,
    shingle_sets,
    compute_signatures,
)
from movemerit.operators.components import connected_components
from movemerit.operators.ordering import get_top_n_per_key
from movemerit.operators.skew import skew_aware_join

_SKETCH_SCHEMA = (
    "id long, variant int, n_shingles long, content binary, buckets array<long>"
)
# Documents with more shingles than this use proportionally more of a block's capacity.
_TYPICAL_SHINGLE_COUNT = 1024
_MATRIX_COLUMNS = 2048
_EDGES_PER_TASK = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at ``similarity`` shares no bucket.
    ``block_size`` is the number of documents compared at once, which bounds memory per task.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    slots: int = 192
    miss_rate: float = 1e-6
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    def reached(self, intersection: Column | np.ndarray, union: Column | np.ndarray):
        """Check whether Jaccard similarity meets the threshold, using integers so ties are exact."""
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the lowest connected id) and ``kept`` per ``doc_id``.

    Documents are matched on the Jaccard similarity of their shingle sets. Null and blank texts have
    no shingles and never match. Rows with the same id are treated as one document, using the text
    with the lowest hash if they differ. Rows with a null id are excluded.
    """
    return _groups(docs, config).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``group_near_duplicates``, plus all rows with a null id."""
    canonical_keys = settle(
        _groups(docs, config).filter("id = component_id").select(*KEY_COLUMNS)
    )
    docs_with_id = pack_columns(
        docs.filter(F.col("doc_id").isNotNull()), *document_key()
    )
    deduplicated = docs_with_id.join(
        canonical_keys.hint("shuffle_hash"), KEY_COLUMNS, "left_semi"
    ).dropDuplicates(KEY_COLUMNS)
    return unpack_columns(deduplicated).union(docs.filter(F.col("doc_id").isNull()))


def _groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        *document_key(), text_or_empty().alias("text")
    )
    sketches = settle(
        get_top_n_per_key(
            _compute_sketches(texts, config), ["id"], ["variant", "content"]
        )
    )
    representatives = settle(
        get_top_n_per_key(sketches.filter("n_shingles > 0"), ["content"], ["id"])
    )
    groups = settle(_build_candidate_groups(representatives, config))
    members = texts.join(
        groups.select(*KEY_COLUMNS).hint("shuffle_hash"), KEY_COLUMNS, "left_semi"
    )
    doc_shingles = settle(
        _compute_shingle_sets(members.dropDuplicates(KEY_COLUMNS), config)
    )

    block_counts = settle(
        groups.groupBy("pivot").agg(F.ceil(F.sum("room")).alias("blocks"))
    )
    sized_groups = skew_aware_join(
        groups, block_counts, "pivot", "inner", spread_by=["id"]
    )
    roots = _union_find(
        _verify_candidates(
            _assign_intra_block_tiles(sized_groups), doc_shingles, config
        )
    )
    if not block_counts.filter("blocks > 1").isEmpty():
        tiles = _assign_cross_block_tiles(
            sized_groups.filter("blocks > 1"), roots, doc_shingles, config
        )
        roots = _union_find(
            roots.unionByName(_verify_candidates(tiles, doc_shingles, config))
        )

    components = _with_root(representatives, roots, "id", "root").select(
        "content", "root"
    )
    docs_with_roots = skew_aware_join(
        sketches.drop("buckets"), components, "content", spread_by=["id"]
    )
    return docs_with_roots.withColumn("component_id", F.coalesce("root", "id"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set digest (``content``) and LSH ``buckets``."""
    band_size = rows_per_band(config.slots, config.similarity, config.miss_rate)

    def sketch_batches(batches: Batches) -> Batches:
        for keys, doc_shingles in _iter_shingle_sets(batches, config):
            buckets = band_keys(
                compute_signatures(doc_shingles, config.slots), band_size
            )
            sketch_cols = {
                "n_shingles": pa.array(map(len, doc_shingles), pa.int64()),
                "content": pa.array(map(xxh3_128_digest, doc_shingles), pa.binary()),
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(doc_shingles) + 1) * buckets.shape[1]
                ),
            }
            yield pa.record_batch(keys | sketch_cols)

    return map_arrow_batches(texts, sketch_batches, _SKETCH_SCHEMA)


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Batches) -> Batches:
        for keys, doc_shingles in _iter_shingle_sets(batches, config):
            shingle_lists = to_list_array(
                np.concatenate(doc_shingles).view(np.int64),
                lengths_to_offsets(list(map(len, doc_shingles))),
            )
            yield pa.record_batch({"id": keys["id"], "shingles": shingle_lists})

    return map_arrow_batches(texts, shingle_batches, "id long, shingles array<long>")


def _iter_shingle_sets(
    batches: Batches, config: SimilarityConfig
) -> Iterator[tuple[dict, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in slice_by_size(batch["text"]):
            keys = {name: batch[name][row_slice] for name in KEY_COLUMNS}
            yield keys, shingle_sets(batch["text"][row_slice], config.shingle_words)


def _build_candidate_groups(
    representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Group bucket members by ``pivot``, with the fraction of a block each one uses (``room``)."""
    entries = representatives.select("id", F.explode("buckets").alias("bucket"))
    bucket_sizes = settle(entries.groupBy("bucket").count().filter(F.col("count") > 1))
    collisions = settle(
        skew_aware_join(
            entries, bucket_sizes, "bucket", "inner", spread_by=["id"]
        ).select(
            "id",
            "bucket",
            F.sum("count").over(Window.partitionBy("id")).alias("company"),
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(F.struct("company", "id"))["id"].alias("pivot")
    )
    members = skew_aware_join(
        collisions, pivots, "bucket", "inner", spread_by=["id"]
    ).select("pivot", "id")
    block_fraction = (
        F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1))
        / config.block_size
    )
    return members.distinct().join(
        representatives.select(
            *KEY_COLUMNS, "n_shingles", block_fraction.alias("room")
        ),
        "id",
    )


def _assign_intra_block_tiles(groups: DataFrame) -> DataFrame:
    """Assign each member to its block's tile and replicate the pivot to every tile in its group."""
    member_block = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("id") == F.col("pivot"), all_blocks).otherwise(member_block)
    tiles = F.transform(blocks, lambda block: F.xxhash64("pivot", block))
    return groups.select("id", tiles.alias("tiles"))


def _assign_cross_block_tiles(
    groups: DataFrame,
    roots: DataFrame,
    doc_shingles: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Assign tiles that compare each member not connected to its pivot with all other members."""
    members_with_roots = settle(_with_root(groups, roots, "id", "root"))
    pivot_roots = members_with_roots.filter("id = pivot").select(
        "pivot", F.col("root").alias("home")
    )
    unique_shingle_counts = (
        doc_shingles.join(members_with_roots, "id", "left_semi")
        .select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    members = settle(
        skew_aware_join(
            members_with_roots, pivot_roots, "pivot", "inner", spread_by=["id"]
        )
        .join(unique_shingle_counts, "id", "left")
        .filter(config.reached(max_overlap, F.col("n_shingles")))
        .select(
            "pivot", "id", "room", (F.col("root") != F.col("home")).alias("is_stray")
        )
    )
    is_unmatched = F.col("is_stray")
    unmatched_blocks = F.col("stray_blocks")
    matched_blocks = F.col("settled_blocks")
    block_counts = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(is_unmatched, F.col("room")).otherwise(0))).alias(
            "stray_blocks"
        ),
        F.ceil(F.sum(F.when(is_unmatched, 0).otherwise(F.col("room")))).alias(
            "settled_blocks"
        ),
    )
    id_hash = F.xxhash64("id")
    block = F.when(is_unmatched, F.pmod(id_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(id_hash, matched_blocks)
    )
    target_blocks = F.sequence(
        F.lit(0),
        F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
            unmatched_blocks
        )
        - 1,
    )
    tiles = F.transform(
        target_blocks,
        lambda target: F.xxhash64(
            "pivot", F.least(block, target), F.greatest(block, target)
        ),
    )
    unresolved_groups = skew_aware_join(
        members,
        settle(block_counts.filter(unmatched_blocks > 0)),
        "pivot",
        "inner",
        spread_by=["id"],
    )
    return unresolved_groups.select("id", tiles.alias("tiles"))


def _verify_candidates(
    assignments: DataFrame, doc_shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from a ``high`` id to a ``low`` id that connect similar documents in each tile."""

    def compare_tiles(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "tile"):
            ids = batch["id"].to_numpy()
            shingles = batch["shingles"].flatten().to_numpy()
            offsets = lengths_to_offsets(batch["shingles"].value_lengths().to_numpy())
            root_ids = ids.copy()
            for start, end in pairwise(run_bounds(batch["tile"].to_numpy())):
                sizes = np.diff(offsets[start : end + 1])
                overlaps = _count_overlaps(
                    shingles[offsets[start] : offsets[end]], sizes
                )
                root_ids[start:end] = ids[
                    start + _label_components(overlaps, sizes, config)
                ]
            yield pa.record_batch(
                {"high": ids[ids != root_ids], "low": root_ids[ids != root_ids]}
            )

    tile_members = assignments.join(doc_shingles, "id").select(
        F.explode("tiles").alias("tile"), "id", "shingles"
    )
    partitioned = tile_members.repartition("tile").sortWithinPartitions("tile", "id")
    return map_arrow_batches(partitioned, compare_tiles, "high long, low long")


def _count_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets as the Gram matrix of shared shingles."""
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_bounds(shingles[order]))
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for start in range(0, len(doc_freqs), _MATRIX_COLUMNS):
        counts = doc_freqs[start : start + _MATRIX_COLUMNS]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[doc_indices[offsets[start] :][: len(columns)], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _label_components(
    overlaps: np.ndarray, sizes: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Label each set with the lowest index in its connected component."""
    labels = np.arange(len(sizes))
    unvisited = np.arange(len(sizes))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            node = frontier.pop()
            intersection = overlaps[node, unvisited].astype(np.int64)
            is_similar = config.reached(
                intersection, sizes[node] + sizes[unvisited] - intersection
            )
            labels[unvisited[is_similar]] = root
            frontier.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
    return labels


def _union_find(edges: DataFrame) -> DataFrame:
    """Find the connected components of the edges.

    Larger partitions contract more of the graph locally, so edges are coalesced up to a per-task
    limit.
    """
    edges = settle(edges)
    return connected_components(edges.coalesce(edges.count() // _EDGES_PER_TASK + 1))


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = df.join(
        roots.select(F.col("high").alias(node_col), "low"), node_col, "left"
    )
    return joined.withColumn(output_col, F.coalesce("low", node_col)).drop("low")
