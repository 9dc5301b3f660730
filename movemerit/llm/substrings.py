"""Substring deduplication based on repeated paths in the corpus's De Bruijn graph.

Each k-gram of words is an edge from the node of its first ``k - 1`` words to the node of its last
``k - 1``, so a document is a walk through the graph. A *junction* is a node where walks merge,
branch, start or end. A path between two junctions has no branches: any walk that enters it
traverses all of it, so it is repeated if and only if its first edge is. Joining junctions to their
positions in documents therefore compacts all paths at once, regardless of length (Minkin, Pham and
Medvedev, "TwoPaCo", 2017).

Nodes are 64-bit hashes and can collide, so each path is verified against the source text and
counts as repeated only if the same words occur at two or more positions.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from movemerit.llm.batches import (
    Batches,
    map_arrow_batches,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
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
from movemerit.llm.hashing import sliding_reduce, hash_windows, hash_words
from movemerit.operators.skew import (
    SAMPLE_FRACTION,
    detect_hot_keys_in_sample,
    skew_aware_join,
)

# Sentinel for the node before a document's first node and after its last.
_BOUNDARY_NODE = 0
_MINIMIZER_WORDS = 8
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")

_POSITION_SCHEMA = "id long, variant int, position int"
_SEGMENT_SCHEMA = f"route long, {_POSITION_SCHEMA}, walk array<long>"
_VISIT_SCHEMA = f"{_POSITION_SCHEMA}, before long, node long, after long"
_PATH_SCHEMA = "id long, variant int, start int, stop int, path binary"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


def remove_repeated_substrings(docs: DataFrame, k: int = 35) -> DataFrame:
    """Remove every word covered by a ``k``-word sequence that occurs more than once in the corpus.

    All occurrences are removed, including the first and repeats within one document. Words are
    split on ASCII whitespace and compared without normalization. Each row is returned with the
    deduplicated ``text`` (remaining whitespace preserved), ``n_words`` (before removal),
    ``n_removed`` and the ``removed`` spans of word indices (``start`` inclusive, ``stop`` exclusive).

    A null text stays null and has no words. Duplicate rows count as repeats, and rows with a null
    or shared ``doc_id`` are each evaluated on their own text.
    """
    spans = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")
    doc_spans = settle(find_repeated_paths(docs, k).groupBy(*KEY_COLUMNS).agg(spans))
    joined = pack_columns(docs, *document_key()).join(
        doc_spans.hint("shuffle_hash"), KEY_COLUMNS, "left"
    )
    result_schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    deduplicated = map_arrow_batches(
        joined.select("row", "spans"),
        _remove_spans,
        StructType([joined.schema["row"], *result_schema]),
    )
    return unpack_columns(
        deduplicated, **{name: F.col(name) for name in result_schema.names}
    )


def find_repeated_paths(docs: DataFrame, k: int = 35) -> DataFrame:
    """Return the document key, ``start``, ``stop`` and ``path`` digest of each repeated span."""
    if k < 2:
        raise ValueError("an edge needs at least two words")
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    paths = settle(_compact_paths(settle(_visits(texts, k)), k))
    texts_with_spans = texts.join(paths.hint("shuffle_hash"), KEY_COLUMNS)
    hashed_spans = settle(map_arrow_batches(texts_with_spans, _spell, _PATH_SCHEMA))
    repeated_paths = (
        hashed_spans.groupBy("path").count().filter(F.col("count") > 1).select("path")
    )
    return skew_aware_join(
        hashed_spans,
        repeated_paths,
        "path",
        "left_semi",
        spread_by=[*KEY_COLUMNS, "start"],
    )


def _visits(texts: DataFrame, k: int) -> DataFrame:
    """Return all visits to candidate junction nodes, each with its previous and next node.

    One row per word would be several times the size of the corpus. Instead, walks are shuffled as
    segments, partitioned by a minimizer that equal nodes share, and each task drops its
    non-branching nodes. Segments with a hot minimizer skip the shuffle and keep all their visits.
    """

    def split_walks(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_size(batch["text"]):
                yield _split_by_minimizer(batch[chunk], k)

    def find_junction_visits(segments: DataFrame) -> DataFrame:
        partitioned = segments.repartition("route").sortWithinPartitions("route")
        return map_arrow_batches(partitioned, _drop_non_branching_nodes, _VISIT_SCHEMA)

    segments = map_arrow_batches(texts, split_walks, _SEGMENT_SCHEMA)
    sample = map_arrow_batches(
        texts.sample(SAMPLE_FRACTION, seed=0), split_walks, _SEGMENT_SCHEMA
    )
    is_hot_key = detect_hot_keys_in_sample(sample, "route")
    if is_hot_key is None:
        return find_junction_visits(segments)
    shifted_walks = (
        F.slice("walk", start, F.size("walk") - 2).alias(name)
        for start, name in enumerate(("before", "node", "after"), 1)
    )
    hot_visits = (
        segments.filter(is_hot_key)
        .select(
            *KEY_COLUMNS,
            "position",
            F.posexplode(F.arrays_zip(*shifted_walks)).alias("step", "visit"),
        )
        .select(
            *KEY_COLUMNS,
            (F.col("position") + F.col("step")).alias("position"),
            "visit.*",
        )
    )
    return find_junction_visits(segments.filter(~is_hot_key)).unionByName(hot_visits)


def _compact_paths(visits: DataFrame, k: int) -> DataFrame:
    """Return each document's junction-to-junction ``spans`` that start with a repeated edge."""
    edges = settle(
        visits.groupBy("node", "after").agg(
            F.count("*").alias("walks"),
            F.min("before").alias("low"),
            F.max("before").alias("high"),
        )
    )
    is_branching = (F.count("*") > 1) | (F.min("low") != F.max("high"))
    is_boundary = (F.min("low") == _BOUNDARY_NODE) | (F.min("after") == _BOUNDARY_NODE)
    junctions = (
        edges.groupBy("node")
        .agg(((F.sum("walks") > 1) & (is_branching | is_boundary)).alias("is_junction"))
        .filter("is_junction")
    )
    edge_key = F.xxhash64("node", "after").alias("edge")
    outgoing_edges = skew_aware_join(
        edges, junctions, "node", "left_semi", spread_by=["after"]
    ).select(
        edge_key,
        ((F.col("walks") > 1) & (F.col("after") != _BOUNDARY_NODE)).alias("repeated"),
    )
    edge_visits = visits.select(*KEY_COLUMNS, "position", edge_key)
    doc_junctions = (
        skew_aware_join(
            edge_visits,
            outgoing_edges,
            "edge",
            "inner",
            spread_by=[*KEY_COLUMNS, "position"],
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "repeated"))).alias("stops")
        )
    )
    spans = F.zip_with(
        "stops",
        F.slice("stops", 2, F.size("stops")),
        lambda junction, next_junction: F.when(
            junction.repeated & next_junction.isNotNull(),
            F.struct(
                junction.position.alias("start"),
                (next_junction.position + (k - 1)).alias("stop"),
            ),
        ),
    )
    return doc_junctions.select(*KEY_COLUMNS, F.array_compact(spans).alias("spans"))


def _split_by_minimizer(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Split walks where the minimizer changes. Each ``walk`` has one extra node at each end."""
    word_hashes, word_counts = hash_words(batch["text"])
    node_counts = np.where(word_counts >= k, word_counts - k + 2, 0)
    word_indices = concat_ranges(lengths_to_offsets(word_counts)[:-1], node_counts)
    positions = concat_ranges(0, node_counts)
    doc_indices = np.repeat(np.arange(len(word_counts)), node_counts)
    minimizer_width = min(_MINIMIZER_WORDS, k - 1)
    minimizers = sliding_reduce(
        hash_windows(word_hashes, minimizer_width), k - minimizer_width, np.minimum
    )[word_indices]

    padded_nodes = np.full(
        len(word_indices) + len(word_counts) + 1, _BOUNDARY_NODE, np.uint64
    )
    padded_nodes[np.arange(len(word_indices)) + doc_indices + 1] = hash_windows(
        word_hashes, k - 1
    )[word_indices]
    segment_starts = np.flatnonzero(run_starts(minimizers) | (positions == 0))
    sizes = np.diff(segment_starts, append=len(word_indices)) + 2
    walks = padded_nodes[
        concat_ranges(segment_starts + doc_indices[segment_starts], sizes)
    ]
    return pa.record_batch(
        {
            "route": minimizers[segment_starts].view(np.int64),
            **{
                name: batch[name].take(doc_indices[segment_starts])
                for name in KEY_COLUMNS
            },
            "position": positions[segment_starts].astype(np.int32),
            "walk": to_list_array(walks.view(np.int64), lengths_to_offsets(sizes)),
        }
    )


def _drop_non_branching_nodes(batches: Batches) -> Batches:
    """Drop nodes that are visited only once, or always between the same two neighbours."""
    for batch in rebatch_by_key(batches, "route"):
        walks = batch["walk"].flatten().to_numpy()
        sizes = batch["walk"].value_lengths().to_numpy()
        offsets = lengths_to_offsets(sizes)
        indices = concat_ranges(offsets[:-1] + 1, sizes - 2)
        indices = indices[np.argsort(walks[indices])]
        prev_nodes = walks[indices - 1]
        next_nodes = walks[indices + 1]
        is_first = run_starts(walks[indices])
        is_boundary = (prev_nodes == _BOUNDARY_NODE) | (next_nodes == _BOUNDARY_NODE)
        differs = run_starts(prev_nodes) | run_starts(next_nodes) | is_boundary
        is_junction = np.logical_or.reduceat(
            differs & ~is_first, np.flatnonzero(is_first)
        )
        indices = np.sort(indices[is_junction[np.cumsum(is_first) - 1]])
        row_indices = np.searchsorted(offsets, indices) - 1
        positions = (
            batch["position"].to_numpy()[row_indices]
            + indices
            - offsets[row_indices]
            - 1
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in KEY_COLUMNS},
                "position": positions.astype(np.int32),
                "before": walks[indices - 1],
                "node": walks[indices],
                "after": walks[indices + 1],
            }
        )


def _spell(batches: Batches) -> Batches:
    """Emit one row per span, with a digest of the words it covers."""
    for batch in batches:
        for chunk in slice_by_size(batch["text"]):
            rows, digests = batch[chunk], []
            for text, spans in zip(rows["text"], rows["spans"], strict=True):
                words = text.as_buffer().to_pybytes().split()
                substrings = (
                    b" ".join(words[start:stop])
                    for start, stop in _iter_span_bounds(spans)
                )
                digests += (
                    blake2b(substring, digest_size=16).digest()
                    for substring in substrings
                )
            doc_indices = np.repeat(np.arange(len(rows)), rows["spans"].value_lengths())
            starts, stops = rows["spans"].flatten().flatten()
            span_columns = {
                "start": starts,
                "stop": stops,
                "path": pa.array(digests, pa.binary()),
            }
            yield pa.record_batch(
                {name: rows[name].take(doc_indices) for name in KEY_COLUMNS}
                | span_columns
            )


def _remove_spans(batches: Batches) -> Batches:
    span_type = pa.struct({"start": pa.int32(), "stop": pa.int32()})
    for batch in batches:
        texts = batch["row"].field("text")
        types = (texts.type, pa.int64(), pa.int64(), pa.list_(span_type))
        for chunk in slice_by_size(texts):
            results = zip(
                *map(_remove_spans_from_text, texts[chunk], batch["spans"][chunk]),
                strict=True,
            )
            columns = [batch["row"][chunk], *map(pa.array, results, types)]
            yield pa.record_batch(
                columns, names=["row", "text", "n_words", "n_removed", "removed"]
            )


def _remove_spans_from_text(
    text: pa.StringScalar, spans: pa.ListScalar
) -> tuple[bytes | None, int, int, list]:
    if not text.is_valid:
        return None, 0, 0, []
    content = text.as_buffer().to_pybytes()
    if not spans.is_valid:
        return content, len(content.split()), 0, []
    merged_spans: list[tuple[int, int]] = []
    for start, stop in _iter_span_bounds(spans):
        should_merge = merged_spans and start <= merged_spans[-1][1]
        merged_spans.append((merged_spans.pop()[0] if should_merge else start, stop))
    words = _WORD_AND_SPACE_PATTERN.findall(content)
    output_parts = [content[: len(content) - len(content.lstrip())]]
    cursor = 0
    for start, stop in merged_spans:
        output_parts += words[cursor:start]
        cursor = stop
    n_removed = sum(stop - start for start, stop in merged_spans)
    return b"".join(output_parts + words[cursor:]), len(words), n_removed, merged_spans


def _iter_span_bounds(spans: pa.ListScalar) -> zip:
    return zip(
        *(bounds.to_numpy().tolist() for bounds in spans.values.flatten()), strict=True
    )
