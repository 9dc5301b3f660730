"""Handle data skew, where a hot key such as a shared gym terminal accounts for most of the rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.sources.scratch import materialize

SAMPLE_FRACTION = 0.01

_ROWS_PER_CHAIN = 200_000
_SALTS_PER_PARTITION = 4
_FORCE_BROADCAST_BYTES = 1 << 20
_SPLIT_BYTES = 128 << 20
_SALT_COLUMN = "_salt"


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: Sequence[Column | str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension``, salting hot keys. Supports inner, left, semi and anti joins.

    A dimension within the session's broadcast threshold needs no shuffle, so skew does not matter.
    Otherwise, fact rows with a hot key are salted by ``spread_by``, and only those keys' dimension
    rows are replicated. To distribute identical rows, use ``spark_partition_id``, which unlike
    ``rand`` gives a retried task the same salts. ``profile`` is a cheaper DataFrame with the same
    keys to sample for hot keys, such as the scan that ``facts`` was derived from.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, key, how)
    is_hot_key = detect_hot_keys(facts if profile is None else profile, key)
    if is_hot_key is None:
        return facts.join(dimension, key, how)
    num_salts = F.when(
        is_hot_key, _SALTS_PER_PARTITION * get_shuffle_partitions(facts)
    ).otherwise(1)
    salted_facts = facts.withColumn(_SALT_COLUMN, F.pmod(F.hash(*spread_by), num_salts))
    replicated_dimension = dimension.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def transform_by_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a chain of per-key aggregations and joins to the rows with a non-null key.

    The chain must never combine different keys. Regular keys are shuffled once, and the whole chain
    then runs within each partition. Hot keys are processed separately, so each step pre-aggregates
    and shuffles on its own finer-grained columns; ``hot_transform`` replaces ``transform`` for them.

    Each step holds its partition in memory at many times its shuffle size, so the partition count
    is based on the row count rather than left to Spark's size-based coalescing. A key that would
    fill half of such a partition is treated as hot, regardless of its share of all rows.
    """
    keyed_df = rows.filter(F.col(key).isNotNull())
    hot_transform = hot_transform or transform
    hot_threshold = SAMPLE_FRACTION * _ROWS_PER_CHAIN / 2
    sample_size, is_hot_key = _profile_key_sample(
        _sample_keys(keyed_df, key), key, always_hot=hot_threshold
    )
    num_partitions = math.ceil(sample_size / SAMPLE_FRACTION / _ROWS_PER_CHAIN)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    partition_args = (
        (max(num_partitions, num_cores), key) if num_partitions > 1 else (key,)
    )
    if is_hot_key is None:
        return transform(keyed_df.repartition(*partition_args))
    return transform(
        keyed_df.filter(~is_hot_key).repartition(*partition_args)
    ).unionByName(hot_transform(keyed_df.filter(is_hot_key)))


def detect_hot_keys(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate for keys that would each fill half a shuffle partition, or ``None`` if none do.

    The predicate is estimated from a sample. It only affects partitioning, never results.
    """
    return detect_hot_keys_in_sample(_sample_keys(rows, key), key)


def detect_hot_keys_in_sample(sample: DataFrame, key: str) -> Column | None:
    """Detect hot keys as ``detect_hot_keys`` does, using a sample provided by the caller.

    At most two keys per shuffle partition can reach the threshold, so all of them are collected.
    """
    return _profile_key_sample(sample, key)[1]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def join_small_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: Sequence[Column | str],
) -> DataFrame:
    """Join a dimension that typically has only a few keys, all hot, such as the sport catalog.

    Dimensions up to 1 MiB are broadcast even if automatic broadcast joins are disabled. Larger ones
    fall back to ``skew_aware_join``.
    """
    if _estimate_size_bytes(dimension) <= _FORCE_BROADCAST_BYTES:
        return facts.join(F.broadcast(dimension), key, how)
    return skew_aware_join(facts, dimension, key, how, spread_by=spread_by)


def repartition_if_small(table: DataFrame, key: str) -> DataFrame:
    """Repartition a small stored table across all cores for compute-heavy processing.

    A few files of several megabytes would otherwise use only a few tasks. Larger tables are
    returned unchanged.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    is_small = (
        4 * _FORCE_BROADCAST_BYTES
        < _estimate_size_bytes(table)
        < num_cores * _SPLIT_BYTES
    )
    return (
        table.repartition(num_cores, key)
        if is_small and len(table.inputFiles()) < num_cores
        else table
    )


def with_reliable_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for an accurate size estimate, unless it can already be broadcast.

    Spark greatly overestimates sizes after a join or aggregation. Materializing the result lets a
    later join broadcast it if it is actually small.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def _sample_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key).sample(SAMPLE_FRACTION, seed=0)


def _profile_key_sample(
    sample: DataFrame, key: str, always_hot: float = math.inf
) -> tuple[int, Column | None]:
    """Return the sample size and a hot key predicate, which is ``None`` if no key is hot.

    Keys with at least ``always_hot`` sampled rows are hot regardless of their share of the sample.
    """
    top_n = 2 * get_shuffle_partitions(sample)
    key_counts = sample.select(F.xxhash64(key).alias("digest")).rollup("digest").count()
    top_counts = key_counts.orderBy(F.desc("count")).take(top_n + 1)
    sample_size = top_counts[0]["count"] if top_counts else 0
    hot_threshold = max(min(sample_size / top_n, always_hot), 2)
    if len(top_counts) > top_n and top_counts[-1]["count"] >= hot_threshold:
        top_counts = key_counts.filter(F.col("count") >= hot_threshold).collect()
    hot_hashes = [
        f"{row.digest}L"
        for row in top_counts
        if row.digest is not None and row["count"] >= hot_threshold
    ]
    return sample_size, (
        F.expr(f"xxhash64(`{key}`) IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else None
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
