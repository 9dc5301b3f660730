"""Row numbering and running aggregates that avoid sending a whole table or hot key to one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from movemerit.functions.numbers import array_literal, zero_if_null
from movemerit.sources.buckets import choose_bucket_count, materialize_bucketed
from movemerit.sources.scratch import checkpoint

# ``monotonically_increasing_id`` stores the row position in these low bits, the partition id above.
_POSITION_BITS = 33
_BLOCK_COLUMN = "_block"
_RANGE_COLUMN = "_range"
_KEY_COLUMN = "_key"
_SAMPLES_PER_RANGE = 200


def with_row_numbers(
    df: DataFrame, *order_by: Column | str, distinct: bool = False
) -> DataFrame:
    """Sort globally and prepend a consecutive, 1-based ``row_no``; ``distinct`` deduplicates first.

    Rows are numbered within each range partition, then offset by the earlier partitions' counts.
    The checkpoint fixes the partition boundaries, which Spark would resample for every action.
    """
    partitioned = df.repartitionByRange(*order_by)
    ordered = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*order_by)
    indexed = checkpoint(ordered.withColumn("row_no", F.monotonically_increasing_id()))
    partition_id = F.shiftright("row_no", _POSITION_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = array_literal(list(offsets), "bigint")[partition_id]
    position = F.col("row_no").bitwiseAND((1 << _POSITION_BITS) - 1)
    return indexed.select((offset + position).alias("row_no"), *df.columns)


def number_newest_first(
    df: DataFrame,
    time_col: str,
    *tiebreakers: str,
    distinct: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of a very large log by ``time_col`` descending, then by ``tiebreakers``.

    Rows are range-partitioned into one bucketed table, which saves disk by replacing the shuffle
    and checkpoint of ``with_row_numbers``. ``profile`` is a cheaper table with a similar sort key
    distribution, used to sample the range boundaries; it does not affect the result.
    """
    profile = df if profile is None else profile
    order_by = [F.desc(time_col), *tiebreakers]
    n_rows = profile.count()
    n_buckets = choose_bucket_count(df.sparkSession, n_rows)
    age = F.lit("2000-01-01").cast(df.schema[time_col].dataType) - F.col(time_col)
    sort_key = F.struct(
        F.isnull(time_col).alias("undated"), age.alias("age"), *tiebreakers
    )
    sample = profile.sample(
        min(1.0, _SAMPLES_PER_RANGE * n_buckets / max(n_rows, 1)), seed=0
    )
    sampled_keys = [
        key_json
        for (key_json,) in sample.orderBy(*order_by)
        .select(F.to_json(sort_key))
        .collect()
    ]
    bounds = (
        [sampled_keys[len(sampled_keys) * i // n_buckets] for i in range(1, n_buckets)]
        if sampled_keys
        else []
    )

    bucket_keys = _find_bucket_keys(df.sparkSession, n_buckets)
    bucket_key = array_literal(bucket_keys, "bigint")[F.col(_RANGE_COLUMN)]
    bucketed = materialize_bucketed(
        _with_range_index(df, sort_key, bounds).withColumn(_RANGE_COLUMN, bucket_key),
        _RANGE_COLUMN,
        n_buckets,
    )
    bucketed = bucketed.distinct() if distinct else bucketed
    row_counts = (
        dict(bucketed.groupBy(_RANGE_COLUMN).count().collect()) if bounds else {}
    )
    offsets = accumulate(
        (row_counts.get(key, 0) for key in bucket_keys[:-1]), initial=0
    )
    offset = array_literal(list(offsets), "bigint")[
        F.pmod(F.hash(_RANGE_COLUMN), n_buckets)
    ]
    position = F.row_number().over(Window.partitionBy(_RANGE_COLUMN).orderBy(*order_by))
    return bucketed.select((offset + position).alias("row_no"), *df.columns)


def get_top_n(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows of a total ordering, with their rank as ``seq``."""
    top_rows = (
        df.orderBy(*order_by).limit(count).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn("seq", (F.monotonically_increasing_id() + 1).cast("int"))


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows for each key.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``count``
    rows for a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= count).drop("_rank")


@dataclass(frozen=True, eq=False)
class BlockedWindow:
    """A cumulative window whose partitions are split into blocks and processed in parallel.

    Each block is combined with the prefix aggregate of its partition's earlier blocks, computed
    from one row per block. ``block`` must be non-decreasing along ``order``; ``None`` disables
    splitting. Neither ``block`` nor the ``keys`` columns may contain nulls.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column | None

    def sum_so_far(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running sum, including the current row and its ties."""
        return self._scan(
            df, values, F.sum, lambda prefix, local: zero_if_null(prefix) + local, True
        )

    def max_so_far(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running maximum, including the current row and its ties."""
        return self._scan(df, values, F.max, F.greatest, True)

    def max_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's maximum over the preceding rows; null for the first row."""
        return self._scan(df, values, F.max, F.greatest, False)

    def _scan(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        inclusive: bool,
    ) -> DataFrame:
        partition_cols = (
            list(self.keys) if self.block is None else [*self.keys, _BLOCK_COLUMN]
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        if not inclusive:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        local_aggs = {
            name: aggregate(value).over(window) for name, value in values.items()
        }
        if self.block is None:
            return df.withColumns(local_aggs)

        blocked = df.withColumn(_BLOCK_COLUMN, self.block)
        preceding_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            blocked.groupBy(*partition_cols)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .withColumns(
                {name: aggregate(name).over(preceding_blocks) for name in values}
            )
        )
        combined = {name: combine(F.col(name), local_aggs[name]) for name in values}
        return (
            blocked.join(prefix_aggs, partition_cols, "left")
            .withColumns(combined)
            .drop(_BLOCK_COLUMN)
        )


def _with_range_index(df: DataFrame, sort_key: Column, bounds: list[str]) -> DataFrame:
    """Add the range index by binary search: the number of sorted JSON bounds <= ``sort_key``."""
    df = df.withColumns({_KEY_COLUMN: sort_key, _RANGE_COLUMN: F.lit(0)})
    parsed_bounds = F.from_json(
        F.lit(f"[{','.join(bounds)}]"), ArrayType(df.schema[_KEY_COLUMN].dataType)
    )
    for bit in reversed(range(len(bounds).bit_length())):
        candidate_index = F.col(_RANGE_COLUMN) + (1 << bit)
        meets_bound = F.col(_KEY_COLUMN) >= F.get(parsed_bounds, candidate_index - 1)
        df = df.withColumn(
            _RANGE_COLUMN,
            F.when(meets_bound, candidate_index).otherwise(F.col(_RANGE_COLUMN)),
        )
    return df.drop(_KEY_COLUMN)


def _find_bucket_keys(spark: SparkSession, n_buckets: int) -> list[int]:
    """Find an integer key that hashes to each bucket, so that ranges are read in order."""
    if n_buckets == 1:
        return [0]
    candidates = spark.range(64 * n_buckets).groupBy(F.pmod(F.hash("id"), n_buckets))
    key_by_bucket = dict(candidates.min("id").collect())
    return [key_by_bucket[bucket] for bucket in range(n_buckets)]
