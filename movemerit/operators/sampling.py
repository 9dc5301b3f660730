"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each group is split into 2**12 blocks by the leading bits of the key hash.
_BLOCK_BITS = 12


def sample_per_group(
    df: DataFrame, group_col: str, key: str, one_in: int, seed: str = "audit"
) -> DataFrame:
    """Sample one in ``one_in`` rows per group, rounded up, adding ``draw_no`` and ``group_size``.

    Rows with the lowest hash of the seed and their unique ``key`` are selected, so no other column
    affects a row's rank in its group. Row counts per hash block give each block's starting offset.
    Blocks are then ranked independently, and those beyond the sample size are skipped.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    blocked_df = df.withColumn(
        "block",
        F.struct(group_col, F.shiftright(key_hash, 64 - _BLOCK_BITS).alias("number")),
    )
    group_window = Window.partitionBy(group_col)
    running_count = F.sum("count").over(group_window.orderBy("number"))
    block_offsets = (
        blocked_df.groupBy("block")
        .count()
        .select("*", "block.*")
        .select(
            "block",
            (running_count - F.col("count")).alias("n_before"),
            F.sum("count").over(group_window).alias("group_size"),
        )
        .filter(F.col("n_before") * one_in < F.col("group_size"))
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("block").orderBy(key_hash, key)
    )
    return (
        blocked_df.join(block_offsets, "block")
        .select(
            *df.columns,
            (F.col("n_before") + rank_in_block).alias("draw_no"),
            "group_size",
        )
        .filter((F.col("draw_no") - 1) * one_in < F.col("group_size"))
    )
