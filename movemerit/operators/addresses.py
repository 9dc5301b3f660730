"""Fuzzy matching of addresses to the gazetteer, with full recall up to edit distance 1.

Each gazetteer address is split into a few segments. A single edit affects only one segment, so the
text outside that segment matches exactly and serves as a *blocking key*. Blocking filters out most
of the gazetteer. Within a shared block, two segments are one edit apart exactly when they match
outside one position, which is also an equi-join. This avoids pairwise comparison of similar
addresses, such as those on a long street.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.functions.text import normalize_alphanumeric
from movemerit.operators.skew import skew_aware_join
from movemerit.sources.scratch import materialize

_NUM_SEGMENTS = 4
_WILDCARD = "?"


def match_addresses(employees: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Match each home address missing from the gazetteer to the closest entry within one edit.

    Addresses are normalized to lower-case letters and digits before comparison. Ties are broken by
    the gazetteer address that sorts first.
    """
    unmatched = materialize(
        employees.filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.count("*").alias("n_employees"))
        .join(gazetteer, "address", "left_anti")
        .transform(_with_normalized_text)
    )
    # Spark's size estimates ignore ``explode``, so exploded rows are materialized or sort-merge
    # joined to prevent a broadcast based on an underestimate.
    query_texts = unmatched.select("plain", "text_id").distinct()
    query_blocks = materialize(_build_blocking_keys(query_texts, surpluses=[-1, 0, 1]))
    ref_texts = _with_normalized_text(gazetteer.select("address"))
    ref_blocks = materialize(
        _filter_shared_blocks(
            _build_blocking_keys(ref_texts, surpluses=[0]), query_blocks
        )
    )

    ref_addresses = ref_blocks.groupBy("text_id").agg(
        F.min("address").alias("matched_address")
    )
    fuzzy_matches = _match_within_one_edit(
        _filter_shared_blocks(query_blocks, ref_blocks), ref_blocks
    ).join(ref_addresses.withColumnRenamed("text_id", "listed_id"), "listed_id")
    candidates = ref_addresses.withColumn("n_edits", F.lit(0)).union(
        fuzzy_matches.select("text_id", "matched_address", F.lit(1))
    )
    best_match = F.min(F.struct("n_edits", "matched_address")).alias("nearest")
    return unmatched.join(
        candidates.groupBy("text_id").agg(best_match), "text_id", "left"
    ).select("address", "n_employees", "nearest.matched_address", "nearest.n_edits")


def _with_normalized_text(addresses: DataFrame) -> DataFrame:
    normalized = addresses.withColumn("plain", normalize_alphanumeric(F.col("address")))
    return normalized.withColumn("text_id", _digest(F.col("plain")))


def _build_blocking_keys(df: DataFrame, surpluses: list[int]) -> DataFrame:
    """Explode each normalized text into segments and their blocking keys.

    Segment boundaries are those of a gazetteer text that is ``surplus`` characters shorter.
    """
    text = F.col("plain")
    length_diff = F.col("surplus")
    segment_index = F.col("number")
    ref_length = F.length(text) - length_diff
    start, end = (
        (ref_length * i / _NUM_SEGMENTS).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    blocking_key = F.concat_ws(
        _WILDCARD, ref_length, F.left(text, start), F.right(text, ref_length - end)
    )
    return (
        df.filter(text != "")
        .withColumn("surplus", F.explode(F.lit(surpluses)))
        .withColumn("number", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .filter(end > start)
        .withColumns(
            {
                "around": blocking_key,
                "block": F.xxhash64(blocking_key),
                "width": end - start,
                "piece": F.substr(text, start + 1, end - start + length_diff),
            }
        )
    )


def _filter_shared_blocks(blocks: DataFrame, other_blocks: DataFrame) -> DataFrame:
    block_keys = other_blocks.select("block").distinct()
    return skew_aware_join(
        blocks, block_keys, "block", "left_semi", spread_by=blocks.columns
    )


def _match_within_one_edit(query_blocks: DataFrame, ref_blocks: DataFrame) -> DataFrame:
    """Return the (text_id, listed_id) pairs within one edit of each other.

    A join key has at most one wildcard, so it matches at most 36 gazetteer texts.
    """
    position = F.col("at")
    length_diff = F.col("surplus")
    masked = F.when(
        position <= F.col("width"), F.overlay("piece", F.lit(_WILDCARD), position)
    )
    ref_keys = _generate_edit_keys(ref_blocks, masked.otherwise(F.col("piece"))).toDF(
        "listed_id", "key"
    )
    # Delete an extra character, insert a wildcard for a missing one, or mask a substitution.
    replacement = F.when(length_diff > 0, "").otherwise(_WILDCARD)
    replace_len = (length_diff >= 0).cast("int")
    query_keys = _generate_edit_keys(
        query_blocks, F.overlay("piece", replacement, position, replace_len)
    )
    return query_keys.join(ref_keys.hint("merge"), "key").drop("key").distinct()


def _generate_edit_keys(blocks: DataFrame, variant: Column) -> DataFrame:
    """Return text_id and a join ``key`` for each position in each segment."""
    block_hash = F.md5("around").alias("around")
    return (
        blocks.select("text_id", block_hash, "piece", "width", "surplus")
        .distinct()
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("width") + 1)))
        .select("text_id", _digest(F.concat("around", variant)).alias("key"))
    )


def _digest(text: Column) -> Column:
    """Hash text to 128 bits so that exploded rows stay small regardless of text length."""
    return F.unhex(F.md5(text))
