"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.operators.skew import skew_aware_join
from movemerit.sources.scratch import materialize

# Composite key that distinguishes documents even when their ids are null or duplicated.
KEY_COLUMNS = ["id", "variant"]

_BROADCAST_ROWS = 2_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Build the ``KEY_COLUMNS``, which are non-null and equal for rows with the same id and text."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.hash(doc_id.isNull(), text_or_empty()).alias("variant"),
    ]


def pack_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with ``extra_cols``."""
    return docs.select(F.struct("*").alias("row"), *extra_cols)


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``pack_columns``; ``result_cols`` replace columns of the same name or are appended."""
    columns = [
        (
            result_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in result_cols
            else F.col("row").getField(name).alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(value.alias(name) for name, value in result_cols.items())
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage and clean up the upstream shuffle files.

    The table survives executor loss, so those files are never needed again. Without cleanup they
    would remain until garbage collection, and disk usage would grow with each step of a job.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is small, otherwise sort-merge. Assumes narrow rows."""
    return rows.hint("broadcast" if row_count <= _BROADCAST_ROWS else "merge")


def join_by_size(
    facts: DataFrame,
    dimension: DataFrame,
    dimension_count: int,
    join_key: str,
    *,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Inner join a narrow dimension: broadcast if small, otherwise salt with ``skew_aware_join``."""
    if dimension_count <= _BROADCAST_ROWS:
        return facts.join(F.broadcast(dimension), join_key)
    return skew_aware_join(
        facts,
        settle(dimension),
        join_key,
        "inner",
        spread_by=spread_by,
        profile=profile,
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    The optimizer inlines a projected expression into every filter and lambda that uses it, where it
    would run once per use or per array element. A generator acts as an optimization barrier.
    """
    barrier = F.inline(F.array(F.struct(*columns)))
    return rows.withColumns(columns).select(
        *(c for c in rows.columns if c not in columns), barrier
    )


def word_ngram_arrays(words_col: str, width: int) -> list[Column]:
    """Return shifted arrays ``w0``, ``w1``, ... that zip into all n-grams of ``width`` words."""
    ngram_count = F.greatest(F.size(words_col) - (width - 1), F.lit(0))
    return [
        F.slice(words_col, offset + 1, ngram_count).alias(f"w{offset}")
        for offset in range(width)
    ]
