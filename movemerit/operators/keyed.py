"""SQL-style UPDATE, MERGE and column defaults, implemented with joins and projections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def update_by_key(
    target: DataFrame, source: DataFrame, key: str, matched_col: str | None = None
) -> DataFrame:
    """Update matching target rows with the columns of ``source``, which must have one row per key.

    Nulls in ``source`` overwrite existing values. If given, ``matched_col`` names an added boolean
    column that marks matched rows.
    """
    columns = [name for name in source.columns if name != key]
    is_matched = F.col("_new").isNotNull()
    update_exprs = {
        name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
        for name in columns
    }
    return target.join(_pack_into_struct(source, key, "_new"), key, "left").select(
        *(update_exprs.get(name, F.col(name)).alias(name) for name in target.columns),
        *([is_matched.alias(matched_col)] if matched_col else []),
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, updates: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys, and overwrite only the ``updates`` columns for existing keys."""
    updated = update_by_key(target, source.select(key, *updates), key)
    inserted = source.join(target, key, "left_anti")
    return updated.unionByName(inserted, allowMissingColumns=True)


def join_before_after(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, packing the two sides into ``before`` and ``after`` structs."""
    return _pack_into_struct(before, key, "before").join(
        _pack_into_struct(after, key, "after"), key, "full"
    )


def conform_to_schema(df: DataFrame, schema: str, **defaults: Column) -> DataFrame:
    """Select and cast columns to match a DDL schema. Missing columns get their default, or null."""

    def get_column_or_default(name: str) -> Column:
        return F.col(name) if name in df.columns else defaults.get(name, F.lit(None))

    dtypes = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    return df.select(
        *(
            get_column_or_default(name).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _pack_into_struct(df: DataFrame, key: str, struct_name: str) -> DataFrame:
    non_key_columns = [column for column in df.columns if column != key]
    return df.select(key, F.struct(*non_key_columns).alias(struct_name))
