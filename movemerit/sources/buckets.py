"""Bucketed scratch tables that Spark can join and group on the bucket key without a shuffle.

The files are columnar and compressed, so they are much smaller than the equivalent shuffle data
and can be reread without recomputation.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from movemerit.sources.scratch import create_scratch_dir
from movemerit.sources.tables import CODEC

# Each task writes one file per bucket it has rows for. Above this limit, repartition first.
_MAX_FILES_PER_TASK = 256
_FEWEST_ROWS, _MOST_ROWS = 50_000, 1_000_000


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Choose enough buckets to sort each in memory, and to use all cores if the data is large."""
    parallelism = min(spark.sparkContext.defaultParallelism, row_count // _FEWEST_ROWS)
    return max(math.ceil(row_count / _MOST_ROWS), parallelism, 1)


@contextmanager
def bucketed_table(rows: DataFrame, key: str, buckets: int) -> Iterator[str]:
    """Write a bucketed table and yield its name, dropping it from the catalog on exit."""
    spark = rows.sparkSession
    table_name = f"movemerit_{uuid.uuid4().hex}"
    if buckets > _MAX_FILES_PER_TASK:
        rows = rows.repartition(buckets, key)
    try:
        rows.write.bucketBy(buckets, key).saveAsTable(
            table_name,
            "parquet",
            path=f"{create_scratch_dir(spark)}/rows",
            compression=CODEC,
        )
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Materialize the rows as bucketed files that persist for the lifetime of the application."""
    with bucketed_table(rows, key, buckets) as table_name:
        return rows.sparkSession.table(table_name)
