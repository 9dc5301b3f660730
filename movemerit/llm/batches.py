"""Helpers for running NumPy code over Arrow batches of text, in chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from movemerit.llm.frames import pack_columns, unpack_columns
from movemerit.sources.folders import Folder
from movemerit.sources.scratch import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_arrow_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` in small batches, without requiring this package on the executors.

    Spark's default batch can be tens of megabytes of text, and the JVM and the worker each hold
    several off-heap copies. A size limit is therefore set if the session has none. It stays set,
    because Spark reads it only at execution time. Rows larger than the limit are not split.
    """

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused and would otherwise retain freed memory during JVM-only stages.
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    _distribute_package(spark.sparkContext)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, _BATCH_BYTES)
    return df.mapInArrow(apply_and_release_memory, schema)


def with_batch_columns(
    docs: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    chunk_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns defined by ``result_ddl``, computed from slices of ``input_col``."""
    packed = pack_columns(docs)
    result_schema = StructType.fromDDL(result_ddl)

    def add_results(batches: Batches) -> Batches:
        for batch in batches:
            values = batch["row"].field(input_col)
            for chunk in slice_by_size(values, chunk_size):
                columns = [batch["row"][chunk], *compute(values[chunk])]
                yield pa.record_batch(columns, names=["row", *result_schema.names])

    annotated = map_arrow_batches(
        packed, add_results, StructType([*packed.schema, *result_schema])
    )
    return unpack_columns(
        annotated, **{name: F.col(name) for name in result_schema.names}
    )


def slice_by_size(values: pa.Array, chunk_size: int = 1 << 20) -> Iterator[slice]:
    """Return slices of about ``chunk_size`` bytes or list items, without splitting any value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy() + 64
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(lengths_to_offsets(lengths)[:-1] // chunk_size)
        )
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Regroup batches that are sorted by an integer key, so that no key spans two of them."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(run_starts(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list for each pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has shipped already.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, create_scratch_dir(spark))
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(name, content.getvalue())
    context.addPyFile(folder.child(name))
