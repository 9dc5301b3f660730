"""Read and write a corpus as one ordered stream of token ids, stored in range-coded blocks.

::

    <path>/blocks/         Parquet, one row per block: shard, offset, doc_ids, lengths, block
    <path>/manifest.json   start offset of each shard in the stream; written last

Each block contains whole documents and is decoded independently (see ``range_coder``). Parquet is
only the container: it gives Spark exactly-once file commits and splittable reads on any storage.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from movemerit.llm.batches import (
    Batches,
    map_arrow_batches,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from movemerit.llm.frames import text_or_empty
from movemerit.llm.pieces import (
    SLICE_BYTES,
    PieceEncoder,
    to_binary_array,
    flatten_bytes,
    broadcast_tokenizer,
    word_ends,
)
from movemerit.llm.range_coder import CorruptBlockError, checksum, compress, decompress
from movemerit.sources.folders import Folder

_BLOCK_SCHEMA = (
    "shard int, offset long, doc_ids array<long>, lengths array<long>, block binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_MANIFEST = "manifest.json"
_PIECES_PER_RUN = 50
# Rows are megabytes each and already compressed, so flush each row group after a few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    block_tokens: int = 1_500_000,
) -> int:
    """Write each ``text``'s token ids and ``end_id`` in ``doc_id`` order; return the token count.

    ``path`` must be new. A null text is treated as empty and produces only ``end_id``. Every row
    is written: rows with a null ``doc_id`` come first, and ties are ordered by text hash.
    A block is flushed once it has at least ``block_tokens`` ids.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)
    folder = Folder(spark, path)

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_by_size(
                batch["text"], min(SLICE_BYTES, 4 * block_tokens)
            ):
                ids, offsets = _get_encoder(definition.value).encode(
                    batch["text"][chunk]
                )
                terminated_ids = to_list_array(
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": terminated_ids}
                )

    def encode_blocks(batches: Batches) -> Batches:
        offset = 0
        for batch in _rebatch_by_tokens(tokenize(batches), block_tokens):
            ids = batch["ids"].flatten().to_numpy()
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)]),
                    "lengths": [
                        batch["ids"].value_lengths().to_numpy().astype(np.int64)
                    ],
                    "block": [compress(ids)],
                }
            )
            offset += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    with folder.staging() as staging_dir:
        for attempt, sorted_texts in enumerate(_orderings(texts)):
            attempt_path = folder.child(f"{staging_dir}/{attempt}")
            map_arrow_batches(sorted_texts, encode_blocks, _BLOCK_SCHEMA).write.options(
                **_PARQUET_OPTIONS
            ).parquet(attempt_path)
            doc_lengths = F.inline(
                F.arrays_zip(F.col("doc_ids").alias("doc_id"), "lengths")
            )
            shards = _collect_shard_stats(
                _read_blocks(spark, attempt_path).select("shard", doc_lengths),
                F.sum("lengths"),
            )
            if _are_disjoint(shards):
                break
        folder.rename(f"{staging_dir}/{attempt}", "blocks")
    *shard_offsets, total_tokens = accumulate(
        (shard.size for shard in shards), initial=0
    )
    shard_offsets = dict(
        zip((shard.shard for shard in shards), shard_offsets, strict=True)
    )
    manifest = {"end_id": end_id, "n_tokens": total_tokens, "starts": shard_offsets}
    folder.write_text(_MANIFEST, json.dumps(manifest))
    return total_tokens


def read_tokens(spark: SparkSession, path: str, *, with_ids: bool = True) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``token_ids``.

    ``start`` is the document's offset in the token stream. If ``with_ids`` is false, the token ids
    are still decoded and checksummed, but are not returned to Spark.

    An incomplete write cannot be read, and a corrupt block fails the job.
    """
    folder = Folder(spark, path)
    shard_offsets = json.loads(folder.read_text(_MANIFEST))["starts"]
    schema = StructType.fromDDL(
        _DOCUMENT_SCHEMA + (", token_ids array<int>" if with_ids else "")
    )

    def decode_blocks(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids, lengths = decompress(row["block"].as_py()), row["lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "the documents' lengths do not add up to their block"
                )
            block_start = (
                shard_offsets[str(row["shard"].as_py())] + row["offset"].as_py()
            )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": block_start + offsets[:-1],
                    "n_tokens": lengths,
                    "ids_crc32": [
                        checksum(ids[start:end]) for start, end in pairwise(offsets)
                    ],
                    "token_ids": to_list_array(ids, offsets),
                }
            ).select(schema.names)

    return map_arrow_batches(
        _read_blocks(spark, folder.child("blocks")), decode_blocks, schema
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(path)


def _orderings(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield candidate plans for sorted partitions with disjoint id ranges, cheapest first.

    A corpus already range-partitioned by id needs no shuffle. However, Spark does not guarantee the
    same partitioning across actions, so the caller validates the output and may try the next plan.
    """
    keyed_texts = texts.withColumns(
        {"variant": F.hash("text"), "shard": F.spark_partition_id()}
    )
    input_shards = _collect_shard_stats(keyed_texts, F.count("*"))
    if len(
        input_shards
    ) >= texts.sparkSession.sparkContext.defaultParallelism and _are_disjoint(
        input_shards
    ):
        yield texts.sortWithinPartitions("doc_id", F.hash("text"))
    # Use the input partition id as the last range key so even identical rows can be distributed.
    range_partitioned = keyed_texts.repartitionByRange("doc_id", "variant", "shard")
    yield range_partitioned.sortWithinPartitions("doc_id", "variant").select(
        *texts.columns
    )


def _collect_shard_stats(rows: DataFrame, size: Column) -> list[Row]:
    """Collect each shard's id range and size, sorted by minimum id."""
    doc_id = F.coalesce("doc_id", F.lit(-(2**63)))
    id_bounds = F.min(doc_id).alias("low"), F.max(doc_id).alias("high")
    shards = rows.groupBy("shard").agg(*id_bounds, size.alias("size")).collect()
    return sorted(shards, key=lambda shard: (shard.low, shard.shard))


def _are_disjoint(shards: list[Row]) -> bool:
    return all(previous.high < current.low for previous, current in pairwise(shards))


def _rebatch_by_tokens(batches: Batches, min_tokens: int) -> Batches:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += len(batch["ids"].values)
        if n_tokens >= min_tokens:
            yield pa.concat_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> PieceEncoder:
    """Return one encoder per worker process, so that its piece cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_lengths = np.array([len(token or "") for token in tokens])

    def encode_text(text: str) -> bytes:
        return array(
            "i", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def encode_individually(pieces: pa.Array) -> pa.Array:
        return pa.array(map(encode_text, pieces.to_pylist()), pa.large_binary())

    def encode_batched(pieces: pa.Array) -> pa.Array:
        """Encode concatenated pieces to amortize call overhead, then split ids by piece length."""
        content, offsets = flatten_bytes(pieces)
        is_split_point = ~word_ends(content)[offsets]
        is_split_point[::_PIECES_PER_RUN] = True
        chunks = to_binary_array(content, offsets[is_split_point]).view(
            pa.large_string()
        )
        ids = np.frombuffer(b"".join(map(encode_text, chunks.to_pylist())), np.int32)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    return PieceEncoder(
        tokenizer, encode_batched if _is_byte_level(tokenizer) else encode_individually
    )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens have one character per input byte and never cross word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.content.isascii() and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )
