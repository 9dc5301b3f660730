"""Test that token files round-trip the reference tokenizer's IDs in order and detect corruption."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from tokenizers import Tokenizer

from movemerit.llm import token_files
from movemerit.llm.batches import to_list_array
from movemerit.llm.pieces import resolve_tokenizer_path
from movemerit.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_stream
from movemerit.llm.range_coder import CorruptBlockError, compress, decompress
from movemerit.llm.token_files import read_tokens, write_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    with_clashing_columns,
)

RNG = np.random.default_rng(1)


@pytest.fixture(scope="module")
def definition():
    return Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def bits_per_id(ids):
    return 8 * len(compress(np.asarray(ids))) / len(ids)


def test_corpus_token_stream_matches_reference_tokenizer(
    spark, company_dir, corpus_texts, library
):
    expected, start = [], 0
    for doc_id, text in sorted(corpus_texts.items()):
        ids = [*library.encode(text).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sorted(token_stream(spark, company_dir).collect()) == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_edge_case_rows_round_trip_across_blocks_and_shards(
    documents, shuffling_spark, tmp_path, name
):
    rows = [(None, "no id"), *EDGE_CASE_TEXTS.items(), *[(50, "a repeated row")] * 30]
    docs = with_clashing_columns(documents(rows, shuffling_spark))
    tokenizer_path = resolve_tokenizer_path(name)
    total_tokens = write_tokens(
        docs, str(tmp_path), tokenizer_path, end_id=7, block_tokens=40
    )
    stored_rows = read_tokens(shuffling_spark, str(tmp_path)).orderBy("start").collect()
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [(doc_id, [*encode(text or "").ids, 7]) for doc_id, text in rows]
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == expected
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [*(row.start for row in stored_rows), total_tokens] == [0, *end_offsets]


@pytest.mark.parametrize("stays_ordered", [True, False])
def test_corpus_partitioned_by_id_skips_range_shuffle_and_validates_order(
    spark, events, tmp_path, monkeypatch, stays_ordered
):
    range_df = spark.range(200, numPartitions=spark.sparkContext.defaultParallelism)
    docs = range_df.selectExpr("-id AS doc_id", "'word' AS text")
    original_orderings = token_files._orderings
    if not stays_ordered:
        monkeypatch.setattr(
            token_files,
            "_orderings",
            lambda df: [df.repartition(2), *original_orderings(df)],
        )
    with events.watching() as plan_nodes:
        write_tokens(
            docs, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0
        )
    assert (
        sum(node.startswith("MapInArrow") for node in plan_nodes) == 2 - stays_ordered
    )
    assert not any("rangepartitioning" in node for node in plan_nodes)
    start_offsets = (
        read_tokens(spark, str(tmp_path)).select("doc_id", "start").collect()
    )
    assert sorted(start_offsets) == [(i - 199, 2 * i) for i in range(200)]


def test_empty_table_round_trips_but_missing_manifest_raises(
    spark, documents, tmp_path
):
    with pytest.raises(Py4JJavaError, match="manifest"):
        read_tokens(spark, str(tmp_path))
    assert (
        write_tokens(
            documents({}),
            str(tmp_path),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            end_id=0,
        )
        == 0
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_cached_piece_encoding_matches_full_text_encoding(definition, library, texts):
    ids = to_list_array(
        *token_files._get_encoder(definition).encode(pa.array(texts, pa.string()))
    )
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


@pytest.mark.parametrize(
    "ids",
    [
        np.zeros(0, int),
        np.array([2**22 - 1]),
        np.full(100_000, 9),
        np.arange(70_000)[::-1],
        RNG.integers(2, size=301),
        RNG.integers(200_000, size=300_000),
        RNG.zipf(1.3, size=500_000) % 50_000,
    ],
    ids=[
        "none",
        "largest",
        "constant",
        "all different",
        "two lanes",
        "uniform",
        "skewed",
    ],
)
def test_blocks_round_trip(ids):
    assert np.array_equal(decompress(compress(ids)), ids)


def test_each_context_order_improves_compression():
    skewed_ids = RNG.choice(4, size=50_000, p=[0.5, 0.25, 0.125, 0.125])
    order1_ids = np.tile(RNG.permutation(1013), 100)
    order2_ids = [0, 1]
    while len(order2_ids) < 50_000:
        order2_ids.append((order2_ids[-1] + 7 * order2_ids[-2]) % 31)
    assert bits_per_id(skewed_ids) < 1.75 + 0.35
    assert bits_per_id(order1_ids) < 1.5 < 9 < bits_per_id(RNG.permutation(order1_ids))
    assert bits_per_id(order2_ids) < 1.5 < 4 < bits_per_id(RNG.permutation(order2_ids))


def test_decompress_detects_corrupt_blocks():
    # Deliberately corrupted copies of one block.
    block = compress(np.arange(50))
    bit_flipped_blocks = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in (b"", block[:-1], block + b"\0", *bit_flipped_blocks):
        with pytest.raises(CorruptBlockError):
            decompress(corrupt_block)


@pytest.mark.parametrize("value", [-1, 2**22])
def test_compress_rejects_out_of_range_ids(value):
    with pytest.raises(ValueError, match="22 bits"):
        compress(np.array([value]))
