"""Test that BPE token ids and decoded texts match the ``tokenizers`` library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from movemerit.llm import bpe
from movemerit.llm.batches import to_list_array
from movemerit.llm.pieces import resolve_tokenizer_path
from movemerit.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from tests.builders import collect_by_key
from tests.llm.brute_force import digest
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    assert_passed_through,
    with_clashing_columns,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return bpe.BytePairCodec(Path(path).read_text(encoding="utf-8"))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_matches_reference_on_corpus(spark, company_dir, corpus_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = (
        (doc_id, *round_trip(tokenizer, text)) for doc_id, text in corpus_texts.items()
    )
    assert sorted(bpe_round_trip(spark, company_dir).collect()) == sorted(
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded))
        for doc_id, ids, decoded in expected
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_matches_reference_on_arbitrary_text(codec, library, texts):
    ids = to_list_array(*codec.pieces.encode(pa.array(texts, pa.string())))
    results = zip(ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True)
    assert list(results) == [round_trip(library, text) for text in texts]


def test_handles_edge_case_rows(documents, path, library):
    docs_df = with_clashing_columns(
        documents([*EDGE_CASE_TEXTS.items(), (None, "twice"), (None, "twice")])
    )
    result = bpe.decode(bpe.encode(docs_df, path), path)
    rows = result.collect()
    assert len(rows) == docs_df.count()
    assert all(
        (row.token_ids, row.decoded) == round_trip(library, row.text) for row in rows
    )
    assert_passed_through(result, "token_ids")
    assert bpe.encode(documents({}), path).collect() == []


def test_decode_skips_unknown_ids_and_handles_invalid_utf8(spark, path, library):
    rows = [(1, None), (2, [None, 500, -1, 10**6, 600]), (3, [127, 64])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), path
    )
    expected = {1: "", 2: library.decode([500, 600]), 3: library.decode([127, 64])}
    assert collect_by_key(decoded_df, "n", "decoded") == expected


def test_splits_words_at_unmergeable_pairs(codec, library, monkeypatch):
    letters = "abcdefghijklmnopqrstuvwxyz"
    pair = next(
        a + b for a in letters for b in letters if not codec.joinable[ord(a), ord(b)]
    )
    fragments, original_merge = [], codec._merge
    monkeypatch.setattr(
        codec,
        "_merge",
        lambda fragment: fragments.append(fragment) or original_merge(fragment),
    )
    ids, _ = codec.pieces.encode(pa.array([pair * 1000]))
    assert ids.tolist() == round_trip(library, pair * 1000)[0]
    assert len(fragments) <= 3 and max(map(len, fragments)) <= 8


def test_context_dependent_tokenizer_receives_unsplit_text():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = bpe.BytePairCodec(tokenizer.to_str()).pieces.encode(
        pa.array(["one\ntwo."])
    )
    assert ids.tolist() == tokenizer.encode("one\ntwo.").ids


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.BytePairCodec(Tokenizer(models.WordLevel({"a": 0}, "a")).to_str())
