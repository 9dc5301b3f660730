"""Test that each stage filters or masks the expected documents and leaves clean ones unchanged."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from movemerit.llm.frames import settle
from movemerit.llm.pieces import resolve_tokenizer_path
from movemerit.llm.queries import WORD_TOKENIZER
from tests.builders import collect_by_key
from tests.llm.samples import random_words

CLEAN_DOCS = {n: " ".join(random_words(n, 120)) for n in range(6)}
BENCHMARK_ITEM = " ".join(random_words("item", 30))
# Fake credential for testing.
SECRET = "3f9a1c07" + "be54d286" + "70c1e9ab" + "d4582f6e"
FAULTY_DOCS = {
    10: None,
    11: "123 456",
    12: CLEAN_DOCS[0] + " and a few more words",
    13: " ".join([*random_words(13, 50), BENCHMARK_ITEM]),
    14: " ".join([*random_words(14, 50), f'token = "{SECRET}"']),
}


@pytest.fixture
def folder(documents, tmp_path):
    def write_inputs(texts):
        metadata_columns = {
            "lang": F.lit("aa"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("long"),
        }
        documents(texts).withColumns(metadata_columns).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        documents({1: BENCHMARK_ITEM}).toDF("item_id", "text").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_produces_expected_output(spark, folder):
    path = folder([*CLEAN_DOCS.items(), (1, CLEAN_DOCS[1]), *FAULTY_DOCS.items()])
    docs = original = spark.read.parquet(f"{path}/documents.parquet")
    remaining_faulty_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, docs, path))
        assert docs.dtypes == original.dtypes
        remaining_faulty_ids.append(
            {row.doc_id for row in docs.collect()} - CLEAN_DOCS.keys()
        )
    assert remaining_faulty_ids == [{12, 13, 14}, {13, 14}, {14}, {14}]
    expected_texts = CLEAN_DOCS | {14: FAULTY_DOCS[14].replace(SECRET, "[SECRET]")}
    assert collect_by_key(docs, "doc_id", "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }

    encode = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER)).encode
    token_ids = collect_by_key(
        corpus_pipeline.STAGES[-1][1](spark, docs, path), "doc_id", "token_ids"
    )
    assert token_ids == {
        doc_id: encode(text).ids for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder({})).collect() == []
