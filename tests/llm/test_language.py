"""Test language identification on held-out documents and against exact kernel ridge regression."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from movemerit.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language,
    extract_char_ngrams,
)
from movemerit.llm.queries import language_id
from tests.builders import collect_by_key
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_words,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_languages(corpus)


def test_identifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    mislabelled = corpus.withColumn(
        "lang", F.when(held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        language_id(spark, str(tmp_path))
        .join(corpus, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.99
    assert all(0 <= row.score <= 1 for row in rows)


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def compute_kernel(left_texts, right_texts):
        def extract_ngrams(text):
            padded = f" {text} "
            return {
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            }

        left_ngrams = list(map(extract_ngrams, left_texts))
        right_ngrams = list(map(extract_ngrams, right_texts))
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
                for a in left_ngrams
            ]
        )

    alphabets = {"aa": "abcdef", "bb": "defghi", "cc": "aeiouy"}
    examples = [
        (" ".join(random_words(n, 9, alphabets[lang])), lang)
        for lang in alphabets
        for n in (1, 2)
    ]
    train_texts = [text for text, _ in examples]
    test_texts = ["fade", "high tide", "you"]
    targets = np.repeat(np.eye(3), 2, axis=0)
    outputs = compute_kernel(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel(train_texts, train_texts) + np.eye(6), targets
    )
    probabilities = np.exp(10 * outputs) / np.exp(10 * outputs).sum(
        axis=1, keepdims=True
    )

    noise_rows = [*examples[:2], (None, "aa"), ("123", "dd"), ("unlabelled", None)]
    fitted_model = fit_languages(
        spark.createDataFrame(examples + noise_rows, ["text", "lang"]), ridge=1.0
    )
    predictions, scores = fitted_model.predict(pa.array(test_texts))
    assert predictions.to_pylist() == [
        list(alphabets)[index] for index in outputs.argmax(axis=1)
    ]
    assert scores.to_pylist() == pytest.approx(probabilities.max(axis=1), abs=1e-4)


def test_extracts_all_ngrams_from_very_long_text():
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x5E00, 300_000)))
    ngrams = {
        padded[i : i + n]
        for padded in [f" {text} "]
        for n in (1, 2, 3)
        for i in range(len(padded))
    }
    assert len(extract_char_ngrams(text, 3)) == len(ngrams)


def test_identify_languages_handles_edge_case_rows(documents, model):
    docs = with_clashing_columns(
        documents([*EDGE_CASE_TEXTS.items(), (None, "12 ?"), (None, "12 ?")])
    )
    result = identify_languages(docs, model)
    assert result.count() == docs.count()
    for row in result.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_passed_through(result, "lang_pred", "score")


def test_filter_drops_only_texts_without_a_known_language(
    documents, corpus, corpus_texts, model
):
    assert filter_by_language(corpus, model).count() >= 0.995 * len(corpus_texts)
    docs = with_clashing_columns(
        documents({1: corpus_texts[0], 2: "漢字だけの文章です", 3: "?", 4: None})
    )
    filtered = filter_by_language(docs, model)
    assert [row.doc_id for row in filtered.collect()] == [
        1
    ] and filtered.columns == docs.columns
    assert_passed_through(filtered)


@pytest.mark.parametrize("languages", [["en"], ["de", "en"]])
def test_model_trained_on_few_languages_rejects_other_scripts(
    documents, corpus, languages
):
    subset_docs = corpus.filter(F.col("lang").isin(languages))
    subset_model = fit_languages(subset_docs.filter("doc_id % 2 = 0"), landmarks=64)
    other_script_docs = documents(
        {-1: "Это совсем другой язык, и его здесь не знают.", -2: "漢字だけの文章です"}
    )
    filtered = filter_by_language(
        subset_docs.select("doc_id", "text").union(other_script_docs), subset_model
    )
    assert set(filtered.select("doc_id").collect()) == set(
        subset_docs.select("doc_id").collect()
    )


def test_handles_empty_training_set_and_empty_input(documents, corpus, model):
    empty_model = fit_languages(corpus.limit(0))
    docs = documents({1: "words", 2: "?"})
    assert collect_by_key(
        identify_languages(docs, empty_model), "doc_id", "lang_pred"
    ) == {1: "und", 2: "und"}
    assert filter_by_language(docs, empty_model).collect() == [(1, "words")]
    assert identify_languages(documents({}), model).collect() == []
