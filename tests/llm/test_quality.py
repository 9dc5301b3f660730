"""Test quality metrics against plain Python, and filter decisions and scores against labels."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from movemerit.llm.quality_classifier import (
    fit_rules,
    fit_lasso_logistic,
    extract_rules,
    score_quality,
)
from movemerit.llm.quality_rules import (
    jensen_shannon,
    evaluate_quality,
    build_language_references,
)
from movemerit.llm.queries import quality_rules, quality_scores
from movemerit.llm.trees import Split
from movemerit.sources.tables import Tables
from tests.builders import collect_by_key
from tests.comparison import get_physical_plan
from tests.llm.brute_force import compute_base_metrics, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_words,
    with_clashing_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def labels(spark, company_dir):
    return Tables(spark, company_dir).as_delivered("labels")


@pytest.fixture(scope="module")
def references(corpus):
    return build_language_references(corpus)


def distance(p_counts, q_counts):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    p, q = (np.array(counts) / sum(counts) for counts in (p_counts, q_counts))
    return math.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


def test_rules_match_brute_force_and_labels_on_corpus(
    spark, company_dir, corpus_texts, labels
):
    result = quality_rules(spark, company_dir)
    assert collect_by_key(result, "doc_id", *BASE_METRIC_COLUMNS) == {
        doc_id: compute_base_metrics(text) for doc_id, text in corpus_texts.items()
    }
    evaluated = result.filter("NOT base_failed").join(labels, "doc_id")
    pass_rate_by_label = dict(
        evaluated.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.15
    assert not re.search("Python|Arrow|UDF", get_physical_plan(result))


def test_word_distance_uses_language_wide_counts(corpus, references):
    german_docs = corpus.filter("lang = 'de'")
    language_counts = Counter(
        word for row in german_docs.collect() for word in split_words(row.text)
    )
    top_words = sorted(
        filter(str.isalpha, language_counts),
        key=lambda word: (-language_counts[word], word),
    )[:16]

    def build_histogram(counts):
        return [
            *(counts[word] for word in top_words),
            counts.total() - sum(map(counts.__getitem__, top_words)),
        ]

    for row in evaluate_quality(german_docs, references).collect():
        doc_counts = Counter(split_words(row.text))
        expected = (
            distance(build_histogram(doc_counts), build_histogram(language_counts))
            if doc_counts.total() >= 80
            else None
        )
        assert row.word_distance == pytest.approx(expected)


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    pairs = [([1, 2], [2, 4]), ([5, 0], [0, 1]), ([1, 0, 3], [2, 2, 1])]
    result = spark.createDataFrame(pairs, ["a", "b"]).select(
        jensen_shannon(F.col("a"), F.col("b"))
    )
    assert [row[0] for row in result.collect()] == pytest.approx(
        [0, 1, distance(*pairs[2])]
    )


def test_rules_handle_edge_case_rows_and_threshold_boundaries(documents, references):
    uppercase_text = " ".join(random_words(1, 100)).upper()
    repeated_words = random_words(2, 25)
    boundary_cases = [
        random_words(3, 49),
        random_words(3, 50),
        *(repeated_words + random_words(3, n) + repeated_words for n in (49, 50)),
    ]
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (20, uppercase_text),
        *[(None, uppercase_text)] * 2,
    ]
    rows += [(30 + n, " ".join(words)) for n, words in enumerate(boundary_cases)]
    lang = F.when(F.col("doc_id") <= 20, "en").when(F.col("doc_id") > 20, "unheard of")
    docs = with_clashing_columns(documents(rows)).withColumn("lang", lang)
    result = evaluate_quality(docs, references)
    actual = result.select("text", *BASE_METRIC_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (text, *compute_base_metrics(text)) for _, text in rows
    )
    assert Counter(row.doc_id for row in result.filter("kept").collect()) == {
        31: 1,
        33: 1,
    }
    assert_passed_through(result, "kept", "n_words")
    assert (
        evaluate_quality(
            docs.limit(0), build_language_references(docs.limit(0))
        ).collect()
        == []
    )


def test_null_language_falls_back_to_character_class_distance(
    corpus, labels, references
):
    null_lang_docs = corpus.withColumn("lang", F.lit(None).cast("string"))
    evaluated = (
        evaluate_quality(null_lang_docs, references)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    rows = evaluated.select(
        "quality", "kept", "class_distance", "word_distance"
    ).collect()
    assert all(
        row.class_distance is not None and row.word_distance is None for row in rows
    )
    good_pass_rate, bad_pass_rate = (
        np.mean([row.kept for row in rows if row.quality == label]) for label in (1, 0)
    )
    assert good_pass_rate > 0.99 and bad_pass_rate < 0.5


def test_scores_held_out_documents_without_label_leakage(
    spark, corpus, labels, tmp_path
):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    quality = F.col("quality")
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels = labels.withColumn(
        "quality", F.when(held_out, 1 - quality).otherwise(quality)
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    result = quality_scores(spark, str(tmp_path))
    rows = result.join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.97
    )
    assert not re.search("Python|Arrow|UDF|Exchange", get_physical_plan(result))

    model = fit_rules(corpus.repartition(5), labels.filter(~held_out))
    assert 0 < len(model.rules) < 40
    expected = collect_by_key(score_quality(corpus, model), "doc_id", "score")
    assert collect_by_key(result, "doc_id", "score") == expected


def test_extracts_one_rule_per_tree_path():
    tree = Split("a", 5.0, Split("a", 2.0, 0, 1), Split("b", 0.5, 1, 0))
    assert list(extract_rules(tree)) == [
        "a <= 5.0D",
        "a <= 2.0D",
        "a <= 5.0D AND a > 2.0D",
        "a > 5.0D",
        "a > 5.0D AND b <= 0.5D",
        "a > 5.0D AND b > 0.5D",
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.integers(2, size=(500, 20))
    counts = rng.integers(1, 9, size=500)
    targets = rng.random(500) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    intercept, *weights = fit_lasso_logistic(features, targets, counts, 0.03)
    residuals = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - targets)
        * counts
        / counts.sum()
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert [residuals.sum(), *residuals @ features[:, :2]] == pytest.approx(
        [0, -0.03, 0.03], abs=1e-5
    )
    assert np.abs(residuals @ features[:, 2:]).max() <= 0.03


def test_score_quality_handles_edge_case_rows(spark, documents):
    docs = with_clashing_columns(
        documents([*EDGE_CASE_TEXTS.items(), (None, "x"), (1, EDGE_CASE_TEXTS[1])])
    )
    label_rows = [
        *((doc_id, int(doc_id > 1)) for doc_id in EDGE_CASE_TEXTS),
        (0, None),
        (None, 1),
        (99, 0),
        (5, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    result = score_quality(docs, fit_rules(docs, labels))
    assert result.count() == docs.count()
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5)
        for row in result.collect()
    )
    assert result.filter("doc_id IN (-3, -2)").select("score").distinct().count() == 1
    assert_passed_through(result, "score")
    for label_filter, expected_score in ("false", 0.5), ("doc_id IN (2, 3)", 0.75):
        model = fit_rules(docs, labels.filter(label_filter))
        assert score_quality(docs, model).first().score == pytest.approx(expected_score)
    assert score_quality(docs.limit(0), model).collect() == []
