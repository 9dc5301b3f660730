"""Test that benchmark leaks are detected, clean texts are kept and the index has full recall."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from movemerit.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)
from movemerit.llm.queries import benchmark_leaks
from movemerit.sources.tables import Tables
from tests.builders import collect_by_key
from tests.llm.brute_force import build_ngrams
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_words,
    with_clashing_columns,
)


@pytest.fixture
def items(documents):
    return lambda texts: documents(texts).withColumnRenamed("doc_id", "item_id")


def test_matches_reference_on_corpus(spark, company_dir, corpus_texts):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"\w+", text.lower())))

    benchmark = (
        Tables(spark, company_dir)
        .as_delivered("benchmark")
        .orderBy("item_id")
        .collect()
    )
    item_texts = {item.item_id: normalize(item.text) for item in benchmark}
    texts = {doc_id: normalize(text) for doc_id, text in corpus_texts.items()}
    expected = {
        n: [item_id for item_id in item_texts if item_texts[item_id] in text]
        for n, text in texts.items()
    }
    assert (
        collect_by_key(benchmark_leaks(spark, company_dir), "doc_id", "item_ids")
        == expected
    )
    assert sum(map(bool, expected.values())) > 10


def test_matches_brute_force_window_comparison(spark, documents, items):
    rng = random.Random(1)
    config = MatchConfig(similarity=0.3, radius=9)
    benchmark = {
        n: random_words(0, 5) + random_words(n, 4 * n) + ["la"] * 4 for n in range(1, 9)
    }
    texts = {}
    for n in range(120):
        words = list(benchmark[n % 8 + 1])
        for _ in range(n % 4):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["edit"] * rng.randint(0, 1)
        texts[n] = (
            random_words(-n - 100, rng.randrange(90))
            + words
            + random_words(n + 500, n % 3)
        )

    item_frequencies = Counter(
        ngram for words in benchmark.values() for ngram in set(build_ngrams(words, 3))
    )
    hashes_df = spark.createDataFrame(list(item_frequencies)).select(
        F.struct("*"), F.xxhash64("*")
    )
    hashes = {tuple(ngram): value for ngram, value in hashes_df.collect()}

    def sum_weights(ngrams):
        return sum(
            (len(benchmark) // item_frequencies.get(ngram, 1)).bit_length()
            for ngram in ngrams
        )

    def compute_simhash(ngrams):
        known_ngrams = [ngram for ngram in ngrams if ngram in hashes]
        bit_weights = (
            sum_weights(ngram for ngram in known_ngrams if hashes[ngram] >> bit & 1)
            for bit in range(60)
        )
        return sum(
            (2 * weight > sum_weights(known_ngrams)) << bit
            for bit, weight in enumerate(bit_weights)
        )

    def find_leaks(ngrams):
        for item_id, words in benchmark.items():
            item_ngrams = Counter(build_ngrams(words, 3))
            matches = []
            for start in (pos for pos, ngram in enumerate(ngrams) if ngram in hashes):
                window = Counter(
                    (ngrams + [None] * len(words))[start : start + item_ngrams.total()]
                )
                intersection = window & item_ngrams
                union = window | item_ngrams
                similarity = sum_weights(intersection.elements()) / sum_weights(
                    union.elements()
                )
                if similarity >= config.similarity:
                    hamming_distance = (
                        compute_simhash(window.elements())
                        ^ compute_simhash(item_ngrams.elements())
                    ).bit_count()
                    matches += [
                        (item_id, similarity, hamming_distance, start, len(words))
                    ] * (hamming_distance <= config.radius)
            if matches:
                yield max(matches, key=lambda leak: leak[1])

    joined_texts = (
        {n: " ".join(words) for n, words in words_by_id.items()}
        for words_by_id in (texts, benchmark)
    )
    result = flag_contamination(
        documents(next(joined_texts)), items(next(joined_texts)), config
    )
    expected = {
        n: list(find_leaks(build_ngrams(words, 3))) for n, words in texts.items()
    }
    assert collect_by_key(result, "doc_id", "leaks") == expected
    assert {8, 9} <= {leak[2] for leaks in expected.values() for leak in leaks}


def test_finds_all_similar_windows_regardless_of_simhash_distance(documents, items):
    # Synthetic data: items with a common prefix, and edited, truncated or spliced copies of them.
    rng = random.Random(2)
    benchmark = {
        n: random_words(0, 12) + random_words(n, 3 + n) + ["la"] * (n % 6)
        for n in range(1, 17)
    }
    texts = {}
    for n in range(400):
        words, other_words = list(benchmark[n % 16 + 1]), benchmark[rng.randint(1, 16)]
        for _ in range(n % 3):
            words[rng.randrange(len(words))] = "edit"
        truncated_length = len(words) - rng.randrange(len(words) // 4)
        texts[n] = (
            random_words(-n - 100, rng.randrange(50))
            + words[:truncated_length]
            + other_words[12 : 12 + n % 7]
        )

    ngrams_by_item = {
        item_id: Counter(build_ngrams(words, 3)) for item_id, words in benchmark.items()
    }
    item_frequencies = Counter(
        ngram for item_ngrams in ngrams_by_item.values() for ngram in item_ngrams
    )

    def sum_weights(ngram_counts):
        return sum(
            (len(ngrams_by_item) // item_frequencies.get(ngram, 1)).bit_length()
            for ngram in ngram_counts.elements()
        )

    def find_leaks(ngrams):
        starts = [pos for pos, ngram in enumerate(ngrams) if ngram in item_frequencies]
        for item_id, item_ngrams in ngrams_by_item.items():
            padded = ngrams + [None] * item_ngrams.total()
            windows = (
                Counter(padded[pos : pos + item_ngrams.total()]) for pos in starts
            )
            max_similarity = max(
                (
                    sum_weights(window & item_ngrams)
                    / sum_weights(window | item_ngrams)
                    for window in windows
                ),
                default=0,
            )
            if max_similarity >= MatchConfig().similarity:
                yield item_id, max_similarity

    docs_df = documents({n: " ".join(words) for n, words in texts.items()})
    benchmark_df = items({n: " ".join(words) for n, words in benchmark.items()})
    expected = {
        n: list(find_leaks(build_ngrams(words, 3))) for n, words in texts.items()
    }
    actual = collect_by_key(
        flag_contamination(docs_df, benchmark_df), "doc_id", "leaks"
    )
    assert {n: [leak[:2] for leak in leaks] for n, leaks in actual.items()} == expected
    assert max(leak.distance for leaks in actual.values() for leak in leaks) > 15
    clean_ids = {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    }
    assert clean_ids == {n for n, leaks in expected.items() if not leaks}


def test_flags_reformatted_and_edited_items_but_not_fragments(documents, items):
    item_words = random_words(1, 40)
    long_text = EDGE_CASE_TEXTS[8]
    contaminated_rows = [
        (20, ",\n".join(item_words).upper()),
        (21, " ".join([*item_words[:20], "changed", *item_words[21:]])),
        (22, f"{long_text} {' '.join(item_words)}"),
        *[(None, " ".join(item_words))] * 2,
    ]
    clean_rows = [
        *EDGE_CASE_TEXTS.items(),
        (21, " ".join(item_words[:12])),
        (None, " ".join(sorted(item_words))),
    ]
    docs_df = with_clashing_columns(documents(contaminated_rows + clean_rows))
    benchmark_df = items(
        [
            (1, " ".join(item_words)),
            (1, " ".join(item_words)),
            (2, None),
            (3, "a"),
            (None, ""),
        ]
    )
    flagged_df = flag_contamination(docs_df, benchmark_df)
    actual = flagged_df.filter("contaminated").collect()
    assert Counter(row[:2] for row in actual) == Counter(contaminated_rows)
    assert {len(row.leaks) for row in actual} == {1}
    assert_passed_through(flagged_df, "leaks")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean_rows)
    assert_passed_through(clean_df)


def test_detects_long_and_short_items_in_same_document(documents, items):
    long_text = " ".join(random_words(1, 2000))
    short_text = " ".join(random_words(2, 9))
    flagged_df = flag_contamination(
        documents({1: f"{short_text} {long_text}"}),
        items({1: long_text, 2: short_text}),
    )
    assert flagged_df.first().leaks == [(1, 1.0, 0, 9, 2000), (2, 1.0, 0, 0, 9)]


def test_salts_skewed_join_keys_when_benchmark_is_too_large_to_broadcast(
    shuffling_spark, documents, events, monkeypatch
):
    monkeypatch.setattr("movemerit.llm.frames._BROADCAST_ROWS", 0)
    texts = {
        n: "what is the answer" if n % 3 else f"clean text {n}" for n in range(15_000)
    }
    benchmark_df = documents(
        {1: "What is the answer?", 2: "Nobody leaks this one."}, shuffling_spark
    )
    with events.watching() as nodes:
        docs_df = documents(texts, shuffling_spark)
        clean_rows = drop_contaminated(
            docs_df, benchmark_df.toDF("item_id", "text")
        ).collect()
    assert sorted(row.doc_id for row in clean_rows) == list(range(0, len(texts), 3))
    salted_keys = re.findall(r"Join\S* \[(\w+)#\w+, _salt#", "\n".join(nodes))
    assert set(salted_keys) == {"shingle", "block", "entry", "item"}


def test_handles_empty_tables(documents, items):
    assert flag_contamination(documents({}), items({1: "a b c d"})).collect() == []
    assert flag_contamination(documents({1: "a b c"}), items({})).first() == (
        1,
        "a b c",
        False,
        [],
    )
