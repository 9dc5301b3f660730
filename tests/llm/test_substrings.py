"""Test substring deduplication against a brute-force count of every sliding window."""

import random

import pytest

from movemerit.llm import substrings
from movemerit.llm.queries import substring_dedup
from movemerit.llm.substrings import remove_repeated_substrings, find_repeated_paths
from tests.builders import collect_by_key
from tests.llm.brute_force import digest, remove_repeated_windows, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_words,
    with_clashing_columns,
)


def assert_removals_match_brute_force(docs, texts, k):
    expected = remove_repeated_windows(texts, k)
    rows = remove_repeated_substrings(docs, k).collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(stop - start for start, stop in row.removed)
        assert row.removed or row.text == texts[row.doc_id]


def test_corpus_deduplication_matches_brute_force(spark, company_dir, corpus_texts):
    actual = collect_by_key(
        substring_dedup(spark, company_dir), "doc_id", "n_removed", "kept_sha256"
    )
    assert actual == {
        doc_id: (
            len(split_words(corpus_texts[doc_id])) - len(remaining_words),
            digest(" ".join(remaining_words)),
        )
        for doc_id, remaining_words in remove_repeated_windows(corpus_texts, 35).items()
    }


@pytest.mark.parametrize(
    ("k", "letters"), [(2, "abcdefghijklmnopqrstuvwxyz"), (12, "ab")]
)
def test_handles_de_bruijn_graph_with_cycles_and_bubbles(documents, k, letters):
    rng = random.Random(k)
    texts = {n: " ".join(rng.choices(letters, k=rng.randrange(60))) for n in range(40)}
    assert_removals_match_brute_force(documents(texts), texts, k)


def test_handles_edge_case_texts_and_window_length_boundary(documents):
    full_window = random_words(1, 35)
    short_window = random_words(2, 34)
    word_lists = [
        full_window,
        ["x", *full_window, "y"],
        ["p", *short_window, "q"],
        ["r", *short_window, "s"],
    ]
    texts = EDGE_CASE_TEXTS | {
        100 + n: "\n".join(words) for n, words in enumerate(word_lists)
    }
    assert_removals_match_brute_force(documents(texts), texts, 35)


def test_deduplicates_high_frequency_passage(documents, shuffling_spark):
    texts = {
        n: " ".join([f"own{n % 900}"] * (n % 2) + random_words(0, 9))
        for n in range(1500)
    }
    assert_removals_match_brute_force(documents(texts, shuffling_spark), texts, 9)


def test_repeated_path_splits_only_at_branch_point(documents):
    words = random_words(1, 500)
    docs = documents({1: " ".join(words), 2: " ".join(words), 3: " ".join(words[:200])})
    spans = sorted(
        find_repeated_paths(docs, 35).select("id", "start", "stop").collect()
    )
    assert spans == [
        (1, 0, 200),
        (1, 166, 500),
        (2, 0, 200),
        (2, 166, 500),
        (3, 0, 200),
    ]


def test_hash_collisions_are_not_treated_as_duplicates(documents, monkeypatch):
    original_visits = substrings._visits

    def simulate_collision(texts, k):
        return original_visits(texts.replace("e f g h", "a b c d"), k)

    monkeypatch.setattr(substrings, "_visits", simulate_collision)
    assert find_repeated_paths(documents({1: "a b c d", 2: "e f g h"}), 3).isEmpty()


def test_handles_duplicate_rows_null_ids_and_clashing_columns(documents):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, " d  e f\ng h "),
        (None, "x d e f"),
        (None, "y z w"),
    ]
    deduplicated = remove_repeated_substrings(with_clashing_columns(documents(rows)), 3)
    assert sorted(row.text for row in deduplicated.collect()) == [
        "",
        "",
        " g h ",
        "x ",
        "y z w",
    ]
    assert_passed_through(deduplicated, "n_words")


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_substrings(documents({})).collect() == []
