"""Test near-duplicate groups against an all-pairs comparison, and SuperMinHash properties."""

import random

import numpy as np
import pytest

from movemerit.llm.hashing import GOLDEN_GAMMA, mix64
from movemerit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from movemerit.llm.queries import near_duplicates
from movemerit.llm.superminhash import rows_per_band, compute_signatures
from tests.builders import collect_by_key
from tests.llm.brute_force import find_connected_components, build_shingle_set
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    random_words,
    with_clashing_columns,
)


def assert_components_match_brute_force(result, texts, threshold_percent):
    assert collect_by_key(result, "doc_id", "n_shingles", "component_id", "kept") == {
        doc_id: (
            len(build_shingle_set(texts[doc_id])),
            component_id,
            component_id == doc_id,
        )
        for doc_id, component_id in find_connected_components(
            texts, threshold_percent
        ).items()
    }


def test_corpus_groups_match_brute_force(spark, company_dir, corpus_texts):
    assert_components_match_brute_force(
        near_duplicates(spark, company_dir), corpus_texts, 85
    )


def test_groups_edge_case_texts_threshold_ties_and_transitive_matches(documents):
    words = random_words(1, 104)
    chain_words = random_words(2, 400)
    texts = EDGE_CASE_TEXTS | {
        20: None,
        21: "",
        22: "A",
        23: "É",
        24: "é",
        25: "padded\tTEXT",
    }
    texts |= {30: " ".join(words), 31: " ".join(words[:89]), 32: " ".join(words[16:])}
    texts |= {200 - step: " ".join(chain_words[7 * step :][:104]) for step in range(40)}
    result = group_near_duplicates(documents(texts), SimilarityConfig(0.85))
    assert_components_match_brute_force(result, texts, 85)
    assert [
        find_connected_components(texts, 85)[doc_id] for doc_id in (31, 32, 200)
    ] == [30, 32, 161]


def test_cluster_larger_than_block_size_matches_brute_force(documents, shuffling_spark):
    rng = random.Random(1)
    original = random_words(1, 100)
    variants = []
    for n in range(150):
        words = list(rng.choice([original, *variants[-2:]]))
        for position in rng.sample(range(100), rng.randint(1, 3)):
            words[position] = f"edit{n}"
        variants.append(words)
    variants += [original + random_words(n, 30) for n in range(2, 40)]
    texts = dict(
        zip(
            rng.sample(range(1000), len(variants)), map(" ".join, variants), strict=True
        )
    )
    result = group_near_duplicates(
        documents(texts, shuffling_spark), SimilarityConfig(block_size=8)
    )
    assert_components_match_brute_force(result, texts, 80)


def test_drop_near_duplicates_keeps_one_row_per_group(documents):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, "c"),
        (3, "d"),
        (4, None),
        (None, "a b"),
    ]
    deduplicated = drop_near_duplicates(with_clashing_columns(documents(rows)))
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        1,
        3,
        4,
        None,
    ]
    assert_passed_through(deduplicated)


def test_empty_input_returns_no_rows(documents):
    assert group_near_duplicates(documents({})).collect() == []


@pytest.mark.parametrize("size", [1, 7, 300])
def test_early_stopping_signature_matches_full_permutations(size):
    elements = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    n_slots = 16
    expected = [2**64] * n_slots
    for element in elements.tolist():
        permutation = list(range(n_slots))
        for rank in range(n_slots):
            (random_bits,) = mix64(
                np.array([(element + (rank + 1) * GOLDEN_GAMMA) % 2**64], np.uint64)
            ).tolist()
            swap_index = rank + ((random_bits >> 40) * (n_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[permutation[rank]] = min(
                expected[permutation[rank]], rank << 40 | random_bits % 2**40
            )
    assert compute_signatures([elements[:0], elements], n_slots)[1].tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(1000, 40), dtype=np.uint64)
    slot_matches = compute_signatures(list(unions[:, :30]), 128) == compute_signatures(
        list(unions[:, 10:]), 128
    )
    estimates = slot_matches.mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_rows_per_band_is_maximal_for_false_negative_rate():
    assert [rows_per_band(192, similarity, 1e-6) for similarity in (0.8, 0.85, 1)] == [
        5,
        6,
        192,
    ]
