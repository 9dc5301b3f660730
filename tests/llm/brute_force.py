"""Brute-force reference implementations of the operators, working on ``{doc_id: text}``."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations


def digest(text):
    return sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_repeated_positions(ngrams, counts):
    """Return the word positions covered by n-grams that occur more than once."""
    repeated = (
        (start, ngram) for start, ngram in enumerate(ngrams) if counts[ngram] > 1
    )
    return {
        position
        for start, ngram in repeated
        for position in range(start, start + len(ngram))
    }


def remove_repeated_windows(texts, width):
    """Return each document's words, excluding those in windows that repeat in the corpus."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        ngram for words in words_by_doc.values() for ngram in build_ngrams(words, width)
    )
    repeated_positions = {
        doc_id: find_repeated_positions(build_ngrams(words, width), counts)
        for doc_id, words in words_by_doc.items()
    }
    return {
        doc_id: [
            word
            for position, word in enumerate(words)
            if position not in repeated_positions[doc_id]
        ]
        for doc_id, words in words_by_doc.items()
    }


def build_shingle_set(text):
    words = split_words((text or "").encode().lower().decode())
    return set(build_ngrams(words, min(5, len(words)))) if words else set()


def find_connected_components(texts, threshold_pct):
    """Map each document to the lowest id in its connected component.

    All pairs that share a shingle are compared, and linked if their Jaccard similarity meets the
    threshold.
    """
    shingle_sets = {doc_id: build_shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if b not in components[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def compute_base_metrics(text):
    """Return the base quality metrics for a text.

    These are the counts of words, characters in words, symbols, duplicate lines and words in
    repeated trigrams, followed by whether the text is too short or too repetitive.
    """
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeated_words = len(
        find_repeated_positions(build_ngrams(words, 3), Counter(build_ngrams(words, 3)))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(words) < 50 or 100 * n_repeated_words > 50 * len(words),
    )
