"""Language identification by kernel ridge regression over a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, up to
a maximum length, that two texts share, normalized so that self-similarity is 1. The Nystroem
method expresses a one-vs-rest ridge regression per language in terms of the kernel values of a few
hundred landmark texts. Tasks compute partial sums of the normal equations, and the resulting
system has one row per landmark regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from movemerit.llm.batches import (
    Batches,
    with_batch_columns,
    distinct,
    map_arrow_batches,
)
from movemerit.llm.frames import broadcast_if_small, settle
from movemerit.operators.skew import join_small_dimension

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Larger than any code point, so n-grams of up to three characters get collision-free ids.
_BASE = 0x110003
_CHUNK_CHARS = 1 << 17
_TEXTS_PER_BLOCK = 64
_FITTING_TASKS = 8
# Inverse softmax temperature. Ridge outputs lie near 0 and 1; a margin of 0.25 scores about 0.9.
_SHARPNESS = 10.0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The landmarks' sorted n-gram vocabulary and each n-gram's weight per language.

    ``weights`` is the landmarks' presence matrix already multiplied by their ridge coefficients,
    so a single matrix product applies both the kernel and the regression to a batch of texts.
    """

    languages: tuple[str, ...]
    longest: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's most likely language and its softmax score."""
        labels, scores, _ = self.best(texts)
        return pa.array(labels, texts.type), pa.array(scores)

    def best(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's most likely language with its softmax score and raw ridge output."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, max_outputs = np.zeros((2, len(texts)))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
        ).to_numpy()
        if self.languages and len(valid_indices):
            blocks = _project_texts(
                texts.take(valid_indices), self.longest, self.grams, self.weights
            )
            outputs = np.concatenate(list(blocks))
            labels[valid_indices] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            max_outputs[valid_indices] = outputs.max(axis=1)
            shifted_outputs = outputs - max_outputs[valid_indices, None]
            scores[valid_indices] = 1 / np.exp(_SHARPNESS * shifted_outputs).sum(axis=1)
        return labels, scores.round(6), max_outputs


def fit_languages(
    labelled: DataFrame,
    *,
    per_language: int = 1000,
    max_examples: int = 100_000,
    landmarks: int = 256,
    max_ngram_length: int = 3,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Examples are sampled by hash: at most ``per_language`` distinct texts per language and
    ``max_examples`` in total. The ``landmarks`` are selected round-robin across languages; allow a
    few dozen per language. N-grams have up to ``max_ngram_length`` characters.
    """
    examples = settle(_sample_examples(labelled, per_language, max_examples))
    languages = tuple(
        sorted(row.lang for row in examples.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (), max_ngram_length, np.zeros(0, np.uint64), np.zeros((0, 0))
        )
    landmark_rows = examples.orderBy("turn", "lot").select("text").take(landmarks)
    landmark_ngrams = [
        extract_char_ngrams(row.text, max_ngram_length) for row in landmark_rows
    ]
    vocabulary = distinct(np.concatenate(landmark_ngrams))
    basis = np.zeros((len(vocabulary), len(landmark_ngrams)), bool)
    for column, ngrams in enumerate(landmark_ngrams):
        basis[np.searchsorted(vocabulary, ngrams), column] = True
    scale = 1 / np.sqrt(basis.sum(axis=0))

    def compute_kernel(texts: pa.Array) -> np.ndarray:
        return (
            np.concatenate(
                list(_project_texts(texts, max_ngram_length, vocabulary, basis))
            )
            * scale
        )

    def sum_normal_equations(batches: Batches) -> Batches:
        sums = np.zeros((len(scale), len(scale) + len(languages)))
        for batch in batches:
            features = compute_kernel(batch["text"])
            targets = batch["lang"].to_numpy(zero_copy_only=False)[:, None] == np.array(
                languages
            )
            sums += features.T @ np.hstack([features, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = map_arrow_batches(
        examples.repartition(_FITTING_TASKS), sum_normal_equations, "sums binary"
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(
        len(scale), -1
    )
    gram_matrix, moments = np.hsplit(sums, [len(scale)])
    penalty = compute_kernel(
        pa.array([row.text for row in landmark_rows])
    ) + 1e-6 * np.eye(len(scale))
    coefficients = np.linalg.solve(gram_matrix + ridge * penalty, moments)
    return LanguageModel(
        languages, max_ngram_length, vocabulary, basis @ (scale[:, None] * coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each row's full ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    had no training examples. Ties between languages are broken alphabetically.
    """
    return with_batch_columns(
        docs, "text", model.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_output: float = 0.15,
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in one of the model's languages.

    Scores are relative, so the better of two languages always gets at least 0.5. The ridge output,
    about 1 for the language and 0 for another script, must therefore also reach ``min_output``.
    A model with no languages rejects only texts that have no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    # Make the name longer than any input column name to avoid a collision.
    flag_col = "accepted".ljust(max(map(len, docs.columns)) + 1, "_")

    def check_thresholds(texts: pa.Array) -> list[pa.Array]:
        _, scores, outputs = model.best(texts)
        return [
            pa.array((scores > 0) & (scores >= min_score) & (outputs >= min_output))
        ]

    return (
        with_batch_columns(docs, "text", check_thresholds, f"{flag_col} boolean")
        .filter(flag_col)
        .drop(flag_col)
    )


def extract_char_ngrams(text: str, max_ngram_length: int) -> np.ndarray:
    """Return the sorted, distinct n-gram ids of the lowercased, space-padded text."""
    padded = f" {text.lower()} "
    ngram_ids = np.zeros(0, np.uint64)
    for start in range(0, len(padded), _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + max_ngram_length - 1]
        ngrams = [np.frombuffer(chunk.encode("utf-32-le"), "<u4") + np.uint64(1)]
        for length in range(1, max_ngram_length):
            ngrams.append(ngrams[-1][:-1] * _BASE + ngrams[0][length:])
        ngram_ids = distinct(np.concatenate([ngram_ids, *ngrams]))
    return ngram_ids


def _sample_examples(
    labelled: DataFrame, per_language: int, max_examples: int
) -> DataFrame:
    """Draw a stratified sample using hashes alone, so that only the selected texts are shuffled.

    Each language's count determines a hash cutoff, and only hashes within the cutoff are ranked.
    """
    valid_rows = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select(
        "text",
        F.col("lang").cast("string").alias("lang"),
        F.xxhash64("lang", "text").alias("lot"),
    )
    hashes = settle(valid_rows.select("lang", "lot").distinct())
    hashes_with_counts = join_small_dimension(
        hashes,
        settle(hashes.groupBy("lang").count()),
        "lang",
        "inner",
        spread_by=["lot"],
    )
    expected_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("count")
    sampled_hashes = (
        hashes_with_counts.filter(expected_rank <= 2 * per_language + 100)
        .select(
            "lot",
            F.row_number()
            .over(Window.partitionBy("lang").orderBy("lot"))
            .alias("turn"),
        )
        .filter(F.col("turn") <= per_language)
        .orderBy("turn", "lot")
        .limit(max_examples)
    )
    return valid_rows.join(
        broadcast_if_small(settle(sampled_hashes), max_examples), "lot"
    ).dropDuplicates(["lot"])


def _project_texts(
    texts: pa.Array, max_ngram_length: int, vocabulary: np.ndarray, matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of L2-normalized presence vectors multiplied by ``matrix`` (one row per n-gram)."""
    for start in range(0, len(texts), _TEXTS_PER_BLOCK):
        block = texts[start : start + _TEXTS_PER_BLOCK].to_pylist()
        presence = np.zeros((len(block), len(vocabulary)), bool)
        ngram_counts = np.zeros((len(block), 1))
        for row, text in enumerate(block):
            ngrams = extract_char_ngrams(text, max_ngram_length)
            indices = np.searchsorted(vocabulary[:-1], ngrams)
            presence[row, indices[vocabulary[indices] == ngrams]] = True
            ngram_counts[row] = len(ngrams)
        active_cols = np.flatnonzero(presence.any(axis=0))
        yield presence[:, active_cols].astype(float) @ matrix[active_cols].astype(
            float
        ) / np.sqrt(ngram_counts)
