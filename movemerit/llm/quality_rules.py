"""Flag documents that are outliers for their language, using only built-in Spark functions.

Two histograms per document are compared with a language reference by Jensen-Shannon distance: one
over character classes, and one over the language's most common words plus an "other" bin. The first
detects tables, all-caps and symbol-heavy text; the second detects keyword lists and repeated words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.llm.frames import (
    with_columns_once,
    pack_columns,
    settle,
    unpack_columns,
    text_or_empty,
)
from movemerit.llm.text_statistics import (
    CHARACTER_CLASSES,
    class_counts,
    extract_marked_chars,
    with_counts,
    with_repeat_counts,
    split_words,
)
from movemerit.operators.ordering import get_top_n_per_key
from movemerit.operators.skew import join_small_dimension


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. Each distance (0 to 1) is skipped below its minimum text length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.25
    min_chars_for_classes: int = 100
    max_word_distance: float = 0.2
    min_words_for_common: int = 80


def build_language_references(
    docs: DataFrame, *, common_words: int = 16, min_words: int = 1000
) -> DataFrame:
    """Compute the ``common`` words and both reference histograms over all texts of each ``lang``.

    Pass the full corpus or a trusted subset. Common words contain only letters, and ties are broken
    alphabetically. Null languages and those with fewer than ``min_words`` words are excluded.
    """
    words = docs.filter(F.col("lang").isNotNull()).select(
        "lang", F.explode(split_words(text_or_empty())).alias("word")
    )
    word, frequency = F.col("word"), F.col("times")
    vocabulary = settle(words.groupBy("lang", "word").agg(F.count("*").alias("times")))
    classes = class_counts(F.col("marks"), F.length(word), F.lit(1))
    totals = (
        with_columns_once(vocabulary, marks=extract_marked_chars(word))
        .groupBy("lang")
        .agg(
            F.sum(frequency).alias("total"),
            F.array(*(F.sum(count * frequency) for count in classes)).alias(
                "usual_classes"
            ),
        )
        .filter(F.col("total") >= min_words)
    )
    alphabetic_words = vocabulary.filter(word.rlike(r"^[\p{L}\p{M}]+\z"))
    top_words = (
        get_top_n_per_key(
            alphabetic_words, ["lang"], [frequency.desc(), word], common_words
        )
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct(frequency, word)), False).alias("top"),
            F.sum(frequency).alias("covered"),
        )
    )
    word_histogram = F.array_append("top.times", F.col("total") - F.col("covered"))
    return settle(
        totals.join(top_words, "lang", "left").select(
            "lang",
            "usual_classes",
            F.col("top.word").alias("common"),
            word_histogram.alias("usual_words"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, ``class_distance``, ``word_distance`` and quality flags to each row.

    ``base_failed`` flags texts with too few words, or too many words in repeated trigrams.
    ``kept`` flags the rest, unless a distance exceeds its threshold by more than sampling noise.
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are described
    in ``text_statistics``.

    Null text is treated as empty and therefore fails. If a text is too short for a distance, that
    distance is null and does not cause rejection. If ``lang`` is null or has no reference, the word
    distance is null and character classes are compared with the histogram pooled over all
    languages. Each row is evaluated independently.
    """
    df = pack_columns(docs, text_or_empty().alias("text"), F.col("lang"))
    df = join_small_dimension(
        df, references, "lang", "left", spread_by=[F.spark_partition_id()]
    )
    df = with_repeat_counts(with_counts(df))
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")

    # Pad each word with its own spaces so occurrences can be counted by plain substring search.
    df = with_columns_once(
        df, longest=F.array_max(F.transform("common", F.octet_length))
    )
    short_words = F.filter(
        "words", lambda word: F.octet_length(word) <= F.col("longest")
    )
    df = with_columns_once(
        df, spaced=F.concat(F.lit(" "), F.concat_ws("  ", short_words), F.lit(" "))
    )
    df = with_columns_once(df, hits=F.transform("common", _count_occurrences))
    word_histogram = F.array_append("hits", n_words - _array_sum(F.col("hits")))
    df = with_columns_once(df, own_words=word_histogram)
    reference_classes = F.coalesce("usual_classes", _pooled_class_histogram(references))
    df = with_columns_once(
        df,
        class_distance=F.when(
            word_chars >= max(thresholds.min_chars_for_classes, 1),
            jensen_shannon(F.col("classes"), reference_classes),
        ),
        word_distance=F.when(
            n_words >= max(thresholds.min_words_for_common, 1),
            jensen_shannon(F.col("own_words"), F.col("usual_words")),
        ),
    )
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    is_class_outlier = _exceeds_threshold(
        "class_distance", thresholds.max_class_distance, "classes", word_chars
    )
    is_word_outlier = _exceeds_threshold(
        "word_distance", thresholds.max_word_distance, "own_words", n_words
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return unpack_columns(
        df,
        **{name: F.col(name) for name in count_columns},
        base_failed=base_failed,
        kept=~(base_failed | is_class_outlier | is_word_outlier),
        class_distance=F.col("class_distance"),
        word_distance=F.col("word_distance"),
    )


def jensen_shannon(first: Column, second: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two count arrays with positive sums."""

    def normalize(counts: Column) -> Column:
        totals = F.array_repeat(_array_sum(counts), F.size(counts))
        return F.zip_with(counts, totals, lambda count, total: count / total)

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        normalize(first), normalize(second), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _pooled_class_histogram(references: DataFrame) -> Column:
    """Return the character class histogram summed over all references, or null if there are none."""
    histogram = F.col("usual_classes")
    counts = references.agg(
        *(F.sum(histogram[i]) for i in range(len(CHARACTER_CLASSES)))
    ).first()
    return F.lit(list(counts) if any(counts) else None).cast("array<long>")


def _exceeds_threshold(
    distance_col: str, threshold: float, histogram_col: str, sample_size: Column
) -> Column:
    """Check whether a distance exceeds its threshold after correcting for sampling bias.

    Sampling alone adds about (bins - 1) / (8 n ln 2) to the squared distance.
    """
    sampling_bias = F.try_divide(
        F.size(histogram_col) - 1, 8 * math.log(2) * sample_size
    )
    return F.coalesce(
        F.col(distance_col) ** 2 > threshold**2 + sampling_bias, F.lit(False)
    )


def _count_occurrences(word: Column) -> Column:
    padded_word = F.concat(F.lit(" "), word, F.lit(" "))
    removed_bytes = F.octet_length("spaced") - F.octet_length(
        F.replace("spaced", padded_word)
    )
    return removed_bytes / F.octet_length(padded_word)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
