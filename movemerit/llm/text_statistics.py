"""Word, line and character statistics, implemented with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.llm.frames import with_columns_once, word_ngram_arrays

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Regex character classes (without brackets) for characters other than lowercase or caseless letters.
_MARKED_CLASSES = {
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:?'"\p{Pd}\p{Pi}\p{Pf}()。，、""",
}
CHARACTER_CLASSES = ("lower", *_MARKED_CLASSES, "other", "gap")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalization."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def extract_marked_chars(text: Column) -> Column:
    """Remove whitespace and lowercase or caseless letters, leaving few characters to classify."""
    return F.regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")


def class_counts(
    marked_chars: Column, word_chars: Column, n_words: Column
) -> list[Column]:
    """Count the characters in each of ``CHARACTER_CLASSES``, with one ``gap`` per word."""
    marked_counts = [
        _count_chars(marked_chars, char_class)
        for char_class in _MARKED_CLASSES.values()
    ]
    other_count = F.length(
        F.regexp_replace(marked_chars, f"[{''.join(_MARKED_CLASSES.values())}]+", "")
    )
    return [
        count.cast("long")
        for count in (
            word_chars - F.length(marked_chars),
            *marked_counts,
            other_count,
            n_words,
        )
    ]


def with_counts(df: DataFrame) -> DataFrame:
    """Add ``words``, the ``classes`` histogram and four counts, computed from a non-null ``text``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line).
    """
    text, marked_chars = F.col("text"), F.col("marks")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    df = with_columns_once(
        df, words=split_words(text), marks=extract_marked_chars(text), lines=lines
    )
    df = with_columns_once(
        df,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.concat_ws("", "words")).cast("long"),
        n_symbols=_count_chars(marked_chars, _SYMBOLS).cast("long"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
    )
    histogram = F.array(
        *class_counts(marked_chars, F.col("word_chars"), F.col("n_words"))
    )
    return with_columns_once(df, classes=histogram).drop("marks", "lines")


def with_repeat_counts(df: DataFrame, width: int = 3) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by a repeated ``width``-word n-gram.

    Sorting makes equal n-grams adjacent, so a long text takes O(n log n) time and no shuffle.
    Spark interprets lambdas, so whole-array functions do everything except one comparison per word.
    """
    ngrams = F.col("runs")
    ngram_count = F.greatest(F.size("words") - (width - 1), F.lit(0))
    positions = F.slice(F.sequence(F.lit(0), ngram_count), 1, ngram_count).alias(
        "place"
    )
    df = with_columns_once(
        df,
        runs=F.sort_array(F.arrays_zip(*word_ngram_arrays("words", width), positions)),
    )

    def get_matching_positions(left: Column, right: Column) -> Column:
        covered = F.array(
            *(ngram.place + n for ngram in (left, right) for n in range(width))
        )
        for n in range(width):
            covered = F.when(left[f"w{n}"] == right[f"w{n}"], covered)
        return covered

    duplicate_positions = F.array_compact(
        F.zip_with(ngrams, F.slice(ngrams, 2, F.size(ngrams)), get_matching_positions)
    )
    n_covered = F.size(F.array_distinct(F.flatten(duplicate_positions))).cast("long")
    return with_columns_once(df, n_repeat_words=n_covered).drop("runs")


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))
