"""Synthetic sample texts covering typical inputs and edge cases."""

import random

from hypothesis import strategies as st
from pyspark.sql import functions as F


def random_words(seed, count, letters="abcdefghijklmnop"):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


# Covers blanks, unusual whitespace, special tokens, Unicode case mapping and one very long text.
EDGE_CASE_TEXTS = dict(
    enumerate(
        [
            None,
            "",
            " \t\r\n\x0b\x0c ",
            "a",
            "  padded  text \n",
            "no break   em　 wide\x85 next\x1c \x00 nul  end",
            "ΟΔΟΣ İstanbul STRAẞE é é 🙂👩‍👩‍👧 漢字 ١٢٣",
            "it's we'll 'RE a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> x</w> e.g., 1,000.5",
            "one\r\ntwo\r\none\r\n\n \n \ntwo\r\n",
            "la " * 400,
            "z" * 20_000,
            " ".join(random_words("long", 30_000)),
        ],
        -3,
    )
)

_EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'aZsé\u0301\u00a0\u2003\x85\x1fΣ1",
    "  ",
    "the",
    "<|endoftext|>",
    "</w>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row id variant score kept words spans leaks path values gaps classes common _salt a.b "
    "token_ids n_words lang_pred accepted"
).split()


def with_clashing_columns(df):
    """Add each of ``CLASHING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def assert_passed_through(df, *overwritten_columns):
    """Assert that each extra column appears once and exactly ``overwritten_columns`` changed."""
    row = df.first()
    assert len(set(df.columns)) == len(df.columns)
    assert {name for name in CLASHING_COLUMNS if row[name] != name} == set(
        overwritten_columns
    )
