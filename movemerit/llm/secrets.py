"""Detect and mask credentials using only built-in Spark functions.

A high-recall regex extracts candidates. Most are digests, identifiers and long words, so a random
forest trained on labelled findings classifies each one by its length, character class transitions,
dictionary coverage, document path and surrounding words.
The forest is compiled into a column expression, so a scan is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from movemerit.llm.frames import (
    KEY_COLUMNS,
    with_columns_once,
    document_key,
    pack_columns,
    settle,
    unpack_columns,
    text_or_empty,
)
from movemerit.llm.trees import Tree, fit_forest, tree_to_sql

_CANDIDATE_PATTERN = r"""(?x) (?<![A-Za-z0-9]) (?:
    # a key file
    -----BEGIN\x20[A-Z\x20]{0,20}PRIVATE\x20KEY-----[A-Za-z0-9+/=\s]++
    -----END\x20[A-Z\x20]{0,20}PRIVATE\x20KEY-----
  | # a password in a URL
    (?<=:) (?<=://[^\s/:@]{1,64}:) [^\s/@]{6,}+ (?=@)
  | # an assigned value, quoted or bare
    (?<=["']) (?<=[=:]\x20?["']) [^\s"']{8,}+ (?=["'])
  | (?<=[=:]\x20?) (?!//|\w+://) [!\#-%*+\--9?-Z^_a-z~]{8,}+ ={0,2} (?!\p{L})
  | # any long token
    (?<![\p{L}_+/-]) [\w+/-]{20,}+ (?:\.[\w-]{10,}+){0,2}+ (?:={1,2}+(?![\w"'])|(?!=))
)"""
_BEFORE, _AFTER = 48, 24
_FINDING_COLUMNS = ("value", "before", "after", "path")

# Keywords that indicate a credential, and keywords that indicate a likely false positive.
_SECRET_WORDS = (
    r"token|secret|passw|pwd|passphrase|credential|auth(?!or\b)|bearer|(?<!public.)key"
)
_HARMLESS_WORDS = (
    r"sha\d|md5|hash|digest|checksum|commit|revision|etag|uuid|integrity|_id\b|public"
)
# Prefixes of well-known provider tokens, JWTs and PEM keys.
_TOKEN_PREFIX_PATTERN = "^(A[KS]IA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----)"
_SAMPLE_PATHS = "test|example|sample|fixture|docs?/|readme"
_SETTINGS_PATHS = r"\.env|conf|settings|secret|credential|\.ya?ml$|\.ini$|\.properties$"
_GENERATED_PATHS = r"lock|\.sum$|\.min\.|\.log$"

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple(
    """access account add address admin and api application auth base bean buffer build cache change
    check class client code config connection content context control count create data default
    delete demo dummy element enter env error event example factory fake field file filter find for
    format from function get goes group handler header here home host http image index info input
    insert item key library line link list load local lookup main manager message method model
    module name new node none null number object option order output page param password path
    placeholder private process project property provider public query read redacted replace request
    required resource response result sample secret server service session set setting share source
    start state static store stream string system table template test text the this time token type
    update user util value version view window with write your""".split()
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    trees: tuple[Tree, ...]
    dictionary: tuple[str, ...]


def fit_secrets(
    findings: DataFrame,
    *,
    dictionary: tuple[str, ...] = DICTIONARY,
    max_examples: int = 50_000,
    trees: int = 25,
    depth: int = 9,
) -> SecretModel:
    """Train a model on reviewed ``list_candidates`` rows labelled with a boolean ``is_secret``.

    At most ``max_examples`` distinct findings are sampled by hash; unlabelled rows are ignored.
    With no training examples, every candidate is classified as a secret.
    """
    labelled = findings.filter(F.col("is_secret").isNotNull() & (F.length("value") > 0))
    sample = labelled.select(*_FINDING_COLUMNS, "is_secret").distinct()
    sample = sample.orderBy(F.xxhash64(*sample.columns)).limit(max_examples)
    features = _extract_finding_features(dictionary)
    examples = settle(
        sample.select(F.col("is_secret").cast("int").alias("label"), *features)
    )
    forest = [1] if examples.isEmpty() else fit_forest(examples, trees, depth)
    return SecretModel(tuple(forest), dictionary)


def list_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return candidate secrets for review.

    Output columns are ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path``.
    ``start`` is a zero-based code point offset. ``path_col`` names the source path column.
    Candidates from duplicate rows are returned once.
    """
    df = _with_candidates(docs.select("doc_id", *document_key(), *_inputs(path_col)))
    exploded = df.select(
        "doc_id", *KEY_COLUMNS, "path", F.posexplode("candidates").alias("n", "found")
    )
    window = Window.partitionBy(*KEY_COLUMNS, "path").orderBy("n")
    end = F.sum(F.col("found.gap") + F.length("found.value")).over(window)
    start = (end - F.length("found.value")).alias("start")
    return exploded.distinct().select(
        "doc_id", start, "found.value", "found.before", "found.after", "path"
    )


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secret_score`` to findings from ``list_candidates`` or another scanner.

    Filter on the score to drop false positives and keep the locations of secrets. A null or empty
    ``value`` scores 0, null context is treated as empty, and each row is scored independently.
    """
    df = pack_columns(findings, *map(F.col, _FINDING_COLUMNS))
    features = F.when(
        F.length("value") > 0, F.struct(*_extract_finding_features(model.dictionary))
    )
    df = with_columns_once(df, features=F.array_compact(F.array(features)))
    return unpack_columns(
        df, secret_score=F.coalesce(F.get(_score_candidates(model), 0), F.lit(0.0))
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = None,
    *,
    min_score: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the secrets in ``text``, and add ``n_candidates``, ``n_secrets`` and ``secret_score``.

    A candidate's score is the fraction of trees that classify it as a secret. A row's score is its
    highest candidate score, or 0 if it has none. Null text stays null, a null path is treated as
    empty, and each row is scanned independently.
    """
    return unpack_columns(
        _with_scores(docs, model, path_col),
        text=_mask_text(min_score, mask),
        n_candidates=F.size("values").cast("long"),
        n_secrets=F.size(F.filter("scores", lambda score: score >= min_score)).cast(
            "long"
        ),
        secret_score=F.coalesce(F.array_max("scores"), F.lit(0.0)),
    )


def mask_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str | None = None,
    *,
    min_score: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask secrets in ``text`` as ``scan_secrets`` does, without adding or changing other columns."""
    return unpack_columns(
        _with_scores(docs, model, path_col), text=_mask_text(min_score, mask)
    )


def _with_scores(
    docs: DataFrame, model: SecretModel, path_col: str | None
) -> DataFrame:
    def build_features(candidate: Column) -> Column:
        return F.struct(
            *_extract_features(
                candidate.value,
                candidate.before,
                candidate.after,
                F.col("path"),
                model.dictionary,
            )
        )

    df = _with_candidates(pack_columns(docs, *_inputs(path_col)))
    df = with_columns_once(df, features=F.transform("candidates", build_features))
    return with_columns_once(df, scores=_score_candidates(model))


def _score_candidates(model: SecretModel) -> Column:
    """Return the fraction of trees that classify each struct in ``features`` as a secret."""
    votes = " + ".join(tree_to_sql(tree, "own") for tree in model.trees)
    return F.expr(f"transform(features, own -> ({votes}) / {len(model.trees)})")


def _mask_text(min_score: float, mask: str) -> Column:
    masked_values = F.zip_with(
        "values",
        "scores",
        lambda value, score: F.when(score >= min_score, mask).otherwise(value),
    )
    segments = F.zip_with(
        "gaps", masked_values, lambda gap, value: F.concat_ws("", gap, value)
    )
    return F.when(F.col("row.text").isNotNull(), F.array_join(segments, ""))


def _inputs(path_col: str | None) -> list[Column]:
    source_path = (
        F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    )
    return [text_or_empty().alias("text"), source_path.alias("path")]


def _with_candidates(df: DataFrame) -> DataFrame:
    """Add the matched ``values``, the ``gaps`` around them, and ``candidates`` with context."""
    df = with_columns_once(
        df, values=F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)
    )
    gaps = F.when(F.size("values") > 0, F.split("text", _CANDIDATE_PATTERN)).otherwise(
        F.array("text")
    )

    def add_context(value: Column, index: Column) -> Column:
        before = F.col("gaps")[index]
        after = F.col("gaps")[index + 1]
        return F.struct(
            value.alias("value"),
            F.right(before, F.lit(_BEFORE)).alias("before"),
            F.left(after, F.lit(_AFTER)).alias("after"),
            F.length(before).alias("gap"),
        )

    return with_columns_once(
        with_columns_once(df, gaps=gaps), candidates=F.transform("values", add_context)
    )


def _extract_finding_features(dictionary: tuple[str, ...]) -> list[Column]:
    return _extract_features(
        *(F.coalesce(name, F.lit("")) for name in _FINDING_COLUMNS), dictionary
    )


def _extract_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: tuple[str, ...],
) -> list[Column]:
    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / F.length(value)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(f"(?i){pattern}"))

    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    unmatched_length = F.length(
        F.regexp_replace(value, f"(?i){dictionary_pattern}", "")
    )
    identifier = F.regexp_extract(before, r"\W?[\w.-]+\W*\z", 0)
    features = {
        "length": F.length(value),
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_changes": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": match_rate("[a-z](?=[A-Z])"),
        "separators": match_rate("[-_./]"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - unmatched_length / F.length(value),
        "issuer_prefix": value.rlike(_TOKEN_PREFIX_PATTERN),
        "sample_path": count_matches(path, _SAMPLE_PATHS),
        "settings_path": count_matches(path, _SETTINGS_PATHS),
        "generated_path": count_matches(path, _GENERATED_PATHS),
        "secret_name": count_matches(identifier, _SECRET_WORDS),
        "harmless_name": count_matches(identifier, _HARMLESS_WORDS),
        "secret_neighbours": count_matches(
            F.concat_ws(" ", before, after), _SECRET_WORDS
        ),
        "harmless_neighbours": count_matches(
            F.concat_ws(" ", before, after), _HARMLESS_WORDS
        ),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "in_url": before.rlike(r"://[^\s/]+:\z") & after.startswith("@"),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]
