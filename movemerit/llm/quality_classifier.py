"""Interpretable rule-based quality classifier (Friedman and Popescu, "Rule Ensembles", 2008).

Shallow trees are trained on text statistics. The path to each node defines a rule: a conjunction of
threshold conditions. Lasso logistic regression selects a sparse subset of these rules, which is
compiled into a single column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from movemerit.llm.frames import (
    broadcast_if_small,
    with_columns_once,
    pack_columns,
    settle,
    unpack_columns,
    text_or_empty,
)
from movemerit.llm.text_statistics import CHARACTER_CLASSES, with_counts
from movemerit.llm.trees import Split, Tree, fit_forest

_LASSO_STEPS = 2000


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching SQL rules."""

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """Return the probability of good quality, computed from the text statistics columns."""
        terms = [f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items()]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    trees: int = 24,
    depth: int = 3,
    l1_penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit a rule ensemble to the 0/1 ``quality`` in ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by hash. Duplicate rows count once;
    null labels and labels without a document are ignored. With fewer than two classes, the model
    has no rules and the score is the smoothed fraction of positive labels.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").alias("label")
    )
    valid_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = settle(
        valid_labels.orderBy(F.xxhash64("doc_id", "label")).limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = _with_statistics(
        texts.join(broadcast_if_small(sampled_labels, max_examples), "doc_id")
    )
    examples = settle(
        sample.select("doc_id", "label", *_statistic_columns())
        .distinct()
        .drop("doc_id")
    )
    n_positive, n_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (n_positive and n_negative):
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})

    forest = fit_forest(examples, trees, depth, min_leaf=2)
    paths = {rule for tree in forest for rule in extract_rules(tree)}
    rules = sorted(paths, key=lambda rule: (rule.count(" AND "), rule))
    if not rules:
        return RuleEnsemble(math.log(n_positive / n_negative), {})
    # Aggregate rows with the same label and matching rules into one weighted training row.
    flags = ", ".join(f"IF({rule}, '1', '0')" for rule in rules)
    rule_mask = F.expr(f"concat({flags})").alias("holds")
    patterns = sorted(
        examples.select(rule_mask, "label").groupBy("holds", "label").count().collect()
    )
    masks, targets, counts = map(np.array, zip(*patterns, strict=True))
    matrix = np.array([list(map(int, mask)) for mask in masks], float)
    # Deduplicate rules that match the same rows, keeping the one with the fewest conditions.
    matrix, unique_indices = np.unique(matrix, axis=1, return_index=True)
    rules = [rules[index] for index in unique_indices]
    intercept, *weights = fit_lasso_logistic(
        matrix, targets, counts, l1_penalty
    ).tolist()
    weighted_rules = zip(rules, weights, strict=True)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def fit_lasso_logistic(
    matrix: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimize L1-regularized mean log loss.

    ``penalty`` scales the L1 norm of the weights. Accelerated proximal gradient descent (FISTA)
    sets the weights of uninformative features to exactly zero.
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ matrix
    design = np.hstack([np.ones((len(matrix), 1)), matrix - means])
    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = np.append(0, np.full(matrix.shape[1], step_size * penalty))
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        errors = (1 + np.tanh(design @ lookahead / 2)) / 2 - targets
        updated = lookahead - step_size * (errors * sample_weights) @ design
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return np.append(weights[0] - means @ weights[1:], weights[1:]).round(6)


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and ``predicted``, which is 1 when ``score >= 0.5``.

    Each row is scored independently, using only its full ``text``. Null text is treated as empty.
    """
    df = _with_statistics(pack_columns(docs, text_or_empty().alias("text")))
    score = F.col("score")
    return unpack_columns(
        with_columns_once(df, score=model.score()),
        score=score,
        predicted=(score >= 0.5).cast("int"),
    )


def extract_rules(
    tree: Tree, path: dict[tuple[str, str], float] | None = None
) -> Iterator[str]:
    """Yield the SQL predicate for each non-root node, keeping only the tightest thresholds."""
    if path:
        yield " AND ".join(
            f"{name} {op} {value!r}D" for (name, op), value in sorted(path.items())
        )
    if isinstance(tree, Split):
        for op, branch in ("<=", tree.low), (">", tree.high):
            yield from extract_rules(
                branch, (path or {}) | {(tree.feature, op): tree.threshold}
            )


def _with_statistics(df: DataFrame) -> DataFrame:
    return with_columns_once(with_counts(df), **_statistic_columns())


def _statistic_columns() -> dict[str, Column]:
    def safe_divide(count: Column, total: Column | str) -> Column:
        return count / F.greatest(total, F.lit(1))

    n_lines = (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    )
    class_shares = {
        f"{name}_share": safe_divide(F.col("classes")[index], "word_chars")
        for index, name in enumerate(CHARACTER_CLASSES[:-1])
    }
    return class_shares | {
        "word_count": F.col("n_words").cast("double"),
        "word_length": safe_divide(F.col("word_chars"), "n_words"),
        "distinct_word_share": safe_divide(
            F.size(F.array_distinct("words")), "n_words"
        ),
        "words_per_line": F.col("n_words") / n_lines,
        "duplicate_line_share": F.col("n_dup_lines") / n_lines,
        "symbols_per_word": safe_divide(F.col("n_symbols"), "n_words"),
    }
