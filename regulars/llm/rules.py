"""Quality rules learned as a decision list and applied as one Spark conditional expression.

Uses sequential covering as in IREP and RIPPER (Cohen, 1995): grow a conjunction of thresholds on
two thirds of the examples, prune it on the rest, remove the examples it covers, and repeat.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.labelled import SampleLimit, sample_labelled_docs
from regulars.llm.statistics import compute_text_statistics

# Features available to rules, each a ratio of two counts from `compute_text_statistics`. None of
# them drifts with text length, so rules generalise to texts longer than any labelled example.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Threshold:
    feature: str
    comparison: str
    value: float

    def holds(self, features):
        """Evaluate the threshold on a mapping of feature names to Spark columns or NumPy arrays."""
        return _COMPARISONS[self.comparison](features[self.feature], self.value)

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that rejects the documents matching all of them."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features):
        return reduce(
            operator.and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limit: SampleLimit = SampleLimit(),
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that match documents labelled 0, from a sample within `limit`.

    A rule must have precision above 0.5 on any held-out examples it covers, and correctly match at
    least `min_support` examples overall. Returns no rules unless both classes are present.
    """
    stats_df = compute_text_statistics(sample_labelled_docs(docs, labels, label, limit))
    examples = sorted(
        stats_df.select(
            "doc.draw", "doc.label", *_build_feature_columns().values()
        ).collect()
    )
    matrix = np.array([row[1:] for row in examples], float).reshape(
        -1, 1 + len(FEATURES)
    )
    return fit_sequential_covering(
        dict(zip(FEATURES, matrix.T[1:])), matrix[:, 0] == 0, min_support
    )


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return `compute_text_statistics` output plus `rejected_by`, the first matching rule or null.

    Rows are evaluated independently, regardless of their ids and other columns. Every feature is 0
    for a null or empty text. Empty input gives empty output.
    """
    features = _build_feature_columns()
    rejected_by = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        rejected_by = rejected_by.when(rule.holds(features), str(rule))
    return compute_text_statistics(docs).withColumn("rejected_by", rejected_by)


def fit_sequential_covering(
    features: dict[str, np.ndarray], is_bad: np.ndarray, min_support: int
) -> list[Rule]:
    """Learn rules that cover the examples flagged by `is_bad`. The examples must be shuffled."""
    rules, remaining = [], np.ones(len(is_bad), bool)
    grow_mask = np.arange(len(is_bad)) % 3 < 2
    while thresholds := _grow_rule(features, is_bad, remaining & grow_mask):
        rule = _prune_rule(thresholds, features, is_bad, remaining & ~grow_mask)
        covered = remaining & rule.holds(features)
        holdout_labels = is_bad[covered & ~grow_mask]
        if is_bad[covered].sum() < min_support or (
            len(holdout_labels) and holdout_labels.mean() <= 0.5
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: F.col(a) / F.greatest(b, F.lit(1)) for name, (a, b) in FEATURES.items()
    }


def _grow_rule(
    features: dict[str, np.ndarray], is_bad: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add thresholds until only bad examples are covered or none has a positive gain."""
    thresholds = []
    while is_bad[covered].any() and not is_bad[covered].all():
        candidates = [
            _find_best_threshold(name, comparison, values[covered], is_bad[covered])
            for name, values in features.items()
            for comparison in _COMPARISONS
        ]
        gain, _, threshold = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(features)
    return thresholds


def _find_best_threshold(
    name: str, comparison: str, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Threshold | None]:
    """Return the best split's FOIL gain, its normalised margin (a tie-breaker) and its threshold."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, None
    true_positives, total = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (is_bad, None)
    )
    if comparison == ">":
        true_positives = is_bad.sum() - true_positives
        total = len(is_bad) - total
    gains = true_positives * (
        np.log(np.maximum(true_positives, 1) / total) - np.log(is_bad.mean())
    )
    best_idx = gains.argmax()
    lower, upper = unique_values[best_idx : best_idx + 2].tolist()
    threshold = Threshold(name, comparison, (lower + upper) / 2)
    return gains[best_idx], (upper - lower) / values.std(), threshold


def _prune_rule(
    thresholds: list[Threshold],
    features: dict[str, np.ndarray],
    is_bad: np.ndarray,
    holdout_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule with the best Laplace precision on held-out examples."""

    def laplace_precision(rule: Rule) -> float:
        covered_labels = is_bad[holdout_mask & rule.holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(thresholds[: n + 1])) for n in range(len(thresholds))),
        key=laplace_precision,
    )
