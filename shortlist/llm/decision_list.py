"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the rows by FOIL gain and pruned on the other third, as in
Cohen's "Fast Effective Rule Induction" (1995). The rows that it covers are then removed.
"""

import itertools
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](
        self, features: Mapping[str, Values]
    ) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds[Values: (np.ndarray, Column)](
        self, features: Mapping[str, Values]
    ) -> Values:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as a string, or null."""
        case = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(rule.holds(features), str(rule))
        return case


def learn_decision_list(
    features: Features,
    wanted: np.ndarray,
    min_precision: float = 0.9,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive (``wanted``) rows. Rows should be in random order.

    A candidate rule is grown from each feature's best condition, because the condition with the
    highest initial gain may only be a weak proxy. Learning stops when the best candidate fails to
    exceed ``min_precision`` on the remaining rows by a margin of ``min_support`` positive rows per
    condition.
    """

    def score_rule(rule: Rule, samples: Features, labels: np.ndarray) -> float:
        covered_labels = labels[rule.holds(samples)]
        penalty = (1 - min_precision) * min_support * len(rule.conditions)
        return covered_labels.sum() - min_precision * len(covered_labels) - penalty

    rules = []
    while wanted.any():
        is_holdout = np.where(wanted, np.cumsum(wanted), np.cumsum(~wanted)) % 3 == 0
        score_on_holdout = partial(
            score_rule, samples=_rows(features, is_holdout), labels=wanted[is_holdout]
        )
        score_on_all = partial(score_rule, samples=features, labels=wanted)
        train_features = _rows(features, ~is_holdout)
        candidates = filter(
            None,
            (
                _grow_rule(train_features, wanted[~is_holdout], name)
                for name in features
            ),
        )
        rule = max(
            (
                _prune_rule(Rule(conditions), score_on_holdout)
                for conditions in candidates
            ),
            key=score_on_all,
            default=None,
        )
        if rule is None or score_on_all(rule) <= 0:
            break
        rules.append(rule)
        covered = rule.holds(features)
        features, wanted = _rows(features, ~covered), wanted[~covered]
    return DecisionList(tuple(rules))


def _rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _grow_rule(
    features: Features, wanted: np.ndarray, first_feature: str
) -> tuple[Condition, ...]:
    """Greedily add conditions until only positive rows are covered or none has a positive gain."""
    conditions = []
    while wanted.any() and not wanted.all():
        names = features if conditions else [first_feature]
        candidates = [_best_condition(name, features[name], wanted) for name in names]
        gain, condition = max(candidates, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, wanted = _rows(features, covered), wanted[covered]
    return tuple(conditions)


def _best_condition(
    name: str, values: np.ndarray, wanted: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition, trying both sides of every split point."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    rows_below = np.cumsum(np.bincount(value_indices))[:-1]
    positives_below = np.cumsum(np.bincount(value_indices, weights=wanted))[:-1]
    row_counts = np.stack([rows_below, len(wanted) - rows_below])
    positive_counts = np.stack([positives_below, wanted.sum() - positives_below])
    gains = positive_counts * np.log2(
        np.maximum(positive_counts, 1) / row_counts / wanted.mean()
    )
    above, split_index = np.unravel_index(gains.argmax(), gains.shape)
    low = float(unique_values[split_index])
    high = float(unique_values[split_index + 1])
    midpoint = (low + high) / 2
    return float(gains.max()), Condition(
        name, bool(above), midpoint if midpoint < high else low
    )


def _prune_rule(rule: Rule, score_fn: Callable[[Rule], float]) -> Rule:
    """Drop conditions one at a time, as long as the rule's score does not decrease."""
    while (num_conditions := len(rule.conditions)) > 1:
        pruned = max(
            map(Rule, itertools.combinations(rule.conditions, num_conditions - 1)),
            key=score_fn,
        )
        if score_fn(pruned) < score_fn(rule):
            break
        rule = pruned
    return rule
