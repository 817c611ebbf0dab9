"""Pure-Python reference implementation of sequential covering over (features, label) rows.

A condition is a (feature, above, threshold) tuple, and a rule is a list of conditions.
"""

import itertools
import math
from collections import Counter

MIN_PRECISION, MIN_SUPPORT = 0.9, 2


def learn_rules(rows):
    """Learn rules by sequential covering and return them in the order they were found."""
    rules = []
    while hits(rows):
        label_counts, grow_set, prune_set = Counter(), [], []
        for features, label in rows:
            label_counts[label] += 1
            (grow_set if label_counts[label] % 3 else prune_set).append(
                (features, label)
            )
        grown = [grow_rule(grow_set, first_feature) for first_feature in rows[0][0]]
        pruned = [prune_rule(rule, prune_set) for rule in grown if rule]
        best = max(pruned, key=lambda rule: score_rule(rule, rows), default=None)
        if best is None or score_rule(best, rows) <= 0:
            break
        rules.append(best)
        rows = [row for row in rows if not covered_rows(best, [row])]
    return rules


def grow_rule(rows, first_feature):
    rule = []
    while 0 < hits(rows) < len(rows):
        candidates = [
            (name, above, (low + high) / 2)
            for name in (rows[0][0] if rule else [first_feature])
            for above in (False, True)
            for low, high in itertools.pairwise(
                sorted({features[name] for features, _ in rows})
            )
        ]
        best = max(
            candidates, key=lambda condition: foil_gain(condition, rows), default=None
        )
        if best is None or foil_gain(best, rows) <= 0:
            break
        rule.append(best)
        rows = covered_rows([best], rows)
    return rule


def prune_rule(rule, rows):
    candidates = [rule[:i] + rule[i + 1 :] for i in reversed(range(len(rule)))]
    best = max(candidates, key=lambda candidate: score_rule(candidate, rows))
    return (
        prune_rule(best, rows)
        if best and score_rule(best, rows) >= score_rule(rule, rows)
        else rule
    )


def foil_gain(condition, rows):
    covered = covered_rows([condition], rows)
    return hits(covered) and hits(covered) * math.log2(
        hits(covered) / len(covered) / (hits(rows) / len(rows))
    )


def score_rule(rule, rows):
    covered = covered_rows(rule, rows)
    return (
        hits(covered)
        - MIN_PRECISION * len(covered)
        - (1 - MIN_PRECISION) * MIN_SUPPORT * len(rule)
    )


def covered_rows(rule, rows):
    return [
        row
        for row in rows
        if all((row[0][name] > threshold) == above for name, above, threshold in rule)
    ]


def hits(rows):
    return sum(label for _, label in rows)
