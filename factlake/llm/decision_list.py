"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

The method follows Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Measures = Mapping[str, np.ndarray] | Mapping[str, Column]

# Every Nth row of each class is held out from growing a rule and used to prune it.
PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    """The predicate ``measure > threshold`` if ``above``, else ``measure <= threshold``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, features: Measures) -> np.ndarray | Column:
        value = features[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Measures) -> np.ndarray | Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules in which the first matching rule applies."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` returning the first matching rule's text, or null if none match."""
        case = F.when(F.lit(False), "")
        for rule in self.rules:
            case = case.when(rule.holds(features), str(rule))
        return case

    def __str__(self) -> str:
        return "\n".join(
            f"{number}. {rule}" for number, rule in enumerate(self.rules, 1)
        )


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    min_precision: float,
    min_support: int,
) -> DecisionList:
    """Learn rules that cover the rows where ``target`` is true.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
    Learning stops at the first rule with fewer than ``min_support`` true positives, or with
    precision below ``min_precision`` on either all uncovered rows or the pruning set alone.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(target), bool)
    while True:
        prune_mask = np.zeros(len(target), bool)
        for in_class in (target, ~target):
            prune_mask[
                np.flatnonzero(in_class & uncovered)[PRUNE_EVERY - 1 :: PRUNE_EVERY]
            ] = True
        conditions = _grow_rule(features, target, uncovered & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, target, prune_mask)
        covered = rule.holds(features) & uncovered
        precision = min(
            _precision(target[covered]), _precision(target[covered & prune_mask])
        )
        if target[covered].sum() < min_support or precision < min_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Mapping[str, np.ndarray], target: np.ndarray, grow_mask: np.ndarray
) -> tuple[Condition, ...]:
    """Add the highest-gain condition until only positives are covered or no gain remains."""
    conditions = []
    while target[grow_mask].any() and not target[grow_mask].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[grow_mask], target[grow_mask])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        grow_mask = grow_mask & condition.holds(features)
    return tuple(conditions)


def _find_best_splits(
    name: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split per direction, with its FOIL gain and relative gap (a tie-breaker)."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    counts_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, target))[:-1]
    counts_by_direction = {
        False: (positives_below, counts_below),
        True: (target.sum() - positives_below, len(target) - counts_below),
    }
    splits = []
    for above, (positives, counts) in counts_by_direction.items():
        gains = positives * np.log2(np.maximum(positives, 1) / counts / target.mean())
        best = gains.argmax()
        low, high = unique_values[best : best + 2]
        condition = Condition(name, above, float((low + high) / 2))
        splits.append(
            (float(gains[best]), float((high - low) / values.std()), condition)
        )
    return splits


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix maximizing true minus false positives on the pruning set."""

    def score_rule(rule: Rule) -> int:
        labels = target[rule.holds(features) & prune_mask]
        return 2 * int(labels.sum()) - len(labels)

    return max(
        (Rule(conditions[:end]) for end in range(1, len(conditions) + 1)),
        key=score_rule,
    )


def _precision(labels: np.ndarray) -> float:
    return float(labels.mean()) if len(labels) else 0.0
