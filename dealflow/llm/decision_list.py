"""Ordered threshold rules, learned by sequential covering and applied as one ``CASE`` expression.

After Cohen, "Fast effective rule induction" (ICML 1995). A rule is grown on two thirds of the examples by adding
the condition with the highest information gain, and cut back on the other third. The examples it covers are
then set aside, and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column

from dealflow.functions.columns import first_match

Examples = Mapping[str, np.ndarray]

# A rule has to be right on this share of the examples it covers, and on at least this many of them.
MIN_PRECISION = 0.8
MIN_SUPPORT = 3
MAX_CONDITIONS = 4


@dataclass(frozen=True)
class Condition:
    """A feature compared with a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Test arrays of feature values, or build the same test from their columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in the order in which they are tried. A rule applies if all its conditions hold."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """The wording of the first rule that applies to a row, or null."""
        cases = (
            (_covers(rule, features), " AND ".join(map(str, rule)))
            for rule in self.rules
        )
        return first_match(cases).cast("string")


def learn_decision_list(features: Examples, positive: np.ndarray) -> DecisionList:
    """Learn rules that pick out the ``positive`` examples, which should come in random order.

    Learning ends when no rule reaches :data:`MIN_PRECISION` and :data:`MIN_SUPPORT`, so noise yields no rules.
    """
    rules = []
    remaining = np.ones(len(positive), bool)
    while (remaining & positive).any():
        pruning = _select_every_third(remaining & positive) | _select_every_third(
            remaining & ~positive
        )
        rule = _prune_rule(
            _grow_rule(features, positive, remaining & ~pruning),
            features,
            positive,
            pruning,
        )
        if not rule:
            break
        covered = remaining & _covers(rule, features)
        if positive[covered].sum() < max(MIN_SUPPORT, MIN_PRECISION * covered.sum()):
            break
        # A later limit on the same side of a feature is tighter, and so stands for the earlier one too.
        rules.append(
            tuple(
                {
                    (condition.feature, condition.above): condition
                    for condition in rule
                }.values()
            )
        )
        remaining &= ~covered
    return DecisionList(tuple(rules))


def _covers(
    rule: Sequence[Condition], features: Examples | Mapping[str, Column]
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _select_every_third(chosen: np.ndarray) -> np.ndarray:
    return chosen & (np.cumsum(chosen) % 3 == 0)


def _grow_rule(features: Examples, positive: np.ndarray, covered: np.ndarray) -> Rule:
    """Add the most informative condition until none helps."""
    rule = []
    while len(rule) < MAX_CONDITIONS:
        offers = [
            offer
            for name, values in features.items()
            for offer in _find_best_splits(name, values[covered], positive[covered])
        ]
        gain, condition = max(offers, key=lambda offer: offer[0], default=(0, None))
        if gain <= 0:
            break
        rule.append(condition)
        covered = covered & condition.holds(features)
    return tuple(rule)


def _find_best_splits(
    feature: str, values: np.ndarray, positive: np.ndarray
) -> list[tuple[float, Condition]]:
    """The best upper and the best lower limit on a feature, each with its gain. Every gap between values is tried."""
    levels, level_of = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    up_to = np.cumsum(np.bincount(level_of))[:-1]
    hits_up_to = np.cumsum(np.bincount(level_of, positive))[:-1]
    sides = {
        False: (hits_up_to, up_to),
        True: (positive.sum() - hits_up_to, len(values) - up_to),
    }

    offers = []
    for above, (hits, covered) in sides.items():
        gains = hits * np.log2(np.maximum(hits, 1) / covered / positive.mean())
        best = gains.argmax()
        offers.append(
            (
                gains[best],
                Condition(
                    feature, above, _choose_round_threshold(*levels[best : best + 2])
                ),
            )
        )
    return offers


def _choose_round_threshold(low: float, high: float) -> float:
    """A number with few digits in the middle half of a gap."""
    middle = (low + high) / 2
    shortened = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    return next(
        number for number in shortened if abs(number - middle) <= (high - low) / 4
    )


def _prune_rule(
    rule: Rule, features: Examples, positive: np.ndarray, pruning: np.ndarray
) -> Rule:
    """The shortest beginning of a rule that does best on examples it wasn't grown on; empty if none holds up."""

    def worth(length: int) -> float:
        # Hits count for and misses against, weighted so that a rule of the least allowed precision is worth nothing.
        return (
            (positive[pruning & _covers(rule[:length], features)] - MIN_PRECISION).sum()
            if length
            else 0
        )

    return rule[: max(range(len(rule) + 1), key=worth)]
