"""Ordered lists of threshold rules, learned by sequential covering with reduced-error pruning.

Rule growing by information gain and pruning follow Cohen, "Fast effective rule induction" (1995).
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_PRUNE_SET_STRIDE = 3
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `measure > threshold` if `above`, otherwise `measure <= threshold`."""

    measure: str
    above: bool
    threshold: float

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = features[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds[T: (np.ndarray, Column)](self, features: Mapping[str, T]) -> T:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_, [condition.holds(features) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules evaluated in order. Rows that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none match."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, min_support: float = 0.003
) -> DecisionList:
    """Learn rules that cover the rows flagged by `is_bad`. The input rows must be in random order.

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest. Learning stops at the first rule whose
    precision is at most 50% on the pruning set or not significantly above 50% on both sets combined, or that covers less
    than `min_support` of all rows. Random label noise and single-class samples therefore produce no rules.
    """
    rules, uncovered = [], np.ones(len(is_bad), bool)
    while (is_bad & uncovered).any():
        prune_mask = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            prune_mask[
                np.flatnonzero(class_mask & uncovered)[
                    _PRUNE_SET_STRIDE - 1 :: _PRUNE_SET_STRIDE
                ]
            ] = True
        conditions = _grow_rule(features, is_bad, uncovered & ~prune_mask)
        if not conditions:
            break
        prefixes = [
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        rule = max(
            prefixes,
            key=lambda prefix: _rejection_margin(
                is_bad[prefix.holds(features) & prune_mask]
            ),
        )
        covered = rule.holds(features) & uncovered
        is_significant = _rejection_margin(
            is_bad[covered]
        ) >= _STANDARD_ERRORS * np.sqrt(covered.sum())
        if (
            not is_significant
            or _rejection_margin(is_bad[covered & prune_mask]) <= 0
            or covered.sum() < min_support * len(is_bad)
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _rejection_margin(is_bad: np.ndarray) -> int:
    """Return the number of bad rows minus the number of good rows in a set of rejected rows."""
    return 2 * np.count_nonzero(is_bad) - len(is_bad)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the condition with the highest information gain until no good rows are covered or no gain remains."""
    conditions = []
    while is_bad[mask].any() and not is_bad[mask].all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name][mask], is_bad[mask])
        ]
        gain, condition = max(splits, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(features)
    return tuple(conditions)


def _find_best_splits(
    feature: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the information gain and condition of the best `>` split and the best `<=` split on a feature."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.bincount(inverse).cumsum()[:-1]
    bad_below = np.bincount(inverse, is_bad).cumsum()[:-1]
    splits = []
    for above, n_rows, n_bad in (
        (True, len(is_bad) - rows_below, is_bad.sum() - bad_below),
        (False, rows_below, bad_below),
    ):
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_rows / is_bad.mean())
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Condition(
                    feature,
                    above,
                    _rounded_midpoint(unique_values[best], unique_values[best + 1]),
                ),
            )
        )
    return splits


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint of `low` and `high` to the fewest significant digits that keep it near the middle."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    valid_candidates = (
        value
        for value in candidates
        if abs(value - midpoint) < (high - low) / 4 and value < high
    )
    return next(valid_candidates, float(low))
