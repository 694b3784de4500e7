"""Decision lists learned by sequential covering, with rules grown and pruned as in RIPPER (Cohen, 1995)."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from thermatlas.llm.boosting import compute_bin_thresholds

_MAX_THRESHOLDS = 128


class Condition(NamedTuple):
    """A predicate on one feature: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]
ArraysByName = dict[str, np.ndarray]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            lambda a, b: a & b,
            (condition.test(col(condition.statistic)) for condition in rule),
        )
        case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
    return case_expr


def learn_rules(
    features: ArraysByName, targets: np.ndarray, min_cover: int = 2
) -> list[Rule]:
    """Learn an ordered list of rules that match the positive rows, where ``targets`` is true.

    Each rule is grown on two thirds of the rows not yet covered, and pruned on the remaining third.
    Learning stops at the first rule that covers fewer than ``min_cover`` positives or has a precision of at most 50%.
    """
    bin_edges = {
        name: _round_thresholds(compute_bin_thresholds(values, _MAX_THRESHOLDS))
        for name, values in features.items()
    }
    rules, remaining = [], np.arange(len(targets))
    while targets[remaining].any():
        by_class = remaining[np.argsort(~targets[remaining], kind="stable")]
        grow_rows, prune_rows = np.delete(by_class, np.s_[2::3]), by_class[2::3]
        rule = _prune_rule(
            _grow_rule(features, targets, grow_rows, bin_edges),
            features,
            targets,
            prune_rows,
        )
        covered, covered_holdout = (
            _filter_covered_rows(rule, features, rows)
            for rows in (remaining, prune_rows)
        )
        is_reliable = all(
            targets[rows].mean() > 0.5
            for rows in (covered, covered_holdout)
            if len(rows)
        )
        if not rule or targets[covered].sum() < min_cover or not is_reliable:
            break
        rules.append(rule)
        remaining = np.setdiff1d(remaining, covered)
    return rules


def _round_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Round to three significant digits so that rules are readable and behave exactly as printed."""
    return np.unique([float(f"{threshold:.3g}") for threshold in thresholds])


def _filter_covered_rows(
    rule: Rule, features: ArraysByName, rows: np.ndarray
) -> np.ndarray:
    for condition in rule:
        rows = rows[condition.test(features[condition.statistic][rows])]
    return rows


def _grow_rule(
    features: ArraysByName,
    targets: np.ndarray,
    rows: np.ndarray,
    bin_edges: ArraysByName,
) -> Rule:
    """Add the condition with the highest FOIL gain until only positives are covered. Wider margins break ties."""
    rule = ()
    while not targets[rows].all():
        candidates = []
        for name, thresholds in bin_edges.items():
            bins = np.searchsorted(thresholds, features[name][rows])
            cum_counts = np.cumsum(
                [
                    np.bincount(bins, weights, len(thresholds) + 1)
                    for weights in (targets[rows], None)
                ],
                1,
            )
            for above, (positives, covered) in enumerate(
                (cum_counts[:, :-1], cum_counts[:, -1:] - cum_counts[:, :-1])
            ):
                gains = positives * np.log2(
                    np.maximum(positives, 1)
                    / np.maximum(covered, 1)
                    / targets[rows].mean()
                )
                best = thresholds[gains == gains.max()]
                candidates.append(
                    (
                        gains.max(),
                        len(best),
                        Condition(name, bool(above), float(best[len(best) // 2])),
                    )
                )
        gain, _, condition = max(candidates)
        if gain < 1e-9:
            break
        rule, rows = (*rule, condition), _filter_covered_rows(
            (condition,), features, rows
        )
    return rule


def _prune_rule(
    rule: Rule, features: ArraysByName, targets: np.ndarray, rows: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes covered positives minus negatives on ``rows``."""
    prefixes = (
        [rule[:length] for length in range(1, len(rule) + 1)]
        if targets[rows].any()
        else []
    )
    return max(
        prefixes,
        key=lambda prefix: (
            2 * targets[_filter_covered_rows(prefix, features, rows)] - 1
        ).sum(),
        default=rule,
    )
