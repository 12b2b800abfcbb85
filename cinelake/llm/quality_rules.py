"""Interpretable quality rules, learned as a decision list by sequential covering (Cohen, "RIPPER", 1995).

Each rule is grown one threshold at a time on two thirds of the labelled rows and pruned on the remaining third.
The rows it covers are removed before the next rule is grown. Each threshold is chosen from one histogram of
all labelled rows, whose size depends only on the number of features. No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from math import log2
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.text_statistics import RATIOS, text_statistics
from cinelake.sources.workspace import ScratchSpace, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = ("n_words", *RATIOS)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return (
            F.col(self.feature) > self.threshold
            if self.above
            else F.col(self.feature) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows matching all of its conditions. Its string form is a valid Spark SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(self) -> Column:
        return reduce(and_, (condition.holds() for condition in self.conditions))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class _Coverage(NamedTuple):
    """Counts of bad and good rows matching a conjunction in the growing and pruning sets."""

    bad: int
    good: int
    pruning_bad: int
    pruning_good: int

    def plus(self, other: _Coverage, sign: int = 1) -> _Coverage:
        return _Coverage(*(left + sign * right for left, right in zip(self, other)))

    def gain_over(self, parent: _Coverage) -> float:
        """Return the FOIL information gain relative to `parent`."""
        return self.bad and self.bad * log2(
            self.bad / (self.bad + self.good) * (parent.bad + parent.good) / parent.bad
        )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build an ordered CASE expression that returns the first matching rule as a string, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), str(rule))
    return case_expr


def _round_midpoint(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of `low` and `high`."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _candidate_splits(
    df: DataFrame, features: Sequence[str]
) -> Iterator[tuple[float, float, Condition, _Coverage]]:
    """Yield (gain, gap width, condition, coverage) for both sides of each split between adjacent histogram bins.

    Bins are 3% wide on a logarithmic scale, so each feature has at most a few hundred.
    """
    feature_values = df.select(
        "bad", "pruning", F.posexplode(F.array(*features)).alias("feature", "value")
    )
    grouped = feature_values.groupBy(
        "feature", F.floor(32 * F.asinh(F.col("value") * 1000)).alias("bin")
    )
    predicates = [
        "bad AND NOT pruning",
        "NOT bad AND NOT pruning",
        "bad AND pruning",
        "NOT bad AND pruning",
    ]
    counts = F.array(
        *(F.count_if(F.expr(predicate)) for predicate in predicates)
    ).alias("counts")
    histogram = sorted(
        grouped.agg(
            F.min("value").alias("low"), F.max("value").alias("high"), counts
        ).collect()
    )
    for feature_idx, group in groupby(histogram, key=lambda row: row.feature):
        bins = list(group)
        cumulative = list(
            accumulate((_Coverage(*row.counts) for row in bins), _Coverage.plus)
        )
        for left_coverage, left_bin, right_bin in zip(cumulative, bins, bins[1:]):
            threshold = _round_midpoint(left_bin.high, right_bin.low)
            gap = right_bin.bin - left_bin.bin
            for above, coverage in (
                (False, left_coverage),
                (True, cumulative[-1].plus(left_coverage, -1)),
            ):
                yield coverage.gain_over(cumulative[-1]), gap, Condition(
                    features[feature_idx], above, threshold
                ), coverage


def _grow_and_prune(
    df: DataFrame, features: Sequence[str], max_conditions: int
) -> tuple[Rule, _Coverage] | None:
    """Greedily add conditions until no good rows are covered, then keep the prefix that scores best on the pruning set."""
    candidates: list[tuple[Rule, _Coverage]] = []
    conditions = ()
    while len(conditions) < max_conditions and (
        not candidates or candidates[-1][1].good
    ):
        gain, _, condition, coverage = max(
            _candidate_splits(df, features), default=(0, 0, None, None)
        )
        if gain <= 0:
            break
        df = df.filter(condition.holds())
        conditions = (*conditions, condition)
        candidates.append((Rule(conditions), coverage))
    return max(
        candidates,
        key=lambda candidate: candidate[1].pruning_bad - candidate[1].pruning_good,
        default=None,
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    max_conditions: int = 4,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that reject label 0, using all rows of `statistics` with a match in `labels` (`doc_id`, `label`).

    Training stops at the first rule that covers fewer than `min_support` bad rows, or whose precision is
    below `min_precision` overall or on the pruning set. Rows with a null or NaN feature are ignored.
    Ties in gain favour the wider gap, and ties in pruning favour the shorter rule. No rules are returned
    unless both good and bad rows are present.
    """
    labelled = statistics.select("doc_id", *features).join(
        labels.select("doc_id", "label"), "doc_id"
    )
    flags = (F.col("label") == 0).alias("bad"), (
        F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    ).alias("pruning")
    rules = []
    with ScratchSpace(statistics.sparkSession) as scratch:
        uncovered = scratch.materialize(
            labelled.select(
                *flags, *(F.col(name).cast("double") for name in features)
            ).dropna()
        )
        while candidate := _grow_and_prune(uncovered, features, max_conditions):
            rule, coverage = candidate
            totals = (
                coverage.bad + coverage.pruning_bad,
                coverage.good + coverage.pruning_good,
            )
            pruning_counts = coverage.pruning_bad, coverage.pruning_good
            if totals[0] < min_support or any(
                bad < min_precision * (bad + good)
                for bad, good in (totals, pruning_counts)
            ):
                break
            rules.append(rule)
            uncovered = uncovered.filter(~rule.holds())
    return rules


def fails_base_rules() -> Column:
    """Return a predicate matching documents that are too short or mostly repetition."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `base_failed`, `rejected_by` (the first matching learned rule) and `kept` (true if the row passes both checks)."""
    evaluated = statistics.withColumns(
        {"base_failed": fails_base_rules(), "rejected_by": first_matching_rule(rules)}
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def evaluate_documents(
    documents: DataFrame, labels: DataFrame
) -> tuple[DataFrame, list[Rule]]:
    """Compute text statistics once, learn rules from labelled documents that pass the base rules, and apply them.

    Every input row is evaluated; see `text_statistics`. Null or empty texts fail the base rules.
    """
    statistics = materialize(text_statistics(documents))
    rules = learn_rules(statistics.filter(~fails_base_rules()), labels)
    return apply_rules(statistics, rules), rules
