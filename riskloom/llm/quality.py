"""Interpretable quality classifier based on a sparse ensemble of weighted rules.

Candidate rules are extracted from shallow trees, one per path from a root. Lasso logistic regression selects a small
subset, which is compiled into a single column expression (Friedman and Popescu's rule ensembles, 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.forest import fit_forest, repartition_for_fit
from riskloom.llm.frames import sample_labelled_examples
from riskloom.llm.logistic import fit_lasso
from riskloom.llm.text_statistics import STATISTICS, text_statistics
from riskloom.models.trees import Split, Tree


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, text: Column | str) -> Column:
        """Return the probability of good quality, using only the full text. Null is scored as an empty string."""
        statistics = text_statistics(text)
        log_odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = F.lit(True)
            for condition in rule:
                matches &= condition.holds(statistics)
            log_odds += matches.cast("double") * weight
        return 1 / (1 + F.exp(-log_odds))

    def describe(self) -> list[str]:
        """Return the rules as SQL with their weights, sorted by descending absolute weight."""
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.3f} if {_rule_to_sql(rule)}" for rule, weight in ranked_rules
        ]


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_trees: int = 16,
    depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit rules of up to ``depth`` conditions to ``labels`` (``doc_id``, ``label``: 1 for good, 0 for bad).

    Training uses a seeded sample of at most ``max_examples`` labelled documents; see ``sample_labelled_examples``
    for null and duplicate label handling. Unless both classes are present, the model has no rules and scores every
    text at the smoothed positive rate, which is 0.5 when there are no examples.
    """
    sample_df = sample_labelled_examples(docs, labels, max_examples, seed)
    train_df = repartition_for_fit(
        sample_df.select("label", text_statistics("text").alias("of")).select(
            "label", "of.*"
        )
    )
    n_total, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    trees = (
        fit_forest(train_df, STATISTICS, n_trees, depth, seed)
        if 0 < n_positive < n_total
        else []
    )
    rules = sorted({rule for tree in trees for rule in tree_paths(tree)})
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_total - n_positive + 1)), {})

    # Examples that match the same rules have identical feature vectors, so only their counts are collected.
    rule_matches = F.expr(f"array({', '.join(map(_rule_to_sql, rules))})").alias(
        "rules"
    )
    counts = (
        train_df.groupBy(rule_matches)
        .agg(F.sum("label"), F.count("*"))
        .orderBy("rules")
        .toArrow()
    )
    patterns = (
        counts["rules"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, len(rules))
    )
    intercept, weights = fit_lasso(
        patterns, counts[1].to_numpy(), counts[2].to_numpy(), l1_penalty
    )
    weighted_rules = zip(rules, weights.tolist(), strict=True)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a quality ``score`` column to ``docs``, replacing any existing column of that name."""
    return docs.withColumn("score", model.probability("text"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, with columns unchanged. Duplicates are kept or dropped together."""
    return docs.where(model.probability("text") >= min_score)


def tree_paths(tree: Tree, path: Rule = ()) -> Iterator[Rule]:
    """Yield the conditions on the path to each non-root node. A tighter bound replaces an earlier one."""
    if isinstance(tree, Split):
        statistic = STATISTICS[tree.place]
        for above, child in ((False, tree.at_most), (True, tree.above)):
            other_conditions = (
                cond
                for cond in path
                if (cond.statistic, cond.above) != (statistic, above)
            )
            rule = tuple(
                sorted((*other_conditions, Condition(statistic, above, tree.threshold)))
            )
            yield rule
            yield from tree_paths(child, rule)


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule))
