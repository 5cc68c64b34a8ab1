"""Model selection from per-fold results: scorers, cross-validation means, rankings and the comparison report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scores import PROBABILITY, hard_label
from riskloom.operators.metrics import CANDIDATE, log_loss, roc_auc
from riskloom.operators.splits import FOLD, N_FOLDS
from riskloom.session import checkpointed

# Means that agree to this many decimals are tied; smaller differences come from floating-point summation order.
_TIE_DECIMALS = 9

Metric = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Scorer:
    """Wraps a metric as a score where higher is always better.

    Attributes:
        metric: Takes scored rows and grouping columns, and returns one row per group.
        column: The result column that holds the metric value.
        greater_is_better: If false, the metric is negated.
    """

    name: str
    metric: Metric = field(repr=False)
    column: str
    greater_is_better: bool = True

    def evaluate(self, predictions: DataFrame, by: Sequence[str]) -> DataFrame:
        value = F.col(self.column).cast("double")
        score = value if self.greater_is_better else 0.0 - value
        return self.metric(predictions, by).select(*by, score.alias("value"))


AUC = Scorer("auc", roc_auc, "auc")
NEG_LOG_LOSS = Scorer("neg_log_loss", log_loss, "log_loss", greater_is_better=False)


def decision_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the AUC of hard 0/1 predictions, which equals their balanced accuracy."""
    return roc_auc(predictions, by, hard_label(F.col(PROBABILITY)))


def rank_candidates(predictions: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Rank candidates per scorer by their mean ``value`` across folds, with the best at ``position`` 1."""
    predictions = checkpointed(predictions) if len(scorers) > 1 else predictions
    fold_scores = [
        scorer.evaluate(predictions, [CANDIDATE, FOLD]).withColumn(
            "scorer", F.lit(scorer.name)
        )
        for scorer in scorers
    ]
    rank_window = Window.partitionBy("scorer").orderBy(
        F.round("value", _TIE_DECIMALS).desc(), CANDIDATE
    )
    return (
        reduce(DataFrame.unionByName, fold_scores)
        .groupBy("scorer", CANDIDATE)
        .agg(F.avg("value").alias("value"))
        .withColumn("position", F.row_number().over(rank_window))
    )


def mean_auc(fold_aucs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the unweighted mean AUC across folds and the number of folds with a non-null AUC."""
    return fold_aucs.groupBy(*by).agg(
        F.avg("auc").alias("mean_auc"), F.count("auc").alias("n_folds")
    )


def fold_report(
    fold_aucs: DataFrame, by: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """Pivot fold AUCs to one row per model with ``fold_1`` to ``fold_<n>`` and their ``mean_auc``."""
    folds = range(1, n_folds + 1)
    fold_cols = [
        F.max(F.when(F.col(FOLD) == fold, F.col("auc"))).alias(f"fold_{fold}")
        for fold in folds
    ]
    valid_folds = fold_aucs.where(F.col(FOLD).between(1, n_folds))
    return valid_folds.groupBy(*by).agg(*fold_cols, F.avg("auc").alias("mean_auc"))


def best_per_group(
    df: DataFrame, by: Sequence[str], score_col: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return each group's row with the highest non-null ``score_col``, breaking ties by ascending ``tie_breakers``."""
    sort_key = F.struct(
        (-F.round(score_col, _TIE_DECIMALS)).alias("shortfall"), *tie_breakers
    )
    payload = F.struct(*(name for name in df.columns if name not in by))
    best = (
        df.where(F.col(score_col).isNotNull())
        .groupBy(*by)
        .agg(F.min_by(payload, sort_key).alias("best"))
    )
    return best.select(*by, "best.*")
