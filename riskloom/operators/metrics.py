"""Exact classification metrics for any number of groups at once.

Functions take scored rows, with a 0/1 ``flag`` and a ``probability``, and the grouping columns
``group_cols``. Rows are pre-aggregated by score before sorting, and no group is ever sorted
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null, array_literal
from riskloom.functions.scores import (
    PREDICTION,
    PROBABILITY,
    cross_entropy,
    hard_label,
    positive_probability,
)
from riskloom.operators.groups import salted_join
from riskloom.operators.running import (
    BLOCK,
    RunningAggregate,
    assign_range_blocks,
    repartition_by_block,
    row_number,
    running_totals_by_block,
)
from riskloom.operators.splits import FOLD, filter_labelled
from riskloom.schema import LABEL

CANDIDATE = "candidate_id"


def with_decisions(predictions: DataFrame) -> DataFrame:
    """Replace the logged class probabilities ``proba`` with ``probability`` and ``target_pred``."""
    probability = positive_probability(F.col("proba"))
    prediction_cols = {PROBABILITY: probability, PREDICTION: hard_label(probability)}
    return predictions.withColumns(prediction_cols).drop("proba")


def with_outcomes(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join logged predictions to labels, keeping rows with a candidate, fold, probability and known label."""
    valid_predictions = with_decisions(predictions).where(
        all_not_null([CANDIDATE, FOLD, PROBABILITY])
    )
    return salted_join(valid_predictions, filter_labelled(labels), ["id"])


def prediction_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows per predicted class, with their ``fraction`` of the group and ``position`` by descending count."""
    window = Window.partitionBy(*group_cols)
    return (
        predictions.where(all_not_null([*group_cols, PREDICTION]))
        .groupBy(*group_cols, PREDICTION)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("fraction", F.col("n_rows") / F.sum("n_rows").over(window))
        .withColumn(
            "position",
            F.row_number().over(window.orderBy(F.desc("n_rows"), PREDICTION)),
        )
    )


def score_counts(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str | Column = PROBABILITY,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and any ``extra_aggs`` per group and distinct ``score``."""
    score = F.col(score) if isinstance(score, str) else score
    return scored.groupBy(*group_cols, score.alias("score")).agg(
        *_class_counts(), *extra_aggs
    )


def roc_auc(
    scored: DataFrame, group_cols: Sequence[str], score: str | Column = PROBABILITY
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and ``auc``, the probability that a default scores higher than a non-default.

    Ties count as half. ``auc`` is null for a group with only one class.
    """
    return auc_from_counts(score_counts(scored, group_cols, score), group_cols)


def auc_and_loss(
    scored: DataFrame, group_cols: Sequence[str], score: str | Column = PROBABILITY
) -> DataFrame:
    """Compute the ``roc_auc`` and ``log_loss`` metrics from a single set of score counts."""
    loss = cross_entropy(F.col(PROBABILITY), F.col(LABEL))
    loss_sums = (
        F.sum(F.when(F.col(LABEL) == label, loss).otherwise(0.0)).alias(f"loss_{label}")
        for label in (0, 1)
    )
    totals = auc_from_counts(
        score_counts(scored, group_cols, score, *loss_sums), group_cols
    )
    unweighted = F.try_divide(
        F.col("loss_0") + F.col("loss_1"), F.col("n_neg") + F.col("n_pos")
    )
    balanced = (F.try_divide("loss_0", "n_neg") + F.try_divide("loss_1", "n_pos")) / 2
    return totals.select(
        *group_cols,
        "auc",
        unweighted.alias("log_loss"),
        F.coalesce(balanced, unweighted).alias("balanced_log_loss"),
    )


def auc_from_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` from ``score_counts`` by counting concordant pairs within score blocks, then across them."""
    blocks = repartition_by_block(assign_range_blocks(counts, [*group_cols, "score"]))
    per_block = _aggregate_wins(_with_tied_wins(blocks), [*group_cols, BLOCK], "score")
    return _wins_to_auc(_aggregate_wins(per_block, group_cols, BLOCK))


def approx_roc_auc(
    scored: DataFrame, group_cols: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute ``approx_auc`` within ``max_error`` of the exact AUC, in one pass and without sorting the input.

    Each class is approximated by ``m`` evenly spaced quantiles from a mergeable sketch. The error in its
    CDF is at most ``1 / (2m)`` plus the sketch's rank error, and the AUC error is at most the sum of
    both classes' errors. Quantiles are observed scores, so ties are preserved.
    """
    n_quantiles = round(2 / max_error)
    levels = array_literal(
        ((step + 0.5) / n_quantiles for step in range(n_quantiles)), "double"
    )

    def class_quantiles(label: int) -> Column:
        scores = F.when(F.col(LABEL) == label, F.col(PROBABILITY))
        return F.percentile_approx(scores, levels, accuracy=5 * n_quantiles)

    sketches = scored.groupBy(*group_cols).agg(
        F.struct(*_class_counts()).alias("sizes"),
        F.array(class_quantiles(0), class_quantiles(1)).alias("classes"),
    )
    keys = [*group_cols, "sizes"]
    quantile_scores = sketches.select(
        *keys, F.posexplode("classes").alias(LABEL, "scores")
    ).select(*keys, LABEL, F.explode("scores").alias(PROBABILITY))
    estimates = _wins_to_auc(
        _aggregate_wins(
            _with_tied_wins(score_counts(quantile_scores, keys)), keys, "score"
        )
    )
    return estimates.select(*group_cols, "sizes.*", F.col("auc").alias("approx_auc"))


def roc_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one ROC ``point`` per distinct score, highest first, counting the rows at or above that threshold."""
    points = running_totals_by_block(
        score_counts(scored, group_cols),
        group_cols,
        [F.desc("score")],
        point=row_number(),
        tp=RunningAggregate(F.sum, F.col("n_pos"), group_total="positives"),
        fp=RunningAggregate(F.sum, F.col("n_neg"), group_total="negatives"),
    )
    return points.select(
        *group_cols,
        "point",
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "positives").alias("tpr"),
        F.try_divide("fp", "negatives").alias("fpr"),
    )


def log_loss(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the mean cross-entropy, both unweighted and class-balanced."""
    loss = cross_entropy(F.col(PROBABILITY), F.col(LABEL))
    neg_loss, pos_loss = (
        F.avg(F.when(F.col(LABEL) == label, loss)) for label in (0, 1)
    )
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg(loss).alias("log_loss"),
        F.coalesce((neg_loss + pos_loss) / 2, F.avg(loss)).alias("balanced_log_loss"),
    )


def confusion_totals(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and the total ``loss``. All are additive across batches."""
    prediction = hard_label(F.col(PROBABILITY))
    label = F.col(LABEL)
    cases = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return scored.groupBy(*group_cols).agg(
        *(
            F.count_if((prediction == y_pred) & (label == y_true)).alias(name)
            for name, (y_pred, y_true) in cases.items()
        ),
        F.sum(cross_entropy(F.col(PROBABILITY), label)).alias("loss"),
    )


def cutoff_sweep(
    scored: DataFrame,
    group_cols: Sequence[str],
    cutoff_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute confusion matrix counts and the default rate among approved rows at each cut-off.

    Rows are pre-aggregated by the number of cut-offs they exceed, so only those few counts are exploded.
    """
    cutoff_pcts = sorted(cutoff_pcts)
    n_exceeded = sum(
        (hard_label(F.col(PROBABILITY), percent / 100) for percent in cutoff_pcts),
        F.lit(0),
    )
    is_rejected = F.col("score") > F.col("n_lower")

    def sum_where(condition: Column, count_col: str) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return (
        score_counts(scored, group_cols, n_exceeded)
        .select(
            "*",
            F.posexplode(array_literal(cutoff_pcts, "int")).alias(
                "n_lower", "cutoff_pct"
            ),
        )
        .groupBy(*group_cols, "cutoff_pct")
        .agg(
            sum_where(is_rejected, "n_pos").alias("tp"),
            sum_where(is_rejected, "n_neg").alias("fp"),
            sum_where(~is_rejected, "n_pos").alias("fn"),
            sum_where(~is_rejected, "n_neg").alias("tn"),
        )
        .withColumn(
            "approved_default_rate", F.try_divide("fn", F.col("fn") + F.col("tn"))
        )
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col(LABEL) == 1).alias("n_pos"),
        F.count_if(F.col(LABEL) == 0).alias("n_neg"),
    ]


def _with_tied_wins(counts: DataFrame) -> DataFrame:
    # Count pairs as doubles: a few billion rows per class would overflow a bigint.
    return counts.withColumn("wins", F.col("n_pos") / 2 * F.col("n_neg"))


def _aggregate_wins(
    score_ranges: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Merge ordered score ranges, adding a concordant pair for each default and each non-default in a lower range."""
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_neg_below = F.coalesce(F.sum("n_neg").over(preceding), F.lit(0)).cast("double")
    return (
        score_ranges.withColumn("wins", F.col("wins") + F.col("n_pos") * n_neg_below)
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in score_ranges.columns
                if name not in (*group_cols, order_by)
            )
        )
    )


def _wins_to_auc(totals: DataFrame) -> DataFrame:
    n_pairs = F.col("n_pos").cast("double") * F.col("n_neg")
    return totals.withColumn("auc", F.try_divide("wins", n_pairs)).drop("wins")
