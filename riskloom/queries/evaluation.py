"""Metrics, rankings and reports for the predictions and learning curves logged during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import calibration, curves, insights, metrics, selection
from riskloom.operators.metrics import CANDIDATE
from riskloom.operators.splits import FOLD
from riskloom.plans.reports import write_cv_report
from riskloom.queries.warehouse import Warehouse
from riskloom.sources.tables import write_table

# Demonstrates a pitfall: negating a higher-is-better metric ranks the worst candidate first.
NEG_LABEL_AUC = selection.Scorer(
    "neg_label_auc", selection.decision_auc, "auc", greater_is_better=False
)


def predict_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of default and predicted 0/1 label for each logged prediction."""
    return metrics.with_decisions(Warehouse(spark, data_dir).predictions())


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each candidate's predictions per class, ranking classes by descending count."""
    return metrics.prediction_counts(predict_label(spark, data_dir), [CANDIDATE])


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return each candidate's step function from score to default rate, using all folds."""
    warehouse = Warehouse(spark, data_dir)
    return write_table(
        calibration.fit_calibration(warehouse.scored_predictions(), [CANDIDATE]),
        warehouse.output("levels"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per candidate and fold."""
    return metrics.roc_auc(
        Warehouse(spark, data_dir).scored_predictions(), [CANDIDATE, FOLD]
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's AUC over all folds to within 0.002, without sorting the predictions."""
    return metrics.approx_roc_auc(
        Warehouse(spark, data_dir).scored_predictions(), [CANDIDATE], 0.002
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's full ROC curve over all its out-of-fold predictions."""
    return metrics.roc_curve(
        Warehouse(spark, data_dir).scored_predictions(), [CANDIDATE]
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and class-balanced log loss per candidate and fold."""
    return metrics.log_loss(
        Warehouse(spark, data_dir).scored_predictions(), [CANDIDATE, FOLD]
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and default rate among approved borrowers at cutoffs from 5% to 95%."""
    return metrics.cutoff_sweep(
        Warehouse(spark, data_dir).scored_predictions(), [CANDIDATE]
    )


def auc_by_history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's AUC per history length band."""
    warehouse = Warehouse(spark, data_dir)
    return insights.auc_by_history_length(
        warehouse.predictions(), warehouse.labels(), warehouse.history()
    )


def custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates with three scorers, each defined by a metric and an optimization direction."""
    scorers = (selection.AUC, NEG_LABEL_AUC, selection.NEG_LOG_LOSS)
    return selection.rank_candidates(
        Warehouse(spark, data_dir).scored_predictions(), scorers
    )


def mean_cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's unweighted mean AUC across folds."""
    return selection.mean_auc(roc_auc(spark, data_dir), [CANDIDATE])


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hyperparameters with the highest mean cross-validated AUC for each model family."""
    candidate_scores = mean_cv_score(spark, data_dir).join(
        Warehouse(spark, data_dir).candidates(), CANDIDATE
    )
    return selection.best_per_group(
        candidate_scores, ["family"], "mean_auc", [CANDIDATE]
    ).select(
        "family",
        CANDIDATE,
        "mean_auc",
        "n_folds",
        "max_depth",
        "l2",
        "num_leaves",
        "learning_rate",
    )


def cv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of each candidate's five fold AUCs and their mean, and read it back."""
    warehouse = Warehouse(spark, data_dir)
    paths = map(
        warehouse.path, ("fold_predictions", "credit_target", "model_candidates")
    )
    return write_cv_report(spark, *paths, warehouse.output("report"))


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each learning curve's early stopping iteration and best iteration, given its candidate's patience."""
    warehouse = Warehouse(spark, data_dir)
    return curves.find_early_stopping_points(
        warehouse.curve_points(), warehouse.candidates()
    )


def mean_best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's mean best AUC and tree count for refitting, flagging the best run per model family."""
    return curves.summarise_runs(
        early_stopping(spark, data_dir), Warehouse(spark, data_dir).candidates()
    )


def mean_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each candidate's learning curves over folds and runs to show where overfitting starts."""
    return curves.mean_curves(Warehouse(spark, data_dir).curve_points())
