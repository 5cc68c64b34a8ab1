"""Queries for model training, hyperparameter tuning and scoring.

These queries use all rows and all features. Each takes a single tree limit, ``max_trees``, which applies to all its
trials, folds and refits. The default runs in minutes; None uses each family's full 1,500 to 5,000 trees.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import search
from riskloom.models.risk_model import RiskModel
from riskloom.models.settings import (
    FAMILIES,
    FAST_BALANCED,
    PENALTY_KIND,
    SLOW_BALANCED,
    SUBSAMPLED,
    Settings,
)
from riskloom.models.validation import SearchResult
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.matrix import ROW_INDEX
from riskloom.plans import retraining, scoring, selection
from riskloom.plans.training import Experiment, train_for_next_loan
from riskloom.queries.warehouse import Warehouse
from riskloom.schema import FEATURES

TreeLimit = int | None
DEFAULT_MAX_TREES = 20


def gbt_slow_balanced(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Fit a class-weighted GBT with a low learning rate on the training set; return probabilities of default."""
    return _train(Warehouse(spark, data_dir), SLOW_BALANCED.within_budget(max_trees))


def gbt_subsampled(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Fit an unweighted GBT with row and feature subsampling; return probabilities of default."""
    return _train(Warehouse(spark, data_dir), SUBSAMPLED.within_budget(max_trees))


def gbt_fast_balanced(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Fit a class-weighted GBT with a high learning rate and a leaf limit; return probabilities of default."""
    return _train(Warehouse(spark, data_dir), FAST_BALANCED.within_budget(max_trees))


def cross_validate(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Return out-of-fold probabilities and AUCs from five stratified folds with early stopping."""
    tables = Warehouse(spark, data_dir)
    return _experiment(tables).cross_validate(
        SUBSAMPLED.within_budget(max_trees), tables.output("folds")
    )


def learning_curve(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Return training loss, validation loss and validation AUC by boosting iteration."""
    tables = Warehouse(spark, data_dir)
    settings = SLOW_BALANCED.within_budget(max_trees)
    return _experiment(tables).trace_learning_curve(settings, tables.output("curves"))


def fit_early_stopping(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Add trees until the validation AUC stops improving, and keep the best iteration's model."""
    tables = Warehouse(spark, data_dir)
    settings = SUBSAMPLED.within_budget(max_trees)
    settings = replace(
        settings, patience=min(settings.patience, max(settings.max_trees // 2, 1))
    )
    return _experiment(tables).train_with_early_stopping(
        settings, tables.output("model")
    )


def grid_search(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Grid-search three depths and three leaf penalties on five stratified folds, and flag the best trial."""
    result = _search(
        Warehouse(spark, data_dir),
        search.DEPTH_AND_PENALTY_GRID.within_budget(max_trees),
    )
    return create_small_dataframe(
        spark,
        (
            (
                trial.settings.max_depth,
                trial.settings.penalty,
                PENALTY_KIND,
                result.n_rows,
            )
            + (*trial.scores.values(), trial.mean_score, trial is result.best)
            for trial in result.trials
        ),
        "max_depth int, penalty int, penalty_kind string, n_train bigint, fold_1 double, fold_2 double, "
        "fold_3 double, fold_4 double, fold_5 double, mean_auc double, is_best boolean",
    )


def grid_search_early_stopping(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Grid-search three depths on five shuffled folds with early stopping, and report the tree count for a refit."""
    result = _search(
        Warehouse(spark, data_dir),
        search.EARLY_STOPPED_DEPTH_GRID.within_budget(max_trees),
    )
    return create_small_dataframe(
        spark,
        (
            (
                trial.settings.max_depth,
                fold,
                result.n_rows,
                auc,
                trial.best_iterations.get(fold),
            )
            + (trial.mean_score, trial.n_trees, trial is result.best)
            for trial in result.trials
            for fold, auc in trial.scores.items()
        ),
        "max_depth int, fold int, n_train bigint, auc double, best_iteration int, "
        "mean_auc double, n_trees int, is_best boolean",
    )


def sampled_search(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Run 15 seeded random search trials over depth, leaf limit and leaf penalty on one validation set."""
    result = _search(
        Warehouse(spark, data_dir), search.SAMPLED_TREE_SHAPES.within_budget(max_trees)
    )
    return create_small_dataframe(
        spark,
        (
            (
                trial_number,
                result.n_rows,
                trial.settings.max_depth,
                trial.settings.num_leaves,
            )
            + (
                trial.settings.penalty,
                PENALTY_KIND,
                trial.mean_score,
                trial is result.best,
            )
            for trial_number, trial in enumerate(result.trials, start=1)
        ),
        "trial int, n_train bigint, max_depth int, num_leaves int, "
        "penalty double, penalty_kind string, auc double, is_best boolean",
    )


def compare_model_families(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = 10
) -> DataFrame:
    """Tune, cross-validate, refit, test and save each model family, and return a comparison report.

    This fits 93 models, so the default ``max_trees`` is half that of the other queries.
    """
    tables = Warehouse(spark, data_dir)
    return _experiment(tables).compare_families(
        tables.output("comparison"), max_trees=max_trees
    )


def holdout_evaluate(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Fit the three model families on the saved matrix and compare them on the same holdout set."""
    families = [settings.within_budget(max_trees) for settings in FAMILIES.values()]
    return selection.evaluate_on_holdout(
        spark, Warehouse(spark, data_dir).path("saved_matrix"), families
    )


def select_and_fit(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Cross-validate each family's first candidate on the saved matrix's CSV; refit and save the best."""
    tables = Warehouse(spark, data_dir)
    candidates = selection.first_candidates(spark, tables.path("model_candidates"))
    trial_settings = [
        settings.within_budget(max_trees) for settings in candidates.values()
    ]
    result = selection.select_and_fit(
        spark, tables.export_saved_matrix_csv(), tables.output("model"), trial_settings
    )
    return create_small_dataframe(
        spark,
        (
            (candidate_id, trial.settings.family, result.n_rows)
            + (*trial.scores.values(), trial.mean_score, trial is result.best)
            for candidate_id, trial in zip(candidates, result.trials, strict=True)
        ),
        "candidate_id bigint, family string, n_rows bigint, "
        "fold_1 double, fold_2 double, fold_3 double, mean_auc double, is_best boolean",
    )


def model_save_load(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Score the saved matrix with a fitted model, its reloaded copy, and a model refitted from the saved settings."""
    tables = Warehouse(spark, data_dir)
    paths = tables.path("saved_matrix"), tables.output("model")
    fitted = selection.fit_saved_matrix(
        spark, *paths, SUBSAMPLED.within_budget(max_trees)
    )
    loaded = RiskModel.load(spark, tables.output("model"))
    refitted = selection.fit_saved_matrix(spark, *paths, loaded.booster.settings)

    models = {"p_fitted": fitted, "p_loaded": loaded, "p_refitted": refitted}
    df = tables.saved_matrix().rows
    for output_col, model in models.items():
        df = model.booster.predict(df, output_col)
    return df.select(ROW_INDEX, "id", *models)


def score_raw_histories(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Score applicants with a saved model; return the predicted class, probability and aligned features."""
    tables = Warehouse(spark, data_dir)
    scored = scoring.score_applicants(
        spark,
        tables.path("scoring_history"),
        save_scoring_model(tables, max_trees),
        tables.output("predictions"),
    )
    return scored.rows.select("id", "target_pred", "probability", FEATURES)


def train_and_score_from_raw(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Encode, fit, save, reload and score in one call, on all features."""
    tables = Warehouse(spark, data_dir)
    paths = map(tables.path, ("credit_history", "credit_target", "scoring_history"))
    return scoring.train_and_score(
        spark, *paths, tables.output("run"), SUBSAMPLED.within_budget(max_trees)
    )


def rescore_changed_borrowers(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Store scores for all borrowers, then rescore those with updates and report which decisions changed."""
    tables = Warehouse(spark, data_dir)
    history_path = tables.path("credit_history")
    scores_path = tables.output("scores")
    model_path = save_scoring_model(tables, max_trees)
    scoring.store_scores(spark, history_path, model_path, scores_path)
    return scoring.rescore_changed(
        spark, history_path, tables.path("history_updates"), model_path, scores_path
    )


def feature_importance(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Rank the raw features and the history length by permutation importance (decrease in test AUC)."""
    return _experiment(Warehouse(spark, data_dir)).rank_features(
        SUBSAMPLED.within_budget(max_trees)
    )


def fit_named_label(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Predict from earlier loans whether the latest is ``late`` by 5 to 30 days, with a positive class weight of 2."""
    tables = Warehouse(spark, data_dir)
    paths = (tables.path("credit_history"), tables.output("run"))
    is_late = F.col("is_zero_loans530") == 0
    return train_for_next_loan(
        spark,
        *paths,
        "late",
        is_late,
        SUBSAMPLED.within_budget(max_trees),
        positive_weight=2,
    )


def log_training_runs(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Log each candidate's learning curves, predictions and scores on five saved-matrix folds; return the curves."""
    tables = Warehouse(spark, data_dir)
    settings_by_id = selection.all_candidates(spark, tables.path("model_candidates"))
    candidates = {
        candidate_id: settings.within_budget(max_trees)
        for candidate_id, settings in settings_by_id.items()
    }
    return selection.log_runs(
        spark, tables.path("saved_matrix"), candidates, tables.output("runs")
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Fit a serving model, retrain with the history and label updates, and promote the new model if it ranks better."""
    tables = Warehouse(spark, data_dir)
    base_paths = (tables.path("credit_history"), tables.path("credit_target"))
    serving_path = tables.output("serving")
    retraining.fit_serving_model(
        spark, *base_paths, serving_path, SUBSAMPLED.within_budget(max_trees)
    )
    feed_paths = tables.path("history_updates"), tables.path("target_lines")
    return retraining.retrain_and_promote(
        spark, *base_paths, *feed_paths, serving_path, tables.output("run")
    )


def save_scoring_model(tables: Warehouse, max_trees: TreeLimit) -> str:
    """Fit a model on the saved matrix and return the path that it was saved to."""
    path = tables.output("model")
    selection.fit_saved_matrix(
        tables.spark,
        tables.path("saved_matrix"),
        path,
        SUBSAMPLED.within_budget(max_trees),
    )
    return path


def _experiment(tables: Warehouse) -> Experiment:
    return Experiment(
        tables.spark, tables.path("credit_history"), tables.path("credit_target")
    )


def _search(tables: Warehouse, search_config: search.Search) -> SearchResult:
    return _experiment(tables).search(search_config, tables.output("search"))


def _train(tables: Warehouse, settings: Settings) -> DataFrame:
    return _experiment(tables).train(settings, tables.output(settings.family))
