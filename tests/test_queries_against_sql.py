"""Tests that every query with an exact expected result matches its DuckDB reference SQL."""

import pytest

from riskloom.queries import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    sampling,
    sampling_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

CASES = [
    (features.category_vocabulary, features_sql.CATEGORY_VOCABULARY),
    (features.one_hot_encode, features_sql.LOAN_INDICATORS),
    (features.history_length, features_sql.HISTORY_LENGTHS),
    (features.recency_row_weights, features_sql.ROW_WEIGHTS),
    (features.history_totals, features_sql.HISTORY_TOTALS),
    (features.count_encode, features_sql.COUNT_PROFILES),
    (features.recency_encode, features_sql.RECENCY_PROFILES),
    (features.prepare_count_dataset, features_sql.COUNT_PROFILES),
    (features.prepare_weight_dataset, features_sql.RECENCY_PROFILES),
    (features.assemble_labelled, features_sql.LABELLED_CELLS),
    (features.assemble_unlabelled, features_sql.APPLICANT_CELLS),
    (features.training_matrix, features_sql.TRAINING_MATRIX),
    (features.scoring_matrix, features_sql.SCORING_MATRIX),
    (features.assemble_features, features_sql.LABELLED_VECTORS),
    (features.align_to_training_schema, features_sql.ALIGNED_VECTORS),
    (features.preview_rows, features_sql.FIRST_ALIGNED_VECTORS),
    (features.encode_event_histories, features_sql.EVENT_PROFILES),
    (ingestion.scan_history_files, ingestion_sql.HISTORY_FILE_RANGE),
    (ingestion.scan_feature_parts, ingestion_sql.PART_COLUMN_COVERAGE),
    (ingestion.export_wide_parts, ingestion_sql.EXPORTED_PARTS),
    (ingestion.assemble_wide_parts, ingestion_sql.ASSEMBLED_PARTS),
    (ingestion.scan_labels_csv, ingestion_sql.LABEL_LINES),
    (ingestion.matrix_csv_round_trip, ingestion_sql.SAVED_VECTORS),
    (ingestion.validate_histories, ingestion_sql.VALIDATION_RESULTS_PER_FILE),
    (ingestion.merge_history_updates, ingestion_sql.MERGED_HISTORY),
    (ingestion.merge_label_deliveries, ingestion_sql.MERGED_LABELS),
    (ingestion.refresh_profiles, ingestion_sql.REFRESHED_PROFILES),
    (ingestion.file_feature_profile, ingestion_sql.FILE_FEATURE_PROFILE),
    (ingestion.label_coverage, ingestion_sql.LABEL_COVERAGE),
    (ingestion.vocabulary_drift, ingestion_sql.VOCABULARY_DRIFT),
    (sampling.ordered_stratified_kfold, sampling_sql.ORDERED_FOLDS),
    (sampling.balanced_class_weights, sampling_sql.CLASS_WEIGHTS),
    (sampling.table_shape, sampling_sql.DATASET_SHAPES),
    (sampling.impute_mode, sampling_sql.MODE_FILLED_VECTORS),
    (sampling.fill_zero, sampling_sql.ZERO_FILLED_VECTORS),
    (sampling.fold_imputation, sampling_sql.FOLD_FILL_VALUES),
    (evaluation.predict_label, evaluation_sql.DECISIONS),
    (evaluation.prediction_counts, evaluation_sql.PREDICTION_COUNTS),
    (evaluation.roc_auc, evaluation_sql.FOLD_AUCS),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVES),
    (evaluation.log_loss, evaluation_sql.LOG_LOSSES),
    (evaluation.cutoff_sweep, evaluation_sql.CUTOFF_SWEEP),
    (evaluation.auc_by_history_length, evaluation_sql.AUC_BY_HISTORY_LENGTH),
    (evaluation.custom_scorer, evaluation_sql.SCORER_RANKINGS),
    (evaluation.mean_cv_score, evaluation_sql.MEAN_AUCS),
    (evaluation.best_candidate, evaluation_sql.BEST_CANDIDATES),
    (evaluation.cv_report, evaluation_sql.CV_REPORT),
    (evaluation.early_stopping, evaluation_sql.STOPPING_POINTS),
    (evaluation.mean_best_iteration, evaluation_sql.RUN_SUMMARIES),
    (evaluation.mean_learning_curve, evaluation_sql.MEAN_CURVES),
    (exploration.category_default_rates, exploration_sql.CATEGORY_DEFAULT_RATES),
    (exploration.single_feature_auc, exploration_sql.COLUMN_AUCS),
    (exploration.recency_exponent_sweep, exploration_sql.MEAN_SHARES_BY_EXPONENT),
    (streams.stream_count_profiles, streams_sql.COUNT_PROFILES),
    (streams.stream_recency_profiles, streams_sql.APPLICANT_RECENCY_PROFILES),
    (streams.stream_label_join, streams_sql.TRAINABLE_BORROWERS),
    (streams.stream_history_upserts, streams_sql.LATEST_LOANS),
    (streams.stream_unseen_categories, streams_sql.DAILY_UNSEEN_CATEGORIES),
    (streams.stream_prediction_metrics, streams_sql.PREDICTION_METRICS),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_with_hot_keys(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
