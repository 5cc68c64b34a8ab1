"""Reports on predictions logged during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.metrics import CANDIDATE, roc_auc, with_outcomes
from riskloom.operators.selection import fold_report
from riskloom.operators.splits import FOLD, N_FOLDS
from riskloom.sources.delimited import write_report
from riskloom.sources.inputs import (
    CANDIDATES_SCHEMA,
    FOLD_PREDICTIONS_SCHEMA,
    read_labels,
)
from riskloom.sources.parquet import read_with_schema


def write_cv_report(
    spark: SparkSession,
    prediction_path: str,
    label_path: str,
    candidate_path: str,
    output_path: str,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Write a CSV report with one row of per-fold and mean AUC per candidate, and read it back."""
    predictions = read_with_schema(spark, prediction_path, FOLD_PREDICTIONS_SCHEMA)
    fold_aucs = roc_auc(
        with_outcomes(predictions, read_labels(spark, label_path)), [CANDIDATE, FOLD]
    )
    candidates = read_with_schema(spark, candidate_path, CANDIDATES_SCHEMA).select(
        CANDIDATE, "family"
    )
    report = candidates.join(
        fold_report(fold_aucs, [CANDIDATE], n_folds), CANDIDATE, "left"
    )
    return write_report(report, output_path, CANDIDATE)
