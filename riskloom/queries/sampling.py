"""Queries for holdout splits, cross-validation folds, class weights and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import imputation, splits
from riskloom.operators.matrix import ROW_INDEX
from riskloom.operators.splits import IS_TEST
from riskloom.plans import datasets
from riskloom.queries.warehouse import Warehouse
from riskloom.schema import FEATURES, HISTORY_LENGTH, LABEL
from riskloom.sources.tables import read_table


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of the labelled borrowers, stratified by label."""
    return splits.stratified_holdout(_read_known_labels(spark, data_dir))


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the labelled borrowers, keeping assignments stable as new data arrives."""
    return splits.stable_holdout(_read_known_labels(spark, data_dir))


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled borrowers to five random stratified folds."""
    return splits.stratified_folds(_read_known_labels(spark, data_dir))


def shuffled_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled borrowers to five random folds of equal size, without stratification."""
    return splits.shuffled_folds(_read_known_labels(spark, data_dir))


def ordered_stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled borrowers to three stratified folds in id order."""
    return splits.ordered_folds(_read_known_labels(spark, data_dir), n_folds=3)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and largest-class weights for each labelled borrower to upweight the rare default class."""
    return splits.with_class_weights(_read_known_labels(spark, data_dir))


def modelling_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and test sets from raw histories, and return each borrower's split assignment."""
    tables = Warehouse(spark, data_dir)
    split_matrix = datasets.split_histories(
        spark,
        tables.path("credit_history"),
        tables.path("credit_target"),
        tables.output("sets"),
    )
    return read_table(spark, tables.output("sets")).select(
        "id",
        LABEL,
        F.col(HISTORY_LENGTH).cast("int"),
        F.lit(len(split_matrix.columns)).alias("n_features"),
        IS_TEST,
    )


def saved_matrix_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write training and test sets from the saved matrix's CSV, and return each row's split assignment."""
    tables = Warehouse(spark, data_dir)
    split_matrix = datasets.split_saved_matrix(
        spark, tables.export_saved_matrix_csv(), tables.output("sets")
    )
    return split_matrix.rows.select(
        ROW_INDEX, "id", LABEL, imputation.n_missing().alias("n_missing"), IS_TEST
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and feature counts of the training, test and scoring sets."""
    paths = map(
        Warehouse(spark, data_dir).path,
        ("credit_history", "credit_target", "scoring_history"),
    )
    return datasets.dataset_shapes(spark, *paths)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the saved matrix with each column's mode."""
    tables = Warehouse(spark, data_dir)
    matrix = datasets.impute_saved_matrix(
        spark, tables.path("saved_matrix"), tables.output("fill_values")
    )
    return matrix.rows.select(ROW_INDEX, "id", FEATURES)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved matrix with typed key and label columns and a feature array with missing values set to 0."""
    matrix = Warehouse(spark, data_dir).saved_matrix()
    filled_features = imputation.fill_missing(
        F.col(FEATURES), (0.0,) * len(matrix.columns)
    )
    return matrix.rows.withColumn(FEATURES, filled_features)


def fold_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill values for each of three ordered folds of the saved matrix, using only the other folds."""
    matrix = Warehouse(spark, data_dir).saved_matrix()
    folds_df = splits.ordered_folds_by_boundaries(
        splits.filter_labelled(matrix.rows), matrix.row_keys, n_folds=3
    )
    return matrix.name_places(
        imputation.compute_out_of_fold_modes(matrix.with_rows(folds_df), n_folds=3)
    )


def _read_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.filter_labelled(Warehouse(spark, data_dir).labels())
