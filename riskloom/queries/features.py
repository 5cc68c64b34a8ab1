"""Build vocabularies, recency weights, profiles and feature matrices from loan histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import weights
from riskloom.operators.indicators import one_hot_encode_sparse
from riskloom.operators.matrix import encode, preview_matrix
from riskloom.operators.profiles import count_profiles, full_profiles, recency_profiles
from riskloom.operators.splits import filter_labelled
from riskloom.operators.vocabulary import describe_vocabulary, learn_vocabulary
from riskloom.plans import features
from riskloom.plans.staging import COUNTS, SHARES, StagedBuild
from riskloom.queries.warehouse import Warehouse
from riskloom.schema import FEATURES, LABEL, HistorySpec

EVENTS = HistorySpec(features=("event_type",), keys=("user_id",))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed feature values in matrix order, with their column names and row counts."""
    return describe_vocabulary(Warehouse(spark, data_dir).history())


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each loan as a sparse list of non-zero indices."""
    history = Warehouse(spark, data_dir).history()
    return one_hot_encode_sparse(history, learn_vocabulary(history))


def history_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's row count and maximum position, which can differ due to gaps or duplicates."""
    return weights.history_lengths(Warehouse(spark, data_dir).history())


def recency_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's recency weight, both raw and normalized by the borrower's total weight."""
    return weights.row_weights(Warehouse(spark, data_dir).history())


def history_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's history length and weight totals; the normalized total may differ from 1 due to rounding."""
    return weights.weight_totals(Warehouse(spark, data_dir).history())


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each feature value per borrower, without staging."""
    return count_profiles(Warehouse(spark, data_dir).history())


def recency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency-weighted share of each feature value per borrower, without staging."""
    return recency_profiles(Warehouse(spark, data_dir).history())


def prepare_count_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the count profiles as Parquet and return the staged data."""
    return _staged_build(Warehouse(spark, data_dir), "credit_history").stage(COUNTS)


def prepare_weight_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the recency profiles as Parquet and return the staged data."""
    return _staged_build(Warehouse(spark, data_dir), "credit_history").stage(SHARES)


def assemble_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training matrix as CSV from staged profiles and a label CSV; return its non-zero cells."""
    warehouse = Warehouse(spark, data_dir)
    build = _staged_build(warehouse, "credit_history")
    matrix = build.export_csv(
        warehouse.output("matrix.csv"), warehouse.export_labels_csv()
    )
    cells = matrix.name_places(matrix.cells("id", LABEL).where(F.col("value") != 0))
    return cells.select("id", "column_name", "value", LABEL)


def assemble_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the zero-filled scoring matrix as CSV from staged profiles; return all its cells."""
    warehouse = Warehouse(spark, data_dir)
    matrix = _staged_build(warehouse, "scoring_history").export_csv(
        warehouse.output("matrix.csv")
    )
    return matrix.name_places(matrix.cells("id"))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled matrix of counts and recency shares, and return it in long format."""
    warehouse = Warehouse(spark, data_dir)
    matrix = features.build_training_matrix(
        spark,
        warehouse.path("credit_history"),
        warehouse.path("credit_target"),
        warehouse.output("matrix"),
    )
    return matrix.profiles(LABEL)


def scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring matrix using the saved training vocabulary, and return it in long format."""
    warehouse = Warehouse(spark, data_dir)
    features.build_vocabulary(
        spark, warehouse.path("credit_history"), warehouse.output("vocabulary")
    )
    matrix = features.build_scoring_matrix(
        spark,
        warehouse.path("scoring_history"),
        warehouse.output("vocabulary"),
        warehouse.output("matrix"),
    )
    return matrix.profiles()


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense feature vector of counts, shares and history length for each labelled borrower."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.history()
    matrix = encode(
        history, learn_vocabulary(history), filter_labelled(warehouse.labels())
    )
    return matrix.rows.select("id", LABEL, FEATURES)


def align_to_training_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring features with exactly the saved matrix's columns, and return them as arrays."""
    warehouse = Warehouse(spark, data_dir)
    matrix = features.build_aligned_matrix(
        spark,
        warehouse.path("scoring_history"),
        warehouse.saved_matrix().vocabulary,
        warehouse.output("matrix"),
    )
    return matrix.rows


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five applicants before scoring, aligned to the saved matrix's columns."""
    warehouse = Warehouse(spark, data_dir)
    return preview_matrix(
        warehouse.scoring_history(), warehouse.saved_matrix().vocabulary, n_rows=5
    )


def encode_event_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and recency shares for timestamped event histories with string categories."""
    events = spark.read.parquet(Warehouse(spark, data_dir).path("events"))
    profiles = full_profiles(events, EVENTS, order_by=("ts", "event_id", "event_type"))
    return profiles.withColumnRenamed("user_id", "id").drop("feature")


def _staged_build(warehouse: Warehouse, history_table: str) -> StagedBuild:
    return StagedBuild(
        warehouse.spark, warehouse.path(history_table), warehouse.output("staging")
    )
