"""Queries for data ingestion, validation and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import array_of
from riskloom.operators import quality
from riskloom.operators.matrix import ROW_INDEX
from riskloom.plans import maintenance, wide_parts
from riskloom.queries.warehouse import Warehouse
from riskloom.schema import CREDIT, FEATURES, FILE_NAME, LABEL
from riskloom.sources.inputs import read_histories
from riskloom.sources.matrices import read_matrix
from riskloom.sources.parquet import FileRange
from riskloom.sources.tables import write_table


def scan_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the histories partitioned by source file, then read four features from four training files."""
    tables = Warehouse(spark, data_dir)
    write_table(
        tables.history(with_file_name=True),
        tables.output("files"),
        partition_by=[FILE_NAME],
    )
    spec = CREDIT.with_features(CREDIT.features[:4])
    file_range = FileRange("train", offset=1, count=4)
    return read_histories(
        spark, tables.output("files"), spec, file_range, with_file_name=True
    )


def scan_feature_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage wide counts per source file, union them by column name, and report missing values per column."""
    tables = Warehouse(spark, data_dir)
    wide_parts.stage_count_parts(
        spark, tables.path("credit_history"), tables.output("parts")
    )
    return wide_parts.stack_count_parts(
        spark, tables.output("parts"), tables.output("stack")
    )


def export_wide_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export complete histories as pairs of wide count and share files, then read them back."""
    tables = Warehouse(spark, data_dir)
    wide_parts.export_parts(
        spark, tables.path("credit_history"), tables.output("parts")
    )
    return wide_parts.read_exported_parts(spark, tables.output("parts"))


def assemble_wide_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join exported count and share files, whose schemas differ, with the labels into one CSV matrix."""
    tables = Warehouse(spark, data_dir)
    counts, shares = (
        spark.read.parquet(tables.path(name)) for name in ("count_parts", "share_parts")
    )
    wide_parts.unstack_parts(counts, shares, tables.output("parts"))
    part_args = tables.output("parts"), wide_parts.COUNT_FILES, wide_parts.SHARE_FILES
    matrix = wide_parts.assemble_parts(
        spark,
        *part_args,
        tables.output("matrix.csv"),
        tables.path("credit_target"),
        pair_split_ids=True,
    )
    return matrix.rows.select("id", LABEL, FEATURES)


def scan_labels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw label lines into ids and flags, quarantining malformed lines."""
    tables = Warehouse(spark, data_dir)
    return maintenance.import_label_lines(
        spark,
        tables.path("target_lines"),
        tables.output("labels"),
        tables.output("quarantine"),
    )


def matrix_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved matrix as CSV with an unnamed row index, then read it back."""
    matrix = read_matrix(spark, Warehouse(spark, data_dir).export_saved_matrix_csv())
    return matrix.rows.select(ROW_INDEX, "id", FEATURES, LABEL)


def validate_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine loans with invalid keys, duplicates and conflicting records, and count them per file."""
    tables = Warehouse(spark, data_dir)
    return maintenance.validate_histories(
        spark, tables.path("credit_history"), tables.output("validated")
    )


def merge_history_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed of corrected and new loans into the histories."""
    tables = Warehouse(spark, data_dir)
    merged = maintenance.merge_history_updates(
        spark,
        tables.path("credit_history"),
        tables.path("history_updates"),
        tables.output("history"),
        tables.output("quarantine"),
    )
    return merged.select(
        "id", "rn", array_of(CREDIT.features).alias(FEATURES), "action", "update_id"
    )


def merge_label_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new label batches into the labels, keeping the latest record for each id."""
    tables = Warehouse(spark, data_dir)
    return maintenance.merge_label_deliveries(
        spark,
        tables.path("credit_target"),
        tables.path("target_lines"),
        tables.output("labels"),
        tables.output("quarantine"),
    )


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all profiles, then recompute and return those affected by the update feed."""
    tables = Warehouse(spark, data_dir)
    history_path = tables.path("credit_history")
    profiles_path = tables.output("profiles")
    maintenance.store_profiles(spark, history_path, profiles_path)
    return maintenance.refresh_profiles(
        spark, history_path, tables.path("history_updates"), profiles_path
    )


def file_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per source file to detect all-null columns and unexpected category codes."""
    return quality.file_feature_profile(
        Warehouse(spark, data_dir).history(with_file_name=True)
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which borrowers the label join retains and why the others are dropped."""
    tables = Warehouse(spark, data_dir)
    return quality.label_coverage(tables.history(with_file_name=True), tables.labels())


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frequency of each feature value between the training and scoring data."""
    tables = Warehouse(spark, data_dir)
    return quality.vocabulary_drift(tables.history(), tables.scoring_history())
