"""Schemas and readers for job input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskloom.functions.columns import quoted
from riskloom.schema import CREDIT, FILE_NAME, LABEL, HistorySpec
from riskloom.sources.delimited import INTEGRAL_DECIMAL_TYPE, is_csv, read_csv
from riskloom.sources.parquet import FileRange, read_with_schema

LABEL_LINES_SCHEMA = (
    "file_name string, line_no bigint, line string, received_at timestamp"
)
FOLD_PREDICTIONS_SCHEMA = (
    "id bigint, candidate_id bigint, fold int, proba array<double>"
)
CURVE_POINTS_SCHEMA = (
    "run_id bigint, candidate_id bigint, fold int, iter int, "
    "train_logloss double, valid_auc double, valid_logloss double"
)
CANDIDATES_SCHEMA = (
    "candidate_id bigint, family string, max_depth int, l2 double, num_leaves int, "
    "learning_rate double, max_trees int, patience int, balanced boolean"
)


def history_schema(spec: HistorySpec = CREDIT) -> StructType:
    key_fields = [StructField(name, LongType()) for name in spec.keys]
    return StructType(
        key_fields
        + [StructField(name, IntegerType()) for name in (spec.position, *spec.features)]
    )


def label_schema(spec: HistorySpec = CREDIT) -> StructType:
    return StructType(
        [
            *history_schema(spec)[: len(spec.keys)],
            StructField(spec.label, IntegerType()),
        ]
    )


def update_schema(spec: HistorySpec = CREDIT) -> StructType:
    """Return the full history schema plus the update ID and its reported and first-received timestamps."""
    timestamp_fields = [
        StructField(name, TimestampType()) for name in ("reported_at", "received_at")
    ]
    return StructType(
        [StructField("update_id", LongType()), *history_schema(spec), *timestamp_fields]
    )


def read_histories(
    spark: SparkSession,
    path: str,
    spec: HistorySpec = CREDIT,
    file_range: FileRange | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """Read history rows from a Parquet file or directory, optionally limited to a range of files."""
    file_name_fields = [StructField(FILE_NAME, StringType())] if with_file_name else []
    return read_with_schema(
        spark,
        path,
        StructType([*file_name_fields, *history_schema(spec)]),
        file_range,
        is_wide=True,
    )


def read_updates(
    spark: SparkSession, path: str, spec: HistorySpec = CREDIT
) -> DataFrame:
    return read_with_schema(spark, path, update_schema(spec))


def read_labels(
    spark: SparkSession, path: str, spec: HistorySpec = CREDIT
) -> DataFrame:
    """Read a label table with one row per key, renaming the label column to ``flag``.

    Paths ending in ``.csv`` are read as CSV, and all others as Parquet.
    """
    if is_csv(path):
        fields = [
            *(f"{key} {INTEGRAL_DECIMAL_TYPE}" for key in spec.keys),
            f"{quoted(spec.label)} double",
        ]
        raw_label = F.col(quoted(spec.label))
        integer_label = F.when(
            raw_label.try_cast("int") == raw_label, raw_label.try_cast("int")
        )
        labels_df = (
            read_csv(spark, path, ", ".join(fields))
            .withColumn(spec.label, integer_label)
            .to(label_schema(spec))
        )
    else:
        labels_df = read_with_schema(spark, path, label_schema(spec))
    return labels_df.withColumnRenamed(spec.label, LABEL)
