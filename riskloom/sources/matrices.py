"""Readers and writers for wide feature matrices and their vocabularies."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from riskloom.functions.columns import alias_expressions, quoted
from riskloom.functions.labels import to_binary_label
from riskloom.operators.matrix import ROW_INDEX, Matrix
from riskloom.operators.vocabulary import Vocabulary
from riskloom.schema import (
    CREDIT,
    FEATURES,
    HISTORY_LENGTH,
    LABEL,
    LEGACY_HISTORY_LENGTH,
    HistorySpec,
)
from riskloom.sources import filesystem
from riskloom.sources.delimited import (
    INTEGRAL_DECIMAL_TYPE,
    is_csv,
    read_csv,
    read_header,
    write_csv,
)
from riskloom.sources.outputs import current_version, new_version, require_version
from riskloom.sources.wide_files import read_as_vectors, write_by_columns

VOCABULARY_FILE = "_vocabulary.json"

_UNNAMED = ""
_UNNAMED_IN_HEADER = "_c0"


def save_vocabulary(spark: SparkSession, vocabulary: Vocabulary, path: str) -> None:
    with new_version(spark, path) as folder:
        filesystem.write_text(
            spark, f"{folder}/{VOCABULARY_FILE}", vocabulary.to_json()
        )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary saved on its own or alongside a matrix or model."""
    return read_vocabulary_file(spark, require_version(spark, path).folder)


def read_vocabulary_file(spark: SparkSession, folder: str) -> Vocabulary:
    return Vocabulary.from_json(
        filesystem.read_text(spark, f"{folder}/{VOCABULARY_FILE}")
    )


def write_matrix(
    wide_df: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    partition_by: Sequence[str] = (),
    **metadata: Any,
) -> DataFrame:
    """Publish a wide matrix as Parquet with its vocabulary and return a DataFrame that reads it back."""
    spark = wide_df.sparkSession
    with new_version(
        spark, path, schema=wide_df.schema.jsonValue(), **metadata
    ) as folder:
        wide_df.write.partitionBy(*partition_by).parquet(folder)
        filesystem.write_text(
            spark, f"{folder}/{VOCABULARY_FILE}", vocabulary.to_json()
        )
    return spark.read.schema(wide_df.schema).parquet(folder)


def write_encoded_matrix(
    matrix: Matrix, path: str, trailing_columns: Sequence[str] = ()
) -> DataFrame:
    """Publish the keys, features and ``trailing_columns`` of a matrix from ``encode`` in ``write_matrix`` format.

    Local or mounted (``file:``) paths are written column by column, which is much faster. Other
    storage may only be accessible through Spark, so it falls back to ``write_matrix``.
    """
    spark = matrix.rows.sparkSession
    vocabulary = matrix.vocabulary
    spec = matrix.vocabulary.spec
    wide_df = matrix.to_wide(spec.keys, trailing_columns, whole_counts=True)
    if not filesystem.qualified_uri(spark, path).startswith("file:"):
        return write_matrix(wide_df, vocabulary, path)
    encoded_df = matrix.rows.select(
        *map(quoted, (*spec.keys, *trailing_columns)), FEATURES
    ).withColumnRenamed(LABEL, spec.label)
    with new_version(spark, path, schema=wide_df.schema.jsonValue()) as folder:
        write_by_columns(encoded_df, matrix.columns, wide_df.schema, folder)
        filesystem.write_text(
            spark, f"{folder}/{VOCABULARY_FILE}", vocabulary.to_json()
        )
    return spark.read.schema(wide_df.schema).parquet(folder)


def read_encoded_vectors(spark: SparkSession, path: str) -> Matrix:
    """Read a matrix written by ``write_encoded_matrix`` directly into compact feature vectors for training."""
    matrix = read_matrix(spark, path)
    passthrough_df = matrix.rows.drop(FEATURES)
    label_column = matrix.vocabulary.spec.label
    passthrough_schema = passthrough_df.withColumnRenamed(LABEL, label_column).schema
    vectors_df = read_as_vectors(
        spark, require_version(spark, path).folder, passthrough_schema, matrix.columns
    )
    return Matrix(
        vectors_df.withColumnRenamed(label_column, LABEL),
        matrix.vocabulary,
        passthrough_df,
    )


def write_matrix_csv(wide_df: DataFrame, path: str) -> None:
    """Publish a wide matrix as pandas-compatible CSV, with an unnamed index and empty fields for missing values."""
    expressions = [
        (
            f"nanvl({quoted(field.name)}, NULL)"
            if field.dataType == DoubleType()
            else quoted(field.name)
        )
        for field in wide_df.schema
    ]
    header = [_UNNAMED if name == ROW_INDEX else name for name in wide_df.columns]
    write_csv(
        wide_df.selectExpr(*alias_expressions(zip(expressions, header, strict=True))),
        path,
    )


def read_matrix_csv(
    spark: SparkSession, path: str, spec: HistorySpec = CREDIT
) -> DataFrame:
    """Read a wide matrix from CSV. An unnamed first column becomes ``row_index``.

    The index, keys and label are cast to integers even if they were written as floats. Labels other
    than 0 or 1 become null. All other columns are read as doubles.
    """
    header = read_header(spark, path)
    if header[:1] == [_UNNAMED_IN_HEADER]:
        header[0] = _UNNAMED
    integer_columns = {_UNNAMED, ROW_INDEX, *spec.keys}
    schema = ", ".join(
        f"{quoted(name)} {INTEGRAL_DECIMAL_TYPE if name in integer_columns else 'double'}"
        for name in header
    )
    return _normalize_schema(
        read_csv(spark, path, schema).withColumnRenamed(_UNNAMED, ROW_INDEX), spec
    )


def read_matrix(spark: SparkSession, path: str, spec: HistorySpec = CREDIT) -> Matrix:
    """Read a matrix published by ``write_matrix``, or an external one in Parquet or ``*.csv`` format."""
    if is_csv(path):
        return Matrix.from_wide(read_matrix_csv(spark, path, spec), spec)
    version = current_version(spark, path)
    if version is None:
        return Matrix.from_wide(_normalize_schema(spark.read.parquet(path), spec), spec)
    wide_df = spark.read.schema(StructType.fromJson(version.facts["schema"])).parquet(
        version.folder
    )
    return Matrix.aligned(wide_df, read_vocabulary_file(spark, version.folder))


def _normalize_schema(wide_df: DataFrame, spec: HistorySpec) -> DataFrame:
    casts = {name: F.col(name).cast("bigint") for name in (ROW_INDEX, *spec.keys)}
    casts[spec.label] = to_binary_label(F.col(quoted(spec.label)))
    typed_df = wide_df.withColumns(
        {name: cast for name, cast in casts.items() if name in wide_df.columns}
    )
    return typed_df.withColumnRenamed(LEGACY_HISTORY_LENGTH, HISTORY_LENGTH)
