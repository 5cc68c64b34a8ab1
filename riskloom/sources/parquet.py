"""Parquet ingestion: file selection, schema enforcement and change detection."""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskloom.functions.columns import quoted
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.sizing import scan_by_cell_count
from riskloom.schema import FILE_NAME
from riskloom.sources import filesystem
from riskloom.sources.outputs import resolve_path
from riskloom.sources.wide_files import stored_columns

_PARTITION_PREFIX = f"{FILE_NAME}="
_MISSING_COLUMN_SENTINEL = -(2**31)


class SchemaError(ValueError):
    """Raised when an expected input column is missing or has an incompatible type."""


@dataclass(frozen=True)
class FileRange:
    """A selection of ``count`` files (all if None), starting at ``offset``, whose names begin with ``prefix``.

    Names are sorted lexicographically, so ``train_10`` precedes ``train_2``. A range with a ``count``
    may fall beyond the last file. If ``count`` is None, an empty selection is an error.
    """

    prefix: str = "train"
    offset: int = 0
    count: int | None = None

    def choose(self, names: Iterable[str]) -> list[str]:
        matching = sorted(name for name in names if name.startswith(self.prefix))[
            max(self.offset, 0) :
        ]
        return matching if self.count is None else matching[: max(self.count, 0)]


def select_paths(
    spark: SparkSession, path: str, file_range: FileRange | None
) -> list[str]:
    """Return the paths to read, treating a ``file_name=<name>`` partition directory as a file named ``<name>``."""
    folder = resolve_path(spark, path)
    if file_range is None:
        return [folder]
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"{path} does not exist")
    entries_by_name = {
        (
            unquote(entry.removeprefix(_PARTITION_PREFIX))
            if entry.startswith(_PARTITION_PREFIX)
            else entry
        ): entry
        for entry in filesystem.list_names(spark, folder)
        if not entry.startswith(("_", "."))
    }
    selected_names = file_range.choose(entries_by_name)
    if not selected_names and file_range.count is None:
        raise FileNotFoundError(f"no file in {path} matches {file_range}")
    return [
        filesystem.escape_glob(f"{folder}/{entries_by_name[name]}")
        for name in selected_names
    ]


def read_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_range: FileRange | None = None,
    is_wide: bool = False,
) -> DataFrame:
    """Read only the columns in ``schema``, failing if any is missing or has an incompatible type.

    By default, Spark would fill a missing column with nulls. Integers are cast to the declared width.
    If ``file_name`` is declared but not stored, it is derived from each row's source file.
    With ``is_wide``, the scan is partitioned by cell count; see ``scan_by_cell_count``.
    """
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = select_paths(spark, path, file_range)
    if not paths:
        return create_small_dataframe(spark, [], expected_schema)
    options = {} if file_range is None else {"basePath": resolve_path(spark, path)}
    inferred_df = spark.read.options(**options).parquet(*paths)
    read_schema = _resolve_stored_schema(expected_schema, inferred_df.schema, path)
    if len(inferred_df.inputFiles()) > 1:
        read_schema = with_widest_integers(read_schema)
        _require_columns_in_every_file(spark, paths, read_schema)

    def scan(session: SparkSession) -> DataFrame:
        df = session.read.options(**options).schema(read_schema).parquet(*paths)
        return (_with_file_name(df) if FILE_NAME in expected_schema.names else df).to(
            expected_schema
        )

    return scan_by_cell_count(spark, scan) if is_wide else scan(spark)


def read_with_merged_schema(
    spark: SparkSession, path: str, file_range: FileRange | None = None
) -> DataFrame:
    """Union files with different schemas by column name, including each row's ``file_name``.

    Missing columns are filled with nulls. Numeric columns are promoted to the widest stored type.
    """
    options = {} if file_range is None else {"basePath": resolve_path(spark, path)}
    paths = select_paths(spark, path, file_range)
    try:
        merged_schema = (
            spark.read.options(mergeSchema=True, **options).parquet(*paths).schema
        )
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        merged_schema = _merge_schemas(
            spark.read.options(**options).parquet(*paths), paths
        )
    # Force a string type: partition type inference would read file_name=7 and file_name=007 as the same number.
    schema = StructType(
        [
            StructField(FILE_NAME, StringType()) if f.name == FILE_NAME else f
            for f in merged_schema
        ]
    )
    return _with_file_name(spark.read.options(**options).schema(schema).parquet(*paths))


def with_widest_integers(schema: StructType) -> StructType:
    """Widen all integer fields to ``LongType`` so that files with any integer width can be read."""
    return StructType(
        [
            (
                StructField(f.name, LongType())
                if isinstance(f.dataType, IntegralType)
                else f
            )
            for f in schema
        ]
    )


def fingerprint(spark: SparkSession, paths: Sequence[str], *settings: object) -> str:
    """Return a digest that changes when a file is added, removed or rewritten, or when a setting changes."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_stats = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(repr((*file_stats, *settings)).encode()).hexdigest()


def _merge_schemas(inferred_df: DataFrame, paths: Sequence[str]) -> StructType:
    """Merge the schemas of all files.

    The columns of ``inferred_df``, which Spark inferred from one file and its partition directories, come first.
    """
    files_df = (
        inferred_df.sparkSession.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    stored_types = sorted(
        stored_columns(
            files_df.select(F.col("_metadata.file_path").alias("path"))
        ).collect()
    )
    if len(dict(stored_types)) < len(stored_types):
        conflicting_columns = sorted(
            {name for name, dtype in stored_types if dict(stored_types)[name] != dtype}
        )
        raise SchemaError(
            f"the files hold {conflicting_columns} in types that cannot be stacked"
        )
    merged_types = dict(inferred_df.dtypes) | dict(stored_types)
    return StructType.fromDDL(
        ", ".join(f"{quoted(name)} {dtype}" for name, dtype in merged_types.items())
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    if FILE_NAME in df.columns:
        return df
    # Spark percent-encodes the file name but leaves "+" unescaped, which url_decode would turn into a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return df.withColumn(FILE_NAME, F.url_decode(encoded_name))


def _resolve_stored_schema(
    expected_schema: StructType, actual_schema: StructType, path: str
) -> StructType:
    missing_columns = [
        name
        for name in expected_schema.names
        if name not in actual_schema.names and name != FILE_NAME
    ]
    if missing_columns:
        raise SchemaError(f"{path} lacks the columns {missing_columns}")
    read_schema = StructType()
    for field in (
        field for field in expected_schema if field.name in actual_schema.names
    ):
        actual_type = actual_schema[field.name].dataType
        if field.name == FILE_NAME:
            read_schema.add(FILE_NAME, StringType())
        elif isinstance(field.dataType, IntegralType) and isinstance(
            actual_type, IntegralType
        ):
            read_schema.add(
                field.name, actual_type if actual_type == LongType() else field.dataType
            )
        elif actual_type.simpleString() == field.dataType.simpleString():
            read_schema.add(field)
        else:
            expected = field.dataType.simpleString()
            actual = actual_type.simpleString()
            raise SchemaError(
                f"{path} holds {field.name} as {actual}, not as {expected}"
            )
    return read_schema


def _require_columns_in_every_file(
    spark: SparkSession, paths: Sequence[str], read_schema: StructType
) -> None:
    """Raise if any file is missing an integer column, since schema inference only inspects one file.

    Missing columns are read as a sentinel value. Filtering on the sentinel lets executors skip
    complete files based on their Parquet footer statistics, without reading any rows.
    """
    integer_fields = [
        field
        for field in read_schema
        if isinstance(field.dataType, (IntegerType, LongType))
    ]
    if not integer_fields:
        return
    fields_with_defaults = [
        StructField(
            f.name,
            f.dataType,
            metadata={"EXISTS_DEFAULT": str(_MISSING_COLUMN_SENTINEL)},
        )
        for f in integer_fields
    ]
    has_sentinel = reduce(
        operator.or_,
        (
            F.expr(f"{quoted(field.name)} = {_MISSING_COLUMN_SENTINEL}")
            for field in integer_fields
        ),
    )
    df = spark.read.schema(StructType(fields_with_defaults)).parquet(*paths)
    flagged_files_df = df.where(has_sentinel).select("_metadata.file_path").distinct()
    for row in flagged_files_df.toLocalIterator():
        file_path = unquote(row.file_path)
        _resolve_stored_schema(
            read_schema,
            spark.read.parquet(filesystem.escape_glob(file_path)).schema,
            file_path,
        )
