"""CSV and TSV readers and writers. Files are always UTF-8 encoded and have a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.outputs import new_version, resolve_path

# Parses both 4100000002 and 4100000002.0 without converting to double, so IDs keep full 64-bit precision.
INTEGRAL_DECIMAL_TYPE = "decimal(20, 0)"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxColumns": 2**17,
}


def is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def write_csv(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Publish ``rows`` as one CSV file per partition, each with its own header."""
    with new_version(rows.sparkSession, path) as folder:
        rows.write.options(**_CSV_OPTIONS).csv(folder, sep=separator, emptyValue="")


def write_report(
    report_df: DataFrame, path: str, order_by: str, separator: str = ","
) -> DataFrame:
    """Publish a human-readable report as a single sorted file and return a DataFrame that reads it back."""
    write_csv(report_df.repartition(1).sortWithinPartitions(order_by), path, separator)
    return read_csv(
        report_df.sparkSession, path, report_df.schema, sep=separator, multiLine=True
    ).fillna("")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header. Spark reports unnamed columns as ``_c<index>``."""
    return spark.read.options(**_CSV_OPTIONS).csv(resolve_path(spark, path)).columns


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str | bool
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or a malformed record."""
    reader = spark.read.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    ).options(**options)
    return reader.csv(resolve_path(spark, path), schema=schema)
