"""Helpers for moving small results, such as vocabularies and reports, between Spark and Python."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise rather than truncate if it exceeds ``max_rows``."""
    collected = df.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return collected


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``max_rows`` rows; otherwise fall back to a shuffle join."""
    return df.hint("broadcast") if df.limit(max_rows + 1).count() <= max_rows else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples. Using Arrow gives the optimizer accurate size statistics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
