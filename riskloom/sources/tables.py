"""Versioned Parquet tables with full overwrites and incremental, merge-on-read writes.

Each delta is stored as a new version that references the earlier ones, and ``read_table`` merges them.
Write cost therefore scales with the delta rather than the table. Sum and upsert tables are compacted
periodically to keep reads cheap; append-only tables are not.

Writes with a ``batch_id`` are idempotent: a replayed micro-batch is applied only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.sizing import repartition_by_cell_count
from riskloom.sources.outputs import (
    Version,
    current_version,
    new_version,
    require_version,
)

MAX_PARTS = 16

_APPEND, _SUM, _UPSERT = "append", "sum", "upsert"

_PART = "_part"
_LATEST_PART = "_newest_part"
_TOMBSTONE = "_cleared"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metadata: Any
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    with new_version(
        rows.sparkSession, path, schema=rows.schema.jsonValue(), **metadata
    ) as folder:
        rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot of the table's current rows, unaffected by later writes."""
    version = require_version(spark, path)
    return _merge_parts(spark, version, version.parts)


def append_rows(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    _write_change(rows, path, _APPEND, (), batch_id)


def increment_totals(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    batch_id: int | None = None,
    owner: Sequence[str] = (),
) -> None:
    """Add the values in ``rows``, which must have one row per key, to the stored totals.

    ``owner`` is a high-cardinality subset of ``keys``. Readers partition by it to co-locate related
    rows, which improves compression.
    """
    _write_change(rows, path, _SUM, keys, batch_id, owner=list(owner))


def upsert_rows(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    batch_id: int | None = None,
    deleted_keys_df: DataFrame | None = None,
) -> None:
    """Upsert ``rows``, replacing all existing rows with the same keys.

    Existing rows matching ``deleted_keys_df`` are also removed, even if ``rows`` has no replacement for them.
    """
    delta_df = rows.withColumn(_TOMBSTONE, F.lit(False))
    if deleted_keys_df is not None:
        tombstones_df = deleted_keys_df.select(*keys, F.lit(True).alias(_TOMBSTONE))
        delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
    _write_change(delta_df, path, _UPSERT, keys, batch_id)


def read_last_change(spark: SparkSession, path: str) -> DataFrame:
    """Return the rows of the latest delta without reading the rest of the table."""
    version = require_version(spark, path)
    return _merge_parts(spark, version, [version.name])


def compact_table(spark: SparkSession, path: str) -> None:
    """Compact the table into a single plain Parquet directory that external tools can also read."""
    metadata = require_version(spark, path).facts
    retained_metadata = {
        name: metadata[name]
        for name in ("merge", "keys", "owner", "batch_id")
        if name in metadata
    }
    write_table(read_table(spark, path), path, **retained_metadata)


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Return whether the given micro-batch has already been committed to the table."""
    version = current_version(spark, path)
    return version is not None and version.facts.get("batch_id", -1) >= batch_id


def _write_change(
    delta_df: DataFrame,
    path: str,
    merge_mode: str,
    keys: Sequence[str],
    batch_id: int | None,
    **hints: Any,
) -> None:
    spark = delta_df.sparkSession
    if batch_id is not None and has_batch(spark, path, batch_id):
        return
    metadata: dict[str, Any] = {"merge": merge_mode, "keys": list(keys)}
    version = current_version(spark, path)
    previous_metadata = {} if version is None else version.facts
    if any(
        previous_metadata.get(name, value) != value for name, value in metadata.items()
    ):
        raise ValueError(
            f"{path} takes changes by {previous_metadata['merge']} on {previous_metadata['keys']}, not by {merge_mode}"
        )
    metadata["batch_id"] = (
        previous_metadata.get("batch_id", -1) if batch_id is None else batch_id
    )

    if (
        merge_mode != _APPEND
        and version is not None
        and len(version.parts) >= MAX_PARTS
    ):
        compact_table(spark, path)
        version = require_version(spark, path)
    write_table(
        delta_df,
        path,
        builds_on=[] if version is None else version.parts,
        **metadata,
        **hints,
    )


def _merge_parts(
    spark: SparkSession, version: Version, names: Sequence[str]
) -> DataFrame:
    schema = StructType.fromJson(version.facts["schema"])
    folders = [f"{version.path}/{name}" for name in names]
    merge_mode = version.facts.get("merge", _APPEND)
    if merge_mode == _APPEND:
        return spark.read.schema(schema).parquet(*folders)
    parts = [spark.read.schema(schema).parquet(folder) for folder in folders]
    keys = version.facts["keys"]
    return (
        _sum_by_key(parts, keys, version.facts.get("owner") or keys)
        if merge_mode == _SUM
        else _keep_latest_by_key(parts, keys)
    )


def _stack(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _sum_by_key(
    parts: Sequence[DataFrame], keys: Sequence[str], owner: Sequence[str]
) -> DataFrame:
    if len(parts) == 1:
        return parts[0]
    totals = [F.sum(name).alias(name) for name in parts[0].columns if name not in keys]
    # Keys are unique within each part, so map-side aggregation would only consume memory and spill.
    rows = _stack(parts)
    return (
        repartition_by_cell_count(rows, owner, rows.count() * len(rows.columns))
        .groupBy(*keys)
        .agg(*totals)
    )


def _keep_latest_by_key(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    rows = parts[0]
    if len(parts) > 1:
        indexed_parts = [
            part.withColumn(_PART, F.lit(index)) for index, part in enumerate(parts)
        ]
        latest_part_df = (
            _stack(indexed_parts[1:])
            .groupBy(*keys)
            .agg(F.max(_PART).alias(_LATEST_PART))
        )
        is_latest = F.col(_PART) == F.coalesce(_LATEST_PART, F.lit(0))
        rows = (
            _stack(indexed_parts)
            .join(latest_part_df, list(keys), "left")
            .where(is_latest)
            .select(*rows.columns)
        )
    # Only deltas have the tombstone column; a freshly compacted table does not.
    return (
        rows.where(~F.col(_TOMBSTONE).eqNullSafe(True)).drop(_TOMBSTONE)
        if _TOMBSTONE in rows.columns
        else rows
    )
