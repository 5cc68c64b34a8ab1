"""Partition sizing for scans and shuffles, based on the number of cells per task.

Spark sizes both by compressed bytes. Arrays of small numbers compress well and expand afterwards, so
compressed size is a poor estimate of the memory that a task needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import shuffle_partitions

CELLS_PER_TASK_SETTING = "spark.riskloom.cellsPerTask"
DEFAULT_CELLS_PER_TASK = 6_000_000

MAX_BROADCAST_KEYS = 1_000_000
KEYS_PER_TASK = 500_000

# A cell that is only buffered for a shuffle takes a fraction of the memory of one that is sorted and aggregated.
_SCANNED_CELLS_PER_HELD_CELL = 8
_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def scan_by_cell_count(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read Parquet with ``scan``, scaling the task count with the cell count, up to one task per row group.

    Before a shuffle into more than 200 partitions, a task buffers all rows that it has read, uncompressed. For
    a typical input split that can be gigabytes.
    """
    df = scan(spark)
    n_tasks = _required_task_count(
        spark, df.count() * len(df.columns) / _SCANNED_CELLS_PER_HELD_CELL
    )
    if n_tasks <= int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    # Input splits follow the config of the session that opened the files. Use a new one to keep the caller's intact.
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set(_MIN_SCAN_PARTITIONS_SETTING, n_tasks)
    # A union inherits the session of its left side, so the result stays in the caller's session.
    return df.limit(0).union(scan(scan_session))


def repartition_by_cell_count(
    rows: DataFrame, keys: Sequence[str], n_cells: int
) -> DataFrame:
    """Repartition by ``keys``, increasing the partition count rather than partition size as ``n_cells`` grows."""
    if not keys:
        return rows
    spark = rows.sparkSession
    n_tasks = _required_task_count(spark, n_cells)
    if n_tasks <= 1:
        return rows.repartition(*keys)
    return rows.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def join_wide(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_cells: int
) -> DataFrame:
    """Inner-join two tables of long arrays by sort-merge. ``n_cells`` is the cell count of the larger one.

    Spark estimates an array's size as a single element, so without the hint it would broadcast gigabytes.
    """
    left, right = (
        repartition_by_cell_count(side, keys, n_cells) for side in (left, right)
    )
    return left.join(right.hint("merge"), list(keys))


def join_by_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Hash-join wide rows with a narrow lookup table, streaming the rows and bounding the build side per task.

    A sort-merge join would sort the wide rows, in tasks that grow with the table until they spill.
    """
    n_keys = lookup.count()
    if n_keys <= MAX_BROADCAST_KEYS:
        return rows.join(lookup.hint("broadcast"), list(keys), how)
    n_tasks = max(
        math.ceil(n_keys / KEYS_PER_TASK), shuffle_partitions(rows.sparkSession)
    )
    return rows.join(
        lookup.repartition(n_tasks, *keys).hint("shuffle_hash"), list(keys), how
    )


def _required_task_count(spark: SparkSession, n_cells: float) -> int:
    return math.ceil(
        n_cells
        / int(spark.conf.get(CELLS_PER_TASK_SETTING, str(DEFAULT_CELLS_PER_TASK)))
    )
