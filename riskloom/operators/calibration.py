"""Calibration of scores to default rates using exact isotonic regression."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scores import PROBABILITY
from riskloom.operators.groups import salted_join
from riskloom.operators.metrics import score_counts
from riskloom.operators.running import BLOCK, assign_range_blocks, repartition_by_block

# Serialize this module's code with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEVEL_COLUMNS = ("min_score", "max_score", "n_rows", "n_defaults")


def fit_calibration(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit an isotonic (non-decreasing) step function from score to outcome for each group.

    Each ``level`` holds a score range, row and default counts, and the default rate as ``probability``. Adjacent
    violators can be pooled in any order, so each score block is pooled in its own task and only the few remaining
    levels are merged across blocks.
    """
    levels = score_counts(scored, group_cols).select(
        *group_cols,
        F.col("score").alias("min_score"),
        F.col("score").alias("max_score"),
        (F.col("n_pos") + F.col("n_neg")).alias("n_rows"),
        F.col("n_pos").alias("n_defaults"),
    )
    blocks = repartition_by_block(
        assign_range_blocks(levels, [*group_cols, "min_score"])
    )
    pooled = (
        blocks.groupBy(*group_cols, BLOCK)
        .applyInArrow(_pool_adjacent_violators, blocks.schema)
        .drop(BLOCK)
    )
    level = F.row_number().over(Window.partitionBy(*group_cols).orderBy("min_score"))
    return (
        pooled.groupBy(*group_cols)
        .applyInArrow(_pool_adjacent_violators, pooled.schema)
        .select(
            *group_cols,
            level.alias("level"),
            *_LEVEL_COLUMNS,
            (F.col("n_defaults") / F.col("n_rows")).alias(PROBABILITY),
        )
    )


def apply_calibration(
    scored: DataFrame, levels: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``default_rate`` from the last level whose ``min_score`` is at most the score, or else the first level.

    The rate is null if the row has no score or its group has no calibration.
    """
    steps = levels.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("min_score", PROBABILITY))).alias("_steps")
    )
    n_steps_reached = F.size(
        F.filter("_steps", lambda step: step["min_score"] <= F.col(PROBABILITY))
    )
    rate = F.when(
        F.col(PROBABILITY).isNotNull(),
        F.get("_steps", F.greatest(n_steps_reached - 1, F.lit(0)))[PROBABILITY],
    )
    return (
        salted_join(scored, steps, group_cols, "left")
        .withColumn("default_rate", rate)
        .drop("_steps")
    )


def _pool_adjacent_violators(levels: pa.Table) -> pa.Table:
    """Merge adjacent levels until default rates strictly increase. Rates are compared using integer arithmetic."""
    sorted_levels = levels.sort_by("min_score")
    pools: list[tuple[float, float, int, int]] = []
    for low, high, n_rows, n_defaults in zip(
        *(sorted_levels[name].to_pylist() for name in _LEVEL_COLUMNS), strict=True
    ):
        while pools and pools[-1][3] * n_rows >= n_defaults * pools[-1][2]:
            low, _, prev_n_rows, prev_n_defaults = pools.pop()
            n_rows = n_rows + prev_n_rows
            n_defaults = n_defaults + prev_n_defaults
        pools.append((low, high, n_rows, n_defaults))
    columns = sorted_levels[: len(pools)].to_pydict() | dict(
        zip(_LEVEL_COLUMNS, zip(*pools, strict=True), strict=True)
    )
    return pa.table(columns, levels.schema)
