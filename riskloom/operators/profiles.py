"""Long-format profiles: one row per history, feature and observed category.

The long format needs no vocabulary, so it is used for staging, streaming and refreshes. Rows are
shuffled once, while their features are still packed, and are exploded into cells only afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal
from riskloom.operators.packing import CODES
from riskloom.operators.weights import (
    group_histories,
    entity_columns,
    normalized_weight_column,
    add_recency_weights,
)
from riskloom.schema import CREDIT, HISTORY_LENGTH, HistorySpec

CELL_KEYS = ("feature", "category")


def aggregate_cells(
    df: DataFrame,
    spec: HistorySpec,
    by: Sequence[str],
    *aggregates: Column,
    keep_nulls: bool = False,
) -> DataFrame:
    """Explode packed features and aggregate per ``by``, ``feature`` and ``category``.

    Features are grouped by index and mapped to names afterwards, which keeps the hash keys fixed-width.
    """
    cells = df.drop(*CELL_KEYS).select("*", F.posexplode_outer(CODES).alias(*CELL_KEYS))
    if not keep_nulls:
        cells = cells.where(F.col("category").isNotNull())
    feature_names = array_literal(spec.features, "string")
    return (
        cells.groupBy(*by, *CELL_KEYS)
        .agg(*aggregates)
        .withColumn("feature", feature_names[F.col("feature")])
    )


def count_profiles(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Count rows per history, feature and category as ``cnt``, ignoring positions."""
    return (
        group_histories(history, spec)
        .apply(
            lambda df: aggregate_cells(df, spec, spec.keys, F.count("*").alias("cnt"))
        )
        .union()
    )


def recency_profiles(
    history: DataFrame, spec: HistorySpec = CREDIT, owners: DataFrame | None = None
) -> DataFrame:
    """Return ``share``, the sum of normalized recency weights per history and value, with ``history_length``."""
    return full_profiles(history, spec, owners).drop("cnt")


def full_profiles(
    history: DataFrame,
    spec: HistorySpec = CREDIT,
    owners: DataFrame | None = None,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``cnt``, ``share`` and ``history_length`` in a single pass.

    A null feature produces no cell, but its row still counts towards the history's total weight.
    ``history_length`` is null if no row has a position. For ``owners`` and ``order_by`` see
    ``group_histories``.
    """
    entity_cols = entity_columns(spec, owners)
    aggregates = [
        F.count("*").alias("cnt"),
        (F.sum(normalized_weight_column()) / spec.ticks).alias("share"),
    ]
    return (
        add_recency_weights(group_histories(history, spec, owners, order_by), spec)
        .apply(
            lambda df: aggregate_cells(
                df, spec, [*entity_cols, HISTORY_LENGTH], *aggregates
            )
        )
        .union()
        .select(
            *spec.keys,
            *CELL_KEYS,
            "cnt",
            "share",
            HISTORY_LENGTH,
            *entity_cols[len(spec.keys) :],
        )
    )
