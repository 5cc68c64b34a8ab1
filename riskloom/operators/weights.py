"""Row positions, history lengths and recency weights.

A row's weight is ``(position / L) ** exponent``, where ``L`` is the maximum position in its history.
Its normalized weight is that weight divided by the history's total weight. Both are rounded per row,
so normalized weights may not sum to exactly 1. Gaps, duplicate positions and duplicate rows are left as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.functions.recency import normalised_weight_ticks, recency_weight_ticks
from riskloom.operators.groups import SkewAwareGroups
from riskloom.operators.packing import build_feature_array
from riskloom.operators.running import row_number
from riskloom.schema import CREDIT, HISTORY_LENGTH, HistorySpec
from riskloom.session import checkpointed


def weight_column(variant: int = 0) -> str:
    return f"_weight_{variant}"


def normalized_weight_column(variant: int = 0) -> str:
    return f"_portion_{variant}"


def group_histories(
    history: DataFrame,
    spec: HistorySpec,
    entities: DataFrame | None = None,
    order_by: Sequence[str] | None = None,
) -> SkewAwareGroups:
    """Group rows by history key, packing the features into one array to reduce shuffle cost.

    The number of cells per task is bounded so that sorting and aggregation do not spill.

    Args:
        entities: One row per key, such as the label table. Only matching histories are kept, and
            the non-key columns are joined onto their rows.
        order_by: Sort columns for a table without a position column. Rows are sorted ascending
            with nulls first, then numbered from 1.
    """
    order_columns = [spec.position] if order_by is None else order_by
    groups = SkewAwareGroups.of(
        history.select(*spec.keys, *order_columns, build_feature_array(spec)), spec.keys
    )
    groups = groups.colocate(history.count() * len(spec.columns))
    if entities is not None:
        groups = groups.join(entities)
    if order_by is not None:
        groups = groups.with_running(order_by, **{spec.position: row_number()})
    return groups


def entity_columns(spec: HistorySpec, entities: DataFrame | None) -> list[str]:
    """Return the columns that are constant within a history: its keys and those joined from ``entities``."""
    attribute_columns = (
        []
        if entities is None
        else [name for name in entities.columns if name not in spec.keys]
    )
    return [*spec.keys, *attribute_columns]


def add_recency_weights(
    histories: SkewAwareGroups,
    spec: HistorySpec,
    exponents: Sequence[float] | None = None,
) -> SkewAwareGroups:
    """Add the history length and each row's raw and normalized weights, in fixed-point ticks.

    Multiple ``exponents`` are computed in one pass; their columns are suffixed with the exponent's index.
    """
    weights: dict[str, Column] = {}
    totals: dict[str, str] = {}
    normalized_weights: dict[str, Column] = {}
    for variant, exponent in enumerate(exponents or [spec.exponent]):
        weight, total = weight_column(variant), f"_total_{variant}"
        weights[weight] = recency_weight_ticks(
            F.col(spec.position), F.col(HISTORY_LENGTH), exponent, spec.ticks
        )
        totals[total] = weight
        normalized_weights[normalized_weight_column(variant)] = normalised_weight_ticks(
            F.col(weight), F.col(total), spec.ticks
        )
    keys = list(histories.keys)
    history_window = Window.partitionBy(*histories.keys)

    def add_with_window(df: DataFrame) -> DataFrame:
        weighted = df.withColumn(
            HISTORY_LENGTH, F.max(spec.position).over(history_window)
        ).withColumns(weights)
        return weighted.withColumns(
            {
                total: F.sum(weight).over(history_window)
                for total, weight in totals.items()
            }
        )

    def add_with_broadcast_join(df: DataFrame) -> DataFrame:
        # Scan only the keys and position, once: length and total weight both derive from the row counts per position.
        position_counts = checkpointed(
            df.groupBy(*keys, spec.position).agg(F.count("*").alias("_rows"))
        )
        lengths = position_counts.groupBy(keys).agg(
            F.max(spec.position).alias(HISTORY_LENGTH)
        )
        summary = (
            position_counts.join(F.broadcast(lengths), keys)
            .groupBy(*keys, HISTORY_LENGTH)
            .agg(
                *(
                    F.sum(weights[weight] * F.col("_rows")).alias(total)
                    for total, weight in totals.items()
                )
            )
        )
        return df.join(F.broadcast(summary), keys).withColumns(weights)

    return histories.apply(add_with_window, add_with_broadcast_join).with_columns(
        **normalized_weights
    )


def history_lengths(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Return ``n_rows`` and ``history_length`` (the maximum position, or 0 if none) for each history."""
    return (
        history.where(all_not_null(spec.keys))
        .groupBy(*spec.keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.coalesce(F.max(spec.position), F.lit(0)).alias(HISTORY_LENGTH),
        )
    )


def row_weights(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Return each row's keys, position, ``history_length``, ``weight`` and normalized weight (``portion``)."""
    return (
        _compute_position_weights(history, spec)
        .union()
        .select(
            *spec.keys,
            spec.position,
            HISTORY_LENGTH,
            (F.col(weight_column()) / spec.ticks).alias("weight"),
            (F.col(normalized_weight_column()) / spec.ticks).alias("portion"),
        )
    )


def weight_totals(history: DataFrame, spec: HistorySpec = CREDIT) -> DataFrame:
    """Return each history's row count, distinct position count, length, and raw and normalized weight totals."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(*spec.keys).agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(spec.position).alias("n_positions"),
            F.max(spec.position).alias(HISTORY_LENGTH),
            (F.sum(weight_column()) / spec.ticks).alias("weight_total"),
            (F.sum(normalized_weight_column()) / spec.ticks).alias("portion_total"),
        )

    return _compute_position_weights(history, spec).apply(aggregate_totals).union()


def _compute_position_weights(history: DataFrame, spec: HistorySpec) -> SkewAwareGroups:
    return add_recency_weights(
        SkewAwareGroups.of(history.select(*spec.keys, spec.position), spec.keys), spec
    )
