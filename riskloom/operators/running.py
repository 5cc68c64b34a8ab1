"""Exact running sums, maxima and ranks over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.session import checkpointed, shuffle_partitions

BLOCK = "_block"
_SOURCE = "_source"
_IS_ROW = "_is_row"


class RunningAggregate(NamedTuple):
    """A value to accumulate with an aggregate that can also merge its partial results (sum, min, max).

    ``group_total`` names an optional extra column for the aggregate over the whole group.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    group_total: str | None = None


def row_number() -> RunningAggregate:
    return RunningAggregate(F.sum, F.lit(1).cast("bigint"))


def assign_range_blocks(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into task-sized blocks, numbered in ``order_by`` order.

    Ties are broken by source partition id, so even heavily duplicated keys are spread across
    blocks. Block boundaries are nondeterministic across evaluations: use the result once, or
    checkpoint it.
    """
    return (
        rows.withColumn(_SOURCE, F.spark_partition_id())
        .repartitionByRange(*order_by, _SOURCE)
        .drop(_SOURCE)
        .withColumn(BLOCK, F.spark_partition_id())
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Partition by block id for a window. Hash partitioning would overload some tasks and leave others idle."""
    return blocks.repartitionById(shuffle_partitions(blocks.sparkSession), BLOCK)


def running_totals_by_window(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running totals, up to and including each row, with one task per group."""
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.withColumns(_window_aggregates(aggs, running_window, group_window))


def running_totals_by_block(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    **aggs: RunningAggregate,
) -> DataFrame:
    """Compute the same result as ``running_totals_by_window`` with each group spread over many tasks.

    Each block gets a temporary header row with the totals of the group's other blocks, so a window
    inside the block continues where the previous block ended. No join or broadcast is needed.
    """
    values = rows.withColumns({name: agg.value for name, agg in aggs.items()})
    blocks = checkpointed(assign_range_blocks(values, [*by, *order_by]))
    aggs = {name: agg._replace(value=F.col(name)) for name, agg in aggs.items()}

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    headers = (
        blocks.groupBy(*by, BLOCK)
        .agg(*(agg.combine(name).alias(name) for name, agg in aggs.items()))
        .withColumns(
            _window_aggregates(aggs, preceding_window, group_window)
            | {_IS_ROW: F.lit(False)}
        )
    )
    with_headers = blocks.withColumn(_IS_ROW, F.lit(True)).unionByName(
        headers, allowMissingColumns=True
    )

    # A group total is set only on the header row, so the running aggregate forward-fills it unchanged.
    block_aggs = {
        column: RunningAggregate(agg.combine, F.col(column))
        for name, agg in aggs.items()
        for column in filter(None, (name, agg.group_total))
    }
    result = running_totals_by_window(
        repartition_by_block(with_headers),
        [*by, BLOCK],
        [_IS_ROW, *order_by],
        **block_aggs,
    )
    return result.where(_IS_ROW).drop(BLOCK, _IS_ROW)


def _window_aggregates(
    aggs: dict[str, RunningAggregate], frame: WindowSpec, group: WindowSpec
) -> dict[str, Column]:
    running_totals = {
        name: agg.combine(agg.value).over(frame) for name, agg in aggs.items()
    }
    group_totals = {
        name: combine(value).over(group)
        for combine, value, name in aggs.values()
        if name
    }
    return running_totals | group_totals
