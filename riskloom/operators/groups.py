"""Per-group windows and joins that stay parallel under data skew.

A window processes an entire group in one task. That is the cheapest plan for billions of short
histories, but it does not scale to a catch-all id with a third of all loans. ``SkewAwareGroups``
therefore uses two execution paths that produce the same values: windows for ordinary groups, and
partial aggregates with small broadcasts for the few oversized ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import all_not_null
from riskloom.operators.running import (
    RunningAggregate,
    running_totals_by_block,
    running_totals_by_window,
)
from riskloom.operators.sizing import join_by_lookup, repartition_by_cell_count

MAX_GROUP_ROWS_SETTING = "spark.riskloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 25_000

# Caps the size of every broadcast in this module. If more groups are oversized, the smaller ones use the
# ordinary path, which is equally exact; none of them can exceed 1/10,000 of the table.
MAX_OVERSIZED_GROUPS = 10_000

# Expected sample size for a group at the row limit, giving about 3% estimation error. The estimates only
# select between equivalent execution paths, and sampling avoids shuffling a count for every key.
_SAMPLED_ROWS_AT_LIMIT = 1_000

_SALT = "_salt"
_N_SALTS = 4096

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``, with a separate execution path for any oversized groups."""

    keys: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    is_oversized: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> SkewAwareGroups:
        """Split rows by group size, which is estimated eagerly in one pass over the key columns.

        Rows with a null key belong to no group and are dropped.
        """
        rows = rows.where(all_not_null(keys))
        is_oversized = _detect_skewed_keys(rows, keys)
        if is_oversized is None:
            return cls(tuple(keys), rows)
        return cls(
            tuple(keys),
            rows.where(~is_oversized),
            rows.where(is_oversized),
            is_oversized,
        )

    def apply(
        self, transform: Transform, oversized_transform: Transform | None = None
    ) -> SkewAwareGroups:
        """Apply ``transform`` to both paths, unless ``oversized_transform`` overrides it for oversized groups."""
        oversized = (
            None
            if self.oversized is None
            else (oversized_transform or transform)(self.oversized)
        )
        return replace(self, ordinary=transform(self.ordinary), oversized=oversized)

    def with_columns(self, **columns: Column) -> SkewAwareGroups:
        return self.apply(lambda rows: rows.withColumns(columns))

    def colocate(self, n_cells: int = 0) -> SkewAwareGroups:
        """Repartition ordinary groups by key; oversized groups keep their input partitioning."""
        return replace(
            self, ordinary=repartition_by_cell_count(self.ordinary, self.keys, n_cells)
        )

    def with_aggregates(self, **aggregates: Column) -> SkewAwareGroups:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)

        def aggregate_with_window(rows: DataFrame) -> DataFrame:
            return rows.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )

        def aggregate_with_broadcast(rows: DataFrame) -> DataFrame:
            totals = rows.groupBy(*self.keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return rows.join(F.broadcast(totals), list(self.keys))

        return self.apply(aggregate_with_window, aggregate_with_broadcast)

    def with_running(
        self,
        order_by: Sequence[str | Column],
        within: Sequence[str] = (),
        **aggregates: RunningAggregate,
    ) -> SkewAwareGroups:
        """Add running aggregates ordered by ``order_by`` and partitioned by the group keys and ``within``."""
        partition_cols = [*self.keys, *within]
        return self.apply(
            lambda rows: running_totals_by_window(
                rows, partition_cols, order_by, **aggregates
            ),
            lambda rows: running_totals_by_block(
                rows, partition_cols, order_by, **aggregates
            ),
        )

    def join(self, lookup: DataFrame) -> SkewAwareGroups:
        """Keep the groups that ``lookup`` lists, at most once each, and attach its other columns."""
        keys = list(self.keys)

        def join_ordinary(rows: DataFrame) -> DataFrame:
            if len(lookup.columns) == len(keys):
                return rows.join(lookup, keys, "left_semi")
            # Downstream windows reuse the shuffle and sort of a sort-merge join.
            return rows.join(lookup.hint("merge"), keys)

        return self.apply(
            join_ordinary,
            lambda rows: rows.join(F.broadcast(lookup.where(self.is_oversized)), keys),
        )

    def union(self) -> DataFrame:
        """Union the ordinary and oversized groups into one DataFrame."""
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_wide: bool = False,
) -> DataFrame:
    """Inner, left, semi or anti join with a lookup of one row per key, salting skewed keys to balance tasks.

    Rows with a skewed key are salted by source partition id, and only those keys' lookup rows are
    replicated across the salts. Group sizes are estimated eagerly in one pass over the key columns.
    If ``is_wide`` is set, ``rows`` is never sorted; see ``join_by_lookup``.
    """
    join = join_by_lookup if is_wide else DataFrame.join
    is_oversized = _detect_skewed_keys(rows, keys)
    if is_oversized is None:
        return join(rows, lookup, list(keys), how)
    salt = F.when(is_oversized, F.spark_partition_id() % _N_SALTS).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_oversized, _N_SALTS - 1).otherwise(0))
    salted_lookup = lookup.withColumn(_SALT, F.explode(all_salts))
    return join(rows.withColumn(_SALT, salt), salted_lookup, [*keys, _SALT], how).drop(
        _SALT
    )


def _detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches the oversized groups, or None if there are none."""
    max_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    # A filter on a single key column is pushed down to the Parquet reader; a composite key needs a hash.
    key_expr = F.col(keys[0]) if len(keys) == 1 else F.xxhash64(*keys)
    fraction = min(_SAMPLED_ROWS_AT_LIMIT / max(max_rows, 1), 1.0)
    sampled = rows.select(key_expr.alias("tag")).sample(fraction=fraction, seed=0)
    skewed_counts = (
        sampled.groupBy("tag").count().where(F.col("count") > max_rows * fraction)
    )
    skewed_keys = [
        row.tag
        for row in skewed_counts.orderBy(F.desc("count")).take(MAX_OVERSIZED_GROUPS)
    ]
    if None in skewed_keys:
        return key_expr.isNull() | key_expr.isin(skewed_keys)
    return key_expr.isin(skewed_keys) if skewed_keys else None
