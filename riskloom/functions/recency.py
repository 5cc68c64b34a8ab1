"""Fixed-point recency weights.

Raw and normalised weights are stored as integer ticks (see ``HistorySpec.ticks``). They are scaled first
and then rounded with ``rint``, which rounds half to even. ``round`` and ``bround`` operate on the
decimal string representation of a double and give different results near ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column) -> Column:
    """Round to the nearest integer, with ties to even: 2.5 becomes 2 and 3.5 becomes 4."""
    return F.rint(value).cast("bigint")


def recency_weight_ticks(
    position: Column, length: Column, exponent: float, ticks: int
) -> Column:
    """Return ``(position / length) ** exponent`` in ticks, or 0 if the position is null or below 1."""
    weight = F.pow(F.try_divide(position, length), float(exponent))
    return F.when(position >= 1, round_half_even(weight * ticks)).otherwise(0)


def normalised_weight_ticks(weight: Column, total_weight: Column, ticks: int) -> Column:
    """Return a row's share of its history's total weight in ticks, or 0 if the total is zero."""
    return F.coalesce(
        round_half_even(F.try_divide(weight * ticks, total_weight)), F.lit(0)
    )
