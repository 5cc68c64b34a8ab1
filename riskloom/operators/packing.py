"""Packing of features into one array for shuffles and windows, using half the bytes of separate columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    array_of,
    alias_expressions,
    quoted,
    without_codegen,
)
from riskloom.schema import HistorySpec

CODES = "_codes"


def build_feature_array(spec: HistorySpec) -> Column:
    """Build the feature array outside the scan's codegen stage, as the fused method can be too large to compile."""
    return F.expr(
        without_codegen(f"array({', '.join(map(quoted, spec.features))})")
    ).alias(CODES)


def pack_features(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Replace the feature columns with a single array, appended as the last column."""
    passthrough_cols = (
        quoted(name) for name in df.columns if name not in spec.features
    )
    return df.select(*passthrough_cols, array_of(spec.features).alias(CODES))


def unpack_features(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Expand the packed array into named feature columns at the same position."""
    columns = list(map(quoted, df.columns))
    packed_index = df.columns.index(CODES)
    feature_exprs = alias_expressions(
        (f"{CODES}[{index}]", name) for index, name in enumerate(spec.features)
    )
    return df.selectExpr(
        *columns[:packed_index], *feature_exprs, *columns[packed_index + 1 :]
    )
