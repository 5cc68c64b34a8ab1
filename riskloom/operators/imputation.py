"""Mode imputation for the feature matrix.

Null and NaN cells are treated as missing. Ties for a column's mode resolve to the smallest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal, nan_to_null
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.matrix import Matrix
from riskloom.operators.scatter import VECTOR_INDEX
from riskloom.operators.splits import FOLD
from riskloom.schema import FEATURES

FillValues = tuple[float | None, ...]


def n_missing() -> Column:
    """Count the missing values in a matrix row."""
    return F.size(F.filter(FEATURES, lambda value: nan_to_null(value).isNull()))


def compute_column_modes(matrix: Matrix) -> FillValues:
    """Return each column's mode, or None for a column with no observed values."""
    modes = (
        _value_counts(matrix).groupBy(VECTOR_INDEX).agg(_most_frequent(F.col("count")))
    )
    mode_by_index = dict(modes.collect())
    return tuple(mode_by_index.get(index) for index in range(len(matrix.columns)))


def compute_out_of_fold_modes(matrix: Matrix, n_folds: int) -> DataFrame:
    """Compute the out-of-fold mode per ``fold`` and feature index, in a single pass for all folds.

    Also returns the row counts of the other folds (``n_train``) and the held-out fold (``n_valid``),
    and the number of missing values in the held-out fold.
    """
    folds = range(1, n_folds + 1)
    value_counts = (
        _value_counts(
            matrix,
            *(F.count_if(F.col(FOLD) == fold).alias(f"in_{fold}") for fold in folds),
        )
        .select(
            "*",
            F.posexplode(F.array(*(f"in_{fold}" for fold in folds))).alias(
                FOLD, "inside"
            ),
        )
        .withColumn("outside", F.col("count") - F.col("inside"))
    )
    fold_stats = value_counts.groupBy((F.col(FOLD) + 1).alias(FOLD), VECTOR_INDEX).agg(
        F.sum("outside").alias("n_train"),
        F.sum("inside").alias("n_valid"),
        _most_frequent(F.col("outside")).alias("fill_value"),
        F.sum(F.when(F.col("value").isNull(), F.col("inside"))).alias("n_missing"),
    )
    expected_keys = (
        (fold, index) for fold in folds for index in range(len(matrix.columns))
    )
    return (
        create_small_dataframe(
            matrix.rows.sparkSession, expected_keys, f"{FOLD} int, {VECTOR_INDEX} int"
        )
        .join(fold_stats, [FOLD, VECTOR_INDEX], "left")
        .fillna(0, ["n_train", "n_valid", "n_missing"])
    )


def fill_missing(features: Column, fill_values: FillValues) -> Column:
    """Impute the missing values in a matrix row. They become null where the fill value is None."""
    fill_array = array_literal(fill_values, "double")
    return F.zip_with(
        features,
        fill_array,
        lambda value, fill_value: F.coalesce(nan_to_null(value), fill_value),
    )


def _value_counts(matrix: Matrix, *extra_aggs: Column) -> DataFrame:
    cells = matrix.cells(*(name for name in matrix.rows.columns if name != FEATURES))
    by_value = cells.groupBy(VECTOR_INDEX, nan_to_null(F.col("value")).alias("value"))
    return by_value.agg(F.count("*").alias("count"), *extra_aggs)


def _most_frequent(count: Column) -> Column:
    is_candidate = F.col("value").isNotNull() & (count > 0)
    return F.min(F.when(is_candidate, F.struct((-count).alias("rarity"), "value")))[
        "value"
    ]
