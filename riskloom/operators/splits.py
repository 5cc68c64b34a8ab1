"""Holdouts, folds and class weights.

Random assignments use a seeded hash of the row's key, so they are deterministic under any row order,
partitioning or task retry. Keys must be unique.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.labels import is_valid_label
from riskloom.operators.bounded import collect_bounded, create_small_dataframe
from riskloom.operators.running import row_number, running_totals_by_block
from riskloom.schema import LABEL
from riskloom.session import checkpointed, shuffle_partitions

SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5

IS_TEST = "is_test"
FOLD = "fold"
SHUFFLED_FOLD = "shuffled_fold"

# The stratified fold to use when a single validation set is enough.
VALIDATION_FOLD = 1

_MAX_BUCKETS = 2**16
_MAX_STRATA = 8
_BUCKETS_PER_PARTITION = 16


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Return the rows with a valid label."""
    return rows.where(is_valid_label(F.col(LABEL)))


def trainable_labels(
    history: DataFrame, labels: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the valid labels that have a matching history."""
    return filter_labelled(labels).join(history.select(*keys).distinct(), list(keys))


def holdout_size(n_rows: int, fraction: float = TEST_FRACTION) -> int:
    return math.ceil(n_rows * _to_fraction(fraction))


def stratified_holdout(
    rows: DataFrame,
    keys: Sequence[str] = ("id",),
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for ``fraction`` of all rows (rounded up) and of each class (rounded up or down)."""
    numerator, denominator = _to_fraction(fraction).as_integer_ratio()
    shuffled = with_shuffled_index(rows, IS_TEST, keys, [LABEL], f"holdout {seed}")
    # Systematic sampling: select a row whenever ceil(running row count * fraction) increases by one.
    return shuffled.withColumn(
        IS_TEST, F.pmod(-F.col(IS_TEST) * numerator, F.lit(denominator)) < numerator
    )


def stable_holdout(
    rows: DataFrame,
    keys: Sequence[str] = ("id",),
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` from the key hash alone. Split sizes are approximate, but a key's assignment never changes."""
    return rows.withColumn(
        IS_TEST,
        _uniform_hash(keys, f"stable holdout {seed}")
        < int(_to_fraction(fraction) * 2**62),
    )


def stratified_folds(
    rows: DataFrame,
    keys: Sequence[str] = ("id",),
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    name: str = FOLD,
) -> DataFrame:
    """Add a random 1-based ``fold``. Fold sizes differ by at most 1, within each class and overall."""
    return _assign_folds(rows, name, keys, [LABEL], f"stratified folds {seed}", n_folds)


def shuffled_folds(
    rows: DataFrame,
    keys: Sequence[str] = ("id",),
    n_folds: int = N_FOLDS,
    seed: int = SEED,
    name: str = FOLD,
) -> DataFrame:
    """Add a random 1-based ``fold`` without stratification. Remainder rows go to the first folds."""
    return _assign_folds(rows, name, keys, [], f"shuffled folds {seed}", n_folds)


def ordered_folds(
    rows: DataFrame, keys: Sequence[str] = ("id",), n_folds: int = 3
) -> DataFrame:
    """Add ``class_rank`` by ascending key, and a ``fold`` that splits each class into contiguous ranges."""
    _validate_n_folds(n_folds)
    ranked = running_totals_by_block(rows, [LABEL], keys, class_rank=row_number())
    scaled_rank = (F.col("class_rank") - 1) * n_folds
    fold = F.call_function("div", scaled_rank, ClassSizes.of(rows).own_size()) + 1
    return ranked.withColumn(FOLD, fold.cast("int"))


def ordered_folds_by_boundaries(
    rows: DataFrame, keys: Sequence[str] = ("id",), n_folds: int = 3
) -> DataFrame:
    """Add the same ``fold`` as ``ordered_folds`` to wide rows without shuffling them.

    Only keys and labels are ranked. The minimum key of each fold in each class then serves as its lower bound.
    """
    key = F.struct(*keys)
    bounds = (
        ordered_folds(rows.select(*keys, LABEL), keys, n_folds)
        .groupBy(FOLD, LABEL)
        .agg(F.min(key))
        .collect()
    )
    fold = F.lit(None).cast("int")
    for fold_number, label, min_key in sorted(bounds):
        lower_bound = F.struct(
            *(F.lit(value).alias(name) for name, value in min_key.asDict().items())
        )
        fold = F.when(
            (F.col(LABEL) == label) & (key >= lower_bound), fold_number
        ).otherwise(fold)
    return rows.withColumn(FOLD, fold)


def assign_holdout_and_folds(
    labels: DataFrame,
    keys: Sequence[str] = ("id",),
    fold_columns: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Sample the test set, then assign the remaining rows to folds for each of ``fold_columns``.

    ``fold`` is stratified and ``shuffled_fold`` is not. Test rows have null folds, which excludes them
    from training and hyperparameter search. Each step reads its input twice, so the input is
    checkpointed; pass only keys and labels, and join the features afterwards.
    """
    splitters = {FOLD: stratified_folds, SHUFFLED_FOLD: shuffled_folds}
    split_df = checkpointed(stratified_holdout(checkpointed(labels), keys, seed=seed))
    for column in dict.fromkeys(fold_columns):
        train_df = splitters[column](
            split_df.where(~F.col(IS_TEST)), keys, seed=seed, name=column
        )
        split_df = checkpointed(
            train_df.unionByName(split_df.where(IS_TEST), allowMissingColumns=True)
        )
    return split_df


def train_validation_split(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation rows for one fold. Rows with a null fold are excluded from both."""
    return rows.where(F.col(FOLD) != fold), rows.where(F.col(FOLD) == fold)


@dataclass(frozen=True)
class ClassSizes:
    """Row counts for labels 0 and 1, and the class weights that balance them."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame) -> ClassSizes:
        return cls(
            *rows.agg(
                F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)
            ).first()
        )

    @property
    def total(self) -> int:
        return self.negatives + self.positives

    def own_size(self) -> Column:
        return (
            F.when(F.col(LABEL) == 1, self.positives)
            .otherwise(self.negatives)
            .cast("bigint")
        )

    def largest_class_weight(self) -> Column:
        """Weight the majority class at 1 and upweight the minority class to the same total."""
        return F.try_divide(F.lit(max(self.negatives, self.positives)), self.own_size())

    def balanced_weight(self) -> Column:
        """Give each class half of the total weight, so the mean weight is 1."""
        return F.try_divide(F.lit(self.total), 2 * self.own_size())


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add each row's ``class_size``, ``largest_class_weight`` and ``balanced_weight``."""
    sizes = ClassSizes.of(rows)
    return rows.select(
        "*",
        sizes.own_size().alias("class_size"),
        sizes.largest_class_weight().alias("largest_class_weight"),
        sizes.balanced_weight().alias("balanced_weight"),
    )


def _uniform_hash(keys: Sequence[str], salt: str) -> Column:
    """Hash the keys to a uniform integer in [0, 2**62). Different salts give independent values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 2)


def _assign_folds(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    strata: Sequence[str],
    salt: str,
    n_folds: int,
) -> DataFrame:
    _validate_n_folds(n_folds)
    shuffled = with_shuffled_index(rows, name, keys, strata, salt)
    return shuffled.withColumn(name, (F.col(name) % n_folds + 1).cast("int"))


def with_shuffled_index(
    rows: DataFrame, name: str, keys: Sequence[str], strata: Sequence[str], salt: str
) -> DataFrame:
    """Add a global 0-based row index, ordered by stratum and then by a seeded hash of the keys.

    The hash is uniform, so its leading bits split each stratum into evenly sized buckets. Rows are ranked
    within their bucket, and a small table built from the bucket sizes supplies each bucket's offset. The
    result does not depend on the number of buckets.
    """
    spark = rows.sparkSession
    target_buckets = shuffle_partitions(spark) * _BUCKETS_PER_PARTITION
    n_bits = (min(target_buckets, _MAX_BUCKETS) - 1).bit_length()
    bucket_keys = ["_stratum", "_bucket"]
    key_hash = _uniform_hash(keys, salt)
    bucketed = rows.withColumns(
        {
            "_stratum": F.concat_ws(",", *strata),
            "_bucket": F.shiftright(key_hash, 62 - n_bits),
            "_draw": key_hash,
        }
    )

    sizes = sorted(
        collect_bounded(
            bucketed.groupBy(bucket_keys).count(),
            _MAX_STRATA * _MAX_BUCKETS,
            "class buckets",
        )
    )
    start_indices = accumulate((size["count"] for size in sizes), initial=0)
    offsets = create_small_dataframe(
        spark,
        (
            (stratum, bucket, offset)
            for (stratum, bucket, _), offset in zip(sizes, start_indices, strict=False)
        ),
        "_stratum string, _bucket bigint, _before bigint",
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("_draw", *keys)
    return (
        bucketed.join(F.broadcast(offsets), bucket_keys)
        .withColumn(name, F.col("_before") + F.row_number().over(bucket_window) - 1)
        .drop(*bucket_keys, "_draw", "_before")
    )


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    return Fraction(fraction).limit_denominator(1_000_000)


def _validate_n_folds(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError("at least two folds are needed")
