"""Fit random forests with MLlib and return them as plain trees for conversion to SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.trees import Tree, read_trees
from riskloom.session import checkpointed

FIT_PARTITIONS = 4


def repartition_for_fit(examples: DataFrame) -> DataFrame:
    """Partition and sort a bounded training set by row hash for reproducible fits, as MLlib samples per partition."""
    row_hash = F.xxhash64(*examples.columns)
    partitioned = examples.repartitionById(
        FIT_PARTITIONS, F.pmod(row_hash, F.lit(FIT_PARTITIONS)).cast("int")
    )
    return checkpointed(partitioned.sortWithinPartitions(row_hash))


def fit_forest(
    examples: DataFrame,
    features: Sequence[str],
    n_trees: int,
    max_depth: int,
    seed: int,
) -> list[Tree]:
    """Fit a random forest to a 0/1 ``label``. Each leaf predicts the fraction of its examples with label 1.

    For binary labels, splitting by variance is equivalent to splitting by Gini impurity.
    """
    regressor = RandomForestRegressor(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=2,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return read_trees(
        regressor.fit(
            examples.select(
                "label", array_to_vector(F.array(*features)).alias("features")
            )
        )
    )
