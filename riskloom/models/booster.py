"""MLlib gradient-boosted trees, extended with staged predictions and model truncation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal
from riskloom.functions.scores import PROBABILITY
from riskloom.models.settings import LARGEST_CLASS, Settings
from riskloom.models.trees import Split, Tree, iter_nodes, read_trees, min_leaf_size
from riskloom.operators.imputation import FillValues, fill_missing
from riskloom.operators.matrix import Matrix
from riskloom.operators.scatter import to_list_array, with_compressed_vectors
from riskloom.operators.splits import ClassSizes, filter_labelled
from riskloom.schema import FEATURES, LABEL
from riskloom.session import cache_room, checkpointed

ITERATION = "iter"

# Half a gigabyte of doubles. Each task shuffles a histogram per tree node, so smaller tasks give no speedup.
CELLS_PER_FITTING_TASK = 64_000_000

# Training reads the matrix a few times but its binned copy at every tree level, so the copy gets most of the cache.
_MATRIX_CACHE_FRACTION = 0.1
_BYTES_PER_CELL = 8
_BYTES_PER_BINNED_CELL = 4
_BYTES_PER_BINNED_ROW = 128

_VECTOR = "_vector"
_WEIGHT = "_weight"
_OUTPUT = "_output"

# MLlib rejects infinite values. Trees depend only on value order, so infinities are clipped to this magnitude.
_MAX_FINITE_VALUE = 1e300


@contextmanager
def cached_for_fitting(
    matrix: Matrix, candidates: Sequence[Settings], is_complete: bool = False
) -> Iterator[Matrix]:
    """Checkpoint a matrix for training, using the candidates' ``partitions`` or a multiple of it for a large matrix.

    MLlib samples rows by their position in a partition. Partitioning and sorting by the row keys makes
    training reproducible, and a lost partition is restored unchanged from the checkpoint.
    If ``is_complete`` is set, the matrix needs no imputation, so its rows are converted to vectors only once,
    and are shuffled, sorted and stored in sparse form. Only a small matrix is also cached in executor memory.
    """
    partition_counts = {settings.partitions for settings in candidates} or {
        Settings.partitions
    }
    if len(partition_counts) > 1:
        raise ValueError(
            "candidates that are fitted together must have the same number of partitions"
        )
    (min_partitions,) = partition_counts
    n_cells = matrix.most_rows() * len(matrix.columns)
    n_partitions = min_partitions * max(
        math.ceil(n_cells / (min_partitions * CELLS_PER_FITTING_TASK)), 1
    )
    rows = with_compressed_vectors(matrix.rows) if is_complete else matrix.rows
    rows = checkpointed(
        rows.repartition(n_partitions, *matrix.row_keys).sortWithinPartitions(
            *matrix.row_keys
        )
    )
    if n_cells * _BYTES_PER_CELL <= _MATRIX_CACHE_FRACTION * cache_room(
        rows.sparkSession
    ):
        rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield matrix.with_rows(rows)
    finally:
        rows.unpersist()


def max_concurrent_fits(matrix: Matrix) -> int:
    """Return how many concurrent fits the cache can hold. MLlib caches a binned copy of the rows for each."""
    bytes_per_fit = max(matrix.most_rows(), 1) * (
        _BYTES_PER_BINNED_ROW + _BYTES_PER_BINNED_CELL * len(matrix.columns)
    )
    return max(int(cache_room(matrix.rows.sparkSession) // bytes_per_fit), 1)


@dataclass(frozen=True)
class Booster:
    """A fitted tree ensemble with its settings and optional fill values for imputing missing features."""

    trees: GBTClassificationModel
    settings: Settings
    fill_values: FillValues | None = None

    @classmethod
    def fit(
        cls, rows: DataFrame, settings: Settings, fill_values: FillValues | None = None
    ) -> Booster:
        """Fit ``settings.max_trees`` trees on rows with ``features`` and a ``flag`` of 0 or 1."""
        if filter_labelled(rows).isEmpty():
            raise ValueError("there are no labelled rows to fit on")
        if settings.class_weight is None:
            weight = F.lit(1.0)
        elif settings.class_weight == LARGEST_CLASS:
            weight = ClassSizes.of(rows).largest_class_weight()
        else:
            weight = ClassSizes.of(rows).balanced_weight()
        weight *= F.when(F.col(LABEL) == 1, settings.positive_weight).otherwise(1.0)

        classifier = GBTClassifier(
            featuresCol=_VECTOR,
            labelCol=LABEL,
            weightCol=_WEIGHT,
            lossType="logistic",
            maxIter=settings.max_trees,
            stepSize=settings.learning_rate,
            maxDepth=settings.fitted_depth,
            maxBins=settings.max_bins,
            subsamplingRate=settings.row_fraction,
            featureSubsetStrategy=(
                "all"
                if settings.feature_fraction == 1
                else str(settings.feature_fraction)
            ),
            minInstancesPerNode=settings.min_leaf_rows,
            seed=settings.seed,
        )
        train_df = _with_vector(rows, fill_values).select(
            _VECTOR, LABEL, weight.alias(_WEIGHT)
        )
        return cls(classifier.fit(train_df), settings, fill_values)

    @property
    def n_trees(self) -> int:
        return self.trees.getNumTrees

    def predict(self, rows: DataFrame, output_col: str = PROBABILITY) -> DataFrame:
        """Add the predicted probability of the positive class as ``output_col``."""
        scored = self._transform(rows, probabilityCol=_OUTPUT)
        return scored.withColumn(output_col, vector_to_array(F.col(_OUTPUT))[1]).drop(
            _OUTPUT
        )

    def predict_stages(self, rows: DataFrame, iterations: Sequence[int]) -> DataFrame:
        """Return one row per input row and ``iter``, with the ``probability`` from the first ``iter + 1`` trees.

        MLlib finds each row's leaves in one pass; a cumulative sum of the leaf values gives every stage.
        """
        stage_indices = list(iterations)
        contributions = self._leaf_contributions[: max(stage_indices) + 1]

        @F.arrow_udf("array<double>")
        def compute_margins(leaves: pa.Array) -> pa.Array:
            leaf_indices = (
                leaves.flatten()
                .to_numpy()
                .astype(np.intp)
                .reshape(len(leaves), len(contributions))
            )
            return to_list_array(
                contributions[np.arange(len(contributions)), leaf_indices].cumsum(
                    axis=1
                )[:, stage_indices]
            )

        passthrough_cols = [name for name in rows.columns if name != FEATURES]
        stages = F.posexplode_outer(
            compute_margins(vector_to_array(F.col(_OUTPUT)))
        ).alias("stage", "margin")
        iteration = array_literal(stage_indices, "int")[F.col("stage")]
        # MLlib's margin is half the log-odds.
        probability = 1 / (1 + F.exp(-2 * F.col("margin")))
        return (
            self.first_trees(len(contributions))
            ._transform(rows, leafCol=_OUTPUT)
            .select(*passthrough_cols, stages)
            .select(
                *passthrough_cols,
                iteration.alias(ITERATION),
                probability.alias(PROBABILITY),
            )
        )

    def first_trees(self, n_trees: int) -> Booster:
        """Return the model truncated to its first ``n_trees`` trees, without refitting."""
        if n_trees >= self.n_trees:
            return self
        # The constructor that takes already fitted trees has no Python wrapper.
        java_model = self.trees._java_obj
        truncated_model = SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:n_trees],
            java_model.treeWeights()[:n_trees],
            java_model.numFeatures(),
            2,
        )
        return Booster(
            GBTClassificationModel(truncated_model), self.settings, self.fill_values
        )

    def under(self, settings: Settings) -> Booster | None:
        """Reuse these trees for ``settings`` if a refit on the same rows is known to reproduce them, else return None.

        A higher penalty only removes candidate splits. If every chosen split remains valid, each is still optimal.
        """
        min_leaf_rows = settings.min_leaf_rows
        if settings.unpenalised != self.settings.unpenalised:
            return None
        if not self.settings.min_leaf_rows <= min_leaf_rows <= self._smallest_leaf:
            return None
        return Booster(
            self.trees.copy({self.trees.minInstancesPerNode: min_leaf_rows}),
            settings,
            self.fill_values,
        )

    def split_places(self) -> list[int]:
        """Return the feature index of each split in each tree."""
        return [
            node.place
            for tree in self._nodes
            for node in tree
            if isinstance(node, Split)
        ]

    def margin_over(
        self, feature_indices: Sequence[int]
    ) -> Callable[[Sequence[np.ndarray], int], np.ndarray]:
        """Build an executor-side function that computes a batch's margins from only the ``feature_indices`` columns.

        MLlib requires full feature vectors, even if the trees split on only a few features.
        """
        column_by_feature = {
            feature: index for index, feature in enumerate(feature_indices)
        }
        weights = list(self.trees.treeWeights)
        # Use plain tuples so executors do not need this package. Reversing puts each split after its two subtrees.
        trees = [
            [
                (
                    (column_by_feature[node.place], node.threshold)
                    if isinstance(node, Split)
                    else (None, node)
                )
                for node in tree[::-1]
            ]
            for tree in self._nodes
        ]

        def compute_margins(columns: Sequence[np.ndarray], n_rows: int) -> np.ndarray:
            margins = np.zeros(n_rows)
            for nodes, weight in zip(trees, weights, strict=True):
                stack = []
                for index, value in nodes:
                    stack.append(
                        value
                        if index is None
                        else np.where(columns[index] <= value, stack.pop(), stack.pop())
                    )
                margins += weight * stack.pop()
            return margins

        return compute_margins

    def _transform(self, rows: DataFrame, **output_cols: str) -> DataFrame:
        outputs = {
            "rawPredictionCol": "",
            "probabilityCol": "",
            "predictionCol": "",
            "leafCol": "",
        } | output_cols
        param_map = {
            self.trees.getParam(name): value for name, value in outputs.items()
        }
        param_map[self.trees.featuresCol] = _VECTOR
        return self.trees.transform(
            _with_vector(rows, self.fill_values), param_map
        ).drop(_VECTOR)

    @cached_property
    def _smallest_leaf(self) -> int:
        return min_leaf_size(self.trees)

    @cached_property
    def _nodes(self) -> list[list[Tree]]:
        return [list(iter_nodes(tree)) for tree in read_trees(self.trees)]

    @cached_property
    def _leaf_contributions(self) -> np.ndarray:
        """Each leaf's contribution to the margin, indexed by ``[tree, leaf]``."""
        leaf_values = [
            [node for node in tree if not isinstance(node, Split)]
            for tree in self._nodes
        ]
        contributions = np.zeros((len(leaf_values), max(map(len, leaf_values))))
        for tree_index, (leaves, weight) in enumerate(
            zip(leaf_values, self.trees.treeWeights, strict=True)
        ):
            contributions[tree_index, : len(leaves)] = np.multiply(leaves, weight)
        return contributions


def impute_and_clip(features: Column, fill_values: FillValues) -> Column:
    """Impute missing values and clip infinities so that MLlib accepts the feature array."""
    # A column that was entirely missing in training has no fill value, and no tree splits on it.
    imputed = fill_missing(
        features, tuple(0.0 if value is None else value for value in fill_values)
    )
    return F.transform(
        imputed,
        lambda x: F.greatest(
            F.lit(-_MAX_FINITE_VALUE), F.least(x, F.lit(_MAX_FINITE_VALUE))
        ),
    )


def _with_vector(rows: DataFrame, fill_values: FillValues | None) -> DataFrame:
    features = F.col(FEATURES)
    if isinstance(rows.schema[FEATURES].dataType, VectorUDT):
        return rows.withColumn(_VECTOR, features)
    return rows.withColumn(
        _VECTOR,
        array_to_vector(
            features if fill_values is None else impute_and_clip(features, fill_values)
        ),
    )
