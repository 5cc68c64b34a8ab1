"""Tests for partitioning, memory usage and shared computation during model fitting."""

from dataclasses import replace

import pytest
from pyspark.ml.linalg import SparseVector

from riskloom.models import booster
from riskloom.models.booster import Booster, cached_for_fitting
from riskloom.models.settings import SUBSAMPLED
from riskloom.models.trees import read_trees
from riskloom.operators.matrix import Matrix
from riskloom.operators.vocabulary import Vocabulary
from tests.helpers import assert_rows_equal


@pytest.fixture
def matrix(spark):
    """Build 1,200 rows with two features. The first predicts most defaults, and the second flags a few more."""
    df = spark.range(0, 1_200, 1, 2).selectExpr(
        "id",
        "array(double(id % 3), double(id % 101 = 0)) AS features",
        "int(id % 3 = 0 AND id % 7 > 0 OR id % 101 = 0) AS flag",
        "int(id % 5 + 1) AS fold",
    )
    return Matrix(df, Vocabulary.from_columns(["common", "rare"]))


@pytest.fixture
def fits(monkeypatch):
    """Record the number of concurrent fits at the start of each ``Booster.fit`` call."""
    active_fits = []
    concurrency_counts = []
    original_fit = Booster.fit

    def spy_fit(*args):
        active_fits.append(None)
        concurrency_counts.append(len(active_fits))
        try:
            return original_fit(*args)
        finally:
            active_fits.pop()

    monkeypatch.setattr(Booster, "fit", spy_fit)
    return concurrency_counts


def test_partition_count_scales_with_matrix_size(matrix, monkeypatch):
    monkeypatch.setattr(booster, "CELLS_PER_FITTING_TASK", 200, raising=False)
    for n_rows, n_tasks in ((400, 4), (1_200, 12)):
        with cached_for_fitting(
            matrix.where(matrix.rows.id < n_rows), [SUBSAMPLED]
        ) as cached:
            assert (cached.rows.count(), cached.rows.rdd.getNumPartitions()) == (
                n_rows,
                n_tasks,
            )


@pytest.mark.parametrize(("room", "is_in_memory"), [(10**9, True), (30_000, False)])
def test_caches_matrix_in_memory_only_within_budget(
    matrix, monkeypatch, room, is_in_memory
):
    monkeypatch.setattr(booster, "cache_room", lambda spark: room, raising=False)
    with cached_for_fitting(matrix, [SUBSAMPLED], is_complete=True) as cached:
        assert (cached.rows.count(), cached.rows.storageLevel.useMemory) == (
            1_200,
            is_in_memory,
        )


def test_sparse_and_dense_storage_produce_same_trees(matrix):
    params = SUBSAMPLED.within_budget(2)
    with cached_for_fitting(
        matrix, [params], is_complete=True
    ) as sparse, cached_for_fitting(matrix, [params]) as dense:
        for sparse_row, dense_row in zip(
            sparse.rows.collect(), dense.rows.collect(), strict=True
        ):
            assert (sparse_row.id, list(sparse_row.features.toArray())) == (
                dense_row.id,
                dense_row.features,
            )
            assert isinstance(sparse_row.features, SparseVector) == (
                0 in dense_row.features
            )
        assert_rows_equal(
            *(
                [read_trees(Booster.fit(cached.rows, params).trees)]
                for cached in (sparse, dense)
            )
        )
