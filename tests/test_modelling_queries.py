"""Tests that model-fitting queries are consistent on edge-case data and accurate on held-out borrowers."""

import json
from collections import Counter
from statistics import correlation, fmean

import pytest

from riskloom.queries import common_sql, features_sql, ingestion_sql, modelling, streams
from riskloom.queries.warehouse import Warehouse
from tests.helpers import assert_rows_equal, pairwise_auc, run_sql, to_tuples

FEW_TREES = 3


@pytest.fixture(scope="module")
def trainable(odd_dir):
    return to_tuples(run_sql(common_sql.TRAINABLE_LABELS, odd_dir))


@pytest.fixture(scope="module")
def n_train(trainable):
    return len(trainable) * 4 // 5


@pytest.fixture(scope="module")
def n_saved(odd_dir):
    return run_sql("SELECT * FROM saved_matrix WHERE flag IN (0, 1)", odd_dir).num_rows


def _approx_mean(values):
    return pytest.approx(fmean(value for value in values if value is not None))


def _assert_first_maximum_is_best(rows, score_col):
    rows = sorted(rows, key=lambda row: row[:2])
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row[score_col] or 0)
    ]


class TestOnOddRows:
    @pytest.mark.parametrize(
        "query",
        [
            modelling.gbt_slow_balanced,
            modelling.gbt_subsampled,
            modelling.gbt_fast_balanced,
        ],
    )
    def test_single_model_fit(self, spark, odd_dir, trainable, n_train, query):
        rows = query(spark, odd_dir, FEW_TREES).collect()
        assert_rows_equal([row[:2] for row in rows], trainable)
        assert sum(not row.is_test for row in rows) == n_train
        test_auc = pairwise_auc(
            (row.flag, row.probability) for row in rows if row.is_test
        )
        assert all(
            0 <= row.probability <= 1 and row.test_auc == pytest.approx(test_auc)
            for row in rows
        )

    def test_cross_validation(self, spark, odd_dir, trainable, n_train):
        rows = modelling.cross_validate(spark, odd_dir, FEW_TREES).collect()
        assert_rows_equal([row[:2] for row in rows], trainable)
        assert (
            Counter(row[2:] for row in rows)[None, None, None]
            == len(trainable) - n_train
        )
        for fold in range(1, 6):
            fold_rows = [row for row in rows if row.fold == fold]
            assert fold_rows[0].fold_auc == pytest.approx(
                pairwise_auc((row.flag, row.probability) for row in fold_rows)
            )

    def test_learning_curve(self, spark, odd_dir, trainable):
        rows = sorted(modelling.learning_curve(spark, odd_dir, FEW_TREES).collect())
        assert [row[:3] for row in rows] == [
            (0, len(trainable), 3),
            (2, len(trainable), 3),
        ]

    def test_early_stopping(self, spark, odd_dir, trainable):
        (run,) = modelling.fit_early_stopping(spark, odd_dir, FEW_TREES).collect()
        assert run.n_ids == len(trainable)
        assert (
            run.best_iteration
            == run.valid_auc.index(max(run.valid_auc))
            == run.n_trees - 1
        )
        assert len(run.valid_auc) == (
            run.n_trees + run.patience if run.stopped_early else run.max_trees
        )

    def test_grid_search(self, spark, odd_dir, n_train):
        rows = modelling.grid_search(spark, odd_dir, max_trees=2).collect()
        assert sorted(row[:2] for row in rows) == [
            (depth, penalty) for depth in (4, 5, 6) for penalty in (2, 3, 4)
        ]
        assert all(
            row.n_train == n_train and row.mean_auc == _approx_mean(row[4:9])
            for row in rows
        )
        _assert_first_maximum_is_best(rows, "mean_auc")

    def test_grid_search_with_early_stopping(self, spark, odd_dir):
        rows = modelling.grid_search_early_stopping(spark, odd_dir, FEW_TREES).collect()
        assert len(rows) == 15 and all(
            (row.auc is None) == (row.best_iteration is None) for row in rows
        )
        for row in rows:
            folds = [
                other
                for other in rows
                if other.max_depth == row.max_depth and other.auc is not None
            ]
            assert row.mean_auc == _approx_mean(fold.auc for fold in folds)
            assert (
                row.n_trees == round(fmean(fold.best_iteration for fold in folds)) + 1
            )
        _assert_first_maximum_is_best(
            [row for row in rows if row.fold == 1], "mean_auc"
        )

    def test_sampled_search(self, spark, odd_dir, n_train):
        rows = modelling.sampled_search(spark, odd_dir, max_trees=2).collect()
        assert sorted(row[:2] for row in rows) == [
            (trial, n_train) for trial in range(1, 16)
        ]
        _assert_first_maximum_is_best(rows, "auc")

    def test_model_family_comparison(self, spark, odd_dir, trainable, n_train):
        rows = modelling.compare_model_families(spark, odd_dir, max_trees=2).collect()
        assert [row.family for row in rows] == [
            "slow_balanced",
            "subsampled",
            "fast_balanced",
        ]
        for row in rows:
            assert (row.n_train, row.n_test) == (n_train, len(trainable) - n_train)
            assert (
                row.mean_auc == _approx_mean(row[4:9])
                and json.loads(row.settings)["family"] == row.family
            )

    def test_holdout_comparison(self, spark, odd_dir, n_saved):
        rows = modelling.holdout_evaluate(spark, odd_dir, FEW_TREES).collect()
        assert [row[1:4] for row in rows] == [
            (n_saved * 4 // 5, n_saved - n_saved * 4 // 5, 3)
        ] * 3

    def test_model_selection(self, spark, odd_dir, n_saved):
        rows = modelling.select_and_fit(spark, odd_dir, FEW_TREES).collect()
        assert [row.candidate_id for row in rows] == [-6, 1, 3, 4, 5]
        assert all(
            row.n_rows == n_saved and row.mean_auc == _approx_mean(row[3:6])
            for row in rows
        )
        _assert_first_maximum_is_best(rows, "mean_auc")

    def test_model_save_and_load(self, spark, odd_dir):
        rows = modelling.model_save_load(spark, odd_dir, FEW_TREES).collect()
        assert len(rows) == 70 and all(
            row.p_fitted == row.p_loaded == row.p_refitted for row in rows
        )

    def test_scoring_returns_aligned_features(self, spark, odd_dir):
        rows = modelling.score_raw_histories(spark, odd_dir, FEW_TREES).collect()
        assert_rows_equal(
            [(row.id, row.features) for row in rows],
            to_tuples(run_sql(features_sql.ALIGNED_VECTORS, odd_dir)),
        )
        assert all(row.target_pred == (row.probability > 0.5) for row in rows)

    @pytest.mark.parametrize(
        "query", [modelling.train_and_score_from_raw, streams.stream_score_histories]
    )
    def test_scores_every_applicant(self, spark, odd_dir, query):
        rows = query(spark, odd_dir, FEW_TREES).collect()
        assert_rows_equal(
            [row[:3] for row in rows],
            to_tuples(run_sql(common_sql.lengths("scoring_history"), odd_dir)),
        )
        assert all(row.target_pred == (row.probability > 0.5) for row in rows)

    def test_rescoring(self, spark, odd_dir):
        rows = modelling.rescore_changed_borrowers(spark, odd_dir, FEW_TREES).collect()
        expected_sql = f"""
            WITH winners AS {common_sql.LATEST_UPDATES},
            kept AS (SELECT id FROM credit_history ANTI JOIN winners USING (id, rn))
            SELECT id, (SELECT count(*) FROM credit_history WHERE id = winners.id),
                count(*) + (SELECT count(*) FROM kept WHERE id = winners.id)
            FROM winners GROUP BY id
        """
        assert_rows_equal(
            [row[:3] for row in rows], to_tuples(run_sql(expected_sql, odd_dir))
        )
        for row in rows:
            changed = (
                (row.p_before > 0.5) != (row.p_after > 0.5) if row.rows_before else None
            )
            assert row.decision_changed == changed and (row.p_before is None) == (
                row.rows_before == 0
            )

    def test_feature_importance(self, spark, odd_dir, trainable, n_train):
        rows = sorted(
            modelling.feature_importance(spark, odd_dir, FEW_TREES).collect(),
            key=lambda row: row.position,
        )
        assert [row.position for row in rows] == list(range(1, 61)) and rows[
            0
        ].n_test == len(trainable) - n_train
        assert rows == sorted(
            rows, key=lambda row: (-round(row.auc_drop, 9), row.feature)
        )
        columns = run_sql(common_sql.matrix_columns("credit_history"), odd_dir)
        assert sum(row.n_columns for row in rows) == columns.num_rows
        assert all(row.auc_drop == 0 for row in rows if not row.n_splits)

    def test_custom_label_column(self, spark, odd_dir):
        expected_sql = """
            SELECT id, coalesce(max((is_zero_loans530 = 0)::INT) FILTER (rn = newest), 0), max(rn) FILTER (rn < newest)
            FROM (SELECT *, max(rn) OVER (PARTITION BY id) AS newest FROM credit_history)
            WHERE id IS NOT NULL AND rn >= 1 GROUP BY id HAVING count(DISTINCT rn) > 1
        """
        result_df = modelling.fit_named_label(spark, odd_dir, FEW_TREES).select(
            "id", "late", "history_length"
        )
        assert_rows_equal(result_df, to_tuples(run_sql(expected_sql, odd_dir)))

    def test_training_run_logging(self, spark, odd_dir, n_saved):
        rows = modelling.log_training_runs(spark, odd_dir, max_trees=2).collect()
        candidate_folds = run_sql(
            "SELECT candidate_id, unnest(range(1, 6)) FROM model_candidates", odd_dir
        )
        assert_rows_equal(
            [row[:2] for row in rows if row.is_best], to_tuples(candidate_folds)
        )
        assert all(
            row.n_rows == n_saved and row.iter < row.max_trees <= 2 for row in rows
        )

    def test_retraining(self, spark, odd_dir):
        expected_sql = f"""
            SELECT id, flag, count(*) FROM ({ingestion_sql.MERGED_HISTORY})
            JOIN ({ingestion_sql.MERGED_LABELS}) USING (id) WHERE flag IN (0, 1) GROUP BY ALL
        """
        result_df = modelling.retrain_and_promote(spark, odd_dir, FEW_TREES).select(
            "id", "flag", "n_rows"
        )
        assert_rows_equal(result_df, to_tuples(run_sql(expected_sql, odd_dir)))


@pytest.mark.parametrize(
    ("query", "least_auc", "is_balanced"),
    [
        (modelling.gbt_fast_balanced, 0.75, True),
        (modelling.gbt_slow_balanced, 0.7, True),
        (modelling.gbt_subsampled, 0.75, False),
    ],
)
def test_holdout_auc_on_all_features(spark, data_root, query, least_auc, is_balanced):
    scored_df = query(spark, f"{data_root}/sf0.1")
    means = scored_df.where("NOT is_test").groupBy("flag").avg("probability").collect()
    assert (
        scored_df.first().test_auc > least_auc
        and (0.4 < fmean(mean for _, mean in means) < 0.6) == is_balanced
    )


def test_all_families_exceed_min_auc_on_saved_matrix(spark, data_root):
    assert all(
        row.test_auc > 0.7
        for row in modelling.holdout_evaluate(spark, f"{data_root}/sf0.1").collect()
    )


def test_predicted_risk_correlates_with_past_delinquency(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    delinquency_col = (
        Warehouse(spark, data_dir).saved_matrix().cell("is_zero_loans530_0_y")
    )
    rows = (
        modelling.score_raw_histories(spark, data_dir)
        .select("probability", delinquency_col)
        .collect()
    )
    assert correlation(*zip(*rows, strict=True)) > 0.2
