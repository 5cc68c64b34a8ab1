"""Tests for metrics, rankings, logged curves and sketches against hand-computed and brute-force results."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.operators import curves, metrics, selection
from riskloom.operators.bounded import create_small_dataframe
from riskloom.queries import common_sql, evaluation, exploration
from tests.helpers import assert_rows_equal, pairwise_auc, run_sql, to_tuples

SCORED_SCHEMA = "candidate_id int, fold int, flag int, probability double"
SIX_ROWS = [
    (1, 1, *row) for row in [(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.5), (1, 0.8), (1, 0.9)]
]


@pytest.fixture(params=["odd rows", "large sample"])
def any_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd rows" else f"{data_root}/sf0.1"


def test_auc_and_log_loss_match_hand_computed_values(spark):
    scored_df = create_small_dataframe(spark, SIX_ROWS, SCORED_SCHEMA)
    assert_rows_equal(metrics.roc_auc(scored_df, ["fold"]), [(1, 3, 3, 5 / 6)])
    assert metrics.log_loss(scored_df, []).first().log_loss == pytest.approx(
        0.425688, abs=1e-6
    )


def test_auc_matches_pairwise_auc_across_blocks(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        1: [(rng.randrange(2), rng.randrange(12) / 11) for _ in range(300)],
        2: [(rng.randrange(2), 0.5 + rng.random() * 1e-12) for _ in range(60)],
        3: [(i % 2, 0.3) for i in range(9)],
        4: [(1, 0.2), (1, 0.7)],
    }
    scored_df = create_small_dataframe(
        spark,
        [(1, fold, *row) for fold, rows in groups.items() for row in rows],
        SCORED_SCHEMA,
    )
    expected = [(fold, pairwise_auc(rows)) for fold, rows in groups.items()]
    assert_rows_equal(
        metrics.roc_auc(scored_df, ["fold"]).select("fold", "auc"), expected
    )


def test_auc_handles_pair_counts_exceeding_bigint(spark):
    large_count = 10**12
    counts = [
        (1, 0.2, large_count, 3 * large_count),
        (1, 0.8, 3 * large_count, large_count),
    ]
    counts_df = create_small_dataframe(
        spark, counts, "fold int, score double, n_pos bigint, n_neg bigint"
    )
    assert_rows_equal(
        metrics.auc_from_counts(counts_df, ["fold"]),
        [(1, 4 * large_count, 4 * large_count, 0.75)],
    )


def test_rank_candidates_supports_custom_metric_and_direction(spark):
    def brier_score(scored, by):
        return scored.groupBy(*by).agg(
            F.avg((F.col("probability") - F.col("flag")) ** 2).alias("brier")
        )

    scored_df = create_small_dataframe(
        spark,
        [(1, 1, 1, 0.5), (2, 1, 1, 1.0), (2, 2, 0, 0.5), (3, 1, 0, 0.5)],
        SCORED_SCHEMA,
    )
    ranked_df = selection.rank_candidates(
        scored_df, [selection.Scorer("neg_brier", brier_score, "brier", False)]
    )
    assert_rows_equal(
        ranked_df,
        [
            ("neg_brier", 2, -0.125, 1),
            ("neg_brier", 1, -0.25, 2),
            ("neg_brier", 3, -0.25, 3),
        ],
    )


def test_fold_report_supports_custom_fold_count(spark):
    auc_df = create_small_dataframe(
        spark,
        [("m", 1, 0.5), ("m", 3, 0.7), ("m", 4, 1.0)],
        "model string, fold int, auc double",
    )
    assert_rows_equal(
        selection.fold_report(auc_df, ["model"], n_folds=3),
        [("m", 0.5, None, 0.7, 0.6)],
    )


def test_early_stopping_on_logged_curves_respects_patience(spark, either_route):
    aucs_by_fold = {1: [0.6, 0.7, 0.69, 0.7, 0.8], 2: [0.5, 0.6, 0.6, 0.7, 0.8, 0.8]}
    points_df = create_small_dataframe(
        spark,
        [
            (9, 1, fold, *point)
            for fold, aucs in aucs_by_fold.items()
            for point in enumerate(aucs)
        ],
        "run_id int, candidate_id int, fold int, iter int, valid_auc double",
    )
    candidates_df = create_small_dataframe(
        spark, [(1, "f", 2)], "candidate_id int, family string, patience int"
    )
    stopping_points_df = curves.find_early_stopping_points(points_df, candidates_df)
    assert_rows_equal(
        stopping_points_df, [(9, 1, 1, 1, 0.7, 3, 2), (9, 1, 2, 4, 0.8, None, 5)]
    )
    # The mean of best iterations 1 and 4 rounds half to even, giving iteration 2 (three trees).
    assert_rows_equal(
        curves.summarise_runs(stopping_points_df, candidates_df),
        [(9, 1, "f", 2, 0.75, 2, 3, True)],
    )


def test_approx_auc_is_within_error_bound(spark, any_dir):
    exact_rows = sorted(
        to_tuples(run_sql(common_sql.auc(common_sql.SCORED, "candidate_id"), any_dir))
    )
    approx_rows = sorted(evaluation.approx_roc_auc(spark, any_dir).collect())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert [row.approx_auc for row in approx_rows] == [
        pytest.approx(row[3], abs=0.002) for row in exact_rows
    ]


def test_approx_auc_handles_clustered_and_tied_scores(spark):
    scored_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "1 AS fold",
        "int(id % 7 = 0) AS flag",
        "if(id % 3 = 0, 0.5D, 0.5 + (pmod(xxhash64(id), 1000) - 500 + 200 * int(id % 7 = 0)) * 1e-12) AS probability",
    )
    exact_auc = metrics.roc_auc(scored_df, ["fold"]).first().auc
    assert metrics.approx_roc_auc(
        scored_df, ["fold"]
    ).first().approx_auc == pytest.approx(exact_auc, abs=0.002)


def test_approx_distinct_id_counts_are_within_five_percent(spark, any_dir):
    sql = f"""
        SELECT feature, category, count(*), count(DISTINCT id) FROM {common_sql.cells("credit_history")}
        WHERE id IS NOT NULL GROUP BY ALL
    """
    exact_rows = sorted(to_tuples(run_sql(sql, any_dir)))
    approx_rows = sorted(exploration.approx_category_reach(spark, any_dir).collect())
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert [row.approx_ids for row in approx_rows] == [
        pytest.approx(row[3], rel=0.05, abs=2) for row in exact_rows
    ]
    assert min(row.approx_ids for row in approx_rows) >= 1


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    column_values = defaultdict(list)
    for name, value in to_tuples(
        run_sql(
            f"SELECT column_name, value FROM {common_sql.SAVED_CELLS} ORDER BY 2",
            any_dir,
        )
    ):
        column_values[name] += [] if value is None else [value]
    report = exploration.approx_matrix_quantiles(spark, any_dir).collect()
    assert len(report) == 7 * len(column_values)
    for name, pct, n_values, value in report:
        assert n_values == len(column_values[name])
        assert (value is None) == (n_values == 0)
        if value is not None:
            min_rank = bisect_left(column_values[name], value) + 1
            max_rank = bisect_right(column_values[name], value)
            tolerance = 0.005 * n_values + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= n_values * pct / 100 <= max_rank + tolerance
