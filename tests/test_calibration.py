"""Tests for isotonic calibration, using the max-min formula as a reference."""

import random
from fractions import Fraction

from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.calibration import apply_calibration, fit_calibration
from riskloom.queries import common_sql, evaluation
from tests.helpers import assert_rows_equal, run_sql, to_tuples

SCORED_SCHEMA = "candidate_id bigint, probability double, flag int"


def _levels(rows):
    for candidate in {row[0] for row in rows}:
        samples = [row[1:] for row in rows if row[0] == candidate]
        scores = sorted({score for score, _ in samples})
        intervals = [(low, high) for low in scores for high in scores if low <= high]
        flags = {
            (low, high): [flag for score, flag in samples if low <= score <= high]
            for low, high in intervals
        }
        mean = {
            interval: Fraction(sum(labels), len(labels))
            for interval, labels in flags.items()
        }
        fitted = {
            score: max(
                min(mean[low, high] for high in scores[index:])
                for low in scores[: index + 1]
            )
            for index, score in enumerate(scores)
        }
        for level, value in enumerate(sorted(set(fitted.values())), start=1):
            level_scores = [score for score in scores if fitted[score] == value]
            labels = flags[level_scores[0], level_scores[-1]]
            yield candidate, level, level_scores[0], level_scores[-1], len(labels), sum(
                labels
            ), float(value)


def test_levels_are_pooled_across_blocks(spark, as_if_large):
    rng = random.Random(2)
    scores = [(n % 3, rng.randrange(40) / 40) for n in range(600)]
    rows = [
        (group, score, int(rng.random() < (score, 1 - score, 0.3)[group]))
        for group, score in scores
    ]
    assert_rows_equal(
        fit_calibration(
            create_small_dataframe(spark, rows, SCORED_SCHEMA), ["candidate_id"]
        ),
        _levels(rows),
    )


def test_query_matches_reference_on_edge_case_rows(spark, odd_dir):
    rows = to_tuples(
        run_sql(f"SELECT candidate_id, score, flag FROM {common_sql.SCORED}", odd_dir)
    )
    assert_rows_equal(evaluation.calibrate_probabilities(spark, odd_dir), _levels(rows))


def test_maps_new_scores_to_fitted_levels(spark):
    train_df = create_small_dataframe(
        spark, [(1, 0.2, 0), (1, 0.4, 1), (1, 0.6, 0), (1, 0.8, 1)], SCORED_SCHEMA
    )
    expected = [
        (1, 0.1, 0.0),
        (1, 0.4, 0.5),
        (1, 0.7, 0.5),
        (1, 0.9, 1.0),
        (1, None, None),
        (2, 0.5, None),
    ]
    test_df = create_small_dataframe(
        spark, [row[:2] for row in expected], "candidate_id bigint, probability double"
    )
    assert_rows_equal(
        apply_calibration(
            test_df, fit_calibration(train_df, ["candidate_id"]), ["candidate_id"]
        ),
        expected,
    )
