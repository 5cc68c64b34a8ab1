"""Tests for weights, profiles, vocabularies and matrices, using histories small enough to verify by hand."""

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom import HistorySpec
from riskloom.functions.recency import round_half_even
from riskloom.operators import vocabulary as vocabulary_module
from riskloom.operators.bounded import create_small_dataframe
from riskloom.operators.indicators import one_hot_encode_dense, one_hot_encode_sparse
from riskloom.operators.insights import single_feature_auc
from riskloom.operators.matrix import Matrix, encode, preview_matrix
from riskloom.operators.profiles import full_profiles
from riskloom.operators.vocabulary import Term, Vocabulary, learn_vocabulary
from riskloom.operators.weights import history_lengths, row_weights, weight_totals
from tests.helpers import assert_rows_equal
from tests.tiny_history import COLUMNS, LOANS, MATRIX, SCHEMA, SPEC


@pytest.fixture
def history(spark):
    return create_small_dataframe(spark, LOANS, SCHEMA)


def test_computes_raw_and_normalized_weights(history, either_route):
    assert_rows_equal(
        row_weights(history, SPEC),
        [
            (1, 1, 3, 0.2148, 0.1206),
            (1, 2, 3, 0.5669, 0.3182),
            (1, 3, 3, 1.0, 0.5613),
            (2, 1, 1, 1.0, 1.0),
            (3, 1, 2, 0.3789, 0.2748),
            (3, 2, 2, 1.0, 0.7252),
            (4, 1, 4, 0.1436, 0.1256),
            (4, 4, 4, 1.0, 0.8744),
        ],
    )


def test_rounded_normalized_weights_need_not_sum_to_one(history):
    assert_rows_equal(
        weight_totals(history, SPEC).where("id = 1"), [(1, 3, 3, 3, 1.7817, 1.0001)]
    )


def test_very_long_history_keeps_counts_but_shares_round_to_zero(spark):
    loans = spark.range(1, 150_001).selectExpr(
        "1L AS id", "int(id) AS rn", "int(id % 2) AS a", "7 AS b"
    )
    matrix = encode(loans, learn_vocabulary(loans, SPEC))
    assert matrix.rows.first().features == [75_000, 75_000, 150_000, 0, 0, 0, 150_000]


def test_round_half_even_matches_numpy(spark):
    midpoints = spark.range(10_000).select(
        "id", round_half_even((F.col("id") + 0.5) / 1e4 * 1e4) / 1e4
    )
    assert [value for _, value in sorted(midpoints.collect())] == list(
        ((np.arange(10_000) + 0.5) / 1e4).round(4)
    )


def test_wide_matrix_has_expected_schema_and_rows(history, either_route):
    wide_df = encode(history, learn_vocabulary(history, SPEC)).to_wide(
        ["id"], whole_counts=True
    )
    assert wide_df.columns == ["id", *COLUMNS]
    assert {dtype for name, dtype in wide_df.dtypes if not name.endswith("_y")} == {
        "bigint"
    }
    assert_rows_equal(wide_df, MATRIX)


def test_handles_edge_case_rows(spark, either_route):
    loans = [
        *[
            (1, 1, None, None),
            (1, 2, 0, None),
        ],  # a row with null features still counts toward the total weight
        *[
            (2, 0, 0, None),
            (3, None, 0, None),
            (4, -2, 0, None),
        ],  # null or non-positive positions get no weight
        *[(5, 1, 0, None), (5, 1, 1, None)],  # duplicate position
        *[(6, 9, None, None), (None, 1, 5, 5)],  # all features null; null borrower id
    ]
    history = create_small_dataframe(spark, loans, SCHEMA)
    matrix = encode(history, learn_vocabulary(history, SPEC))
    assert matrix.columns == ("a_0_x", "a_1_x", "a_0_y", "a_1_y", "history_length")
    assert_rows_equal(
        matrix.rows.select("id", "n_rows", "features"),
        [
            (1, 2, [1, 0, 0.7252, 0, 2]),
            (2, 1, [1, 0, 0, 0, 0]),
            (3, 1, [1, 0, 0, 0, 0]),
            (4, 1, [1, 0, 0, 0, -2]),
            (5, 2, [1, 1, 0.5, 0.5, 1]),
            (6, 1, [0, 0, 0, 0, 9]),
        ],
    )


@pytest.mark.parametrize(
    "loans",
    [[], [(1, 2, None, None), (1, 3, None, None)]],
    ids=["no rows", "no values"],
)
def test_empty_vocabulary_encodes_only_history_length(spark, loans, either_route):
    history = create_small_dataframe(spark, loans, SCHEMA)
    vocabulary = learn_vocabulary(history, SPEC)
    matrix = encode(history, vocabulary)
    assert_rows_equal(matrix.to_wide(["id"]), [(1, 3.0)] if loans else [])
    assert_rows_equal(matrix.profiles(), [])
    assert_rows_equal(
        one_hot_encode_sparse(history, vocabulary),
        [(1, rn, 0, []) for _, rn, _, _ in loans],
    )
    assert_rows_equal(
        preview_matrix(history, vocabulary), [(1, 1, [3.0])] if loans else []
    )


def test_scoring_drops_unseen_categories_and_zero_fills_missing_ones(history):
    matrix = encode(
        history.where("id = 3"), learn_vocabulary(history.where("id < 3"), SPEC)
    )
    assert matrix.to_wide(["id"]).first().asDict() == {
        "id": 3,
        **{"a_0_x": 1, "a_1_x": 0, "b_1_x": 2, "b_2_x": 0},
        **{"a_0_y": 0.7252, "a_1_y": 0, "b_1_y": 1, "b_2_y": 0},
        "history_length": 2,
    }


def test_aligns_wide_table_by_column_name(spark):
    wide_df = create_small_dataframe(
        spark, [(1, 9, 0.5, 2)], "id bigint, extra_1_x int, a_0_y double, `a_-1_x` int"
    )
    matrix = Matrix.aligned(
        wide_df, Vocabulary.from_columns(["a_-1_x", "b_1_x", "b_2_x", "a_0_y"], SPEC)
    )
    assert_rows_equal(matrix.rows, [(1, [2, 0, 0, 0.5])])


def test_dense_one_hot_encoding(history):
    indicators = one_hot_encode_dense(
        history.where("id = 3"), learn_vocabulary(history, SPEC)
    )
    assert indicators.columns == ["id", "rn", "a_0", "a_1", "a_2", "b_1", "b_2"]
    assert_rows_equal(indicators, [(3, 1, 0, 0, 1, 1, 0), (3, 2, 1, 0, 0, 1, 0)])


def test_supports_string_categories_composite_keys_and_custom_weights(
    spark, either_route
):
    spec = HistorySpec(
        ("page.kind",), keys=("site", "user"), position="visit", exponent=1, decimals=2
    )
    visits = [("x", 1, 1, "a`b"), ("x", 1, 2, ""), ("y", 1, 1, "")]
    history = create_small_dataframe(
        spark, visits, "site string, user int, visit int, `page.kind` string"
    )
    wide_df = encode(history, learn_vocabulary(history, spec)).to_wide(spec.keys)
    assert wide_df.columns[2:4] == ["page.kind__x", "page.kind_a`b_x"]
    assert_rows_equal(wide_df, [("x", 1, 1, 1, 0.67, 0.33, 2), ("y", 1, 1, 0, 1, 0, 1)])


def test_vocabulary_sorts_by_feature_then_numeric_value():
    vocabulary = Vocabulary.from_terms([("b", 0), ("a", 10), ("a", 2), ("a", -1)], SPEC)
    assert vocabulary.columns[:4] == ("a_-1_x", "a_2_x", "a_10_x", "b_0_x")
    assert Vocabulary.from_json(vocabulary.to_json()) == vocabulary


def test_parses_vocabulary_from_column_names():
    header = [
        "enc_paym_1_0_x",
        "enc_paym_10_0_x",
        "enc_paym_1_0_y",
        "enc_paym_1_x",
        "pre_util_01_x",
        "age_3_x",
    ]
    assert Vocabulary.from_columns(header).terms == (
        Term("enc_paym_1", 0),
        Term("enc_paym_10", 0),
    )


@pytest.mark.parametrize(
    "terms", [[("a", "Web"), ("a", "web")], [("a", "b_c"), ("a_b", "c")]]
)
def test_rejects_column_name_collisions(terms):
    with pytest.raises(ValueError, match="must differ"):
        Vocabulary.from_terms(terms, replace(SPEC, features=("a", "a_b")))


def test_oversized_vocabulary_raises_instead_of_truncating(history, monkeypatch):
    monkeypatch.setattr(vocabulary_module, "MAX_VOCABULARY_SIZE", 4)
    with pytest.raises(ValueError, match="more than 4 feature values"):
        learn_vocabulary(history, SPEC)


def _reference_profiles(loans):
    histories = defaultdict(list)
    for id_, *row in loans:
        if id_ is not None:
            histories[id_].append(row)
    for id_, rows in histories.items():
        length = max((rn for rn, _, _ in rows if rn is not None), default=0)
        weights = [
            round((rn / length) ** 1.4 * 10_000) if (rn or 0) >= 1 else 0
            for rn, _, _ in rows
        ]
        counts, scaled_shares = Counter(), Counter()
        for (_, *codes), weight in zip(rows, weights, strict=True):
            for term in zip(SPEC.features, codes, strict=True):
                counts[term] += 1
                scaled_shares[term] += round(
                    Fraction(weight * 10_000, sum(weights) or 1)
                )
        yield from (
            (id_, *term, counts[term], scaled_shares[term] / 10_000, length)
            for term in counts
            if term[1] is not None
        )


def _nullable(low, high):
    return st.none() | st.integers(low, high)


@hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(_nullable(1, 6), _nullable(-1, 9), _nullable(-1, 2), _nullable(0, 1)),
        min_size=40,
    )
)
def test_long_and_dense_formats_match_reference(spark, either_route, loans):
    history = create_small_dataframe(spark, loans, SCHEMA)
    expected = list(_reference_profiles(loans))
    assert_rows_equal(
        full_profiles(history, SPEC).fillna({"history_length": 0}), expected
    )
    assert_rows_equal(
        encode(history, learn_vocabulary(history, SPEC)).profiles(), expected
    )


def test_feature_auc_returns_only_history_length_without_labels(spark):
    loans = create_small_dataframe(spark, LOANS, SCHEMA)
    empty_labels = create_small_dataframe(spark, [], "id bigint, flag int")
    assert_rows_equal(
        single_feature_auc(encode(loans, learn_vocabulary(loans, SPEC), empty_labels)),
        [("history_length", None)],
    )


def test_orders_are_numbered_by_date_and_encoded_like_loans(spark, either_route):
    orders = [
        (1, "2024-03-01", 5, 0, 2),
        (1, None, 9, 0, 1),
        (1, "2024-03-01", 4, 1, 1),
        (None, None, 1, 0, 0),
    ]
    orders_df = create_small_dataframe(
        spark, orders, "id bigint, day string, number int, a int, b int"
    )
    expected = full_profiles(create_small_dataframe(spark, LOANS[:3], SCHEMA), SPEC)
    assert_rows_equal(
        full_profiles(orders_df, SPEC, order_by=("day", "number")), expected
    )
