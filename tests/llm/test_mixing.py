"""Tests for mixing sources according to target weights."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.mixing import cycling_weights, allocate_budget, plan_mixture
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_documents, with_clashing_columns

SOURCES = ["hot"] * 6 + ["b", "b", "É", None, "B"]
ROWS = [(n, "word\x0b " * (1 + n % 17), None, SOURCES[n % 11]) for n in range(440)]
ROWS += [
    (500, "one two", None, "tiny"),
    (501, None, None, "blank"),
    (502, "", None, "b"),
]
ROWS += [(None, "x", None, "b"), ROWS[6]]


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 4)), max_size=8),
    st.integers(0, 900),
)
def test_water_filling_matches_iterative_capping_and_redistribution(sources, budget):
    sizes, weights = (dict(enumerate(source[i] for source in sources)) for i in (0, 1))
    capped = {source: 0 for source in sizes if not weights[source]}
    while True:
        uncapped = sizes.keys() - capped.keys()
        shares = {
            s: Fraction(
                (budget - sum(capped.values())) * weights[s],
                sum(map(weights.get, uncapped)),
            )
            for s in uncapped
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            break
        capped |= over_cap
    assert allocate_budget(sizes, weights, budget, 3) == capped | shares


def test_each_source_is_within_half_a_document_of_target(spark):
    docs_df = with_clashing_columns(make_documents(spark, ROWS))
    mixture = plan_mixture(docs_df, cycling_weights)
    rows = mixture.report().collect()
    targets = {row.source: row.target for row in rows}
    assert len(rows) == len(ROWS) and sum(targets.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert (
        targets["tiny"],
        targets["blank"],
        targets["b"] / targets["B"],
        targets[None],
    ) == (6, 0, 2, targets["hot"])
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 17 / 2
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )

    mixed_df = mixture.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in rows for _ in range(r.copies)
    )
    assert_rows_equal(
        plan_mixture(docs_df.repartition(7), cycling_weights).report(), rows
    )
    assert set(
        plan_mixture(docs_df, cycling_weights, seed=1).report().collect()
    ) != set(rows)


def test_excludes_unweighted_sources_and_counts_long_texts_in_full(spark):
    docs_df = make_documents(
        spark, [(1, "w " * 500_000, None, "a"), (2, "w", None, "b")]
    )
    report_df = plan_mixture(docs_df, {"a": 1}, budget_share=10, max_epochs=2).report()
    assert_rows_equal(report_df.select("doc_id", "taken"), [(1, 1_000_000), (2, 0)])


def test_samples_documents_with_null_or_duplicate_ids_individually(spark):
    docs_df = make_documents(
        spark,
        [(doc_id, f"text {n}", None, "a") for n in range(100) for doc_id in (None, 7)],
    )
    mixture = plan_mixture(docs_df, {"a": 1}, budget_share=0.25)
    assert (
        sum(row.taken for row in mixture.report().collect()) == 100
        and mixture.apply(docs_df).count() == 50
    )


def test_handles_empty_input(spark):
    assert (
        plan_mixture(make_documents(spark, []), cycling_weights).report().collect()
        == []
    )
