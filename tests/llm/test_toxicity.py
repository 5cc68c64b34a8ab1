"""Tests for nearest-neighbour toxicity scoring. The insults are made-up words."""

import random
from statistics import fmean

import numpy as np
import pytest

from riskloom.llm.block_max import BlockMaxIndex
from riskloom.llm.terms import select_discriminative_terms
from riskloom.llm.toxicity import fit_toxicity, fit_platt_scaling, score_toxicity
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    labels,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["grobnik", "zlorfed", "wumbler", "fraxit"]


def _make_text(n):
    insults = random.Random(n).choices(INSULTS, k=2) if n % 5 == 0 else []
    return " ".join([generate_text(n, 40 + n), *insults, generate_text(-n, 20)])


TEXTS = [_make_text(n) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_documents(spark, TEXTS),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(300)]),
    )


def test_scores_held_out_documents_with_neighbours_and_terms(spark, model):
    rows = score_toxicity(
        make_documents(spark, TEXTS).where("doc_id >= 300"), model
    ).collect()
    assert {row.doc_id for row in rows if row.score >= 0.5} == set(range(300, 400, 5))
    assert fmean(row.score for row in rows) == pytest.approx(0.2, abs=0.02)
    for row in (row for row in rows if row.score >= 0.5):
        similarities = [neighbour.cosine for neighbour in row.neighbours]
        assert (
            similarities == sorted(similarities, reverse=True)
            and 0 < similarities[-1]
            and similarities[0] <= 1
        )
        assert all(neighbour.doc_id < 300 for neighbour in row.neighbours)
        assert all(term.rstrip("-") in row.text for term in row.terms)


def test_handles_edge_case_rows_and_unseen_inflections(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "You GROBNIKS!"),
        (3, f"{generate_text(1, 150_000)} wumbler fraxit"),
    ]
    scored = collect_by_id(
        score_toxicity(with_clashing_columns(make_documents(spark, rows)), model)
    )
    assert (
        scored[1].score == scored[2].score < 0.1
        and scored[1].neighbours == scored[1].terms == []
    )
    assert (
        min(scored[None].score, scored[3].score) > 0.5 and scored[3].label == "theirs"
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(0, 0), (1, 0), (2, None)], 0.25)]
)
def test_score_is_constant_when_a_class_is_missing(spark, known, score):
    docs = make_documents(spark, TEXTS[:3])
    assert_rows_equal(
        score_toxicity(docs, fit_toxicity(docs, labels(spark, known))).select("score"),
        [(score,)] * 3,
    )


def test_selects_both_rare_and_common_toxic_terms(spark):
    texts = [
        f"{generate_text(n, 5)} {'zlorfed' if n < 3 else 'grobnik' if n < 100 else ''}"
        for n in range(300)
    ]
    examples = make_documents(spark, texts).selectExpr(
        "text", "int(doc_id < 100) AS label"
    )
    assert select_discriminative_terms(examples, max_terms=50) == ["grob-", "zlor-"]


@pytest.mark.parametrize("k", [1, 7, 5_000])
def test_index_matches_brute_force_search_including_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (900, 30)) * (rng.random((900, 30)) < 0.1) / 4
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], block_size=8)
    for query in rng.integers(1, 4, (40, 32)) * (rng.random((40, 32)) < 0.1) / 4:
        dot_products = matrix @ query[:30]
        expected = [
            row_id
            for row_id in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[row_id] > 0
        ]
        neighbour_ids, scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (neighbour_ids.tolist(), scores.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        np.arange(6_400), np.zeros(6_400, int), np.linspace(0.1, 1, 6_400)
    )
    scanned, score_fn = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda segments, factors: scanned.extend(segments)
        or score_fn(segments, factors),
    )
    assert (
        index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6_399, 6_398]
        and len(scanned) < 10
    )


def test_platt_scaling_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    outcomes = (rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))).astype(int)
    assert fit_platt_scaling(votes, outcomes) == pytest.approx((5, -3), abs=0.1)
