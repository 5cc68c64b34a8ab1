"""Tests for the Jaccard similarity join against a brute-force Python reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm.components import find_connected_components
from riskloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from riskloom.llm.rtree import CountTree
from riskloom.llm.shingles import Similarity
from riskloom.operators.bounded import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)


def _make_corpus():
    rng = random.Random(5)
    base_words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 70)
    texts = [None, "", " \n", "a", "A", "a b", "a\tB ", "a b c", "É x y", "é x y"]
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 200, 4)]
    texts += [
        replace_words(generate_text(3, 120), rng.sample(range(120), rng.randint(1, 4)))
        for _ in range(120)
    ] + [generate_text(3, 120)]
    texts += [f"{boilerplate} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [" ".join(base_words[300 : 300 + n]) for n in range(1, 75)]
    texts += [generate_text(4, 60)] * 40 + [generate_text(200 + n) for n in range(20)]
    texts += [
        generate_text(6, 60_000),
        replace_words(generate_text(6, 60_000), range(0, 60_000, 70)),
        generate_text(6, 30_000) + generate_text(7, 30_000),
    ]
    rng.shuffle(texts)
    return texts


TEXTS = _make_corpus()


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    ) - {()}


def _similar_pairs(sets, threshold_percent):
    for (left_id, left_set), (right_id, right_set) in combinations(enumerate(sets), 2):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_percent * (
            union := len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap / union


def _connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for left, right, *_ in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(3, 90, 600_000), (5, 80, 6_000)]
)
def test_components_and_pairs_match_brute_force(spark, width, percent, block_shingles):
    sets = [_shingles(text, width) for text in TEXTS]
    edges = list(_similar_pairs(sets, percent))
    join = JaccardJoin(
        with_clashing_columns(make_documents(spark, TEXTS)),
        Similarity(width, percent),
        block_shingles,
    )
    assert_rows_equal(
        join.components(),
        zip(
            range(len(sets)),
            map(len, sets),
            _connected_components(len(sets), edges),
            strict=True,
        ),
    )

    representatives = {
        n: sets.index(shingles) for n, shingles in enumerate(sets) if shingles
    }
    assert_rows_equal(join.representatives(), representatives.items())
    assert_rows_equal(
        join.pairs(),
        [
            edge
            for edge in edges
            if representatives[edge[0]] == edge[0]
            and representatives[edge[1]] == edge[1]
        ],
    )


def test_shuffles_only_candidate_sets_and_colocates_near_duplicates(spark):
    boilerplate = generate_text(0, 40)
    near_duplicates = [replace_words(generate_text(1, 300), [n]) for n in range(300)]
    unrelated = [f"{generate_text(10 + n, 200)} {boilerplate}" for n in range(300)]
    cells_df = JaccardJoin(
        make_documents(spark, near_duplicates + unrelated)
    )._cells.select("node.doc_id", "cell")
    assert_rows_equal(cells_df, [(n, 0) for n in range(300)])


def test_keeps_one_document_per_near_duplicate_group(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, [9])),
        (None, text),
        (8, None),
        (9, ""),
        (10, generate_text(2)),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    assert_rows_equal(
        drop_near_duplicates(docs_df), docs_df.where("doc_id != 7").distinct()
    )


def test_handles_empty_input(spark):
    assert JaccardJoin(make_documents(spark, [])).components().collect() == []


@given(
    st.integers(1, 700), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_signature_overlap_at_threshold_exceeds_skip_limit(
    overlap, percent, left_fraction, seed
):
    n_unshared = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, overlap + n_unshared, np.uint64
    )
    n_left_only = round(n_unshared * left_fraction)
    sets = np.sort(hashes[: n_left_only + overlap]), np.sort(hashes[n_left_only:])
    left, right = (
        list(Similarity(3, percent).signatures(shingles)) for shingles in sets
    )
    assert any(
        len(np.intersect1d(a.values, b.values)) > max(a.spare, b.spare)
        for a in left
        for b in right
    )


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    texts = [text for text in TEXTS if text and text.strip()]
    similarity = Similarity(3, 90)
    tree = CountTree(list(similarity.shingle_sets(pa.array(texts))), similarity)
    indices = np.arange(len(texts))
    candidate_pairs = {
        (left, right)
        for left in indices
        for right in tree.candidates(left, indices > left)
    }
    expected_pairs = {
        pair[:2] for pair in _similar_pairs([_shingles(text, 3) for text in texts], 90)
    }
    assert expected_pairs <= candidate_pairs and len(candidate_pairs) < 1.2 * len(
        expected_pairs
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((99, n) for n in range(60, 99)),
        (5, 5),
        (99, 61),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(_connected_components(100, edges))
        if node != root
    ]
    assert_rows_equal(
        find_connected_components(
            create_small_dataframe(spark, edges, "one bigint, other bigint")
        ),
        expected,
    )
