"""Tests for benchmark decontamination, using synthetic benchmark items and paraphrases."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import decontamination, latent
from riskloom.llm.decontamination import (
    LeakRule,
    common_subsequence_length,
    drop_leaks,
    find_leaks,
)
from riskloom.llm.text import tokenise_alphanumeric
from riskloom.operators.bounded import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)

ITEMS = [generate_text(1_000 + n, 16 + 2 * n) for n in range(40)]


def _benchmark(spark, items=ITEMS):
    return create_small_dataframe(
        spark, enumerate(items), "item_id bigint, text string"
    )


def _hidden(seed, passage):
    return f"{generate_text(seed, 7 * seed % 300)} {passage} {generate_text(-seed - 1, 90)}"


def _pairs(leaks_df):
    return sorted((row.doc_id, row.item_id) for row in leaks_df.collect())


@pytest.mark.parametrize(
    "options", [{}, {"block_passages": 30}], ids=["one block", "two blocks"]
)
def test_flags_quotes_and_paraphrases_but_not_clean_documents(spark, options):
    quoted = [
        _hidden(n, item.upper().replace(".", " !")) for n, item in enumerate(ITEMS)
    ]
    paraphrased = [
        _hidden(40 + n, replace_words(item, range(2, 200, 4)))
        for n, item in enumerate(ITEMS)
    ]
    reordered = [
        _hidden(80 + n, " ".join(item.split()[::-1])) for n, item in enumerate(ITEMS)
    ]
    clean = [generate_text(2_000 + n, 400) for n in range(40)]
    leaks_df = find_leaks(
        make_documents(spark, quoted + paraphrased + reordered + clean),
        _benchmark(spark),
        **options,
    )
    assert _pairs(leaks_df) == [(n, n % 40) for n in range(80)]


def test_low_rank_recall_is_close_to_brute_force(spark):
    docs_df = make_documents(
        spark,
        [
            _hidden(n, replace_words(item, range(1, 200, 5)))
            for n, item in enumerate(ITEMS)
        ],
    )
    baseline = _pairs(find_leaks(docs_df, _benchmark(spark), LeakRule(min_cosine=-1e9)))
    detected = _pairs(find_leaks(docs_df, _benchmark(spark), rank=16))
    assert set(detected) <= set(baseline) and len(detected) >= 0.9 * len(baseline) > 30


def test_default_rank_preserves_recall_on_full_block(spark):
    items = [generate_text(10_000 + n, 20 + n % 40) for n in range(4_000)]
    paraphrased = [
        _hidden(n, replace_words(item, range(2, 200, 4)))
        for n, item in enumerate(items[:300])
    ]
    docs_df = make_documents(
        spark, paraphrased + [generate_text(2_000 + n, 400) for n in range(100)]
    )
    detected = _pairs(find_leaks(docs_df, _benchmark(spark, items)))
    assert (
        all(doc_id == item_id < 300 for doc_id, item_id in detected)
        and len(detected) >= 0.98 * 300
    )


def test_long_item_is_split_across_blocks_and_reported_once(spark, monkeypatch):
    block_sizes = []
    build_index = decontamination._build_index
    monkeypatch.setattr(
        decontamination,
        "_build_index",
        lambda *args: block_sizes.append(args[0].count()) or build_index(*args),
    )
    item = generate_text(8, 3_000)
    docs_df = make_documents(
        spark,
        [
            (1, item),
            (1, item),
            (2, " ".join(item.split()[-40:])),
            (3, generate_text(9, 500)),
        ],
    )
    leaks_df = find_leaks(docs_df, _benchmark(spark, [item]), block_passages=40)
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "first_word"), [(1, 0, 0), (2, 0, 0)]
    )
    assert len(block_sizes) == 3 and max(block_sizes) < 50


def test_exact_copy_with_repeated_words_has_cosine_one(spark):
    item = " plus one ".join(generate_text(6, 15).split())
    assert_rows_equal(
        find_leaks(make_documents(spark, [item]), _benchmark(spark, [item])).select(
            "cosine"
        ),
        [(1.0,)],
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = generate_text(7, 30)
    paraphrase = replace_words(
        question, [position for position in range(30) if position % 5 in (1, 3)]
    )
    benchmark_df = create_small_dataframe(
        spark,
        [(5, question, "Forty-two herons")],
        "item_id bigint, text string, solution string",
    )
    docs_df = make_documents(
        spark, [f"{paraphrase} So: forty two herons.", f"{paraphrase} So: nine herons."]
    )
    leaks_df = find_leaks(docs_df, benchmark_df, answer="solution")
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "lcs_share", "answer_found"),
        [(0, 5, 0.6, True)],
    )
    assert_rows_equal(
        drop_leaks(docs_df, benchmark_df, answer="solution"),
        docs_df.where("doc_id = 1"),
    )


def test_detects_item_with_high_document_frequency(spark):
    texts = [
        f"{generate_text(n, 45)} {ITEMS[0]}" if n % 3 == 0 else generate_text(n, 60)
        for n in range(150)
    ]
    assert _pairs(find_leaks(make_documents(spark, texts), _benchmark(spark))) == [
        (n, 0) for n in range(0, 150, 3)
    ]


@pytest.mark.parametrize("n_words", [13, 20])
def test_detects_partial_quote_with_high_document_frequency(spark, n_words):
    item = generate_text(11, 200)
    quote, short_quote = (
        " ".join(item.split()[55 : 55 + length]) for length in (n_words, 12)
    )
    texts = [
        _hidden(100 + n, f"begin {short_quote if n % 3 else quote} end")
        for n in range(150)
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts), _benchmark(spark, [item, *ITEMS])
    )
    assert _pairs(leaks_df) == [(n, 0) for n in range(0, 150, 3)]


@pytest.mark.parametrize("quoted_words", [5, 13])
def test_detects_only_exact_quotes_when_cosine_threshold_is_unreachable(
    spark, quoted_words
):
    words = [f"word{n}" for n in range(100)]
    items = [" ".join(words), " ".join(words[40:70]), "seven grey herons", "egret"]
    ngrams = [
        " ".join(words[start : start + quoted_words])
        for start in range(101 - quoted_words)
    ]
    texts = [
        f"{generate_text(n, n)} {ngram} {generate_text(-n, n % 2 * 50)}"
        for n, ngram in enumerate(ngrams)
    ]
    texts += [
        "Seven grey",
        "herons",
        _hidden(5, "Seven, grey HERONS!"),
        f"{generate_text(6, 70_000)} egret",
    ]
    expected = [
        (n, item_id)
        for n, ngram in enumerate(ngrams)
        for item_id in (0, 1)
        if ngram in items[item_id]
    ]
    rule = LeakRule(min_cosine=1e9, quoted_words=quoted_words)
    leaks_df = find_leaks(make_documents(spark, texts), _benchmark(spark, items), rule)
    assert _pairs(leaks_df) == [*expected, (len(texts) - 2, 2), (len(texts) - 1, 3)]


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (2, ""), (3, ITEMS[3]), (3, ITEMS[3]), (None, "x")]
    rows.append((4, f"{generate_text(4, 150_000)} {ITEMS[9]}"))
    docs_df = with_clashing_columns(make_documents(spark, rows))
    assert_rows_equal(
        drop_leaks(docs_df, _benchmark(spark, [None, "", "?", *ITEMS, ITEMS[3]])),
        docs_df.where("doc_id < 3"),
    )
    assert find_leaks(docs_df, _benchmark(spark, [])).collect() == []
    assert find_leaks(make_documents(spark, []), _benchmark(spark)).collect() == []


def test_randomised_svd_recovers_top_singular_vectors(spark):
    rng = np.random.default_rng(0)
    passages = [
        sorted({*(20 * (n % 5) + rng.choice(20, 15)).tolist(), 100 + n})
        for n in range(100)
    ]
    passages_df = create_small_dataframe(
        spark, zip(passages), "words array<bigint>"
    ).repartition(3)
    space = latent.randomised_svd(
        passages_df, np.ones(latent.IDF_SLOTS, np.float32), rank=5, seed=1
    )
    matrix = np.array(
        [np.isin(space.terms, words) / np.sqrt(len(words)) for words in passages]
    )
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:5]
    assert np.linalg.norm(matrix @ space.axes[:-1], axis=0) == pytest.approx(
        singular_values, rel=1e-3
    )


@pytest.mark.parametrize("n_words", [0, 1, 32, 64, 65, 96, 97, 1_000])
def test_passages_cover_the_whole_text(n_words):
    text = generate_text(0, n_words)
    passages = latent.split_passages(tokenise_alphanumeric(pa.array([text])))
    covered = {
        i
        for start, end in zip(passages.starts, passages.ends, strict=True)
        for i in range(start, end)
    }
    assert covered == set(range(len(re.findall(r"\w+", text))))


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=40)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_token in left:
        prev_row, row = row, [0]
        for j, right_token in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_token == right_token
                else max(prev_row[j + 1], row[-1])
            )
    assert common_subsequence_length(left, right) == row[-1]
