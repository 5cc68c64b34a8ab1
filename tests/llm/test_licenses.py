"""Tests for license scanning. The notices and tags are synthetic test data and do not apply to this code."""

import random
import re

import pytest

from riskloom.llm.license_expressions import evaluate, to_postfix
from riskloom.llm.licenses import NOTICES, scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("A OR B AND C", "a b c and or"),
        ("(A OR B) AND C", "a b or c and"),
        ("A and B WITH X or C", "a b x with and c or"),
        ("A OR B OR C and more prose follows", "a b or c more and or"),
        ("GPL-2.0+ */", "gpl-2.0+"),
        ("MIT.\nOR B", "mit"),
        ("(" * 5_000 + "A" + ")" * 5_001, "a"),
    ],
    ids=range(7),
)
def test_operator_precedence_and_expression_termination(expression, postfix):
    assert to_postfix(expression) == postfix.split()


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT OR GPL-3.0-only", ("gpl-3", "mit"), 0.2),
        (
            "MIT AND (GPL-3.0-or-later OR CC-BY-NC-4.0)",
            ("cc-by-nc-4", "gpl-3", "mit"),
            0.6,
        ),
        ("GPL-2.0 WITH Classpath-exception-2.0", ("gpl-2",), 0.4),
        ("GPL-2.0 WITH Other-exception", ("gpl-2",), 0.6),
        ("LicenseRef-Mine", ("licenseref-mine",), 0.8),
        *(
            (malformed, ("unknown",), 0.8)
            for malformed in ("", "MIT OR", "(MIT", "AND MIT", "()")
        ),
    ],
)
def test_evaluate_returns_labels_and_restriction(expression, labels, restriction):
    assert evaluate(expression) == (labels, restriction)


def test_detects_notices_at_every_contiguous_token_match(spark):
    rng = random.Random(1)
    parts = [
        "under the",
        "MIT",
        "License",
        "cc",
        "BY",
        "nc",
        "apache license",
        "version 2",
        "é",
        "ncé",
        "2",
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice(" ,-_\n") for _ in range(2_000))
        for _ in range(20)
    ]
    n_matches = 0
    for row in scan_licenses(make_documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row.text.lower())
        expected = [
            (n, p)
            for n in range(len(words))
            for p in NOTICES
            if words[n : n + p.count(" ") + 1] == p.split()
        ]
        assert (row.n_words, [notice[:2] for notice in row.notices]) == (
            len(words),
            expected,
        )
        n_matches += len(expected)
    assert n_matches > 100


def test_handles_spdx_tags_and_edge_case_rows(spark):
    tagged_text = "é // SPDX-License-Identifier: (MIT OR Apache-2.0) AND MPL-2.0\n# spdx-license-identifier:"
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, tagged_text),
        (3, f"{generate_text(1, 200_000)} All Rights Reserved"),
    ]
    results = collect_by_id(
        scan_licenses(with_clashing_columns(make_documents(spark, rows)))
    )
    for empty_doc in (results[1], results[2]):
        assert (
            empty_doc.n_words,
            empty_doc.notices,
            empty_doc.licenses,
            empty_doc.restriction,
        ) == (0, [], [], 0)
    assert [(notice.word, notice.restriction) for notice in results[None].notices] == [
        (1, 0.4),
        (13, 0.8),
    ]
    assert results[None].licenses == ["apache-2", "mit", "mpl-2", "unknown"]
    assert (results[3].notices[0].word, results[3].restriction) == (200_000, 1)
    assert scan_licenses(make_documents(spark, [])).collect() == []
