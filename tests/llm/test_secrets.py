"""Tests for secret scanning. All credentials in this file are fake."""

import random
import string

import pytest

from riskloom.llm.secrets import (
    candidate_features,
    find_common_words,
    find_candidates,
    fit_secret_forest,
    scan_secrets,
)
from riskloom.operators.bounded import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    assert_no_python_udfs,
    make_documents,
    generate_text,
    with_clashing_columns,
)

FINDING_SCHEMA = "path string, candidate string, before string, after string"
KEY = "Zq7Lm2Xv9Rt4Bn8Kw3Yc"


def _make_labelled_rows(seed, n_per_template):
    """Generate documents with one candidate each. An odd id means the candidate is a secret."""
    rng, rows = random.Random(seed), []
    for _ in range(n_per_template):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        digest = rng.randbytes(20).hex()
        word = "".join(rng.choices(SYLLABLES["north"], k=rng.randint(8, 12)))
        for statement, path, label in (
            (f"use {key} now", "notes.txt", 1),
            (f'token = "{digest}"', "app/config.py", 1),
            (f"api_key: {key}", "src/main.py", 1),
            (f'token = "{digest}"', "tests/fixture.py", 0),
            (f"commit {digest} fixed it", "notes.txt", 0),
            (f"password={word}", "app/config.py", 0),
            (f"the {word} again", "src/main.py", 0),
        ):
            rows.append((2 * len(rows) + label, statement, None, path))
    return rows


@pytest.fixture(scope="module")
def forest(spark):
    findings = find_candidates(
        make_documents(spark, _make_labelled_rows(1, 60))
    ).selectExpr("*", "int(doc_id % 2) AS label")
    return fit_secret_forest(
        findings,
        find_common_words(make_documents(spark, [generate_text(0, 5_000), None]), 300),
        n_trees=12,
    )


def test_classifies_held_out_candidates(spark, forest):
    findings = scan_secrets(
        with_clashing_columns(make_documents(spark, _make_labelled_rows(2, 30))), forest
    )
    assert_no_python_udfs(findings)
    rows = findings.collect()
    assert len(rows) == 210 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.is_secret != row.doc_id % 2 for row in rows) <= 2


def test_candidates_have_exact_offsets_and_context(spark):
    text = f"{KEY} é😀 pwd='p@ss!w0rd!' short=abc, see {KEY}. Or {KEY}== end"
    rows = sorted(
        find_candidates(make_documents(spark, [text])).collect(),
        key=lambda row: row.start,
    )
    assert [row.candidate for row in rows] == [KEY, "p@ss!w0rd!", KEY, f"{KEY}=="]
    for row in rows:
        assert text[: row.start].endswith(row.before.lstrip())
        assert text[row.start :].startswith(row.candidate + row.after)


def test_finds_short_assigned_values_regardless_of_whitespace(spark):
    value = "x9Kq2mZ7w1"  # Fake credential.
    separators = [
        "=",
        ': "',
        '   =  "',
        ":\t",
        "\t= \t'",
        "=>",
        ' => "',
        ":" + " " * 39,
        " =" + " \t" * 5_000 + '"',
    ]
    assignments = [
        f"{KEY} é😀 password{sep}{value}\npwd{sep}{value[:8]}" for sep in separators
    ]
    non_matches = [
        f"password  {value}",
        f"password > {value}",
        f"password =  {value[:7]}",
        f"password =  a {value}",
    ]
    candidates = find_candidates(
        make_documents(spark, assignments + non_matches)
    ).where("start > 0")
    rows = (
        candidates.withColumns(candidate_features([]))
        .orderBy("doc_id", "start")
        .collect()
    )
    expected = [
        (n, candidate)
        for n in range(len(separators))
        for candidate in (value, value[:8])
    ]
    assert [(row.doc_id, row.candidate) for row in rows] == expected
    for row in rows:
        assert assignments[row.doc_id][: row.start].endswith(row.before)
        assert assignments[row.doc_id][row.start :].startswith(
            row.candidate + row.after
        )
        assert row.assigned == row.credential_before == 1


def test_handles_edge_case_rows(spark, forest):
    long_text = f"{generate_text(3, 100_000)} " + f"api_key: {KEY}\n" * 3_000
    rows = [
        (1, None),
        (2, ""),
        *((doc_id, f"api_key: {KEY}") for doc_id in (3, 3, None)),
        (4, long_text),
    ]
    findings = scan_secrets(make_documents(spark, rows), forest).where("is_secret")
    assert_rows_equal(
        findings.groupBy("doc_id").count(), [(3, 1), (None, 1), (4, 3_000)]
    )
    assert scan_secrets(make_documents(spark, []), forest).collect() == []


def test_computes_candidate_features(spark):
    findings = create_small_dataframe(
        spark,
        [("docs/a.md", "SunFlowers12", "my token: ", " (sample)"), (None,) * 4],
        FINDING_SCHEMA,
    )
    features = candidate_features(["sun", "flow", "flower"])
    row, null_row = findings.withColumns(features).select(*features).collect()
    assert (row.length, row.dictionary_coverage, row.case_transitions) == (
        12,
        9 / 12,
        3 / 12,
    )
    assert (
        row.example_path
        == row.assigned
        == row.credential_before
        == row.example_nearby
        == 1
    )
    assert not any(null_row[1:])


def test_model_fitted_without_labels_flags_all_candidates(spark):
    unlabelled = create_small_dataframe(
        spark, [("a", KEY, "", "", None)], f"{FINDING_SCHEMA}, label int"
    )
    findings = scan_secrets(
        make_documents(spark, [KEY]), fit_secret_forest(unlabelled, [])
    )
    assert_rows_equal(findings.select("score", "is_secret"), [(0.5, True)])
