"""Tests for language identification, using three synthetic languages."""

import pytest

from riskloom.llm.language import fit_dictionaries, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LANGUAGES = sorted(SYLLABLES)
ROWS = [
    (n, generate_text(n, 10 + n % 90, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(600)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    edge_cases = [
        (900, None, "north"),
        (901, "123", "digits"),
        (902, generate_text(1), None),
        (None, generate_text(2), "nameless"),
        ROWS[1],
    ]
    return fit_dictionaries(
        with_clashing_columns(make_documents(spark, ROWS[:450] + edge_cases))
    )


def test_held_out_accuracy(spark, dictionaries):
    assert list(dictionaries) == ["north", "east", "south"]
    rows = identify_languages(make_documents(spark, ROWS[450:]), dictionaries).collect()
    assert all(row.language == row.lang and 0.5 < row.confidence <= 1 for row in rows)


def test_dictionaries_are_size_limited_and_deterministic(spark):
    fits = [
        fit_dictionaries(
            make_documents(spark, ROWS).repartition(n), 2_000, docs_per_language=20
        )
        for n in (1, 4)
    ]
    assert fits[0] == fits[1] and all(
        1_000 < len(content) <= 2_000 for content in fits[0].values()
    )


def test_handles_edge_case_rows_and_low_margins(spark, dictionaries):
    mixed_text = f"{generate_text(1, 5_000, 'north')} {generate_text(2, 100_000, 'south').upper()}"
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, "12 + ² = ?"),
        (None, "漢字だけの文"),
        (4, mixed_text),
    ]
    results = collect_by_id(
        identify_languages(
            with_clashing_columns(make_documents(spark, rows)), dictionaries
        )
    )
    assert all(
        (results[n].language, results[n].best_guess, results[n].confidence)
        == ("und", "und", 0)
        for n in (1, 2, 3)
    )
    assert (results[None].language, results[None].best_guess, results[None].margin) == (
        "und",
        next(iter(dictionaries)),
        0,
    )
    assert results[4].language == "south"
    assert identify_languages(make_documents(spark, []), dictionaries).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    empty_dictionaries = fit_dictionaries(make_documents(spark, []))
    assert (
        identify_languages(make_documents(spark, ["abc"]), empty_dictionaries)
        .first()
        .language
        == "und"
    )
