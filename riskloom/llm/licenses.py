"""Find licence notices and SPDX tags in a single Aho-Corasick pass, then evaluate the SPDX expressions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.license_expressions import (
    LicenseTerms,
    evaluate,
    get_restriction_score,
)
from riskloom.llm.text import text_udf

SPDX_TAG = "spdx license identifier"

# Maps common licence notice phrases to their labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

_SCAN_SCHEMA = "n_words bigint, notices array<struct<word bigint, phrase string, labels array<string>, restriction double>>"
# Lowercases A to Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Annotate each row of ``docs`` with the licence notices found in its full text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Phrases match
    consecutive words, and matches may overlap. Adds or replaces these columns:

    - ``n_words``: the word count;
    - ``notices``, in text order: the zero-based start ``word``, the ``phrase`` or ``SPDX_TAG``, its ``labels`` and
      their ``restriction``;
    - ``licenses``: all labels, deduplicated and sorted;
    - ``restriction``: the highest score of any notice, from 0 to 1, or 0 if there are none.

    Null text is treated as empty. The result depends only on the text, so duplicate rows get the same result.
    """
    patterns = []
    for phrase, label in [*notices.items(), (SPDX_TAG, None)]:
        words = phrase.encode().translate(_NORMALISATION_TABLE).split()
        terms = LicenseTerms((label,), get_restriction_score(label)) if label else None
        patterns.append((_join_words(words), (phrase, len(words), terms)))

    scan = text_udf(partial(_scan_texts, patterns), _SCAN_SCHEMA)("text")
    return docs.withColumns(
        {
            "n_words": scan["n_words"],
            "notices": scan["notices"],
            "licenses": F.sort_array(
                F.array_distinct(F.flatten(scan["notices"]["labels"]))
            ),
            "restriction": F.coalesce(
                F.array_max(scan["notices"]["restriction"]), F.lit(0.0)
            ),
        }
    )


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so patterns match only whole words. Decodes one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_texts(patterns: list[tuple[str, tuple]], texts: pa.Array) -> list[tuple]:
    automaton = ahocorasick.Automaton()
    for pattern, payload in patterns:
        automaton.add_word(pattern, payload)
    automaton.make_automaton()
    return [
        _scan_text(automaton, text)
        for text in texts.fill_null("").cast(pa.binary()).to_pylist()
    ]


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[tuple]]:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    search_text = _join_words(words)
    notices = []
    tag_positions = []
    word_count = 0
    previous_end = 0
    for end, (phrase, length, terms) in automaton.iter(search_text):
        word_count += search_text.count(" ", previous_end, end)
        previous_end = end
        if terms:
            notices.append((word_count - length, phrase, *terms))
        else:
            tag_positions.append(word_count - length)
    if tag_positions:
        notices.extend(_evaluate_spdx_expressions(text, normalised, tag_positions))
    return len(words), sorted(notices)


def _evaluate_spdx_expressions(
    text: bytes, normalised: bytes, tag_positions: list[int]
) -> Iterator[tuple]:
    """Evaluate the expression after each tag (given by start word index), using the raw text to keep punctuation."""
    in_word = np.frombuffer(normalised, np.uint8) != ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    for position, next_position in pairwise([*tag_positions, None]):
        rest = text[
            ends[position + len(SPDX_TAG.split()) - 1] : (
                None if next_position is None else starts[next_position]
            )
        ]
        yield position, SPDX_TAG, *evaluate(rest.lstrip(b" \t:=\"'").decode("latin-1"))
