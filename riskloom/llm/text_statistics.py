"""Language-agnostic, document-level statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from riskloom.llm.text import Words, encode_pieces, tokenise_on_whitespace, text_udf

STATISTICS = (
    "words",
    "words_per_line",
    "mean_word_length",
    "short_word_share",
    "upper_case_share",
    "letterless_share",
    "digit_share",
    "symbol_share",
    "sentence_end_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_line_share",
    "top_line_share",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of ``STATISTICS``. Shares are fractions of words or lines; null or empty text gives all zeros."""
    return text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = tokenise_on_whitespace(texts)
    lines = encode_pieces(pc.split_pattern(texts.fill_null(""), "\n"))
    text_indices = words.owners()
    vocabulary = words.vocabulary
    word_length = pc.utf8_length(words.vocabulary)

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(word_values))[words.offsets]
        return np.diff(prefix_sums) / np.maximum(words.lengths(), 1)

    def mean_from_vocab(vocab_values: pa.Array) -> np.ndarray:
        return mean_per_text(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    repeats_previous_word = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    stats = {
        "words": words.lengths().astype(float),
        "words_per_line": words.lengths() / np.maximum(lines.lengths(), 1),
        "mean_word_length": mean_from_vocab(word_length),
        "short_word_share": mean_from_vocab(pc.less_equal(word_length, 3)),
        "upper_case_share": mean_from_vocab(pc.utf8_is_upper(vocabulary)),
        "letterless_share": mean_from_vocab(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "digit_share": mean_from_vocab(pc.match_substring_regex(vocabulary, "[0-9]")),
        "symbol_share": mean_from_vocab(
            pc.match_substring_regex(vocabulary, r"[#$%&*+<=>@\\^_{|}~]|[!?]{2}")
        ),
        "sentence_end_share": mean_from_vocab(pc.ends_with(vocabulary, ".")),
        "stutter_share": mean_per_text(repeats_previous_word),
    }
    stats["distinct_word_share"], stats["top_word_share"] = _compute_diversity(words)
    stats["distinct_line_share"], stats["top_line_share"] = _compute_diversity(lines)
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _compute_diversity(tokens: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct token count and highest token frequency, as fractions of its total token count."""
    totals = np.maximum(tokens.lengths(), 1)
    pairs, counts = np.unique(tokens.owners() << 32 | tokens.codes, return_counts=True)
    max_counts = np.zeros(len(totals), np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=len(totals)) / totals, max_counts / totals
