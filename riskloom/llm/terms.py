"""Selection and counting of the words and stems that discriminate label 1 from label 0."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import array_literal
from riskloom.llm.text import chunk_batches, tokenise_alphanumeric, run_starts, text_udf

# A term is a whole word, or a shorter prefix of one of these lengths, written "stem-", that groups inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum G statistic (exceeded by chance for about 1 in 10,000 terms) and minimum lift of label 1 over label 0.
_MIN_G_STATISTIC = 15.0
_MIN_LIFT = 4.0
# An example supports up to this many of its top terms, if they reach this fraction of its highest G statistic.
_TERMS_PER_EXAMPLE = 10
_MIN_RELATIVE_G_STATISTIC = 0.4
_MIN_SUPPORT = 2


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select up to ``max_terms`` terms associated with label 1 in ``examples`` (``text``, ``label``), strongest first.

    A term must pass a G-test and rank among the top terms of several positive examples. The second condition
    removes spurious terms that look significant only because near-duplicates of one positive example repeat them.
    A second pass over the examples with none of the selected terms finds rarer terms that are significant there.
    """
    common_terms = _select_top_terms(examples, max_terms)
    if not common_terms:
        return []
    unmatched_examples = examples.where(F.size(term_counts("text", common_terms)) == 0)
    return common_terms + _select_top_terms(
        unmatched_examples, max_terms - len(common_terms)
    )


def term_counts(text: Column | str, terms: Sequence[str]) -> Column:
    """Apply ``count_terms`` to a text column, returning an array of (``term``, ``count``) structs per row."""
    return text_udf(
        partial(_count_terms_as_lists, pa.array(terms, pa.string())),
        "array<struct<term int, count bigint>>",
    )(text)


def count_terms(
    terms: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, term index and count, sorted by text and then by term.

    Each word counts towards its first match in ``terms``. Out-of-vocabulary words share one extra, final
    index, so that a vector also reflects term density. A text without any of ``terms`` has no entries.
    """
    words = tokenise_alphanumeric(texts)
    oov_index = len(terms)
    term_indices = _reshape_by_form(
        pc.index_in(_expand_word_forms(words.vocabulary), terms), oov_index
    ).min(axis=0)[words.codes]
    text_indices = words.owners()
    in_matched_text = np.isin(
        text_indices, text_indices[term_indices < oov_index], kind="table"
    )
    pairs, counts = np.unique(
        text_indices[in_matched_text] << 32 | term_indices[in_matched_text],
        return_counts=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _select_top_terms(examples: DataFrame, max_terms: int) -> list[str]:
    total, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < positives < total:
        return []
    counts = examples.select("text", "label").mapInArrow(
        _count_by_label, "term string, ones bigint, zeros bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
    )
    pos_count = F.col("ones")
    neg_count = F.col("zeros")
    negatives = total - positives
    split_loglik = _log_likelihood(pos_count, neg_count) + _log_likelihood(
        positives - pos_count, negatives - neg_count
    )
    g_stat = 2 * (split_loglik - _log_likelihood(F.lit(positives), F.lit(negatives)))
    candidates = counts.where(
        (pos_count / positives >= _MIN_LIFT * neg_count / negatives)
        & (g_stat >= _MIN_G_STATISTIC)
    )
    ranked = (
        candidates.select("term", g_stat)
        .orderBy(g_stat.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    terms = [term for term, _ in ranked]
    term_scores = array_literal((value for _, value in ranked), "double")

    top_terms = F.slice(
        term_counts("text", terms)["term"], 1, _TERMS_PER_EXAMPLE
    ).alias("strongest")
    supported_terms = (
        examples.where(F.col("label") == 1)
        .select(top_terms)
        .select(
            F.explode("strongest").alias("term"), F.get("strongest", 0).alias("first")
        )
        .where(
            F.get(term_scores, "term")
            >= _MIN_RELATIVE_G_STATISTIC * term_scores[F.col("first")]
        )
        .groupBy("term")
        .count()
        .where(F.col("count") >= _MIN_SUPPORT)
    )
    return [terms[row.term] for row in sorted(supported_terms.collect())]


def _expand_word_forms(vocabulary: pa.Array) -> pa.Array:
    """Return all words followed by their stems for each stem length, with null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater(lengths, length),
            pc.utf8_replace_slice(vocabulary, length, 2**31, "-"),
            None,
        )
        for length in STEM_LENGTHS
    )
    return pa.concat_arrays([vocabulary, *stems])


def _reshape_by_form(indices: pa.Array, fill_value: int) -> np.ndarray:
    return indices.fill_null(fill_value).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = tokenise_alphanumeric(chunk["text"])
        forms = _expand_word_forms(words.vocabulary).dictionary_encode()
        form_codes = _reshape_by_form(forms.indices, -1)[:, words.codes]
        pairs = np.sort((words.owners() << 32 | form_codes)[form_codes >= 0])
        text_indices, term_indices = np.divmod(pairs[run_starts(pairs)], 1 << 32)
        counts = np.bincount(
            2 * term_indices + chunk["label"].to_numpy()[text_indices],
            minlength=2 * len(forms.dictionary),
        )
        yield pa.record_batch(
            {"term": forms.dictionary, "ones": counts[1::2], "zeros": counts[::2]}
        )


def _count_terms_as_lists(terms: pa.Array, texts: pa.Array) -> pa.ListArray:
    text_indices, term_indices, counts = count_terms(terms, texts)
    entries = pa.StructArray.from_arrays([term_indices, counts], ["term", "count"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), entries
    )


def _log_likelihood(pos_count: Column, neg_count: Column) -> Column:
    """Compute the Bernoulli log-likelihood of the counts at the maximum-likelihood rate."""
    return sum(
        F.when(count > 0, count * F.log(count / (pos_count + neg_count))).otherwise(0)
        for count in (pos_count, neg_count)
    )
