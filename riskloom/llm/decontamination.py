"""Detect quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

A latent space is fitted on the benchmark passages. Corpus passages are projected into it within their partitions, so
no text is shuffled. Pairs with high cosine similarity are then checked for word order and for the item's answer. So are
pairs that share a hashed word n-gram, because a short quote has a low cosine that drops as more documents contain it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import latent
from riskloom.llm.frames import exclude_documents_by_id
from riskloom.llm.shingles import hash_ngrams
from riskloom.llm.text import Words, tokenise_alphanumeric, concat_ranges, text_udf
from riskloom.operators.bounded import create_small_dataframe
from riskloom.session import checkpointed

_LEAK_SCHEMA = "item_id bigint, first_word bigint, cosine double, lcs_share double, answer_found boolean"
_TRAILING_WORDS = 4
_SVD_PARTITIONS = 4
_SEARCH_BATCH_SIZE = 2_048


class LeakRule(NamedTuple):
    """Thresholds for deciding whether a corpus passage leaks a benchmark passage.

    Quoting ``quoted_words`` consecutive words (or the whole passage, if shorter) is a leak regardless of cosine. A
    paraphrase must reach ``min_cosine`` and have a common subsequence of ``min_common_words`` that covers
    ``min_share`` of the benchmark passage. If the item's answer is also present, ``min_share_with_answer`` is enough.
    """

    min_cosine: float = 0.18
    quoted_words: int = 13
    min_common_words: int = 8
    min_share: float = 0.65
    min_share_with_answer: float = 0.5


class _NgramIndex(NamedTuple):
    """Quote lookup from sorted ``width``-word n-gram hashes (``runs``) to benchmark passage indices (``holders``)."""

    width: int
    runs: np.ndarray
    holders: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Search index for one block of benchmark passages. ``probes`` has one column per entry in ``passages``."""

    space: latent.LatentSpace
    probes: np.ndarray
    passages: list[dict]
    quotes: list[_NgramIndex]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer: str | None = None,
    rank: int = 256,
    block_passages: int = 4_000,
    seed: int = 42,
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item (``item_id``, ``text``) that it leaks.

    Each row has ``doc_id``, ``item_id`` and the best evidence: the corpus passage's ``first_word``, its ``cosine``,
    the fraction of the item's passage that it contains in order (``lcs_share``), and ``answer_found``. Ties go to
    the earliest passage. ``answer`` names the benchmark's answer column; items without an answer fall back to
    their trailing words. Matching ignores case and punctuation.

    A benchmark of any size is searched in blocks of about ``block_passages``, each with its own ``rank``-dimensional
    latent space and its own corpus scan. Only one block is in memory at a time, and a long item can span several
    blocks. Texts are never truncated. Null and empty texts, on either side, match nothing. Rows with the same
    id, including null, are reported as one document or item. Other columns are ignored.
    """
    passages = checkpointed(_split_benchmark_passages(benchmark, answer))
    n_blocks = math.ceil(passages.count() / block_passages)
    leak_dfs = [
        create_small_dataframe(docs.sparkSession, [], f"doc_id bigint, {_LEAK_SCHEMA}")
    ]
    if not n_blocks:
        return leak_dfs[0]

    idf = latent.compute_idf(docs.select("text").union(benchmark.select("text")))
    for block_id in range(n_blocks):
        block = passages.where(
            F.pmod(F.xxhash64(*passages.columns), F.lit(n_blocks)) == block_id
        )
        if not block.isEmpty():
            leak_dfs.append(
                _find_block_leaks(
                    docs, _build_index(block, idf, rank, seed, rule.quoted_words), rule
                )
            )
    return _select_best_evidence(reduce(DataFrame.union, leak_dfs))


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer: str | None = None,
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``. Rows with a null id cannot be verified and are also dropped."""
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return exclude_documents_by_id(
        docs_with_id, find_leaks(docs_with_id, benchmark, rule, answer)
    )


def common_subsequence_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence (LCS) length, storing one row of the DP table as an integer bit vector."""
    position_masks: dict = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(position_masks.get, second)):
        matched_bits = row & match_mask
        row = ((row + matched_bits) | (row - matched_bits)) & full_mask
    return len(first) - row.bit_count()


def _split_benchmark_passages(benchmark: DataFrame, answer: str | None) -> DataFrame:
    """Return one row per passage: ``item_id``, the passage's hashed ``words`` and the item's hashed ``answer``."""
    hash_udf = text_udf(_hash_words, "array<bigint>")
    answer_text = F.col(answer) if answer else F.lit("")
    items = benchmark.select(
        "item_id", hash_udf("text").alias("all"), hash_udf(answer_text).alias("answer")
    )
    trailing_words = F.slice(
        "all",
        F.greatest(F.size("all") - _TRAILING_WORDS + 1, F.lit(1)),
        _TRAILING_WORDS,
    )
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size("all") - latent.STRIDE, F.lit(1)),
        F.lit(latent.STRIDE),
    )
    passages = items.select(
        "item_id",
        F.when(F.size("answer") > 0, F.col("answer"))
        .otherwise(trailing_words)
        .alias("answer"),
        F.explode(
            F.transform(
                starts, lambda start: F.slice("all", start, latent.PASSAGE_WORDS)
            )
        ).alias("words"),
    )
    return passages.where(F.size("words") > 0).distinct()


def _hash_words(texts: pa.Array) -> pa.ListArray:
    words = tokenise_alphanumeric(texts)
    return pa.ListArray.from_arrays(
        words.offsets, words.hashes().view(np.int64)[words.codes]
    )


def _build_index(
    block: DataFrame, idf: np.ndarray, rank: int, seed: int, quoted_words: int
) -> _BenchmarkIndex:
    block = checkpointed(block.repartition(_SVD_PARTITIONS))
    space = latent.randomised_svd(block, idf, rank, seed)
    table = block.withColumn("terms", F.array_distinct("words")).toArrow()
    embeddings = space.project(
        *space.vectorise(*latent.passages_to_arrays(table["terms"].combine_chunks()))
    )
    # Dividing by a passage's squared norm in the latent space corrects for the projection shrinking its cosines.
    # They are exact when the rank covers the block, and an exact copy scores 1 at any rank.
    squared_norms = np.maximum((embeddings**2).sum(axis=1, keepdims=True), 1e-12)
    passages = table.drop_columns("terms").to_pylist()
    return _BenchmarkIndex(
        space,
        (embeddings / squared_norms).T,
        passages,
        list(_build_ngram_indexes(passages, quoted_words)),
    )


def _build_ngram_indexes(
    passages: list[dict], quoted_words: int
) -> Iterator[_NgramIndex]:
    sequences = [
        np.array(passage["words"], np.int64).view(np.uint64) for passage in passages
    ]
    widths = np.minimum(list(map(len, sequences)), quoted_words)
    for width in np.unique(widths).tolist():
        passage_indices = np.flatnonzero(widths == width)
        passage_ngrams = [
            np.unique(hash_ngrams(sequences[passage_idx], width))
            for passage_idx in passage_indices
        ]
        ngrams = np.concatenate(passage_ngrams)
        postings = np.repeat(passage_indices, list(map(len, passage_ngrams)))
        order = np.argsort(ngrams)
        yield _NgramIndex(width, ngrams[order], postings[order])


def _find_block_leaks(
    docs: DataFrame, index: _BenchmarkIndex, rule: LeakRule
) -> DataFrame:
    """Find and checkpoint a block's leaks, so no plan retains the index and executor loss reruns no completed scan."""
    search_udf = text_udf(
        partial(_search_index, index, rule), f"array<struct<{_LEAK_SCHEMA}>>"
    )
    return checkpointed(docs.select("doc_id", F.inline(search_udf("text"))))


def _select_best_evidence(leaks: DataFrame) -> DataFrame:
    evidence = F.struct("first_word", "cosine", "lcs_share", "answer_found")
    ranking_key = F.struct("lcs_share", "cosine", -F.col("first_word"), "answer_found")
    best_evidence = leaks.groupBy("doc_id", "item_id").agg(
        F.max_by(evidence, ranking_key).alias("best")
    )
    return best_evidence.select("doc_id", "item_id", "best.*")


def _search_index(
    index: _BenchmarkIndex, rule: LeakRule, texts: pa.Array
) -> list[list[dict]]:
    words = tokenise_alphanumeric(texts)
    hashes = words.hashes()
    passages = latent.split_passages(words)
    sequence = hashes.view(np.int64)[words.codes]
    best_leaks: list[dict] = [{} for _ in range(len(texts))]
    for passage_idx, benchmark_idx, cosine in _find_candidate_pairs(
        index, words, hashes, passages, rule.min_cosine
    ):
        text_idx = passages.owners[passage_idx]
        start = passages.starts[passage_idx]
        item = index.passages[benchmark_idx]
        text_start, text_end = words.offsets[text_idx : text_idx + 2]
        context = sequence[
            max(start - latent.STRIDE, text_start) : min(
                passages.ends[passage_idx] + latent.STRIDE, text_end
            )
        ]
        leak = _verify_candidate(item, context.tolist(), rule)
        if leak:
            leak |= {
                "first_word": start - text_start,
                "cosine": round(min(cosine, 1), 3),
            }
            current_best = best_leaks[text_idx].get(item["item_id"], leak)
            best_leaks[text_idx][item["item_id"]] = max(
                current_best, leak, key=itemgetter("lcs_share", "cosine")
            )
    return [list(leaks.values()) for leaks in best_leaks]


def _find_candidate_pairs(
    index: _BenchmarkIndex,
    words: Words,
    hashes: np.ndarray,
    passages: latent.Passages,
    min_cosine: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield (corpus passage, benchmark passage, cosine) for pairs that reach ``min_cosine`` or share an n-gram."""
    passage_terms = latent.distinct_codes(words, passages)
    for start in range(0, len(passage_terms), _SEARCH_BATCH_SIZE):
        batch = slice(start, start + _SEARCH_BATCH_SIZE)
        cosines = (
            index.space.project(*index.space.vectorise(hashes, passage_terms[batch]))
            @ index.probes
        )
        is_candidate = cosines >= min_cosine
        for passage_idx, postings in _find_ngram_matches(
            index, words, hashes, latent.Passages(*(field[batch] for field in passages))
        ):
            is_candidate[passage_idx, postings] = True
        corpus_indices, benchmark_indices = np.nonzero(is_candidate)
        yield from zip(
            (corpus_indices + start).tolist(),
            benchmark_indices.tolist(),
            cosines[corpus_indices, benchmark_indices].tolist(),
            strict=True,
        )


def _find_ngram_matches(
    index: _BenchmarkIndex, words: Words, hashes: np.ndarray, passages: latent.Passages
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (corpus passage, benchmark passages) for each n-gram match that starts in the consecutive ``passages``."""
    text_ends = words.offsets[passages.owners + 1]
    batch_start = passages.starts[0]
    sequence = hashes[
        words.codes[batch_start : passages.ends[-1] + latent.PASSAGE_WORDS]
    ]
    for width, benchmark_ngrams, postings in index.quotes:
        ngrams = hash_ngrams(sequence, width)
        hits = np.flatnonzero(
            pc.is_in(ngrams, pa.array(benchmark_ngrams)).to_numpy(zero_copy_only=False)
        )
        low, high = (
            np.searchsorted(benchmark_ngrams, ngrams[hits], side)
            for side in ("left", "right")
        )
        # An n-gram may extend past the end of its passage, but not into the next text.
        start_limits = np.clip(text_ends - width + 1, passages.starts, passages.ends)
        hit_starts, hit_ends = np.searchsorted(
            hits + batch_start, [passages.starts, start_limits]
        )
        passage_indices = np.repeat(np.arange(len(hit_starts)), hit_ends - hit_starts)
        for passage_idx, hit in zip(
            passage_indices.tolist(),
            concat_ranges(hit_starts, hit_ends - hit_starts).tolist(),
            strict=True,
        ):
            yield passage_idx, postings[low[hit] : high[hit]]


def _verify_candidate(item: dict, context: list[int], rule: LeakRule) -> dict | None:
    item_words = item["words"]
    quote_length = min(rule.quoted_words, len(item_words))
    lcs_length = common_subsequence_length(item_words, context)
    if lcs_length < min(quote_length, rule.min_common_words):
        return None
    answer_found = _has_common_ngram(
        item["answer"], context, min(rule.quoted_words, len(item["answer"]))
    )
    lcs_share = lcs_length / len(item_words)
    min_share = rule.min_share_with_answer if answer_found else rule.min_share
    is_paraphrase = lcs_length >= rule.min_common_words and lcs_share >= min_share
    if is_paraphrase or (
        lcs_length >= quote_length
        and _has_common_ngram(item_words, context, quote_length)
    ):
        return {
            "item_id": item["item_id"],
            "lcs_share": lcs_share,
            "answer_found": answer_found,
        }
    return None


def _has_common_ngram(first: list[int], second: list[int], length: int) -> bool:
    ngrams = [
        zip(*(words[offset:] for offset in range(length)), strict=False)
        for words in (first, second)
    ]
    return not set(ngrams[0]).isdisjoint(ngrams[1])
