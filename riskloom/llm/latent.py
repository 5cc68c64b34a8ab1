"""TF-IDF vectorisation of passages and latent semantic analysis using distributed randomised SVD.

A passage is a 64-word sliding window; windows overlap by half and cover the whole text. Term frequencies are
binary, so that text which repeats a few words does not score as similar to other passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text import Words, chunk_batches, tokenise_alphanumeric, concat_ranges

PASSAGE_WORDS = 64
STRIDE = PASSAGE_WORDS // 2
IDF_SLOTS = 1 << 18

# IDF smoothing: words in less than this fraction of passages get similar weights, regardless of corpus size.
_RARE_SHARE = 0.001
_OVERSAMPLING = 10
_POWER_ITERATIONS = 2
_CACHED_ROWS = 256


class Passages(NamedTuple):
    """Windows over ``Words``: each window's source text index and its start and end offsets into the codes."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_passages(words: Words) -> Passages:
    lengths = words.lengths()
    counts = np.where(lengths > 0, np.maximum((lengths - 1) // STRIDE, 1), 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = words.offsets[text_indices] + STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    return Passages(
        text_indices,
        starts,
        np.minimum(starts + PASSAGE_WORDS, words.offsets[text_indices + 1]),
    )


def distinct_codes(words: Words, passages: Passages) -> np.ndarray:
    """Return one row of distinct word codes per passage, using the vocabulary size as the padding value."""
    padding = np.int32(len(words.vocabulary))
    padded = np.append(words.codes, np.full(PASSAGE_WORDS, padding))
    rows = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[
        passages.starts
    ]
    rows[np.arange(PASSAGE_WORDS) >= (passages.ends - passages.starts)[:, None]] = (
        padding
    )
    rows.sort(axis=1)
    np.putmask(rows[:, 1:], rows[:, 1:] == rows[:, :-1], padding)
    return rows


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the IDF of every word over all passages in ``texts``, indexed by ``hash % IDF_SLOTS``."""

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(IDF_SLOTS + 1, np.int64)
        for chunk in chunk_batches(batches):
            words = tokenise_alphanumeric(chunk["text"])
            rows = distinct_codes(words, split_passages(words))
            passage_freqs = np.bincount(
                rows.ravel(), minlength=len(words.vocabulary) + 1
            )[:-1]
            np.add.at(counts, words.hashes() % IDF_SLOTS, passage_freqs)
            counts[IDF_SLOTS] += len(rows)
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "passages": counts[slots]})

    partial_counts = texts.select("text").mapInArrow(
        count_passages, "slot bigint, passages bigint"
    )
    totals = (
        partial_counts.groupBy("slot")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    passage_freqs = np.zeros(IDF_SLOTS + 1)
    passage_freqs[totals["slot"].to_numpy()] = totals["passages"].to_numpy()
    return (
        1 - np.log(passage_freqs[:-1] / max(passage_freqs[-1], 1) + _RARE_SHARE)
    ).astype(np.float32)


class LatentSpace(NamedTuple):
    """A subspace of TF-IDF space. ``axes`` has one IDF-weighted row per term and a zero row for out-of-vocabulary words."""

    idf: np.ndarray
    terms: np.ndarray
    axes: np.ndarray

    @classmethod
    def spanned_by(
        cls, basis: np.ndarray, terms: np.ndarray, idf: np.ndarray
    ) -> LatentSpace:
        weighted = basis * idf[terms % IDF_SLOTS, None]
        return cls(idf, terms, np.pad(weighted, ((0, 1), (0, 0))).astype(np.float32))

    def vectorise(
        self, hashes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term indices and TF-IDF vector norms for padded ``rows`` of indices into ``hashes``."""
        positions = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        term_ids = np.append(
            np.where(self.terms[positions] == hashes, positions, len(self.terms)),
            len(self.terms),
        )
        squared_idf = np.append(self.idf[hashes % IDF_SLOTS] ** 2, np.float32(0))
        return np.sort(term_ids.astype(np.int32)[rows], axis=1), np.sqrt(
            squared_idf[rows].sum(axis=1, keepdims=True)
        )

    def project(self, term_ids: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Project unit TF-IDF vectors into the latent space, in batches small enough to fit in the CPU cache."""
        embeddings = np.zeros((len(term_ids), self.axes.shape[1]), np.float32)
        for start in range(0, len(term_ids), _CACHED_ROWS):
            batch = term_ids[start : start + _CACHED_ROWS].T
            batch_sums = embeddings[start : start + _CACHED_ROWS]
            for column in batch[batch.min(axis=1) < len(self.terms)]:
                batch_sums += self.axes.take(column, axis=0)
        return embeddings / norms


def passages_to_arrays(hash_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert passages stored as lists of distinct word hashes to the inputs of ``LatentSpace.vectorise``."""
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    rows = np.full((len(hash_lists), PASSAGE_WORDS), len(hashes))
    rows[np.arange(PASSAGE_WORDS) < hash_lists.value_lengths().to_numpy()[:, None]] = (
        np.arange(len(hashes))
    )
    return hashes, rows


def randomised_svd(
    passages: DataFrame, idf: np.ndarray, rank: int, seed: int
) -> LatentSpace:
    """Compute the leading right singular vectors of the TF-IDF matrix of ``passages`` (``words``: lists of hashes).

    Uses subspace iteration with Gaussian initialisation (Halko, Martinsson and Tropp, 2011). The matrix stays
    distributed, but terms-by-``rank`` blocks are collected to the driver, so callers must bound the number of passages.
    """
    matrix = passages.select(F.array_distinct("words").alias("words"))
    vocabulary = matrix.select(F.explode("words").alias("term")).distinct().toArrow()
    terms = np.sort(vocabulary["term"].to_numpy().view(np.uint64))
    sketch = np.random.default_rng(seed).standard_normal(
        (len(terms), min(rank + _OVERSAMPLING, len(terms)))
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(matrix, LatentSpace.spanned_by(basis, terms, idf))
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues[-1])[::-1][:rank]
    return LatentSpace.spanned_by(basis @ eigenvectors[:, top_indices], terms, idf)


def _gram_product(matrix: DataFrame, space: LatentSpace) -> np.ndarray:
    """Multiply ``A.T @ A`` by the basis of ``space``. Each task handles its rows of ``A``; a shuffle sums the results."""
    n_components = space.axes.shape[1]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(space.axes)
        for batch in batches:
            term_ids, norms = space.vectorise(*passages_to_arrays(batch["words"]))
            for passage_terms, projection in zip(
                term_ids, space.project(term_ids, norms) / norms, strict=True
            ):
                product[passage_terms] += projection
        nonzero = np.flatnonzero(product[:-1].any(axis=1))
        yield pa.record_batch(
            {
                "term": nonzero,
                "part": pa.array(list(product[nonzero]), pa.list_(pa.float32())),
            }
        )

    zeros = F.array_repeat(F.lit(0.0), n_components)
    total = F.aggregate(
        F.collect_list("part"),
        zeros,
        lambda acc, part: F.zip_with(acc, part, lambda a, b: a + b),
    )
    partial_products = matrix.mapInArrow(multiply, "term bigint, part array<float>")
    summed = (
        partial_products.groupBy("term")
        .agg(total.alias("row"))
        .toArrow()
        .sort_by("term")
    )
    rows = summed["row"].combine_chunks().flatten().to_numpy().reshape(-1, n_components)
    return rows * space.idf[space.terms % IDF_SLOTS, None]
