"""Word shingling and candidate-pair signatures for Jaccard similarity joins.

Shingles are hashed into groups, and a signature is the hash of one group's content. Two sets that differ in at
most ``d`` shingles differ in at most ``d`` groups, so any ``d + 1`` signatures of one include a signature of the
other (the partition filter of Deng, Li, Wen and Feng, 2015). The number of groups depends on the size class of the
smaller set; size classes are bounded by powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.text import run_starts, tokenise_on_whitespace

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_SIZE_CLASS = 6
_MIN_GROUPS = 32
# Using more groups than can differ between similar sets lets a set skip groups that contain only boilerplate.
_GROUPS_PER_DIFFERENCE = 1.5


class Signatures(NamedTuple):
    """The signatures of one set in one size class. Up to ``spare`` of them can be dropped without missing a match."""

    owner: int
    spare: int
    values: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of ``width``-word shingles have a Jaccard index of ``percent`` or more.

    Texts are split on ASCII whitespace, with A to Z lower-cased. A text shorter than ``width`` words is a single
    shingle, and a text without words never matches. Shingles are compared by 64-bit hashes.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def reached(
        self, overlap: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (summed_sizes - overlap)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = tokenise_on_whitespace(pc.ascii_lower(texts))
        word_hashes = words.hashes()[words.codes]
        shingles = hash_ngrams(word_hashes, self.width)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.width:
                yield hash_ngrams(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - self.width + 1])
                yield sorted_shingles[run_starts(sorted_shingles)]

    def signatures(self, shingles: np.ndarray) -> Iterator[Signatures]:
        """Yield a set's signatures for its own size class and each smaller class that could contain a match."""
        size, percent = len(shingles), self.percent
        if not size:
            return
        own_class = _size_class(size)
        for size_class in range(_size_class(-(-size * percent // 100)), own_class + 1):
            max_match_size = (
                100 * size // percent if size_class == own_class else 2**size_class
            )
            max_differences = (
                (100 - percent) * (size + max_match_size) // (100 + percent)
            )
            n_groups = max(
                int(_GROUPS_PER_DIFFERENCE * 2**size_class * (100 - percent) / percent),
                _MIN_GROUPS,
            )
            values = np.add.reduceat(
                shingles, run_starts(assign_hash_groups(shingles, n_groups))
            )
            if len(values) <= max_differences:
                # A similar set could differ in every non-empty group. It then also emits this fallback signature.
                values = np.append(values, np.uint64(0))
            set_id = xxhash.xxh3_64_intdigest(shingles, seed=size_class) >> 1
            yield Signatures(
                set_id,
                max(len(values) - max_differences - 1, 0),
                values + np.uint64(size_class),
            )


def hash_shingle_set(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def assign_hash_groups(shingles: np.ndarray, n_groups: int) -> np.ndarray:
    """Assign shingles to equal-width hash ranges, so each group is contiguous in a sorted set."""
    return ((shingles >> 32) * np.uint64(n_groups) >> 32).view(np.int64)


def _size_class(size: int) -> int:
    return max((size - 1).bit_length(), _MIN_SIZE_CLASS)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes
