"""Batch tokenisation inside Spark tasks, with memory bounded by the chunk size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Dictionary-encoded tokens of a batch: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def encode_pieces(tokens: pa.ListArray) -> Words:
    """Dictionary-encode the tokens returned directly by a split, dropping empty tokens."""
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def tokenise_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalising them. A null text has no tokens."""
    return encode_pieces(pc.ascii_split_whitespace(texts.fill_null("")))


def tokenise_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lower-case alphanumeric tokens. Each distinct raw token is normalised only once."""
    raw_tokens = tokenise_on_whitespace(texts)
    subtokens = tokenise_on_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM\pN]+", " "
        )
    )
    counts = subtokens.lengths()[raw_tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[raw_tokens.codes], counts)]
    return Words(
        subtokens.vocabulary, codes, np.append(0, np.cumsum(counts))[raw_tokens.offsets]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about ``CHUNK_BYTES`` without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [*run_starts(cumulative_bytes // CHUNK_BYTES).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows in chunks, sized by the byte length of the ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch["text"]))
        _release_memory()


def text_udf(
    func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of texts. ``func`` must return one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in chunk_slices(texts)
        ]
        _release_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, spark_type)


def _release_memory() -> None:
    """Release unused Arrow and NumPy memory. Spark reuses workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
