"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.text import text_udf
from riskloom.operators.bounded import broadcast_if_small, collect_bounded
from riskloom.session import checkpointed

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

# Compress in chunks, because a long text would otherwise act as its own dictionary.
_PIECE_BYTES = 4_096
# This level searches for the longest match. Faster levels take the first, making languages harder to distinguish.
_COMPRESSION_LEVEL = 6
# A compressed size smaller by this many bytes makes one language e times as likely as another.
_BYTES_PER_NAT = 2.0
# Maps every non-letter ASCII byte to a space.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def fit_dictionaries(
    docs: DataFrame,
    dictionary_bytes: int = 112_000,
    docs_per_language: int = 1_000,
    seed: int = 42,
) -> dict[str, bytes]:
    """Build a raw-content compression dictionary of about ``dictionary_bytes`` for each value of ``lang``.

    Each holds distinct sentences, in seeded order, from a seeded sample of ``docs_per_language`` documents.
    Rows with a null id or language are ignored, and a language whose text has no letters gets no dictionary.
    Languages are ordered by descending document count.
    """
    sampled_ids = checkpointed(
        _sample_per_language(
            docs.select("doc_id", "lang").dropna(), F.lit(1), docs_per_language, seed
        )
    )
    sample = docs.select("doc_id", "lang", "text").join(
        broadcast_if_small(sampled_ids), ["doc_id", "lang"], "left_semi"
    )
    sentence = F.explode(
        F.regexp_extract_all("text", F.lit(r"\p{L}[^.\n]{0,200}"), 0)
    ).alias("sentence")
    sentences = checkpointed(sample.select("lang", sentence).distinct())
    contents = (
        _sample_per_language(
            sentences, F.octet_length("sentence") + 1, dictionary_bytes, seed
        )
        .groupBy("lang")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("filled", "sentence")))[
                    "sentence"
                ],
                " ",
            )
        )
    )
    doc_counts = sampled_ids.select("lang", "total").distinct()
    rows = collect_bounded(
        contents.join(doc_counts, "lang"), MAX_LANGUAGES, "languages"
    )
    return {
        lang: _normalise_text(content)
        for lang, content, _ in sorted(rows, key=lambda row: (-row.total, row.lang))
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Identify the language of each document's full text, adding or replacing these columns:

    - ``best_guess``: the language with the smallest compressed size, with ties broken by dictionary order;
    - ``margin``: the difference between the two smallest compressed sizes, as a fraction of the larger;
    - ``language``: the best guess, or ``und`` if the margin is below ``min_margin``;
    - ``confidence``: a score from 0 to 1 that increases with the bytes saved over the other languages.

    Texts that are null or have no letters get ``und`` with confidence 0, as do all texts if ``dictionaries`` is
    empty. The result depends only on the text, so duplicate rows get the same result.
    """
    classify = partial(_classify_texts, dict(dictionaries))
    prediction = text_udf(
        classify, "best_guess string, margin double, confidence double"
    )("text")
    language = F.when(
        prediction["margin"] >= min_margin, prediction["best_guess"]
    ).otherwise(UNDETERMINED)
    prediction_cols = {
        name: prediction[name] for name in ("best_guess", "margin", "confidence")
    }
    return docs.withColumns(prediction_cols | {"language": language})


def _sample_per_language(
    rows: DataFrame, size: Column, budget: int, seed: int
) -> DataFrame:
    """Sample rows per language in seeded order up to a cumulative ``size`` of ``budget``, adding the running total.

    Rows are first downsampled to about twice the budget, which bounds each task's sort even for large languages.
    """
    totals = broadcast_if_small(
        checkpointed(rows.groupBy("lang").agg(F.sum(size).alias("total")))
    )
    sample_key = F.pmod(F.xxhash64(*rows.columns, F.lit(seed)), F.col("total"))
    running_total = F.sum(size).over(
        Window.partitionBy("lang").orderBy(sample_key, *rows.columns)
    )
    downsampled = rows.join(totals, "lang").where(sample_key < 2 * budget)
    return downsampled.withColumn("filled", running_total).where(
        F.col("filled") <= budget
    )


def _normalise_text(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _classify_texts(
    dictionaries: dict[str, bytes], texts: pa.Array
) -> list[tuple[str, float, float]]:
    languages = list(dictionaries)
    compressors = [_build_compressor(content) for content in dictionaries.values()]

    def classify(text: str | None) -> tuple[str, float, float]:
        if not (languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0, 0.0
        content = b" %s " % _normalise_text(text)
        chunks = [
            content[start : start + _PIECE_BYTES]
            for start in range(0, len(content), _PIECE_BYTES)
        ]
        sizes = np.array(
            [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            ]
        )
        best, *others = np.argsort(sizes, kind="stable")
        margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        return (
            languages[best],
            margin,
            1 / np.exp((sizes[best] - sizes) / _BYTES_PER_NAT).sum(),
        )

    return [classify(text) for text in texts.to_pylist()]
