"""Exact deduplication that handles data skew when one text makes up much of the corpus."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import checkpointed, shuffle_partitions

_DEFAULT_SALT = -1


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster built-in ``lower`` for pure ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    digest: Callable[[Column], Column] = sha256,
    max_salted_digests: int = 100_000,
) -> DataFrame:
    """Group documents by normalised text and mark the largest ``doc_id`` in each group as kept.

    Duplicates are aggregated within each input partition, then per digest and salt, and finally across salts.
    All three stages group on the full text, so a ``digest`` collision never merges different texts.
    The ``max_salted_digests`` most frequent digests are salted. Any other covers less than ``1 / max_salted_digests``
    of the rows and uses a single salt, whose aggregate is final, so most of the text is shuffled only once.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Null text is
    treated as empty, and texts are never truncated. Duplicate rows are each counted and get the same result.
    Rows with a null id are counted but never kept. Other columns are ignored, and empty input gives empty output.
    """
    rows = docs.select(
        "doc_id", normalise(F.coalesce("text", F.lit(""))).alias("content")
    )
    rows = rows.withColumn("digest", digest(F.col("content")))
    doc_digests = checkpointed(rows.drop("content"))
    duplicate_counts = doc_digests.groupBy("digest").count().where(F.col("count") > 1)
    hot_keys = checkpointed(
        duplicate_counts.orderBy(F.desc("count"), "digest").limit(max_salted_digests)
    )

    # The map side aggregates within each partition; the reduce side merges the results per digest and salt.
    groups = (
        _salt_frequent_digests(rows, hot_keys)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    content_if_salted = F.when(F.col("salt") != _DEFAULT_SALT, F.col("content"))
    compact_groups = checkpointed(groups.withColumn("content", content_if_salted))
    if _has_digest_collision(compact_groups):
        matched = _salt_frequent_digests(rows, hot_keys).join(
            _merge_salted_groups(groups), ["digest", "salt", "content"]
        )
    else:
        matched = _salt_frequent_digests(doc_digests, hot_keys).join(
            _merge_salted_groups(compact_groups), ["digest", "salt"]
        )
    is_kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return matched.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = ascii_lower
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with their columns unchanged.

    Rows with a null id are dropped. Among rows with the same id and normalised text, one with the greatest raw text is kept.
    """
    digest = sha256(normalise(F.coalesce("text", F.lit(""))))
    rows = docs.select("doc_id", digest.alias("digest"), F.struct("*").alias("row"))
    # Deduplicating first avoids a hot key in the join and pre-partitions the rows by the join key.
    deduped = rows.groupBy("doc_id", "digest").agg(
        F.max_by("row", F.coalesce("row.text", F.lit(""))).alias("row")
    )
    return deduped.join(
        find_exact_duplicates(docs, normalise).where("kept"),
        ["doc_id", "digest"],
        "left_semi",
    ).select("row.*")


def _salt_frequent_digests(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(shuffle_partitions(rows.sparkSession)))
    salt = F.when(F.col("count").isNull(), _DEFAULT_SALT).otherwise(bucket)
    return (
        rows.join(F.broadcast(hot_keys), "digest", "left")
        .withColumn("salt", salt)
        .drop("count")
    )


def _merge_salted_groups(groups: DataFrame) -> DataFrame:
    content_window = Window.partitionBy("digest", "content")
    return groups.withColumns(
        {
            "keep_id": F.max("keep_id").over(content_window),
            "group_size": F.sum("group_size").over(content_window),
        }
    )


def _has_digest_collision(compact_groups: DataFrame) -> bool:
    """Return whether different texts share a digest, which makes the digest alone unsafe as a join key."""
    n_texts = F.count_distinct("content") + F.count_if(F.col("salt") == _DEFAULT_SALT)
    return (
        compact_groups.groupBy("digest")
        .agg(n_texts.alias("texts"))
        .where(F.col("texts") > 1)
        .count()
        > 0
    )
