"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.bounded import broadcast_if_small
from riskloom.session import checkpointed, shuffle_partitions

MAX_BROADCAST_IDS = 1_000_000
_SALTS_PER_PARTITION = 4


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[Column | str], Column], Column],
) -> DataFrame:
    """Add group-level sums, minima or maxima to each row without shuffling a whole group into one task.

    Groups are salted by ``salt_by``, and only the partial aggregates are merged. Keys must not be null.
    """
    n_salts = _SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    partial_aggs = (
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()
    )
    per_salt = salted.groupBy(*keys, "_salt").agg(*partial_aggs)
    window = Window.partitionBy(*keys)
    totals = per_salt.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()}
    )
    return salted.join(totals, [*keys, "_salt"]).drop("_salt")


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is in ``ids``. Texts are shuffled only if ``ids`` is too large to broadcast."""
    return _filter_by_id(docs, ids, "left_semi")


def exclude_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``ids``, the complement of ``filter_documents_by_id``."""
    return _filter_by_id(docs, ids, "left_anti")


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_ids = broadcast_if_small(
        checkpointed(ids.select("doc_id")), MAX_BROADCAST_IDS
    )
    return docs.alias("docs").join(
        lookup_ids.alias("listed"), F.col("docs.doc_id") == F.col("listed.doc_id"), how
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return a seeded sample of at most ``max_examples`` labelled documents as ``(doc_id, text, label)``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, or with no matching document, are
    ignored. Duplicate texts are merged into one example with the smallest id and the majority label (1 on a tie).
    """
    valid_labels = checkpointed(
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample first so the input to the top-k stays small regardless of the number of labels.
    sample_key = F.pmod(
        F.xxhash64("doc_id", F.lit(seed)), F.lit(max(valid_labels.count(), 1))
    )
    sampled_labels = (
        valid_labels.where(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.avg("label") >= 0.5).cast("int").alias("label"),
        )
    )
