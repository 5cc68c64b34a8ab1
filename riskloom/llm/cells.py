"""Blocking for the similarity join: assign shingle sets to cells so that any two similar sets share a cell.

Each cell can then be joined independently. A set that shares too few signatures to have a match gets no cell, which
prunes most of a corpus. Near-duplicates of one text are usually assigned to the same single cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.frames import with_group_totals
from riskloom.llm.shingles import Similarity
from riskloom.llm.text import chunk_batches, run_starts
from riskloom.session import checkpointed, shuffle_partitions

_SHINGLES_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 128
_NO_OWNER = -1
# A frequent signature that does not fit in a task's cache is simply emitted again.
_MAX_CACHE_ENTRIES = 50_000


def assign_cells(
    docs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign shingle sets to cells, returning ``cell``, ``node`` and ``n_shingles``.

    ``shingle_sets`` has one row per distinct shingle set in ``docs``: its ``node`` key (a struct with a ``doc_id``),
    its ``n_shingles``, and the ``owner`` and ``spare`` of its signatures in each of its size ``classes``.
    """
    shared_by_owner = (
        _find_shared_signatures(docs, shingle_sets, similarity)
        .groupBy("owner")
        .agg(F.collect_set("signature").alias("shared"))
    )
    owners = shingle_sets.select("node", "n_shingles", F.inline("classes"))
    candidates = checkpointed(
        owners.join(shared_by_owner, "owner").where(F.size("shared") > F.col("spare"))
    )

    # Prefix filter: every set skips its most frequent signatures, so similar sets still keep the rarest one they share.
    postings = candidates.select(
        "owner", "spare", "node.doc_id", F.explode("shared").alias("signature")
    )
    postings_with_counts = with_group_totals(
        postings,
        ["signature"],
        "owner",
        holders=(F.sum, F.lit(1)),
        leader=(F.min, F.col("doc_id")),
    )
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("holders"), "signature"
    )
    owner_leaders = checkpointed(
        postings_with_counts.withColumn(
            "needed",
            (F.row_number().over(frequency_window) > F.col("spare"))
            & (F.col("holders") > 1),
        )
        .groupBy("owner", "doc_id", "leader")
        .agg(F.count("*").alias("signatures"), F.bool_or("needed").alias("needed"))
    )

    # Any function of the signature is a valid cell key. Take its leader (lowest doc_id) and use that document's most
    # common leader. Near-duplicates share this key, so their texts are shuffled once instead of once per signature.
    most_common_leader = F.min_by("leader", F.struct(-F.col("signatures"), "leader"))
    leader_cells = checkpointed(
        owner_leaders.groupBy("doc_id").agg(most_common_leader).toDF("leader", "cell")
    )
    return (
        owner_leaders.where("needed")
        .join(leader_cells, "leader")
        .join(candidates.select("owner", "node", "n_shingles"), "owner")
        .select("cell", "node", "n_shingles")
        .distinct()
    )


def _find_shared_signatures(
    docs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``owner`` and ``signature`` for signatures that occur more than once across distinct sets.

    This is the only shuffle that scales with the total shingle count. Signatures are shuffled as packed arrays of
    32-bit values per bucket. Bucket size is bounded, so hash collisions stay rare, and they can only add candidates.
    """
    total_shingles = shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0
    pack_signatures = partial(
        _bucket_signatures,
        similarity,
        max(total_shingles // _SHINGLES_PER_BUCKET, _MIN_BUCKETS),
    )
    packed = docs.select("text").mapInArrow(
        pack_signatures, "bucket int, signatures binary, owners binary"
    )
    # Buckets are similar in size, so round-robin assignment balances the tasks, whereas hash partitioning would not.
    repartitioned = packed.repartitionById(
        shuffle_partitions(docs.sparkSession), "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(
        _filter_shared_in_bucket, "owner bigint, signature bigint"
    )


def _bucket_signatures(
    similarity: Similarity, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's signatures to buckets, avoiding skew from frequent signatures.

    Duplicate sets are emitted once per partition. Signatures that repeat within a chunk are known to be shared
    from then on. Their owners are sent, with untruncated signatures, to a negative bucket chosen per chunk, and a
    single placeholder with no owner marks the signature as shared in its regular hash bucket.
    """
    seen_owners: set[int] = set()
    frequent_signatures = np.empty(0, np.int64)
    for chunk in chunk_batches(batches):
        signature_groups = chain.from_iterable(
            map(similarity.signatures, similarity.shingle_sets(chunk["text"]))
        )
        owner_signatures = {
            group.owner: group.values
            for group in signature_groups
            if group.owner not in seen_owners
        }
        if not owner_signatures:
            continue
        seen_owners.update(owner_signatures)
        owners = np.repeat(
            list(owner_signatures),
            [len(values) for values in owner_signatures.values()],
        )
        signatures = (
            np.concatenate(list(owner_signatures.values())) % np.uint64(n_buckets << 32)
        ).view(np.int64)

        is_shared = _is_duplicated(np.append(signatures, frequent_signatures))[
            : len(signatures)
        ]
        if is_shared.any():
            yield _to_record_batch(
                [-1 - min(owner_signatures) % n_buckets],
                [signatures[is_shared]],
                [owners[is_shared]],
            )
        placeholders = np.setdiff1d(signatures[is_shared], frequent_signatures)
        frequent_signatures = np.append(frequent_signatures, placeholders)[
            :_MAX_CACHE_ENTRIES
        ]
        owners = np.append(owners[~is_shared], np.full(len(placeholders), _NO_OWNER))
        if len(owners):
            yield _group_by_hash_bucket(
                np.append(signatures[~is_shared], placeholders), owners, n_buckets
            )


def _group_by_hash_bucket(
    signatures: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (signatures >> 32).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    bucketed_columns = (
        np.split(column[order], starts[1:])
        for column in (signatures.astype(np.uint32), owners)
    )
    return _to_record_batch(buckets[order[starts]].tolist(), *bucketed_columns)


def _to_record_batch(
    buckets: list[int], signatures: list[np.ndarray], owners: list[np.ndarray]
) -> pa.RecordBatch:
    packed = (
        [values.tobytes() for values in column] for column in (signatures, owners)
    )
    return pa.record_batch(
        [pa.array(buckets, pa.int32()), *packed],
        names=["bucket", "signatures", "owners"],
    )


def _filter_shared_in_bucket(rows: pa.Table) -> pa.Table:
    bucket = rows["bucket"][0].as_py()
    packed_signatures, packed_owners = (
        b"".join(rows[name].to_pylist()) for name in ("signatures", "owners")
    )
    owners = np.frombuffer(packed_owners, np.int64)
    if bucket < 0:
        return pa.table(
            {"owner": owners, "signature": np.frombuffer(packed_signatures, np.int64)}
        )
    return _filter_shared_signatures(
        np.frombuffer(packed_signatures, np.uint32).astype(np.int64) | bucket << 32,
        owners,
    )


def _filter_shared_signatures(signatures: np.ndarray, owners: np.ndarray) -> pa.Table:
    is_duplicate = _is_duplicated(signatures)
    postings = pa.table(
        {"owner": owners[is_duplicate], "signature": signatures[is_duplicate]}
    )
    distinct = postings.group_by(postings.column_names, use_threads=False).aggregate([])
    return distinct.filter(
        _is_duplicated(distinct["signature"].to_numpy())
        & (distinct["owner"].to_numpy() != _NO_OWNER)
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
