"""Bucketed store of all streamed loans, optimized for looking up the histories of a few borrowers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.groups import salted_join
from riskloom.session import checkpointed
from riskloom.sources.outputs import Version, current_version, new_version

DEFAULT_BUCKETS = 32
MAX_PARTS_PER_BUCKET = 16

_BUCKET = "bucket"
_MAX_BROADCAST_ENTITIES = 1_000_000


def add_batch(
    batch_df: DataFrame, path: str, keys: Sequence[str], batch_id: int, n_buckets: int
) -> DataFrame:
    """Append a batch of loans, idempotently by ``batch_id``, and return the full history of each entity in it.

    Loans are hash-bucketed and sorted by ``keys``; ``n_buckets`` is fixed when the store is created.
    Each batch appends a part to the affected buckets, and only those are read. A bucket that reaches the part
    limit is compacted into the new part, which avoids rewriting the whole store.
    """
    spark = batch_df.sparkSession
    version = current_version(spark, path)
    n_buckets = n_buckets if version is None else version.facts["n_buckets"]
    bucket_col = (
        F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("string").alias(_BUCKET)
    )
    entities_df = checkpointed(batch_df.select(*keys).distinct())
    affected_buckets, n_entities, min_key, max_key = entities_df.agg(
        F.collect_set(bucket_col), F.count("*"), F.min(keys[0]), F.max(keys[0])
    ).first()

    def read_buckets(buckets: Iterable[str]) -> DataFrame:
        parts = _parts_by_bucket(current_version(spark, path))
        part_paths = [
            f"{path}/{part}/{_BUCKET}={bucket}"
            for bucket in buckets
            for part in parts[bucket]
        ]
        return (
            spark.read.schema(batch_df.schema).parquet(*part_paths)
            if part_paths
            else batch_df.limit(0)
        )

    if version is None or version.facts["batch_id"] < batch_id:
        old_parts = _parts_by_bucket(version)
        to_compact = {
            bucket
            for bucket in affected_buckets
            if len(old_parts.get(bucket, ())) >= MAX_PARTS_PER_BUCKET
        }
        retained_parts = {
            bucket: parts
            for bucket, parts in old_parts.items()
            if bucket not in to_compact
        }
        # Rebalance so that a bucket skewed by a hot key is split across several tasks.
        df = (
            batch_df.unionByName(read_buckets(to_compact))
            .withColumn(_BUCKET, bucket_col)
            .hint("rebalance", _BUCKET)
        )
        with new_version(
            spark,
            path,
            batch_id=batch_id,
            n_buckets=n_buckets,
            kept=retained_parts,
            written=affected_buckets,
        ) as version_dir:
            df.sortWithinPartitions(_BUCKET, *keys).write.parquet(
                version_dir, partitionBy=_BUCKET
            )

    # Parts are sorted, so the range filter can prune row groups, e.g. all older ones when ids increase over time.
    candidates_df = read_buckets(affected_buckets).where(
        F.col(keys[0]).between(min_key, max_key)
    )
    if n_entities <= _MAX_BROADCAST_ENTITIES:
        return candidates_df.join(F.broadcast(entities_df), list(keys), "left_semi")
    return salted_join(candidates_df, entities_df, keys, "left_semi")


def _parts_by_bucket(version: Version | None) -> dict[str, list[str]]:
    if version is None:
        return {}
    retained = version.facts["kept"]
    return retained | {
        bucket: [*retained.get(bucket, []), version.name]
        for bucket in version.facts["written"]
    }
