"""Streaming tables built from the feed of new and corrected loans.

Updates may be duplicated and arrive weeks late, so there is no watermark and the state store retains
update ids indefinitely. Run these jobs with the RocksDB provider, as configured by ``build_session``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import all_not_null, array_literal, array_of, utc_date
from riskloom.operators.packing import pack_features, unpack_features
from riskloom.operators.profiles import CELL_KEYS
from riskloom.operators.updates import loan_key, names_a_loan, newest_versions
from riskloom.schema import CREDIT, HistorySpec
from riskloom.sources.inputs import update_schema
from riskloom.sources.matrices import load_vocabulary
from riskloom.sources.tables import append_rows
from riskloom.streaming.feeds import Feed

_N_SALTS = 256


def stream_latest_loans(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    quarantine_path: str,
    spec: HistorySpec = CREDIT,
) -> list[StreamingQuery]:
    """Upsert the latest version of each loan. A late-arriving older version only increments ``n_versions``."""
    updates_df = feed.read(spark, update_schema(spec))
    valid_df = _deduplicate_stream(
        pack_features(updates_df.where(names_a_loan(spec)), spec), "update_id"
    )

    def quarantine_batch(rejected_df: DataFrame, batch_id: int) -> None:
        append_rows(rejected_df, quarantine_path, batch_id)

    return [
        feed.start_upserts(
            unpack_features(newest_versions(valid_df, spec), spec),
            output_path,
            loan_key(spec),
        ),
        feed.start(
            updates_df.where(~names_a_loan(spec)), quarantine_path, quarantine_batch
        ),
    ]


def follow_unseen_categories(
    spark: SparkSession, feed: Feed, vocabulary_path: str, output_path: str
) -> list[StreamingQuery]:
    """Count updates with categories missing from the training vocabulary, per UTC report date."""
    vocabulary = load_vocabulary(spark, vocabulary_path)
    spec = vocabulary.spec
    feature_index, category = map(F.col, CELL_KEYS)
    known_categories = (
        [term.category for term in vocabulary.terms if term.feature == name]
        for name in spec.features
    )

    # Filter out known categories before deduplicating, so only the rare unseen ones enter the state store.
    unseen_df = (
        feed.read(spark, update_schema(spec))
        .where(all_not_null([*spec.keys, "reported_at"]))
        .select(
            "update_id",
            "received_at",
            utc_date(F.col("reported_at")).alias("report_day"),
            F.posexplode(array_of(spec.features)).alias(*CELL_KEYS),
        )
        .where(
            ~F.array_contains(
                array_literal(known_categories, "array<int>")[feature_index], category
            )
        )
        .withColumn("feature", array_literal(spec.features, "string")[feature_index])
    )
    daily_counts_df = (
        _deduplicate_stream(unseen_df, "update_id", "feature")
        .groupBy("report_day", *CELL_KEYS)
        .agg(
            F.count("*").alias("n_updates"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    return [
        feed.start_upserts(daily_counts_df, output_path, ["report_day", *CELL_KEYS])
    ]


def _deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``.

    Streaming deduplication has no map-side combine, so a salted pass runs first to reduce heavily
    duplicated keys, whose rows would otherwise all be shuffled to a single task.
    """
    salted_df = stream_df.withColumn("salt", F.spark_partition_id() % _N_SALTS)
    return (
        salted_df.dropDuplicates([*keys, "salt"])
        .drop("salt")
        .dropDuplicates(list(keys))
    )
