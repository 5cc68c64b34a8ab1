"""Streaming jobs that maintain tables from a feed of history files. Late data is never dropped.

Each job returns its active queries. Call ``read_table`` on the output path to get the current result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import all_not_null
from riskloom.models.risk_model import RiskModel
from riskloom.operators.packing import pack_features, unpack_features
from riskloom.operators.profiles import CELL_KEYS, count_profiles, recency_profiles
from riskloom.operators.splits import filter_labelled
from riskloom.schema import CREDIT, HISTORY_LENGTH, LABEL, HistorySpec
from riskloom.session import checkpointed
from riskloom.sources.inputs import history_schema, label_schema
from riskloom.sources.tables import increment_totals, upsert_rows
from riskloom.streaming.feeds import Feed
from riskloom.streaming.loan_store import DEFAULT_BUCKETS, add_batch


def follow_count_profiles(
    spark: SparkSession, feed: Feed, output_path: str, spec: HistorySpec = CREDIT
) -> list[StreamingQuery]:
    """Incrementally update count profiles. Counts are additive, so a micro-batch never rereads earlier rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint first: profiling scans its input several times, and each scan would decode and validate every file.
        loans_df = unpack_features(checkpointed(pack_features(batch_df, spec)), spec)
        increment_totals(
            count_profiles(loans_df, spec),
            output_path,
            [*spec.keys, *CELL_KEYS],
            batch_id,
            owner=spec.keys,
        )

    return [
        feed.start(feed.read(spark, history_schema(spec)), output_path, write_batch)
    ]


def follow_recency_profiles(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    spec: HistorySpec = CREDIT,
    n_buckets: int = DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Incrementally update recency profiles. Earlier loans are stored in ``n_buckets`` buckets; see ``add_batch``."""
    return _stream_full_histories(
        spark, feed, output_path, spec, partial(recency_profiles, spec=spec), n_buckets
    )


def stream_scores(
    spark: SparkSession,
    feed: Feed,
    model_path: str,
    output_path: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> list[StreamingQuery]:
    """Score applicants with a saved model, rescoring them whenever more of their loans arrive."""
    model = RiskModel.load(spark, model_path)
    spec = model.vocabulary.used_spec
    return _stream_full_histories(
        spark, feed, output_path, spec, model.score_histories, n_buckets
    )


def stream_trainable_borrowers(
    spark: SparkSession,
    history_feed: Feed,
    label_feed: Feed,
    output_path: str,
    spec: HistorySpec = CREDIT,
) -> list[StreamingQuery]:
    """Maintain a table of borrowers that have both a history and a label, regardless of arrival order.

    A stream-stream join would keep every loan in state. Aggregating the union keeps only one small
    state row per borrower and pre-aggregates hot keys before the shuffle.
    """
    loans_df = history_feed.read(
        spark, history_schema(spec.with_features([]))
    ).withColumn("is_loan", F.lit(True))
    labels_df = filter_labelled(
        label_feed.read(spark, label_schema(spec)).withColumnRenamed(spec.label, LABEL)
    )
    borrowers_df = (
        loans_df.unionByName(labels_df, allowMissingColumns=True)
        .where(all_not_null(spec.keys))
        .groupBy(*spec.keys)
        .agg(
            F.max(LABEL).alias(LABEL),
            F.count("is_loan").alias("n_rows"),
            F.coalesce(F.max(spec.position), F.lit(0)).alias(HISTORY_LENGTH),
        )
        .where(F.col(LABEL).isNotNull() & (F.col("n_rows") > 0))
    )
    return [history_feed.start_upserts(borrowers_df, output_path, spec.keys)]


def _stream_full_histories(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    spec: HistorySpec,
    transform: Callable[[DataFrame], DataFrame],
    n_buckets: int,
) -> list[StreamingQuery]:
    """Apply ``transform`` to the full history of every key in each micro-batch and upsert the result.

    A new loan changes the rounded weight of every earlier loan, so a running total is not sufficient. Rows
    are stored in a table rather than in per-key state, where a hot key would grow too large for one task.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_histories_df = add_batch(
            batch_df, f"{output_path}/loans", spec.keys, batch_id, n_buckets
        )
        upsert_rows(
            transform(
                unpack_features(
                    checkpointed(pack_features(affected_histories_df, spec)), spec
                )
            ),
            output_path,
            spec.keys,
            batch_id,
        )

    return [
        feed.start(
            feed.read(spark, history_schema(spec)).where(all_not_null(spec.keys)),
            output_path,
            upsert_batch,
        )
    ]
