"""Streaming jobs, backfilled from the stored tables.

Each table is replayed in several batches, and the job is stopped and resumed from its checkpoint
between them. Each query returns the final state of the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import array_of
from riskloom.operators.splits import FOLD
from riskloom.plans.features import build_vocabulary
from riskloom.queries.modelling import DEFAULT_MAX_TREES, TreeLimit, save_scoring_model
from riskloom.queries.warehouse import Warehouse
from riskloom.schema import CREDIT, FEATURES, FILE_NAME
from riskloom.sources.tables import read_table
from riskloom.streaming import histories, predictions, updates
from riskloom.streaming.replay import Replay, run_replays


def stream_count_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update borrowers' count profiles incrementally as history files arrive."""
    tables = Warehouse(spark, data_dir)
    replay = _replay_by_file(tables.history(with_file_name=True))
    path = tables.output("profiles")
    run_replays(
        lambda: histories.follow_count_profiles(spark, replay.feed, path), replay
    )
    return read_table(spark, path)


def stream_recency_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update applicants' recency profiles, reweighting earlier loans as new ones arrive."""
    tables = Warehouse(spark, data_dir)
    replay = _replay_by_file(tables.scoring_history(with_file_name=True))
    path = tables.output("profiles")
    run_replays(
        lambda: histories.follow_recency_profiles(spark, replay.feed, path), replay
    )
    return read_table(spark, path)


def stream_score_histories(
    spark: SparkSession, data_dir: str, max_trees: TreeLimit = DEFAULT_MAX_TREES
) -> DataFrame:
    """Score applicants with a saved model, updating the scores as history files arrive."""
    tables = Warehouse(spark, data_dir)
    replay = _replay_by_file(tables.scoring_history(with_file_name=True))
    path = tables.output("scores")
    model_path = save_scoring_model(tables, max_trees)
    run_replays(
        lambda: histories.stream_scores(spark, replay.feed, model_path, path), replay
    )
    return read_table(spark, path)


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the history and label streams, and return the borrowers eligible for training."""
    tables = Warehouse(spark, data_dir)
    history_replay = _replay_by_file(
        tables.history(with_file_name=True).select(FILE_NAME, "id", "rn")
    )
    label_replay = Replay(tables.labels(), arrival=F.xxhash64("id"))
    path = tables.output("borrowers")
    feeds = history_replay.feed, label_replay.feed
    run_replays(
        lambda: histories.stream_trainable_borrowers(spark, *feeds, path),
        history_replay,
        label_replay,
    )
    return read_table(spark, path)


def stream_history_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each loan from an update stream with late and duplicate records."""
    tables = Warehouse(spark, data_dir)
    replay = _replay_by_received_at(tables.updates())
    path = tables.output("loans")
    quarantine_path = tables.output("quarantine")
    run_replays(
        lambda: updates.stream_latest_loans(spark, replay.feed, path, quarantine_path),
        replay,
    )
    return (
        read_table(spark, path)
        .withColumn(FEATURES, array_of(CREDIT.features))
        .drop(*CREDIT.features)
    )


def stream_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of feature values in the update stream that are not in the training vocabulary."""
    tables = Warehouse(spark, data_dir)
    replay = _replay_by_received_at(tables.updates())
    path = tables.output("unseen")
    vocab_path = tables.output("vocabulary")
    build_vocabulary(spark, tables.path("credit_history"), vocab_path)
    run_replays(
        lambda: updates.follow_unseen_categories(spark, replay.feed, vocab_path, path),
        replay,
    )
    return read_table(spark, path)


def stream_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each candidate's confusion matrix and log loss as predictions arrive fold by fold."""
    tables = Warehouse(spark, data_dir)
    replay = Replay(tables.predictions(), arrival=F.col(FOLD))
    labels_path = tables.path("credit_target")
    path = tables.output("metrics")
    run_replays(
        lambda: predictions.follow_prediction_metrics(
            spark, replay.feed, labels_path, path
        ),
        replay,
    )
    return predictions.read_prediction_metrics(spark, path)


def _replay_by_file(history_df: DataFrame) -> Replay:
    return Replay(history_df, arrival=F.xxhash64(FILE_NAME))


def _replay_by_received_at(updates_df: DataFrame) -> Replay:
    return Replay(updates_df, arrival=F.unix_seconds("received_at"))
