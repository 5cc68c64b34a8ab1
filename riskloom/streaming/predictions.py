"""Streaming evaluation metrics for the predictions logged by training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.metrics import CANDIDATE, confusion_totals, with_outcomes
from riskloom.sources.inputs import FOLD_PREDICTIONS_SCHEMA, read_labels
from riskloom.sources.tables import increment_totals, read_table
from riskloom.streaming.feeds import Feed


def follow_prediction_metrics(
    spark: SparkSession, feed: Feed, label_path: str, output_path: str
) -> list[StreamingQuery]:
    """Incrementally update each candidate's confusion matrix counts and total loss.

    Labels are joined within each micro-batch, where skewed ids can be detected and salted.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_outcomes(
            batch_df, read_labels(batch_df.sparkSession, label_path)
        )
        increment_totals(
            confusion_totals(scored_df, [CANDIDATE]), output_path, [CANDIDATE], batch_id
        )

    return [
        feed.start(feed.read(spark, FOLD_PREDICTIONS_SCHEMA), output_path, write_batch)
    ]


def read_prediction_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Return each candidate's cumulative confusion matrix counts and mean ``log_loss``."""
    return (
        read_table(spark, path)
        .withColumn("log_loss", F.expr("loss / (tp + fp + fn + tn)"))
        .drop("loss")
    )
