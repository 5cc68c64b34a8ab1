"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.session import scratch_folder
from riskloom.sources import filesystem
from riskloom.streaming.feeds import Feed, await_all

N_REPLAY_BATCHES = 3


class Replay:
    """Split a table into batches and deliver them, unmodified, to a feed one at a time.

    Batches are ordered by ascending ``arrival``, a numeric expression; rows with equal values share a batch.
    """

    def __init__(
        self, df: DataFrame, arrival: Column, n_batches: int = N_REPLAY_BATCHES
    ) -> None:
        self._spark = df.sparkSession
        scratch_dir = scratch_folder(self._spark)
        self._waiting = f"{scratch_dir}/waiting"
        self.feed = Feed(f"{scratch_dir}/feed")

        arrival_time = F.coalesce(arrival.cast("double"), F.lit(0.0))
        probabilities = [i / n_batches for i in range(1, n_batches)]
        boundaries = (
            df.select(arrival_time.alias("moment"))
            .distinct()
            .approxQuantile("moment", probabilities, 0.01)
        )
        batch_index = sum(
            ((arrival_time > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            self._waiting
        )

        filesystem.make_folder(self._spark, self.feed.path)
        staged_names = filesystem.list_names(self._spark, self._waiting)
        self._pending = [
            index for index in range(n_batches) if f"delivery={index}" in staged_names
        ]
        if not self._pending:
            # Stage one batch even for an empty table, so that the job publishes an empty result.
            df.write.parquet(f"{self._waiting}/delivery=0")
            self._pending = [0]

    def deliver_next(self) -> bool:
        """Move the next batch into the feed. Return False if no batches were pending."""
        if not self._pending:
            return False
        index = self._pending.pop(0)
        filesystem.move(
            self._spark,
            f"{self._waiting}/delivery={index}",
            f"{self.feed.path}/delivery-{index}",
        )
        return True


def run_replays(
    start_queries: Callable[[], Iterable[StreamingQuery]], *replays: Replay
) -> None:
    """After each round of batches, restart the job from its checkpoint and wait for it to process them."""
    while sum(replay.deliver_next() for replay in replays) > 0:
        await_all(start_queries())
