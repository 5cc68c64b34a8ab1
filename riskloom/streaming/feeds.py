"""Streaming file sources and helpers for running queries on them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from riskloom.functions.columns import (
    array_literal,
    array_of,
    alias_expressions,
    quoted,
    without_codegen,
)
from riskloom.sources.parquet import with_widest_integers
from riskloom.sources.tables import has_batch, upsert_rows

# Default value, by type, for a column missing from a file. Each is far outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-8765432109876543211L",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01.987654Z'",
    "array<double>": "ARRAY(-8.765432109876543E211D)",
}


@dataclass(frozen=True)
class Feed:
    """A landing directory that receives fully written Parquet files, directly or in subdirectories.

    Attributes:
        interval: Trigger interval, such as ``"1 minute"``. If None, the query processes all
            available files and then stops.
        max_bytes_per_batch: Micro-batch size limit. Remaining files are deferred to later batches, never dropped.
    """

    path: str
    interval: str | None = None
    max_bytes_per_batch: int = 64 * 2**30

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Return a streaming DataFrame with the given schema. Source integers may have any width.

        A file missing a declared column fails its micro-batch. By default, Spark would read that column as null.
        """
        expected_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        column_types = {
            field.name: field.dataType
            for field in with_widest_integers(expected_schema)
        }
        fields_with_defaults = [
            StructField(
                name,
                dtype,
                metadata={
                    "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS.get(
                        dtype.simpleString(), "NULL"
                    )
                },
            )
            for name, dtype in column_types.items()
        ]
        # By default, Spark skips files modified more than a week before the newest file.
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.max_bytes_per_batch,
            maxFileAge="36500d",
        )
        return _fail_on_missing_columns(
            reader.schema(StructType(fields_with_defaults)).parquet(self.path)
        ).to(expected_schema)

    def start(
        self,
        stream_df: DataFrame,
        table_path: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

        The checkpoint is stored under the table directory to keep the two in sync. Restarting with
        the same path resumes where the previous run stopped.
        """
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{table_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def start_upserts(
        self, aggregated_df: DataFrame, table_path: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Materialize a streaming aggregation as a table by upserting each micro-batch's updated rows."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if has_batch(batch_df.sparkSession, table_path, batch_id):
                # Spark only commits a batch's state if the batch is evaluated, even on replay.
                batch_df.write.format("noop").mode("append").save()
            else:
                upsert_rows(batch_df, table_path, keys, batch_id)

        return self.start(aggregated_df, table_path, upsert_batch)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _fail_on_missing_columns(df: DataFrame) -> DataFrame:
    for dtype, sentinel in _MISSING_COLUMN_SENTINELS.items():
        if columns := [name for name, column_type in df.dtypes if column_type == dtype]:
            sentinel_position = F.array_position(
                array_of(columns), F.expr(without_codegen(sentinel))
            ).cast("int")
            missing_column = F.get(
                array_literal(columns, "string"), sentinel_position - 1
            )
            # The optimizer infers no constraints from a predicate containing input_file_name. Otherwise, a
            # predicate over this many columns would produce one constraint per combination of aliases.
            message = F.format_string(
                "%s lacks the column %s", F.input_file_name(), missing_column
            )
            df = df.where(F.assert_true(sentinel_position == 0, message).isNull())
    # The no-op cast strips the sentinel defaults from the column metadata so they do not propagate to output tables.
    return df.selectExpr(
        *alias_expressions(
            (f"{quoted(name)}::{dtype}", name) for name, dtype in df.dtypes
        )
    )
