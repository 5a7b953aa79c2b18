"""Streaming sinks with exactly-once semantics, including across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fenceline.session import temporary_settings
from fenceline.sources.table import Table

# Per-id state grows with the input, so store it on disk in RocksDB and use changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Every state partition writes files in every micro-batch, so use few partitions for state keyed by channel, type or day.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, however late its duplicates arrive. There is no watermark to drop late rows.

    Streaming deduplication has no map-side step, so each Arrow record batch is deduplicated first.
    Otherwise all duplicates of a hot key would be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def append_to_files(
    stream: DataFrame, location: str, trigger_interval: str | None
) -> RunningStream:
    """Append to a Parquet table. Spark's file sink logs each micro-batch's files, so replays are idempotent."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").option("path", location)
    query = _start_query(
        spark, writer, location, trigger_interval, LARGE_STATE_SETTINGS
    )
    return RunningStream(
        query, lambda: spark.read.schema(stream.schema).parquet(location)
    )


def upsert_into_table(
    aggregated_df: DataFrame,
    location: str,
    keys: Sequence[str],
    trigger_interval: str | None,
    state_settings: Mapping[str, str],
) -> RunningStream:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each micro-batch.

    These rows contain full aggregate values rather than increments, so replays are idempotent.
    """
    table = Table(aggregated_df.sparkSession, location, keys)
    table.ensure_columns(aggregated_df.schema)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return RunningStream(
        _start_query(table.spark, writer, location, trigger_interval, state_settings),
        table.read,
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    trigger_interval: str | None,
    state_settings: Mapping[str, str],
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` or, if unset, processes all available input and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session settings when it starts, so they only need to be set during startup.
    with temporary_settings(spark, state_settings):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{location}/_checkpoint")
            .start()
        )
