"""Helpers for starting streaming queries and resuming them from checkpoints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from zonepress.model.tables import Table
from zonepress.sources.store import Change, TableStore


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: maximum number of files per micro-batch, which limits the work redone after a failure.
        every: processing-time trigger interval, such as ``"1 minute"``, for a stream that runs indefinitely. By
            default the stream processes all available data and returns; the next run resumes from the checkpoint.
    """

    files_per_batch: int = 10_000
    every: str | None = None


def create_file_reader(spark: SparkSession, options: Pace) -> DataStreamReader:
    """Create a file stream reader that accepts late files.

    By default, Spark ignores files whose modification time is more than a week older than that of the latest file.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=options.files_per_batch, maxFileAge="36500d"
    )


def read_stream(
    spark: SparkSession, source: str, table: Table, options: Pace
) -> DataFrame:
    """Read ``<source>/<table>.parquet`` as a stream. The braces make the path a glob, so it can be a single file."""
    return (
        create_file_reader(spark, options)
        .schema(table.schema)
        .parquet(f"{source}/{{{table.name}}}.parquet")
    )


def run_stream(writer: DataStreamWriter, root: str, name: str, options: Pace) -> None:
    """Run a streaming query until it terminates, checkpointing under ``root`` alongside its output."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_aggregate(
    aggregate_df: DataFrame,
    output_mode: str,
    make_change: Callable[..., Change],
    store: TableStore,
    table: Table,
    options: Pace,
) -> DataFrame:
    """Commit each micro-batch of a streaming aggregate to a stored table, and return the table.

    Batches contain totals rather than increments, so the write is idempotent if Spark replays one after a failure.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        store.commit(make_change(batch_df, table))

    run_stream(
        aggregate_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        store.root,
        table.name,
        options,
    )
    return store.read(table)
