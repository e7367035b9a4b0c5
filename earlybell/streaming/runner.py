"""Helpers for writing streams to tables with exactly-once semantics.

Each job processes all available files and then stops. When restarted with the same output folder,
it resumes from its checkpoint. Records may arrive days late or be dated years ahead, and none may
be dropped, so no stream uses a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from earlybell.storage.keyed_table import KeyedTable


def run_available_now(folder: str, writers: Mapping[str, DataStreamWriter]) -> None:
    """Run the named streaming queries concurrently until they have processed all available data."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{folder}/checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def foreach_labeled_batch(
    stream: DataFrame, process_batch: Callable[[str, DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch, with a label that is stable across replays."""
    return stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
    )


def create_upsert_writer(
    table: KeyedTable,
    aggregated_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Create a writer that upserts the updated rows of a streaming aggregation into ``table``."""

    def upsert_batch(label: str, batch_df: DataFrame) -> None:
        if table.has_applied(label):
            # Spark updates its state store only when a batch is consumed, so evaluate replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(label, transform(batch_df))

    return foreach_labeled_batch(aggregated_df, upsert_batch).outputMode("update")


def create_append_writer(path: str, stream: DataFrame) -> DataStreamWriter:
    """Create a writer that appends a stream to a Parquet table."""
    return stream.writeStream.format("parquet").option("path", path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication does no partial aggregation before its shuffle. Rows are therefore deduplicated
    per input partition first, so that a heavily duplicated key does not skew a single task.
    """
    partially_deduplicated_df = stream.withColumn(
        "_source", spark_partition_id()
    ).dropDuplicates([*keys, "_source"])
    return partially_deduplicated_df.drop("_source").dropDuplicates(list(keys))
