"""Health monitoring for the drafting service, based on its streaming call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)

from earlybell.catalog import job
from earlybell.functions.dates import MINUTE_MICROS, utc_hour
from earlybell.sources.tables import CALLS, stream_table
from earlybell.storage.keyed_table import KeyedTable
from earlybell.storage.workspace import resolve_output_folder
from earlybell.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    create_upsert_writer,
)

RETRY_WITHIN_MINUTES = 10

_HEALTH_SCHEMA = """
    hour_start timestamp, attempts bigint, timeouts bigint, rate_limits bigint, other_errors bigint,
    truncated bigint, outage boolean
"""
_RETRY_SCHEMA = "batch_id bigint, first_error string, failed_at timestamp, retried_at timestamp, status string"


def compute_hourly_health(calls: DataFrame) -> DataFrame:
    """Count attempts and errors per UTC hour, flagging an outage when most attempts fail."""
    error = col("error_kind")
    attempts = calls.select(
        "batch_id",
        "attempt",
        utc_hour("called_at").alias("hour_start"),
        error,
        "stop_reason",
    )
    return (
        deduplicate_stream(attempts, ["batch_id", "attempt"])
        .groupBy("hour_start")
        .agg(
            count("*").alias("attempts"),
            count_if(error == "timeout").alias("timeouts"),
            count_if(error == "rate_limit").alias("rate_limits"),
            count_if(~error.isin("timeout", "rate_limit")).alias("other_errors"),
            count_if(col("stop_reason") == "max_tokens").alias("truncated"),
            (2 * count(error) > count("*")).alias("outage"),
        )
    )


def pair_attempts(calls: DataFrame) -> DataFrame:
    """Pair each batch's first attempt with its retry. An attempt that has not arrived is null.

    A stream-stream outer join would need a watermark and would hold back the most recent failures. An
    aggregation emits a failure immediately and updates it whenever the retry arrives.
    """

    def get_attempt(attempt_number: int) -> Column:
        return F.max(
            when(col("attempt") == attempt_number, struct("called_at", "error_kind"))
        )

    return calls.groupBy("batch_id").agg(
        get_attempt(1).alias("first"), get_attempt(2).alias("repeat")
    )


def retry_statuses(pairs: DataFrame) -> DataFrame:
    """For each batch whose first attempt failed, report whether it was retried in time and the outcome."""
    delay_micros = unix_micros("repeat.called_at") - unix_micros("first.called_at")
    retried_in_time = delay_micros.between(0, RETRY_WITHIN_MINUTES * MINUTE_MICROS)
    retry_outcome = when(isnull("repeat.error_kind"), "answered").otherwise(
        "failed_again"
    )
    return pairs.filter(isnotnull("first.error_kind")).select(
        "batch_id",
        col("first.error_kind").alias("first_error"),
        col("first.called_at").alias("failed_at"),
        when(retried_in_time, col("repeat.called_at")).alias("retried_at"),
        when(retried_in_time, retry_outcome).otherwise("no_retry").alias("status"),
    )


@job
def stream_call_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor the drafting service for errors and outages by hour."""
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(spark, f"{folder}/call_health", _HEALTH_SCHEMA, ["hour_start"])
    calls = stream_table(spark, data_dir, CALLS, files_per_batch)
    run_available_now(
        folder,
        {"call_health": create_upsert_writer(table, compute_hourly_health(calls))},
    )
    return table.read()


@job
def stream_retry_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each failed request with its retry and flag those not retried in time."""
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(spark, f"{folder}/retry_pairs", _RETRY_SCHEMA, ["batch_id"])
    calls = stream_table(spark, data_dir, CALLS, files_per_batch)
    # A successful first attempt can never be part of a pair, so keep it out of the state store.
    pairs = pair_attempts(calls.filter((col("attempt") == 2) | isnotnull("error_kind")))
    run_available_now(
        folder, {"retry_pairs": create_upsert_writer(table, pairs, retry_statuses)}
    )
    return table.read()
