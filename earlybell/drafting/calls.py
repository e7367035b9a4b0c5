"""Call the drafting service from the executors, persisting replies to avoid paying twice for a request."""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    sha2,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from earlybell.catalog import job
from earlybell.drafting import language_model, protocol
from earlybell.drafting.batches import REQUEST_FIELDS, build_requests
from earlybell.drafting.protocol import Exchange, Service, ask
from earlybell.drafting.replies import (
    USAGE_COLUMNS,
    classify_batches,
    extract_student_answers,
    total_usage,
)
from earlybell.drafting.templates import (
    DRAFT_COLUMNS,
    Templates,
    read_templates,
    with_service_drafts,
    with_template_drafts,
)
from earlybell.scoring.risk import is_at_risk, read_scored_students
from earlybell.settings import (
    COURSE_SETTINGS,
    REQUESTS_PER_WAVE,
    InvalidSettings,
    Settings,
)
from earlybell.storage import files
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table

logger = logging.getLogger(__name__)

# Pickle these two modules by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(protocol)
cloudpickle.register_pickle_by_value(language_model)

_REQUEST_SCHEMA = (
    "request_id string, campus_id string, batch_no bigint, student_ids array<string>"
)
_EXCHANGE_SCHEMA = (
    "first_error string, attempt int, error_kind string, content string, stop_reason string, "
    "input_tokens bigint, output_tokens bigint, pauses array<double>"
)


@dataclass(frozen=True)
class CallConfig:
    """Configuration for drafting calls: the service, the path of its replies table and the concurrency limit.

    If ``parallel_calls`` is unset, each cluster core makes one call at a time. Calls are I/O-bound,
    so ``parallel_calls`` may exceed the number of cores if the service is thread-safe.
    """

    service: Service
    replies_path: str
    parallel_calls: int | None = None
    wave_requests: int = REQUESTS_PER_WAVE

    @classmethod
    def for_run(
        cls,
        service: Service,
        output_dir: str,
        settings: Settings,
        parallel_calls: int | None = None,
    ) -> CallConfig:
        """Create a config that stores replies under ``output_dir``, in a separate table for each as-of date."""
        return cls(
            service,
            f"{output_dir}/service_replies/{settings.as_of}",
            parallel_calls,
            settings.wave_requests,
        )

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Return the classified batch for each request, calling the service only for those with no stored reply.

        Requests are sent in waves of about ``wave_requests``. Each wave is persisted before the next starts, so an
        interrupted job loses at most one wave. The result reads the stored replies, so reusing it makes no new calls.
        """
        request_id = sha2(to_json(struct("campus_id", "batch_no", "payload")), 256)
        requests_df = materialize(requests_df.withColumn("request_id", request_id))
        pending_df = requests_df
        if files.exists(requests_df.sparkSession, self.replies_path):
            pending_df = materialize(
                requests_df.join(self._stored(requests_df), "request_id", "left_anti")
            )

        for wave_df in split_into_waves(pending_df, self.wave_requests):
            self._called(wave_df).write.mode("append").parquet(self.replies_path)
        return self._stored(requests_df).join(requests_df, "request_id", "left_semi")

    def _stored(self, requests_df: DataFrame) -> DataFrame:
        spark = requests_df.sparkSession
        paths = [self.replies_path] if files.exists(spark, self.replies_path) else []
        return spark.read.schema(self._called(requests_df).schema).parquet(*paths)

    def _called(self, requests_df: DataFrame) -> DataFrame:
        service = self.service
        num_cores = requests_df.sparkSession.sparkContext.defaultParallelism
        max_concurrency = self.parallel_calls or num_cores
        num_partitions = min(max_concurrency, num_cores)
        threads_per_task = max(max_concurrency // num_cores, 1)

        def call_service(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(threads_per_task) as pool:
                for chunk in chunks:
                    request_columns = (
                        chunk["request_id"],
                        chunk["batch_no"],
                        chunk.pop("payload"),
                    )
                    exchanges_pdf = pd.DataFrame(
                        pool.map(partial(ask, service), *request_columns),
                        columns=Exchange._fields,
                    )
                    yield pd.concat([chunk, exchanges_pdf], axis="columns")

        return classify_batches(
            requests_df.select(
                "request_id", "campus_id", "batch_no", "student_ids", "payload"
            )
            .repartition(num_partitions, "request_id")
            .mapInPandas(call_service, f"{_REQUEST_SCHEMA}, {_EXCHANGE_SCHEMA}")
        )


def split_into_waves(requests_df: DataFrame, wave_size: int) -> Iterator[DataFrame]:
    """Hash-partition materialized requests into waves of about ``wave_size``. Each wave scans only its own partition."""
    num_waves = math.ceil(requests_df.count() / wave_size)
    waves_df = requests_df.withColumn(
        "wave", pmod(xxhash64("request_id"), lit(num_waves))
    )
    if num_waves > 1:
        waves_df = materialize(waves_df.repartition("wave"), partition_by=["wave"])
    return (waves_df.where(col("wave") == wave) for wave in range(num_waves))


def require_api_key(spark: SparkSession, service: Service | None) -> None:
    """Raise if the service's API key is not set on an executor. Only a boolean is sent to the driver, never the key."""
    env_var = getattr(service, "key_variable", None)

    def check_key_is_set(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (chunk.assign(id=bool(os.environ.get(env_var))) for chunk in chunks)

    if (
        env_var
        and not spark.range(1, numPartitions=1)
        .mapInPandas(check_key_is_set, "id boolean")
        .collect()[0]
        .id
    ):
        raise InvalidSettings(
            f"the drafting service needs a key in the executors' environment variable {env_var}"
        )


def offline_usage(scored_df: DataFrame) -> dict[str, int]:
    """Return usage metrics for a run with the service disabled: no calls or tokens, one fallback per at-risk student."""
    return dict.fromkeys(USAGE_COLUMNS, 0) | {
        "fallbacks": scored_df.where(is_at_risk()).count()
    }


def generate_drafts(
    scored_df: DataFrame,
    templates: Templates,
    settings: Settings,
    caller: CallConfig | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Generate drafts for at-risk students and return them with call, token and fallback counts.

    If ``caller`` is None, the service is not called and each at-risk student counts as one fallback.
    ``scored_df`` is read twice and should be materialized.
    """
    if caller is None:
        drafts_df = with_template_drafts(scored_df, templates)
        usage = offline_usage(scored_df)
    else:
        batches_df = caller.send(build_requests(scored_df, settings.batch_size))
        drafts_df = with_service_drafts(
            scored_df, extract_student_answers(batches_df), templates
        )
        usage = total_usage(batches_df)
        if usage["fallbacks"] and not usage["api_calls"]:
            logger.warning(
                "The drafting service answered no request; its errors are kept in %s",
                caller.replies_path,
            )
    logger.info("Drafting done: %s", usage)
    return drafts_df, usage


@job
def send_draft_requests(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Send every batch to a drafting service, persist the replies, and report each batch's outcome."""
    require_api_key(spark, service)
    caller = CallConfig.for_run(
        service, resolve_output_folder(spark, output_dir), settings
    )
    batches_df = caller.send(
        build_requests(
            read_scored_students(spark, data_dir, settings), settings.batch_size
        )
    )
    return batches_df.select(
        "campus_id",
        "batch_no",
        col("attempt").alias("attempts"),
        "outcome",
        when(col("outcome") == "ok", size("items")).otherwise(0).alias("answered"),
        "input_tokens",
        "output_tokens",
        "fallbacks",
    )


@job
def draft_with_service(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate drafts for every at-risk student with a service, falling back to templates on failure."""
    require_api_key(spark, service)
    return _run_drafting(
        spark,
        data_dir,
        settings,
        CallConfig.for_run(service, resolve_output_folder(spark, output_dir), settings),
    )


@job
def draft_with_retry_report(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write drafts using a service that may be overloaded, and report request counts and backoff delays per batch."""
    require_api_key(spark, service)
    output_path = resolve_output_folder(spark, output_dir)
    scored_df = _read_scored_for_drafting(spark, data_dir, settings)
    batches_df = CallConfig.for_run(service, output_path, settings).send(
        build_requests(scored_df, settings.batch_size)
    )
    drafts_df = with_service_drafts(
        scored_df.where(is_at_risk()),
        extract_student_answers(batches_df),
        read_templates(spark, data_dir),
    )
    save_table(
        drafts_df.select("student_id", "risk_level", *DRAFT_COLUMNS),
        f"{output_path}/drafts",
    )
    count_exprs = ("attempt + size(pauses) AS requests", "attempt AS attempts")
    return batches_df.selectExpr(
        "campus_id", "batch_no", *count_exprs, "outcome", "fallbacks", "pauses"
    )


@job
def draft_messages_offline(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Render the fallback templates for every at-risk student without calling the service."""
    return _run_drafting(spark, data_dir, settings, caller=None)


def _read_scored_for_drafting(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return materialize(
        read_scored_students(spark, data_dir, settings).select(
            "campus_id", "line_no", *REQUEST_FIELDS
        )
    )


def _run_drafting(
    spark: SparkSession, data_dir: str, settings: Settings, caller: CallConfig | None
) -> DataFrame:
    scored_df = _read_scored_for_drafting(spark, data_dir, settings)
    drafts_df, _ = generate_drafts(
        scored_df, read_templates(spark, data_dir), settings, caller
    )
    return drafts_df.select("student_id", "risk_level", *DRAFT_COLUMNS)
