"""Parse and validate service replies. The same rules apply to live calls and the call log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    try_element_at,
    when,
)

from earlybell.catalog import job
from earlybell.drafting.protocol import ITEM_FIELDS
from earlybell.functions.numbers import total
from earlybell.sources.tables import CALLS, read_table

USAGE_COLUMNS = ("api_calls", "input_tokens", "output_tokens", "fallbacks")
ATTEMPT_COLUMNS = (
    "attempt",
    "error_kind",
    "stop_reason",
    "input_tokens",
    "output_tokens",
    "content",
)


def _from_json_sql(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"


def _tool_blocks_sql() -> str:
    is_tool_use = "get_json_object(content, '$[' || place || '].type') = 'tool_use'"
    return f"filter({_from_json_sql('content', 'array<string>')}, (block, place) -> {is_tool_use})"


def _block_students_sql(item_type: str) -> str:
    return (
        _from_json_sql("block", f"input struct<students: array<{item_type}>>")
        + ".input.students"
    )


def is_json() -> Column:
    """Return whether ``content`` is exactly one JSON value."""
    # The parser ignores trailing content. To detect it, append the reply's own hash, which the reply cannot
    # contain, and check that the hash parses as the second of exactly two array elements.
    values = _from_json_sql(
        """concat('[', content, ',"', sha2(content, 256), '"]')""", "array<string>"
    )
    return F.expr(f"slice({values}, 2, 2) <=> array(sha2(content, 256))")


def parse_reply_items() -> Column:
    """Parse the student list from the first tool_use block in ``content``; null if absent or not valid JSON."""
    item_type = f"struct<{', '.join(f'{name}: string' for name in ITEM_FIELDS)}>"
    # An array containing a non-object item still counts as parsed, but all of its items become null.
    items = f"coalesce({_block_students_sql(item_type)}, transform({_block_students_sql('string')}, other -> NULL::{item_type}))"
    return when(
        is_json(),
        F.expr(
            f"get(transform(slice({_tool_blocks_sql()}, 1, 1), block -> {items}), 0)"
        ),
    )


def extract_student_ids() -> Column:
    """Extract the ``student_id`` of every item across all tool_use blocks in ``content``."""
    items = f"flatten(array_compact(transform({_tool_blocks_sql()}, block -> {_block_students_sql('string')})))"
    return F.expr(
        f"transform({items}, item -> {_from_json_sql('item', 'student_id string')}.student_id)"
    )


def classify_batches(batches: DataFrame) -> DataFrame:
    """Add ``items``, ``outcome`` and ``USAGE_COLUMNS`` to batches.

    Each batch must have ``student_ids``, ``first_error`` and the ``ATTEMPT_COLUMNS`` of its final
    attempt. A parseable reply counts as an API call even if its items are incomplete.
    """
    should_parse = F.expr(
        "error_kind IS NULL AND NOT (attempt = 1 AND stop_reason <=> 'max_tokens')"
    )
    has_required_fields = " AND ".join(
        f"item.{name} IS NOT NULL" for name in ITEM_FIELDS
    )
    result_exprs = {
        "outcome": f"""CASE
            WHEN forall(items, item -> {has_required_fields}) THEN 'ok'
            WHEN first_error IS NULL THEN 'malformed_response'
            WHEN first_error IN ('timeout', 'rate_limit') THEN first_error
            ELSE 'max_retries_exceeded'
        END""",
        "api_calls": "INT(items IS NOT NULL)",
        "input_tokens": "IF(items IS NULL, 0, coalesce(input_tokens, 0))",
        "output_tokens": "IF(items IS NULL, 0, coalesce(output_tokens, 0))",
    }
    return (
        batches.withColumn("items", when(should_parse, parse_reply_items()))
        .withColumns({name: F.expr(expr) for name, expr in result_exprs.items()})
        .withColumn("fallbacks", F.expr("IF(outcome = 'ok', 0, size(student_ids))"))
    )


def batches_from_call_log(calls: DataFrame) -> DataFrame:
    """Build classified batches from a call log, deduplicating rows and dropping batches with no first attempt."""

    def attempt_struct(attempt: int, *columns: str) -> Column:
        return F.expr(
            f"first(struct({', '.join(columns)})) FILTER (WHERE attempt = {attempt})"
        )

    attempts_by_batch = calls.groupBy("batch_id").agg(
        attempt_struct(1, "campus_id", "called_at", "student_ids").alias("request"),
        attempt_struct(1, *ATTEMPT_COLUMNS).alias("initial"),
        attempt_struct(2, *ATTEMPT_COLUMNS).alias("repeat"),
    )
    return classify_batches(
        attempts_by_batch.filter("request IS NOT NULL")
        .withColumn(
            "deciding", F.expr("IF(initial.error_kind IS NULL, initial, repeat)")
        )
        .selectExpr(
            "batch_id", "request.*", "initial.error_kind AS first_error", "deciding.*"
        )
    )


def read_logged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call log from ``data_dir`` and return its classified batches."""
    return batches_from_call_log(read_table(spark, data_dir, CALLS))


def extract_student_answers(batches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per classified batch and requested student, with the ``outcome`` and last matching item.

    Items for other students are ignored, so a reply cannot affect a student who was not in the request.
    """
    matching_items = F.filter(
        "items", lambda item: item["student_id"] == col("student_id")
    )
    requested = batches.withColumn("student_id", explode(array_distinct("student_ids")))
    return requested.select(
        *keep,
        "student_id",
        "outcome",
        try_element_at(matching_items, lit(-1)).alias("answer"),
    )


def total_usage(batches: DataFrame) -> dict[str, int]:
    """Sum API calls, tokens and fallbacks across classified batches."""
    return (
        batches.agg(*(total(name).alias(name) for name in USAGE_COLUMNS))
        .first()
        .asDict()
    )


@job
def call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each logged batch's outcome, tokens and fallbacks from its recorded replies."""
    return read_logged_batches(spark, data_dir).select(
        "batch_id", "campus_id", "called_at", "outcome", *USAGE_COLUMNS
    )
