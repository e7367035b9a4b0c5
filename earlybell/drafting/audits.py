"""Content audits for accepted replies, since acceptance only validates their structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    when,
)

from earlybell.catalog import job
from earlybell.drafting.protocol import MESSAGE_WORD_LIMIT, SUMMARY_SENTENCES
from earlybell.drafting.replies import read_logged_batches

_SENTENCE_END = r"(?<![.!?])[.!?]++(?=[ \t\r\n]|\z)"
_WORD = r"[^ \t\r\n]+"


def _if_accepted(value: Column) -> Column:
    """Return ``value`` for accepted batches and null otherwise.

    Passing this to a generator function instead of filtering first keeps Spark from parsing each reply twice.
    """
    return when(col("outcome") == "ok", value)


def find_coverage_gaps(batches_df: DataFrame) -> DataFrame:
    """Return the omitted, unknown and duplicate student ids in each accepted batch's reply."""
    id_arrays = struct(
        array_distinct("student_ids").alias("asked"),
        sort_array("items.student_id").alias("returned"),
    )
    requested_ids = array_compact("asked")
    returned_ids = col("returned")
    duplicate_ids = F.filter(
        returned_ids,
        lambda student_id, index: student_id == get(returned_ids, index - 1),
    )
    gap_columns = {
        "omitted_ids": sort_array(array_except(requested_ids, returned_ids)),
        "unknown_ids": sort_array(array_except(returned_ids, requested_ids)),
        "repeated_ids": array_distinct(duplicate_ids),
    }
    return (
        batches_df.select("batch_id", inline(_if_accepted(array(id_arrays))))
        .withColumns(gap_columns)
        .select(
            "batch_id",
            size(requested_ids).alias("asked"),
            size(returned_ids).alias("item_count"),
            *gap_columns,
        )
        .withColumn("complete", size(concat(*gap_columns)) == 0)
    )


def check_draft_rules(batches_df: DataFrame) -> DataFrame:
    """Validate the summary and message of each item in an accepted batch against the rules in the prompt."""
    sentences = split("item.facilitator_summary", _SENTENCE_END)
    message = col("item.whatsapp_message")
    metrics_df = batches_df.select(
        "batch_id", posexplode(_if_accepted(col("items"))).alias("index", "item")
    ).select(
        "batch_id",
        (col("index") + 1).alias("item_no"),
        "item.student_id",
        size(F.filter(sentences, lambda sentence: sentence.rlike(_WORD))).alias(
            "summary_sentences"
        ),
        regexp_count(message, lit(_WORD)).alias("message_words"),
        message.rlike("(?i)risk score").alias("mentions_score"),
    )
    return metrics_df.withColumn(
        "passes",
        (col("summary_sentences") == SUMMARY_SENTENCES)
        & col("message_words").between(1, MESSAGE_WORD_LIMIT - 1)
        & ~col("mentions_score"),
    )


@job
def reply_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check accepted replies for omitted, duplicate or unknown students."""
    return find_coverage_gaps(read_logged_batches(spark, data_dir))


@job
def message_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that drafts have a two-sentence summary and a message under 100 words with no mention of risk scores."""
    return check_draft_rules(read_logged_batches(spark, data_dir))
