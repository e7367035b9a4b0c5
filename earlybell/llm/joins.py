"""Helpers for joining results back to documents, avoiding a shuffle of the text where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, first, min_by, struct, xxhash64

from earlybell.llm.columns import text_or_empty
from earlybell.operators.skew import salted_join
from earlybell.storage.workspace import materialize

BROADCAST_ROWS_SETTING = "spark.earlybell.broadcastRows"

# Rows of a few ids and hashes take about 100 bytes each in a broadcast table.
DEFAULT_BROADCAST_ROWS = 500_000


def _max_hash_table_rows(df: DataFrame) -> int:
    """Return the maximum number of narrow, fixed-width rows a task may hold in a hash table."""
    return int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint the cheapest join strategy, by row count, for a materialized DataFrame with one narrow row per key.

    Small inputs are broadcast. Larger ones use a shuffle hash join if each partition is small, which avoids
    sorting the other side (often full texts). Otherwise fall back to a sort-merge join, which works at any size.
    """
    row_count = df.count()
    max_rows = _max_hash_table_rows(df)
    if row_count <= max_rows:
        return broadcast(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if row_count <= max_rows * num_partitions else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str, spread_by: str
) -> DataFrame:
    """Join a materialized lookup table with few rows per key. Broadcast it if small; otherwise salt skewed keys."""
    if lookup.count() <= _max_hash_table_rows(lookup):
        return df.join(broadcast(lookup), join_key, how)
    return salted_join(df, lookup, [join_key], how, spread_by=[spread_by])


def document_key() -> Column:
    """Return a composite key that distinguishes documents with duplicate or null ids and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_or_empty()).alias("text"),
    )


def get_duplicate_group_members(grouped: DataFrame) -> DataFrame:
    """Return one row for each key that belongs to a group with multiple rows.

    ``grouped`` is a materialized DataFrame with each document's ``key`` and ``group``.
    """
    return materialize(_filter_duplicate_groups(grouped).dropDuplicates(["key"]))


def _filter_duplicate_groups(grouped: DataFrame) -> DataFrame:
    duplicate_groups = materialize(
        grouped.groupBy("group").count().filter("count > 1").select("group")
    )
    return join_lookup(
        grouped.select("key", "group"),
        duplicate_groups,
        "group",
        "left_semi",
        spread_by="key",
    )


def _key_documents(documents: DataFrame) -> DataFrame:
    return documents.select(document_key().alias("key"), struct("*").alias("row"))


def deduplicate_by_min_key(documents: DataFrame, grouped: DataFrame) -> DataFrame:
    """Keep the document with the smallest key in each group.

    ``grouped`` is a materialized DataFrame with each document's ``key`` and ``group``. Selection uses only
    the keys, and a single scan of the documents drops the duplicates. A second scan is needed only when a
    selected key occurs more than once, to keep one of its rows.
    """
    members = materialize(
        _filter_duplicate_groups(grouped)
        .groupBy("key", "group")
        .agg(count("*").alias("copies"))
    )
    min_keys = (
        members.groupBy("group")
        .agg(F.min(struct("key", "copies")).alias("winner"))
        .select("winner.*")
    )
    flagged_keys = members.select("key").join(min_keys, "key", "left")
    excluded_keys = materialize(flagged_keys.filter("copies IS NULL OR copies > 1"))

    keyed_docs = _key_documents(documents)
    repeated_keys = excluded_keys.filter("copies > 1")
    deduplicated = keyed_docs.join(with_join_hint(excluded_keys), "key", "left_anti")
    if not repeated_keys.isEmpty():
        duplicates = keyed_docs.join(with_join_hint(repeated_keys), "key", "left_semi")
        deduplicated = deduplicated.union(duplicates.groupBy("key").agg(first("row")))
    return deduplicated.select("row.*")


def deduplicate_by_group(
    documents: DataFrame,
    members: DataFrame,
    order_by: Column,
    split_by: Sequence[Column] = (),
) -> DataFrame:
    """Keep the first document in each group according to ``order_by``, plus all ungrouped documents.

    ``members`` comes from ``get_duplicate_group_members``. Groups are subdivided by ``split_by``. Partial
    aggregation reduces each group to one row per task before the shuffle, so groups can be of any size.
    """
    members = with_join_hint(members)
    keyed_docs = _key_documents(documents)
    unique_docs = keyed_docs.join(members, "key", "left_anti").select("row.*")
    candidates = keyed_docs.join(members, "key").select(
        "group", "row", "row.doc_id", "row.text"
    )
    first_per_group = candidates.groupBy("group", *split_by).agg(
        min_by("row", order_by).alias("row")
    )
    return unique_docs.union(first_per_group.select("row.*"))
