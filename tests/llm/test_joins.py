"""Tests for joining deduplication results back to documents, including results too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import create_map, lit

from earlybell.llm.exact_dedup import drop_exact_duplicates
from earlybell.llm.joins import BROADCAST_ROWS_SETTING
from earlybell.llm.simhash import drop_near_duplicates
from tests.llm.corpus import prose
from tests.support import frame

DUPLICATE_DOCUMENTS = [(doc_id, prose(doc_id // 2)) for doc_id in range(20)]


def documents_with_limit(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, broadcast_limit)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    return frame(session, DUPLICATE_DOCUMENTS, "doc_id bigint, text string")


@pytest.mark.parametrize(
    ("limit", "join"),
    [(20, "BroadcastHashJoin"), (5, "ShuffledHashJoin"), (4, "SortMergeJoin")],
)
def test_row_count_selects_join_strategy_without_changing_result(
    spark, capsys, limit, join
):
    deduplicated_df = drop_exact_duplicates(documents_with_limit(spark, limit))
    deduplicated_df.explain()
    assert set(re.findall(r"\w+Join\b", capsys.readouterr().out)) == {join}
    assert sorted(deduplicated_df.collect()) == DUPLICATE_DOCUMENTS[::2]


def test_near_dedup_uses_one_broadcast_join_without_shuffling_text(spark, capsys):
    deduplicated_df = drop_near_duplicates(documents_with_limit(spark, 20))
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"\w+Join\b", plan) == ["BroadcastHashJoin"]
        and "hashpartitioning" not in plan
    )
    assert sorted(deduplicated_df.collect()) == DUPLICATE_DOCUMENTS[::2]


def test_duplicated_canonical_row_is_kept_once_with_all_columns(spark):
    docs_df = documents_with_limit(spark, 5).withColumn(
        "copies", create_map(lit(1), "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df.filter("doc_id < 7")))
    assert sorted(deduplicated_df.collect()) == [
        (doc_id, text, {1: doc_id}) for doc_id, text in DUPLICATE_DOCUMENTS[::2]
    ]
