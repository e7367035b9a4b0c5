"""Tests for finding and dropping exact duplicates."""

import pytest

from earlybell.llm.exact_dedup import (
    ExactDedupPolicy,
    drop_exact_duplicates,
    find_exact_copies,
)
from earlybell.llm.queries import exact_copies
from tests.llm.corpus import to_multiset, run_reference_query, documents
from tests.support import assert_same_rows


def test_exact_duplicates_match_reference_query(spark, corpus_dir):
    assert_same_rows(
        exact_copies(spark, corpus_dir), run_reference_query("exact_copies", corpus_dir)
    )


def test_groups_only_equal_texts_despite_hash_collisions_and_skew(crowded_spark):
    rows = [
        (doc_id, "common" if doc_id % 3 == 0 else f"text {doc_id % 700}")
        for doc_id in range(1_500)
    ]
    corpus = documents(crowded_spark, rows)
    policy = ExactDedupPolicy(hash_bits=8)
    ids_by_text = {
        text: [doc_id for doc_id, other_text in rows if other_text == text]
        for _, text in rows
    }
    expected = [
        (
            doc_id,
            ids_by_text[text][0],
            len(ids_by_text[text]),
            doc_id == ids_by_text[text][0],
        )
        for doc_id, text in rows
    ]
    assert (
        sorted(row[:4] for row in find_exact_copies(corpus, policy).collect())
        == expected
    )
    assert to_multiset(drop_exact_duplicates(corpus, policy).collect()) == to_multiset(
        (ids[0], text) for text, ids in ids_by_text.items()
    )


@pytest.mark.parametrize(
    ("keep", "winner"), [("smallest", -(2**63)), ("largest", 2**63 - 1)]
)
def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark, keep, winner):
    rows = [
        (None, "a"),
        (-(2**63), "a"),
        (2**63 - 1, "a"),
        (1, "b"),
        (1, "b"),
        (1, "c"),
        (None, "d"),
        (None, "d"),
    ]
    corpus = documents(spark, rows)
    policy = ExactDedupPolicy(keep=keep)
    actual = find_exact_copies(corpus, policy).collect()
    assert len(actual) == len(rows)
    expected_retained = [(winner, winner, 3), (1, 1, 2), (1, 1, 1), (None, None, 2)]
    assert to_multiset(row[:3] for row in actual if row.kept) == to_multiset(
        expected_retained
    )
    assert to_multiset(drop_exact_duplicates(corpus, policy).collect()) == to_multiset(
        [(winner, "a"), (1, "b"), (1, "c"), (None, "d")]
    )
