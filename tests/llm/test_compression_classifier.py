"""Tests for the compression classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earlybell.llm.compression_classifier import fit_compression_model, score_quality
from earlybell.llm.queries import quality_scores
from tests.llm.corpus import documents, prose
from tests.support import frame, read_table_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}


def test_held_out_documents_are_ranked_and_calibrated_well(scores, sample_dir):
    assert all(row.held_out == is_held_out(row.doc_id) for row in scores.values())
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    held_out_rows = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if is_held_out(row["doc_id"])
    ]
    y_true = np.array([row["quality"] == 1 for row in held_out_rows])
    y_score = np.array([scores[row["doc_id"]].score for row in held_out_rows])
    assert (y_score[y_true][:, None] > y_score[~y_true]).mean() > 0.9
    assert ((y_score >= 0.3) == y_true).mean() > 0.92
    assert ((y_score - y_true) ** 2).mean() < y_true.var() / 2


def test_held_out_labels_do_not_affect_scores(spark, scores, sample_dir, tmp_path):
    labels = read_table_rows(sample_dir, "labels")
    for row in labels:
        row["quality"] ^= is_held_out(row["doc_id"])
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_table_rows(sample_dir, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_edge_case_texts_and_labels_give_scores_between_0_and_1(spark, odd_corpus_dir):
    scored_rows = quality_scores(spark, odd_corpus_dir).collect()
    assert len(scored_rows) == len(
        read_table_rows(odd_corpus_dir, "documents")
    ) and all(0 <= row.score <= 1 for row in scored_rows)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0.5),
        ([(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (4, None), (None, 0), (99, 0)], 0.75),
    ],
)
def test_scores_are_constant_without_examples_of_both_classes(spark, labels, expected):
    corpus = documents(
        spark,
        [
            (None, None),
            (1, prose(1)),
            *((doc_id, prose(doc_id)) for doc_id in range(5)),
        ],
    )
    scored_df = score_quality(
        corpus, fit_compression_model(corpus, frame(spark, labels, LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 7)


def test_training_sample_respects_row_and_byte_limits(spark):
    corpus = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)])
    labels_df = frame(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    assert len(fit_compression_model(corpus, labels_df, sample_rows=3).good) == 30
    assert len(fit_compression_model(corpus, labels_df, sample_bytes=25).bad) == 20
