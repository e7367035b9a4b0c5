"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from earlybell.storage.workspace import materialize
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, to_multiset, prose
from tests.support import to_arrow_table, frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# The email address and date of birth are synthetic.
PII_TEXT = "Write to mira@example.com, born on 5 May 1990."
ROWS = [
    (1, prose(1), "en", "web", None),
    (1, prose(1), "en", "web", None),
    (2, None),
    (3, "too short"),
    (4, "buy now " * 100),
    (5, prose(5)),
    (6, prose(5).lower()),
    (7, prose(7, 4_000)),
    (8, prose(7, 4_000) + " The end."),
    (9, f"{prose(9)} {PII_TEXT}", None, None, 0),
    (None, prose(10, 30_000)),
]
RETAINED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, 5, 6, 7, 8, 9, None],
    "exact_dedup": [1, 6, 7, 8, 9, None],
    "near_dedup": [1, 6, 7, 9, None],
    "pseudonyms": [1, 6, 7, 9, None],
}


def test_each_stage_takes_effect_and_preserves_all_columns(spark, tmp_path):
    docs_df = input_df = frame(spark, ROWS, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clutter"))
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        retained_rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and all(
            set(row[5:]) == {"clutter"} for row in retained_rows
        )
        assert to_multiset([row.doc_id] for row in retained_rows) == to_multiset(
            zip(RETAINED_IDS_BY_STAGE[name])
        )

    [changed_row] = set(retained_rows) - set(input_df.collect())
    assert changed_row.doc_id == 9 and changed_row.n_chars == len(changed_row.text)
    assert (
        changed_row.text.startswith(prose(9))
        and "mira@" not in changed_row.text
        and "5 May 1990" not in changed_row.text
    )

    pq.write_table(
        to_arrow_table(ROWS[::-1], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(
        RETAINED_IDS_BY_STAGE["pseudonyms"]
    )
    assert to_multiset(
        corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == to_multiset(pieces)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(to_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
