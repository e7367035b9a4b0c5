"""Contract tests for all corpus operators: empty tables, edge-case rows, extra columns and query plans."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import col, create_map, lit

from earlybell.llm import production
from earlybell.llm.compression_classifier import CompressionModel, score_quality
from earlybell.llm.exact_dedup import find_exact_copies
from earlybell.llm.licences import scan_licences, standard_templates
from earlybell.llm.packing import pack_documents
from earlybell.llm.pseudonyms import pseudonymise
from earlybell.llm.quality_rules import apply_quality_rules
from earlybell.llm.queries import exact_copies, quality_verdicts, url_verdicts
from earlybell.llm.sentence_pieces import encode_pieces
from earlybell.llm.simhash import find_near_copies
from earlybell.llm.token_shards import read_token_shards, write_token_shards
from earlybell.session import shared_folder
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, prose


def through_shards(corpus):
    output_dir = f"{shared_folder(corpus.sparkSession)}/{uuid4().hex}"
    write_token_shards(corpus, production.load_shard_vocabulary(), output_dir)
    return read_token_shards(corpus.sparkSession, output_dir)


ROW_WISE_OPERATORS = {
    "rules": lambda corpus: apply_quality_rules(corpus, report=["n_words"]).withColumn(
        "rejected_by", col("kept")
    ),
    "pieces": lambda corpus: encode_pieces(corpus, production.load_piece_model()),
    "pseudonyms": lambda corpus: pseudonymise(corpus, b"a key made up for the tests"),
    "classifier": lambda corpus: score_quality(
        corpus, CompressionModel(prose(1).encode(), b"", slope=5)
    ),
    "licences": lambda corpus: scan_licences(corpus, standard_templates()),
}
OPERATORS = ROW_WISE_OPERATORS | {
    "exact": find_exact_copies,
    "near": find_near_copies,
    "shards": through_shards,
    "packing": lambda corpus: pack_documents(
        corpus, production.load_packing_vocabulary()
    ),
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_extra_columns_and_empty_tables(spark, name):
    docs_df = documents(
        spark,
        [
            (None, prose(1)),
            (None, None),
            (1, ""),
            (2, prose(2)),
            (2, prose(2)),
            (2, "a@b.co"),
        ],
    )
    # The last text is deliberately invalid UTF-8.
    base_df = docs_df.union(spark.sql("SELECT 3L, STRING(X'61FF20C3')"))
    extra_columns_df = base_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, create_map(lit(1), lit("clutter")))
    )
    expected_df = OPERATORS[name](base_df)
    empty_df = OPERATORS[name](documents(spark, []))
    actual = OPERATORS[name](extra_columns_df).select(*expected_df.columns).collect()
    assert len(actual) == 7 and sorted(actual, key=str) == sorted(
        expected_df.collect(), key=str
    )
    assert empty_df.dtypes == expected_df.dtypes and not empty_df.collect()


@pytest.mark.parametrize("name", ROW_WISE_OPERATORS)
def test_row_wise_operators_do_not_shuffle(spark, name):
    assert "Exchange" not in get_executed_plan(
        ROW_WISE_OPERATORS[name](
            spark.range(3).selectExpr("id AS doc_id", "STRING(id) AS text")
        )
    )


@pytest.mark.parametrize("query", [quality_verdicts, exact_copies, url_verdicts])
def test_native_queries_use_no_python_udfs_and_only_equi_joins(
    spark, odd_corpus_dir, query
):
    plan = get_executed_plan(query(spark, odd_corpus_dir))
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
