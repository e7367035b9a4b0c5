"""Turn raw documents into packed training sequences: filter by quality, deduplicate, pseudonymise PII, and pack.

Every stage maps ``(spark, docs, sf_dir)`` to a DataFrame, and all but the last preserve the columns of ``docs``.
Each result is materialized as Parquet in the shared folder before the next stage reads it, so losing an executor
only requires recomputing the current stage.

Every stage treats null text as empty, processes long text without truncation, and returns no rows for empty input.
Deduplication prefers non-null ids. Extra columns pass through unchanged and never affect the result, regardless
of their names or null values.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from earlybell.llm import production
from earlybell.llm.exact_dedup import drop_exact_duplicates
from earlybell.llm.packing import pack_documents
from earlybell.llm.pseudonyms import pseudonymise
from earlybell.llm.quality_rules import drop_rejected
from earlybell.llm.queries import read_documents, with_checksums
from earlybell.llm.simhash import drop_near_duplicates
from earlybell.storage.workspace import materialize, materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicate rows pass or fail together."""
    return drop_rejected(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep exactly one row per group, the one with the largest id."""
    return drop_exact_duplicates(docs, production.EXACT_DEDUP_POLICY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per connected component of SimHash near-duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs, production.NEAR_DEDUP_POLICY)


def pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, keeping every row. Recompute ``n_chars`` where the text changes."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    pseudonymised_df = pseudonymise(nested_df, production.get_pseudonym_key(spark))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(size("pii_spans") > 0, text_length).otherwise(col("row.n_chars")),
        )
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its sequence position. Duplicates are kept."""
    return with_checksums(pack_documents(docs, production.load_packing_vocabulary()))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pseudonyms", pseudonyms),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``. Only the final result is kept in storage."""
    docs, (*cleaning_stages, (_, final_stage)) = read_documents(spark, sf_dir), STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
