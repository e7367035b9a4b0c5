"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, get, size

from earlybell.llm import production
from earlybell.llm.compression_classifier import fit_compression_model, score_quality
from earlybell.llm.exact_dedup import find_exact_copies
from earlybell.llm.licences import scan_licences, standard_templates
from earlybell.llm.packing import pack_documents
from earlybell.llm.pseudonyms import pseudonymise
from earlybell.llm.quality_rules import (
    REPEATED_PHRASES,
    TOO_FEW_WORDS,
    apply_quality_rules,
)
from earlybell.llm.sentence_pieces import encode_pieces
from earlybell.llm.simhash import find_near_copies
from earlybell.llm.token_shards import read_token_shards, write_token_shards
from earlybell.llm.url_filters import apply_url_rules
from earlybell.operators.rows import create_literal_df
from earlybell.sources.tables import table_path
from earlybell.storage.workspace import resolve_output_folder

REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = {name: col(name) for name in REPORTED_MEASURES}
    base_failed = TOO_FEW_WORDS.rejects(measures) | REPEATED_PHRASES.rejects(measures)
    evaluated_df = apply_quality_rules(
        read_documents(spark, data_dir), report=REPORTED_MEASURES
    )
    return evaluated_df.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded_df = encode_pieces(
        read_documents(spark, data_dir), production.load_piece_model(tokenizer_dir)
    )
    return encoded_df.select("doc_id", "ids", "n_pieces", "round_trip")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with the same text, ignoring ASCII case."""
    return find_exact_copies(
        read_documents(spark, data_dir), production.EXACT_DEDUP_POLICY
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, plus the count and spans of the replacements."""
    pseudonymised_df = pseudonymise(
        read_documents(spark, data_dir), production.get_pseudonym_key(spark)
    )
    return pseudonymised_df.select(
        "doc_id", "text", size("pii_spans").alias("n_pii"), "pii_spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels from training."""
    documents = read_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels_df = spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", col("quality").alias("label")
    )
    scored_df = score_quality(
        documents,
        fit_compression_model(documents, labels_df.filter(~held_out)),
        production.QUALITY_THRESHOLD,
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, length and checksum."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_shards(
        read_documents(spark, data_dir),
        production.load_shard_vocabulary(tokenizer_dir),
        folder,
    )
    return read_token_shards(spark, folder).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash, and the smallest id and size of its near-duplicate group."""
    return find_near_copies(
        read_documents(spark, data_dir), production.NEAR_DEDUP_POLICY
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "group_size",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the rule applied to it, and whether it is allowed or blocked."""
    rules_df = create_literal_df(
        spark, production.URL_RULES, "verdict string, host string, path string"
    )
    evaluated_df = apply_url_rules(
        spark.read.parquet(table_path(data_dir, "pages")), rules_df
    )
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match (null if there is none) and its full list of matches."""
    scanned_df = scan_licences(read_documents(spark, data_dir), standard_templates())
    best_match_cols = (
        get("licences", 0)[field].alias(field)
        for field in ("licence", "family", "dice")
    )
    return scanned_df.select("doc_id", *best_match_cols, "licences")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return the position and checksum of each document piece."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir),
        production.load_packing_vocabulary(tokenizer_dir),
    )
    return with_checksums(pieces_df).drop("ids")


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
