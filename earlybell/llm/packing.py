"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens.

The first pass tokenises each document and materializes it with its offset within its partition. A prefix sum
over the partition totals converts these to global offsets, and the second pass splits the token stream into
sequences. Only the last sequence can be short, and no task needs tokens from another task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from earlybell.llm.batches import flatten_bytes
from earlybell.llm.joins import with_join_hint
from earlybell.llm.shipping import ship_library
from earlybell.llm.tokens import Vocabulary, select_id_and_text, sort_by_id
from earlybell.llm.word_cache import ID_TYPE
from earlybell.operators.ordering import exclusive_running_sum
from earlybell.storage.workspace import materialize

SEQUENCE_LENGTH = 4_096


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    order_by_id: bool = True,
) -> DataFrame:
    """Split documents at sequence boundaries and return one record per segment.

    Each record has ``doc_id``, the segment's ``start`` within the document, its ``length``, the document's
    ``doc_tokens``, the segment's ``sequence_id`` and ``offset``, and its token ``ids`` as little-endian unsigned
    32-bit integers. A null or empty text produces only the end token, long texts span multiple sequences, and
    duplicate rows are each packed. Other columns are ignored regardless of name; empty input returns no rows.

    Documents are ordered by id, nulls first, with ties broken by text hash, so the result is independent of the
    cluster. If ``order_by_id`` is false, they are packed in read order, which avoids the only shuffle of the text.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    texts = select_id_and_text(documents)
    tokens = materialize(
        _tokenise(sort_by_id(texts) if order_by_id else texts, vocabulary),
        compression="zstd",
    )
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = materialize(
        totals.select("part", exclusive_running_sum("total", [], "part").alias("base"))
    )

    width, size = ID_TYPE.itemsize, sequence_length
    return (
        tokens.join(with_join_hint(partition_offsets), "part")
        .selectExpr("doc_id", "doc_tokens", "ids", "base + local_offset AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {size}, (first + doc_tokens - 1) DIV {size})) AS sequence_id",
        )
        .selectExpr("*", f"greatest(sequence_id * {size} - first, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {size} - first, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {size} AS offset",
            f"substring(ids, INT(start * {width} + 1), INT(length * {width})) AS ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` (excluding padding), ``boundaries`` and ``ids``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    segment_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment_struct)).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        greatest("n_tokens", lit(sequence_length))
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _tokenise(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for doc_ids, ids in vocabulary.encode_batches(batches):
            offsets = batch_offset + flatten_bytes(ids)[1] // ID_TYPE.itemsize
            batch_offset = offsets[-1]
            columns = [doc_ids, np.diff(offsets), offsets[:-1], ids.cast(pa.binary())]
            yield pa.record_batch(
                columns, names=["doc_id", "doc_tokens", "local_offset", "ids"]
            )

    ship_library(texts.sparkSession)
    tokens = texts.mapInArrow(
        tokenise_partition,
        "doc_id long, doc_tokens long, local_offset long, ids binary",
    )
    return tokens.withColumn("part", spark_partition_id())
