"""Find and remove near-duplicate documents using SimHash fingerprints (Charikar, STOC 2002).

Text is scanned once to compute fingerprints, which are deduplicated before the similarity search.
Documents are grouped by the connected components of the graph that links similar fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count
from xxhash import xxh64_intdigest

from earlybell.llm.batches import map_slices
from earlybell.llm.columns import text_or_empty
from earlybell.llm.covering_lsh import BUCKET_LIMIT, find_spanning_edges
from earlybell.llm.joins import document_key, join_lookup, deduplicate_by_min_key
from earlybell.operators.components import find_connected_components
from earlybell.storage.workspace import materialize

HASH_SEED = 42

# Long text is split into words in 256 KiB chunks, each extended to end on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


@dataclass(frozen=True)
class NearDedupPolicy:
    """Fingerprints use shingles of ``shingle_words`` words and match at a Hamming distance of up to ``max_distance``.

    ``bucket_limit`` is the size threshold at which a bucket is split before its members are compared. It does
    not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_limit: int = BUCKET_LIMIT

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")


def find_near_copies(
    documents: DataFrame, nearness: NearDedupPolicy = NearDedupPolicy()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``group_size``.

    ``component_id`` is the smallest id in the document's group, and is null only if no member has an id.
    Text with no words, including null, has fingerprint 0 and is matched like any other. Sharing an id does not
    link rows, and duplicate rows are preserved. Long text is fingerprinted in full, other columns are ignored
    regardless of their names, and empty input produces empty output.
    """
    grouped_df = _group_near_duplicates(documents, nearness)
    stats_df = grouped_df.groupBy("group").agg(
        F.min("key.id").alias("component_id"), count("*").alias("group_size")
    )
    labelled_df = join_lookup(
        grouped_df,
        materialize(stats_df.filter("group_size > 1")),
        "group",
        "left",
        spread_by="key",
    )
    return labelled_df.selectExpr(
        "key.id AS doc_id",
        "fingerprint",
        "coalesce(component_id, key.id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def drop_near_duplicates(
    documents: DataFrame, nearness: NearDedupPolicy = NearDedupPolicy()
) -> DataFrame:
    """Keep exactly one row per ``find_near_copies`` group, the one with the smallest id. Columns are unchanged."""
    return deduplicate_by_min_key(
        documents, _group_near_duplicates(documents, nearness)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 text. A bit is 1 if it is set in the XXH64 of over half the shingles."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view(np.uint64).item()


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield arrays of shingle hashes, after lowercasing ASCII letters and splitting on ASCII whitespace.

    Text with at least one word but fewer than ``shingle_words`` is hashed as a single shingle.
    """
    words: list[bytes] = []
    n_words = 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + chunk_words, n_words + len(chunk_words)
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    if 0 < n_words < shingle_words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def _group_near_duplicates(
    documents: DataFrame, nearness: NearDedupPolicy
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``group`` (the smallest fingerprint in its component)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        unsigned = [
            fingerprint(text, nearness.shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.array(unsigned, np.uint64).view(np.int64))

    fingerprint_col = map_slices(
        compute_fingerprints, text_or_empty().cast("binary"), "long"
    )
    hashed_df = materialize(
        documents.select(
            document_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )
    distinct_df = materialize(hashed_df.select("fingerprint").distinct())
    roots_df = find_connected_components(
        find_spanning_edges(distinct_df, nearness.max_distance, nearness.bucket_limit)
    )
    joined_df = join_lookup(
        hashed_df,
        roots_df.toDF("fingerprint", "root"),
        "fingerprint",
        "left",
        spread_by="key",
    )
    return materialize(
        joined_df.select(
            "key", "fingerprint", coalesce("root", "fingerprint").alias("group")
        )
    )
