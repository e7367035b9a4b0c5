"""Matching of 64-bit fingerprints within a small Hamming distance, with no false negatives.

Covering locality-sensitive hashing (Pagh, Locality-sensitive Hashing without False Negatives, SODA 2016)
assigns each fingerprint to one bucket per mask. The masks are built so that any set of ``radius`` bits is
cleared by at least one of them, so two fingerprints within the radius always collide in some bucket.

Oversized buckets are not sent to a single task. They are split recursively on the free bits (those not set in
their mask), roughly halving the free bits each time. A bucket with ``n`` free bits holds at most ``2**n`` fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, pmod, xxhash64

from earlybell.llm.joins import with_join_hint
from earlybell.llm.shipping import ship_library
from earlybell.operators.rows import union_by_name
from earlybell.storage.workspace import materialize

BUCKET_LIMIT = 4_096

# The number of masks doubles with every bit of radius.
MAX_RADIUS = 8

# Bucket sizes are estimated by sampling about this many fingerprints per full bucket. This only affects partitioning:
# a bucket of twice the limit goes undetected with probability below 10**-9, and even then no edges are lost.
_PROBES_PER_BUCKET = 64

_BUCKET = ["visible", "mask"]


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed masks that all include ``fixed_mask``, such that any ``radius`` other bits are cleared by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits. The mask for a vector ``v`` sets the bits
    whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` is orthogonal to them all.
    """
    # Order unit vectors first, then other odd-weight vectors, so every mask sets some free bits even when few remain.
    vectors = sorted(
        range(1, 2 ** (radius + 1)),
        key=lambda vector: (vector.bit_count() % 2 == 0, vector.bit_count()),
    )
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    masks = {
        fixed_mask % 2**64
        | sum(
            1 << bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within Hamming distance ``radius``.

    ``fingerprints`` must be materialized, with distinct values in a long column ``fingerprint``. Each bucket
    yields fewer edges than it has members.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"radius must be from 0 to {MAX_RADIUS}, and bucket_limit at least 2 ** radius"
        )
    ship_library(fingerprints.sparkSession)
    stride = max(1, bucket_limit // max(_PROBES_PER_BUCKET, 2**radius))
    masks = lit(covering_masks(radius)).cast("array<long>")
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    finalized = []
    while True:
        entries = entries.withColumn("visible", expr("fingerprint & mask"))
        sample_counts = (
            entries.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
            .groupBy(*_BUCKET)
            .count()
        )
        oversized = materialize(
            sample_counts.filter(col("count") * stride > bucket_limit).select(*_BUCKET)
        )
        if oversized.isEmpty():
            return _find_bucket_edges(union_by_name([*finalized, entries]), radius)
        oversized = with_join_hint(oversized)
        finalized.append(entries.join(oversized, _BUCKET, "left_anti"))
        entries = materialize(
            _split_buckets(entries.join(oversized, _BUCKET, "left_semi"), radius)
        )


def _split_buckets(entries: DataFrame, radius: int) -> DataFrame:
    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            covering_masks(radius, mask) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    masks = arrow_udf(refine_masks, "array<long>")("mask")
    return entries.select("fingerprint", explode(masks).alias("mask")).distinct()


def _find_bucket_edges(entries: DataFrame, radius: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, bucket_ids in _iter_complete_buckets(batches):
            roots = _label_components(values, bucket_ids, radius)
            is_non_root = roots != np.arange(len(values))
            yield pa.record_batch(
                {
                    "fingerprint": values[is_non_root],
                    "linked_to": values[roots[is_non_root]],
                }
            )

    bucket_keys = [expr("fingerprint & mask"), "mask"]
    sorted_entries = (
        entries.select("fingerprint", "mask")
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys)
    )
    return sorted_entries.mapInArrow(generate_edges, "fingerprint long, linked_to long")


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and their bucket ids, buffering each batch's last bucket since it may continue in the next."""
    values = masks = np.empty(0, np.int64)
    for batch in batches:
        values = np.append(values, batch["fingerprint"])
        masks = np.append(masks, batch["mask"])
        bucket_ids = np.cumsum(
            np.append(0, (np.diff(values & masks) != 0) | (np.diff(masks) != 0))
        )
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield values[:last_bucket_start], bucket_ids[:last_bucket_start]
        values = values[last_bucket_start:]
        masks = masks[last_bucket_start:]
    yield values, np.zeros(len(values), np.int64)


def _label_components(
    values: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component, linking same-bucket pairs within ``radius``."""
    bits = values.view(np.uint64)
    roots = np.arange(len(values))
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, side="right") - roots - 1
    )
    indices = np.flatnonzero(remaining_in_bucket)
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            endpoint_roots = roots[matches], roots[matches + offset]
            roots[np.maximum(*endpoint_roots)] = np.minimum(*endpoint_roots)
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    return roots
