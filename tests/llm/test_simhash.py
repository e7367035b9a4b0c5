"""Tests for SimHash fingerprints and near-duplicate groups, compared with an all-pairs search."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from earlybell.llm.covering_lsh import covering_masks, find_spanning_edges
from earlybell.llm.queries import near_copies
from earlybell.llm.simhash import drop_near_duplicates, find_near_copies, fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    prose,
    read_texts_by_id,
)
from tests.support import frame


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def find_pairs_within_radius(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_groups_match_all_pairs_reference(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    }
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert (
        sorted(row[:3] for row in near_copies(spark, corpus_dir).collect()) == expected
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_fingerprints_match_reference_for_other_shingle_sizes(width):
    for text in filter(None, EDGE_CASE_TEXTS):
        assert fingerprint(text.encode(), width) == reference_simhash(text, width)


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    for fixed_mask in (0, covering_masks(4)[0]):
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = np.fromiter(
            map(sum, combinations(free_bits, radius)), np.uint64
        ).view(np.int64)
        masks = covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


def test_recursive_covering_always_splits_bucket():
    for radius in range(6):
        assert not any(
            -1 << n_free_bits in covering_masks(radius, -1 << n_free_bits)
            for n_free_bits in range(radius + 1, 64)
        )


@pytest.mark.parametrize(("radius", "crowd_bits"), [(2, 13), (4, 20)])
def test_splitting_oversized_buckets_preserves_connected_components(
    crowded_spark, radius, crowd_bits
):
    rng = random.Random(3)
    dense_clusters = {
        -(2**63) + rng.getrandbits(crowd_bits) for _ in range(120)
    } | set(range(40))
    chain = {2**bits - 1 << 30 for bits in range(0, 33, radius)}
    fingerprints = {
        value: value
        for value in dense_clusters | chain | {rng.getrandbits(63) for _ in range(50)}
    }
    edges = find_spanning_edges(
        frame(crowded_spark, zip(fingerprints), "fingerprint bigint"), radius, 2**radius
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(crowded_spark):
    long_text, other_text = prose(1, 3_000), prose(2)
    rows = [
        (None, long_text),
        *((doc_id, f"{long_text} {doc_id % 3}") for doc_id in range(5, 60)),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(None, None), (None, " ")]
    corpus = documents(crowded_spark, rows)
    groups = to_multiset(
        find_near_copies(corpus).select("component_id", "group_size").collect()
    )
    assert groups == {(5, 56): 56, (5, 2): 2, (None, 2): 2}
    retained_rows = [
        (row.doc_id, (row.text or "").strip())
        for row in drop_near_duplicates(corpus).collect()
    ]
    assert to_multiset(retained_rows) == to_multiset(
        [(5, f"{long_text} 2"), (5, other_text), (None, "")]
    )
