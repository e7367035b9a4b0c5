"""Tests for sequence packing, compared with splitting one concatenated list of token IDs."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from earlybell.llm.packing import assemble_sequences, pack_documents
from earlybell.llm.production import load_packing_vocabulary
from earlybell.llm.queries import packed_pieces
from tests.llm.corpus import (
    as_ids,
    to_multiset,
    documents,
    prose,
    read_texts_by_id,
    tokenizer_file,
)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return [
        encoded.ids + [2]
        for encoded in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def test_pieces_match_token_stream_split_at_sequence_boundaries(
    crowded_spark, corpus_dir
):
    texts = read_texts_by_id(corpus_dir)
    expected = []
    stream_offset = 0
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        start = 0
        while piece := ids[start : start + 4_096 - stream_offset % 4_096]:
            checksum = zlib.crc32(np.array(piece, "<u4"))
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    checksum,
                    len(ids),
                    *divmod(stream_offset, 4_096),
                )
            )
            start = start + len(piece)
            stream_offset = stream_offset + len(piece)
    assert sorted(packed_pieces(crowded_spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("by_id", [True, False])
def test_documents_can_be_reconstructed_from_sequence_boundaries(crowded_spark, by_id):
    rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        *((i, prose(i, i)) for i in range(40)),
    ]
    pieces_df = pack_documents(
        documents(crowded_spark, rows).repartition(5),
        load_packing_vocabulary(),
        24,
        by_id,
    )
    sequences = (
        assemble_sequences(pieces_df, pad_id=9, sequence_length=24)
        .orderBy("sequence_id")
        .collect()
    )
    reconstructed = []
    assert [(row.sequence_id, row.n_tokens) for row in sequences[:-1]] == [
        (n, 24) for n in range(len(sequences) - 1)
    ]
    for sequence in sequences:
        for piece in sequence.boundaries:
            if piece.start == 0:
                reconstructed.append([piece.doc_id])
            reconstructed[-1] += as_ids(sequence.ids)[
                piece.offset : piece.offset + piece.length
            ]
    expected_ids = reference_token_ids(text or "" for _, text in rows)
    assert to_multiset(reconstructed) == to_multiset(
        [doc_id, *ids] for (doc_id, _), ids in zip(rows, expected_ids)
    )


@pytest.mark.parametrize(
    ("count", "ids"), [(3, [2, 2, 2, 9, 9, 9, 9, 9]), (4, [2, 2, 2, 2])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, ids):
    pieces_df = pack_documents(
        documents(spark, [(1, "")] * count),
        load_packing_vocabulary(),
        sequence_length=8,
    )
    assert (
        as_ids(assemble_sequences(pieces_df, pad_id=9, sequence_length=8).first().ids)
        == ids
    )
