"""Tests for reading and writing seekable token shards."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from earlybell.llm.queries import stored_tokens
from earlybell.llm.shard_format import CorruptShardError, ShardReader, ShardWriter
from earlybell.llm.token_shards import read_token_shards, write_token_shards
from earlybell.llm.tokens import Vocabulary
from tests.llm.corpus import as_ids, documents, prose, read_texts_by_id, tokenizer_file

TOKEN_IDS_BY_DOC = {None: [5], 3: list(range(900)), 8: [65_535, 0]}


def reference_token_ids(texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [
        encoded.ids + [end_id]
        for encoded in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.fixture
def shard():
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=2)
    for doc_id, ids in TOKEN_IDS_BY_DOC.items():
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def test_shards_contain_every_document_in_order(spark, corpus_dir):
    texts = read_texts_by_id(corpus_dir)
    expected_ids = reference_token_ids(texts.values(), 0)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in expected_ids]
    expected = zip(
        texts,
        accumulate(map(len, expected_ids), initial=0),
        map(len, expected_ids),
        checksums,
    )
    assert sorted(stored_tokens(spark, corpus_dir).collect()) == list(expected)


def test_reading_by_doc_id_skips_unrelated_shards(crowded_spark, tmp_path):
    rows = [
        (None, "no id"),
        (0, None),
        (0, None),
        *((doc_id, prose(doc_id)) for doc_id in range(1, 60)),
    ]
    output_dir = tmp_path / "with space"
    vocabulary = Vocabulary.load(tokenizer_file("byte_bpe_50k.json"), end_id=70_000)
    corpus = documents(crowded_spark, rows[::-1])
    manifest = write_token_shards(
        corpus, vocabulary, str(output_dir), shard_bytes=2_000
    ).collect()
    all_rows = (
        read_token_shards(crowded_spark, str(output_dir)).orderBy("start").collect()
    )
    assert [row.doc_id for row in all_rows] == [doc_id for doc_id, _ in rows]
    assert [as_ids(row.ids) for row in all_rows] == reference_token_ids(
        [text or "" for _, text in rows], 70_000
    )

    unrelated_shards = [shard for shard in manifest if (shard.first_doc_id or 0) > 30]
    for shard in unrelated_shards:
        (output_dir / "shards" / shard.name).write_bytes(b"destroyed for the test")
    selected_rows = (
        read_token_shards(crowded_spark, str(output_dir), [30, 0, 999])
        .orderBy("start")
        .collect()
    )
    assert unrelated_shards and selected_rows == [
        row for row in all_rows if row.doc_id in (0, 30)
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(documents(crowded_spark, rows), vocabulary, str(output_dir))


def test_standard_zstd_reader_returns_raw_token_ids(shard):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(shard, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == sum(
        TOKEN_IDS_BY_DOC.values(), []
    )


def test_corruption_at_any_offset_is_detected_or_harmless(shard):
    n_detected = 0
    for offset in range(len(shard)):
        for corrupted in (
            shard[:offset],
            shard[:offset] + bytes([shard[offset] ^ 4]) + shard[offset + 1 :],
        ):
            try:
                reader = ShardReader(io.BytesIO(corrupted))
                actual = {
                    doc_id: reader.ids(row_index).tolist()
                    for row_index, doc_id in enumerate(reader.doc_ids.to_pylist())
                }
            except CorruptShardError:
                n_detected += 1
            else:
                assert actual == TOKEN_IDS_BY_DOC
    assert n_detected > 1.9 * len(shard)


def test_corrupt_frame_leaves_other_frames_readable(shard):
    reader = ShardReader(io.BytesIO(shard[:100] + bytes(50) + shard[150:]))
    assert reader.ids(2).tolist() == TOKEN_IDS_BY_DOC[8]
    with pytest.raises(CorruptShardError):
        reader.ids(1)
