"""Tests for SentencePiece encoding and decoding, compared with the ``sentencepiece`` library."""

import random

import pytest
from sentencepiece import sentencepiece_model_pb2

from earlybell.llm.piece_model import SentencePieceModel
from earlybell.llm.queries import piece_encodings
from earlybell.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_texts_by_id,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def bpe():
    return SentencePieceModel.load(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def unigram(bpe, tmp_path_factory):
    """Build a unigram model from the BPE pieces with random scores, no byte fallback and extra whitespace removal."""
    model = sentencepiece_model_pb2.ModelProto.FromString(bpe.serialised)
    rng = random.Random(5)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randrange(64, 1_024) / 64
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return SentencePieceModel.load(path)


def test_corpus_token_ids_match_sentencepiece(spark, corpus_dir, bpe):
    texts = read_texts_by_id(corpus_dir)
    processor = bpe.processor()
    expected = [
        (doc_id, ids, len(ids), "▁" not in text)
        for (doc_id, text), ids in zip(
            texts.items(), processor.encode(list(texts.values()))
        )
    ]
    assert sorted(piece_encodings(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_encoding_random_texts_matches_sentencepiece(crowded_spark, request, kind):
    model = request.getfixturevalue(kind)
    rng = random.Random(6)
    fragments = [
        " ",
        " " * 9,
        "a",
        "a",
        "e",
        "the",
        "ing",
        "=",
        "--",
        ".",
        "\n",
        "é",
        "я",
        "你",
        "🎉",
        "\U000f0000",
        "\0",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)),
    ]
    encoded = (
        encode_pieces(documents(crowded_spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.ids for row in encoded] == model.processor().encode(
        [text or "" for text in texts]
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_decoding_random_ids_matches_sentencepiece(crowded_spark, request, kind):
    model = request.getfixturevalue(kind)
    rng = random.Random(7)
    processor = model.processor()
    common_ids = [0, 1, 2, *map(processor.piece_to_id, ["▁", "▁the", "ing"])] * 30
    id_lists = [
        rng.choices([*range(400), *common_ids], k=rng.randrange(6))
        for _ in range(2_000)
    ]
    decoded = decode_pieces(
        crowded_spark.createDataFrame(zip(id_lists), "ids array<int>"), model
    ).collect()
    assert [row.text for row in decoded] == [
        processor.decode(row.ids) for row in decoded
    ]


def test_null_and_out_of_range_ids_decode_without_error(spark, bpe):
    rows = [(None, "old"), ([None, 272, None], "old"), ([-1, 2**40], "old")]
    ids_df = spark.createDataFrame(rows, "ids array<long>, text string")
    assert [row.text for row in decode_pieces(ids_df, bpe).collect()] == [
        "",
        "the",
        " ⁇  ⁇ ",
    ]


def test_rejects_model_with_user_defined_pieces(bpe, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(bpe.serialised)
    model.pieces[300].type = model.SentencePiece.USER_DEFINED
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="not a plain"):
        SentencePieceModel.load(tmp_path / "other.model")
