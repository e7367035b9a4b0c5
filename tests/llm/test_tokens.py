"""Tests for word-by-word tokenization, compared with encoding whole texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import pre_tokenizers

from earlybell.llm.tokens import Vocabulary
from earlybell.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, as_ids, prose, tokenizer_file

TEXT_FRAGMENTS = [
    *"   \n\n\t\r.,!'#<1aZéÿ\xa0\x85\u2003\u3000\u0301\x1cİΣ你🎉",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def assert_matches_reference_tokenizer(vocabulary):
    rng = random.Random(8)
    tokenizer = vocabulary.tokenizer()
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    for texts in (EDGE_CASE_TEXTS[1:], random_texts, [""]):
        expected = [
            encoded.ids + [7]
            for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert (
            list(map(as_ids, vocabulary.encode(pa.array(texts)).to_pylist()))
            == expected
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_token_ids_match_reference_tokenizer(name, specials_as_text):
    assert_matches_reference_tokenizer(
        Vocabulary.load(tokenizer_file(name), 7, specials_as_text)
    )


def test_prefix_space_tokenizer_falls_back_to_whole_text_encoding():
    tokenizer = Vocabulary.load(tokenizer_file("byte_bpe_50k.json"), 7).tokenizer()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_tokenizer(Vocabulary(tokenizer.to_str(), 7))


@pytest.mark.parametrize(("capacity", "encodes_again"), [(100, True), (100_000, False)])
def test_word_is_reencoded_only_after_cache_overflow(capacity, encodes_again):
    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return words.cast(pa.large_binary())

    cache_misses = []
    cache = WordCache(lambda data: np.equal(data, ord(" ")), encode_as_bytes, capacity)
    for text in map(prose, [1, 2, 1, 3]):
        assert cache.encode(pa.array(["", text])).to_pylist() == [b"", text.encode()]
    assert (len(cache_misses) > len(set(cache_misses))) == encodes_again
