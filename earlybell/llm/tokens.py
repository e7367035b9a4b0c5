"""Encode documents as token ids using a vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from tokenizers import AddedToken, Tokenizer

from earlybell.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    slices,
    valid_text,
)
from earlybell.llm.word_cache import ID_TYPE, WordCache

# Limit the text per call, since the tokenizer uses several hundred bytes of memory per token.
_CALL_BYTES = 64 << 10

# Uncached words are batched this many per input string, separated by a Unicode noncharacter with its own token id.
_WORDS_PER_TEXT, _SEPARATOR = 32, "\uffff"

_PUNCTUATION = ".,;:!?#$%&*"
_IS_LETTER, _IS_PUNCTUATION, _IS_GAP = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (ascii_letters, _PUNCTUATION, " \n")
)

# Covers every type of word boundary. If per-word encoding changes its result, fall back to encoding whole texts.
_PROBE_TEXT = "".join(
    f"One of  the{mark}word{mark} it's 12 345{mark}\nÜnï\ncöde\n\n  x\t y 你好 ! "
    for mark in _PUNCTUATION
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialised with each task, and the end-of-document token id.

    The tokenizer adds no special tokens. A special token that appears literally in the text is mapped to its id,
    or encoded as ordinary text if ``specials_as_text`` is set.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls, path: str | Path, end_id: int, specials_as_text: bool = False
    ) -> Vocabulary:
        """Load a ``tokenizer.json`` file. Executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_as_text)

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.specials_as_text
        return tokenizer

    def largest_id(self) -> int:
        """Return the largest possible token id, including the end id."""
        return max(self.end_id, *self.tokenizer().get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text and append the end id, returning byte strings of little-endian unsigned 32-bit integers."""
        end_bytes = np.array(self.end_id, ID_TYPE).tobytes()
        ids = _Encoder(self).encode(texts)
        return pc.binary_join_element_wise(
            ids, pa.scalar(end_bytes, ids.type), pa.scalar(b"", ids.type)
        )

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield the ``doc_id`` values and token ids of a partition's documents, in order, one slice at a time."""
        for batch in batches:
            for rows in slices(batch["text"]):
                yield batch["doc_id"][rows], self.encode(batch["text"][rows])


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that ``Vocabulary.encode_batches`` expects."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), valid_text().alias("text")
    )


def sort_by_id(documents: DataFrame) -> DataFrame:
    """Range-partition and sort by id, nulls first. A text hash breaks ties so that task retries see the same order."""
    sort_keys = ["doc_id", xxhash64("text")]
    return documents.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word.

    Boundaries fall before a space or line feed that follows a visible character, after a single line feed,
    and between a letter and punctuation.
    """
    positions = np.flatnonzero((_IS_GAP | _IS_PUNCTUATION)[data])
    next_byte, current, prev1, prev2, prev3 = (
        data.take(positions - lag, mode="clip") for lag in range(-1, 4)
    )
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    starts = np.zeros(len(data), bool)
    starts[positions] = np.where(_IS_GAP[current], follows_visible, _IS_LETTER[prev1])
    starts[
        positions[(current == ord("\n")) & follows_visible & _IS_LETTER[next_byte]] + 1
    ] = True
    return starts


@lru_cache(maxsize=1)
class _Encoder:
    """Text encoder, built once per Python worker so that its word cache is reused across tasks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._plain = vocabulary.tokenizer()
        self._separating = vocabulary.tokenizer()
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        cache = WordCache(_word_starts, self._encode_words)
        self.encode = cache.encode if self._agrees_with(cache) else self._encode_whole

    def _agrees_with(self, cache: WordCache) -> bool:
        pre_tokenizer = self._plain.pre_tokenizer
        added_tokens = self._plain.get_added_tokens_decoder().values()
        if pre_tokenizer is None:
            return False
        words = (
            cache.split(pa.array([_PROBE_TEXT]))[0].cast(pa.large_string()).to_pylist()
        )
        per_word_splits = [
            part for word in words for part, _ in pre_tokenizer.pre_tokenize_str(word)
        ]
        probes = pa.array(
            [
                _PROBE_TEXT,
                *(f"a {token.content} b.{token.content}\nc" for token in added_tokens),
            ]
        )
        splits_match = per_word_splits == [
            part for part, _ in pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)
        ]
        return splits_match and cache.encode(probes) == self._encode_whole(probes)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encoded_slices = (
            _ids(self._plain, texts[rows].to_pylist())
            for rows in slices(texts, _CALL_BYTES)
        )
        return pa.concat_arrays(
            [to_binary_array(ids, offsets) for ids, offsets in encoded_slices]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._encode_joined(words[rows]) for rows in slices(words, _CALL_BYTES)]
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        if pc.any(pc.match_substring(words, _SEPARATOR)).as_py():
            return self._encode_whole(words)
        texts = [
            _SEPARATOR.join(batch) + _SEPARATOR
            for batch in batched(words.to_pylist(), _WORDS_PER_TEXT)
        ]
        ids, _ = _ids(self._separating, texts)
        word_ends = np.flatnonzero(ids == self._separating.token_to_id(_SEPARATOR))
        return to_binary_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
        np.fromiter(map(len, ids), int)
    )
