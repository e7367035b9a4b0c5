"""Batched Viterbi segmentation of words into subword pieces.

Words of equal length are stacked into a matrix and processed together. Substring hashes are looked up in the
sorted piece hashes, and at each position one vectorised argmax selects the best final piece for every word.

For a unigram model, the best segmentation has the highest total score. BPE scores only encode merge order,
so summing them would produce token sequences the model never saw. The BPE segmentation is instead the one in
which every adjacent pair, encoded on its own, yields those same two pieces (Berglund and van der Merwe,
Formalizing BPE Tokenization, 2023). For BPE, the same search therefore scores transitions as valid or invalid.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earlybell.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets
from earlybell.llm.word_cache import ID_TYPE

# Sentinel for "no piece". Arrays indexed by piece ID have a trailing padding row, which this index selects.
NONE = -1

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_CHARACTERS = 200_000
_PAIR_CACHE_SIZE = 1_000_003


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class _SortedKeyIndex:
    """Maps integer keys to piece IDs using vectorised binary search."""

    def __init__(self, keys: np.ndarray, pieces: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = np.pad(keys[order], (0, 1))
        self._pieces = np.append(pieces[order], NONE).astype(np.int32)

    def probe(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[indices] == keys, self._pieces[indices], NONE)


class Segmenter:
    """Segments words with a unigram or BPE model. ``pieces`` maps text to ID; ``scores`` has one entry per ID.

    Out-of-vocabulary characters fall back to UTF-8 bytes, or to ``unknown_id`` if ``byte_ids`` is empty.
    """

    def __init__(
        self,
        pieces: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        byte_ids: np.ndarray,
        is_bpe: bool,
    ) -> None:
        self._unknown_id = unknown_id
        self._byte_ids = byte_ids
        self._longest = max(map(len, pieces))
        self._spellings = np.zeros((len(scores) + 1, self._longest), np.uint32)
        self._tables = []
        for size in range(1, self._longest + 1):
            piece_texts = [piece for piece in pieces if len(piece) == size]
            ids = np.array([pieces[piece] for piece in piece_texts], int)
            code_points = _to_code_points("".join(piece_texts))
            self._spellings[ids, :size] = code_points.reshape(-1, size)
            hashes = (
                code_points.reshape(-1, size)
                @ _HASH_BASE ** np.arange(size, dtype=np.uint64)[::-1]
            )
            self._tables.append(_SortedKeyIndex(hashes, ids))

        self._neighbours = _BpePairValidator(pieces, scores) if is_bpe else None
        self._scores = np.append(
            np.where(self._neighbours.whole, 0, -np.inf) if is_bpe else scores, -np.inf
        )
        # Apply the same unknown-character penalty as SentencePiece.
        self._scores[unknown_id] = (
            0 if is_bpe else scores[list(pieces.values())].min() - 10
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as a byte string. Words must be non-empty."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = _to_code_points(flatten_bytes(words)[0].tobytes().decode())
        offsets = lengths_to_offsets(lengths)
        order = np.argsort(lengths, kind="stable")
        encoded = []
        for length_group in np.split(
            order, np.flatnonzero(np.diff(lengths[order])) + 1
        ):
            length = lengths[length_group[0]]
            batch_size = max(1, _MAX_MATRIX_CHARACTERS // length)
            for batch_indices in np.split(
                length_group, range(batch_size, len(length_group), batch_size)
            ):
                matrix = code_points[
                    offsets[batch_indices] + np.arange(length)[:, None]
                ]
                encoded.append(
                    self._spell_out(matrix.T, self._best_cuts(self._lattice(matrix)).T)
                )
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Build a lattice of piece IDs, indexed by [end, -size, word], from code_points[position, word]."""
        length, num_words = code_points.shape
        max_piece_length = min(length, self._longest)
        lattice = np.full((length + 1, max_piece_length, num_words), NONE, np.int32)
        hashes = np.zeros((length + 1, num_words), np.uint64)
        for size in range(1, max_piece_length + 1):
            hashes = hashes[:-1] * _HASH_BASE + code_points[size - 1 :]
            candidates = self._tables[size - 1].probe(hashes)
            starts, word_indices = np.nonzero(candidates != NONE)
            piece_ids = candidates[starts, word_indices]
            no_collision = np.ones(len(starts), bool)
            for offset in range(size):
                no_collision &= (
                    self._spellings[piece_ids, offset]
                    == code_points[starts + offset, word_indices]
                )
            lattice[starts + size, -size, word_indices] = np.where(
                no_collision, piece_ids, NONE
            )
        single_char_ids = lattice[1:, -1]
        single_char_ids[single_char_ids == NONE] = self._unknown_id
        return lattice

    def _best_cuts(self, lattice: np.ndarray) -> np.ndarray:
        """Return the best segmentations, where [position, word] holds the piece ending there, or ``NONE``."""
        num_positions, max_piece_length, num_words = lattice.shape
        best_scores = np.zeros((num_positions, num_words), np.float32)
        last_ids = np.full((num_positions, num_words), NONE, np.int32)
        backptrs = np.zeros((num_positions, num_words), np.int32)
        word_indices = np.arange(num_words)
        for end in range(1, num_positions):
            start = max(0, end - max_piece_length)
            pieces = lattice[end, start - end :]
            totals = best_scores[start:end] + self._scores[pieces]
            if self._neighbours:
                is_reachable = totals > -np.inf
                allowed = self._neighbours.allow(
                    last_ids[start:end][is_reachable], pieces[is_reachable]
                )
                totals[is_reachable] = np.where(allowed, 0, -np.inf)
            best = totals.argmax(axis=0)
            best_scores[end], last_ids[end], backptrs[end] = (
                totals[best, word_indices],
                pieces[best, word_indices],
                start + best,
            )

        segmentations = np.full_like(last_ids, NONE)
        ends = np.full(num_words, num_positions - 1)
        while ends.any():
            segmentations[ends, word_indices], ends = (
                last_ids[ends, word_indices],
                backptrs[ends, word_indices],
            )
        return segmentations[1:]

    def _spell_out(
        self, code_points: np.ndarray, segmentations: np.ndarray
    ) -> pa.Array:
        """Convert segmentations[word, position] to token IDs per word, with byte fallback for unknown characters."""
        is_end = segmentations != NONE
        ids = segmentations[is_end].astype(ID_TYPE)
        offsets = lengths_to_offsets(is_end.sum(axis=1))
        is_unknown = ids == self._unknown_id
        if len(self._byte_ids) and is_unknown.any():
            unknown_chars = code_points[is_end][is_unknown]
            token_counts = np.ones(len(ids), int)
            token_counts[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, side="right"
            )
            ids = ids.repeat(token_counts)
            offsets = lengths_to_offsets(token_counts)[offsets]
            utf8 = unknown_chars.tobytes().decode("utf-32-le").encode()
            ids[is_unknown.repeat(token_counts)] = self._byte_ids[
                np.frombuffer(utf8, np.uint8)
            ]
        return to_binary_array(ids, offsets)


class _BpePairValidator:
    """Checks whether two BPE pieces can be adjacent, i.e. no merge would cross the boundary between them.

    For each piece and merge step, the tables store the first and last symbols and the next merge's score.
    ``whole`` flags the pieces whose characters merge back into that single piece.
    """

    def __init__(self, pieces: Mapping[str, int], scores: np.ndarray) -> None:
        if not set("".join(pieces)) <= pieces.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        self._width = len(scores) + 1
        self._scores = np.append(scores, -np.inf)
        shape = (self._width, max(map(len, pieces)))
        self._heads = np.full(shape, NONE, np.int32)
        self._tails = np.full(shape, NONE, np.int32)
        self._next_scores = np.full(shape, -np.inf)
        self.whole = np.zeros(len(scores), bool)
        scores_by_text = {
            text: float(scores[piece_id]) for text, piece_id in pieces.items()
        }
        for text, piece_id in pieces.items():
            symbols = list(text)
            for step in range(len(text)):
                self._heads[piece_id, step], self._tails[piece_id, step] = (
                    pieces[symbols[0]],
                    pieces[symbols[-1]],
                )
                merge_scores = [
                    scores_by_text.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if max(merge_scores, default=-np.inf) == -np.inf:
                    break
                merge_index = merge_scores.index(max(merge_scores))
                self._next_scores[piece_id, step] = merge_scores[merge_index]
                symbols[merge_index : merge_index + 2] = [
                    symbols[merge_index] + symbols[merge_index + 1]
                ]
            self.whole[piece_id] = len(symbols) == 1

        splits = (
            (text[:i], text[i:], text) for text in pieces for i in range(1, len(text))
        )
        merge_rules = [
            [pieces[part] for part in split]
            for split in splits
            if split[0] in pieces and split[1] in pieces
        ]
        left_ids, right_ids, merged_ids = (
            np.array(merge_rules, np.int32).reshape(-1, 3).T
        )
        self._merges = _SortedKeyIndex(self._pair_keys(left_ids, right_ids), merged_ids)
        self._seen_keys = np.full(_PAIR_CACHE_SIZE, NONE)
        self._seen_verdicts = np.zeros(_PAIR_CACHE_SIZE, bool)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent. Results are stored in a fixed-size cache."""
        keys = self._pair_keys(left, right)
        slots = keys % _PAIR_CACHE_SIZE
        allowed = self._seen_verdicts[slots]
        misses = self._seen_keys[slots] != keys
        if misses.any():
            allowed[misses] = self._stay_apart(left[misses], right[misses])
            self._seen_keys[slots[misses]], self._seen_verdicts[slots[misses]] = (
                keys[misses],
                allowed[misses],
            )
        return allowed

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) + 1) * self._width + right + 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges (highest score first, leftmost on ties) and check that none crosses the boundary."""
        allowed = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), int)
        while len(pair_indices):
            left_score = self._next_scores[left, left_step]
            right_score = self._next_scores[right, right_step]
            merged_ids = self._merges.probe(
                self._pair_keys(
                    self._tails[left, left_step], self._heads[right, right_step]
                )
            )
            crosses_boundary = (self._scores[merged_ids] > left_score) & (
                self._scores[merged_ids] >= right_score
            )
            allowed[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            state = (
                pair_indices,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            pair_indices, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return allowed
