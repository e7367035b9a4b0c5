"""Word-level token cache that avoids re-encoding repeated words.

If a text is split only at boundaries that no token can span, its token IDs are the concatenated IDs of its
words, most of which are already cached. IDs are packed into byte strings as little-endian unsigned 32-bit
integers, so Arrow and Spark can slice, concatenate and checksum them without decoding individual IDs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earlybell.llm.batches import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")

CACHE_BYTES = 24 << 20


class WordCache:
    """Encodes texts by applying ``encode_words`` to their distinct words, with an LRU cache of the results.

    ``find_boundaries`` maps UTF-8 bytes to a boolean mask of the positions where a word may start.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
        capacity: int = CACHE_BYTES,
    ) -> None:
        self._may_cut = find_boundaries
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.large_binary())

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the words in all texts, and each text's offset into that array."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(self._may_cut(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text."""
        words, text_offsets = self.split(texts)
        dict_encoded = words.dictionary_encode()
        data, offsets = flatten_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        # Arrow would otherwise retain its working memory for the lifetime of the Python worker.
        pa.default_memory_pool().release_unused()
        return to_binary_array(data, offsets[text_offsets])

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, value_set=distinct_words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        id_chunks = [self._ids.filter(input_indices.is_valid())]
        if len(miss_indices):
            id_chunks.append(
                self._encode_words(
                    distinct_words.take(miss_indices).cast(pa.large_string())
                )
            )
        ids = pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

        is_unused = input_indices.is_null()
        self._words = pa.concat_arrays([distinct_words, self._words.filter(is_unused)])
        self._ids = pa.concat_arrays([ids, self._ids.filter(is_unused)])
        num_retained = (
            np.searchsorted(
                flatten_bytes(self._words)[1] + flatten_bytes(self._ids)[1],
                self._capacity,
                "right",
            )
            - 1
        )
        self._words, self._ids = self._words[:num_retained], self._ids[:num_retained]
        return ids
