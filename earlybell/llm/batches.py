"""Utilities for passing text and token ids to Python in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from earlybell.llm.shipping import ship_library

# Approximate number of bytes a task processes at a time. A single larger value is never split.
SLICE_BYTES = 4 << 20


def nullable_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(col("text").cast("string"))


def valid_text() -> Column:
    """Return ``nullable_text()`` with nulls replaced by empty strings."""
    return coalesce(nullable_text(), lit(""))


def slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of strings, byte strings or numeric lists into contiguous slices of about ``target_bytes``."""
    if pa.types.is_list(values.type):
        lengths = (
            pc.list_value_length(values).fill_null(0).to_numpy()
            * values.type.value_type.byte_width
        )
    else:
        lengths = pc.binary_length(values).fill_null(0).to_numpy()
    _, starts = np.unique(
        lengths_to_offsets(lengths)[:-1] // target_bytes, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])


def map_slices(
    function: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``function`` to a column as an Arrow UDF, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                yield function(batch[row_slice])

    ship_library(SparkSession.active())
    return arrow_udf(apply, result_type)(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting a flat array at ``offsets``, given in items rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
