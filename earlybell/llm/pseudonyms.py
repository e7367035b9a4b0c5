"""Replace PII with format-preserving pseudonyms.

Pseudonyms come from a keyed permutation, so the mapping is consistent across documents, runs and machines,
distinct values never collide, and no lookup table is built or shuffled. This is not anonymisation: anyone
with the key can reverse it, and short values are vulnerable to frequency analysis.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from earlybell.llm.batches import map_slices, nullable_text
from earlybell.llm.columns import with_struct_fields
from earlybell.llm.feistel import Permutation
from earlybell.llm.personal_formats import FORMATS, STANDARD_KINDS

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_RESULT = pa.struct([("text", pa.string()), ("pii_spans", pa.list_(_SPAN))])
_RESULT_TYPE = (
    "struct<text: string, pii_spans: array<struct<kind: string, start: int, end: int>>>"
)

_PII_HINT_PATTERN = re.compile("[0-9@].*")


def pseudonymise(
    documents: DataFrame, key: bytes, kinds: Collection[str] = STANDARD_KINDS
) -> DataFrame:
    """Pseudonymise valid PII values of the given ``kinds`` in ``text`` and add a ``pii_spans`` column.

    Each span has the pseudonym's ``kind`` and its ``start`` and ``end`` as zero-based code point offsets in the new
    text. Empty texts and texts without PII are unchanged and have no spans; null texts stay null. Long texts are
    searched in full. When matches overlap, the kind listed first in ``FORMATS`` takes precedence. Only the text is
    used, so duplicate rows get the same result and other columns may be null. An existing ``pii_spans`` column is
    replaced, and empty input returns no rows.
    """
    return _rewrite_pii(documents, Permutation(key), kinds)


def restore(
    documents: DataFrame, key: bytes, kinds: Collection[str] = STANDARD_KINDS
) -> DataFrame:
    """Reverse ``pseudonymise``. Zero padding of single-digit days and months may differ from the original."""
    return _rewrite_pii(documents, Permutation(key, backwards=True), kinds)


def _rewrite_pii(
    documents: DataFrame, permutation: Permutation, kinds: Collection[str]
) -> DataFrame:
    if unknown_kinds := set(kinds) - FORMATS.keys():
        raise ValueError(f"unknown kinds of personal data: {sorted(unknown_kinds)}")
    ordered_kinds = [kind for kind in FORMATS if kind in kinds]

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = [
            rewrite(text, permutation, ordered_kinds) if text else (text, [])
            for text in texts.to_pylist()
        ]
        return pa.array(results, _RESULT)

    return with_struct_fields(
        documents, map_slices(rewrite_batch, nullable_text(), _RESULT_TYPE)
    )


def rewrite(
    text: str, permutation: Permutation, kinds: Collection[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII values permuted, along with the spans of the replacements."""
    parts = []
    spans = []
    prev_end = 0
    offset_shift = 0
    for start, end, kind in _find_pii_spans(text, kinds):
        pseudonym = FORMATS[kind].pseudonym(text[start:end], permutation)
        parts += [text[prev_end:start], pseudonym]
        spans.append(
            (kind, start + offset_shift, start + offset_shift + len(pseudonym))
        )
        prev_end = end
        offset_shift = offset_shift + len(pseudonym) - (end - start)
    return "".join([*parts, text[prev_end:]]), spans


def _find_pii_spans(
    text: str, kinds: Collection[str]
) -> Iterator[tuple[int, int, str]]:
    """Yield non-overlapping ``(start, end, kind)`` spans of valid PII values, ordered by position."""
    for hint in _PII_HINT_PATTERN.finditer(text):
        line_start = text.rfind("\n", 0, hint.start()) + 1
        line = text[line_start : hint.end()]
        spans, matched_mask = [], bytearray(len(line))
        for kind in kinds:
            for candidate in FORMATS[kind].pattern.finditer(line):
                start, end = candidate.span("value")
                if not any(matched_mask[start:end]) and FORMATS[kind].is_valid(
                    candidate["value"]
                ):
                    matched_mask[start:end] = b"\x01" * (end - start)
                    spans.append((line_start + start, line_start + end, kind))
        yield from sorted(spans)
