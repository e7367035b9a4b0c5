"""Detect licence notices and licence texts anywhere in a document.

Texts and templates are normalised to lower-case words. A passage (any contiguous run of words) is scored against
a template by the Dice coefficient of their word bigrams: twice the shared count divided by the combined count.

To reach a threshold ``t``, a passage must be ``t / (2 - t)`` to ``(2 - t) / t`` times the template's size and
share at least ``t / (2 - t)`` of its bigrams. These bounds prune most templates before any passage is scored.
"""

from __future__ import annotations

import re
import tomllib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush
from importlib.resources import files
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earlybell.llm.batches import map_slices, valid_text

THRESHOLD = 0.8

_WORD = re.compile(r"[^\W_]+")

# Maps spelling variants to their canonical form.
_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "https": "http",
    "v2": "2",
    "v3": "3",
}

# Floating-point tolerance, so that a passage exactly at a bound is not excluded.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Template:
    """One wording of a licence. Words enclosed in braces in ``text``, such as a version, must appear in a match."""

    licence: str
    family: str
    text: str

    def required_words(self) -> set[str]:
        """Return the words that distinguish this licence from similar ones."""
        return set(normalised_words(" ".join(re.findall(r"\{(.*?)\}", self.text))))


class Match(NamedTuple):
    """A passage that matches a licence template."""

    licence: str
    family: str
    dice: float
    start: int
    end: int


_MATCHES = pa.list_(
    pa.struct(
        zip(
            Match._fields,
            [pa.string(), pa.string(), pa.float64(), pa.int32(), pa.int32()],
        )
    )
)
_MATCHES_TYPE = (
    "array<struct<licence: string, family: string, dice: double, start: int, end: int>>"
)


def parse_templates(toml: str) -> tuple[Template, ...]:
    """Parse templates from a TOML string in the format of ``licence_templates.toml``."""
    return tuple(
        Template(licence, entry["family"], text)
        for licence, entry in tomllib.loads(toml).items()
        for text in entry["texts"]
    )


def standard_templates() -> tuple[Template, ...]:
    """Load the bundled templates: standard notices for common licences and the full text of short ones."""
    return parse_templates(
        files(__package__)
        .joinpath("licence_templates.toml")
        .read_text(encoding="utf-8")
    )


def scan_licences(
    documents: DataFrame, templates: Sequence[Template], threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``licences`` column listing the template matches that reach ``threshold``, highest score first.

    Each match has the ``licence``, its ``family``, the ``dice`` coefficient, and ``start`` and ``end`` as zero-based
    code point offsets. Matches are selected greedily and never overlap: each round takes every template's
    highest-``dice`` passage among the unmatched words and selects the top-scoring one, until none remain. The score
    is ``dice`` times the number of bigrams shared in template order, which penalises a passage spanning the end of
    one notice and the start of the next. Ties go to the earlier template and the earlier passage. Every occurrence
    of a repeated notice is reported.

    Null or empty texts have no matches, and long texts are searched in full. Only the text is used, so duplicate
    rows get the same matches and other columns may be null. An existing ``licences`` column is replaced, and empty
    input returns no rows. Templates are serialised in the task closure; no shuffle is needed.
    """
    if not 0 < threshold <= 1 or any(
        len(normalised_words(template.text)) < 2 for template in templates
    ):
        raise ValueError(
            "threshold must be above 0 and at most 1, and every template needs two words"
        )
    templates = tuple(templates)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_Scanner(templates, threshold).matches, texts.to_pylist()), _MATCHES
        )

    return documents.withColumn(
        "licences", map_slices(scan_batch, valid_text(), _MATCHES_TYPE)
    )


def normalised_words(text: str) -> list[str]:
    """Split text into lower-case alphanumeric words with canonical spellings."""
    words = " ".join(_WORD.findall(text)).lower().split()
    return list(map(_SPELLINGS.get, words, words))


@lru_cache(maxsize=1)
class _Scanner:
    """Licence matcher backed by an inverted index of template bigrams, built once per Python worker."""

    def __init__(self, templates: tuple[Template, ...], threshold: float) -> None:
        self._templates = templates
        self._threshold = threshold
        self._ratio = threshold / (2 - threshold)
        self._numbers: dict[tuple[str, str], int] = {}
        self._sequences = [
            [
                self._numbers.setdefault(bigram, len(self._numbers))
                for bigram in pairwise(words)
            ]
            for words in (normalised_words(template.text) for template in templates)
        ]
        self._bags = list(map(Counter, self._sequences))
        self._needed = [
            int(np.ceil(self._ratio * bag.total() - _EPSILON)) for bag in self._bags
        ]
        self._required = [template.required_words() for template in templates]
        self._users = defaultdict(list)
        for template_id in np.argsort(self._needed).tolist():
            for bigram in self._bags[template_id]:
                self._users[bigram].append(template_id)

    def matches(self, text: str) -> list[Match]:
        words = normalised_words(text)
        bigrams = np.fromiter(
            map(self._numbers.get, pairwise(words), repeat(-1)), np.int32
        )
        selected, matched_mask = [], bytearray(len(words))
        candidates = self._candidates(bigrams[bigrams >= 0].tolist())
        searches = [
            self._offers(words, bigrams, template_id, matched_mask)
            for template_id in candidates
        ]
        while passages := [
            passage for search in searches if (passage := next(search, None))
        ]:
            selected.append(min(passages))
            *_, first, last = selected[-1]
            matched_mask[first : last + 1] = b"\x01" * (last + 1 - first)

        spans = [word.span() for word in _WORD.finditer(text)] if selected else []
        results = []
        for _, template_id, dice, first, last in sorted(selected):
            template = self._templates[template_id]
            results.append(
                Match(
                    template.licence,
                    template.family,
                    dice,
                    spans[first][0],
                    spans[last][1],
                )
            )
        return results

    def _candidates(self, known_bigrams: list[int]) -> Iterator[int]:
        """Yield ids of templates with enough bigram overlap with the text, skipping any too large to qualify."""
        overlap = Counter()
        for bigram, count in Counter(known_bigrams).items():
            for template_id in self._users[bigram]:
                if self._needed[template_id] > len(known_bigrams):
                    break
                overlap[template_id] += min(count, self._bags[template_id][bigram])
        return (
            template_id
            for template_id, count in overlap.items()
            if count >= self._needed[template_id]
        )

    def _offers(
        self,
        words: list[str],
        bigrams: np.ndarray,
        template_id: int,
        matched_mask: bytearray,
    ) -> Iterator[tuple[float, int, float, int, int]]:
        """Repeatedly yield the template's best passage outside ``matched_mask``, until none remain.

        Each result holds the negated score, template id, Dice coefficient, and first and last word indices. A
        passage starts and ends with a shared bigram, so a required word that is only adjacent to it does not count.
        """
        bag = self._bags[template_id]
        min_overlap = self._needed[template_id]
        required = self._required[template_id]
        size = bag.total()
        positions = np.flatnonzero(np.isin(bigrams, list(bag)))
        # Clip counts: a bigram occurring n times in the template counts only if its n-th previous occurrence
        # is before the passage.
        seen_hits = defaultdict(list)
        nth_previous = np.empty(len(positions), int)
        for hit, bigram in enumerate(bigrams[positions].tolist()):
            nth_previous[hit] = (
                seen_hits[bigram][-bag[bigram]]
                if len(seen_hits[bigram]) >= bag[bigram]
                else -1
            )
            seen_hits[bigram].append(hit)

        def push_best_passage(first_hit: int, stop_hit: int) -> None:
            """Push the best passage that starts at ``first_hit`` and ends before ``stop_hit``, if any qualifies."""
            start = positions[first_hit]
            ends = positions[first_hit:stop_hit] + 1
            overlap = np.cumsum(nth_previous[first_hit:stop_hit] < first_hit)
            dice = 2 * overlap / (size + ends - start)
            if dice.max(initial=0) < self._threshold or not required.issubset(
                window := words[start : ends[-1] + 1]
            ):
                return
            dice[ends < start + max(map(window.index, required), default=0)] = 0
            best = dice.argmax()
            if dice[best] >= self._threshold:
                heappush(heap, (-dice[best], first_hit, ends[best]))

        stop_hits = np.searchsorted(
            positions, positions + int(size / self._ratio + _EPSILON)
        )
        heap = []
        for first_hit in np.flatnonzero(
            stop_hits - np.arange(len(positions)) >= min_overlap
        ):
            push_best_passage(first_hit, stop_hits[first_hit])
        while heap:
            neg_dice, first_hit, end = heappop(heap)
            start, lcs_length = positions[first_hit], None
            while (first_matched := matched_mask.find(1, start, end + 1)) < 0:
                lcs_length = lcs_length or _lcs_length(
                    bigrams[start:end].tolist(), self._sequences[template_id]
                )
                yield lcs_length * neg_dice, template_id, -neg_dice, start, end
            push_best_passage(first_hit, np.searchsorted(positions, first_matched - 1))


def _lcs_length(passage: list[int], template: list[int]) -> int:
    """Return the length of the longest common subsequence (Hunt and Szymanski, 1977)."""
    positions, ends = defaultdict(list), []
    for position, bigram in enumerate(template):
        positions[bigram].append(position)
    for bigram in passage:
        for position in reversed(positions[bigram]):
            length = bisect_left(ends, position)
            ends[length : length + 1] = [position]
    return len(ends)
