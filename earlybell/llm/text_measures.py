"""Per-row text statistics computed with built-in expressions, without shuffles or Python UDFs.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from earlybell.llm.columns import let

# A string holds fewer than 2**31 bytes, so a word index fits in this many bits.
_POSITION_BITS = 30


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    # Splitting on a single character bypasses the regex engine and is several times faster.
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _lines_with_words(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _without_first(items: Column) -> Column:
    return F.slice(items, 2, size(items))


def _find_duplicate_items(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return every item that has a duplicate; some may be returned twice. Sorting must make duplicates adjacent."""

    def pair_adjacent_duplicates(ordered: Column) -> Column:
        return zip_with(
            ordered,
            _without_first(ordered),
            lambda a, b: when(is_match(a, b), array(a, b)),
        )

    return flatten(array_compact(let(sort_array(items), pair_adjacent_duplicates)))


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is cheap, so candidates are found by hash first and only those are compared as strings.
    """

    def hash_trigrams(next_words: Column) -> Column:
        def hash_with_position(third: Column, start: Column) -> Column:
            return shiftleft(
                xxhash64(words[start], next_words[start], third), _POSITION_BITS
            ).bitwiseOR(start)

        return transform(_without_first(next_words), hash_with_position)

    def resolve_trigram(candidate: Column) -> Column:
        positions = [
            candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int") + offset
            for offset in range(3)
        ]
        phrase = concat_ws(" ", *(words[position] for position in positions))
        return struct(phrase.alias("phrase"), array(*positions).alias("places"))

    candidates = _find_duplicate_items(
        let(_without_first(words), hash_trigrams),
        lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0,
    )
    duplicates = _find_duplicate_items(
        transform(array_distinct(candidates), resolve_trigram),
        lambda a, b: a.phrase == b.phrase,
    )
    return size(array_distinct(flatten(duplicates.places)))


def _count_letterless_words(text: Column) -> Column:
    return regexp_count(concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)"))


# Each measure takes the text column and its array of words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(array_join(words, "")),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_capital_runs": lambda text, words: regexp_count(text, lit(r"\p{Lu}\p{Lu}+")),
    "n_letterless_words": lambda text, words: _count_letterless_words(text),
    "n_lines": lambda text, words: size(_lines_with_words(text)),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _words_in_repeated_phrases(words),
}
