"""Text normalisation for labels, phone numbers, ids and words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    translate,
    trim,
    when,
)

MIN_PHONE_LENGTH = 9


def normalise_text(name: str) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return when(trim(name) != "", lower(trim(name)))


def id_key(name: str) -> Column:
    """Normalise an id into a join key by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(name), ascii_lowercase, ascii_uppercase)


def phone_key(name: str) -> Column:
    """Extract the digits of a phone number, returning null if there are too few or all are zero."""
    digits = regexp_replace(name, "[^0-9]+", "")
    return when(digits.rlike(f"^(?=0*+[1-9]).{{{MIN_PHONE_LENGTH}}}"), digits)


def extract_words(text: Column | str) -> Column:
    """Tokenise text into lowercase sequences of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def safe_folder_name(name: str) -> Column:
    """Build a folder name from a sanitised id, with a hash suffix for uniqueness.

    The result is short and ASCII-only, so no id can cause path traversal, exceed a name length limit
    or collide with another id on a case-insensitive file system.
    """
    prefix = substring(regexp_replace(name, "[^A-Za-z0-9_-]", "_"), 1, 40)
    return concat_ws("-", prefix, substring(sha2(name, 256), 1, 32))
