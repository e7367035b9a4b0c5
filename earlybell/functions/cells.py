"""Parse the raw string values of an export. Malformed values never raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Missing-value tokens written by spreadsheets and export tools. Only exact matches count.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
    "-",
)

# The date range of a nanosecond timestamp, for compatibility with every tool that reads our tables.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"

_WHITE_SPACE = r"^\p{IsWhite_Space}*+\z"
_NUMBER = r"^\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?))\s*+\z"

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

# Fast path: nearly all measures are one of these, and a set lookup is much cheaper than the regex.
_COMMON_NUMBERS_SQL = ", ".join(f"'{number}'" for number in range(100))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def is_missing_token(name: str) -> Column:
    """Return whether the value is a missing-value token; null for null input."""
    return expr(f"{name} IN ({_MISSING_TOKENS_SQL})")


def is_missing(name: str) -> Column:
    """Return whether the value is null, empty or a missing-value token."""
    return expr(f"{name} IS NULL OR {name} IN ({_MISSING_TOKENS_SQL})")


def is_blank(name: str) -> Column:
    """Return whether an id is missing or contains only Unicode whitespace."""
    may_be_whitespace = f"({name} < '!' OR {name} > '~')"
    return is_missing(name) | expr(
        f"{may_be_whitespace} AND {name} RLIKE r'{_WHITE_SPACE}'"
    )


def as_text(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return expr(f"IF({name} IN ({_MISSING_TOKENS_SQL}), NULL, {name})")


def as_date(name: str) -> Column:
    """Parse a strict year-month-day date, returning null if it is invalid or out of range.

    Spark's cast also accepts longer years, padding, a time of day or a missing day. These are
    rejected without a regex, which would cost several times as much as the cast.
    """
    has_date_format = f"instr({name}, '-') = 5 AND NOT contains({name}, ' ') AND NOT contains({name}, 'T')"
    # The time separator is only valid right after the day, so appending T requires the value to end with the day.
    parsed = f"try_cast({name} || 'T' AS DATE)"
    in_range = f"({name} BETWEEN '1700' AND '2200' OR {parsed} BETWEEN '{EARLIEST_DATE}' AND '{LATEST_DATE}')"
    return expr(f"IF({has_date_format} AND {in_range}, {parsed}, NULL)")


def is_number(name: str) -> Column:
    """Return whether the value is a plain decimal number; Spark's cast alone would also accept '30d'."""
    return expr(f"{name} IN ({_COMMON_NUMBERS_SQL}) OR {name} RLIKE r'{_NUMBER}'")


def as_measure(name: str) -> Column:
    """Parse the value as a double, defaulting to 0 if it is missing or invalid."""
    return when(is_number(name), expr(f"try_cast({name} AS DOUBLE)")).otherwise(0.0)
