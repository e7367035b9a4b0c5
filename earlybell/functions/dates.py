"""Calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from earlybell.settings import InvalidSettings

WEEK_DAYS = 7

# The days of a period are tracked as the bits of one 64-bit integer.
MAX_PERIOD_DAYS = 63

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def _truncated_micros(name: str, unit: int) -> Column:
    micros = unix_micros(name)
    return micros - pmod(micros, lit(unit))


def utc_date(name: str) -> Column:
    """The UTC date of a timestamp."""
    return date_from_unix_date(
        (_truncated_micros(name, DAY_MICROS) / DAY_MICROS).cast("int")
    )


def utc_hour(name: str) -> Column:
    """The start of the UTC hour in which a timestamp lies."""
    return timestamp_micros(_truncated_micros(name, HOUR_MICROS))


def day_bitmask(name: str, first: date, last: date, condition: Column) -> Column:
    """An aggregate with one bit for each day from ``first`` to ``last`` on which a row meets ``condition``.

    The last day is the lowest bit. Bits combine before the shuffle, whatever the size of a group.
    """
    if (last - first).days >= MAX_PERIOD_DAYS:
        raise InvalidSettings(
            f"this job follows single days, for a period of at most {MAX_PERIOD_DAYS}"
        )
    bit = expr(
        f"IF({name} BETWEEN DATE '{first}' AND DATE '{last}', shiftleft(1L, datediff('{last}', {name})), 0)"
    )
    return bit_or(when(condition, bit))


def day_bitstring(name: str, days: int) -> Column:
    """A column of ``day_bits`` as a text of 0 and 1, first day first. Null has no day marked."""
    return expr(f"lpad(bin(coalesce({name}, 0)), {days}, '0')")
