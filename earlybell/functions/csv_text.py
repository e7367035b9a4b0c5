"""Split CSV text stored in a column.

``from_csv`` parses one record with a fixed column order. These expressions split a whole file into
records and a record into any number of fields. All regex quantifiers are possessive, so matching takes
linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spark CSV options for quotes escaped by doubling. Without the second option, a NUL before a quote is lost.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_IN_FILE = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"


def split_records(content: Column) -> Column:
    """Split a CSV file into records, header first, dropping line terminators and empty lines."""
    text = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner_text = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)
