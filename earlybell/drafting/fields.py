"""Parse templates and substitute their ``{field}`` placeholders with a scored student's column values."""

from __future__ import annotations

import re
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, format_string, lit, when

from earlybell.functions.numbers import round_half_even
from earlybell.ingest.students import STUDENT_COLUMNS
from earlybell.scoring.risk import COMPONENT_COLUMNS, SCORE_COLUMNS
from earlybell.settings import InvalidSettings

# Unless ``any_column`` is set, only these placeholders are substituted. Other text in braces is left unchanged.
STANDARD_FIELDS = (
    "student_id",
    "trend_direction",
    "recommended_action",
    "risk_score",
    "attendance_rate:.0%",
    "avg_practice_questions:.1f",
    "days_since_last_note:.0f",
)

_NUMBER_COLUMNS = (
    "session_total_min",
    "practice_total_q",
    "attendance_days",
    "attendance_rate",
    "avg_practice_questions",
    "days_since_last_note",
    *COMPONENT_COLUMNS,
    "risk_score",
)
_STANDARD_FIELD = re.compile(rf"\{{({'|'.join(map(re.escape, STANDARD_FIELDS))})\}}")
_NUMBER_FORMAT = re.compile(r"\.(\d|1[0-5])([f%])")


class TemplateField(NamedTuple):
    """A column placeholder with an optional numeric format, e.g. ``.2f`` (two decimals) or ``.0%`` (whole percent)."""

    column: str
    format: str = ""

    def text(self) -> Column:
        """Return the value formatted as a string, or an empty string if it is null."""
        value = col(self.column)
        if not self.format:
            return coalesce(value.cast("string"), lit(""))
        decimals, format_type = _NUMBER_FORMAT.fullmatch(self.format).groups()
        scale, pattern = (
            (100, f"%.{decimals}f%%") if format_type == "%" else (1, f"%.{decimals}f")
        )
        # Java's formatter rounds half up, so apply half-even rounding before formatting.
        formatted = format_string(
            pattern, round_half_even(value.cast("double") * scale, int(decimals))
        )
        return when(value.isNull(), "").otherwise(formatted)


def parse(text: str, any_column: bool = False) -> list[str | TemplateField]:
    """Parse a template into literals and fields.

    With ``any_column``, doubled braces are escapes and an invalid placeholder raises ``InvalidSettings``.
    """
    if not any_column:
        parts = _STANDARD_FIELD.split(text)
        return [
            TemplateField(*part.split(":")) if index % 2 else part
            for index, part in enumerate(parts)
        ]
    try:
        parsed = list(Formatter().parse(text))
    except ValueError as error:
        raise InvalidSettings(
            f"the template {text!r} has an unmatched brace: {error}"
        ) from None
    parts = []
    for literal, column, number_format, conversion in parsed:
        parts.append(literal)
        if column is None:
            continue
        if column not in (*STUDENT_COLUMNS, *SCORE_COLUMNS):
            raise InvalidSettings(
                f"the template {text!r} has the unknown field {{{column}}}"
            )
        if (
            conversion
            or number_format
            and not (
                column in _NUMBER_COLUMNS and _NUMBER_FORMAT.fullmatch(number_format)
            )
        ):
            raise InvalidSettings(
                f"the template {text!r} has a format that does not suit {{{column}}}"
            )
        parts.append(TemplateField(column, number_format))
    return parts


def render_template(text: str | None, any_column: bool = False) -> Column:
    """Render a template as a single concatenation, so substituted values are never rescanned for placeholders."""
    if text is None:
        return lit(None).cast("string")
    return concat(
        *(
            part.text() if isinstance(part, TemplateField) else lit(part)
            for part in parse(text, any_column)
        )
    )
