"""Markdown rendering of the management report from small collected tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Row

# Maps table names to section headings. Each table's row count is bounded regardless of school size.
SECTIONS = {
    "level_distribution": "Students by risk level",
    "top_ten_at_risk": "The ten students most at risk",
    "busiest_campuses": "The campuses with most students to contact",
    "level_deep_dives": "One student of each level in detail",
    "quality_summary": "Automatic repairs to the data",
    "method": "Weights and thresholds",
}

_INTRO_TEMPLATE = (
    "# Student risk report\n\n"
    "Of {students:,} students at {campuses:,} campuses, {critical_count:,} ({critical_pct}%) need a call today and "
    "{high_count:,} need a check-in this week. Together they are {coverage_pct}% of all students."
)


def render_report(headline: Row, tables: Mapping[str, Sequence[Row]]) -> str:
    """Render the Markdown report from the headline metrics and the rows of each table in ``SECTIONS``."""
    sections = (
        f"## {heading}\n\n{_table(tables[name])}" for name, heading in SECTIONS.items()
    )
    return "\n\n".join([_INTRO_TEMPLATE.format(**headline.asDict()), *sections]) + "\n"


def _table(rows: Sequence[Row]) -> str:
    if not rows:
        return "None."
    header = [name.replace("_", " ").capitalize() for name in rows[0].asDict()]
    table_rows = [
        header,
        ["---"] * len(header),
        *(map(_format_markdown_cell, row) for row in rows),
    ]
    return "\n".join(f"| {' | '.join(cells)} |" for cells in table_rows)


def _format_markdown_cell(value: object) -> str:
    """Format a value as a single line with Markdown special characters escaped."""
    if value is None:
        return "N/A"
    text = str(round(value, 2) if isinstance(value, float) else value)
    return re.sub(r"[\\|<>\[\]*_`~&]", r"\\\g<0>", " ".join(text.split()))
