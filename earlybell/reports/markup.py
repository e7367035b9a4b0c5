"""Column expressions for rendering and parsing the dashboard's HTML."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    transform,
    when,
)

# Pagination link offsets, applied in both directions so any page of a long list is a few clicks away.
PAGE_JUMPS = (1, 10, 100, 1_000)

_HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def read_resource(filename: str) -> str:
    """Read a text resource bundled with this package."""
    return resources.files(__package__).joinpath(filename).read_text(encoding="utf-8")


def html(*parts: str | Column) -> Column:
    """Concatenate HTML literals and columns without escaping. The result is null if any column is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def render_escaped_text(column_name: str) -> Column:
    """HTML-escape a column and wrap it in ``<bdi>`` to isolate its text direction."""
    text = col(column_name)
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return html("<bdi>", text, "</bdi>")


def extract_text_after(column_name: str, prefix_pattern: str) -> Column:
    """Extract and unescape the first ``render_escaped_text`` value right after ``prefix_pattern``; null if absent."""
    text = get(
        regexp_extract_all(column_name, lit(f"{prefix_pattern}<bdi>([^<]*)</bdi>")), 0
    )
    for character, entity in reversed(_HTML_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def render_page(title: str, *body: str | Column) -> Column:
    """Render a self-contained HTML page, skipping null parts of ``body``."""
    return concat_ws(
        "\n",
        lit(read_resource("head.html").replace("{{title}}", title)),
        *map(lit, body),
    )


def render_pagination(stem: str) -> Column:
    """Render pagination links to ``<stem>-<page>.htm`` from the ``page`` (current) and ``pages`` (total) columns."""
    offset_pages = (
        col("page") + direction * offset
        for offset in PAGE_JUMPS
        for direction in (-1, 1)
    )
    target_pages = sort_array(
        array_distinct(array(lit(1), "page", "pages", *offset_pages))
    )

    def render_link(page: Column) -> Column:
        anchor = html(f'<a href="{stem}-', page, '.htm">', page, "</a>")
        return when(page == col("page"), html("<b>", page, "</b>")).when(
            page.between(1, col("pages")), anchor
        )

    return html(
        "<nav>Page ", array_join(transform(target_pages, render_link), " "), "</nav>"
    )
