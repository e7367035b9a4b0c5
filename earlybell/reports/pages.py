"""Static HTML pages for the facilitator dashboard, viewable offline in any browser without a server.

    index.htm                        headline metrics
    campuses-1.htm ...               campus list
    campus-<name>/names-1.htm ...    a campus's students sorted by name
    campus-<name>/students-1.htm ... the same students sorted by risk, with drafts and filters
    part-*.parquet                   manifest of all page paths

Each campus folder contains only that campus's students, so it can be distributed independently.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_json,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring_index,
    trim,
    when,
)

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.drafting.merge import read_logged_drafts
from earlybell.drafting.templates import DEFAULT_TEMPLATES, with_template_drafts
from earlybell.functions.text import safe_folder_name
from earlybell.operators.ordering import with_rank
from earlybell.operators.rows import union_by_name
from earlybell.reports.dashboard import DASHBOARD_COLUMNS, to_script_safe_json
from earlybell.reports.management import headline
from earlybell.reports.markup import (
    html,
    render_pagination,
    read_resource,
    render_escaped_text,
    extract_text_after,
    render_page,
)
from earlybell.reports.summaries import compute_campus_totals
from earlybell.scoring.risk import priority_order, read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage.named_files import read_files, write_files
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table

DASHBOARD_PAGES = "dashboard_pages"
PAGE_STUDENTS = 1_000
PAGE_CAMPUSES = 1_000

_TOTAL_COLUMNS = ("total_students", "critical_count", "high_count", "coverage_pct")
_HEADLINE_LABELS = {
    "students": "Students",
    "campuses": "Campuses",
    "critical_count": "Critical",
    "high_count": "High",
    "critical_pct": "Critical, %",
    "coverage_pct": "Need contact, %",
}


def write_pages(drafted: DataFrame, as_of: date, folder: str) -> None:
    """Write all dashboard pages, overwriting previous output. Long lists are paginated, not truncated."""
    ranked = with_rank(
        drafted.select("line_no", *DASHBOARD_COLUMNS),
        ["campus_id"],
        priority_order(),
        "rank",
    )
    steps = {
        "campuses": partial(_build_campus_summaries, ranked),
        "names": partial(_with_name_position, ranked),
    }
    campuses, name_index = run_concurrently(drafted.sparkSession, steps).values()
    page_dfs = [
        _build_overview_page(campuses, as_of),
        _build_campus_list_pages(campuses),
        _build_name_index_pages(name_index, campuses),
    ]
    pages = materialize(
        union_by_name([*page_dfs, _build_student_pages(ranked, campuses, as_of)])
    )
    save_table(pages.select("path"), f"{folder}/{DASHBOARD_PAGES}")
    write_files(pages, f"{folder}/{DASHBOARD_PAGES}")


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the written student pages with their campus, first rank, student count and location."""
    payload = substring_index(
        substring_index("content", "</script>", 1), 'type="application/json">', -1
    )
    parsed = from_json(
        payload,
        "campus_id string, page bigint, pages bigint, students array<struct<rank: bigint>>",
    )
    location = concat(lit(f"{folder}/{DASHBOARD_PAGES}/"), "path")
    return (
        _read_pages(spark, folder, "students")
        .select(parsed.alias("data"), location.alias("location"))
        .selectExpr(
            "data.* EXCEPT (students)",
            "array_min(data.students.rank) AS first_rank",
            "size(data.students) AS students",
            "location",
        )
    )


def read_name_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the name index pages into one row per student, with a ``link`` to their page relative to ``folder``."""
    campus_columns = {
        "campus_id": extract_text_after("content", "<h1[^>]*>Campus "),
        "campus_position": regexp_extract(
            "content", '<h1 data-position="([0-9]+)"', 1
        ).cast("bigint"),
        "previous_campus": extract_text_after("content", '">Previous campus: '),
        "next_campus": extract_text_after("content", '">Next campus: '),
    }
    items = explode(regexp_extract_all("content", lit("(?s)<li .*?</li>"), 0))
    campus_folder, href = substring_index("path", "/", 1), regexp_extract(
        "item", 'href="([^"#]*)', 1
    )
    return (
        _read_pages(spark, folder, "names")
        .withColumns(campus_columns)
        .withColumn("item", items)
        .select(
            extract_text_after("item", "<small>").alias("student_id"),
            extract_text_after("item", "<a [^>]*>").alias("student_name"),
            "campus_id",
            regexp_extract("item", "([A-Z]+)</span>", 1).alias("risk_level"),
            *list(campus_columns)[1:],
            regexp_extract("item", 'value="([0-9]+)"', 1)
            .cast("bigint")
            .alias("name_position"),
            concat_ws("/", lit(DASHBOARD_PAGES), campus_folder, href).alias("link"),
        )
    )


def _read_pages(spark: SparkSession, folder: str, stem: str) -> DataFrame:
    root = f"{folder}/{DASHBOARD_PAGES}"
    manifest = spark.read.schema("path string").parquet(f"{root}/part-*.parquet")
    return read_files(manifest.filter(col("path").contains(f"/{stem}-")), root)


def _build_campus_summaries(ranked: DataFrame) -> DataFrame:
    """Return each campus's totals, its ``position`` in ID order, and the previous and next campus IDs."""
    campuses = ranked_campuses = materialize(
        with_rank(compute_campus_totals(ranked), [], ["campus_id"], "position")
    )
    for column_name, offset in (("previous_campus", 1), ("next_campus", -1)):
        adjacent_campuses = ranked_campuses.selectExpr(
            f"position + {offset} AS position", f"campus_id AS {column_name}"
        )
        campuses = campuses.join(adjacent_campuses, "position", "left")
    return materialize(campuses)


def _with_name_position(ranked: DataFrame) -> DataFrame:
    students = ranked.select(
        "campus_id", "student_id", "student_name", "risk_level", "line_no", "rank"
    )
    name_order = lower(trim("student_name")).asc_nulls_last()
    return with_rank(students, ["campus_id"], [name_order, "line_no"], "name_position")


def _campus_folder_name(campus_column: str = "campus_id") -> Column:
    return html("campus-", safe_folder_name(campus_column))


def _render_ordered_list(order_column: str, item: Column) -> Column:
    list_item = html('<li value="', col(order_column), '">', item, "</li>")
    sorted_items = sort_array(collect_list(struct(order_column, list_item.alias("li"))))
    return html("<ol>\n", array_join(sorted_items["li"], "\n"), "\n</ol>")


def _build_overview_page(campuses: DataFrame, as_of: date) -> DataFrame:
    metric_items = (
        html(f"<div><dt>{label}</dt><dd>", col(name), "</dd></div>")
        for name, label in _HEADLINE_LABELS.items()
    )
    link = when(
        col("campuses") > 0, '<nav><a href="campuses-1.htm">All campuses</a></nav>'
    )
    body = (
        f'<h1>Students to contact</h1><p>As of {as_of}.</p><dl id="figures">',
        *metric_items,
        "</dl>",
        link,
    )
    return headline(campuses).select(
        lit("index.htm").alias("path"), render_page("Overview", *body).alias("content")
    )


def _build_campus_list_pages(campuses: DataFrame) -> DataFrame:
    at_risk_count = col("critical_count") + col("high_count")
    item = html(
        '<a href="',
        _campus_folder_name(),
        '/names-1.htm">',
        render_escaped_text("campus_id"),
        "</a> ",
        "<small>",
        at_risk_count,
        " of ",
        col("total_students"),
        " students need contact</small>",
    )
    page = ceil(col("position") / PAGE_CAMPUSES).alias("page")
    page_lists = campuses.groupBy(page).agg(
        _render_ordered_list("position", item).alias("list")
    )
    body = (
        '<nav><a href="index.htm">Overview</a></nav><h1>Campuses</h1>',
        render_pagination("campuses"),
        col("list"),
    )
    return page_lists.withColumn(
        "pages", ceil(lit(campuses.count() / PAGE_CAMPUSES))
    ).select(
        html("campuses-", col("page"), ".htm").alias("path"),
        render_page("Campuses", *body).alias("content"),
    )


def _build_name_index_pages(name_index: DataFrame, campuses: DataFrame) -> DataFrame:
    rank, level = col("rank"), col("risk_level")
    item = html(
        '<a href="students-',
        _page_number("rank"),
        ".htm#rank-",
        rank,
        '">',
        coalesce(render_escaped_text("student_name"), lit("<i>no name</i>")),
        "</a> ",
        "<small>",
        render_escaped_text("student_id"),
        '</small> <span class="level ',
        level,
        '">',
        level,
        "</span>",
    )
    page_lists = name_index.groupBy("campus_id", _page_number("name_position")).agg(
        _render_ordered_list("name_position", item).alias("list")
    )
    return _build_campus_pages(
        page_lists, campuses, "names", "Students by name", col("list")
    )


def _build_student_pages(
    ranked: DataFrame, campuses: DataFrame, as_of: date
) -> DataFrame:
    students = sort_array(collect_list(struct("rank", *DASHBOARD_COLUMNS))).alias(
        "students"
    )
    payload = struct(
        "campus_id",
        "page",
        "pages",
        lit(as_of).alias("as_of"),
        *_TOTAL_COLUMNS,
        "students",
    )
    prefix, suffix = read_resource("page.html").split("{{data}}")
    page_lists = ranked.groupBy("campus_id", _page_number("rank")).agg(students)
    body = html(prefix, to_script_safe_json(payload), suffix)
    return _build_campus_pages(
        page_lists, campuses, "students", "Students to contact", body
    )


def _page_number(position_column: str) -> Column:
    return ceil(col(position_column) / PAGE_STUDENTS).alias("page")


def _build_campus_pages(
    page_lists: DataFrame, campuses: DataFrame, stem: str, title: str, body: Column
) -> DataFrame:
    """Render each page of a paginated list with its campus heading and navigation links."""
    page_headers = campuses.withColumn("pages", _page_number("total_students"))
    page_headers = page_headers.withColumn("page", explode(sequence(lit(1), "pages")))
    campus_links = (
        when(
            isnotnull(name),
            html(
                '<a href="../',
                _campus_folder_name(name),
                f'/{stem}-1.htm">{label}: ',
                render_escaped_text(name),
                "</a>",
            ),
        )
        for name, label in (
            ("previous_campus", "Previous campus"),
            ("next_campus", "Next campus"),
        )
    )
    content = render_page(
        title,
        html(
            '<nav><a href="../campuses-',
            ceil(col("position") / PAGE_CAMPUSES),
            '.htm">All campuses</a>',
        ),
        *campus_links,
        html(
            '</nav><h1 data-position="',
            col("position"),
            '">Campus ',
            render_escaped_text("campus_id"),
            "</h1>",
        ),
        '<nav><a href="students-1.htm">By risk</a> <a href="names-1.htm">By name</a></nav>',
        render_pagination(stem),
        body,
    )
    path = html(_campus_folder_name(), f"/{stem}-", col("page"), ".htm")
    return page_lists.join(page_headers, ["campus_id", "page"]).select(
        path.alias("path"), content.alias("content")
    )


@job
def dashboard_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the HTML dashboard with drafts from the call log, and list each campus's pages."""
    folder = resolve_output_folder(spark, output_dir)
    write_pages(read_logged_drafts(spark, data_dir, settings), settings.as_of, folder)
    return list_pages(spark, folder)


@job
def dashboard_directory(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the HTML dashboard with template drafts, and list each student's name index entry and page link."""
    folder = resolve_output_folder(spark, output_dir)
    write_pages(
        with_template_drafts(
            read_scored_students(spark, data_dir, settings), DEFAULT_TEMPLATES
        ),
        settings.as_of,
        folder,
    )
    return read_name_indexes(spark, folder)
