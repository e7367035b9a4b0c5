"""Build the four draft columns from service replies, falling back to templates on failure."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from earlybell.drafting.fields import parse, render_template
from earlybell.scoring.risk import has_level, is_at_risk, read_scored_students
from earlybell.settings import Settings
from earlybell.sources.tables import TEMPLATES, read_table

DRAFT_COLUMNS = (
    "facilitator_summary",
    "whatsapp_message",
    "generated_by",
    "llm_error_reason",
)
LLM_DISABLED_REASON = "llm_disabled"


class Template(NamedTuple):
    """Fallback templates for one risk level. ``any_column`` lets their fields reference any column."""

    facilitator_summary: str | None
    whatsapp_message: str | None
    any_column: bool = False


Templates = Mapping[str, Template]

_METRICS_TEMPLATE = (
    "score {risk_score}, in class on {attendance_rate:.0%} of days, {avg_practice_questions:.1f} questions a day, "
    "trend {trend_direction}, last note {days_since_last_note:.0f} days ago"
)
DEFAULT_TEMPLATES: Templates = {
    "CRITICAL": Template(
        "{student_id} cannot wait: " + _METRICS_TEMPLATE + ". {recommended_action}.",
        "Hello! We have missed your child in class and would like to help them catch up. May we ring you today?",
    ),
    "HIGH": Template(
        "{student_id} is slipping: " + _METRICS_TEMPLATE + ". {recommended_action}.",
        "Hello! A little extra support would do your child good before the next quiz. When could we talk this week?",
    ),
}


def load_templates(df: DataFrame) -> dict[str, Template]:
    """Collect the templates for the at-risk levels from a DataFrame with at most one row per level."""
    rows = df.filter(is_at_risk()).collect()
    return {
        row.risk_level: Template(row.facilitator_summary, row.whatsapp_message)
        for row in rows
    }


def read_templates(spark: SparkSession, data_dir: str) -> dict[str, Template]:
    """Read the templates from ``data_dir``."""
    return load_templates(read_table(spark, data_dir, TEMPLATES))


def allow_any_column(templates: Templates) -> dict[str, Template]:
    """Allow templates to reference any scored student column. Fail fast on unknown fields or unmatched braces."""
    for template in templates.values():
        for text in filter(
            None, (template.facilitator_summary, template.whatsapp_message)
        ):
            parse(text, any_column=True)
    return {
        level: template._replace(any_column=True)
        for level, template in templates.items()
    }


def select_by_level(
    templates: Templates, build_expr: Callable[[Template], Column], otherwise: Column
) -> Column:
    """Apply ``build_expr`` to the template for each student's risk level, defaulting to ``otherwise``."""
    return coalesce(
        *(
            when(has_level(level), build_expr(template))
            for level, template in templates.items()
        ),
        otherwise,
    )


def template_drafts(templates: Templates, reason: Column) -> dict[str, Column]:
    """Build ``DRAFT_COLUMNS`` expressions from the templates; all null for a level with no template."""
    builders = {
        "facilitator_summary": lambda template: render_template(
            template.facilitator_summary, template.any_column
        ),
        "whatsapp_message": lambda template: render_template(
            template.whatsapp_message, template.any_column
        ),
        "generated_by": lambda _: lit("template"),
        "llm_error_reason": lambda _: reason,
    }
    return {
        name: select_by_level(templates, builder, lit(None).cast("string"))
        for name, builder in builders.items()
    }


def with_template_drafts(scored: DataFrame, templates: Templates) -> DataFrame:
    """Add template drafts for every at-risk student without calling a service."""
    return scored.withColumns(template_drafts(templates, lit(LLM_DISABLED_REASON)))


def with_service_drafts(
    scored: DataFrame, answers: DataFrame, templates: Templates
) -> DataFrame:
    """Add drafts from ``answers``, which has at most one ``outcome`` and ``answer`` per student.

    A failed batch falls back to the templates. A student omitted from a valid reply gets no
    draft, so the omission stays visible.
    """
    outcome = coalesce("outcome", lit(LLM_DISABLED_REASON))
    llm_drafts = {
        "facilitator_summary": col("answer.facilitator_summary"),
        "whatsapp_message": col("answer.whatsapp_message"),
        "generated_by": when(isnotnull("answer"), "llm"),
        "llm_error_reason": lit(None),
    }
    drafts = {
        name: when((outcome == "ok") & is_at_risk(), llm_drafts[name]).otherwise(
            fallback
        )
        for name, fallback in template_drafts(templates, outcome).items()
    }
    return (
        scored.join(answers, "student_id", "left")
        .withColumns(drafts)
        .drop("outcome", "answer")
    )


def read_offline_drafts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the scored students from ``data_dir`` and add template drafts."""
    return with_template_drafts(
        read_scored_students(spark, data_dir, settings), read_templates(spark, data_dir)
    )
