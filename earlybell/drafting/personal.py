"""Render messages from a school's custom templates, which may reference any scored student column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, isnull, when

from earlybell.catalog import job
from earlybell.drafting.fields import TemplateField, parse
from earlybell.drafting.templates import (
    Template,
    Templates,
    select_by_level,
    allow_any_column,
    read_templates,
    with_template_drafts,
)
from earlybell.scoring.risk import is_at_risk, read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings


def personalise(scored_df: DataFrame, templates: Templates) -> DataFrame:
    """Render each at-risk student's summary and message. ``empty_fields`` lists the referenced columns that are null."""

    def find_null_fields(template: Template) -> Column:
        texts = filter(None, (template.facilitator_summary, template.whatsapp_message))
        column_names = {
            part.column
            for text in texts
            for part in parse(text, any_column=True)
            if isinstance(part, TemplateField)
        }
        return array(*(when(isnull(name), name) for name in sorted(column_names))).cast(
            "array<string>"
        )

    templates = allow_any_column(templates)
    empty_fields = array_compact(
        select_by_level(
            templates, find_null_fields, otherwise=array().cast("array<string>")
        )
    )
    return with_template_drafts(scored_df.filter(is_at_risk()), templates).select(
        "student_id",
        "risk_level",
        "facilitator_summary",
        "whatsapp_message",
        empty_fields.alias("empty_fields"),
    )


@job
def draft_from_own_templates(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Render templates that may reference any scored student column, and report placeholders with null values."""
    return personalise(
        read_scored_students(spark, data_dir, settings), read_templates(spark, data_dir)
    )
