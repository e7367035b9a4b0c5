"""Facilitator workloads and contact scheduling for at-risk students."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    try_divide,
    when,
)

from earlybell.catalog import job
from earlybell.functions.text import normalise_text
from earlybell.operators.ordering import with_rank
from earlybell.operators.skew import with_group_aggregates
from earlybell.scoring.risk import (
    has_level,
    is_at_risk,
    priority_order,
    read_scored_students,
)
from earlybell.settings import COURSE_SETTINGS, NEXT_QUIZ_DATE, Settings
from earlybell.storage.workspace import materialize

UNASSIGNED = "unassigned"
UNATTENDED_AFTER_DAYS = 14
CONTACTS_PER_DAY = 2


def facilitator() -> Column:
    """Return the facilitator email with case and whitespace normalized, or ``UNASSIGNED`` if it is missing."""
    return coalesce(normalise_text("facilitator_email"), lit(UNASSIGNED)).alias(
        "facilitator"
    )


def compute_workloads(scored: DataFrame) -> DataFrame:
    """Aggregate student counts, risk and share of the campus's at-risk students by campus and facilitator."""
    workloads = scored.groupBy("campus_id", facilitator()).agg(
        count("*").alias("students"),
        count_if(is_at_risk()).alias("at_risk"),
        count_if(has_level("CRITICAL")).alias("critical_count"),
        count_if(
            is_at_risk() & (col("days_since_last_note") >= UNATTENDED_AFTER_DAYS)
        ).alias("unattended"),
        avg("risk_score").alias("mean_score"),
    )
    campus_total = F.sum("at_risk").alias("campus_at_risk")
    with_totals = with_group_aggregates(
        materialize(workloads), ["campus_id"], campus_total, spread_by=["facilitator"]
    )
    return with_totals.select(
        *workloads.columns,
        try_divide("at_risk", "campus_at_risk").alias("campus_share"),
    )


@dataclass(frozen=True)
class ContactSchedule:
    """One facilitator's contact slots from ``first_day`` (inclusive) to ``deadline`` (exclusive)."""

    first_day: date
    deadline: date
    per_day: int = CONTACTS_PER_DAY

    @property
    def slots(self) -> int:
        return (self.deadline - self.first_day).days * self.per_day

    def contact_date(self) -> Column:
        """Return the date of the slot at the 1-based ``position``, or null if it exceeds the slot count."""
        date_sql = (
            f"date_add(DATE '{self.first_day}', INT((position - 1) DIV {self.per_day}))"
        )
        return expr(f"IF(position <= {self.slots}, {date_sql}, NULL)")


def build_contact_plan(scored: DataFrame, schedule: ContactSchedule) -> DataFrame:
    """Assign each at-risk student a ``contact_date``, or null if they have no facilitator or no slot is available."""
    at_risk = scored.filter(is_at_risk()).select(
        "student_id", "campus_id", facilitator(), "risk_score", "line_no"
    )
    ranked = with_rank(
        at_risk, ["campus_id", "facilitator"], priority_order(), "position"
    )
    return ranked.withColumn(
        "contact_date", when(col("facilitator") != UNASSIGNED, schedule.contact_date())
    )


def reassign_unscheduled_students(
    scored: DataFrame, schedule: ContactSchedule
) -> DataFrame:
    """Assign unscheduled students to the free slots of other facilitators on the same campus.

    The highest-priority student gets the earliest slot. Students and slots are ranked within each campus
    and joined one-to-one on rank. ``handed_to`` is null when the campus has no free slots left.
    """
    required_columns = (
        "student_id",
        "campus_id",
        "facilitator_email",
        "risk_score",
        "risk_level",
        "line_no",
    )
    students = materialize(scored.select(*required_columns))
    unscheduled = (
        build_contact_plan(students, schedule)
        .filter(isnull("contact_date"))
        .drop("position", "contact_date")
    )
    free_slots = (
        students.groupBy("campus_id", facilitator().alias("handed_to"))
        .agg(count_if(is_at_risk()).alias("booked"))
        .filter((col("handed_to") != UNASSIGNED) & (col("booked") < schedule.slots))
        .withColumn(
            "position", explode(sequence(col("booked") + 1, lit(schedule.slots)))
        )
    )
    matched = with_rank(unscheduled, ["campus_id"], priority_order(), "turn").join(
        with_rank(free_slots, ["campus_id"], ["position", "handed_to"], "turn"),
        ["campus_id", "turn"],
        "left",
    )
    assignments = matched.withColumn("contact_date", schedule.contact_date())
    return assignments.select(
        "student_id",
        "campus_id",
        "facilitator",
        "risk_score",
        "handed_to",
        "contact_date",
    )


@job
def facilitator_workload(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Report how many at-risk students each facilitator has, and how many of them have no recent note."""
    return compute_workloads(read_scored_students(spark, data_dir, settings))


@job
def facilitator_contact_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    next_quiz: date = NEXT_QUIZ_DATE,
) -> DataFrame:
    """Schedule each facilitator's contacts with at-risk students before the next quiz."""
    return build_contact_plan(
        read_scored_students(spark, data_dir, settings),
        ContactSchedule(settings.as_of, next_quiz),
    ).drop("line_no")


@job
def contact_handovers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    next_quiz: date = NEXT_QUIZ_DATE,
) -> DataFrame:
    """Reassign students with no contact slot before the next quiz to facilitators with spare capacity."""
    return reassign_unscheduled_students(
        read_scored_students(spark, data_dir, settings),
        ContactSchedule(settings.as_of, next_quiz),
    )
