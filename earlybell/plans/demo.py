"""Generate a synthetic school of any size to run the daily job without real data.

Each random value is a hash of the seed, row key and a salt, so results are independent of partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    cos,
    date_add,
    explode,
    expr,
    format_string,
    get,
    lit,
    ln,
    lower,
    lpad,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.drafting.templates import DEFAULT_TEMPLATES, Templates, read_templates
from earlybell.functions.numbers import clip
from earlybell.ingest.exports import Exports
from earlybell.operators.ordering import with_rank
from earlybell.plans.daily_run import STUDENTS, DailyRun
from earlybell.scoring.risk import scored_students
from earlybell.settings import SESSION_MINUTES, Settings
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    METRICS,
    NOTES,
    ROSTER,
    read_table,
)
from earlybell.storage.spreadsheet import ROWS_PER_FILE, write_spreadsheet
from earlybell.storage.workspace import resolve_output_folder

DEMO = Settings(as_of=date(2026, 5, 14))
DEMO_SEED = 42
CAMPUS_STUDENTS = 15

# Percentages of metric rows with a blank cell, metric rows with a non-numeric value, and duplicated students.
BLANK_PCT, WORD_PCT, REPEATED_PCT = 5, 2, 3
NOTE_CHANCE = 0.7

# Synthetic cell values.
_NON_NUMERIC_VALUES = ("abc", "many", "?")
_FIRST_NAMES = ("Avo", "Bexa", "Ciro", "Duna", "Emet", "Fela", "Gavi", "Hilo")
_LAST_NAMES = ("Sample", "Testwell", "Mockford", "Demosen", "Tryon")
_NOTES = (
    "Asked for help with fractions.",
    "Came late, but worked well.",
    "No answer at home; will try again.",
)

# Number of equal-width buckets for uniform values. The bucket alone determines most sampling results.
_NUM_BUCKETS = 512

# Maps a generator of independent uniform values to a sample from the distribution.
Distribution = Callable[[Callable[[int], Column]], Column]


def _to_bucket(uniform: Column) -> Column:
    return (uniform * _NUM_BUCKETS).cast("int")


def _format_padded_id(prefix: str, number: Column, min_digits: int) -> Column:
    """Return ``prefix`` followed by ``number``, zero-padded to at least ``min_digits`` digits."""
    text = number.cast("string")
    return concat(
        lit(prefix),
        when(number < 10**min_digits, lpad(text, min_digits, "0")).otherwise(text),
    )


def _poisson(mean: float) -> Distribution:
    """Build an inverse transform Poisson sampler, which counts the CDF values below a uniform value."""
    pmf = (
        math.exp(-mean) * mean**count / math.factorial(count)
        for count in range(int(3 * mean) + 15)
    )
    cdf = list(accumulate(pmf))
    edge_quantiles = (
        bisect_left(cdf, edge / _NUM_BUCKETS) for edge in range(_NUM_BUCKETS + 1)
    )
    bucket_lookup_sql = ", ".join(
        str(low) if low == high else "NULL" for low, high in pairwise(edge_quantiles)
    )

    def inverse_cdf(value: Column) -> Column:
        return F.size(F.filter(lit(cdf), lambda probability: probability < value))

    def sample(uniform: Callable[[int], Column]) -> Column:
        precomputed = get(expr(f"array({bucket_lookup_sql})"), _to_bucket(uniform(0)))
        return coalesce(precomputed, transform(array(uniform(0)), inverse_cdf)[0])

    return sample


def _normal(mean: float, stddev: float) -> Distribution:
    return lambda uniform: mean + stddev * sqrt(-2 * ln(uniform(0))) * cos(
        math.tau * uniform(1)
    )


@dataclass(frozen=True)
class Cohort:
    """A cohort's percentage of students and its distributions of daily attended minutes and practice questions."""

    percent: int
    minutes: Distribution
    questions: Distribution


# Any students remaining after rounding are assigned to the last cohort.
COHORTS = {
    "CRITICAL": Cohort(15, _poisson(2), _poisson(1)),
    "HIGH": Cohort(25, _normal(15, 5), _poisson(3)),
    "MEDIUM": Cohort(40, _normal(35, 8), _poisson(8)),
    "LOW": Cohort(20, _normal(50, 5), _poisson(15)),
}


@dataclass(frozen=True)
class SyntheticSchool:
    """Generates the three exports for ``size`` synthetic students, with realistic data quality issues."""

    spark: SparkSession
    size: int
    seed: int = DEMO_SEED

    def students(self) -> DataFrame:
        """Return one row per ``student_no`` with its ``student_id``, ``campus_id`` and ``cohort``."""
        return self._described(self.spark.range(1, self.size + 1).toDF("student_no"))

    def write(self, folder: str) -> None:
        """Write the exports as CSV files in the format that schools deliver."""
        builders = {ROSTER: self._roster, METRICS: self._metrics, NOTES: self._notes}

        def write_export(table: str) -> None:
            write_spreadsheet(
                builders[table]().select(*EXPORT_COLUMNS[table]),
                f"{folder}/{EXPORT_FILE_NAMES[table]}",
            )

        run_concurrently(
            self.spark, {table: partial(write_export, table) for table in builders}
        )

    def _described(self, rows: DataFrame) -> DataFrame:
        student_no = col("student_no")
        cohort_names = list(COHORTS)
        upper_bounds = accumulate(
            self.size * cohort.percent // 100 for cohort in COHORTS.values()
        )
        cohort = coalesce(
            *(
                when(student_no <= bound, name)
                for name, bound in zip(cohort_names, upper_bounds)
            ),
            lit(cohort_names[-1]),
        )
        return rows.withColumns(
            {
                "student_id": _format_padded_id("DEMO", student_no, 6),
                "campus_id": _format_padded_id(
                    "SITE", ceil(student_no / CAMPUS_STUDENTS), 4
                ),
                "cohort": cohort,
            }
        )

    def _roster(self) -> DataFrame:
        students = self._choose(
            self.students(), "repeated", self.size * REPEATED_PCT // 100
        )
        duplicate_suffix = when(col("copy") == 1, "DUPE")
        name_parts = (
            self._pick(_FIRST_NAMES, "first name"),
            self._pick(_LAST_NAMES, "last name"),
            duplicate_suffix,
        )
        roster_columns = {
            "student_name": concat_ws(" ", *name_parts),
            "parent_phone": format_string("000%07d", "student_no"),
            "facilitator_email": format_string("%s@school.example", lower("campus_id")),
            "grade": self._pick(("10", "11", "12"), "grade"),
            "target_score": self._pick(("70", "80", "90"), "target"),
            "learning_track": self._pick(("Standard", "Accelerated"), "track"),
        }
        records = students.selectExpr(
            "*", "explode(sequence(0, INT(repeated))) AS copy"
        )
        return records.withColumns(roster_columns).orderBy("copy", "student_no")

    def _metrics(self) -> DataFrame:
        def sample_metric(metric: str) -> Column:
            uniform = partial(self._uniform, metric, col("day"))
            samples = (
                when(col("cohort") == name, getattr(cohort, metric)(uniform))
                for name, cohort in COHORTS.items()
            )
            return (
                clip(rint(coalesce(*samples)), 0, SESSION_MINUTES)
                .cast("int")
                .cast("string")
            )

        # Generate records in export order (by day) to avoid a sort.
        num_records = self.size * DEMO.period_days
        num_partitions = max(
            math.ceil(num_records / ROWS_PER_FILE),
            self.spark.sparkContext.defaultParallelism,
        )
        row_ids = self.spark.range(num_records, numPartitions=num_partitions)
        student_days = row_ids.selectExpr(
            f"id % {self.size} + 1 AS student_no", f"INT(id DIV {self.size}) AS day"
        )
        for flag_column, percent in (("blanked", BLANK_PCT), ("worded", WORD_PCT)):
            student_days = self._choose(
                student_days, flag_column, num_records * percent // 100, col("day")
            )
        targets_minutes = self._uniform("blank cell", col("day")) < 0.5
        has_blank = col("blanked")
        non_numeric_value = self._pick(_NON_NUMERIC_VALUES, "word", col("day"))
        metric_columns = {
            "metric_date": date_add(lit(DEMO.period_start), "day"),
            "session_attended_min": when(
                ~(has_blank & targets_minutes), sample_metric("minutes")
            ),
            "practice_questions": when(col("worded"), non_numeric_value).when(
                ~has_blank | targets_minutes, sample_metric("questions")
            ),
        }
        return self._described(student_days).withColumns(metric_columns)

    def _notes(self) -> DataFrame:
        count = when(
            self._uniform("noted") < NOTE_CHANCE, self._pick((1, 2, 3), "notes")
        )
        day_offset = self._pick(tuple(range(DEMO.period_days)), "note day", col("note"))
        return (
            self.students()
            .withColumn("note", explode(sequence(lit(1), count)))
            .withColumns(
                {
                    "note_id": format_string("%s-%d", "student_id", "note"),
                    "facilitator_email": format_string(
                        "%s@school.example", lower("campus_id")
                    ),
                    "note_date": date_add(lit(DEMO.period_start), day_offset),
                    "note_text": self._pick(_NOTES, "note text", col("note")),
                }
            )
        )

    def _uniform(self, *salt: str | int | Column) -> Column:
        """Return a uniform value in the open interval (0, 1), deterministic for each seed, student and salt."""
        hash_value = xxhash64(
            lit(self.seed).cast("long"), "student_no", *map(lit, salt)
        )
        return (shiftrightunsigned(hash_value, 12) + 0.5) / 2**52

    def _pick(self, choices: tuple, *salt: str | Column) -> Column:
        return get(
            lit(list(choices)), (self._uniform(*salt) * len(choices)).cast("int")
        )

    def _choose(
        self, rows: DataFrame, flag_column: str, count: int, *key: Column
    ) -> DataFrame:
        """Flag a random sample of exactly ``count`` rows (minimum one). ``key`` distinguishes a student's rows.

        The rows with the smallest random values are selected. Only the bucket containing the cutoff is ranked.
        """
        random_value = self._uniform(flag_column, *key)
        remaining = max(count, 1)
        sort_key = array(random_value, "student_no", *key)
        for bucket, bucket_size in sorted(
            rows.groupBy(_to_bucket(random_value)).count().collect()
        ):
            if remaining <= bucket_size:
                ranked = with_rank(
                    rows.filter(_to_bucket(random_value) == bucket).select(
                        sort_key.alias("lot")
                    ),
                    [],
                    ["lot"],
                    "rank",
                )
                [cutoff_row] = ranked.filter(col("rank") == remaining).collect()
                return rows.withColumn(flag_column, sort_key <= lit(cutoff_row.lot))
            remaining -= bucket_size
        return rows.withColumn(flag_column, lit(True))


def run_demo(
    school: SyntheticSchool,
    folder: str,
    templates: Templates = DEFAULT_TEMPLATES,
    with_pages: bool = False,
) -> DataFrame:
    """Write the school's exports, run the daily job on them, and return each student's raw values and risk score."""
    school.write(f"{folder}/exports")
    exports = Exports.from_csv(school.spark, f"{folder}/exports")
    result = DailyRun(
        school.spark, exports, templates, folder, DEMO, with_pages=with_pages
    ).run()
    if result.error:
        raise result.error
    scored = (
        result.outputs[STUDENTS] if result.outputs else scored_students(exports, DEMO)
    )

    daily_metrics_sql = "sort_array(collect_list(struct(line_no, session_attended_min AS minutes, practice_questions AS questions)))"
    agg_exprs_by_table = {
        ROSTER: ["INT(count(*)) AS roster_records"],
        METRICS: [
            f"{daily_metrics_sql}.minutes AS minutes",
            f"{daily_metrics_sql}.questions AS questions",
        ],
        NOTES: ["sort_array(collect_list(DATE(note_date))) AS note_dates"],
    }
    students = school.students()
    for table, agg_exprs in agg_exprs_by_table.items():
        aggregated = exports.raw(table).groupBy("student_id").agg(*map(expr, agg_exprs))
        students = students.join(aggregated, "student_id", "left")
    return students.join(
        scored.select("student_id", "risk_score", "risk_level"), "student_id"
    ).selectExpr(
        "student_no",
        "student_id",
        "campus_id",
        "cohort",
        "roster_records",
        "minutes",
        "questions",
        "coalesce(note_dates, array()) AS note_dates",
        "risk_score",
        "risk_level",
    )


@job
def demo_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEMO_SEED,
) -> DataFrame:
    """Run the daily job with a school's templates on synthetic data, generating one student per roster record."""
    school = SyntheticSchool(spark, read_table(spark, data_dir, ROSTER).count(), seed)
    return run_demo(
        school,
        resolve_output_folder(spark, output_dir),
        read_templates(spark, data_dir),
    )
