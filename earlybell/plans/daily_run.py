"""The daily job: ingest exports, score students, draft messages, and write the outputs and run log."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, count, inline, lit, struct

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.drafting.calls import (
    CallConfig,
    generate_drafts,
    offline_usage,
    require_api_key,
)
from earlybell.drafting.protocol import Service
from earlybell.drafting.templates import (
    DRAFT_COLUMNS,
    Templates,
    read_templates,
    with_template_drafts,
)
from earlybell.functions.cells import quoted_col
from earlybell.ingest.exports import Exports
from earlybell.ingest.students import STUDENT_COLUMNS, student_table
from earlybell.operators.rows import union_by_name
from earlybell.plans.run_log import RUN_LOG, RunLog, read_run_log
from earlybell.quality.events import write_events
from earlybell.reports.campuses import (
    CAMPUS_LISTS,
    get_campus_list_locations,
    write_campus_lists,
)
from earlybell.reports.dashboard import DASHBOARD, write_dashboard
from earlybell.reports.management import REPORT, write_report
from earlybell.reports.pages import DASHBOARD_PAGES, write_pages
from earlybell.reports.parent_messages import PARENT_MESSAGES, write_parent_messages
from earlybell.reports.rankings import PRIORITY_LIST, write_priority_list
from earlybell.scoring.risk import SCORE_COLUMNS, scored_students
from earlybell.settings import COURSE_SETTINGS, InvalidSettings, Settings
from earlybell.sources.tables import EXPORT_COLUMNS, ROSTER, InvalidExport
from earlybell.storage import files
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table

logger = logging.getLogger(__name__)

STUDENTS = "students"
ENRICHED_COLUMNS = (*STUDENT_COLUMNS, *SCORE_COLUMNS, *DRAFT_COLUMNS)

# Maps output names to their keys in the output listing. Campus lists are keyed separately, one per campus.
_OUTPUT_KEYS = {
    PRIORITY_LIST: "priority_list",
    DASHBOARD: "dashboard",
    PARENT_MESSAGES: "whatsapp",
    REPORT: "report",
    RUN_LOG: "run_log",
}


@dataclass
class RunResult:
    """The result of a run. ``outputs`` holds DataFrames over the written data and is empty unless the run succeeded.

    Outputs partitioned by campus are excluded because opening one lists every partition directory.
    """

    log: RunLog
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    error: Exception | None = None

    @property
    def exit_code(self) -> int:
        return 0 if self.outputs else 1


@dataclass(frozen=True)
class DailyRun:
    """A single run of the daily job. Without a ``service``, drafts come from templates only.

    Each output overwrites a fixed path under ``folder``, so reruns need no cleanup. Only service
    responses accumulate across runs, to avoid paying for the same response twice.
    ``with_pages`` adds the browser dashboard; once it exists in a folder, every run refreshes it.
    ``with_roster_columns`` passes extra roster columns through to the student table. ``one_by_one`` writes
    outputs sequentially instead of concurrently. ``on_written`` is called with each output's name on completion.
    """

    spark: SparkSession
    exports: Exports
    templates: Templates
    folder: str
    settings: Settings
    service: Service | None = None
    parallel_calls: int | None = None
    with_pages: bool = False
    with_roster_columns: bool = False
    one_by_one: bool = False
    on_written: Callable[[str], None] = partial(logger.info, "Wrote %s")

    def run(self) -> RunResult:
        """Run the job. Errors produce a partial run log, but a missing API key or an empty roster writes nothing."""
        log = RunLog()
        try:
            require_api_key(self.spark, self.service)
            if load_exports(self.spark, self.exports)[ROSTER].isEmpty():
                logger.error("The roster has no students; nothing was written")
                return RunResult(log)
            tables = run_concurrently(
                self.spark,
                {
                    STUDENTS: partial(self._write_students, log),
                    "events": partial(self._write_events, log),
                },
            )
            outputs = self._publish(**tables)
            log.write(self.spark, self.folder)
        except InvalidSettings as error:
            logger.error("Invalid settings: %s", error)
            return RunResult(log, error=error)
        except Exception as error:
            self._record_failure(log, error)
            return RunResult(log, error=error)
        return RunResult(
            log,
            {
                **outputs,
                STUDENTS: tables[STUDENTS],
                RUN_LOG: read_run_log(self.spark, self.folder),
            },
        )

    def _write_students(self, log: RunLog) -> DataFrame:
        scored = scored_students(self.exports, self.settings)
        if self.service is None:
            # Templates are rendered row by row, so the scores do not need to be materialized.
            students = self._save_students(with_template_drafts(scored, self.templates))
            log.record_scores(students)
            log.record_usage(offline_usage(students))
            return students

        scored = materialize(scored.select(*STUDENT_COLUMNS, *SCORE_COLUMNS, "line_no"))
        log.record_scores(scored)
        call_config = CallConfig.for_run(
            self.service, self.folder, self.settings, self.parallel_calls
        )
        drafted, usage = generate_drafts(
            scored, self.templates, self.settings, call_config
        )
        log.record_usage(usage)
        return self._save_students(drafted)

    def _save_students(self, drafted: DataFrame) -> DataFrame:
        students = drafted.select(*ENRICHED_COLUMNS, "line_no")
        if self.with_roster_columns:
            students = self.exports.extra_columns().added_to(students)
        return save_table(students, f"{self.folder}/{STUDENTS}")

    def _write_events(self, log: RunLog) -> DataFrame:
        events = write_events(self.exports, self.folder)
        log.record_events(events)
        return events

    def _publish(self, students: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
        students = students.select(*ENRICHED_COLUMNS, "line_no")
        writers = {
            PRIORITY_LIST: partial(write_priority_list, students),
            CAMPUS_LISTS: partial(write_campus_lists, students),
            PARENT_MESSAGES: partial(write_parent_messages, students),
            DASHBOARD: partial(write_dashboard, students),
            REPORT: partial(write_report, students, events, self.settings),
        }
        if self.with_pages or files.is_claimed(
            self.spark, f"{self.folder}/{DASHBOARD_PAGES}"
        ):
            writers[DASHBOARD_PAGES] = partial(
                write_pages, students, self.settings.as_of
            )

        def write_output(name: str) -> DataFrame | None:
            output_df = writers[name](self.folder)
            self.on_written(name)
            return output_df

        if self.one_by_one:
            outputs = {name: write_output(name) for name in writers}
        else:
            outputs = run_concurrently(
                self.spark, {name: partial(write_output, name) for name in writers}
            )
        return {name: output for name, output in outputs.items() if output is not None}

    def _record_failure(self, log: RunLog, error: Exception) -> None:
        # Exception messages may contain cell values, so log only the error type and traceback.
        error_condition = (
            error.getCondition() if hasattr(error, "getCondition") else None
        )
        stack_trace = "".join(traceback.format_tb(error.__traceback__))
        logger.error(
            "The run failed with %s\n%s",
            error_condition or type(error).__name__,
            stack_trace,
        )
        if isinstance(error, InvalidExport):
            logger.error("%s", error)
        log.errors_encountered.append("unrecoverable_error")
        try:
            log.write(self.spark, self.folder)
        except Exception as write_error:
            logger.error(
                "The partial run log could not be written: %s",
                type(write_error).__name__,
            )


def load_exports(spark: SparkSession, exports: Exports) -> dict[str, DataFrame]:
    """Load all three exports concurrently, so a missing export fails the job before any output is written."""
    return run_concurrently(
        spark, {table: partial(exports.prepare, table) for table in EXPORT_COLUMNS}
    )


def list_outputs(
    spark: SparkSession, outputs: dict[str, DataFrame], folder: str
) -> DataFrame:
    """Return the key, persisted row count and location of each output of a successful run."""
    output_summaries = [
        outputs[name].agg(
            lit(key).alias("output_key"),
            count("*").alias("row_count"),
            lit(f"{folder}/{name}").alias("location"),
        )
        for name, key in _OUTPUT_KEYS.items()
    ]
    campuses = get_campus_list_locations(spark, folder)
    campus_key = concat(lit("campus_"), "campus_id").alias("output_key")
    return union_by_name(
        [*output_summaries, campuses.select(campus_key, "row_count", "location")]
    )


@job
def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read, clean and join the three CSV exports, then write the student table and data quality events."""
    exports = Exports.from_csv(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    writers = {
        STUDENTS: lambda: save_table(
            student_table(exports).select(*STUDENT_COLUMNS), f"{folder}/{STUDENTS}"
        ),
        "events": lambda: write_events(exports, folder),
    }
    return run_concurrently(spark, writers)[STUDENTS]


@job
def score_with_roster_columns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the CSV exports, write the student table with extra roster columns, and return those columns unpivoted."""
    exports = Exports.from_csv(spark, data_dir)
    scored = scored_students(exports, settings).select(
        *STUDENT_COLUMNS, *SCORE_COLUMNS, "line_no"
    )
    students = save_table(
        exports.extra_columns().added_to(scored),
        f"{resolve_output_folder(spark, output_dir)}/{STUDENTS}",
    )
    extra_columns = enumerate(students.columns[len(scored.columns) :], start=1)
    cells = array(
        *(
            struct(lit(name), lit(position), quoted_col(name).alias("cell"))
            for position, name in extra_columns
        )
    )
    unpivoted = inline(
        cells.cast(
            "array<struct<column_name: string, position: int, cell_value: string>>"
        )
    )
    return students.select("student_id", unpivoted, "risk_score")


@job
def publish_outputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job with the drafting service disabled and list its outputs."""
    exports = Exports.from_tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    result = DailyRun(
        spark, exports, read_templates(spark, data_dir), folder, settings
    ).run()
    if result.error:
        raise result.error
    if not result.outputs:
        return spark.createDataFrame(
            [], "output_key string, row_count bigint, location string"
        )
    return list_outputs(spark, result.outputs, folder)
