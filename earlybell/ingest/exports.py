"""Load and clean the three raw exports. Cleaning fixes invalid values and never drops a record."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, startswith

from earlybell.catalog import job
from earlybell.concurrency import once
from earlybell.functions.cells import as_date, as_measure, as_text
from earlybell.ingest.extra_columns import ExtraColumns
from earlybell.ingest.placeholders import PLACEHOLDER_PREFIX, BlankIds, flag_blank_ids
from earlybell.operators.rows import aggregate_latest_by_key, get_latest_records
from earlybell.sources.csv_exports import CsvExport
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    HEADER_ALIASES,
    MEASURES,
    METRICS,
    NOTES,
    ROSTER,
    ROSTER_DETAIL_COLUMNS,
    conform_to_export_schema,
    read_table,
    table_path,
)

# The id columns of each export, in the order in which placeholders are numbered.
ID_COLUMNS = {
    ROSTER: ("student_id", "campus_id"),
    METRICS: ("student_id",),
    NOTES: ("student_id",),
}


def parse_roster(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Convert missing roster details to null, leaving ``student_id`` unchanged."""
    parsed = records.withColumns(
        {name: as_text(name) for name in ROSTER_DETAIL_COLUMNS}
    )
    return parsed.selectExpr(*scope, "student_id", "line_no", *ROSTER_DETAIL_COLUMNS)


def parse_metrics(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Parse metric dates and measures from strings, leaving ``student_id`` unchanged."""
    parsed_columns = {
        "metric_date": as_date("metric_date"),
        **{name: as_measure(name) for name in MEASURES},
    }
    return records.withColumns(parsed_columns).selectExpr(
        *scope, "line_no", *EXPORT_COLUMNS[METRICS]
    )


def parse_notes(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Parse note dates and convert missing values to null, leaving ``student_id`` unchanged."""
    text_columns = {
        name: as_text(name) for name in ("note_id", "facilitator_email", "note_text")
    }
    parsed = records.withColumns({"note_date": as_date("note_date"), **text_columns})
    return parsed.selectExpr(*scope, "line_no", *EXPORT_COLUMNS[NOTES])


class Exports:
    """The roster, daily metrics and notes exports, loaded as raw strings.

    ``loader`` returns an export by table name and is called only for the exports a job needs. With
    ``scope`` columns, the DataFrames hold multiple independent datasets, such as campus uploads, which
    every step processes separately. ``extra_columns`` returns the roster columns outside the known schema.

    Instances are thread-safe. Each thread blocks only on the exports it needs.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        scope: Sequence[str] = (),
        extra_columns: Callable[[], ExtraColumns] | None = None,
    ) -> None:
        self.raw = once(loader)
        self.extra_columns = extra_columns or (
            lambda: ExtraColumns.of(self.raw(ROSTER))
        )
        self.scope = tuple(scope)
        self.student_key = [*scope, "student_id"]
        self._blank_ids = once(
            lambda table: BlankIds(self.raw(table), ID_COLUMNS[table], scope)
        )
        self._identified = once(self._with_placeholders)
        self._roster_imitates_placeholders = once(
            lambda: _has_placeholder_like_ids(self.raw(ROSTER))
        )

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Exports:
        """Load the exports from Parquet tables in ``data_dir``."""
        read_full_roster = partial(spark.read.parquet, table_path(data_dir, ROSTER))
        return cls(
            partial(read_table, spark, data_dir),
            extra_columns=lambda: ExtraColumns.of(read_full_roster()),
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        aliases: Mapping[str, str] = HEADER_ALIASES,
    ) -> Exports:
        """Load the exports from CSV files in ``folder``. ``aliases`` defines alternative column headers."""
        get_export = once(partial(CsvExport, spark, folder, aliases=aliases))
        return cls(
            lambda table: get_export(table).table(),
            extra_columns=lambda: ExtraColumns(
                get_export(ROSTER).records, get_export(ROSTER).cells(unknown_only=True)
            ),
        )

    @classmethod
    def from_frames(
        cls, roster: DataFrame, metrics: DataFrame, notes: DataFrame
    ) -> Exports:
        """Create the exports from DataFrames, each with a unique ``line_no`` that orders its records."""
        frames = {ROSTER: roster, METRICS: metrics, NOTES: notes}
        return cls(
            lambda table: conform_to_export_schema(frames[table], table),
            extra_columns=partial(ExtraColumns.of, roster),
        )

    def with_table(self, table: str, loader: Callable[[], DataFrame]) -> Exports:
        """Return a copy in which the raw records of ``table`` are loaded lazily from ``loader``."""
        updated = Exports(
            lambda name: loader() if name == table else self.raw(name), self.scope
        )
        updated_blank_ids = updated._blank_ids
        updated._blank_ids = lambda name: (
            updated_blank_ids(name) if name == table else self._blank_ids(name)
        )
        return updated

    def prepare(self, table: str) -> DataFrame:
        """Load a raw export. For the roster, also precompute the counts that would otherwise block later steps."""
        if table == ROSTER:
            _ = self.roster, self._roster_imitates_placeholders()
        return self.raw(table)

    def identified(self, table: str) -> DataFrame:
        """Return an export with blank ids replaced by placeholders and all other values still raw."""
        return self._identified(table)

    @cached_property
    def roster(self) -> DataFrame:
        """The latest record for each student, with the student's record count in ``versions``."""
        records = parse_roster(self.identified(ROSTER), self.scope)
        return aggregate_latest_by_key(
            records, self.student_key, expr("count(*) AS versions")
        )

    @cached_property
    def students(self) -> DataFrame:
        """The deduplicated ``roster`` without the ``versions`` count."""
        return get_latest_records(
            parse_roster(self.identified(ROSTER), self.scope), self.student_key
        )

    @cached_property
    def metrics(self) -> DataFrame:
        """All cleaned metric records."""
        return parse_metrics(self.identified(METRICS), self.scope)

    @cached_property
    def notes(self) -> DataFrame:
        """All cleaned notes."""
        return parse_notes(self.identified(NOTES), self.scope)

    @cached_property
    def metrics_to_match(self) -> DataFrame:
        """Cleaned metrics for jobs that keep only records matching the roster."""
        return parse_metrics(self.to_match(METRICS), self.scope)

    @cached_property
    def notes_to_match(self) -> DataFrame:
        """Cleaned notes for jobs that keep only records matching the roster."""
        return parse_notes(self.to_match(NOTES), self.scope)

    def to_match(self, table: str) -> DataFrame:
        """Return raw activity records with blank ids flagged, ready to join to the roster.

        A blank id matches no student, and neither does its placeholder unless the raw roster contains
        that literal id. Numbering needs extra scans, so it runs only if the roster has placeholder-like ids.
        """
        flagged = flag_blank_ids(self.raw(table), ID_COLUMNS[table])
        return (
            self.identified(table) if self._roster_imitates_placeholders() else flagged
        )

    def _with_placeholders(self, table: str) -> DataFrame:
        tables = list(ID_COLUMNS)
        return self._blank_ids(table).replaced(
            after=[self._blank_ids(name) for name in tables[: tables.index(table)]]
        )


def _has_placeholder_like_ids(roster: DataFrame) -> bool:
    return not roster.filter(
        startswith("student_id", lit(PLACEHOLDER_PREFIX))
    ).isEmpty()


@job
def clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the roster and keep the latest record for each student."""
    return Exports.from_tables(spark, data_dir).roster


@job
def clean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and numbers in the daily metrics, keeping every record."""
    return Exports.from_tables(spark, data_dir).metrics


@job
def clean_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates of the facilitator notes, keeping every note and its full text."""
    return Exports.from_tables(spark, data_dir).notes
