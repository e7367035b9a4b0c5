"""Custom roster columns, which bypass cleaning, scoring and drafting and are joined back onto the output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from earlybell.functions.cells import as_text, quoted_col
from earlybell.sources.tables import EXPORT_COLUMNS, ROSTER


@dataclass(frozen=True)
class ExtraColumns:
    """Roster ``records`` with their ``line_no``, and a (name, expression) pair per extra column, in header order."""

    records: DataFrame
    cells: Sequence[tuple[str, Column]]

    @classmethod
    def of(cls, roster: DataFrame) -> ExtraColumns:
        """Find the roster columns that are not in the known schema."""
        known_columns = ("line_no", *EXPORT_COLUMNS[ROSTER])
        return cls(
            roster,
            [
                (name, quoted_col(name))
                for name in roster.columns
                if name not in known_columns
            ],
        )

    def added_to(self, students: DataFrame) -> DataFrame:
        """Left join the extra columns to ``students`` on ``line_no``, as strings with missing values set to null.

        Column names are preserved, except that empty or conflicting names get the prefix ``roster_``.
        """
        if not self.cells:
            return students
        names = list(students.columns)
        for name, _ in self.cells:
            while not name or name.lower() in map(str.lower, names):
                name = f"roster_{name}"
            names.append(name)
        columns = [
            column.cast("string").alias(f"_extra_{index}")
            for index, (_, column) in enumerate(self.cells)
        ]
        extras = self.records.select(col("line_no").cast("bigint"), *columns)
        joined = students.join(extras, "line_no", "left").select(
            *students.columns, *map(as_text, extras.columns[1:])
        )
        return joined.toDF(*names)
