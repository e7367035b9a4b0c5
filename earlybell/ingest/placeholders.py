"""Replace blank ids with sequential placeholders so that no record is dropped for a missing id."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from earlybell.concurrency import once
from earlybell.functions.cells import is_blank
from earlybell.operators.ordering import RANGE_COLUMN, RangePartitioner, over
from earlybell.operators.rows import union_by_name

PLACEHOLDER_PREFIX = "UNKNOWN_"


def blank_flag_name(id_column: str) -> str:
    """Return the name of the flag column indicating that an id was blank in the source."""
    return f"{id_column}_was_blank"


def flag_blank_ids(records: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_was_blank`` flag for each id column of the raw records."""
    return records.withColumns(
        {blank_flag_name(name): is_blank(name) for name in id_columns}
    )


class BlankIds:
    """Assigns placeholders to the blank ids in one export.

    Records without blank ids are never shuffled. The rest are numbered in parallel partitions, each
    with a precomputed starting offset. A partition is a range of lines or, with ``scope`` columns, one
    uploaded file, which is numbered independently.
    """

    def __init__(
        self, records: DataFrame, id_columns: Sequence[str], scope: Sequence[str] = ()
    ) -> None:
        self._id_columns = list(id_columns)
        self._scope = list(scope)
        self._flags = [blank_flag_name(name) for name in id_columns]
        self._flagged = flag_blank_ids(records, id_columns)
        self._is_damaged = " OR ".join(self._flags)
        self._damaged = self._flagged.filter(self._is_damaged)
        self._ranges = once(
            lambda: RangePartitioner.of(self._damaged, "line_no", counting=self._flags)
        )

    def replaced(self, after: Sequence[BlankIds] = ()) -> DataFrame:
        """Return the flagged records with blank ids replaced by UNKNOWN_001, UNKNOWN_002, and so on.

        Numbering continues from the exports in ``after`` and proceeds one id column at a time,
        each in line order.
        """
        valid = self._flagged.filter(f"NOT ({self._is_damaged})").withColumns(
            dict.fromkeys(self._flags, lit(False))
        )
        with_offsets = (
            self._with_scope_counters(after)
            if self._scope
            else self._with_range_counters(after)
        )
        filled_ids = {}
        for name, flag in zip(self._id_columns, self._flags):
            sequence_no = f"{flag}_before + count_if({flag}) {over(self._scope or [RANGE_COLUMN], 'line_no')}"
            filled_ids[name] = expr(
                f"IF({flag}, format_string('{PLACEHOLDER_PREFIX}%03d', {sequence_no}), {name})"
            )
        return valid.union(
            with_offsets.withColumns(filled_ids).selectExpr(*valid.columns)
        )

    def _with_range_counters(self, after: Sequence[BlankIds]) -> DataFrame:
        partitioner, offsets = self._ranges(), {}
        offset = sum(
            sum(counts)
            for export in after
            for counts in export._ranges().counts.values()
        )
        for flag, counts in partitioner.counts.items():
            *offsets[f"{flag}_before"], offset = accumulate(counts, initial=offset)
        return partitioner.assign(self._damaged, **offsets)

    def _with_scope_counters(self, after: Sequence[BlankIds]) -> DataFrame:
        columns = [
            (export, flag) for export in (*after, self) for flag in export._flags
        ]
        blank_ids = union_by_name(
            export._damaged.filter(flag).selectExpr(*self._scope, f"{index} AS turn")
            for index, (export, flag) in enumerate(columns)
        )
        offsets = (
            expr(f"count_if(turn < {columns.index((self, flag))}) AS {flag}_before")
            for flag in self._flags
        )
        return self._damaged.join(
            blank_ids.groupBy(*self._scope).agg(*offsets), self._scope, "left"
        )
