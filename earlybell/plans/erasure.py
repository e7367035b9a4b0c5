"""Delete departed students' personal data from a stored copy of the school's tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.drafting.replies import is_json, extract_student_ids
from earlybell.functions.cells import is_blank
from earlybell.functions.text import id_key
from earlybell.operators.rows import create_literal_df, union_by_name
from earlybell.operators.skew import salted_join
from earlybell.sources.tables import (
    CALLS,
    METRICS,
    NOTES,
    OUTCOMES,
    ROSTER,
    read_table,
    table_path,
)
from earlybell.storage import files
from earlybell.storage.workspace import materialized, resolve_output_folder, save_table

PII_TABLES = (ROSTER, METRICS, NOTES, OUTCOMES, CALLS)
RECEIPT = "erasure_receipt"

_RECEIPT_SCHEMA = "source_table string, rows_before bigint, rows_after bigint, ids_after bigint, replies_cleared bigint"


class ErasableStore:
    """Stores the PII tables under ``tables``, which any job can use as its data directory.

    Previous versions are not retained. New rows are staged in a standby copy, which then overwrites the table.
    Journal markers are written before and after the overwrite, so one complete copy survives an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.data_dir = f"{folder}/tables"

    def fill_from(self, data_dir: str) -> None:
        """Copy the PII tables from ``data_dir``, skipping any that are already in the store."""

        def copy_if_missing(table: str) -> None:
            if not self._marks(table):
                self._replace(table, read_table(self.spark, data_dir, table))

        self._for_each_table(copy_if_missing)

    def read(self, table: str) -> DataFrame:
        """Read a stored table, first completing any pending or interrupted overwrite."""
        if self._marks(table) % 2:
            save_table(
                read_table(self.spark, f"{self.folder}/standby", table),
                table_path(self.data_dir, table),
            )
            self._mark(table)
        return read_table(self.spark, self.data_dir, table)

    def erase(self, departed_students: DataFrame) -> DataFrame:
        """Erase every ``student_id`` in a DataFrame of any size, then write and return a receipt of counts.

        Id matching ignores surrounding spaces and ASCII case; blank ids never match. Call log rows are retained,
        but erased ids are removed from ``student_ids`` and any reply that may mention one is set to null.
        """
        with materialized(
            departed_students.select(_key("student_id")).dropna().distinct()
        ) as keys:
            receipt_rows = self._for_each_table(partial(self._erase_from, keys))
        return save_table(
            create_literal_df(self.spark, receipt_rows, _RECEIPT_SCHEMA),
            f"{self.folder}/{RECEIPT}",
        )

    def _erase_from(
        self, keys: DataFrame, table: str
    ) -> tuple[str, int, int, int, int]:
        stored = self.read(table)
        count_exprs = (count("*"), count("content") if table == CALLS else lit(0))
        rows_before, replies_before = stored.agg(*count_exprs).first()
        if table == CALLS:
            with materialized(
                stored.withColumn("call", monotonically_increasing_id())
            ) as calls:
                self._replace(table, _redact_calls(calls, keys).select(*stored.columns))
        else:
            keyed = stored.select("*", _key("student_id"))
            retained = salted_join(
                keyed, keys, ["key"], "left_anti", spread_by=stored.columns[:1]
            )
            self._replace(table, retained.select(*stored.columns))

        stored = self.read(table)
        rows_after, replies_after = stored.agg(*count_exprs).first()
        ids = (
            stored.select(explode("student_ids") if table == CALLS else "student_id")
            .dropna()
            .distinct()
        )
        return (
            table,
            rows_before,
            rows_after,
            ids.count(),
            replies_before - replies_after,
        )

    def _replace(self, table: str, rows: DataFrame) -> None:
        save_table(rows, table_path(f"{self.folder}/standby", table))
        self._mark(table)
        self.read(table)

    def _marks(self, table: str) -> int:
        return sum(
            name.isdigit()
            for name in files.list_names(self.spark, f"{self.folder}/journal/{table}")
        )

    def _mark(self, table: str) -> None:
        files.write_text(
            self.spark, f"{self.folder}/journal/{table}/{self._marks(table)}", ""
        )

    def _for_each_table(self, action: Callable[[str], object]) -> list:
        return list(
            run_concurrently(
                self.spark, {table: partial(action, table) for table in PII_TABLES}
            ).values()
        )


def _key(name: str) -> Column:
    return when(~is_blank(name), id_key(name)).alias("key")


def _redact_calls(calls: DataFrame, keys: DataFrame) -> DataFrame:
    id_arrays = (col("student_ids"), extract_student_ids())
    mentions = union_by_name(
        calls.select("call", explode(ids).alias("id")) for ids in id_arrays
    ).select("*", _key("id"))
    matched_mentions = salted_join(
        mentions, keys, ["key"], "left_semi", spread_by=["call"]
    )
    flagged_calls = calls.join(
        matched_mentions.groupBy("call").agg(collect_set("id").alias("gone")),
        "call",
        "left",
    )
    return flagged_calls.withColumns(
        {
            "student_ids": F.filter(
                "student_ids", lambda x: ~array_contains("gone", x).eqNullSafe(True)
            ),
            "content": when(isnull("gone") & is_json(), col("content")),
        }
    )


@job
def erase_departed_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase students who stopped attending from the stored tables and the call log, and return a receipt."""
    store = ErasableStore(spark, resolve_output_folder(spark, output_dir))
    store.fill_from(data_dir)
    return store.erase(read_table(spark, data_dir, OUTCOMES).filter("disengaged"))
