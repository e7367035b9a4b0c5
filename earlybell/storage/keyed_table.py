"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from earlybell.storage import files
from earlybell.storage.workspace import materialized

# Number of buckets for a new table, defaulting to one per core. Fixed once the table is created.
BUCKETS_SETTING = "spark.earlybell.stateBuckets"

# Compact a bucket into a snapshot after this many upserts, to limit the versions merged per key on read.
SNAPSHOT_EVERY = 16


class _Commit(NamedTuple):
    number: str
    folder: str
    label: str


class KeyedTable:
    """A single-writer table with one current row per key.

    Rows are bucketed by the hash of the first key column, so lookups and compactions read only the buckets
    they need. An upsert writes its rows to a new folder, along with a manifest of the folders that make up
    each bucket, then commits atomically by creating an empty marker file. An interrupted write therefore
    leaves the table unchanged. Every upsert has a label that is applied at most once, so replaying a
    delivery or micro-batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self._stored_schema = f"{schema}, _version bigint, _removed boolean"

    @property
    def columns(self) -> list[str]:
        return list(self._types)

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not self._commits()

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._folder_of(label) is not None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``matching``.

        ``matching`` must contain the first key column, may contain the others, and should be cheap to compute.
        """
        buckets = self._buckets()
        if matching is None or not any(buckets):
            return self._current(buckets, range(len(buckets)))
        bucket_ids = matching.agg(collect_set(self._bucket(len(buckets)))).first()[0]
        return self._current(buckets, bucket_ids, matching)

    def read_where(self, condition: Column) -> DataFrame:
        """Return the current rows matching ``condition``, merging versions only for keys that have ever matched."""
        buckets = self._buckets()
        candidate_keys = (
            self._scan(self._paths(buckets, range(len(buckets))))
            .filter(condition)
            .select(*self.keys)
        )
        return self._current(buckets, range(len(buckets)), candidate_keys).filter(
            condition
        )

    def upsert(
        self, label: str, rows: DataFrame, remove_where: Column | None = None
    ) -> DataFrame:
        """Insert or replace ``rows``, which must have unique keys, and return the rows written under ``label``.

        Rows matching ``remove_where`` delete their key instead. Rows that have since been compacted into a
        snapshot are not returned.
        """
        if not self.has_applied(label):
            buckets = self._buckets()
            if to_compact := [
                bucket
                for bucket, folders in enumerate(buckets)
                if len(folders) >= SNAPSHOT_EVERY
            ]:
                self._commit(
                    f"snapshot-{uuid4().hex}",
                    self._current(buckets, to_compact),
                    replaced=set(to_compact),
                )
            self._commit(label, rows, removed=remove_where)
        folder = self._folder_of(label)
        commit_buckets = [[folder] * (folder in folders) for folders in self._buckets()]
        return self._current(commit_buckets, range(len(commit_buckets)))

    def rewrite(self, label: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. This is cheaper than an upsert that affects most keys."""
        if not self.has_applied(label):
            self._commit(label, rows, replaced=range(len(self._buckets())))

    def sync(self, label: str, rows: DataFrame) -> DataFrame:
        """Make the table match ``rows`` with a single upsert of the differences, and return the changed rows."""
        if self.is_new():
            return self.upsert(label, rows)
        value_columns = [name for name in self.columns if name not in self.keys]
        new_df = rows.selectExpr(*self._typed()).select(
            *self.keys, struct(*value_columns).alias("_new")
        )
        old_df = self.read().select(*self.keys, struct(*value_columns).alias("_old"))
        changes_df = new_df.join(old_df, self.keys, "full").filter("NOT _new <=> _old")
        return self.upsert(
            label,
            changes_df.select(*self.keys, "_new", "_new.*"),
            remove_where=isnull("_new"),
        )

    def merge(
        self,
        label: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert ``merge_fn(rows, existing_df)``, where ``existing_df`` holds the current rows for the same keys."""
        if self.is_new() or self.has_applied(label):
            return self.upsert(label, merge_fn(rows, self._current([], [])))
        with materialized(rows) as rows:
            return self.upsert(
                label, merge_fn(rows, self.read(matching=rows.select(*self.keys)))
            )

    def superseded_folders(self) -> list[str]:
        """Return the data folders superseded by later snapshots. Deleting them is left to the caller."""
        active = {folder for folders in self._buckets() for folder in folders}
        return [
            f"{self.path}/data/{commit.folder}"
            for commit in self._commits()[:-1]
            if commit.folder not in active
        ]

    def _typed(self) -> list[str]:
        return [
            f"CAST({name} AS {data_type})" for name, data_type in self._types.items()
        ]

    def _bucket(self, count: int) -> Column:
        return expr(
            f"INT(pmod(xxhash64(CAST({self.keys[0]} AS {self._types[self.keys[0]]})), {count}))"
        )

    def _commit(
        self,
        label: str,
        rows: DataFrame,
        removed: Column | None = None,
        replaced: Collection[int] = (),
    ) -> None:
        version = len(self._commits())
        buckets = self._buckets()
        commit = _Commit(f"{version:010d}", uuid4().hex, quote(label, safe=""))
        folder = f"{self.path}/data/{commit.folder}"
        flagged_df = rows.withColumn(
            "_removed", lit(False) if removed is None else removed
        )
        output_df = flagged_df.selectExpr(
            *self._typed(), f"{version}L AS _version", "_removed"
        )
        output_df = output_df.withColumn("_bucket", self._bucket(len(buckets)))
        output_df.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(
            folder
        )

        written_names = set(files.list_names(self.spark, folder))
        manifest = [
            folders * (bucket not in replaced)
            + [commit.folder] * (f"_bucket={bucket}" in written_names)
            for bucket, folders in enumerate(buckets)
        ]
        files.write_text(self.spark, f"{folder}/_buckets.json", json.dumps(manifest))
        files.write_text(self.spark, f"{self.path}/commits/{'+'.join(commit)}", "")

    def _commits(self) -> list[_Commit]:
        names = files.list_names(self.spark, f"{self.path}/commits")
        return [_Commit(*name.split("+")) for name in names if not name.startswith(".")]

    def _folder_of(self, label: str) -> str | None:
        return next(
            (
                commit.folder
                for commit in self._commits()
                if unquote(commit.label) == label
            ),
            None,
        )

    def _buckets(self) -> list[list[str]]:
        """Return the data folders of each bucket."""
        if commits := self._commits():
            return json.loads(
                files.read_text(
                    self.spark, f"{self.path}/data/{commits[-1].folder}/_buckets.json"
                )
            )
        return [[]] * int(
            self.spark.conf.get(
                BUCKETS_SETTING, str(self.spark.sparkContext.defaultParallelism)
            )
        )

    def _paths(
        self, buckets: Sequence[Sequence[str]], bucket_ids: Iterable[int]
    ) -> list[str]:
        return [
            f"{self.path}/data/{folder}/_bucket={bucket}"
            for bucket in bucket_ids
            for folder in buckets[bucket]
        ]

    def _current(
        self,
        buckets: Sequence[Sequence[str]],
        bucket_ids: Collection[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        df = self._scan(self._paths(buckets, bucket_ids))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if any(len(buckets[bucket]) > 1 for bucket in bucket_ids):
            version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
            df = df.withColumn("_age", row_number().over(version_window)).filter(
                col("_age") == 1
            )
        return df.filter("NOT _removed").selectExpr(*self.columns)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self._stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)
