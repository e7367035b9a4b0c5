"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result that several steps read is written there as a table. Unlike a cache it outlives any
executor, and Spark plans the following joins from its true size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from earlybell.session import shared_folder
from earlybell.storage.files import claim_output_path, make_temporary_folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new unique path in the shared folder."""
    return output_dir or f"{shared_folder(spark)}/earlybell-output-{uuid4().hex}"


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer whose ``save()`` writes ``frame`` to ``path``, overwriting any previous run's output."""
    claim_output_path(frame.sparkSession, path)
    return frame.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def save_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``frame`` and read it back."""
    create_overwrite_writer(frame, path).partitionBy(*partition_by).save(
        format="parquet"
    )
    return _read_written_table(frame, path)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``frame`` and return the whole table."""
    create_overwrite_writer(frame, path).partitionBy(*partition_by).save(
        format="parquet", partitionOverwriteMode="dynamic"
    )
    return _read_written_table(frame, path)


def materialize(
    frame: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize ``frame`` as a temporary table that lasts until the application ends."""
    folder = _scratch_folder(frame.sparkSession)
    make_temporary_folder(frame.sparkSession, folder)
    frame.write.partitionBy(*partition_by).parquet(
        f"{folder}/rows", compression=compression
    )
    return _read_written_table(frame, f"{folder}/rows")


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block. Use this for steps that run repeatedly."""
    folder = _scratch_folder(frame.sparkSession)
    cleanup = make_temporary_folder(frame.sparkSession, folder)
    try:
        frame.write.parquet(f"{folder}/rows")
        yield _read_written_table(frame, f"{folder}/rows")
    finally:
        cleanup()


def _scratch_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/earlybell-scratch-{uuid4().hex}"


def _read_written_table(frame: DataFrame, path: str) -> DataFrame:
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return table if table.columns == frame.columns else table.select(*frame.columns)
