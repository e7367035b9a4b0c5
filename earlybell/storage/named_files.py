"""Read and write text files at exact paths, such as pages that link to each other.

Spark's writers generate their own file names, so tasks access the files through Arrow's file systems
(local or mounted, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from earlybell.concurrency import task_count
from earlybell.storage.files import full_uri


def write_files(df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``path`` under ``folder``."""
    # File creation dominates the cost, so set the partition count explicitly to prevent coalescing by size.
    repartitioned_df = df.select("path", "content").repartition(
        task_count(df.sparkSession), "path"
    )
    write_files_lazily(repartitioned_df, folder).write.format("noop").mode(
        "append"
    ).save()


def write_files_lazily(
    chunks_df: DataFrame, folder: str, header: str = ""
) -> DataFrame:
    """Return a DataFrame that writes the files under ``folder`` when evaluated, with one ``path`` row per file.

    Each file contains ``header`` followed by the ``content`` of its chunks, which must be consecutive rows in
    one partition. Files are written under a temporary name and renamed once complete, so task retries are safe.
    """
    uri = full_uri(chunks_df.sparkSession, folder)

    def concat_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        path_runs = pc.run_end_encode(batch["path"])
        contents = pa.ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], batch["content"]
        )
        concatenated = pc.binary_join(contents, pa.scalar(b"", batch["content"].type))
        return zip(path_runs.values.to_pylist(), concatenated.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        written_paths = []
        for path, chunks in groupby(
            (chunk for batch in batches for chunk in concat_by_path(batch)),
            itemgetter(0),
        ):
            parent = posixpath.dirname(f"{root}/{path}")
            temp_path = f"{parent}/.{uuid4().hex}.unfinished"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(b"".join([header.encode(), *map(itemgetter(1), chunks)]))
            fs.move(temp_path, f"{root}/{path}")
            written_paths.append(path)
        yield pa.record_batch({"path": pa.array(written_paths, pa.string())})

    return chunks_df.selectExpr("path", "BINARY(content) AS content").mapInArrow(
        write_partition, "path string"
    )


def read_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Read the ``content`` of each ``path`` under ``folder`` without listing any directories."""
    uri = full_uri(paths_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with fs.open_input_stream(f"{root}/{path}") as stream:
                    yield pa.record_batch(
                        {
                            "path": [path],
                            "content": [stream.read().decode(errors="replace")],
                        }
                    )

    repartitioned_df = paths_df.select("path").repartition(
        task_count(paths_df.sparkSession), "path"
    )
    return repartitioned_df.mapInArrow(read_partition, "path string, content string")
