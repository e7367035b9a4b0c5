"""Small-file I/O and directory listings on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

# Directory next to the library's outputs, holding an empty ownership marker file named after each output.
CLAIM_MARKER_DIR = "_earlybell"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI in a form that Arrow file systems can resolve on any node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, decompressing it if its extension matches a codec."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    try:
        if codec := hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
            hadoop_path
        ):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, creating parent directories as needed, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def _claim_marker_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/{CLAIM_MARKER_DIR}/{name}"


def is_claimed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds output from a previous run."""
    return exists(spark, _claim_marker_path(path)) and exists(spark, path)


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as an output that later runs may overwrite. Raise if it exists without an ownership marker."""
    if not exists(spark, _claim_marker_path(path)):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by this library and will not be replaced"
            )
        write_text(spark, _claim_marker_path(path), "")


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small output file, overwriting the output of a previous run."""
    claim_output_path(spark, path)
    write_text(spark, path, text)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a directory that must not exist yet. It is deleted on application exit or by the returned callback."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return cleanup
