"""SparkSession setup for the CLI and local use."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These defaults do not affect results; the library works with any SparkSession.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run compiles several hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams never drop late records, so state is unbounded and is kept on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, using ``local_cores`` local threads if set and the spark-submit master otherwise."""
    builder = SparkSession.builder.appName("earlybell").config(map=_DEFAULT_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=dict(options or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. If it is unset, only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="earlybell-"))
    return context.getCheckpointDir()
