"""Distribute this package to the executors so that their Python workers can import it."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

from earlybell.session import shared_folder
from earlybell.storage import files

_PACKAGE = Path(__file__).parents[1]

_supplied, _lock = WeakSet(), Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application.

    Does nothing if the package runs from an archive, since it was then already distributed with ``--py-files``.
    """
    with _lock:
        if spark.sparkContext in _supplied or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        name = f"earlybell-code-{uuid4().hex}"
        with ZipFile(zip_buffer, "w") as archive:
            for module_path in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(_PACKAGE.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = f"{shared_folder(spark)}/{name}"
        files.make_temporary_folder(spark, folder)
        spark.sparkContext.addPyFile(
            files.write_bytes(spark, f"{folder}/{name}.zip", zip_buffer.getvalue())
        )
        _supplied.add(spark.sparkContext)
