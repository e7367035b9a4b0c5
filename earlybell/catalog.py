"""Registry of the jobs that the CLI can list and run."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "sources",
    "ingest",
    "quality",
    "scoring",
    "reports",
    "drafting",
    "outreach",
    "learning",
    "plans",
    "streaming",
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes ``(spark, data_dir)`` as a job, keyed by its name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered school data jobs, keyed and sorted by name."""
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def required_arguments(function: Job) -> list[str]:
    """Return the names of a job's required parameters, excluding ``spark`` and ``data_dir``."""
    parameters = list(inspect.signature(function).parameters.values())[2:]
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
