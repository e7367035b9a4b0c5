"""Command-line interface: ``python -m earlybell daily | demo | list | run``. The exit code is 0 or 1."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date
from typing import NoReturn

from pyspark.sql import SparkSession

from earlybell.catalog import all_jobs, required_arguments
from earlybell.drafting.language_model import LanguageModelClient
from earlybell.drafting.protocol import Service
from earlybell.drafting.templates import (
    DEFAULT_TEMPLATES,
    load_templates,
    allow_any_column,
)
from earlybell.ingest.exports import Exports
from earlybell.plans.daily_run import DailyRun
from earlybell.plans.demo import DEMO_SEED, SyntheticSchool, run_demo
from earlybell.reports.dashboard import SearchFilter
from earlybell.session import get_session
from earlybell.settings import COURSE_SETTINGS, InvalidSettings, Settings, Weights
from earlybell.sources.tables import HEADER_ALIASES, InvalidExport

logger = logging.getLogger(__name__)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise InvalidSettings(message)


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_search(text: str) -> SearchFilter:
    return SearchFilter(*(part or None for part in text.split(":", 2)))


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine rather than under spark-submit",
    )

    add_scoring_arg = parser.add_argument_group("scoring").add_argument
    add_scoring_arg(
        "--high-from",
        type=float,
        default=COURSE_SETTINGS.high_from,
        help="lowest HIGH score (%(default)s)",
    )
    add_scoring_arg(
        "--critical-from",
        type=float,
        default=COURSE_SETTINGS.critical_from,
        help="lowest CRITICAL score (%(default)s)",
    )
    add_scoring_arg(
        "--weights",
        type=float,
        nargs=4,
        default=(),
        metavar=("ATTENDANCE", "PRACTICE", "TREND", "NOTES"),
    )
    add_scoring_arg(
        "--period-days",
        type=int,
        default=COURSE_SETTINGS.period_days,
        help="days that the metrics cover (%(default)s)",
    )

    add_drafting_arg = parser.add_argument_group("drafting").add_argument
    add_drafting_arg(
        "--drafting",
        choices=("on", "off"),
        help="off uses only templates (on if a service is named)",
    )
    add_drafting_arg(
        "--batch-size",
        type=int,
        default=COURSE_SETTINGS.batch_size,
        help="students per request (%(default)s)",
    )
    add_drafting_arg(
        "--wave-requests",
        type=int,
        default=COURSE_SETTINGS.wave_requests,
        help="requests between saves (%(default)s)",
    )
    add_drafting_arg(
        "--largest-family",
        type=int,
        default=COURSE_SETTINGS.largest_family,
        help="siblings on one phone (%(default)s)",
    )
    add_drafting_arg(
        "--service", metavar="MODULE:FUNCTION", help="your own drafting service"
    )
    add_drafting_arg("--model-url", help="the messages endpoint of a language model")
    add_drafting_arg("--model", help="the model's name")
    add_drafting_arg(
        "--model-key-variable",
        help="the executors' environment variable that holds the key",
    )
    add_drafting_arg(
        "--model-header",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="earlybell", description="Find the students who need a call today."
    )
    subparsers = parser.add_subparsers(required=True)

    daily_parser = subparsers.add_parser(
        "daily", parents=[_build_common_parser()], help="run the whole daily job"
    )
    daily_parser.set_defaults(command=_run_daily)
    daily_parser.add_argument(
        "--input", required=True, help="the folder with the three exports"
    )
    daily_parser.add_argument(
        "--output", required=True, help="the folder for all outputs"
    )
    daily_parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="the day to score for"
    )
    daily_parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    daily_parser.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "CSV_HEADER"),
    )
    daily_parser.add_argument(
        "--templates",
        help="a Parquet table of fallback texts, in place of the built-in ones",
    )
    daily_parser.add_argument(
        "--any-template-field",
        action="store_true",
        help="let templates name any student column",
    )
    daily_parser.add_argument(
        "--roster-columns",
        action="store_true",
        help="keep extra roster columns in the student table",
    )
    daily_parser.add_argument(
        "--one-by-one",
        action="store_true",
        help="write the outputs in turn, on a crowded cluster",
    )
    daily_parser.add_argument(
        "--parallel-calls", type=_positive_int, help="the most service calls at once"
    )
    daily_parser.add_argument(
        "--pages",
        action="store_true",
        help="also write each campus's dashboard for the browser",
    )

    demo_parser = subparsers.add_parser(
        "demo", help="invent a school and run the daily job on it"
    )
    demo_parser.set_defaults(command=_run_demo)
    demo_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the invented exports and all outputs",
    )
    demo_parser.add_argument(
        "--students", type=_positive_int, default=300, help="(%(default)s)"
    )
    demo_parser.add_argument(
        "--seed", type=int, default=DEMO_SEED, help="(%(default)s)"
    )
    demo_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine rather than under spark-submit",
    )

    subparsers.add_parser("list", help="say what each job does").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[_build_common_parser()],
        help="run one job and show or save its result",
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="the folder with the input tables",
    )
    run_parser.add_argument(
        "--output",
        dest="output_dir",
        help="the folder for what the job writes and keeps",
    )
    run_parser.add_argument(
        "--save",
        help="write the result as Parquet at this new path rather than showing it",
    )
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=COURSE_SETTINGS.as_of,
        help="(%(default)s)",
    )
    add_job_arg = run_parser.add_argument_group(
        "for the jobs that take them"
    ).add_argument
    add_job_arg("--label", help="names a delivery, so that it counts once")
    add_job_arg("--campuses", nargs="+")
    add_job_arg(
        "--search",
        dest="searches",
        action="append",
        type=_parse_search,
        metavar="CAMPUS:LEVEL:NAME",
    )
    add_job_arg("--seed", type=int)
    add_job_arg("--files-per-batch", type=_positive_int)
    for flag in ("--since", "--quiz-day", "--next-quiz", "--refresh-to"):
        add_job_arg(flag, type=date.fromisoformat)
    return parser


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        as_of=options.as_of,
        period_days=options.period_days,
        weights=Weights(*options.weights),
        high_from=options.high_from,
        critical_from=options.critical_from,
        batch_size=options.batch_size,
        wave_requests=options.wave_requests,
        largest_family=options.largest_family,
    )


def _build_service(options: argparse.Namespace) -> Service | None:
    if options.drafting == "off":
        return None
    if options.service:
        return pkgutil.resolve_name(options.service)
    if options.model_url and options.model:
        return LanguageModelClient(
            options.model_url,
            options.model,
            options.model_key_variable,
            dict(options.model_header),
        )
    if options.drafting or options.model_url or options.model:
        raise InvalidSettings(
            "drafting needs --service, or both --model-url and --model"
        )
    return None


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_session(options.local_cores)


def _run_daily(options: argparse.Namespace) -> int:
    settings = _build_settings(options)
    service = _build_service(options)
    spark = _get_or_create_session(options)
    if options.format == "csv":
        exports = Exports.from_csv(
            spark, options.input, HEADER_ALIASES | dict(options.alias)
        )
    else:
        exports = Exports.from_tables(spark, options.input)
    templates = (
        load_templates(spark.read.parquet(options.templates))
        if options.templates
        else DEFAULT_TEMPLATES
    )
    daily_run = DailyRun(
        spark,
        exports,
        allow_any_column(templates) if options.any_template_field else templates,
        options.output,
        settings,
        service,
        options.parallel_calls,
        with_pages=options.pages,
        with_roster_columns=options.roster_columns,
        one_by_one=options.one_by_one,
    )
    return daily_run.run().exit_code


def _run_demo(options: argparse.Namespace) -> int:
    run_demo(
        SyntheticSchool(
            _get_or_create_session(options), options.students, options.seed
        ),
        options.output,
        with_pages=True,
    )
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job_func in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job_func).splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job_func = all_jobs().get(options.job)
    if job_func is None:
        raise InvalidSettings(f"there is no job {options.job!r}; see the list command")
    all_args = {
        **vars(options),
        "settings": _build_settings(options),
        "service": _build_service(options),
    }
    provided_args = {
        name: value for name, value in all_args.items() if value is not None
    }
    if missing_args := [
        name for name in required_arguments(job_func) if name not in provided_args
    ]:
        raise InvalidSettings(f"{options.job} needs {' and '.join(missing_args)}")

    job_kwargs = {
        name: provided_args[name]
        for name in inspect.signature(job_func).parameters
        if name in provided_args
    }
    result_df = job_func(_get_or_create_session(options), **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options = _build_parser().parse_args(argv)
        return options.command(options)
    except InvalidSettings as error:
        logger.error("Invalid settings: %s", error)
    except InvalidExport as error:
        logger.error("Invalid export: %s", error)
    return 1
