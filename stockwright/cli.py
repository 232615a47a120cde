"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from stockwright import plans
from stockwright.functions.dates import parse_day
from stockwright.plans.batch import DayFailed
from stockwright.plans.daily import daily_replenishment_run, stage_run_report
from stockwright.plans.ingest import daily_run_from_files
from stockwright.session import build_session
from stockwright.sources.database import MasterDatabase
from stockwright.sources.day_table import WRITE_OPTIONS

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

# Parsers for options whose type cannot be inferred from their default.
_OPTION_TYPES = {"day": parse_day, "parameters": json.loads}
# Jobs that report failed days in their result, mapped to the filter that selects those rows.
_FAILED_ROW_FILTERS = {
    daily_replenishment_run: "status NOT IN ('OK', 'INCOMPLETE')",
    daily_run_from_files: "status NOT IN ('OK', 'INCOMPLETE')",
    stage_run_report: "outcome = 'FAILED'",
}


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in ``stockwright.plans``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    module_jobs = (
        get_module_jobs(importlib.import_module(module.name)) for module in modules
    )
    return {name: job for jobs in module_jobs for name, job in jobs.items()}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if next(iter(inspect.signature(job).parameters), None) == "spark"
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockwright", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or find_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument("--output", help="write the result to this new folder")
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the job named in ``argv``. Return 1 if any day of the daily batch failed, else 0."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    spark = build_session()
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    if job_kwargs.get("masters"):
        jdbc_options = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        )
        job_kwargs["masters"] = MasterDatabase(spark, args.masters, jdbc_options)
    try:
        result = args.job(spark, **job_kwargs)
    except DayFailed as error:
        log.error("%s", error)
        return 1
    if args.output:
        writer = result.write.format(args.format)
        writer.options(**WRITE_OPTIONS.get(args.format, {})).save(args.output)
    else:
        result.show(args.show, truncate=False)
    failure_filter = _FAILED_ROW_FILTERS.get(args.job)
    return int(
        failure_filter is not None and not result.filter(failure_filter).isEmpty()
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    required = default is parameter.empty
    if parameter.name == "masters":
        parser.add_argument(flag, required=required, metavar="JDBC_URL")
        parser.add_argument(
            "--jdbc-options",
            type=Path,
            metavar="FILE",
            help="JSON with the user and password",
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif required or default is None:
        parser.add_argument(
            flag, required=required, type=_OPTION_TYPES.get(parameter.name, str)
        )
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
