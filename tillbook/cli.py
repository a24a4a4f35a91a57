"""CLI: ``python -m tillbook JOB DATA_DIR [options]``. Options are generated from each job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time
from types import UnionType

from pyspark.sql import SparkSession

from tillbook.catalog import JOBS, Job
from tillbook.session import build_session
from tillbook.storage.scratch import tidy_scratch

_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    time: {"type": time.fromisoformat, "metavar": "HH:MM"},
    Sequence[str]: {"nargs": "+"},
}


def _add_job_subparser(subparsers, name: str, job: Job, now: datetime) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    time_defaults = {"as_of": now.date(), "at": now.time().replace(microsecond=0)}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        param_type = parameter.annotation
        param_type = (
            typing.get_args(param_type)[0]
            if isinstance(param_type, UnionType)
            else param_type
        )
        if param_type in _OPTION_TYPES:
            default = time_defaults.get(parameter.name, parameter.default)
            option_kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **option_kwargs,
                **_OPTION_TYPES[param_type],
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet to a new folder"
    )
    parser.add_argument(
        "--fail-if",
        metavar="CONDITION",
        help="exit with an error if a row meets this SQL condition",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if nothing is saved",
    )


def build_parser(
    now: datetime, jobs: Mapping[str, Job] = JOBS
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. The as-of date and time of day default to ``now``."""
    parser = argparse.ArgumentParser(prog="tillbook", description="Run one data job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subparser(subparsers, name, job, now)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    """Run the job specified on the command line and save or show its result."""
    options = vars(build_parser(datetime.now(), jobs).parse_args(argv))
    job_name, output_dir, num_rows, fail_if = (
        options.pop(name) for name in ("job", "save", "show", "fail_if")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = spark or build_session()
    with tidy_scratch():
        result_df = jobs[job_name](spark, **options)
        if output_dir:
            result_df.write.parquet(output_dir)
            result_df = spark.read.parquet(output_dir)
        else:
            result_df.show(num_rows, truncate=False)
        if fail_if and not result_df.filter(fail_if).isEmpty():
            raise SystemExit(f"{job_name}: there are rows where {fail_if}")
