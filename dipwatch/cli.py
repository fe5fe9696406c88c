"""Command-line interface with one subcommand per job and options derived from its keyword-only parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import SparkSession

from dipwatch.jobs import JOBS, Job
from dipwatch.operators.catalogue import UnknownMonitorError
from dipwatch.plans.sql_monitors import read_sql_monitors
from dipwatch.session import build_session
from dipwatch.settings import yesterday
from dipwatch.sources.loads import FULL_LOAD, Load
from dipwatch.streaming.runner import Pace
from dipwatch.tables.day_partitions import UnusableTableError

EXIT_REJECTED = 2


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "dipwatch", description="Notice when an app feature stops being shown."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "root", help="folder of the input tables, or catalog:<database>"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="rows to print; default: 50",
        )
        for option in _job_options(job):
            _add_option(subparser, option)
    return parser


def _job_options(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    match option.name:
        case "output":
            parser.add_argument(
                flag,
                required=True,
                help="folder for the job's tables; reuse it to resume",
            )
        case "day":
            parser.add_argument(
                flag,
                type=date.fromisoformat,
                default=yesterday(),
                help="default: yesterday, UTC",
            )
        case "loads":
            parser.add_argument(
                flag,
                type=Load.parse,
                nargs="+",
                default=FULL_LOAD,
                metavar="START..END",
            )
        case "conditions":
            parser.add_argument(
                "--condition",
                nargs=2,
                action="append",
                required=True,
                metavar=("NAME", "SQL"),
            )
        case "monitors":
            parser.add_argument(
                flag, type=read_sql_monitors, required=True, metavar="JSON_FILE"
            )
        case "tables":
            parser.add_argument(
                flag, nargs="+", default=option.default, help="default: %(default)s"
            )
        case "pace":
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="default: batches are limited by size",
            )
            parser.add_argument(
                "--every-seconds",
                type=int,
                help="keep running; default: stop when caught up",
            )
        case _ if option.annotation is bool:
            parser.add_argument(flag, action="store_true")
        case _:
            arg_types = (
                get_args(option.annotation)
                if isinstance(option.annotation, UnionType)
                else [option.annotation]
            )
            (arg_type,) = set(arg_types) - {NoneType}
            required = option.default is option.empty
            parser.add_argument(
                flag,
                type=(
                    arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
                ),
                required=required,
                default=option.default,
                help=(
                    None
                    if required or option.default is None
                    else "default: %(default)s"
                ),
            )


def _job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    def get_value(name: str) -> object:
        if name == "pace":
            return Pace(args.files_per_batch, args.every_seconds)
        return dict(args.condition) if name == "conditions" else getattr(args, name)

    return {option.name: get_value(option.name) for option in _job_options(args.job)}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Sequence[Job] = JOBS,
) -> int:
    """Run a job and print the first rows of its result. Failed checks do not cause a non-zero exit code."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dipwatch").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        result = args.job(spark, args.root, **_job_kwargs(args))
    except (UnknownMonitorError, UnusableTableError) as error:
        print(error, file=sys.stderr)
        return EXIT_REJECTED
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.schema(result.schema).parquet(args.save)
    result.show(args.show, truncate=False)
    return 0
