"""Command-line interface that exposes each job's keyword-only parameters as options."""

import argparse
import inspect
import re
import sys
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from orderloom.catalog import JOBS, Job
from orderloom.session import build_session
from orderloom.sources.formats import FILE_FORMATS, export_table
from orderloom.sources.workspace import scratch_scope

DEFAULT_JOB = "open_sales_summary"
DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job on a data directory and show or save its result."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if DEFAULT_JOB in jobs and argv and argv[0] not in (*jobs, "-h", "--help"):
        argv.insert(0, DEFAULT_JOB)
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, file_format, num_rows = (
        options.pop(name) for name in ("job", "save", "format", "show")
    )
    spark = build_session()
    with scratch_scope(spark):
        result_df = jobs[job_name](spark, **options)
        if output_path:
            export_table(result_df, output_path, file_format)
        else:
            result_df.orderBy(*result_df.columns).show(num_rows, truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    default_hint = f"; by default {DEFAULT_JOB}" if DEFAULT_JOB in jobs else ""
    parser = argparse.ArgumentParser(
        prog="orderloom", description=f"Run a job{default_hint}."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data", help="folder that holds <table>.parquet for each table"
        )
        subparser.add_argument("--save", help="write the result to this new folder")
        subparser.add_argument(
            "--format", choices=FILE_FORMATS, default="parquet", help="for --save"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="rows to print without --save"
        )
        _add_job_options(subparser, job)
    return parser


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as '90s', '30m', '24h' or '7d'."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a duration such as 30m, 24h or 7d: {text!r}"
        )
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        value_type = parameter.annotation
        is_sequence = get_origin(value_type) is Sequence
        if is_sequence or isinstance(value_type, UnionType):
            (value_type,) = set(get_args(value_type)) - {NoneType}
        required = parameter.default is parameter.empty
        display_default = (
            parameter.default
            if required or not is_sequence
            else " ".join(map(str, parameter.default))
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={date: date.fromisoformat, timedelta: parse_duration}.get(
                value_type, value_type
            ),
            nargs="+" if is_sequence else None,
            default=parameter.default,
            required=required,
            help="required" if required else f"default: {display_default}",
        )
