"""Command-line interface with one subcommand per job and one flag per job option."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from quoteloom.catalog import Job, get_all_jobs
from quoteloom.session import build_session
from quoteloom.storage.scratch import temporary_steps

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, data_dir, output_path, num_rows = (
        options.pop(name) for name in ("job", "data_dir", "save", "show")
    )
    spark = build_session()
    with temporary_steps(spark):
        try:
            result = job(spark, data_dir, **options)
        except (ValueError, FileNotFoundError) as error:
            raise SystemExit(f"quoteloom: {error}") from error
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=80)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quoteloom", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="a folder of <table>.parquet files, or a warehouse"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        _add_job_options(subparser, job)
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as '90s', '15m', '24h' or '7d'."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(f"no unit in {text!r}")
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for param in inspect.signature(job).parameters.values():
        if param.kind is inspect.Parameter.KEYWORD_ONLY:
            flag = "--" + param.name.replace("_", "-")
            help_text = f"default: {param.default}"
            parser.add_argument(
                flag,
                default=argparse.SUPPRESS,
                help=help_text,
                **_get_argument_options(param.annotation),
            )


def _get_argument_options(kind: Any) -> dict[str, Any]:
    if kind is bool:
        return {"action": "store_true"}
    if get_origin(kind) is UnionType:
        return _get_argument_options(
            next(member for member in get_args(kind) if member is not NoneType)
        )
    nargs = {Sequence: "+", tuple: len(get_args(kind))}.get(get_origin(kind))
    type_parser, metavar = _get_type_parser(get_args(kind)[0] if nargs else kind)
    return {"type": type_parser, "nargs": nargs, "metavar": metavar}


def _get_type_parser(kind: Any) -> tuple[Callable[[str], Any], str]:
    """Return the string parser and argparse metavar for a type."""

    def json_object(text: str) -> Any:
        return kind(**json.loads(text))

    if dataclasses.is_dataclass(kind):
        return json_object, "JSON"
    if get_origin(kind) is Mapping:
        return json.loads, "JSON"
    time_parsers = {
        datetime: (datetime.fromisoformat, "ISO_TIME"),
        timedelta: (duration, "DURATION"),
    }
    return time_parsers.get(kind, (kind, kind.__name__.upper()))
