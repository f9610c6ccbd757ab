"""CLI entry point: `plateflow <job> <data_dir> [options]`. Options come from the job signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin, get_type_hints

from plateflow.catalog import Job, discover_jobs
from plateflow.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of `jobs` (default: all catalog jobs) and write or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_dir = options.pop("result")
    result = job(build_session(master), **options)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plateflow")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((jobs or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "data_dir", help="folder of inputs, or the output of an earlier job"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--result", help="write the result to this new folder, as Parquet"
        )
        _add_job_options(command, job)
        command.set_defaults(job=job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not parameter.empty:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=_get_argument_converter(hints[name]),
                nargs="+" if get_origin(hints[name]) is tuple else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_argument_converter(hint: Any):
    """Return the argparse type converter for `hint`, unwrapping optional and tuple types."""
    arg_type = (get_args(hint) or [hint])[0]
    if hint == datetime | None:
        return lambda text: None if text == "now" else datetime.fromisoformat(text)
    return arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
