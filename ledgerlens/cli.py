"""Run any job from the command line. CLI arguments are derived from the job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import datetime, timezone
from types import ModuleType

from ledgerlens.plans.catalog import JOB_MODULES, discover_jobs
from ledgerlens.session import build_session
from ledgerlens.sources.scratch import stash_scope
from ledgerlens.sources.sinks import materialize


def build_parser(areas: Sequence[ModuleType] = JOB_MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job in the given modules."""
    parser = argparse.ArgumentParser(
        prog="ledgerlens", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs(areas).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_parameter_argument(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="store the result as table DIR/JOB"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, areas: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job and print or save its result."""
    args = vars(build_parser(areas).parse_args(argv))
    name, master, save_dir, show_rows = (
        args.pop(key) for key in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)

    spark = build_session(master)
    with stash_scope(spark):
        result_df = discover_jobs(areas)[name](spark, **args)
        if save_dir:
            result_df = materialize(result_df, f"{save_dir}/{name}")
        if show_rows:
            result_df.show(show_rows, truncate=False)


def _add_parameter_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
        return
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    parser.add_argument(
        option,
        type=_parse_timestamp if arg_type is datetime else arg_type,
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help=None if parameter.default is None else "default: %(default)s",
    )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
