"""Command-line interface: one subcommand per public :class:`LakeJobs` method, plus ``query``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args

from shelflake.jobs import LakeJobs
from shelflake.queries import discover_queries
from shelflake.session import build_session

_MAX_DISPLAY_ROWS = 50
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    list[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or write its result, if any."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelflake").setLevel(logging.INFO)
    spark = build_session()
    run = options.pop("run")
    output_path = options.pop("output", None)
    result = run(
        LakeJobs(spark, options.pop("lake")) if "lake" in options else spark, **options
    )
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the signatures and docstrings of the jobs and queries."""
    parser = argparse.ArgumentParser(prog="shelflake")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in vars(LakeJobs).items():
        if not name.startswith("_"):
            job_parser = _add_command(subparsers, name.replace("_", "-"), job)
            job_parser.add_argument(
                "--lake", required=True, help="root folder or URI of the lake"
            )
    query = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_subparsers = query.add_subparsers(required=True, metavar="name")
    for name, func in discover_queries().items():
        _add_command(query_subparsers, name, func)
    return parser


def _add_command(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(func)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(run=func)
    for parameter in list(inspect.signature(func).parameters.values())[1:]:
        hint = parameter.annotation
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=parameter.default,
            **_ARGPARSE_KWARGS_BY_TYPE[
                get_args(hint)[0] if isinstance(hint, UnionType) else hint
            ],
        )
    if inspect.signature(func).return_annotation is not None:
        parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser
