"""Command-line entry point: ``python -m reviewmill <job> <input> [options]``."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from reviewmill import jobs
from reviewmill.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI argument for each job parameter after the Spark session.

    Keyword-only parameters take Python objects, so they are not exposed as options.
    """
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        arg_type = (typing.get_args(hints[name]) or [hints[name]])[0]
        if parameter.default is parameter.empty:
            parser.add_argument(name)
            continue
        flag_kwargs = {"action": argparse.BooleanOptionalAction}
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=parameter.default,
            help="default: %(default)s",
            **(
                flag_kwargs
                if arg_type is bool
                else {"type": _PARSERS.get(arg_type, arg_type)}
            ),
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewmill", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_arguments(subparser, job)
        subparser.add_argument(
            "--save-as", help="also write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="rows to print (default: 10)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, show_rows = (
        options.pop(key) for key in ("job", "save_as", "show")
    )
    spark = build_session(f"reviewmill {job_name}")
    result_df = getattr(jobs, job_name)(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(show_rows, truncate=40)


if __name__ == "__main__":
    main()
