"""Command-line interface: ``python -m hearthstat JOB INPUT [options]``, with one subcommand per job."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import UnionType

from pyspark.errors import AnalysisException

from hearthstat.catalog import get_all_jobs
from hearthstat.session import build_session
from hearthstat.sources.workspace import scratch_scope

FORMATS = ("parquet", "csv", "json")


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter's type annotation."""
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    if typing.get_origin(annotation) is Iterable:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    if typing.get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": annotation}


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="hearthstat", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, input_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(
            input_param.name, **_get_argparse_kwargs(input_param.annotation)
        )
        for param in option_params:
            flag = "--" + param.name.replace("_", "-")
            argparse_kwargs = _get_argparse_kwargs(param.annotation)
            subparser.add_argument(
                flag,
                default=param.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format",
            dest="save_format",
            choices=FORMATS,
            default="parquet",
            help="for --save",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def _run_job(
    job: Callable, save: str | None, save_format: str, show: int, **job_kwargs
) -> None:
    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, **job_kwargs)
        if save:
            whitespace_options = {
                "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False,
            }
            result_df.write.save(save, save_format, header=True, **whitespace_options)
        else:
            result_df.show(show, truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one job and save or print its result. On invalid input, exit with an error message and no traceback."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        _run_job(jobs[options.pop("job")], **options)
    except (ValueError, AnalysisException) as exc:
        raise SystemExit(f"hearthstat: error: {exc}") from exc
