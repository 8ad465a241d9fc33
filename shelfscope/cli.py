"""Command-line interface for running any job on an input directory."""

import argparse
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shelfscope.registry import Job, discover_jobs
from shelfscope.session import start_session
from shelfscope.storage.filesystem import join
from shelfscope.storage.sinks import table_sink


def main(
    argv: Sequence[str] | None = None, available: dict[str, Job] | None = None
) -> None:
    """Run the selected job, write its rows to ``result`` in the output directory and print a preview."""
    available = available or discover_jobs()
    options = vars(_build_parser(available).parse_args(argv))
    job_name, data_dir, output_dir, spark_conf, show_rows = map(
        options.pop, ("job", "input", "output", "conf", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = available[job_name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    spark = start_session(
        f"shelfscope {job_name}", dict(setting.split("=", 1) for setting in spark_conf)
    )
    try:
        result_df = table_sink(
            job(spark, data_dir, **options), join(output_dir, "result")
        )
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
    if show_rows:
        result_df.show(show_rows, truncate=40)


def _build_parser(available: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfscope", description="App catalogue and campaign analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in available.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="the folder that holds the input tables")
        subparser.add_argument("output", help="the folder to publish to")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="N",
            help="how many result rows to print",
        )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and DataFrame not in typing.get_args(parameter.annotation)
            ):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=argparse.SUPPRESS,
                    **_argument_options(parameter.annotation),
                )
    return parser


def _argument_options(annotation: object) -> dict:
    """Return the ``add_argument`` options for a job parameter with the given type annotation."""
    is_optional = type(None) in typing.get_args(annotation)
    param_type = typing.get_args(annotation)[0] if is_optional else annotation
    if param_type is bool:
        return {"action": "store_true"}
    if param_type in (int, float, str):
        return {"type": param_type}
    return {"type": _import_function, "metavar": "MODULE:FUNCTION"}


def _import_function(path: str) -> Callable:
    module_name, _, function_name = path.partition(":")
    try:
        return getattr(importlib.import_module(module_name), function_name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {path}: {error}") from error
