"""Run a job on a data directory, or inspect a store."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotwatch.catalog import JOBS, Catalog
from lotwatch.city import CITY, City
from lotwatch.functions.geo import Box
from lotwatch.functions.grid import Grid
from lotwatch.sources.store import Store
from lotwatch.streaming.sinks import Pace

_CONVERTERS = {int: int, float: float, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, catalog: Catalog = JOBS) -> None:
    """Run the CLI in the session configured by ``spark-submit``, falling back to a local session."""
    parser = _build_parser(catalog)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lotwatch").setLevel(logging.INFO)
    try:
        args.command(SparkSession.builder.appName("lotwatch").getOrCreate(), args)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(1, f"lotwatch: {error}\n")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = vars(args)
    if "box" in options:
        options["city"] = City(Box(*args.box), Grid(args.grid_width, args.rounding))
    if "interval" in options:
        options["pace"] = Pace(args.files_per_batch, args.interval)
    _output_result(
        args.job(
            spark,
            **{
                parameter.name: options[parameter.name]
                for parameter in _get_job_parameters(args.job)
            },
        ),
        args,
    )


def _show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(Store(spark, args.store).read(args.table), args)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in Store(spark, args.store).superseded():
        print(path)


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _build_parser(catalog: Catalog) -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        metavar="DIR",
        help="write the whole result to this new folder, as Parquet",
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --save"
    )

    parser = argparse.ArgumentParser(prog="lotwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    job_subparsers = subparsers.add_parser("run", help="run a job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in catalog.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = job_subparsers.add_parser(
            name, parents=[output_parser], help=summary, description=description
        )
        job_parser.set_defaults(command=_run_job, job=job)
        for parameter in _get_job_parameters(job):
            _add_option(job_parser, parameter)

    show_parser = subparsers.add_parser(
        "show", parents=[output_parser], help="read the current rows of a stored table"
    )
    show_parser.add_argument("store")
    show_parser.add_argument("table")
    show_parser.set_defaults(command=_show_table)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the paths that a store no longer uses"
    )
    superseded_parser.add_argument("store")
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    _spark, *parameters = inspect.signature(job).parameters.values()
    return parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    annotation = parameter.annotation
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif annotation is City:
        bound_names = ("SOUTH", "NORTH", "WEST", "EAST")
        parser.add_argument(
            "--box",
            nargs=4,
            type=float,
            metavar=bound_names,
            default=astuple(CITY.box),
            help="city limits",
        )
        parser.add_argument(
            "--grid-width",
            default=CITY.grid.width,
            help="in degrees; default: %(default)s",
        )
        parser.add_argument(
            "--rounding", choices=("trunc", "floor"), default=CITY.grid.rounding
        )
    elif annotation is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for files this often, as in '1 minute'",
        )
    elif typing.get_origin(annotation) is Sequence:
        (item_type,) = typing.get_args(annotation)
        parser.add_argument(
            flag,
            nargs="+",
            type=item_type,
            default=parameter.default,
            help="default: %(default)s",
        )
    else:
        converter = _CONVERTERS.get(annotation, str)
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )
