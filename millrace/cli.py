"""Command-line interface to list and run jobs, and to show or export query and SQL results.

The keyword-only parameters of a job or query are exposed as command-line options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from millrace import catalog, operations
from millrace.runs import get_failed_datasets, extract_outcomes
from millrace.session import start_session
from millrace.sinks.warehouse import Warehouse
from millrace.sources.lake import Lake

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_WRITERS = {
    "parquet": Warehouse.replace_table,
    "csv": Warehouse.export_csv,
    "json": Warehouse.export_json,
}


def _get_options(runnable: catalog.Runnable) -> list[inspect.Parameter]:
    parameters = inspect.signature(runnable).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    arg_type = option.annotation
    if typing.get_origin(arg_type) is UnionType:
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
    if arg_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    kwargs = (
        {"nargs": "*"}
        if typing.get_origin(arg_type) is Sequence
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    if option.default is option.empty:
        parser.add_argument(flag, required=True, **kwargs)
    else:
        parser.add_argument(
            flag, default=option.default, help="default: %(default)s", **kwargs
        )


def _bind_runnable(parser: argparse.ArgumentParser, runnable: catalog.Runnable) -> None:
    parser.description = inspect.getdoc(runnable)
    parser.set_defaults(runnable=runnable)
    for option in _get_options(runnable):
        _add_option(parser, option)


def _add_runnables(
    parser: argparse.ArgumentParser,
    runnables: dict[str, catalog.Runnable],
    parent_parser: argparse.ArgumentParser,
) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, runnable in runnables.items():
        _bind_runnable(subparsers.add_parser(name, parents=[parent_parser]), runnable)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")

    job = argparse.ArgumentParser(add_help=False, parents=[common])
    job.add_argument("--lake", required=True, help="folder of the raw tables")
    job.add_argument(
        "--warehouse", required=True, help="folder for tables, exports and checkpoints"
    )
    job.add_argument(
        "--files-per-batch",
        type=int,
        default=Lake.files_per_batch,
        help="intake of a stream",
    )
    job.add_argument(
        "--refresh-every", help="keep a stream running, as in '15 minutes'"
    )

    query = argparse.ArgumentParser(add_help=False, parents=[common])
    query.add_argument(
        "--data",
        required=True,
        help="a lake or, for reports and SQL, a loaded warehouse",
    )
    query.add_argument(
        "--output", help="store the result under this folder instead of showing it"
    )
    query.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="how to store the result"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list all tables, jobs and queries")
    _bind_runnable(
        commands.add_parser(
            "refresh", parents=[job], help="bring a warehouse up to date"
        ),
        operations.refresh,
    )
    _add_runnables(
        commands.add_parser("run", help="run one job into a warehouse"),
        catalog.jobs(),
        job,
    )
    _add_runnables(
        commands.add_parser("query", help="show or store a query's result"),
        catalog.queries(),
        query,
    )
    sql = commands.add_parser(
        "sql", parents=[query], help="run Spark SQL over the tables and views"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--name", default="sql_result", help="what to call the stored result"
    )
    return parser


def _print_catalog() -> None:
    print("Tables and views:")
    for name, dataset in catalog.datasets().items():
        print(f"  {name:<24}{dataset.summary}")
    for title, runnables in {
        "Jobs": catalog.jobs(),
        "Queries": catalog.queries(),
    }.items():
        print(f"{title}:")
        for name, runnable in runnables.items():
            print(
                f"  {catalog.get_subject(runnable):<12}{name:<34}{catalog.get_summary(runnable)}"
            )


def _get_option_values(args: argparse.Namespace) -> dict[str, object]:
    return {
        option.name: getattr(args, option.name)
        for option in _get_options(args.runnable)
    }


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        _WRITERS[args.format](
            Warehouse(result_df.sparkSession, args.output), args.name, result_df
        )
    else:
        result_df.show(args.rows, truncate=60)
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    lake = Lake(spark, args.lake, args.files_per_batch)
    warehouse = Warehouse(spark, args.warehouse, args.refresh_every)
    result_df = args.runnable(lake, warehouse, **_get_option_values(args))
    outcomes = extract_outcomes(result_df)
    for outcome in outcomes:
        print(
            f"{outcome.dataset:<28}{outcome.status:<9}{outcome.rows_written:>12} rows{outcome.seconds:>9.1f} s"
        )
    return 1 if get_failed_datasets(outcomes) else 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = start_session(args.master)
    if args.command == "sql":
        return _output_result(operations.sql(spark, args.data, args.statement), args)
    if args.command == "query":
        return _output_result(
            args.runnable(spark, args.data, **_get_option_values(args)), args
        )
    return _run_job(spark, args)
