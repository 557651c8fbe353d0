"""Prepare, forecast and backtest daily time series with Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriescast.operators.series import FORECAST_DAYS
from seriescast.plans.catalog import discover_jobs
from seriescast.plans.run import run_forecast
from seriescast.plans.tables import COUNTY_KEYS
from seriescast.sources.exports import ExportSource
from seriescast.sources.warehouse import (
    CATALOG_FORMAT,
    Query,
    WarehouseSource,
    read_base64_option,
)
from seriescast.workspace import write_and_reload

_EXPORT_FORMAT = "jsonl"


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seriescast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, command, add_arguments in [
        ("forecast", _run_forecast, _add_forecast_arguments),
        ("job", _run_job, _add_job_arguments),
        ("jobs", _list_jobs, lambda _: None),
    ]:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        add_arguments(subparser)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("seriescast").setLevel(logging.INFO)
    args.command(args)


def _run_forecast(args: argparse.Namespace) -> None:
    """Forecast each state's deaths from two sources of cumulative county counts."""
    spark = _get_spark_session()
    inputs = {"cases": args.cases, "deaths": args.deaths}
    if args.format == _EXPORT_FORMAT:
        source = ExportSource(inputs, COUNTY_KEYS)
    else:
        file_options = {
            key: read_base64_option(spark, path) for key, path in args.option_file
        }
        tables = {
            measure: Query(name) if args.query else name
            for measure, name in inputs.items()
        }
        source = WarehouseSource(tables, args.format, dict(args.option) | file_options)
    summary = run_forecast(
        spark,
        source,
        args.output,
        state_bound=args.below,
        compression=args.compression,
        draw=args.figures,
        changepoints=args.changepoints,
        y_label=args.y_label,
        state=args.state,
        periods=args.days,
    )
    summary.show(args.show, truncate=False)


def _run_job(args: argparse.Namespace) -> None:
    """Run one ready-made job on a folder of Parquet tables."""
    result = discover_jobs()[args.name](_get_spark_session(), args.data)
    (write_and_reload(result, args.output) if args.output else result).show(args.show)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:36}{job.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("seriescast").getOrCreate()


def _add_forecast_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--cases", required=True, help="path or table name of the cumulative cases")
    add("--deaths", required=True, help="path or table name of the cumulative deaths")
    add("--output", required=True, help="new or empty folder for the results")
    add(
        "--format",
        default=_EXPORT_FORMAT,
        help=f"{_EXPORT_FORMAT} for raw exports (the default), {CATALOG_FORMAT}, or any Spark data source",
    )
    add(
        "--query",
        action="store_true",
        help="with --format: --cases and --deaths are SQL queries",
    )
    key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
    add(
        "--option",
        metavar="KEY=VALUE",
        help="option of the data source",
        **key_value_kwargs,
    )
    add(
        "--option-file",
        metavar="KEY=PATH",
        help="option that takes a file as base64",
        **key_value_kwargs,
    )
    add(
        "--below",
        metavar="STATE",
        help="forecast only the states that sort before this one",
    )
    add("--state", help="forecast only this state")
    add(
        "--days",
        type=int,
        default=FORECAST_DAYS,
        help="days to forecast (default: %(default)s)",
    )
    add("--compression", help="codec for the summary, such as gzip")
    add("--figures", action="store_true", help="also draw two PNG charts per state")
    add(
        "--changepoints",
        action="store_true",
        help="mark where a drawn trend changes slope",
    )
    add(
        "--y-label",
        default="deaths",
        help="label of the forecast axis (default: %(default)s)",
    )
    add(
        "--show",
        type=int,
        default=60,
        help="summary rows to print (default: %(default)s)",
    )


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="a name that the jobs command lists",
    )
    add(
        "--data",
        required=True,
        help="folder that holds the tables, each as <table>.parquet",
    )
    add("--output", help="new folder in which to store the result as Parquet")
    add("--show", type=int, default=20, help="rows to print (default: %(default)s)")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value
