"""Run any job, report, analysis, stream or model of the library by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shipgauge.periods import ALL_DATES, Period
from shipgauge.plans.measures import catalogue
from shipgauge.plans.slicing import ATTRIBUTES
from shipgauge.policy import Policy
from shipgauge.session import create_session
from shipgauge.sources.staging import ALL_TABLES, STANDARD_TABLES
from shipgauge.view import ABC_SEGMENTS, NO_SEGMENT, OTD_SEGMENTS, View

PACKAGES = ("jobs", "reports", "analysis", "streaming", "models")
_FORWARDED_OPTIONS = (
    *(
        "target",
        "namespace",
        "required",
        "single_line",
        "with_geolocation",
        "with_updates",
    ),
    *(
        "trust_keys",
        "min_score",
        "batch_rows",
        "batch_files",
        "measures",
        "by",
        "within",
    ),
)
_FILTER_OPTIONS = (
    "dates",
    "all_dates",
    "year",
    "role",
    "where",
    "supplier",
    "abc",
    "otd",
)


def _has_entry_point_signature(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required in (["spark", "data_dir"], ["spark", "source"])


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Find the functions in ``PACKAGES`` that require only a SparkSession and an input path."""
    entry_points = {}
    for package in (import_module(f"shipgauge.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if function.__module__ == module.name and _has_entry_point_signature(
                    function
                ):
                    entry_points[name] = function
    return entry_points


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shipgauge", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "list", help="list what can be run, the measures and the attributes"
    )

    run = commands.add_parser("run", help="run one entry point")
    run.add_argument("name", choices=sorted(discover_entry_points()), metavar="NAME")
    run.add_argument(
        "folder", help="a CSV export, a staging folder or a mart, as NAME needs"
    )
    run.add_argument(
        "--master", help="for example 'local[*]'; leave out under spark-submit"
    )
    run.add_argument("--conf", nargs=2, action="append", metavar=("SETTING", "VALUE"))
    run.add_argument("--target", help="where a job keeps its tables")
    run.add_argument("--output", help="store the result as Parquet in this new folder")
    run.add_argument("--show", type=int, default=50, help="how many rows to print")
    run.add_argument(
        "--policy", type=Path, help="a JSON file with other limits and targets"
    )
    run.add_argument(
        "--expect", type=Path, help="a JSON file with the expected control totals"
    )
    run.add_argument("--measures", nargs="+", help="for measures_on_request")
    run.add_argument("--by", nargs="*", help="for measures_on_request")
    run.add_argument(
        "--within", nargs="+", help="supplier attributes to rank suppliers within"
    )

    job = run.add_argument_group("loading and refreshing")
    job.add_argument(
        "--manifest", type=Path, help="a JSON file that maps file names to tables"
    )
    job.add_argument("--required", nargs="+", choices=STANDARD_TABLES, metavar="TABLE")
    job.add_argument("--single-line", nargs="+", choices=ALL_TABLES, metavar="TABLE")
    job.add_argument("--with-geolocation", action="store_true", default=None)
    job.add_argument(
        "--with-updates", action="store_true", default=None, help="for refresh_mart"
    )
    job.add_argument("--trust-keys", action=argparse.BooleanOptionalAction)
    job.add_argument("--namespace", help="for publish_catalog")
    job.add_argument(
        "--days", nargs=2, metavar=("FIRST", "LAST"), help="for gated_daily_load"
    )
    job.add_argument("--min-score", type=Decimal, help="for gated_daily_load")
    job.add_argument("--batch-rows", type=int, help="for the streams of stored tables")
    job.add_argument("--batch-files", type=int, help="for stream_order_files")

    view = run.add_argument_group("selection")
    dates = view.add_mutually_exclusive_group()
    dates.add_argument("--dates", nargs=2, metavar=("FIRST", "LAST"))
    dates.add_argument("--all-dates", action="store_true")
    view.add_argument("--year", type=int)
    view.add_argument("--quarter", type=int, choices=(1, 2, 3, 4), help="of --year")
    view.add_argument(
        "--role", metavar="STATE", help="see only the customers of this state"
    )
    view.add_argument(
        "--where", nargs=2, action="append", metavar=("DIMENSION", "CONDITION")
    )
    view.add_argument("--supplier", nargs="+", metavar="ID")
    view.add_argument("--abc", nargs="+", choices=(*ABC_SEGMENTS, NO_SEGMENT))
    view.add_argument("--otd", nargs="+", choices=(*OTD_SEGMENTS, NO_SEGMENT))
    return parser


def _apply_view_filters(view: View, args: argparse.Namespace) -> View:
    if args.dates or args.all_dates:
        view = view.during(ALL_DATES if args.all_dates else Period.of(*args.dates))
    if args.year:
        view = view.in_year(args.year, args.quarter)
    if args.role:
        view = view.for_role(args.role)
    for dimension, condition in args.where or ():
        view = view.where(dimension, condition)
    if args.supplier:
        view = view.for_suppliers(*args.supplier)
    return view.in_segment(args.abc, args.otd)


def _build_entry_point_kwargs(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    """Build the keyword arguments for an entry point. Exit with an error on unsupported options."""
    parameters = inspect.signature(function).parameters
    options = {name: getattr(args, name) for name in _FORWARDED_OPTIONS}
    options = {name: value for name, value in options.items() if value is not None}
    if args.expect:
        options["expectations"] = json.loads(
            args.expect.read_text(), parse_float=Decimal
        )
    if args.manifest:
        options["manifest"] = json.loads(args.manifest.read_text())
    if args.days:
        options["days"] = Period.of(*args.days)
    if args.policy:
        options["policy"] = Policy.from_json(args.policy.read_text())
    if "view" in parameters:
        view = parameters["view"].default
        options["view"] = _apply_view_filters(
            replace(view, policy=options.pop("policy", view.policy)), args
        )
    elif any(getattr(args, name) for name in _FILTER_OPTIONS):
        raise SystemExit(f"{args.name} takes no view")
    if unsupported := sorted(options.keys() - parameters.keys()):
        raise SystemExit(f"{args.name} takes no {' or '.join(unsupported)}")
    return options


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    function = discover_entry_points()[args.name]
    result = function(spark, args.folder, **_build_entry_point_kwargs(function, args))
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
        result = spark.read.parquet(args.output)
    result.show(args.show, truncate=False)
    has_failures = (
        "result" in result.columns and not result.where("result = 'FAIL'").isEmpty()
    )
    return int(has_failures)


def _list_entry_points() -> int:
    for name, function in discover_entry_points().items():
        print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
    print("\nMeasures:")
    for name, measure in catalogue().items():
        print(f"{name:30} {measure.meaning}")
    print(f"\nAttributes: {', '.join(ATTRIBUTES)}")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return exit code 1 if a reconciliation fails, so a scheduler can detect it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        return _list_entry_points()
    if args.quarter and not args.year:
        parser.error("--quarter needs --year")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shipgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(
        args.master, dict(args.conf or ())
    )
    return _run(spark, args)
