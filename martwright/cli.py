"""Load, check and query a marketplace warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException, NumberFormatException
from pyspark.sql import DataFrame, SparkSession

from martwright.plans.registry import JOBS
from martwright.quality.reconciliation import reconcile
from martwright.reports.dashboard import dashboard
from martwright.reports.marts import WarehouseMart
from martwright.reports.registry import REPORTS
from martwright.session import build_session
from martwright.sources.control_totals import compute_control_totals
from martwright.sources.csv_files import CsvFolder, MissingSourcesError
from martwright.sources.tables import Sources
from martwright.storage.commits import CommitLog
from martwright.storage.table import MissingTableError
from martwright.warehouse import catalog
from martwright.warehouse.load import full_refresh
from martwright.warehouse.merge import merge_late_rows
from martwright.warehouse.store import Warehouse
from martwright.warehouse.validation import InvalidWarehouseError, validate

_USER_ERRORS = (
    AnalysisException,
    InvalidWarehouseError,
    MissingSourcesError,
    MissingTableError,
    NumberFormatException,
    ValueError,
)


def _parse_sql_parameter(text: str) -> object:
    """Parse a SQL parameter as a number if numeric. Long digit strings are ids and stay strings."""
    if re.fullmatch(r"-?(0|[1-9]\d{0,8})", text):
        return int(text)
    return float(text) if re.fullmatch(r"-?\d+\.\d+", text) else text


def _make_filter_parser(
    parse_value: Callable[[str], object],
) -> Callable[[str], object]:
    """Return a parser for a filter value, where 'all' disables the filter."""

    def parse_filter(text: str) -> object:
        return None if text == "all" else parse_value(text)

    return parse_filter


# Job and report parameters exposed as command-line options, mapped to their parsers.
_OPTION_TYPES: dict[str, Callable[[str], object]] = {
    "year": _make_filter_parser(int),
    "state": _make_filter_parser(str),
    "origin": _make_filter_parser(str),
    "k": int,
    "min_orders": int,
    "min_leads": int,
    "cutoff": date.fromisoformat,
    "start": date.fromisoformat,
    "output": str,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    try:
        args.command(spark, args)
    except _USER_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of the warehouse from a folder of CSV exports."""
    full_refresh(
        _open_csv_sources(spark, args),
        args.warehouse,
        args.quality_report,
        args.mergeable,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late-arriving Parquet rows into a mergeable warehouse, preserving existing keys."""
    merge_late_rows(args.warehouse, spark.read.parquet(args.late_rows))


def _totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute control totals for every column in a folder of CSV exports."""
    _output_result(compute_control_totals(_open_csv_sources(spark, args).read()), args)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate warehouse completeness and key integrity, failing on any violation."""
    validate(spark, args.warehouse)
    print(f"{args.warehouse} is complete and its keys are sound")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of replaced or abandoned loads, which are safe to expire."""
    for folder in CommitLog(spark, args.warehouse).superseded_folders():
        print(folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse's tables and views."""
    warehouse = Warehouse.open(spark, args.warehouse)
    parameters = {name: _parse_sql_parameter(value) for name, value in args.param}
    _output_result(catalog.run_sql(warehouse, args.statement, parameters), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a standard report on the warehouse."""
    mart = WarehouseMart(Warehouse.open(spark, args.warehouse))
    _output_result(REPORTS[args.name](mart, **_get_options(args)), args)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute all dashboard metrics from the warehouse."""
    _output_result(
        dashboard(Warehouse.open(spark, args.warehouse), **_get_options(args)), args
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the warehouse's fact tables against their Parquet sources."""
    sources = Sources.from_parquet(spark, args.sources)
    _output_result(reconcile(sources, Warehouse.open(spark, args.warehouse)), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a folder of Parquet sources."""
    _output_result(JOBS[args.name](spark, args.sources, **_get_options(args)), args)


def _open_csv_sources(spark: SparkSession, args: argparse.Namespace) -> CsvFolder:
    return CsvFolder(spark, args.sources, dict(args.file))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _get_options(args: argparse.Namespace) -> dict[str, object]:
    return {name: value for name, value in vars(args).items() if name in _OPTION_TYPES}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    _add_key_value_option(
        parser, "--conf", "KEY=VALUE", "a Spark setting, over the recommended ones"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable[..., None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, "sources", "warehouse", "quality_report"
    )
    refresh_parser.add_argument(
        "--mergeable", action="store_true", help="keep the sources, for merges"
    )
    add_command("merge", _merge, "late_rows", "warehouse")
    totals_parser = add_command("totals", _totals, "sources")
    _add_output_options(totals_parser)
    for command_parser in (refresh_parser, totals_parser):
        _add_key_value_option(
            command_parser,
            "--file",
            "SOURCE=NAME",
            "a source's file, if not the default",
        )
    add_command("validate", _validate, "warehouse")
    add_command("superseded", _superseded, "warehouse")
    sql_parser = add_command("sql", _sql, "warehouse", "statement")
    _add_key_value_option(
        sql_parser, "--param", "NAME=VALUE", "the value of a :NAME marker"
    )
    _add_output_options(sql_parser)
    dashboard_parser = add_command("dashboard", _dashboard, "warehouse")
    _add_options(dashboard_parser, dashboard)
    _add_output_options(dashboard_parser)
    _add_output_options(add_command("reconcile", _reconcile, "sources", "warehouse"))
    _add_subcommands(add_command("report", _report), REPORTS, "warehouse")
    _add_subcommands(add_command("run", _run), JOBS, "sources")
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable[..., DataFrame]],
    path_arg: str,
) -> None:
    """Add a subcommand per function, with options derived from its signature."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, function in functions.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(path_arg)
        _add_options(subparser, function)
        _add_output_options(subparser)


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    for param in inspect.signature(function).parameters.values():
        if param.name == "output":
            # Required because by default a job writes to scratch storage that is deleted on exit.
            parser.add_argument(
                "--output", required=True, help="where the job keeps its tables"
            )
        elif param.name in _OPTION_TYPES:
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_OPTION_TYPES[param.name],
                default=param.default,
                help="default: %(default)s",
            )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def assignment(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="PATH", help="write the whole result here as Parquet"
    )
    parser.add_argument("--rows", type=int, default=100, help="rows to show otherwise")
