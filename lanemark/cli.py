"""Refresh the reporting model, run a query, balance CSV files, or incrementally update a result from incoming files."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal, InvalidOperation

from lanemark.catalog import MERGES, QUERIES
from lanemark.jobs.refresh import compute_control_totals, load_published_model, refresh
from lanemark.jobs.star_files import STAR_SCHEMAS, balance_star
from lanemark.params import Params
from lanemark.plans.model import FreightModel
from lanemark.reports.selection import filter_model
from lanemark.session import get_session
from lanemark.sources.warehouse import Warehouse
from lanemark.streaming.runner import start_inbox_stream


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lanemark").setLevel(logging.INFO)
    options.run(options)


def _run_list(options: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(name.ljust(width), inspect.getdoc(query).splitlines()[0])


def _run_refresh(options: argparse.Namespace) -> None:
    model = _model(options)
    warehouse = Warehouse(model.spark, options.target)
    refresh(model, warehouse, options.run_id)
    compute_control_totals(warehouse).show(truncate=False)


def _run_query(options: argparse.Namespace) -> None:
    model = _model(options)
    query = QUERIES[options.name]
    if options.published:
        model = load_published_model(model, Warehouse(model.spark, options.published))
    if options.where:
        if query.__module__ != "lanemark.reports.queries":
            raise SystemExit(f"--where filters reports, and {options.name} is none")
        model = filter_model(model, options.where)
    if "target_dir" in inspect.signature(query).parameters:
        result = query(model.spark, model, target_dir=options.target)
    elif options.target:
        result = Warehouse(model.spark, options.target)[options.name].replace(
            query(model.spark, model)
        )
    else:
        result = query(model.spark, model)
    result.show(options.show, truncate=40)


def _run_balance_files(options: argparse.Namespace) -> None:
    spark, paths = get_session(), {
        name: path for name in STAR_SCHEMAS if (path := getattr(options, name))
    }
    result = balance_star(spark, paths, _build_params(options), options.single_line)
    if options.target:
        result = Warehouse(spark, options.target)["star_file_balance"].replace(result)
    result.show(options.show, truncate=40)


def _run_follow(options: argparse.Namespace) -> None:
    model = _model(options)
    merge = MERGES[options.name].open(
        model.spark, model, None, options.target, options.keep_versions
    )
    start_inbox_stream(
        merge, options.inbox, options.every, options.max_files
    ).awaitTermination()


def _model(options: argparse.Namespace) -> FreightModel:
    return FreightModel.open(get_session(), options.source, _build_params(options))


def _build_params(options: argparse.Namespace) -> Params:
    return Params(
        **{
            field.name: getattr(options, field.name)
            for field in fields(Params)
            if field.name in options
        }
    )


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(filter(None, text.split(",")))


def _parse_years(text: str) -> tuple[int, ...]:
    return tuple(map(int, _parse_names(text)))


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _parse_eur_rates(text: str) -> tuple[tuple[str, Decimal], ...]:
    rates = {"EUR": "1"} | dict(entry.split("=") for entry in _parse_names(text))
    try:
        return tuple((currency, Decimal(rate)) for currency, rate in rates.items())
    except InvalidOperation as error:
        raise argparse.ArgumentTypeError(f"a rate in {text} is no number") from error


def _build_settings_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    scope = parser.add_argument_group("scope and rules")
    scope.add_argument("--markets", type=_parse_names, metavar="A,B")
    scope.add_argument(
        "--years",
        type=_parse_years,
        metavar="2025,2026",
        help="years in which the orders were created",
    )
    scope.add_argument("--document-categories", type=_parse_names, metavar="A,B")
    scope.add_argument("--excluded-document-types", type=_parse_names, metavar="A,B")
    scope.add_argument(
        "--as-of-date",
        type=_parse_date,
        metavar="YYYY-MM-DD|today",
        help="benchmarks end before it",
    )
    scope.add_argument(
        "--eur-rates",
        type=_parse_eur_rates,
        metavar="PLN=0.22,HUF=0.00254",
        help="EUR per unit",
    )
    scope.add_argument("--deviation-threshold", type=Decimal, metavar="EUR")
    scope.add_argument("--benchmark-grain", choices=("lane_month_stops", "route_month"))
    scope.add_argument("--missing-fleet-cost", choices=("zero", "null"))
    scope.add_argument(
        "--no-order-lists", dest="with_order_lists", action="store_false"
    )
    fleet = parser.add_argument_group(
        "the own fleet", "Patterns are those of SQL's LIKE."
    )
    for name, help_text in {
        "dedicated-carriers": "carrier ids that drive for the fleet only",
        "shared-carriers": "carrier ids that count as fleet when a fleet truck is assigned",
        "fleet-desks": "who is invited when an order is offered to the fleet directly",
        "fleet-mode-patterns": "transport modes of fleet orders",
        "fleet-carrier-patterns": "carrier codes of fleet orders",
        "fleet-resource-patterns": "the fleet's trucks, in lower case",
    }.items():
        fleet.add_argument(
            f"--{name}", type=_parse_names, metavar="A,B", help=help_text
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lanemark", description=__doc__)
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--source",
        required=True,
        help="folder with one <table>.parquet per source table",
    )
    subparsers = parser.add_subparsers(required=True)
    model_parsers = [source_parser, _build_settings_parser()]

    subparsers.add_parser("list", help="name and describe all queries").set_defaults(
        run=_run_list
    )

    command = subparsers.add_parser(
        "refresh",
        parents=model_parsers,
        help="publish the reporting model; restartable",
    )
    command.add_argument(
        "--target", required=True, help="folder of the published tables"
    )
    command.add_argument(
        "--run-id",
        help="names the run to resume; by default the source files and settings do",
    )
    command.set_defaults(run=_run_refresh)

    command = subparsers.add_parser(
        "query", parents=model_parsers, help="run one query"
    )
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "--published",
        help="build on the tables that a refresh published in this folder",
    )
    command.add_argument(
        "--where",
        metavar="SQL",
        help="report only on the orders that meet this condition",
    )
    command.add_argument("--target", help="publish the whole result in this folder")
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    command.set_defaults(run=_run_query)

    command = subparsers.add_parser(
        "balance-files",
        parents=[_build_settings_parser()],
        help="balance orders given as CSV files",
    )
    for name in STAR_SCHEMAS:
        columns = ", ".join(
            column.split()[0] for column in re.split(r",\s", STAR_SCHEMAS[name])
        )
        command.add_argument(
            f"--{name}",
            required=name in ("orders", "benchmarks"),
            metavar="CSV",
            help=columns,
        )
    command.add_argument(
        "--single-line",
        type=_parse_names,
        default=(),
        metavar="orders",
        help="parts that can be split",
    )
    command.add_argument("--target", help="publish the whole result in this folder")
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    command.set_defaults(run=_run_balance_files)

    command = subparsers.add_parser(
        "follow",
        parents=model_parsers,
        help="keep a result current from arriving files",
    )
    command.add_argument("name", choices=MERGES)
    command.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of Parquet files per streamed table",
    )
    command.add_argument(
        "--target",
        required=True,
        help="the result, its state and its progress go to live/NAME here",
    )
    command.add_argument(
        "--every",
        metavar="'5 minutes'",
        help="keep running; by default stop when caught up",
    )
    command.add_argument(
        "--max-files", type=int, help="most files of a table in one batch"
    )
    command.add_argument(
        "--keep-versions",
        type=int,
        metavar="N",
        help="remove this run's files that are older",
    )
    command.add_argument(
        "--key-block-digits",
        type=int,
        default=argparse.SUPPRESS,
        help="a block holds 10^N keys",
    )
    command.set_defaults(run=_run_follow)
    return parser
