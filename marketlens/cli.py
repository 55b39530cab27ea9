"""Run marketlens queries and jobs. The exit status is 0 on success and 1 on any failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from marketlens.catalog import QUERIES
from marketlens.jobs import extract, load, share
from marketlens.jobs.ad_sync import AdSync
from marketlens.jobs.deliveries import DeliveredReturns
from marketlens.jobs.published import diff_last_refresh
from marketlens.jobs.refresh import PRODUCTION_MIN_ROWS, refresh_reports
from marketlens.operators.ranking import get_sorted_page
from marketlens.plans.returns.reports import ALL_REPORTS, MAIN_REPORTS, filter_report
from marketlens.session import build_session, discarding_intermediates
from marketlens.sources.csv_files import export_csv
from marketlens.sources.database import DEFAULT_CONNECTIONS, DatabaseSettings, redact
from marketlens.sources.report_store import ReportStore
from marketlens.sources.tables import Tables
from marketlens.sources.versions import VersionedFolder
from marketlens.streaming import ad_spend, messages, refunds, reports

log = logging.getLogger("marketlens")

MAX_DISPLAY_ROWS = 25

STREAMS = {
    "messages": messages.sync_messages,
    "refunds": refunds.match_refunds,
    "ad-spend": ad_spend.track_ad_spend,
}

# How the text after --set is read, by the parameter's type. Everything else is JSON.
PARAMETER_TYPES = {"str": str, "date": date.fromisoformat, "Decimal": Decimal}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        with discarding_intermediates():
            args.run(args)
    except Exception as error:
        log.error(
            "%s failed: %s: %s", args.command, type(error).__name__, redact(str(error))
        )
        return 1
    return 0


def _list(args: argparse.Namespace) -> None:
    """Show the named queries with their parameters."""
    for name, query in QUERIES.items():
        parameters = ", ".join(list(inspect.signature(query).parameters)[2:])
        print(f"{name}({parameters})\n    {query.__doc__.splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query."""
    parameters = inspect.signature(QUERIES[args.name]).parameters
    values = {"run_date": args.run_date} if "run_date" in parameters else {}
    for name, text in args.set:
        if name not in parameters:
            raise ValueError(f"{args.name} has no parameter {name}")
        values[name] = _parse_parameter(parameters[name], text)
    _show_or_save(QUERIES[args.name](build_session(), args.input, **values), args)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the source tables."""
    tables = _source_tables(args)
    tables.register_views()
    _show_or_save(tables.spark.sql(args.statement), args)


def _refresh(args: argparse.Namespace) -> None:
    """Build, check and publish the six returns reports."""
    tables = _source_tables(args)
    floors = {**PRODUCTION_MIN_ROWS, **dict(args.floor)}
    refresh_reports(
        tables, ReportStore(tables.spark, args.output), args.run_date, floors
    )


def _show(args: argparse.Namespace) -> None:
    """Page through one currency of a published main report, or save all its matching rows."""
    report = ReportStore(build_session(), args.output).read(args.report)
    limits = (args.min_refund, args.max_refund, args.min_returns)
    rows = filter_report(report, args.ccy, args.reason, *limits)
    order = [desc_nulls_last(args.sort), "rank"]
    shown = (
        rows.orderBy(order)
        if args.save
        else get_sorted_page(rows, order, args.page, MAX_DISPLAY_ROWS)
    )
    _show_or_save(shown, args)


def _changes(args: argparse.Namespace) -> None:
    """Show what the last refresh changed in a published report."""
    _show_or_save(
        diff_last_refresh(ReportStore(build_session(), args.output), args.report), args
    )


def _rollback(args: argparse.Namespace) -> None:
    """Make the previously published reports live again."""
    store = ReportStore(build_session(), args.output)
    store.roll_back()
    log.info("the reports of %s are live again", store.generated_on)


def _share(args: argparse.Namespace) -> None:
    """Upsert the SKU reports into a shared table, refreshing them first if given --input."""
    spark = build_session()
    store = ReportStore(spark, args.output)
    shared = share.shared_table(spark, args.shared)
    if args.input:
        share.refresh_and_share(_source_tables(args), store, shared, args.run_date)
    else:
        share.share_reports(store, shared)


def _extract(args: argparse.Namespace) -> None:
    """Copy the reports' sources from the database that MARKETLENS_DB_* names."""
    settings = DatabaseSettings.from_environment()
    spark = build_session()
    extract.copy_report_sources(
        spark, settings, args.run_date, args.output, args.connections
    )


def _load_tables(args: argparse.Namespace) -> None:
    """Store typed copies of the returns and order lines by month."""
    load.load_source_tables(_source_tables(args), args.output)


def _load_csv(args: argparse.Namespace) -> None:
    """Upsert a CSV delivery of returns."""
    DeliveredReturns(build_session(), args.output).load(args.delivery, args.run_date)


def _sync_ads(args: argparse.Namespace) -> None:
    """Apply the new advertising extracts up to the run date and log what changed."""
    tables = _source_tables(args)
    AdSync(tables.spark, args.output).apply(tables.ppc, through=args.run_date)


def _stream(args: argparse.Namespace) -> None:
    """Let a streaming job catch up with the inbox."""
    STREAMS[args.job](build_session(), args.inbox, args.output, args.files_per_batch)


def _stream_reports(args: argparse.Namespace) -> None:
    """Take in the returns in the inbox and republish the four main reports."""
    reports.refresh_from_stream(
        _source_tables(args),
        args.inbox,
        args.output,
        args.run_date,
        args.files_per_batch,
    )


def _unused_folders(args: argparse.Namespace) -> None:
    """List the data of a report store or stored table that no recent version needs."""
    for path in VersionedFolder(build_session(), args.output).unused_folders(args.keep):
        print(path)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    common = {
        "--input": {
            "required": True,
            "help": "folders of the source tables, comma-separated",
        },
        "--output": {
            "required": True,
            "help": "folder in which the job keeps its results",
        },
        "--inbox": {
            "required": True,
            "help": "folder with a subfolder of deliveries per table",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "as 2026-07-14; default: today",
        },
        "--files-per-batch": {"type": int, "help": "default: all that have arrived"},
        "--save": {
            "metavar": "FOLDER",
            "help": "new folder for all rows; default: show a few",
        },
        "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    }

    def command(run: Callable[..., None], *options: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(option, **common[option])
        return subparser

    command(_list)
    query = command(_query, "--input", "--run-date", "--save", "--format")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--set",
        action="append",
        type=_pair,
        default=[],
        metavar="PARAMETER=VALUE",
        help="give flags, lists and groups of settings as JSON",
    )
    command(_sql, "--input", "--save", "--format").add_argument("statement")
    refresh = command(_refresh, "--input", "--output", "--run-date")
    refresh.add_argument(
        "--floor", action="append", type=_floor, default=[], metavar="REPORT=ROWS"
    )
    show = command(_show, "--output", "--save", "--format")
    show.add_argument("report", choices=MAIN_REPORTS)
    show.add_argument("--ccy", required=True)
    show.add_argument("--reason")
    show.add_argument("--min-refund", type=Decimal)
    show.add_argument("--max-refund", type=Decimal)
    show.add_argument("--min-returns", type=int, default=1)
    show.add_argument(
        "--sort", default="total_refunded", help="column to sort by, descending"
    )
    show.add_argument("--page", type=int, default=1)
    command(_changes, "--output", "--save", "--format").add_argument(
        "report", choices=ALL_REPORTS
    )
    command(_rollback, "--output")
    sharing = command(_share, "--output", "--run-date")
    sharing.add_argument("--input", **{**common["--input"], "required": False})
    sharing.add_argument("--shared", required=True, help="folder of the shared table")
    extraction = command(_extract, "--output", "--run-date")
    extraction.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)
    command(_load_tables, "--input", "--output")
    command(_load_csv, "--output", "--run-date").add_argument(
        "delivery", help="file or folder"
    )
    command(_sync_ads, "--input", "--output", "--run-date")
    stream = command(_stream, "--inbox", "--output", "--files-per-batch")
    stream.add_argument("job", choices=STREAMS)
    command(
        _stream_reports,
        "--input",
        "--inbox",
        "--output",
        "--run-date",
        "--files-per-batch",
    )
    retention = command(_unused_folders, "--output")
    retention.add_argument(
        "--keep", type=int, default=2, help="versions to keep, the live one too"
    )
    return parser


def _parse_parameter(parameter: inspect.Parameter, text: str) -> object:
    if is_dataclass(parameter.default):
        return replace(parameter.default, **json.loads(text))
    return PARAMETER_TYPES.get(
        parameter.annotation.removesuffix(" | None"), json.loads
    )(text)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _floor(text: str) -> tuple[str, int]:
    report, rows = _pair(text)
    if report not in ALL_REPORTS:
        raise argparse.ArgumentTypeError(
            f"choose a report from {', '.join(ALL_REPORTS)}"
        )
    return report, int(rows)


def _source_tables(args: argparse.Namespace) -> Tables:
    return Tables(build_session(), args.input)


def _show_or_save(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    elif args.format == "csv":
        export_csv(result, args.save)
    else:
        result.write.format(args.format).save(args.save)
