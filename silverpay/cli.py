"""Command-line interface. See ``python -m silverpay --help``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from silverpay import audits, predictions, quality, rehearsals, reports
from silverpay.conform.entries import current_entries
from silverpay.functions.literals import literal_dataframe
from silverpay.loads.facts import ENTRY_FACTS, backfill_created_dates
from silverpay.loads.timecard_index import lines_of_timecards
from silverpay.plans.build import build_all, create_facts_by_month
from silverpay.plans.catalog import schema_catalog
from silverpay.plans.integrity import integrity_report
from silverpay.plans.refresh import read_run_log, refresh_all, repair_late_ids
from silverpay.plans.reload import drop_and_rebuild, full_reload
from silverpay.plans.takeover import adopt_layer
from silverpay.plans.views import register_views
from silverpay.quality.profiles import reconcile_entries
from silverpay.reports.export import export_earnings
from silverpay.reports.ledger import stored_ledger
from silverpay.reports.stored import read_entries, status_totals
from silverpay.session import build_session
from silverpay.sources.bronze import Bronze
from silverpay.sources.database import Database, extract_tables
from silverpay.sources.delimited import ingest_extract
from silverpay.sources.schemas import FACT_SOURCES, SOURCE_COLUMNS
from silverpay.storage.store import TableStore
from silverpay.streaming import headers, loads, totals
from silverpay.streaming.feeds import read_source_stream

LOADS = {
    "build": build_all,
    "refresh": refresh_all,
    "repair": repair_late_ids,
    "reload": full_reload,
    "rebuild": drop_and_rebuild,
}
VIEWS = {
    "catalog": schema_catalog,
    "integrity": integrity_report,
    "ledger": stored_ledger,
    "statuses": status_totals,
    "runs": read_run_log,
}
# Maps each streaming job to its writer factory and source tables.
STREAMS = {
    "comments": (loads.comment_writer, FACT_SOURCES),
    "spine": (loads.spine_writer, FACT_SOURCES),
    "payroll": (loads.payroll_writer, ["payroll_details"]),
    "payments": (loads.payment_writer, ["other_payments"]),
    "weekly-totals": (totals.weekly_totals_writer, ["payroll_details"]),
    "landing-monitor": (totals.landing_monitor_writer, ["payroll_details"]),
    "headers": (headers.header_join_writer, ["payroll_details", "timecards"]),
}
QUERIES = {
    name: getattr(package, name)
    for package in (quality, reports, audits, predictions, rehearsals)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31}{_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("silverpay").setLevel(logging.INFO)
    result = _run_command(build_session(args.master), args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(args.show, truncate=60)


def _run_command(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a subcommand and return its result DataFrame, if any."""
    bronze = Bronze(spark, args.bronze) if "bronze" in args else None
    silver = TableStore(spark, args.silver) if "silver" in args else None
    match args.command:
        case command if command in LOADS:
            if command == "build" and args.by_month:
                create_facts_by_month(silver)
            LOADS[command](bronze, silver, args.load_time)
        case "backfill":
            date_range = (args.first, args.last)
            for fact in ENTRY_FACTS:
                backfill_created_dates(
                    bronze, silver, fact, *date_range, args.load_time
                )
        case "extract":
            database = Database(**json.loads(args.database.read_text()))
            extract_tables(database, TableStore(spark, args.bronze), args.sources)
        case "ingest":
            bronze_store = TableStore(spark, args.bronze)
            ingest_extract(bronze_store, args.source, args.extract, args.expected_rows)
        case "stream":
            _run_stream(bronze, silver, args)
        case "export":
            archive = TableStore(spark, args.archive)
            print(*export_earnings(bronze, args.outbox, archive, args.week), sep="\n")
        case "adopt":
            legacy_tables = map(spark.read.parquet, (args.comments, args.spine))
            adopt_layer(silver, *legacy_tables, args.hash_encoding)
        case "sql":
            register_views(silver)
            return spark.sql(args.statement)
        case "lines":
            timecard_ids = literal_dataframe(
                spark, {"timecard_id": "bigint"}, zip(args.timecards)
            )
            return lines_of_timecards(silver, timecard_ids)
        case "compact":
            silver.compact(args.table)
        case "unused":
            print(*silver.unused_paths(args.table), sep="\n")
        case command if command in VIEWS:
            return VIEWS[command](silver)
        case "reconcile":
            return reconcile_entries(read_entries(silver), current_entries(bronze))
        case "query":
            return QUERIES[args.name](spark, args.bronze)
    return None


def _run_stream(bronze: Bronze, silver: TableStore, args: Namespace) -> None:
    make_writer, sources = STREAMS[args.job]
    if args.job in ("payroll", "payments"):
        make_writer = partial(make_writer, lists=bronze, clock=datetime.now)
    streams = (
        read_source_stream(silver.spark, f"{args.bronze}/{name}.parquet", name)
        for name in sources
    )
    writer = make_writer(silver, *streams).option("checkpointLocation", args.checkpoint)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "silverpay", description="Jobs of the pay-and-bill silver layer."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, help_source: Callable | str, *path_args: str
    ) -> ArgumentParser:
        help_text = (
            help_source
            if isinstance(help_source, str)
            else _docstring_summary(help_source)
        )
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="FOLDER")
        return subparser

    def add_load_command(name: str, job: Callable) -> ArgumentParser:
        subparser = add_command(name, job, "bronze", "silver")
        subparser.add_argument(
            "--load-time", required=True, type=datetime.fromisoformat
        )
        return subparser

    def add_view_command(
        name: str, help_source: Callable | str, *path_args: str
    ) -> ArgumentParser:
        subparser = add_command(name, help_source, *path_args)
        subparser.add_argument(
            "--out", metavar="FOLDER", help="write all rows to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --out"
        )
        return subparser

    load_parsers = {name: add_load_command(name, job) for name, job in LOADS.items()}
    load_parsers["build"].add_argument(
        "--by-month", action="store_true", help="for a small layer"
    )
    backfill = add_load_command("backfill", backfill_created_dates)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)

    extract = add_command("extract", "Pull new database rows into bronze.", "bronze")
    extract.add_argument(
        "--database", required=True, type=Path, help="JSON file of its settings"
    )
    extract.add_argument("sources", nargs="+", choices=SOURCE_COLUMNS, metavar="SOURCE")
    ingest = add_command("ingest", ingest_extract, "extract", "bronze")
    ingest.add_argument("source", choices=SOURCE_COLUMNS, metavar="SOURCE")
    ingest.add_argument("--expected-rows", type=int)
    stream = add_command(
        "stream", "Apply bronze files as they land.", "bronze", "silver", "checkpoint"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )
    export = add_command("export", export_earnings, "bronze", "outbox", "archive")
    export.add_argument(
        "--week", type=int, action="append", help="a pull week; all if not given"
    )
    adopt = add_command("adopt", adopt_layer, "comments", "spine", "silver")
    adopt.add_argument(
        "--hash-encoding", default="UTF-16LE", choices=["UTF-16LE", "UTF-8"]
    )
    add_command("compact", TableStore.compact, "silver").add_argument("table")
    add_command("unused", TableStore.unused_paths, "silver").add_argument("table")

    for name, job in VIEWS.items():
        add_view_command(name, job, "silver")
    add_view_command("sql", "Query the stored tables by name.", "silver").add_argument(
        "statement"
    )
    add_view_command("lines", lines_of_timecards, "silver").add_argument(
        "timecards", type=int, nargs="+"
    )
    add_view_command("reconcile", reconcile_entries, "bronze", "silver")
    query = add_view_command(
        "query", "Run one of the queries that 'list' names.", "bronze"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    add_command("list", "Name the checks, reports, audits, predictions and rehearsals.")
    return parser


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")
