"""Build, maintain and query a ride-hailing warehouse."""

from __future__ import annotations

import datetime as dt
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.plans import (
    bronze,
    erasure,
    gold,
    ledger,
    maintenance,
    medallion,
    people_history,
    silver,
    star,
)
from farehouse.plans.tables import CLEAN_PEOPLE, CLEAN_TRIPS
from farehouse.queries import QUERIES
from farehouse.schemas import ROLES
from farehouse.session import build_session
from farehouse.sources.deliveries import read_csv, read_delivery
from farehouse.sources.trip_lines import read_lines
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import forwarding, live
from farehouse.streaming.sources import read_delivery_stream

_STREAMS = {
    "ingest": forwarding.ingest_trips,
    "drop-resends": forwarding.drop_resends,
    "enrich": forwarding.enrich_updates,
    "late-rows": forwarding.route_late_rows,
    "upsert": partial(
        live.upsert_trips, then=[live.refresh_daily_figures, live.refresh_stuck_trips]
    ),
    "city-activity": live.count_city_activity,
}
_MAX_DISPLAY_ROWS = 50


def _load_date(args: Namespace) -> dt.date:
    return args.load_date or dt.datetime.now(dt.timezone.utc).date()


def _run(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """ingest and clean the source files, then build and publish the reports"""
    return medallion.run_all(warehouse, args.inbox, _load_date(args), args.multiline)


def _bronze(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """ingest the rider and driver exports and all new daily trip files into the bronze layer"""
    bronze.run_bronze(warehouse, args.inbox, _load_date(args), args.multiline)
    return bronze.summarise_bronze(warehouse)


def _silver(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """update the silver rider, driver and trip tables from the bronze layer"""
    silver.run_silver(warehouse, args.whole_history)
    return silver.summarise_silver(warehouse)


def _gold(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """rebuild the enriched trips table and the reports, and publish them as one release"""
    return gold.run_gold(warehouse)


def _next_day(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """ingest new exports and one day of trip files with line-level validation"""
    spark = warehouse.spark
    exports = {
        role: read_delivery(
            spark, f"{args.inbox}/{role.export_file}", role.schema, args.multiline
        )
        for role in ROLES
    }
    lines_df = read_lines(spark, f"{args.inbox}/{args.trip_files}")
    enriched_df = medallion.run_next_day(
        warehouse, exports, lines_df, _load_date(args), args.file_day, args.widen
    )
    return gold.rebuild_and_publish_reports(warehouse, enriched_df)


def _import(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """backfill the bronze layer from a historical Parquet extract"""
    bronze.import_extract(warehouse, args.extract, _load_date(args))
    return bronze.summarise_bronze(warehouse)


def _withdraw(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """roll back a daily load and repair the affected trips"""
    return maintenance.withdraw_day(warehouse, args.file_day)


def _readmit(warehouse: Warehouse, args: Namespace) -> None:
    """allow the next load to ingest corrected files for a withdrawn day"""
    ledger.readmit_day(warehouse, args.file_day)


def _erase(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """erase riders from all tables and future loads; follow up by expiring the folders listed by `unused`"""
    return erasure.erase_riders(
        warehouse, read_csv(warehouse.spark, args.riders, "rider_id bigint")
    )


def _star(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """update the trip fact table and the rider and driver dimensions from the silver layer"""
    people_by_role = {role: warehouse.read(CLEAN_PEOPLE[role]) for role in ROLES}
    star.load_star(warehouse, warehouse.read(CLEAN_TRIPS), people_by_role, args.load)
    return warehouse.row_counts([*star.DIMENSIONS.values(), star.TRIP_FACTS])


def _history(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """merge the current rider and driver records into their history tables"""
    for role in ROLES:
        people_history.merge_into_history(
            warehouse, role, warehouse.read(CLEAN_PEOPLE[role]), _load_date(args)
        )
    return warehouse.row_counts(people_history.HISTORY.values())


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """stream trip files from a folder, with exactly-once processing across restarts"""
    raw = read_delivery_stream(
        warehouse.spark,
        args.inbox,
        args.load_date or F.current_date(),
        multiLine=args.multiline,
    )
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else {"availableNow": True}
    )
    _STREAMS[args.job](warehouse, raw).trigger(**trigger).start().awaitTermination()


def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """run a named report, audit, analysis or model on a warehouse or an extract"""
    return QUERIES[args.name](warehouse.spark, warehouse.root.path)


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """run a SQL query over tables such as gold.trips_enriched"""
    for table in warehouse.stored_tables():
        table.register()
    return warehouse.spark.sql(args.statement)


def _unused(warehouse: Warehouse, args: Namespace) -> None:
    """list stale folders left by superseded or aborted writes and releases"""
    for path in erasure.list_stale_folders(warehouse):
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default spark-submit decides",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, with_inbox: bool = False, with_date: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("warehouse", help="the root folder of the tables")
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        if with_inbox:
            command.add_argument("inbox", help="the folder of CSV deliveries")
            command.add_argument(
                "--single-line",
                dest="multiline",
                action="store_false",
                help="no value holds a line break, so one large file can be read by many tasks",
            )
        if with_inbox or with_date:
            command.add_argument(
                "--load-date",
                type=dt.date.fromisoformat,
                help="by default today, in UTC",
            )
        return command

    add_command("run", _run, with_inbox=True)
    add_command("bronze", _bronze, with_inbox=True)
    add_command("silver", _silver).add_argument(
        "--whole-history", action="store_true", help="derive every trip anew"
    )
    add_command("gold", _gold)
    next_day = add_command("next-day", _next_day, with_inbox=True)
    next_day.add_argument(
        "file_day",
        type=int,
        help="the number of the daily delivery that the files make up",
    )
    next_day.add_argument("trip_files", help="a pattern such as 'trips_day_8_*.csv'")
    next_day.add_argument(
        "--widen",
        action="store_true",
        help="add the files' new columns to the trip tables",
    )
    add_command("import", _import, with_date=True).add_argument(
        "extract", help="the folder of Parquet tables"
    )
    add_command("withdraw", _withdraw).add_argument(
        "file_day", type=int, help="the N of trips_day_N.csv"
    )
    add_command("readmit", _readmit).add_argument(
        "file_day", type=int, help="a day that was withdrawn"
    )
    add_command("erase", _erase).add_argument(
        "riders", help="a CSV file with the one column rider_id"
    )
    add_command("star", _star).add_argument(
        "load", type=int, help="the number of this load, from 1"
    )
    add_command("history", _history, with_date=True)
    stream = add_command("stream", _stream, with_inbox=True)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running instead of stopping when caught up",
    )
    add_command("query", _query).add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    add_command("sql", _sql).add_argument("statement")
    add_command("unused", _unused)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    result = args.run(Warehouse(build_session(args.master), args.warehouse), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
