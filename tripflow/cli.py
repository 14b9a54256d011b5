"""Command-line interface with one subcommand per job, for manual runs, cron or any other scheduler."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.plans.fetching import fetch_and_load
from tripflow.plans.hourly import HourlyPickups
from tripflow.plans.loads import land_sources, load_zones, delete_month
from tripflow.plans.replay import replay_partition_runs
from tripflow.plans.reports import ReportStore, process_request, process_request_folder
from tripflow.plans.scheduled import run_monthly_update, run_weekly_update
from tripflow.plans.warehouse import Warehouse
from tripflow.plans.watcher import FolderWatcher, create_report_watcher
from tripflow.queries.catalog import all_queries
from tripflow.session import build_session
from tripflow.sources.landing import build_raw_sources
from tripflow.sources.raw_tables import RawTables
from tripflow.streaming import trips as live
from tripflow.streaming.deliveries import stream_trip_loads
from tripflow.streaming.requests import stream_request_folder

_LIVE_TABLES: dict[str, Callable[[RawTables, str], live.LiveTable]] = {
    "weekly-totals": lambda raw, path: live.LiveWeeklyTotals(raw.spark, path),
    "zone-counts": lambda raw, path: live.LiveZoneCounts(raw.spark, path, raw.zones()),
    "sliding-demand": lambda raw, path: live.LiveSlidingDemand(
        raw.spark, path, raw.zones()
    ),
    "busy-spells": lambda raw, path: live.LiveBusySessions(raw.spark, path),
    "standing-reports": lambda raw, path: live.LiveStandingReports(
        raw.spark, path, raw.valid_requests(), raw.zones()
    ),
    "distinct-trips": lambda raw, path: live.LiveDistinctTrips(raw.spark, path),
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--raw": {"required": True, "help": "folder of the raw trip and zone files"},
    "--reports": {"required": True, "help": "folder of the stored reports"},
    "--requests": {"required": True, "help": "folder of JSON request files"},
    "--trips-url": {
        "required": True,
        "help": "address of a trip file, with {} for its yyyy-MM",
    },
    "--zones-url": {"required": True, "help": "address of the zone file"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of setting it aside",
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep polling instead of making one pass",
    },
    "--data": {"required": True, "help": "folder of raw tables"},
    "--out": {
        "help": "new folder to write the result to as Parquet; without it the first rows are shown"
    },
    "month_keys": {"nargs": "+", "help": "first days of months, as yyyy-MM-dd"},
    "week_keys": {"nargs": "+", "help": "Sundays, as yyyy-MM-dd"},
    "zone_file": {"help": "CSV file with a header"},
    "filename": {"help": "its stem names the report"},
    "borough": {"help": "Manhattan, Brooklyn, Queens, Bronx or Staten Island"},
    "start": {"help": "inclusive, as yyyy-MM-dd[ HH:mm:ss]"},
    "end": {"help": "exclusive, as yyyy-MM-dd[ HH:mm:ss]"},
    "live_table": {"choices": list(_LIVE_TABLES)},
    "folder": {"help": "where the live table and its checkpoint are kept"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
}


def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy some months' trip files and the zone file into the raw folder."""
    sources = build_raw_sources(
        _build_calendar(args).checked_months(args.month_keys),
        args.trips_url,
        args.zones_url,
    )
    land_sources(Warehouse(spark, args.warehouse), sources, args.raw)


def _monthly(spark: SparkSession, args: Namespace) -> None:
    """Load some months and the zones, then rebuild the zone counts and the map table."""
    run_monthly_update(
        Warehouse(spark, args.warehouse),
        args.raw,
        args.month_keys,
        _build_calendar(args),
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Fetch and load those of some months whose sources have changed, then rebuild the zone counts and the map."""
    warehouse = Warehouse(spark, args.warehouse)
    urls = (args.trips_url, args.zones_url)
    for month, action in fetch_and_load(
        warehouse, args.raw, args.month_keys, *urls, _build_calendar(args)
    ).items():
        print(month, action)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Carry out the monthly and weekly orders that are not in the run log yet."""
    raw = RawTables(spark, args.data)
    replay_partition_runs(
        Warehouse(spark, args.warehouse),
        raw.table("partition_runs"),
        raw.trips(),
        _build_calendar(args),
    )


def _weekly(spark: SparkSession, args: Namespace) -> None:
    """Store the totals of some weeks."""
    warehouse = Warehouse(spark, args.warehouse)
    run_weekly_update(
        warehouse, warehouse.trips.read(), args.week_keys, _build_calendar(args)
    )


def _zones(spark: SparkSession, args: Namespace) -> None:
    """Replace the zones table."""
    load_zones(Warehouse(spark, args.warehouse), args.zone_file, args.strict)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take some months' files out of the trips table."""
    for month in _build_calendar(args).checked_months(args.month_keys):
        delete_month(Warehouse(spark, args.warehouse), month)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Answer one request and show the start of its report."""
    store = ReportStore(spark, args.reports)
    report_id = process_request(
        store,
        *_load_pickups_and_zones(spark, args),
        args.filename,
        args.borough,
        args.start,
        args.end,
    )
    store.report(report_id).show()


def _answer(spark: SparkSession, args: Namespace) -> None:
    """Answer every request file in a folder."""
    process_request_folder(
        ReportStore(spark, args.reports),
        args.requests,
        *_load_pickups_and_zones(spark, args),
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Answer the request files that are new or edited since the last pass."""
    warehouse = Warehouse(spark, args.warehouse)
    watcher = create_report_watcher(
        ReportStore(spark, args.reports), lambda: warehouse.hourly, warehouse.zones.read
    )
    if args.every is None:
        watcher.poll(args.requests)
    else:
        stream_request_folder(watcher, args.requests, args.every).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the many small writes of a reports folder. Run it now and then, while nothing else writes there."""
    store = ReportStore(spark, args.reports)
    for table in (
        store.reports,
        store.by_request_id,
        store.rejected_files,
        FolderWatcher(spark, store.root).ledger,
    ):
        table.compact()


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace months by the deliveries that were announced since the last run."""
    raw = RawTables(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    delivery_stream = raw.stream("trip_deliveries")
    stream_trip_loads(
        warehouse, delivery_stream, lambda: raw.table("reissued_trips"), args.every
    ).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Bring a live table up to date with the trip files that arrived since the last run."""
    raw = RawTables(spark, args.data)
    _LIVE_TABLES[args.live_table](raw, args.folder).start(
        raw.trip_stream(), args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of raw tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {
    "land": (
        _land,
        ["--warehouse", "--raw", "--trips-url", "--zones-url", "month_keys"],
    ),
    "monthly": (_monthly, ["--warehouse", "--raw", "month_keys"]),
    "update": (
        _update,
        ["--warehouse", "--raw", "--trips-url", "--zones-url", "month_keys"],
    ),
    "replay": (_replay, ["--warehouse", "--data"]),
    "weekly": (_weekly, ["--warehouse", "week_keys"]),
    "zones": (_zones, ["--warehouse", "--strict", "zone_file"]),
    "withdraw": (_withdraw, ["--warehouse", "month_keys"]),
    "report": (
        _report,
        ["--warehouse", "--reports", "filename", "borough", "start", "end"],
    ),
    "answer": (_answer, ["--warehouse", "--reports", "--requests"]),
    "watch": (_watch, ["--warehouse", "--reports", "--requests", "--every"]),
    "compact": (_compact, ["--reports"]),
    "reload": (_reload, ["--warehouse", "--data", "--every"]),
    "follow": (_follow, ["--data", "--every", "live_table", "folder"]),
    "query": (_query, ["--data", "--out", "name"]),
}


def _build_calendar(args: Namespace) -> Calendar:
    return Calendar(args.calendar_start, args.calendar_end)


def _load_pickups_and_zones(
    spark: SparkSession, args: Namespace
) -> tuple[HourlyPickups, DataFrame]:
    warehouse = Warehouse(spark, args.warehouse)
    return warehouse.hourly, warehouse.zones.read()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tripflow", description="Taxi-trip loads, metrics and demand reports."
    )
    parser.add_argument(
        "--calendar-start", type=date.fromisoformat, default=DEFAULT_CALENDAR.start
    )
    parser.add_argument(
        "--calendar-end",
        type=date.fromisoformat,
        default=DEFAULT_CALENDAR.end,
        help="exclusive",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The master and other Spark settings come from ``spark-submit``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except ValueError as error:
        parser.error(str(error))
