"""Queries that run each streaming job until it has consumed all rows of a raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.metrics import TOTAL_COLUMNS, trip_totals
from tripflow.plans.reports import ReportStore
from tripflow.plans.warehouse import Warehouse
from tripflow.session import scratch_path
from tripflow.sources.raw_tables import RawTables
from tripflow.streaming import deliveries, requests, trips


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly totals incrementally, regardless of how late trips arrive."""
    return _run_stream_and_read(
        trips.LiveWeeklyTotals(spark, scratch_path(spark, "weeks")),
        RawTables(spark, data_dir),
    )


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the Manhattan zone counts and their map shading as trips arrive."""
    raw = RawTables(spark, data_dir)
    return _run_stream_and_read(
        trips.LiveZoneCounts(spark, scratch_path(spark, "zones"), raw.zones()), raw
    ).drop("borough")


def stream_standing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the reports for all standing requests as trips arrive."""
    raw = RawTables(spark, data_dir)
    reports = trips.LiveStandingReports(
        spark, scratch_path(spark, "standing"), raw.valid_requests(), raw.zones()
    )
    return _run_stream_and_read(reports, raw)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per borough over a one-hour window that slides every 15 minutes."""
    raw = RawTables(spark, data_dir)
    return _run_stream_and_read(
        trips.LiveSlidingDemand(spark, scratch_path(spark, "sliding"), raw.zones()), raw
    )


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups by zone, extending and merging sessions as late trips arrive."""
    return _run_stream_and_read(
        trips.LiveBusySessions(spark, scratch_path(spark, "spells")),
        RawTables(spark, data_dir),
    )


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream."""
    return _run_stream_and_read(
        trips.LiveDistinctTrips(spark, scratch_path(spark, "distinct")),
        RawTables(spark, data_dir),
    )


def stream_request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save reports from the stored hourly counts as request files arrive."""
    raw = RawTables(spark, data_dir)
    store = ReportStore.scratch(spark)
    hourly_counts = Warehouse.scratch_with(raw.trips()).hourly
    requests.stream_reports(
        store, raw.stream("request_files"), lambda: hourly_counts, raw.zones
    ).awaitTermination()
    return store.lines().drop("poll_no")


def stream_request_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one run request per request file version in a stream of folder listings."""
    run_requests = requests.run_order_table(spark, scratch_path(spark, "run-orders"))
    requests.stream_run_orders(
        run_requests, RawTables(spark, data_dir).stream("request_listings")
    ).awaitTermination()
    return run_requests.read().select("run_key", "file_name", "mtime_ms")


def stream_trip_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of deliveries and return the trip totals and current delivery ID for each month."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.trips.replace(raw.trips())
    delivery_stream = raw.stream("trip_deliveries")
    deliveries.stream_trip_loads(
        warehouse, delivery_stream, lambda: raw.table("reissued_trips")
    ).awaitTermination()
    current_deliveries_df = warehouse.deliveries.read().filter(
        F.col("verdict") == "current"
    )
    totals_df = warehouse.trips.read().groupBy("partition_date").agg(*trip_totals())
    return totals_df.join(
        current_deliveries_df, F.col("partition_date") == F.col("file_month"), "left"
    ).select("partition_date", "delivery_id", *TOTAL_COLUMNS)


def _run_stream_and_read(live_table: trips.LiveTable, raw: RawTables) -> DataFrame:
    live_table.start(raw.trip_stream()).awaitTermination()
    return live_table.read()
