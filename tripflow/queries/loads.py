"""Queries that load, reload and delete monthly partitions, and plan the corresponding runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.analytics import staleness
from tripflow.functions.times import in_range
from tripflow.operators import deliveries, partitions
from tripflow.operators.metrics import sum_columns, trip_count
from tripflow.plans.curated import build_trip_calendar
from tripflow.plans.loads import (
    apply_deliveries,
    load_zone_lines,
    overwrite_months,
    store_zones,
    delete_month,
)
from tripflow.plans.replay import replay_partition_runs, run_log_with_missed_trips
from tripflow.plans.rollups import weekly_rollup, zone_rollup
from tripflow.plans.scheduled import store_zone_counts
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import TRIPS
from tripflow.session import scratch_path
from tripflow.sources.raw_tables import RawTables


def reload_trip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each month with its latest valid delivery and return the trips table."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.trips.replace(raw.trips())
    apply_deliveries(
        warehouse, raw.table("trip_deliveries"), raw.table("reissued_trips")
    )
    return warehouse.trips.read().to(TRIPS)


def delete_trip_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the June 2023 partition and summarize the rest. June pickups in other partitions are retained."""
    warehouse = Warehouse.scratch(spark)
    warehouse.trips.replace(RawTables(spark, data_dir).trips())
    delete_month(warehouse, "2023-06")
    # A delete request may be sent twice; the second is a no-op.
    delete_month(warehouse, "2023-06")
    june_pickups = F.count_if(
        in_range("pickup_datetime", "2023-06-01", "2023-07-01")
    ).alias("june_pickups")
    return (
        warehouse.trips.read()
        .groupBy("partition_date")
        .agg(trip_count(), june_pickups, *sum_columns("total_amount"))
    )


def hourly_pickup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored pickup counts by file month, zone and hour after applying deliveries and deleting June 2023."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch_with(raw.trips())
    apply_deliveries(
        warehouse, raw.table("trip_deliveries"), raw.table("reissued_trips")
    )
    delete_month(warehouse, "2023-06")
    return warehouse.hourly.table.read().drop("pickup_date")


def replay_run_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay monthly and weekly runs and return the run log, with the late-arriving trips each weekly run missed."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay_partition_runs(warehouse, raw.table("partition_runs"), raw.trips())
    return run_log_with_missed_trips(warehouse)


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the zones table with the valid lines of the new CSV and return it."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.zones.replace(raw.zones())
    load_zone_lines(warehouse, raw.table("zone_csv_lines"))
    return warehouse.zones.read().drop("zone_row")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit table after loading all months and zones and storing the zone counts."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    overwrite_months(warehouse, deliveries.Reload(raw.file_months(), raw.trips()))
    store_zones(warehouse, raw.zones())
    store_zone_counts(warehouse, warehouse.trips.read(), warehouse.zones.read())
    fetched_month = F.col("partition_key").alias("fetched_month")
    return warehouse.audit.read().select(
        "dataset", fetched_month, "row_count", "preview_rows", "preview"
    )


def trip_calendar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a table of pickups with calendar fields, partitioned by actual pickup month."""
    return build_trip_calendar(
        RawTables(spark, data_dir).trips(), scratch_path(spark, "trip-calendar")
    ).read()


def check_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each republished file, returning its invalid and rounded row counts and whether to load it."""
    raw = RawTables(spark, data_dir)
    validated = deliveries.check_deliveries(
        raw.table("trip_deliveries"), raw.table("reissued_trips")
    )
    return validated.select(
        "delivery_id",
        "file_month",
        "num_rows",
        "misfit_rows",
        "rounded_rows",
        "verdict",
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that the pending reload adds to or removes from each month."""
    raw = RawTables(spark, data_dir)
    return deliveries.diff_reload(raw.trips(), raw.pending_reload())


def stale_week_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously requested week keys that must be recomputed after the pending reload."""
    raw = RawTables(spark, data_dir)
    return staleness.find_stale_week_keys(
        raw.table("partition_runs"), raw.trips(), raw.pending_reload()
    )


def weekly_refresh_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the weeks affected by the pending reload and return all stored weekly totals."""
    raw = RawTables(spark, data_dir)
    rollup = weekly_rollup(spark, scratch_path(spark, "weekly-rollup"))
    rollup.rebuild(raw.trips())
    return rollup.apply(raw.pending_reload())


def zone_counts_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending reload into the stored Manhattan zone counts and return them."""
    raw = RawTables(spark, data_dir)
    rollup = zone_rollup(spark, scratch_path(spark, "zone-rollup"), raw.zones())
    rollup.rebuild(raw.trips())
    return rollup.apply(raw.pending_reload())


def resolve_partition_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run request to its time window, month and raw file path, or to a rejection reason."""
    resolved = partitions.resolve_runs(
        RawTables(spark, data_dir).table("partition_runs")
    )
    return resolved.select(
        "run_id", "error", "window_start", "window_end", "file_month", "raw_path"
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run request and trip counts for each calendar month and week, to identify partitions never run."""
    raw = RawTables(spark, data_dir)
    return partitions.backfill_plan(raw.table("partition_runs"), raw.trips())
