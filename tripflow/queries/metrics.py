"""Queries for trips and pickups by zone, weekly totals and map data."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import maps, metrics
from tripflow.operators.partitions import WEEKLY, get_requested_partition_keys
from tripflow.operators.trips import ROUTE_KEYS, filter_time_range
from tripflow.operators.zones import label_pickup_zone, semi_join_borough
from tripflow.plans.scheduled import run_weekly_update, store_zone_counts
from tripflow.plans.warehouse import Warehouse
from tripflow.sources.raw_tables import RawTables


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup counts per Manhattan zone and geometry, as stored for downstream consumers."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_zone_counts(warehouse, raw.trips(), raw.zones())
    return warehouse.zone_counts.read()


def zone_map_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Manhattan zone's pickup count, shade and bounding box, and whether it is in the viewport."""
    raw = RawTables(spark, data_dir)
    return maps.build_zone_map_data(metrics.zone_counts(raw.trips(), raw.zones())).drop(
        "borough"
    )


def monthly_map_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map data for every borough and pickup month, each on its own colour scale."""
    raw = RawTables(spark, data_dir)
    return maps.build_monthly_map_frames(raw.trips(), raw.zones()).withColumnRenamed(
        "zone_row", "objectid"
    )


def decode_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable zone geometry into points, indexed by polygon, ring and position."""
    return maps.explode_zone_points(
        RawTables(spark, data_dir).zones()
    ).withColumnRenamed("zone_row", "objectid")


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich trips with their pickup zone name and borough, keeping unmatched trips."""
    raw = RawTables(spark, data_dir)
    trips = raw.trips().select(
        "partition_date", "pickup_datetime", *ROUTE_KEYS, "total_amount"
    )
    return label_pickup_zone(trips, raw.zones())


def borough_trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up in Manhattan over the winter holidays, using a semi join to avoid fan-out."""
    raw = RawTables(spark, data_dir)
    return semi_join_borough(
        filter_time_range(raw.trips(), "2023-12-01", "2024-01-15"),
        raw.zones(),
        "Manhattan",
    )


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips, passengers, distance and revenue per week, including weeks outside the partition calendar."""
    return metrics.weekly_totals(RawTables(spark, data_dir).trips())


def weekly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job for all valid requested week keys and return the stored totals."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_weekly_update(
        warehouse,
        raw.trips(),
        get_requested_partition_keys(raw.table("partition_runs"), WEEKLY),
    )
    return warehouse.weekly_totals.read()
