"""The two core metrics: pickups per zone and totals per week."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import calendar_year, iso_week, week_period
from tripflow.operators.trips import filter_weeks
from tripflow.operators.zones import (
    filter_borough,
    filter_has_geometry,
    join_pickup_zone,
)

MAP_BOROUGH = "Manhattan"
MEASURE_COLUMNS = ("passenger_count", "trip_distance", "total_amount")
TOTAL_COLUMNS = ("num_trips", *MEASURE_COLUMNS)


def trip_count() -> Column:
    """Return the ``num_trips`` count aggregate, which includes duplicates."""
    return F.expr("count(*) AS num_trips")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum per column, aliased to the column's name. Sums ignore nulls and are null if all values are null."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def trip_totals() -> list[Column]:
    """Return the aggregate expressions for ``TOTAL_COLUMNS``."""
    return [trip_count(), *sum_columns(*MEASURE_COLUMNS)]


def count_pickups_per_zone(trips: DataFrame, *group_by: Column | str) -> DataFrame:
    """Compute ``num_trips`` per ``pickup_zone_id`` and any additional grouping columns."""
    return trips.groupBy("pickup_zone_id", *group_by).agg(trip_count())


def with_pickup_count(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Add ``num_pickups``, the number of trips that start in each row's ``zone_id``."""
    counts = count_pickups_per_zone(trips)
    joined = zones.join(counts, F.col("zone_id") == F.col("pickup_zone_id"), "left")
    return joined.select(
        *zones.columns, F.coalesce("num_trips", F.lit(0)).alias("num_pickups")
    )


def count_by_zone(pickups: DataFrame, zones: DataFrame, *group_by: str) -> DataFrame:
    """Roll up counts per zone id to counts per zone name, borough and geometry.

    Ids with the same name and geometry are merged. An id with multiple zone rows is counted once per row.
    """
    joined = join_pickup_zone(pickups, zones, "inner")
    return joined.groupBy("zone", "borough", "geometry", *group_by).agg(
        *sum_columns("num_trips")
    )


def filter_map_zones(zones: DataFrame, borough: str = MAP_BOROUGH) -> DataFrame:
    """Return the zone rows that appear on a borough's map."""
    return filter_has_geometry(filter_borough(zones, borough))


def zone_counts(
    trips: DataFrame, zones: DataFrame, borough: str = MAP_BOROUGH
) -> DataFrame:
    """Count pickups per zone and geometry in a borough, omitting zones without trips.

    Trips are aggregated by zone id before the join, so geometries are never hashed or shuffled per trip.
    """
    return count_by_zone(
        count_pickups_per_zone(trips), filter_map_zones(zones, borough)
    )


def sum_by_period(trips: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate ``TOTAL_COLUMNS`` by pickup week (``period``), excluding trips with a null pickup time."""
    timestamped_trips = trips.filter(F.col("pickup_datetime").isNotNull())
    return timestamped_trips.groupBy(
        week_period("pickup_datetime").alias("period"), *group_by
    ).agg(*trip_totals())


def with_week_labels(totals: DataFrame) -> DataFrame:
    """Add the period's ISO ``week_number`` and calendar ``year``. Unlike ``period``, the pair is not a unique key."""
    return totals.withColumns(
        {"week_number": iso_week("period"), "year": calendar_year("period")}
    )


def weekly_totals(
    trips: DataFrame, week_keys: Iterable[str] | None = None
) -> DataFrame:
    """Compute labelled totals for each week with trips in a single scan, optionally limited to ``week_keys``."""
    return with_week_labels(
        sum_by_period(trips if week_keys is None else filter_weeks(trips, week_keys))
    )
