"""Build demand reports (trip counts by hour and weekday) and the data for their stacked bar charts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import fill_template
from tripflow.functions.times import (
    DAY_NAMES,
    hour_of_day,
    weekday_name,
    weekday_number,
)
from tripflow.operators.metrics import trip_count
from tripflow.operators.ordering import PREVIEW_ROWS
from tripflow.operators.ranges import sum_by_week_hour
from tripflow.operators.trips import filter_time_range
from tripflow.operators.zones import (
    get_borough_zone_weights,
    join_pickup_zone,
    semi_join_borough,
)

HOUR_WEEKDAY_KEYS = ["hour_of_day", "day_of_week_num"]

# Report title, formatted with the borough, start date and end date.
TITLE_TEMPLATE = "Number of trips by hour of day in {}, from {} to {}"


def pickup_hour_weekday() -> list[Column]:
    """Return the ``HOUR_WEEKDAY_KEYS`` columns derived from the pickup time."""
    return [
        hour_of_day("pickup_datetime").alias("hour_of_day"),
        weekday_number("pickup_datetime").alias("day_of_week_num"),
    ]


def with_day_name(counts: DataFrame) -> DataFrame:
    """Add ``day_of_week`` to counts grouped by ``HOUR_WEEKDAY_KEYS``, keeping ``num_trips`` last."""
    other_cols = [name for name in counts.columns if name != "num_trips"]
    return counts.select(
        *other_cols, weekday_name("day_of_week_num").alias("day_of_week"), "num_trips"
    )


def count_by_hour_weekday(trips: DataFrame) -> DataFrame:
    """Compute ``num_trips`` per pickup hour and weekday. Combinations with no trips are omitted."""
    return with_day_name(trips.groupBy(*pickup_hour_weekday()).agg(trip_count()))


def build_demand_profile(
    trips: DataFrame, zones: DataFrame, borough: str, start: str | date, end: str | date
) -> DataFrame:
    """Build the report for one request. A trip is counted once per ``zones`` row with its zone id, in any borough."""
    borough_trips = semi_join_borough(
        filter_time_range(trips, start, end), zones, borough
    )
    return count_by_hour_weekday(join_pickup_zone(borough_trips, zones))


def build_demand_profiles(
    requests: DataFrame, key: str, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the ``build_demand_profile`` rows for every valid request in a single scan.

    If ``trips`` has a ``pickups`` column, it is used as the row weight. The result is partitioned by the unique
    column ``key``, so reshaping reports needs no further shuffle.
    """
    num_trips = F.col("weight") * (
        F.col("pickups") if "pickups" in trips.columns else 1
    )
    pickups = join_pickup_zone(
        trips, get_borough_zone_weights(zones), "inner"
    ).withColumn("num_trips", num_trips)
    return with_day_name(
        sum_by_week_hour(requests, key, pickups, ["num_trips"]).filter("num_trips > 0")
    )


def report_title() -> Column:
    """Return the ``title`` column for a request's report, preserving the original date formatting."""
    return fill_template(TITLE_TEMPLATE, "borough", "start_date", "end_date").alias(
        "title"
    )


def build_report_previews(
    requests: DataFrame, reports: DataFrame, key: str
) -> DataFrame:
    """Return the first ``PREVIEW_ROWS`` rows of each report, numbered from 1, with its title and total row count."""
    ordered_window = Window.partitionBy(key).orderBy(*HOUR_WEEKDAY_KEYS)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = reports.withColumns(
        {
            "line_no": F.row_number().over(ordered_window),
            "row_count": F.count("*").over(unbounded_window),
        }
    )
    previews = numbered.filter(F.col("line_no") <= PREVIEW_ROWS).join(
        requests.select(key, report_title()), key
    )
    return previews.select(
        key, "line_no", "title", "row_count", *HOUR_WEEKDAY_KEYS, "num_trips"
    )


def pivot_weekdays(reports: DataFrame, *report_keys: str) -> DataFrame:
    """Pivot to one row per report and hour with a column per weekday, Sunday first. Cells with no trips are null."""
    weekday_cols = [
        F.sum(F.when(F.col("day_of_week_num") == day_num, F.col("num_trips"))).alias(
            name.lower()
        )
        for day_num, name in enumerate(DAY_NAMES)
    ]
    return reports.groupBy(*report_keys, "hour_of_day").agg(*weekday_cols)


def with_stack_offsets(reports: DataFrame, *report_keys: str) -> DataFrame:
    """Add ``bar_bottom`` and ``bar_top`` for each weekday's segment of an hourly bar. Days stack alphabetically."""
    window = Window.partitionBy(*report_keys, "hour_of_day").orderBy("day_of_week")
    stacked = reports.withColumn(
        "bar_top",
        F.sum("num_trips").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return stacked.select(
        *reports.columns,
        (F.col("bar_top") - F.col("num_trips")).alias("bar_bottom"),
        "bar_top"
    )
