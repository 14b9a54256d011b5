"""Demand, revenue and speed trends over time.

Reports aggregate by zone id before joining the zones table, so the input to every join and window is bounded
by the number of zones and calendar periods.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import finite_or_null
from tripflow.functions.times import (
    HOUR_SECONDS,
    day_of,
    month_label,
    month_start,
    week_end,
    week_period,
)
from tripflow.operators.demand import HOUR_WEEKDAY_KEYS, pickup_hour_weekday
from tripflow.operators.metrics import (
    TOTAL_COLUMNS,
    count_pickups_per_zone,
    sum_columns,
    trip_count,
    trip_totals,
)
from tripflow.operators.trips import filter_time_range, filter_plausible_rides
from tripflow.operators.zones import (
    join_pickup_zone,
    deduplicate_zones,
    with_pickup_borough,
)
from tripflow.periods import DEFAULT_CALENDAR, WEEK, Calendar
from tripflow.schemas import BOROUGHS, DATE, STRING, schema_of
from tripflow.session import create_small_dataframe


def _build_borough_series(
    trips: DataFrame, zones: DataFrame, day: Column, days: Sequence[date]
) -> DataFrame:
    """Return ``num_trips`` for every supported ``borough`` and each ``day`` in ``days``, filling gaps with zero."""
    pickups = with_pickup_borough(
        count_pickups_per_zone(trips, day.alias("day")), zones
    )
    counts = pickups.groupBy("borough", "day").agg(*sum_columns("num_trips"))
    borough_days = [
        (borough, calendar_day) for borough in BOROUGHS for calendar_day in days
    ]
    date_spine = create_small_dataframe(
        trips.sparkSession, borough_days, schema_of(borough=STRING, day=DATE)
    )
    return date_spine.join(counts, ["borough", "day"], "left").fillna(0)


def compute_borough_week_trend(
    trips: DataFrame, zones: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute weekly trips per borough, with week-over-week change, four-week moving average and running total."""
    tuesdays = [
        date.fromisoformat(key) + timedelta(days=2) for key in calendar.week_keys()
    ]
    weekly_counts = _build_borough_series(
        trips, zones, day_of(week_period("pickup_datetime")), tuesdays
    )
    borough_window = Window.partitionBy("borough").orderBy("day")
    num_trips = F.col("num_trips")
    previous_trips = F.lag(num_trips).over(borough_window)
    return weekly_counts.select(
        "borough",
        F.col("day").cast("timestamp_ntz").alias("period"),
        num_trips,
        (num_trips - previous_trips).alias("change"),
        F.try_divide(num_trips - previous_trips, previous_trips).alias("growth"),
        F.avg(num_trips).over(borough_window.rowsBetween(-3, 0)).alias("mean_4_weeks"),
        F.sum(num_trips).over(borough_window).alias("running_trips"),
    )


def score_daily_demand_anomalies(
    trips: DataFrame,
    zones: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    history_weeks: int = 8,
) -> DataFrame:
    """Compute the z-score of each borough's daily trip count against the same weekday in preceding weeks."""
    daily_counts = _build_borough_series(
        trips, zones, day_of("pickup_datetime"), calendar.days()
    )
    history_window = (
        Window.partitionBy("borough", F.dayofweek("day"))
        .orderBy("day")
        .rowsBetween(-history_weeks, -1)
    )
    num_trips = F.col("num_trips")
    mean = F.avg(num_trips).over(history_window)
    stddev = F.stddev_samp(num_trips).over(history_window)
    scored = daily_counts.select(
        "borough",
        F.col("day").alias("pickup_date"),
        num_trips,
        mean.alias("usual_trips"),
        stddev.alias("spread"),
        F.try_divide(num_trips - mean, stddev).alias("z_score"),
    )
    return scored.filter(F.col("pickup_date") >= calendar.start + history_weeks * WEEK)


def rollup_by_month_borough_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up totals by pickup month, borough and zone. ``level`` distinguishes subtotals from null-key groups."""
    per_zone = trips.groupBy(
        "pickup_zone_id", month_start("pickup_datetime").alias("month")
    ).agg(*trip_totals())
    labelled = with_pickup_borough(per_zone, zones).withColumns(
        {"pickup_month": month_label("month"), "zone_id": F.col("pickup_zone_id")}
    )
    level = F.get(
        F.lit(["zone", "borough", "month", "all"]), F.bit_count(F.grouping_id())
    ).alias("level")
    keys = ["pickup_month", "borough", "zone_id"]
    return (
        labelled.rollup(*keys)
        .agg(level, *sum_columns(*TOTAL_COLUMNS))
        .select("level", *keys, *TOTAL_COLUMNS)
    )


def rank_top_zones_by_week(
    trips: DataFrame, zones: DataFrame, places: int = 10
) -> DataFrame:
    """Rank each week's busiest known pickup zones, with their share of trips and previous week's rank."""
    timestamped_trips = trips.filter(F.col("pickup_datetime").isNotNull())
    counts = count_pickups_per_zone(
        timestamped_trips, week_period("pickup_datetime").alias("period")
    )
    week_window = Window.partitionBy("period")
    zone_window = Window.partitionBy("pickup_zone_id").orderBy("period")
    is_consecutive_week = week_end(F.lag("period").over(zone_window)) == F.col("period")
    return (
        join_pickup_zone(counts, deduplicate_zones(zones), "inner")
        .withColumn(
            "place",
            F.row_number().over(
                week_window.orderBy(F.desc("num_trips"), "pickup_zone_id")
            ),
        )
        .withColumn(
            "share_of_week", F.col("num_trips") / F.sum("num_trips").over(week_window)
        )
        .withColumn(
            "previous_place",
            F.when(is_consecutive_week, F.lag("place").over(zone_window)),
        )
        .filter(F.col("place") <= places)
        .withColumn("zone_id", F.col("pickup_zone_id"))
        .select(
            "period",
            "place",
            "zone_id",
            "zone",
            "num_trips",
            "share_of_week",
            "previous_place",
        )
    )


def compare_zones_year_over_year(
    trips: DataFrame, year: int, months: Sequence[int]
) -> DataFrame:
    """Compare each zone's pickups and revenue in ``months`` of ``year`` with the same months of the previous year."""
    years = (year - 1, year)
    day = day_of("pickup_datetime")
    filtered = filter_time_range(
        trips, date(year - 1, 1, 1), date(year + 1, 1, 1)
    ).filter(F.month(day).isin(list(months)) & F.col("pickup_zone_id").isNotNull())
    totals = filtered.groupBy(
        F.col("pickup_zone_id").alias("zone_id"), F.month(day).alias("month_number")
    ).agg(
        *(F.count_if(F.year(day) == yr).alias(f"trips_{yr}") for yr in years),
        *(
            F.sum(F.when(F.year(day) == yr, F.col("total_amount"))).alias(
                f"amount_{yr}"
            )
            for yr in years
        ),
    )
    previous_trips, current_trips = (F.col(f"trips_{yr}") for yr in years)
    return totals.withColumn(
        "trip_growth", F.try_divide(current_trips - previous_trips, previous_trips)
    )


def compute_vendor_payment_mix(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and finite amounts by pickup month, vendor, rate code and payment type."""
    dimensions = ["vendor_id", "rate_code_id", "payment_type"]
    amount = finite_or_null("total_amount")
    totals = trips.groupBy(
        month_start("pickup_datetime").alias("pickup_month"), *dimensions
    ).agg(
        trip_count(),
        F.sum(amount).alias("total_amount"),
        F.avg(amount).alias("mean_amount"),
    )
    vendor_trips = F.sum("num_trips").over(
        Window.partitionBy("pickup_month", "vendor_id")
    )
    with_share = totals.withColumn("share_of_vendor", F.col("num_trips") / vendor_trips)
    return with_share.withColumn("pickup_month", month_label("pickup_month"))


def compute_borough_speed_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the average speed and duration of plausible rides by pickup borough, hour and weekday."""
    measures = sum_columns("trip_distance", "duration_s")
    per_zone = (
        filter_plausible_rides(trips)
        .groupBy("pickup_zone_id", *pickup_hour_weekday())
        .agg(trip_count(), *measures)
    )
    num_trips = F.sum("num_trips")
    miles = F.sum("trip_distance")
    seconds = F.sum("duration_s")
    return (
        with_pickup_borough(per_zone, zones)
        .groupBy("borough", *HOUR_WEEKDAY_KEYS)
        .agg(
            num_trips.alias("num_trips"),
            (miles / (seconds / HOUR_SECONDS)).alias("speed_mph"),
            (seconds / 60 / num_trips).alias("mean_minutes"),
        )
    )
