"""Reports over time-ordered events.

The data is skewed: one vendor, zone or route may hold a third of all trips, so no timeline is sorted in a single
task. Events with equal timestamps are pre-aggregated before they can overload a task, window functions run within
short time buckets, and only a few summary rows per bucket are compared across buckets.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import ColumnOrName, all_of, floor_div
from tripflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    seconds_since_year_one,
    day_of,
    hour_of_day,
    in_range,
    seconds_between,
    timestamp_ntz_lit,
)
from tripflow.operators.metrics import sum_columns, trip_count
from tripflow.operators.trips import ROUTE_KEYS, filter_time_range
from tripflow.operators.zones import is_requestable, join_pickup_zone, deduplicate_zones
from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.schemas import DATE, schema_of
from tripflow.session import get_shuffle_partitions, create_small_dataframe

SESSION_GAP_SECONDS = 30 * 60
_TIME_BUCKET_SECONDS = 6 * HOUR_SECONDS


def _time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    return floor_div(seconds_since_year_one(timestamp_col), bucket_seconds)


def _partition_by(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    pre_aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition ``df`` by ``keys``, first applying ``pre_aggregate`` to rows that hash to a skewed partition.

    Pre-aggregation adds a shuffle and rarely removes many rows, but without it one task would sort all duplicates
    of a trip. An extra scan therefore counts the rows per partition. A partition is skewed if it exceeds the total
    row count divided by the session's shuffle partition count. Using twice that many partitions leaves headroom
    for busy time buckets.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    num_partitions = 2 * shuffle_partitions
    partition_id = F.pmod(F.hash(*keys), F.lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    skew_threshold = sum(partition_sizes.values()) / shuffle_partitions
    if skewed_ids := [
        index for index, size in partition_sizes.items() if size > skew_threshold
    ]:
        df = df.filter(~partition_id.isin(skewed_ids)).unionByName(
            pre_aggregate(df.filter(partition_id.isin(skewed_ids)))
        )
    return df.repartition(num_partitions, *keys)


def find_vendor_feed_gaps(
    trips: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, places: int = 20
) -> DataFrame:
    """Return the ``places`` longest gaps between consecutive pickups for each vendor.

    Each time bucket contributes only its first pickup, whose gap starts in an earlier bucket, and its own
    top ``places`` gaps to the final ranking.
    """
    pickups = filter_time_range(trips, calendar.start, calendar.end).dropna(
        subset=["vendor_id"]
    )
    vendor_window = Window.partitionBy("vendor_id")
    bucket_window = Window.partitionBy("vendor_id", "slice")
    ordered_window = bucket_window.orderBy("gap_end")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    longest_first = [
        (F.col("gap_end") - F.col("gap_start")).desc_nulls_first(),
        "gap_start",
    ]
    return (
        pickups.select("vendor_id", F.col("pickup_datetime").alias("gap_end"))
        .distinct()
        .withColumn("slice", _time_bucket("gap_end", _TIME_BUCKET_SECONDS))
        .withColumns(
            {
                "gap_start": F.lag("gap_end").over(ordered_window),
                "slice_end": F.max("gap_end").over(full_window),
            }
        )
        .withColumn("place", F.row_number().over(bucket_window.orderBy(*longest_first)))
        .filter(F.col("place") <= places + 1)
        .withColumn(
            "gap_start",
            F.coalesce(
                "gap_start", F.lag("slice_end").over(vendor_window.orderBy("gap_end"))
            ),
        )
        .filter(F.col("gap_start").isNotNull())
        .withColumn("place", F.row_number().over(vendor_window.orderBy(*longest_first)))
        .filter(F.col("place") <= places)
        .select("vendor_id", "place", "gap_start", "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def compute_peak_concurrent_trips(
    trips: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each day's active trip count at midnight, peak concurrency and the time the peak is first reached."""
    start = timestamp_ntz_lit(calendar.start)
    end = timestamp_ntz_lit(calendar.end)
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    endpoints = F.array(
        F.struct(F.greatest(pickup, start).alias("instant"), F.lit(1).alias("change")),
        F.struct(dropoff.alias("instant"), F.lit(-1).alias("change")),
    )
    days = create_small_dataframe(
        trips.sparkSession, [(day,) for day in calendar.days()], schema_of(day=DATE)
    )
    deltas = (
        trips.filter((pickup < dropoff) & (dropoff > start))
        .select(F.inline(endpoints))
        .filter(F.col("instant") < end)
        .union(days.select(F.col("day").cast("timestamp_ntz"), F.lit(0)))
        .groupBy("instant")
        .agg(*sum_columns("change"))
    )

    def find_peak(concurrency: Column, timestamp_col: str) -> Column:
        return F.min(
            F.struct(
                (-concurrency).alias("negated"), F.col(timestamp_col).alias("instant")
            )
        ).alias("peak")

    hourly_stats = (
        deltas.withColumn("hour", _time_bucket("instant", HOUR_SECONDS))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("instant"))
        )
        .groupBy("hour")
        .agg(
            *sum_columns("change"),
            F.min_by("rise", "instant").alias("first_rise"),
            find_peak(F.col("rise"), "instant"),
        )
    )
    # The unpartitioned window is safe here because it holds only one row per calendar hour.
    carryover = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    return (
        hourly_stats.withColumn("carried", carryover)
        .groupBy(day_of("peak.instant").alias("trip_date"))
        .agg(
            F.min_by(F.col("carried") + F.col("first_rise"), "hour").alias(
                "at_midnight"
            ),
            find_peak(F.col("carried") - F.col("peak.negated"), "peak.instant"),
        )
        .withColumns(
            {"peak_trips": -F.col("peak.negated"), "peak_time": F.col("peak.instant")}
        )
        .drop("peak")
    )


def build_zone_events(trips: DataFrame) -> DataFrame:
    """Explode trips into pickup and dropoff events (``zone_id``, ``instant``, ``is_pickup``), dropping nulls."""

    def build_event(prefix: str) -> Column:
        zone = F.col(f"{prefix}_zone_id")
        timestamp = F.col(f"{prefix}_datetime")
        return F.struct(
            zone.alias("zone_id"),
            timestamp.alias("instant"),
            F.lit(prefix == "pickup").alias("is_pickup"),
        )

    return trips.select(
        F.inline(F.array(build_event("pickup"), build_event("dropoff")))
    ).dropna()


def next_pickup_wait(
    trips: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarize the wait from a dropoff to the next pickup in the same zone, per zone and hour of day.

    Same-day waits are summed in the partition that sorts that day. Dropoffs after the day's last pickup remain
    open, and only their aggregates and each day's first pickup are compared across days.
    """
    event_time = F.col("at")
    dropoffs = F.col("dropoffs")
    next_pickup = F.col("next_pickup")
    is_pickup = dropoffs == 0
    day = floor_div(event_time, DAY_SECONDS)
    events = (
        build_zone_events(trips)
        .filter(in_range("instant", calendar.start, calendar.end))
        .withColumn("at", seconds_between(timestamp_ntz_lit(calendar.start), "instant"))
        .selectExpr("zone_id", "at", "if(is_pickup, 0L, 1L) AS dropoffs")
    )

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("zone_id", "at", is_pickup)
            .agg(*sum_columns("dropoffs"))
            .select(*df.columns)
        )

    # Dropoffs sort first on timestamp ties so that they match only strictly later pickups.
    latest_first_window = Window.partitionBy("zone_id", "day").orderBy(
        F.desc("at"), F.desc("dropoffs")
    )
    rest_of_day_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    later_days_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # Each row aggregates one of: a day's pickups (null hour), an hour's open dropoffs,
    # or an hour of day's dropoffs matched to a same-day pickup (null day).
    partial_aggs = (
        _partition_by(events, ["zone_id", day], pre_aggregate)
        .withColumn("day", day)
        .withColumn(
            "next_pickup", F.min(F.when(is_pickup, event_time)).over(rest_of_day_window)
        )
        .withColumn("wait", F.when(~is_pickup, next_pickup - event_time))
        .groupBy(
            "zone_id",
            F.when(F.col("wait").isNull(), F.col("day")).alias("day"),
            F.when(~is_pickup, floor_div(event_time, HOUR_SECONDS) % 24).alias(
                "hour_of_day"
            ),
        )
        .agg(
            *sum_columns("dropoffs"),
            F.sum(dropoffs * F.col("wait")).alias("closed_wait"),
            F.max("wait").alias("closed_max"),
            F.sum(F.when(next_pickup.isNull(), dropoffs * event_time)).alias(
                "open_at_sum"
            ),
            F.min(F.when(F.col("wait").isNull(), event_time)).alias("first_at"),
        )
        .withColumn(
            "next_pickup",
            F.min(F.when(is_pickup, F.col("first_at"))).over(later_days_window),
        )
    )
    wait_subtotal = F.coalesce(
        "closed_wait", dropoffs * next_pickup - F.col("open_at_sum")
    )
    num_matched = F.sum(F.when(wait_subtotal.isNotNull(), dropoffs).otherwise(0))
    return (
        partial_aggs.filter(~is_pickup)
        .groupBy("zone_id", "hour_of_day")
        .agg(
            F.sum(dropoffs).alias("num_dropoffs"),
            num_matched.alias("num_followed"),
            F.try_divide(F.sum(wait_subtotal), num_matched).alias("mean_wait_s"),
            F.max(F.coalesce("closed_max", next_pickup - F.col("first_at"))).alias(
                "max_wait_s"
            ),
        )
    )


def poolable_trips(trips: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Count distinct rides with another on the same route within ``max_gap_seconds``, per pickup zone and hour of day.

    Matches are counted as the difference of two running sums, without enumerating pairs. Rides near a time bucket
    boundary are replicated into the adjacent bucket. Sorting a bucket makes duplicates adjacent, so deduplication
    needs no extra shuffle.
    """
    pickup_seconds = seconds_since_year_one("pickup_datetime")

    def get_bucket(offset: int) -> Column:
        return floor_div(pickup_seconds + offset, _TIME_BUCKET_SECONDS)

    def count_rides_up_to(bound: str) -> Column:
        return F.expr(
            "sum(rides) OVER (PARTITION BY pickup_zone_id, dropoff_zone_id, slice ORDER BY pickup_datetime"
            f" RANGE BETWEEN UNBOUNDED PRECEDING AND {bound})"
        )

    def pre_aggregate(df: DataFrame) -> DataFrame:
        grouped = df.distinct().groupBy(*ROUTE_KEYS, "pickup_datetime", "slice")
        return grouped.agg(F.min("duration").alias("duration"), *sum_columns("rides"))

    # Duration distinguishes rides as well as the dropoff time does, and compresses better.
    rides = trips.dropna(
        subset=[*ROUTE_KEYS, "pickup_datetime", "dropoff_datetime"]
    ).select(
        *ROUTE_KEYS,
        (F.col("dropoff_datetime") - F.col("pickup_datetime")).alias("duration"),
        "pickup_datetime",
        F.explode(
            F.sequence(get_bucket(-max_gap_seconds), get_bucket(max_gap_seconds))
        ).alias("slice"),
        F.lit(1).alias("rides"),
    )
    dedup_cols = ("pickup_datetime", "duration")
    dedup_window = Window.partitionBy(*ROUTE_KEYS, "slice").orderBy(*dedup_cols)
    upper_count = count_rides_up_to(f"INTERVAL '{max_gap_seconds:d}' SECOND FOLLOWING")
    lower_count = F.coalesce(
        count_rides_up_to(f"INTERVAL '{max_gap_seconds:d}.000001' SECOND PRECEDING"),
        F.lit(0),
    )
    return (
        _partition_by(rides, [*ROUTE_KEYS, "slice"], pre_aggregate)
        .withColumn(
            "is_copy",
            all_of(
                *(
                    F.lag(name).over(dedup_window).eqNullSafe(F.col(name))
                    for name in dedup_cols
                )
            ),
        )
        .filter(~F.col("is_copy"))
        .withColumn("partners", upper_count - lower_count - 1)
        .filter(F.col("slice") == get_bucket(0))
        .groupBy("pickup_zone_id", hour_of_day("pickup_datetime").alias("hour_of_day"))
        .agg(
            F.sum("rides").alias("num_rides"),
            F.sum(F.when(F.col("partners") > 0, F.col("rides")).otherwise(0)).alias(
                "poolable_rides"
            ),
            F.sum(F.col("rides") * F.col("partners")).alias("num_partners"),
        )
        .withColumn("poolable_share", F.col("poolable_rides") / F.col("num_rides"))
    )


def compute_sliding_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and passengers per requestable borough in 60-minute windows that slide every 15 minutes.

    Trips are pre-aggregated into 15-minute tumbling windows, so only the aggregates are replicated four times.
    """
    borough_trips = join_pickup_zone(
        trips, deduplicate_zones(zones).filter(is_requestable()), "inner"
    )
    return (
        borough_trips.groupBy(
            "borough",
            F.window("pickup_datetime", "15 minutes")["start"].alias("quarter"),
        )
        .agg(trip_count(), *sum_columns("passenger_count"))
        .withColumn("window", F.window("quarter", "60 minutes", "15 minutes"))
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        .groupBy("borough", "window_start", "window_end")
        .agg(*sum_columns("num_trips", "passenger_count"))
    )


def build_partial_sessions(trips: DataFrame) -> DataFrame:
    """Aggregate pickups into partial sessions per zone and 30-minute bucket, which cannot contain a session gap."""
    return (
        trips.dropna(subset=["pickup_zone_id", "pickup_datetime"])
        .groupBy(
            F.col("pickup_zone_id").alias("zone_id"),
            _time_bucket("pickup_datetime", SESSION_GAP_SECONDS).alias("slice"),
        )
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            trip_count(),
        )
        .drop("slice")
    )


def merge_sessions(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Merge partial or complete sessions less than ``SESSION_GAP_SECONDS`` apart, per zone and ``group_cols``.

    A zone has at most one partial and one complete session per half hour, regardless of trip volume.
    """
    ordered_window = Window.partitionBy("zone_id", *group_cols).orderBy("first_pickup")
    prev_end = F.max("last_pickup").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_break",
            seconds_between(prev_end, "first_pickup") >= SESSION_GAP_SECONDS,
        )
        .withColumn("spell", F.count_if("after_break").over(ordered_window))
        .groupBy("zone_id", *group_cols, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *sum_columns("num_trips"),
        )
        .drop("spell")
    )
