"""Data quality checks for trips: invalid values, out-of-month records, duplicates, refunds and unknown zones."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import finite_or_null, is_finite
from tripflow.functions.times import in_range, month_label, month_start
from tripflow.operators.joins import prefilter_by_hash
from tripflow.operators.metrics import sum_columns, trip_count
from tripflow.operators.trips import ROUTE_KEYS, is_in_file_month
from tripflow.operators.zones import zone_ids
from tripflow.periods import DEFAULT_CALENDAR, WEEK, Calendar
from tripflow.schemas import TRIP_VALUES
from tripflow.session import materialize

CLEAN = "clean"

# Numeric source columns that are loaded into the trips table.
PROFILED_COLUMNS = (
    "vendorid",
    "pulocationid",
    "dolocationid",
    "ratecodeid",
    "payment_type",
    "trip_distance",
    "passenger_count",
    "total_amount",
)


def profile_columns(
    df: DataFrame, group_col: str, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Return row counts, null counts and exact statistics of the finite values per group and numeric column.

    All statistics are derived from per-value counts, so the input is scanned only once.
    """
    values = F.array(*(F.col(name).cast("double") for name in columns))
    value_counts = (
        df.select(group_col, F.posexplode(values).alias("column", "value"))
        .groupBy(group_col, "column", "value")
        .count()
    )
    value = finite_or_null("value")
    count = F.col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return value_counts.groupBy(
        group_col, F.get(F.lit(list(columns)), "column").alias("column_name")
    ).agg(
        F.sum(count).alias("num_rows"),
        count_rows_where(F.col("value").isNull()).alias("num_nulls"),
        F.count(value).alias("num_distinct"),
        count_rows_where(value < 0).alias("num_negative"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(F.sum(value * count), count_rows_where(value.isNotNull())).alias(
            "mean_value"
        ),
    )


def with_quality_status(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first failed check, or ``CLEAN``. Zero durations and amounts are valid."""
    joined = trips
    for zone_col in ROUTE_KEYS:
        joined = joined.join(
            zone_ids(zones).toDF(f"known_{zone_col}"),
            F.col(zone_col) == F.col(f"known_{zone_col}"),
            "left",
        )

    def is_invalid(measure: str) -> Column:
        return finite_or_null(measure).isNull() | (F.col(measure) < 0)

    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    status = (
        F.when(pickup.isNull() | dropoff.isNull(), "no_time")
        .when(dropoff < pickup, "reversed")
        .when(~is_in_file_month(), "other_month")
        .when(
            F.col("known_pickup_zone_id").isNull()
            | F.col("known_dropoff_zone_id").isNull(),
            "unknown_zone",
        )
        .when(is_invalid("trip_distance") | is_invalid("total_amount"), "bad_measure")
        .otherwise(CLEAN)
    )
    return joined.select(*trips.columns, status.alias("verdict"))


def summarize_timeliness_by_month(
    trips: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count on-time, late and early trips per file month and pickup month, and those not covered by any week key."""
    mondays = [
        date.fromisoformat(key) + timedelta(days=1) for key in calendar.week_keys()
    ]
    is_covered = (
        in_range("pickup_datetime", mondays[0], mondays[-1] + WEEK)
        if mondays
        else F.lit(False)
    )
    monthly_counts = trips.groupBy(
        F.col("partition_date").alias("file_month"),
        month_start("pickup_datetime").alias("month"),
    ).agg(trip_count(), F.count_if(is_covered).alias("covered"))

    month = month_label("month")
    num_trips = F.col("num_trips")
    timing = (
        F.when(month.isNull(), "unknown")
        .when(month == F.col("file_month"), "on_time")
        .when(month < F.col("file_month"), "late")
        .otherwise("early")
    )
    return monthly_counts.select(
        "file_month",
        month.alias("pickup_month"),
        num_trips,
        (num_trips / F.sum(num_trips).over(Window.partitionBy("file_month"))).alias(
            "share_of_file"
        ),
        timing.alias("timing"),
        (num_trips - F.col("covered")).alias("outside_weeks"),
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return trips duplicated on all ten value columns, with their copy count, file count and file month range."""
    months = sorted(
        month for (month,) in trips.select("partition_date").distinct().collect()
    )
    month_labels = F.lit(months).cast("array<string>")
    # A bitmap with one bit per month keeps the aggregate fixed-width and avoids the shuffle of a distinct count.
    bit_count_exprs = [
        f"bit_count(bit_or(if(month div 64 = {word_index}, shiftleft(1L, month % 64), 0)))"
        for word_index in range(len(months) // 64 + 1)
    ]
    return (
        trips.withColumn(
            "month",
            F.array_position(month_labels, F.col("partition_date")).cast("int") - 1,
        )
        .groupBy(*TRIP_VALUES.names)
        .agg(
            F.count("*").alias("num_copies"),
            F.expr(" + ".join(bit_count_exprs)).cast("bigint").alias("num_files"),
            F.get(month_labels, F.min("month")).alias("first_month"),
            F.get(month_labels, F.max("month")).alias("last_month"),
        )
        .filter("num_copies > 1")
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds (negative totals) one-to-one to charges with the same trip and absolute amount.

    Refunds are rare, so charges that cannot match one are filtered out before the shuffle.
    """
    total = F.col("total_amount")
    match_keys = [
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        "amount",
    ]
    timed_trips = trips.dropna(subset=["pickup_datetime", "dropoff_datetime"])
    transactions = timed_trips.filter(is_finite(total) & (total != 0)).withColumn(
        "amount", F.abs(total)
    )
    return (
        prefilter_by_hash(transactions, transactions.filter(total < 0), match_keys)
        .groupBy(*match_keys)
        .agg(
            F.count_if(total < 0).alias("num_refunds"),
            F.count_if(total > 0).alias("num_charges"),
        )
        .filter(F.col("num_refunds") > 0)
        .withColumn("num_matched", F.least("num_refunds", "num_charges"))
        .withColumn("open_refunds", F.col("num_refunds") - F.col("num_matched"))
    )


def find_unknown_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff zone ids missing from the zones table, including null, with their trip counts."""
    zone_counts = materialize(
        trips.select(
            "partition_date", F.posexplode(F.array(*ROUTE_KEYS)).alias("end", "zone_id")
        )
        .groupBy("end", "zone_id", "partition_date")
        .agg(trip_count())
    )
    totals = zone_counts.groupBy("end").agg(F.sum("num_trips").alias("all_trips"))
    unknown_zones = (
        zone_counts.join(zones, "zone_id", "left_anti")
        .groupBy("end", "zone_id")
        .agg(
            *sum_columns("num_trips"),
            F.min("partition_date").alias("first"),
            F.max("partition_date").alias("last"),
        )
    )
    return unknown_zones.join(totals, "end").select(
        F.get(F.lit(["pickup", "dropoff"]), "end").alias("role"),
        "zone_id",
        "num_trips",
        (F.col("num_trips") / F.col("all_trips")).alias("share_of_trips"),
        F.col("first").alias("first_month"),
        F.col("last").alias("last_month"),
    )
