"""Build the monthly and weekly partition calendars and validate run requests against them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.basics import fill_template
from tripflow.functions.times import (
    day_of,
    parse_date,
    reformat_date,
    week_end,
    week_key,
    week_period,
)
from tripflow.operators.metrics import sum_columns, trip_count
from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.schemas import STRING, schema_of
from tripflow.session import create_small_dataframe
from tripflow.sources.raw_files import DEFAULT_RAW_FOLDER, TRIP_FILE_NAME

MONTHLY = "monthly"
WEEKLY = "weekly"
_RUN_KEYS = ["job_name", "partition_key"]


def month_calendar(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per complete month with its partition key, end-exclusive window and ``file_month``."""
    months = _build_partition_windows(
        spark, MONTHLY, calendar.month_keys(), F.add_months(day_of("partition_key"), 1)
    )
    return months.withColumn(
        "file_month", reformat_date("partition_key", "yyyy-MM-dd", "yyyy-MM")
    )


def week_calendar(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per complete week (starting Sunday) with its partition key and end-exclusive window."""
    return _build_partition_windows(
        spark, WEEKLY, calendar.week_keys(), day_of(week_end("partition_key"))
    )


def _build_partition_windows(
    spark: SparkSession, job_name: str, keys: list[str], window_end: Column
) -> DataFrame:
    runs = create_small_dataframe(
        spark,
        [(job_name, key) for key in keys],
        schema_of(job_name=STRING, partition_key=STRING),
    )
    return runs.withColumns(
        {"window_start": day_of("partition_key"), "window_end": window_end}
    )


def _run_calendar(spark: SparkSession, calendar: Calendar) -> DataFrame:
    return month_calendar(spark, calendar).unionByName(
        week_calendar(spark, calendar), allowMissingColumns=True
    )


def resolve_runs(
    runs: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
    raw_folder: str = DEFAULT_RAW_FOLDER,
) -> DataFrame:
    """Add the window, month and raw file path to each run request, or an ``error`` if it is rejected."""
    error = (
        F.when(
            F.col("job_name").isNull() | ~F.col("job_name").isin(MONTHLY, WEEKLY),
            "bad_job",
        )
        .when(parse_date("partition_key").isNull(), "bad_key")
        .when(F.col("window_start").isNull(), "off_calendar")
    )
    raw_path = F.concat(
        F.lit(f"{raw_folder}/"), fill_template(TRIP_FILE_NAME, "file_month")
    )
    joined = runs.join(_run_calendar(runs.sparkSession, calendar), _RUN_KEYS, "left")
    return joined.withColumns({"error": error, "raw_path": raw_path})


def get_requested_partition_keys(
    runs: DataFrame, job_name: str, calendar: Calendar = DEFAULT_CALENDAR
) -> list[str]:
    """Collect the sorted, distinct partition keys of a job's valid run requests. The calendar bounds their count."""
    valid_runs = resolve_runs(runs, calendar).filter(
        F.col("error").isNull() & (F.col("job_name") == job_name)
    )
    return sorted(
        key for (key,) in valid_runs.select("partition_key").distinct().collect()
    )


def backfill_plan(
    runs: DataFrame, trips: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return every monthly and weekly partition in the calendar with its run request count and trip count."""
    run_stats = runs.groupBy(*_RUN_KEYS).agg(
        F.count("*").alias("num_runs"), F.max("ordered_at").alias("last_ordered_at")
    )
    partition_key_by_job = F.create_map(
        F.lit(MONTHLY),
        fill_template("{}-01", "partition_date"),
        F.lit(WEEKLY),
        week_key("period"),
    )
    trip_counts = (
        trips.groupBy("partition_date", week_period("pickup_datetime").alias("period"))
        .agg(trip_count())
        .select(F.explode(partition_key_by_job).alias(*_RUN_KEYS), "num_trips")
        .groupBy(*_RUN_KEYS)
        .agg(*sum_columns("num_trips"))
    )
    plan = (
        _run_calendar(runs.sparkSession, calendar)
        .join(run_stats, _RUN_KEYS, "left")
        .join(trip_counts, _RUN_KEYS, "left")
    )
    return plan.select(
        *_RUN_KEYS, "window_end", "num_runs", "last_ordered_at", "num_trips"
    ).fillna(0)
