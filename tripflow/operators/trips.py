"""Convert raw trip files to the trips schema, and filter trips by time, route and plausibility."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripflow.functions.times import (
    day_of,
    in_range,
    month_label,
    month_start,
    seconds_between,
    timestamp_ntz_lit,
    week_period,
)
from tripflow.periods import WEEK
from tripflow.schemas import TRIP_VALUES

# Maps each target column to its source column in the raw files.
SOURCE_COLUMN_NAMES = {
    "vendor_id": "VendorID",
    "pickup_zone_id": "PULocationID",
    "dropoff_zone_id": "DOLocationID",
    "rate_code_id": "RatecodeID",
    "payment_type": "payment_type",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "pickup_datetime": "tpep_pickup_datetime",
    "trip_distance": "trip_distance",
    "passenger_count": "passenger_count",
    "total_amount": "total_amount",
}

ROUTE_KEYS = ["pickup_zone_id", "dropoff_zone_id"]

# Values of payment_type.
CARD, CASH = 1, 2

MIN_PLAUSIBLE_SECONDS = 60
MAX_PLAUSIBLE_SECONDS = 10_800
MAX_PLAUSIBLE_MILES = 100
MAX_PLAUSIBLE_BILL = 500
_TUESDAY = 1


def project_trips(raw_trips: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and rename the ten trip columns without casting, passing through any ``extra_columns``."""
    return raw_trips.selectExpr(
        *(f"{source} AS {name}" for name, source in SOURCE_COLUMN_NAMES.items()),
        *extra_columns,
    )


def _build_cast_expressions(df: DataFrame, schema: StructType) -> dict[str, str]:
    """Build a SQL cast for each column whose type differs from ``schema``. Failed casts return null.

    Fractional values cast to integers are rounded half to even. Timestamps are converted to ``TIMESTAMP_NTZ``
    in UTC, so the result is independent of the session time zone.
    """
    casts = {}
    for field in schema:
        name = field.name
        source_type = df.schema[field.name].dataType
        target_type = field.dataType
        if isinstance(source_type, TimestampType) and isinstance(
            target_type, TimestampNTZType
        ):
            casts[name] = (
                f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({name})"
            )
        elif isinstance(source_type, FractionalType) and isinstance(
            target_type, IntegralType
        ):
            casts[name] = f"try_cast(rint({name}) AS {target_type.simpleString()})"
        elif source_type != target_type:
            casts[name] = f"try_cast({name} AS {target_type.simpleString()})"
    return casts


def fits_schema(df: DataFrame, schema: StructType) -> Column:
    """Check whether every value in a row can be cast to its type in ``schema``. Nulls always pass."""
    checks = [
        f"({name} IS NULL OR ({cast_sql}) IS NOT NULL)"
        for name, cast_sql in _build_cast_expressions(df, schema).items()
    ]
    return F.expr(" AND ".join(["true", *checks]))


def coerce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types. A value that cannot be cast fails the query."""

    def cast_or_raise(name: str, cast_sql: str) -> Column:
        message = f"concat('{name} does not fit {schema[name].dataType.simpleString()}: ', string({name}))"
        return F.expr(
            f"coalesce({cast_sql}, if({name} IS NULL, NULL, raise_error({message})))"
        )

    return df.withColumns(
        {
            name: cast_or_raise(name, cast_sql)
            for name, cast_sql in _build_cast_expressions(df, schema).items()
        }
    )


def tag_partition(trips: DataFrame, month: str | Column) -> DataFrame:
    """Add ``partition_date``, the month of each trip's source file."""
    return trips.withColumn("partition_date", F.lit(month))


def to_trips_schema(raw_trips: DataFrame, month: str | Column) -> DataFrame:
    """Convert raw rows to the trips table schema without cleaning or dropping any."""
    return coerce_schema(
        project_trips(tag_partition(raw_trips, month), "partition_date"), TRIP_VALUES
    )


def filter_time_range(
    trips: DataFrame, start: str | date, end: str | date
) -> DataFrame:
    """Return trips picked up from ``start`` (inclusive) to ``end`` (exclusive), regardless of source file.

    If the table has ``pickup_date`` or ``pickup_month``, those columns are filtered too, so the scan can prune
    other days or months.
    """
    first = timestamp_ntz_lit(start)
    last = timestamp_ntz_lit(end) - F.expr("INTERVAL 1 MICROSECOND")
    for name, transform in (("pickup_date", day_of), ("pickup_month", month_label)):
        if name in trips.columns:
            trips = trips.filter(F.col(name).between(transform(first), transform(last)))
    return trips.filter(in_range("pickup_datetime", start, end))


def filter_weeks(trips: DataFrame, week_keys: Iterable[str]) -> DataFrame:
    """Return trips whose ``week_period`` falls within the seven days starting at any of ``week_keys``.

    Spark cannot push the period predicate down to the scan, so a matching pickup time filter is also applied.
    """
    keys = [date.fromisoformat(key) for key in week_keys]
    if not keys:
        return trips.limit(0)
    tuesdays = sorted(
        {key + timedelta(days=(_TUESDAY - key.weekday()) % 7) for key in keys}
    )
    one_day = timedelta(days=1)
    trips_in_range = filter_time_range(
        trips, tuesdays[0] - one_day, tuesdays[-1] - one_day + WEEK
    )
    return trips_in_range.filter(day_of(week_period("pickup_datetime")).isin(tuesdays))


def is_in_file_month() -> Column:
    """Check whether a trip was picked up in its source file's month. The result is never null."""
    # Parsing the file month is much cheaper than formatting the pickup timestamp.
    file_month = F.concat("partition_date", F.lit("-01")).try_cast("date")
    return F.coalesce(month_start("pickup_datetime") == file_month, F.lit(False))


def filter_has_route(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff zone ids, whether or not the ids are in the zones table."""
    return trips.filter(
        F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull()
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_s``, the wall-clock seconds from pickup to dropoff."""
    return trips.withColumn(
        "duration_s", seconds_between("pickup_datetime", "dropoff_datetime")
    )


def has_plausible_distance() -> Column:
    """Check whether ``trip_distance`` is positive and at most ``MAX_PLAUSIBLE_MILES``."""
    return (F.col("trip_distance") > 0) & (
        F.col("trip_distance") <= MAX_PLAUSIBLE_MILES
    )


def has_plausible_duration() -> Column:
    """Check whether ``duration_s`` is between ``MIN_PLAUSIBLE_SECONDS`` and ``MAX_PLAUSIBLE_SECONDS``, inclusive."""
    return F.col("duration_s").between(MIN_PLAUSIBLE_SECONDS, MAX_PLAUSIBLE_SECONDS)


def has_plausible_bill() -> Column:
    """Check whether ``total_amount`` is positive and at most ``MAX_PLAUSIBLE_BILL``."""
    return (F.col("total_amount") > 0) & (F.col("total_amount") <= MAX_PLAUSIBLE_BILL)


def filter_plausible_rides(trips: DataFrame) -> DataFrame:
    """Add ``duration_s`` and keep trips with a plausible distance and duration."""
    return with_duration(trips).filter(
        has_plausible_distance() & has_plausible_duration()
    )
