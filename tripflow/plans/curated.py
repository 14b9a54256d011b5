"""Curated trip tables for specific consumers. The trips table itself is never cleaned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.analytics.bills import BALANCED, with_bill_status
from tripflow.analytics.quality import CLEAN, with_quality_status
from tripflow.functions.times import (
    hour_of_day,
    month_label,
    week_period,
    weekday_name,
    weekday_number,
)
from tripflow.operators.metrics import with_week_labels
from tripflow.operators.trips import (
    coerce_schema,
    is_in_file_month,
    project_trips,
    tag_partition,
)
from tripflow.schemas import (
    BIGINT,
    INT,
    RAW_TRIPS,
    STRING,
    TRIP_VALUES,
    TRIPS,
    TIMESTAMP_NTZ,
    schema_of,
)
from tripflow.sources.tables import ParquetTable, rebalance_with_salt

_QUARANTINE_SCHEMA = StructType([*RAW_TRIPS, *schema_of(verdict=STRING)])
_TRIP_CALENDAR_SCHEMA = schema_of(
    partition_date=STRING,
    pickup_zone_id=INT,
    pickup_datetime=TIMESTAMP_NTZ,
    pickup_month=STRING,
    hour_of_day=BIGINT,
    day_of_week_num=BIGINT,
    day_of_week=STRING,
    period=TIMESTAMP_NTZ,
    week_number=BIGINT,
    year=BIGINT,
)


def build_trip_calendar(trips: DataFrame, path: str) -> ParquetTable:
    """Overwrite a table of pickups with calendar columns, partitioned by actual pickup month.

    A date range query must open every file of the trips table, since any may contain out-of-month trips.
    This layout allows partition pruning instead.
    """
    table = ParquetTable(
        trips.sparkSession, path, _TRIP_CALENDAR_SCHEMA, partition_by="pickup_month"
    )
    pickups = trips.select("partition_date", "pickup_zone_id", "pickup_datetime")
    pickups = pickups.withColumn("pickup_month", month_label("pickup_datetime"))
    # Nearly all trips are already in their pickup month's file, so shuffle only the out-of-month rows.
    out_of_month = rebalance_with_salt(
        pickups.filter(~is_in_file_month()), "pickup_month"
    )
    by_month = (
        pickups.filter(is_in_file_month())
        .union(out_of_month)
        .sortWithinPartitions("pickup_month")
    )
    calendar_columns = {
        "hour_of_day": hour_of_day("pickup_datetime"),
        "day_of_week_num": weekday_number("pickup_datetime"),
        "day_of_week": weekday_name(weekday_number("pickup_datetime")),
        "period": week_period("pickup_datetime"),
    }
    table.replace(with_week_labels(by_month.withColumns(calendar_columns)))
    return table


def store_bills_for_review(raw_trips: DataFrame, path: str) -> ParquetTable:
    """Overwrite a table with the raw rows of incomplete or unbalanced bills and their ``verdict``."""
    table = ParquetTable(
        raw_trips.sparkSession, path, _QUARANTINE_SCHEMA, partition_by="file_month"
    )
    table.replace(
        rebalance_with_salt(
            with_bill_status(raw_trips).filter(F.col("verdict") != BALANCED),
            "file_month",
        )
    )
    return table


class ValidatedTrips:
    """A ``clean`` table of typed trips and a ``quarantine`` table of invalid raw rows with rejection reasons."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.clean = ParquetTable(
            spark, f"{root}/clean", TRIPS, partition_by="partition_date"
        )
        self.quarantine = ParquetTable(
            spark, f"{root}/quarantine", _QUARANTINE_SCHEMA, partition_by="file_month"
        )

    def replace_months(
        self, raw_trips: DataFrame, zones: DataFrame, months: Sequence[str]
    ) -> None:
        """Overwrite the ``months`` partitions of both tables from ``raw_trips``, which must include ``file_month``."""
        batch = raw_trips.filter(F.col("file_month").isin(list(months)))
        tagged = tag_partition(
            batch.withColumn("published", F.struct("*")), F.col("file_month")
        )
        validated = with_quality_status(
            project_trips(tagged, "partition_date", "published"), zones
        )
        is_clean = F.col("verdict") == CLEAN
        self.clean.replace_partitions(
            coerce_schema(validated.filter(is_clean), TRIP_VALUES), months
        )
        invalid = rebalance_with_salt(
            validated.filter(~is_clean).select("published.*", "verdict"), "file_month"
        )
        self.quarantine.replace_partitions(invalid, months)

    def verdict_counts(self) -> DataFrame:
        """Return ``num_trips`` per ``file_month`` and ``verdict`` across both tables."""
        clean = self.clean.read().select(
            F.col("partition_date").alias("file_month"), F.lit(CLEAN).alias("verdict")
        )
        statuses = clean.unionByName(
            self.quarantine.read().select("file_month", "verdict")
        )
        return statuses.groupBy("file_month", "verdict").agg(
            F.count("*").alias("num_trips")
        )
