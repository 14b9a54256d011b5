"""Warehouse tables shared by the loads and scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.times import day_of
from tripflow.operators.ordering import row_count
from tripflow.plans.hourly import HourlyPickups
from tripflow.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    PARTITION_RUNS,
    STRING,
    TEXT_LINES,
    TRIP_DELIVERIES,
    TRIPS,
    TIMESTAMP_NTZ,
    ZONES,
    schema_of,
)
from tripflow.session import scratch_path
from tripflow.sources.keyed import KeyedTable
from tripflow.sources.landing import RECEIPT_SCHEMA
from tripflow.sources.tables import ParquetTable
from tripflow.sources.versioned import VersionedTable

TOTALS_SCHEMA = schema_of(
    num_trips=BIGINT, passenger_count=DOUBLE, trip_distance=DOUBLE, total_amount=DOUBLE
)
WEEKLY_TOTALS_SCHEMA = StructType(
    [
        *schema_of(period=TIMESTAMP_NTZ),
        *TOTALS_SCHEMA,
        *schema_of(week_number=BIGINT, year=BIGINT),
    ]
)
ZONE_COUNTS_SCHEMA = schema_of(
    zone=STRING, borough=STRING, geometry=STRING, num_trips=BIGINT
)
SHADED_ZONE_COUNTS_SCHEMA = StructType([*ZONE_COUNTS_SCHEMA, *schema_of(shade=DOUBLE)])

_ZONE_MAP_SCHEMA = StructType(
    [
        *SHADED_ZONE_COUNTS_SCHEMA,
        *schema_of(
            min_x=DOUBLE, max_x=DOUBLE, min_y=DOUBLE, max_y=DOUBLE, in_view=BOOLEAN
        ),
    ]
)
_WEEKLY_RESULTS_SCHEMA = StructType(
    [*schema_of(week_key=STRING), *WEEKLY_TOTALS_SCHEMA]
)
_REJECTED_LINES_SCHEMA = StructType([*TEXT_LINES, *schema_of(error=STRING)])
_DELIVERIES_SCHEMA = StructType(
    [
        *TRIP_DELIVERIES,
        *schema_of(
            num_rows=BIGINT, misfit_rows=BIGINT, rounded_rows=BIGINT, verdict=STRING
        ),
    ]
)
_AUDIT_SCHEMA = schema_of(
    dataset=STRING,
    partition_key=STRING,
    row_count=BIGINT,
    preview_rows=BIGINT,
    preview=STRING,
    recorded_at=TIMESTAMP_NTZ,
)
_SOURCES_SCHEMA = schema_of(file_name=STRING, stamp=STRING, action=STRING)
_RUN_LOG_SCHEMA = schema_of(
    run_id=BIGINT,
    job_name=STRING,
    partition_key=STRING,
    num_trips=BIGINT,
    total_amount=DOUBLE,
    table_rows=BIGINT,
)
_REJECTED_RUNS_SCHEMA = StructType([*PARTITION_RUNS, *schema_of(error=STRING)])
_MONTH_SIZES_FILE = "_sizes.json"


class TripsTable(ParquetTable):
    """Trips table, partitioned by source file month and sorted within each file by a derived ``pickup_date``.

    Any file may contain out-of-month trips, so a date filter cannot prune partitions. It can skip Parquet row groups
    and pages, but Spark uses their statistics only for dates, not for TIMESTAMP_NTZ values.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType([*TRIPS, *schema_of(pickup_date=DATE)])
        super().__init__(
            spark, path, schema, partition_by="partition_date", sort_by="pickup_date"
        )

    def month_sizes(self) -> dict[str, int]:
        """Return row counts by month. Counts are cached, so only months written since the last call are scanned."""
        versions = self.versions()
        cached = self._folder.read_note(_MONTH_SIZES_FILE)
        sizes = {
            month: size
            for month, (version, size) in cached.items()
            if versions.get(month) == version
        }
        if stale_months := versions.keys() - sizes.keys():
            sizes |= dict.fromkeys(stale_months, 0) | dict(
                row_count(self.read(stale_months), "partition_date").collect()
            )
            self._folder.write_note(
                _MONTH_SIZES_FILE,
                {month: (versions[month], size) for month, size in sizes.items()},
            )
        return sizes

    def _arrange(self, df: DataFrame) -> DataFrame:
        return super()._arrange(df.withColumn("pickup_date", day_of("pickup_datetime")))


class Warehouse:
    """All tables under one root folder. No metastore is required, so any session can open them by path.

    Loads keep the ``hourly`` counts in sync with the trips unless ``counts_hours`` is False.
    """

    def __init__(
        self, spark: SparkSession, root: str, counts_hours: bool = True
    ) -> None:
        self.spark = spark
        self.root = str(root)
        self.counts_hours = counts_hours
        self.sources = KeyedTable(
            spark, f"{root}/sources", _SOURCES_SCHEMA, ["file_name"], hash_shards=1
        )
        self.receipts = KeyedTable(
            spark, f"{root}/receipts", RECEIPT_SCHEMA, ["file_name"], hash_shards=1
        )
        self.trips = TripsTable(spark, f"{root}/trips")
        self.hourly = HourlyPickups(self.trips, f"{root}/hourly_pickups")
        self.deliveries = KeyedTable(
            spark,
            f"{root}/deliveries",
            _DELIVERIES_SCHEMA,
            ["delivery_id"],
            hash_shards=1,
        )
        self.zones = ParquetTable(spark, f"{root}/zones", ZONES)
        self.rejected_zone_lines = ParquetTable(
            spark, f"{root}/rejected_zone_lines", _REJECTED_LINES_SCHEMA
        )
        self.zone_counts = ParquetTable(
            spark, f"{root}/zone_counts", ZONE_COUNTS_SCHEMA
        )
        self.zone_map = ParquetTable(spark, f"{root}/zone_map", _ZONE_MAP_SCHEMA)
        self.weekly_totals = KeyedTable(
            spark,
            f"{root}/weekly_totals",
            _WEEKLY_RESULTS_SCHEMA,
            ["week_key"],
            shard_by=F.year(day_of("week_key")),
        )
        self.audit = ParquetTable(
            spark, f"{root}/audit", _AUDIT_SCHEMA, partition_by="dataset"
        )
        self.run_log = VersionedTable(
            spark, f"{root}/run_log", _RUN_LOG_SCHEMA, ["run_id"]
        )
        self.rejected_orders = VersionedTable(
            spark, f"{root}/rejected_orders", _REJECTED_RUNS_SCHEMA, ["run_id"]
        )

    @classmethod
    def scratch(cls, spark: SparkSession, counts_hours: bool = False) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder, for one-off runs that may not serve requests."""
        return cls(spark, scratch_path(spark, "warehouse"), counts_hours)

    @classmethod
    def scratch_with(cls, trips: DataFrame) -> "Warehouse":
        """Create a scratch warehouse populated with ``trips``, with hourly counts enabled."""
        warehouse = cls.scratch(trips.sparkSession, counts_hours=True)
        warehouse.trips.replace(trips)
        warehouse.hourly.refresh()
        return warehouse
