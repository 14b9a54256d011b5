"""Tables updated incrementally from a stream of typed trips."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from tripflow.analytics.timelines import (
    merge_sessions,
    build_partial_sessions,
    compute_sliding_demand,
)
from tripflow.functions.times import day_of, month_label
from tripflow.operators.demand import (
    HOUR_WEEKDAY_KEYS,
    build_demand_profiles,
    with_day_name,
)
from tripflow.operators.maps import scale_counts
from tripflow.operators.metrics import (
    count_by_zone,
    filter_map_zones,
    count_pickups_per_zone,
    sum_columns,
    weekly_totals,
)
from tripflow.plans.warehouse import SHADED_ZONE_COUNTS_SCHEMA, WEEKLY_TOTALS_SCHEMA
from tripflow.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TRIP_VALUES,
    TIMESTAMP_NTZ,
    schema_of,
)
from tripflow.session import materialize
from tripflow.sources.keyed import KeyedTable
from tripflow.sources.tables import ParquetTable
from tripflow.streaming.runner import append_new_rows, start_foreach_batch


class LiveTable(ABC):
    """A table updated from a trip stream. Results are independent of arrival order and micro-batch boundaries."""

    table: KeyedTable | ParquetTable

    def start(
        self, trips_df: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Without ``poll_seconds``, process available data and stop."""
        return start_foreach_batch(
            trips_df, self.apply_batch, self.table.path, poll_seconds
        )

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table. Implementations must be idempotent."""

    def read(self) -> DataFrame:
        """Return the current results."""
        return self.table.read()


class LiveKeyedTable(LiveTable):
    """A live table updated by key. Reads return a snapshot that stays valid while the stream is running."""

    table: KeyedTable

    def read(self) -> DataFrame:
        return self.table.snapshot()


class LiveWeeklyTotals(LiveKeyedTable):
    """Weekly totals. Spark's state store holds one row per week, and changed weeks are upserted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, WEEKLY_TOTALS_SCHEMA, ["period"], shard_by=F.year("period")
        )

    def start(
        self, trips_df: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            weekly_totals(trips_df),
            self.apply_batch,
            self.table.path,
            poll_seconds,
            "update",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class LiveZoneCounts(LiveKeyedTable):
    """Pickup counts and map shading per Manhattan zone. One trip can rescale every zone, so all rows are refreshed."""

    def __init__(self, spark: SparkSession, path: str, zones: DataFrame) -> None:
        self.table = KeyedTable(
            spark, path, SHADED_ZONE_COUNTS_SCHEMA, ["zone", "geometry"], hash_shards=1
        )
        self._zones = filter_map_zones(zones)

    def start(
        self, trips_df: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            count_pickups_per_zone(trips_df),
            self.apply_batch,
            self.table.path,
            poll_seconds,
            "complete",
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(
            scale_counts(count_by_zone(batch_df, self._zones), "borough")
        )


class LiveSlidingDemand(LiveKeyedTable):
    """Pickups per borough in one-hour windows sliding every 15 minutes. Each batch increments its windows' totals."""

    def __init__(self, spark: SparkSession, path: str, zones: DataFrame) -> None:
        schema = schema_of(
            borough=STRING,
            window_start=TIMESTAMP_NTZ,
            window_end=TIMESTAMP_NTZ,
            num_trips=BIGINT,
            passenger_count=DOUBLE,
        )
        year_quarter = 10 * F.year("window_start") + F.quarter("window_start")
        self.table = KeyedTable(
            spark, path, schema, ["borough", "window_start"], shard_by=year_quarter
        )
        self._zones = zones

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            compute_sliding_demand(batch_df, self._zones),
            ["num_trips", "passenger_count"],
            batch_id,
        )


class LiveBusySessions(LiveKeyedTable):
    """Sessions of continuous pickup activity per zone.

    Stored sessions are split at midnight, so a batch merges only the affected days and rewrites only their
    months. Single-pickup sessions are also stored, since a late-arriving pickup may extend them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = schema_of(
            zone_id=INT,
            day=DATE,
            first_pickup=TIMESTAMP_NTZ,
            last_pickup=TIMESTAMP_NTZ,
            num_trips=BIGINT,
        )
        self.table = KeyedTable(
            spark,
            path,
            schema,
            ["zone_id", "day"],
            shard_by=100 * F.year("day") + F.month("day"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sessions_df = build_partial_sessions(batch_df).withColumn(
            "day", day_of("first_pickup")
        )
        self.table.merge(
            sessions_df,
            lambda existing_df, new_df: merge_sessions(
                existing_df.unionByName(new_df), "day"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return merge_sessions(super().read()).filter(F.col("num_trips") > 1)


class LiveStandingReports(LiveTable):
    """Reports for a table of valid requests. Each batch appends partial aggregates, which are summed on read.

    Each pickup's zone and timestamp are also stored, so newly added requests can be backfilled on restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, requests: DataFrame, zones: DataFrame
    ) -> None:
        def make_table(name: str, **columns: DataType) -> ParquetTable:
            return ParquetTable(
                spark,
                f"{path}/{name}",
                schema_of(**columns, step=STRING),
                partition_by="step",
            )

        self.table = make_table(
            "lines",
            request_id=BIGINT,
            hour_of_day=BIGINT,
            day_of_week_num=BIGINT,
            num_trips=BIGINT,
        )
        self._history = make_table(
            "pickups", pickup_zone_id=INT, pickup_datetime=TIMESTAMP_NTZ
        )
        self._admitted = make_table("requests", request_id=BIGINT)
        self._requests = requests
        self._zones = zones

    def start(
        self, trips_df: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        new_requests_df = materialize(
            self._requests.join(self._admitted.read(), "request_id", "left_anti")
        )
        if not new_requests_df.isEmpty():
            step = f"admission-{len(self._admitted.partitions())}"
            if self._history.partitions():
                self.table.put_partition(
                    step,
                    build_demand_profiles(
                        new_requests_df, "request_id", self._history.read(), self._zones
                    ),
                )
            self._admitted.put_partition(step, new_requests_df)
        return super().start(trips_df, poll_seconds)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Record a batch in the history only once it is fully applied, so a backfill and a replay never double-count it.
        if (step := f"batch-{batch_id}") not in self._history.partitions():
            self.table.put_partition(
                step,
                build_demand_profiles(
                    self._requests, "request_id", batch_df, self._zones
                ),
            )
            self._history.put_partition(step, batch_df)

    def read(self) -> DataFrame:
        return with_day_name(
            self.table.read()
            .groupBy("request_id", *HOUR_WEEKDAY_KEYS)
            .agg(*sum_columns("num_trips"))
        )


class LiveDistinctTrips(LiveTable):
    """Deduplicated trips, regardless of how often or how late they are resent. Duplicates share a pickup date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(
            [*TRIP_VALUES, *schema_of(pickup_date=DATE, pickup_month=STRING)]
        )
        self.table = ParquetTable(
            spark, path, schema, partition_by="pickup_month", sort_by="pickup_date"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        month = F.coalesce(month_label("pickup_datetime"), F.lit("unknown"))
        layout_columns = {
            "pickup_date": day_of("pickup_datetime"),
            "pickup_month": month,
        }
        append_new_rows(
            self.table,
            batch_df.select(*TRIP_VALUES.names).distinct().withColumns(layout_columns),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*TRIP_VALUES.names)
