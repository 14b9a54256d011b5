"""Persisted aggregates, updated incrementally on reload without rescanning unchanged months."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tripflow.operators.deliveries import Reload
from tripflow.operators.joins import join_null_safe
from tripflow.operators.metrics import (
    MAP_BOROUGH,
    count_by_zone,
    filter_map_zones,
    count_pickups_per_zone,
    sum_by_period,
    sum_columns,
)
from tripflow.plans.warehouse import TOTALS_SCHEMA
from tripflow.schemas import BIGINT, STRING, TIMESTAMP_NTZ, schema_of
from tripflow.sources.keyed import KeyedTable


class MonthlyRollup:
    """Additive totals per key, stored with a partial aggregate for each file month in the ``shares`` column.

    A reload replaces the partial aggregates of its months and recomputes the totals. Nothing is subtracted, so
    the old rows are not needed, floating-point errors do not accumulate, and reloads are idempotent.

    ``summarize`` aggregates trips into rows of ``partition_date``, the keys and the measures.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: StructType,
        measures: StructType,
        summarize: Callable[[DataFrame], DataFrame],
        shard_by: Column,
    ) -> None:
        partial_schema = StructType([*schema_of(partition_date=STRING), *measures])
        schema = StructType(
            [*keys, *measures, *schema_of(shares=ArrayType(partial_schema))]
        )
        self._table = KeyedTable(spark, path, schema, keys.names, shard_by)
        self._measures = measures.names
        self._summarize = summarize

    def read(self) -> DataFrame:
        """Return the stored totals."""
        return self._table.read().drop("shares")

    def rebuild(self, trips: DataFrame) -> None:
        """Recompute all totals from ``trips`` and overwrite the table."""
        self._table.replace(self._total(self._summarize(trips)))

    def apply(self, reload: Reload) -> DataFrame:
        """Upsert the keys affected by old or new rows of the reloaded months, deleting keys left with no trips.

        Returns all stored totals with ``previous_trips``, their trip count before this call.
        """
        keys = self._table.keys
        snapshot = self._table.read()
        stale_keys = self._shares(snapshot).filter(reload.replaces()).select(*keys)
        changes = self._summarize(reload.trips).unionByName(
            stale_keys, allowMissingColumns=True
        )

        def merge_partials(stored: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = self._shares(stored).filter(~reload.replaces())
            return self._total(unchanged.unionByName(updates.filter(reload.replaces())))

        self._table.merge(changes, merge_partials)
        previous_counts = snapshot.select(
            *keys, F.col("num_trips").alias("previous_trips")
        )
        return join_null_safe(self.read(), previous_counts, keys, "left").fillna(
            0, ["previous_trips"]
        )

    def _shares(self, stored: DataFrame) -> DataFrame:
        return stored.select(*self._table.keys, F.inline("shares"))

    def _total(self, partials: DataFrame) -> DataFrame:
        monthly_partials = F.collect_list(
            F.struct("partition_date", *self._measures)
        ).alias("shares")
        return partials.groupBy(*self._table.keys).agg(
            *sum_columns(*self._measures), monthly_partials
        )


def weekly_rollup(spark: SparkSession, path: str) -> MonthlyRollup:
    """Create a rollup of trips, passengers, distance and revenue per week."""
    return MonthlyRollup(
        spark,
        path,
        keys=schema_of(period=TIMESTAMP_NTZ),
        measures=TOTALS_SCHEMA,
        summarize=lambda trips: sum_by_period(trips, "partition_date"),
        shard_by=F.year("period"),
    )


def zone_rollup(
    spark: SparkSession, path: str, zones: DataFrame, borough: str = MAP_BOROUGH
) -> MonthlyRollup:
    """Create a rollup of a borough's pickups per zone and geometry. Rebuild it when the zones table changes."""

    def summarize(trips: DataFrame) -> DataFrame:
        pickups = count_pickups_per_zone(trips, "partition_date")
        return count_by_zone(
            pickups, filter_map_zones(zones, borough), "partition_date"
        ).drop("borough")

    keys = schema_of(zone=STRING, geometry=STRING)
    return MonthlyRollup(
        spark, path, keys, schema_of(num_trips=BIGINT), summarize, shard_by=F.lit(0)
    )
