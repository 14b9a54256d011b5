"""Pickup counts pre-aggregated by file month, zone and hour, so requests can avoid scanning the trips table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.basics import is_in_values
from tripflow.functions.times import day_of, hour_start
from tripflow.operators.metrics import count_pickups_per_zone
from tripflow.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP_NTZ, schema_of
from tripflow.sources.folders import Folder
from tripflow.sources.tables import ParquetTable

_COUNTS_SCHEMA = schema_of(
    partition_date=STRING,
    pickup_zone_id=INT,
    pickup_hour=TIMESTAMP_NTZ,
    num_trips=BIGINT,
    pickup_date=DATE,
)
_COUNTED_VERSIONS_FILE = "_counted.json"


class HourlyPickups:
    """Hourly counts kept in sync with a trips table across loads, reloads and deletes.

    A checkpoint file, written last, records which version of each month was aggregated. Stale months are recomputed
    by the next ``refresh`` and aggregated on read until then, so results are correct even after an interrupted run.
    """

    def __init__(self, trips: ParquetTable, path: str) -> None:
        self.table = ParquetTable(
            trips.spark,
            path,
            _COUNTS_SCHEMA,
            partition_by="partition_date",
            sort_by="pickup_date",
        )
        self._trips = trips
        self._folder = Folder(trips.spark, path)

    def refresh(self) -> None:
        """Recompute changed months and drop deleted ones, leaving other partitions untouched."""
        versions = self._trips.versions()
        if stale_months := self._stale_months(versions):
            self.table.replace_partitions(
                self._count(stale_months).hint("rebalance", "partition_date"),
                stale_months,
            )
            self._folder.write_note(_COUNTED_VERSIONS_FILE, versions)

    def read(self) -> DataFrame:
        """Return up-to-date ``num_trips`` counts, including groups for null zones and timestamps."""
        stored = self.table.read()
        if stale_months := self._stale_months(self._trips.versions()):
            return stored.filter(
                ~F.col("partition_date").isin(stale_months)
            ).unionByName(self._count(stale_months))
        return stored

    def pickups_for(self, requests: DataFrame) -> DataFrame:
        """Return rows weighted by ``pickups`` that yield the same reports for valid ``requests`` as the trips table.

        Individual trips are read only for days on which a request's start or end is not hour-aligned.
        """
        bounds = requests.select(
            F.explode(F.array("start_time", "end_time")).alias("bound")
        )
        unaligned_days = bounds.filter(F.col("bound") != hour_start("bound")).select(
            day_of("bound").cast("string")
        )
        counts = self.read().withColumnsRenamed(
            {"pickup_hour": "pickup_datetime", "num_trips": "pickups"}
        )
        days = [day for (day,) in unaligned_days.distinct().collect()]
        if not days:
            return counts
        is_unaligned_day = is_in_values("pickup_date", days, DATE)
        individual_trips = (
            self._trips.read().filter(is_unaligned_day).withColumn("pickups", F.lit(1))
        )
        return counts.filter(~is_unaligned_day).union(
            individual_trips.select(*counts.columns)
        )

    def _stale_months(self, versions: dict[str, str]) -> list[str]:
        checkpoint = self._folder.read_note(_COUNTED_VERSIONS_FILE)
        changed = {
            month
            for month, version in versions.items()
            if checkpoint.get(month) != version
        }
        return sorted(changed | set(self.table.partitions()) - versions.keys())

    def _count(self, months: list[str]) -> DataFrame:
        hour = hour_start("pickup_datetime").alias("pickup_hour")
        return count_pickups_per_zone(
            self._trips.read(months), "partition_date", "pickup_date", hour
        )
