"""Handle republished trip files: select the current delivery for each month and diff it against stored trips.

``deliveries`` is the fetch log, and ``files`` holds the published rows, tagged with ``delivery_id``.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from tripflow.operators.trips import fits_schema, project_trips, to_trips_schema
from tripflow.schemas import TRIP_VALUES, TRIPS

_HTTP_OK = 200


@dataclass(frozen=True)
class Reload:
    """Replacement data for a set of monthly partitions. A month with no rows in ``trips`` is emptied."""

    months: list[str]
    trips: DataFrame

    def replaces(self) -> Column:
        """Return a predicate matching stored trips in the reloaded months."""
        return F.col("partition_date").isin(self.months)


def profile_deliveries(deliveries: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``num_rows``, ``misfit_rows`` and ``rounded_rows`` to each delivery.

    ``misfit_rows`` counts rows with a value that cannot be cast to its declared type. ``rounded_rows`` counts valid
    rows that lose a fractional part in the cast. Only columns with schema drift are read.
    """
    rows = project_trips(files, "delivery_id")
    is_valid = fits_schema(rows, TRIP_VALUES)
    has_fraction = F.lit(False)
    for field in TRIP_VALUES:
        if isinstance(field.dataType, IntegralType) and isinstance(
            rows.schema[field.name].dataType, FractionalType
        ):
            has_fraction |= F.rint(field.name) != F.col(field.name)
    counts = rows.groupBy("delivery_id").agg(
        F.count("*").alias("num_rows"),
        F.count_if(~is_valid).alias("misfit_rows"),
        F.count_if(is_valid & has_fraction).alias("rounded_rows"),
    )
    return deliveries.join(counts, "delivery_id", "left").fillna(
        0, ["num_rows", "misfit_rows", "rounded_rows"]
    )


def with_delivery_status(profiled: DataFrame) -> DataFrame:
    """Add ``verdict``: ``failed``, ``refused``, ``current`` (the month's latest valid delivery) or ``replaced``."""
    error = F.when(~F.col("http_status").eqNullSafe(_HTTP_OK), "failed").when(
        F.col("misfit_rows") > 0, "refused"
    )
    sort_key = F.when(error.isNull(), F.struct("fetched_at", "delivery_id"))
    is_latest = sort_key == F.max(sort_key).over(Window.partitionBy("file_month"))
    return profiled.withColumn(
        "verdict", error.when(is_latest, "current").otherwise("replaced")
    )


def check_deliveries(deliveries: DataFrame, files: DataFrame) -> DataFrame:
    """Return every delivery with its row counts and ``verdict``."""
    return with_delivery_status(profile_deliveries(deliveries, files))


def get_current_delivery_ids(validated: DataFrame) -> dict[str, int]:
    """Map each file month to its current ``delivery_id``, omitting months with no valid delivery."""
    return dict(
        validated.filter(F.col("verdict") == "current")
        .select("file_month", "delivery_id")
        .collect()
    )


def build_reload(files: DataFrame, delivery_ids: Mapping[str, int]) -> Reload:
    """Build a reload from one delivery per month, cast to the trips schema. The id filter is pushed down."""
    months = list(delivery_ids)
    ids = list(delivery_ids.values())
    month_by_id = F.map_from_arrays(
        F.lit(ids).cast("array<bigint>"), F.lit(months).cast("array<string>")
    )
    selected_rows = files.filter(F.col("delivery_id").isin(ids))
    return Reload(
        months, to_trips_schema(selected_rows, month_by_id[F.col("delivery_id")])
    )


def pending_reload(deliveries: DataFrame, files: DataFrame) -> Reload:
    """Build a reload of the trips table from every month's current delivery, without applying it."""
    return build_reload(
        files, get_current_delivery_ids(check_deliveries(deliveries, files))
    )


def diff_reload(trips: DataFrame, reload: Reload) -> DataFrame:
    """Return trips whose count within a month is changed by a reload. Trips have no key, so this is a multiset diff."""
    existing = (
        trips.to(TRIPS).filter(reload.replaces()).withColumn("is_new", F.lit(False))
    )
    return (
        existing.unionByName(reload.trips.withColumn("is_new", F.lit(True)))
        .groupBy("partition_date", *TRIP_VALUES.names)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )
