"""Land raw files and load them into the trips and zones tables. Every load is safe to rerun."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.deliveries import (
    Reload,
    get_current_delivery_ids,
    build_reload,
    profile_deliveries,
    with_delivery_status,
)
from tripflow.operators.outcomes import filter_valid, rejected
from tripflow.operators.zones import parse_zone_lines
from tripflow.plans.audit import audit_output, audit_trip_load
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import TRIPS
from tripflow.session import materialize, run_concurrently, create_small_dataframe
from tripflow.sources.landing import Source, land_files
from tripflow.sources.raw_files import read_trip_files, scan_zone_file
from tripflow.sources.tables import split_oversized_partitions

_log = logging.getLogger(__name__)


def land_sources(
    warehouse: Warehouse, sources: Sequence[Source], raw_folder: str
) -> None:
    """Download all available sources and upsert their receipts, then raise if any download failed."""
    receipts = land_files(warehouse.spark, sources, raw_folder)
    warehouse.receipts.upsert(receipts)
    if failures := dict(rejected(receipts).select("url", "error").collect()):
        raise OSError(f"could not fetch {failures}")


def load_trips(warehouse: Warehouse, raw_folder: str, months: Sequence[str]) -> None:
    """Overwrite ``months`` (``yyyy-MM``) from their raw files in a single write. On failure, no partition changes."""
    spark = warehouse.spark
    months = sorted(set(months))

    def read_month(month: str) -> DataFrame:
        return split_oversized_partitions(
            read_trip_files(spark, raw_folder, [month]), "partition_date"
        )

    trips = reduce(
        DataFrame.union,
        run_concurrently(spark, read_month, months),
        create_small_dataframe(spark, [], TRIPS),
    )
    overwrite_months(warehouse, Reload(months, trips))


def overwrite_months(warehouse: Warehouse, reload: Reload) -> None:
    """Overwrite only the partitions listed in ``reload``, creating the trips table if needed."""
    warehouse.trips.ensure()
    if reload.months:
        counts_before = warehouse.trips.month_sizes()
        warehouse.trips.replace_partitions(reload.trips, reload.months)
        audit_trip_load(warehouse, reload.months, counts_before)
    if warehouse.counts_hours:
        warehouse.hourly.refresh()


def delete_month(warehouse: Warehouse, month: str) -> None:
    """Delete the rows loaded from one month's file, regardless of their pickup time."""
    warehouse.trips.delete_partition(month)
    if warehouse.counts_hours:
        warehouse.hourly.refresh()


def apply_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, files: DataFrame
) -> Reload:
    """Load the latest valid delivery for each month and return a ``Reload`` of the months that changed.

    Every delivery is logged in ``warehouse.deliveries`` with its status, so failed and rejected ones can be
    queried, known ones are not profiled again, and a late-arriving one never overwrites a newer one.
    The log is written last, so a retry after an interruption reloads the same months.
    """
    existing = warehouse.deliveries.read()
    new_deliveries = deliveries.dropDuplicates(["delivery_id"]).join(
        existing, "delivery_id", "left_anti"
    )
    min_id, max_id = new_deliveries.agg(
        F.min("delivery_id"), F.max("delivery_id")
    ).first()
    profiled = profile_deliveries(
        new_deliveries, files.filter(F.col("delivery_id").between(min_id, max_id))
    )
    validated = materialize(
        with_delivery_status(existing.drop("verdict").unionByName(profiled))
    )

    ids_to_load = dict(
        get_current_delivery_ids(validated).items()
        - get_current_delivery_ids(existing).items()
    )
    _log.info("loading deliveries %s", ids_to_load)
    reload = build_reload(files, ids_to_load)
    overwrite_months(warehouse, reload)
    warehouse.deliveries.replace(validated)
    return reload


def store_zones(warehouse: Warehouse, zones: DataFrame) -> None:
    """Overwrite the zones table. If the write fails, the existing table is preserved."""
    warehouse.zones.replace(zones)
    audit_output(warehouse, "zones", warehouse.zones.read())


def load_zones(
    warehouse: Warehouse, path: str, strict: bool = False, keep_empty_text: bool = False
) -> None:
    """Overwrite the zones table from a CSV file. Malformed lines are quarantined, and fail the load if ``strict``."""
    _store_zone_records(
        warehouse, scan_zone_file(warehouse.spark, path, keep_empty_text), strict
    )


def load_zone_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Like ``load_zones``, but load from a DataFrame of numbered CSV records."""
    _store_zone_records(warehouse, parse_zone_lines(lines), strict=False)


def _store_zone_records(warehouse: Warehouse, parsed: DataFrame, strict: bool) -> None:
    malformed = rejected(parsed).filter("error != 'header' OR line_no > 1")
    warehouse.rejected_zone_lines.replace(malformed)
    if strict and (first_malformed := malformed.orderBy("line_no").first()):
        raise ValueError(
            f"line {first_malformed.line_no} of the zone file is malformed: {first_malformed.error}"
        )
    store_zones(warehouse, filter_valid(parsed))
