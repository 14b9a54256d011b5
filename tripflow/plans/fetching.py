"""Run the pipeline incrementally, from downloading changed source files to building the zone map."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripflow.operators.trips import SOURCE_COLUMN_NAMES, fits_schema, project_trips
from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.plans.loads import land_sources, load_trips, load_zones
from tripflow.plans.scheduled import store_zone_counts, store_zone_map
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import TRIP_VALUES
from tripflow.session import run_concurrently, create_small_dataframe
from tripflow.sources.landing import build_raw_sources
from tripflow.sources.raw_files import ZONE_FILE_NAME, scan_trip_file
from tripflow.sources.transfer import get_source_version

LOADED = "loaded"
REFUSED = "refused"
UNCHANGED = "unchanged"


def fetch_and_load(
    warehouse: Warehouse,
    raw_folder: str,
    month_keys: Iterable[str],
    trips_url: str,
    zones_url: str,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> dict[str, str]:
    """Land and load the sources modified since the last run, then rebuild the zone counts and the map.

    Returns each month's status: ``LOADED``, ``UNCHANGED``, or ``REFUSED`` if its new file fails validation against
    the trips schema. A refused month keeps its existing rows. Processed source versions are recorded in
    ``warehouse.sources`` as the final step, so the next run completes an interrupted one.
    """
    spark = warehouse.spark
    months = calendar.checked_months(month_keys)
    versions = {
        source: get_source_version(source.url)
        for source in build_raw_sources(months, trips_url, zones_url)
    }
    processed = dict(warehouse.sources.read().select("file_name", "stamp").collect())
    changed = [
        src
        for src, version in versions.items()
        if version is None or version != processed.get(src.file_name)
    ]
    statuses = dict.fromkeys(months, UNCHANGED)
    if not changed:
        return statuses

    land_sources(warehouse, changed, raw_folder)
    landed = [source.fetched_month for source in changed if source.fetched_month]
    checks = run_concurrently(
        spark,
        lambda month: _fits_trip_schema(scan_trip_file(spark, raw_folder, month)),
        landed,
    )
    statuses |= {
        month: LOADED if is_valid else REFUSED
        for month, is_valid in zip(landed, checks, strict=True)
    }
    load_trips(
        warehouse, raw_folder, [month for month in landed if statuses[month] == LOADED]
    )
    if any(source.file_name == ZONE_FILE_NAME for source in changed):
        load_zones(warehouse, f"{raw_folder}/{ZONE_FILE_NAME}")
    store_zone_counts(warehouse, warehouse.trips.read(), warehouse.zones.read())
    store_zone_map(warehouse)

    outcomes = [
        (source.file_name, versions[source], statuses.get(source.fetched_month, LOADED))
        for source in changed
    ]
    warehouse.sources.upsert(
        create_small_dataframe(spark, outcomes, warehouse.sources.schema)
    )
    return statuses


def _fits_trip_schema(published: DataFrame) -> bool:
    if {name.lower() for name in SOURCE_COLUMN_NAMES.values()} - {
        name.lower() for name in published.columns
    }:
        return False
    trips_df = project_trips(published)
    return trips_df.filter(~fits_schema(trips_df, TRIP_VALUES)).isEmpty()
