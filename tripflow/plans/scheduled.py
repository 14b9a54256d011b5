"""Monthly and weekly jobs. Every step overwrites its output, so an interrupted job can safely be rerun."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tripflow.functions.geometry import Viewport
from tripflow.functions.times import week_key
from tripflow.operators.maps import MANHATTAN_VIEW, build_zone_map_data
from tripflow.operators.metrics import MAP_BOROUGH, weekly_totals, zone_counts
from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.plans.audit import audit_keys, audit_output
from tripflow.plans.loads import load_trips, load_zones
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import STRING, schema_of
from tripflow.session import create_small_dataframe
from tripflow.sources.raw_files import ZONE_FILE_NAME

# Geometry values are long, so preview fewer rows for tables that contain them.
_SHAPE_PREVIEW_ROWS = 5


def run_monthly_update(
    warehouse: Warehouse,
    raw_folder: str,
    month_keys: Iterable[str],
    calendar: Calendar = DEFAULT_CALENDAR,
    keep_empty_text: bool = False,
) -> None:
    """Load the given months and the zones from the raw folder, then rebuild the zone counts and the map table.

    Set ``keep_empty_text`` if the zone file quotes empty strings to distinguish them from nulls, as Spark does.
    """
    load_trips(warehouse, raw_folder, calendar.checked_months(month_keys))
    load_zones(
        warehouse, f"{raw_folder}/{ZONE_FILE_NAME}", keep_empty_text=keep_empty_text
    )
    store_zone_counts(warehouse, warehouse.trips.read(), warehouse.zones.read())
    store_zone_map(warehouse)


def store_zone_counts(
    warehouse: Warehouse, trips: DataFrame, zones: DataFrame, borough: str = MAP_BOROUGH
) -> None:
    """Overwrite the stored pickup counts per zone."""
    warehouse.zone_counts.replace(zone_counts(trips, zones, borough))
    audit_output(
        warehouse, "zone_counts", warehouse.zone_counts.read(), _SHAPE_PREVIEW_ROWS
    )


def store_zone_map(warehouse: Warehouse, viewport: Viewport = MANHATTAN_VIEW) -> None:
    """Rebuild the zone map table from the stored zone counts."""
    warehouse.zone_map.replace(
        build_zone_map_data(warehouse.zone_counts.read(), viewport)
    )
    audit_output(warehouse, "zone_map", warehouse.zone_map.read(), _SHAPE_PREVIEW_ROWS)


def run_weekly_update(
    warehouse: Warehouse,
    trips: DataFrame,
    week_keys: Iterable[str],
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Recompute the stored totals for the given weeks in one scan, deleting those of weeks with no trips."""
    keys = calendar.checked_weeks(week_keys)
    totals = weekly_totals(trips, keys).withColumn("week_key", week_key("period"))
    requested_weeks = create_small_dataframe(
        warehouse.spark, [(key,) for key in keys], schema_of(week_key=STRING)
    )
    warehouse.weekly_totals.merge(requested_weeks, lambda _stored, _requested: totals)
    audit_keys(
        warehouse, "weekly_totals", warehouse.weekly_totals.read(), "week_key", keys
    )
