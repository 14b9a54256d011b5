"""Build the tables used to render the zone maps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geometry import Viewport, in_viewport, parse_wkt, shape_bounds
from tripflow.functions.times import month_label, month_start
from tripflow.operators.metrics import count_pickups_per_zone
from tripflow.operators.trips import filter_time_range
from tripflow.operators.zones import (
    filter_has_geometry,
    is_requestable,
    join_pickup_zone,
)
from tripflow.periods import DEFAULT_CALENDAR, Calendar

# Longitude and latitude bounds of the Manhattan map.
MANHATTAN_VIEW = Viewport(min_x=-74.05, max_x=-73.90, min_y=40.70, max_y=40.82)


def decode_geometry(zones: DataFrame) -> DataFrame:
    """Parse the WKT ``geometry`` into ``shape``, which is null if the text is missing or malformed."""
    return zones.withColumn("shape", parse_wkt("geometry"))


def explode_zone_points(zones: DataFrame) -> DataFrame:
    """Explode each parseable shape into one row per WKT point, with 1-based polygon, ring and point numbers."""
    points = decode_geometry(zones).withColumnRenamed("shape", "part")
    id_columns = ["zone_row", "zone_id"]
    for index_column in ("polygon_no", "ring_no", "point_no"):
        points = points.select(
            *id_columns, F.posexplode("part").alias(index_column, "part")
        )
        points = points.withColumn(index_column, F.col(index_column) + 1)
        id_columns.append(index_column)
    return points.select(*id_columns, "part.x", "part.y")


def scale_counts(counts: DataFrame, *frame_keys: str) -> DataFrame:
    """Add ``shade``: ``num_trips`` min-max scaled to 0..1 per map frame, or 0 if all the frame's counts are equal.

    A frame has at most one row per row of the zones table.
    """
    window = Window.partitionBy(*frame_keys)
    min_trips = F.min("num_trips").over(window)
    max_trips = F.max("num_trips").over(window)
    shade = F.try_divide(F.col("num_trips") - min_trips, max_trips - min_trips)
    return counts.withColumn("shade", F.coalesce(shade, F.lit(0.0)))


def build_zone_map_data(
    zone_counts: DataFrame, viewport: Viewport = MANHATTAN_VIEW
) -> DataFrame:
    """Add the shade, bounding box and ``in_view`` flag to zone counts.

    The viewport only crops the rendered map: zones outside it still contribute to the colour scale.
    """
    shaded = decode_geometry(scale_counts(zone_counts, "borough"))
    return shaded.withColumns(
        {**shape_bounds("shape"), "in_view": in_viewport("shape", viewport)}
    ).drop("shape")


def build_monthly_map_frames(
    trips: DataFrame, zones: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count pickups per zone row and pickup month, scaling the shade separately for each borough and month."""
    trips_in_range = filter_time_range(trips, calendar.start, calendar.end)
    pickups = count_pickups_per_zone(
        trips_in_range, month_start("pickup_datetime").alias("month")
    )
    joined = join_pickup_zone(
        pickups, filter_has_geometry(zones).filter(is_requestable()), "inner"
    )
    frames = joined.select(
        month_label("month").alias("pickup_month"),
        "zone_row",
        "borough",
        "zone",
        "num_trips",
    )
    return scale_counts(frames, "borough", "pickup_month")
