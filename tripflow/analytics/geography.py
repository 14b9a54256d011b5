"""Zone table validation and spatial analysis of trips based on zone geometries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geometry import shape_area, shape_points
from tripflow.operators.maps import decode_geometry, explode_zone_points
from tripflow.operators.metrics import sum_columns, with_pickup_count
from tripflow.operators.trips import ROUTE_KEYS
from tripflow.operators.zones import is_requestable
from tripflow.session import materialize

# The length of a degree at the city's latitude.
KM_PER_DEGREE_X = 84.3
KM_PER_DEGREE_Y = 111.0

_POINT_COLUMNS = ["x", "y"]
_ZONE_PAIR_COLUMNS = ["zone_a", "zone_b"]


def validate_zone_table(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Report for each zone row whether its id is duplicated, its borough requestable and its geometry parseable."""
    id_counts = zones.groupBy("zone_id").agg(
        F.count("*").alias("rows_with_id"),
        F.count_distinct("borough").alias("boroughs_with_id"),
    )
    shape_state = (
        F.when(F.col("geometry").isNull(), "missing")
        .when(F.col("shape").isNull(), "unreadable")
        .when(F.size(shape_points("shape")) == 0, "empty")
        .otherwise("ok")
    )
    row_checks = decode_geometry(zones).select(
        "zone_row",
        "zone_id",
        is_requestable().alias("requestable"),
        shape_state.alias("shape_state"),
    )
    count_columns = ["rows_with_id", "boroughs_with_id", "num_pickups"]
    report = (
        with_pickup_count(row_checks, trips)
        .join(id_counts, "zone_id", "left")
        .fillna(0, count_columns)
    )
    return report.select(
        "zone_row", "zone_id", *count_columns, "requestable", "shape_state"
    )


def diff_zone_versions(old: DataFrame, new: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the zone ids whose rows (as a multiset) differ between two table versions, with their pickup counts."""
    compare_columns = ["zone_id", "borough", "zone", "geometry"]
    both_versions = old.select(
        *compare_columns, F.lit(1).alias("old_rows"), F.lit(0).alias("new_rows")
    ).union(new.select(*compare_columns, F.lit(0), F.lit(1)))
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    row_counts = sum_columns("old_rows", "new_rows")
    changed = (
        both_versions.filter(F.col("zone_id").isNotNull())
        .groupBy(*compare_columns)
        .agg(*row_counts)
        .groupBy("zone_id", "borough")
        .agg(*row_counts, F.bool_or(old_rows != new_rows).alias("differs"))
        .groupBy("zone_id")
        .agg(
            *row_counts,
            F.bool_or("differs").alias("differs"),
            F.bool_or((old_rows == 0) | (new_rows == 0)).alias("borough_changed"),
        )
        .filter("differs")
    )
    change_type = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .otherwise("changed")
    )
    diff = changed.select(
        "zone_id", change_type.alias("change"), old_rows, new_rows, "borough_changed"
    )
    return with_pickup_count(diff, trips)


def compute_pickup_density(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute pickups per square kilometre for each zone id with a positive area, deduplicating its geometries."""
    shapes = decode_geometry(zones.select("zone_id", "geometry").dropna().distinct())
    area = F.sum(shape_area("shape")) * KM_PER_DEGREE_X * KM_PER_DEGREE_Y
    areas = (
        shapes.groupBy("zone_id")
        .agg(area.alias("area_km2"))
        .filter(F.col("area_km2") > 0)
    )
    return with_pickup_count(areas, trips).withColumn(
        "pickups_per_km2", F.col("num_pickups") / F.col("area_km2")
    )


def find_adjacent_zones(zones: DataFrame) -> DataFrame:
    """Return pairs ``zone_a`` < ``zone_b`` with at least two ``shared_points``; one shared vertex is not a border.

    Adjacent zones still share a point after each zone's most widely shared point is dropped. Candidate pairs are
    generated without those points, so a placeholder coordinate common to many shapes does not cause a join explosion.
    """
    points = (
        explode_zone_points(zones)
        .select("zone_id", *_POINT_COLUMNS)
        .dropna(subset=["zone_id"])
        .distinct()
    )
    shared_points = materialize(
        points.withColumn(
            "sharers", F.count("*").over(Window.partitionBy(*_POINT_COLUMNS))
        ).filter(F.col("sharers") > 1)
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("zone_id").orderBy(F.desc("sharers"), *_POINT_COLUMNS)
    )
    selective_points = shared_points.withColumn("commonness", frequency_rank).filter(
        F.col("commonness") > 1
    )

    def alias_zone_id(df: DataFrame, alias: str) -> DataFrame:
        return df.select(F.col("zone_id").alias(alias), *_POINT_COLUMNS)

    point_matches = alias_zone_id(selective_points, "zone_a").join(
        alias_zone_id(selective_points, "zone_b"), _POINT_COLUMNS
    )
    candidates = (
        point_matches.filter(F.col("zone_a") < F.col("zone_b"))
        .select(*_ZONE_PAIR_COLUMNS)
        .distinct()
    )
    return (
        candidates.join(alias_zone_id(shared_points, "zone_a"), "zone_a")
        .join(alias_zone_id(shared_points, "zone_b"), ["zone_b", *_POINT_COLUMNS])
        .groupBy(*_ZONE_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared_points"))
        .filter(F.col("shared_points") > 1)
    )


def compute_adjacent_zone_flows(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Count trips in each direction for every pair returned by ``find_adjacent_zones``."""
    pickup, dropoff = map(F.col, ROUTE_KEYS)
    flows = (
        trips.filter(pickup != dropoff)
        .groupBy(
            F.least(*ROUTE_KEYS).alias("zone_a"),
            F.greatest(*ROUTE_KEYS).alias("zone_b"),
        )
        .agg(
            F.count_if(pickup < dropoff).alias("trips_a_to_b"),
            F.count_if(pickup > dropoff).alias("trips_b_to_a"),
        )
    )
    return find_adjacent_zones(zones).join(flows, _ZONE_PAIR_COLUMNS, "left").fillna(0)
