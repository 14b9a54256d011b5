"""Traffic, travel time and fare metrics per route (an ordered pair of zone ids)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.analytics.timelines import build_zone_events
from tripflow.functions.basics import finite_or_null, is_finite
from tripflow.functions.times import hour_of_day, weekday_number
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.metrics import trip_count
from tripflow.operators.ordering import exact_percentiles
from tripflow.operators.trips import ROUTE_KEYS, with_duration, filter_has_route
from tripflow.session import materialize


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Return ``num_trips`` per route."""
    return filter_has_route(trips).groupBy(*ROUTE_KEYS).agg(trip_count())


def compute_zone_flows(trips: DataFrame) -> DataFrame:
    """Build the origin-destination table, with each route's share of its origin's trips and its return trip count."""
    routes = filter_has_route(trips).groupBy(*ROUTE_KEYS)
    totals = routes.agg(
        trip_count(),
        F.avg(finite_or_null("trip_distance")).alias("mean_distance"),
        F.sum(finite_or_null("total_amount")).alias("total_amount"),
    )
    num_trips = F.col("num_trips")
    two_way_trips = F.sum(num_trips).over(
        Window.partitionBy(F.least(*ROUTE_KEYS), F.greatest(*ROUTE_KEYS))
    )
    is_intrazone = F.col("pickup_zone_id") == F.col("dropoff_zone_id")
    return totals.select(
        *ROUTE_KEYS,
        num_trips,
        (num_trips / F.sum(num_trips).over(Window.partitionBy("pickup_zone_id"))).alias(
            "share_of_origin"
        ),
        F.when(is_intrazone, num_trips)
        .otherwise(two_way_trips - num_trips)
        .alias("return_trips"),
        "mean_distance",
        "total_amount",
    )


def compute_net_flow_by_hour(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone, weekday and hour, with a running total over the week."""
    counts = (
        build_zone_events(trips)
        .groupBy(
            "zone_id",
            weekday_number("instant").alias("day_of_week_num"),
            hour_of_day("instant").alias("hour_of_day"),
        )
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))
    )
    week_to_date_window = Window.partitionBy("zone_id").orderBy(
        "day_of_week_num", "hour_of_day"
    )
    return counts.withColumn("running_net", F.sum("net_flow").over(week_to_date_window))


def compute_route_duration_percentiles(
    trips: DataFrame, **percentiles: int
) -> DataFrame:
    """Return ``num_trips`` and the named exact percentiles of positive trip durations per route, in seconds."""
    durations = with_duration(
        filter_has_route(trips).filter(
            F.col("pickup_datetime") < F.col("dropoff_datetime")
        )
    )
    return exact_percentiles(
        durations, ROUTE_KEYS, "duration_s", percentiles
    ).withColumnRenamed("num_values", "num_trips")


def find_fare_outliers(
    trips: DataFrame, factor: float = 4, min_route_trips: int = 5
) -> DataFrame:
    """Return trips whose total amount is more than ``factor`` times above or below their route's exact median."""
    total = F.col("total_amount")
    median = F.col("route_median")
    charged_trips = filter_has_route(trips).filter(is_finite(total) & (total > 0))
    medians = exact_percentiles(
        charged_trips, ROUTE_KEYS, "total_amount", {"route_median": 50}
    )
    baselines = broadcast_if_small(
        materialize(medians.filter(F.col("num_values") >= min_route_trips))
    )
    direction = F.when(total > median * factor, "high").when(
        total < median / factor, "low"
    )
    return (
        charged_trips.join(baselines, ROUTE_KEYS)
        .filter(direction.isNotNull())
        .withColumns({"route_trips": F.col("num_values"), "direction": direction})
        .select(
            *ROUTE_KEYS, "pickup_datetime", total, "route_trips", median, "direction"
        )
    )
