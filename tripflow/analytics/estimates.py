"""Approximate aggregations using sketches and samples. Each task shuffles only a fixed-size summary per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.analytics.routes import count_trips_by_route
from tripflow.functions.basics import finite_or_null
from tripflow.functions.times import day_of, week_period
from tripflow.operators.demand import HOUR_WEEKDAY_KEYS, pickup_hour_weekday
from tripflow.operators.metrics import count_pickups_per_zone, trip_count
from tripflow.operators.trips import ROUTE_KEYS, filter_has_route
from tripflow.operators.zones import with_pickup_borough
from tripflow.schemas import BIGINT, BOROUGHS, STRING, schema_of
from tripflow.session import materialize, create_small_dataframe

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LG_REGISTERS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct routes per week and over the four-week window ending with that week.

    One sketch is built per week; the four-week estimate is the union of four sketches.
    """
    weekly_sketches = (
        filter_has_route(trips)
        .filter(F.col("pickup_datetime").isNotNull())
        .groupBy(week_period("pickup_datetime").alias("week"))
        .agg(
            trip_count(),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), _SKETCH_LG_REGISTERS).alias(
                "sketch"
            ),
        )
        .withColumn("days_later", F.explode(F.lit([0, 7, 14, 21])))
    )
    period = F.date_add(day_of("week"), "days_later").cast("timestamp_ntz")
    is_current_week = F.col("days_later") == 0
    return (
        weekly_sketches.groupBy(period.alias("period"))
        .agg(
            F.max(F.when(is_current_week, F.col("num_trips"))).alias("num_trips"),
            F.max(F.when(is_current_week, F.hll_sketch_estimate("sketch"))).alias(
                "routes_week"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes_4_weeks"),
        )
        .filter(F.col("num_trips").isNotNull())
    )


def estimate_amount_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate quantiles of finite total amounts and trip distances per pickup zone, within ``rank_error``."""
    summaries = [
        F.struct(
            F.count(finite_or_null(name)).alias("num_values"),
            F.percentile_approx(
                finite_or_null(name), list(_QUANTILES.values()), int(1 / rank_error)
            ).alias("quantiles"),
        ).alias(name)
        for name in ("total_amount", "trip_distance")
    ]
    quantiles = [
        F.col("summary.quantiles")[index].alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    return (
        trips.groupBy(F.col("pickup_zone_id").alias("zone_id"))
        .agg(*summaries)
        .unpivot("zone_id", None, "measure", "summary")
        .select("measure", "zone_id", "summary.num_values", *quantiles)
        .filter(F.col("num_values") > 0)
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Route cardinality is bounded by the square of the zone count, so counting every route in each task is faster
    than building a heavy-hitter sketch. The counts are therefore exact.
    """
    route_counts = materialize(count_trips_by_route(trips))
    total_trips = route_counts.agg(F.sum("num_trips")).first()[0] or 0
    frequent_routes = route_counts.filter(
        F.try_divide("num_trips", F.lit(total_trips)) >= min_share
    )
    return frequent_routes.select(
        *ROUTE_KEYS,
        F.lit(total_trips).cast(BIGINT).alias("all_trips"),
        F.col("num_trips").alias("approx_trips")
    )


def estimate_demand_profile(
    trips: DataFrame, zones: DataFrame, downsample_factor: int = 10, seed: int = 7
) -> DataFrame:
    """Estimate trips per requestable borough, hour and weekday from a 1-in-``downsample_factor`` random sample."""
    sample = trips.select("pickup_zone_id", "pickup_datetime").sample(
        fraction=1 / downsample_factor, seed=seed
    )
    per_zone = with_pickup_borough(
        count_pickups_per_zone(sample, *pickup_hour_weekday()), zones
    )
    counts = per_zone.groupBy("borough", *HOUR_WEEKDAY_KEYS).agg(
        F.sum("num_trips").alias("sampled_trips")
    )
    all_keys = [
        (borough, hour, weekday)
        for borough in BOROUGHS
        for hour in range(24)
        for weekday in range(7)
    ]
    schema = schema_of(borough=STRING, hour_of_day=BIGINT, day_of_week_num=BIGINT)
    dense_counts = (
        create_small_dataframe(trips.sparkSession, all_keys, schema)
        .join(counts, schema.names, "left")
        .fillna(0)
    )
    return dense_counts.withColumn(
        "approx_trips", F.col("sampled_trips") * downsample_factor
    )
