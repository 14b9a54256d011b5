"""Forecast daily demand per zone and cluster zones by hourly demand profile."""

from datetime import timedelta

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import constant_array, look_up
from tripflow.functions.times import day_of, hour_of_day
from tripflow.operators.metrics import count_pickups_per_zone, sum_columns
from tripflow.operators.trips import filter_time_range
from tripflow.periods import Calendar
from tripflow.session import materialize, run_concurrently

# Pickup count at which a zone's weekday distribution has the same weight as the city-wide prior.
_WEEKDAY_PRIOR_TRIPS = 200
# One year of data cannot separate seasonality from trend, so the monthly factor is damped.
_SEASONAL_WEIGHT = 0.5
_HOURS = range(24)
_MAX_CLUSTER_STEPS = 1000


def forecast_zone_demand(
    trips: DataFrame, history: Calendar, horizon: Calendar
) -> DataFrame:
    """Train on ``history`` and return ``predicted_trips`` and ``actual_trips`` per zone and day of ``horizon``.

    The forecast is the zone's mean count for that weekday, shrunk towards the city-wide weekday distribution for
    low-volume zones, multiplied by a city-wide monthly seasonality factor.
    """
    in_range = filter_time_range(
        trips, min(history.start, horizon.start), max(history.end, horizon.end)
    )
    daily_counts = count_pickups_per_zone(
        in_range.dropna(subset=["pickup_zone_id"]), day_of("pickup_datetime")
    )
    daily_counts = materialize(daily_counts.toDF("zone_id", "pickup_date", "num_trips"))
    day = F.col("pickup_date")
    train = daily_counts.filter((day >= history.start) & (day < history.end))

    city_totals = dict(train.groupBy(day).agg(*sum_columns("num_trips")).collect())
    counts = np.array(
        [city_totals.get(date, 0) for date in history.days()], dtype=float
    )
    weekdays = np.array([date.weekday() for date in history.days()])
    months = np.array([date.month - 1 for date in history.days()])
    days_per_weekday = np.maximum(np.bincount(weekdays, minlength=7), 1)
    city_weekday_shares = np.bincount(weekdays, counts, 7) / max(counts.sum(), 1)
    expected_monthly = np.bincount(months, minlength=12) * counts.mean()
    seasonality = (
        (np.bincount(months, counts, 12) + 1) / (expected_monthly + 1)
    ) ** _SEASONAL_WEIGHT

    weekday = F.weekday(day)
    zone_total = F.col("num_trips")
    zones = train.groupBy("zone_id").agg(
        *sum_columns("num_trips"), _sum_trips_by(weekday, range(7)).alias("by_weekday")
    )
    smoothed_count = F.get("by_weekday", weekday) + _WEEKDAY_PRIOR_TRIPS * look_up(
        city_weekday_shares, weekday
    )
    baseline = (
        zone_total
        * smoothed_count
        / (zone_total + _WEEKDAY_PRIOR_TRIPS)
        / look_up(days_per_weekday, weekday)
    )
    forecast_dates = F.sequence(
        F.lit(horizon.start), F.lit(horizon.end - timedelta(days=1))
    )
    return (
        zones.withColumn("pickup_date", F.explode(forecast_dates))
        .select(
            "zone_id",
            day,
            (baseline * look_up(seasonality, F.month(day) - 1)).alias(
                "predicted_trips"
            ),
        )
        .join(daily_counts, ["zone_id", "pickup_date"], "left")
        .select(
            "zone_id",
            day,
            F.coalesce("num_trips", F.lit(0)).alias("actual_trips"),
            "predicted_trips",
        )
    )


def _sum_trips_by(key: Column, values: range) -> Column:
    """Return an aggregate expression that sums ``num_trips`` into an array with one element per value of ``key``."""
    return F.array(
        *(
            F.sum(F.when(key == value, F.col("num_trips")).otherwise(0))
            for value in values
        )
    )


def cluster_zones(
    trips: DataFrame, k: int = 4, min_trips: int = 20, restarts: int = 3
) -> DataFrame:
    """Cluster zones by their 24 hourly pickup shares with k-means, keeping the best of ``restarts`` runs.

    ``cluster`` is the lowest zone id in the cluster, and ``distance`` is the zone's distance to its centroid.
    """
    valid_trips = trips.dropna(subset=["pickup_zone_id", "pickup_datetime"])
    hourly_counts = count_pickups_per_zone(
        valid_trips, hour_of_day("pickup_datetime").alias("hour")
    )
    profiles = materialize(
        hourly_counts.groupBy(F.col("pickup_zone_id").alias("zone_id"))
        .agg(
            *sum_columns("num_trips"),
            _sum_trips_by(F.col("hour"), _HOURS).alias("profile"),
        )
        .filter(F.col("num_trips") >= min_trips)
        .withColumn(
            "profile",
            F.transform("profile", lambda pickups: pickups / F.col("num_trips")),
        )
    )
    if profiles.select("profile").distinct().count() <= k:
        assignments = profiles.withColumn("centre", F.col("profile"))
    else:
        assignments = _with_nearest_centroid(profiles, k, restarts)

    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    return assignments.select(
        "zone_id",
        "num_trips",
        F.min("zone_id").over(Window.partitionBy("centre")).alias("cluster"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _with_nearest_centroid(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    vectors = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        model = KMeans(
            k=k, seed=seed, initSteps=k, tol=0.0, maxIter=_MAX_CLUSTER_STEPS
        ).fit(vectors)
        if model.summary.numIter >= _MAX_CLUSTER_STEPS:
            raise RuntimeError(
                f"the clusters did not settle in {_MAX_CLUSTER_STEPS} steps"
            )
        return model

    models = run_concurrently(profiles.sparkSession, fit, range(restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = F.array(
        *(constant_array(centroid) for centroid in best_model.clusterCenters())
    )
    return best_model.transform(vectors).withColumn(
        "centre", F.get(centroids, "prediction")
    )
