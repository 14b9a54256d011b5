"""Anomaly scoring for trips."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import finite_or_null, look_up
from tripflow.functions.times import TIMES_OF_WEEK, time_of_week
from tripflow.operators.joins import broadcast_if_small, join_null_safe
from tripflow.operators.metrics import trip_count
from tripflow.operators.trips import (
    ROUTE_KEYS,
    has_plausible_bill,
    has_plausible_distance,
    has_plausible_duration,
    with_duration,
)
from tripflow.session import materialize

# Order matters: each feature is conditioned on the route, the time of week and the preceding features.
_FEATURE_COLUMNS = {
    "distance": "trip_distance",
    "duration": "duration_s",
    "bill": "total_amount",
}
# Z-score assigned to a missing feature.
_MISSING_DEVIATION = 4.0
# Features are compared on a log scale; differences below about one percent are treated as noise.
_MIN_VARIANCE = 1e-4


def score_unusual_trips(trips: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` (higher is more unusual) and a ``reason`` naming its largest component.

    The score sums five components on a negative log-likelihood scale: time of week, destination given origin,
    and distance, duration and total amount under a multivariate normal model of their logarithms. The model is
    fitted to plausible trips only, so gross errors do not inflate its variance.
    """
    log_features = {
        name: _signed_log(column) for name, column in _FEATURE_COLUMNS.items()
    }
    is_plausible = (
        has_plausible_distance() & has_plausible_duration() & has_plausible_bill()
    )
    feature_exprs = {
        **log_features,
        "is_normal": is_plausible,
        "time": time_of_week("pickup_datetime"),
    }
    features = with_duration(trips).withColumns(feature_exprs)
    residuals = join_null_safe(features, _compute_route_baselines(features), ROUTE_KEYS)
    residuals = residuals.withColumns(
        {name: F.col(name) - F.col(f"usual_{name}") for name in _FEATURE_COLUMNS}
    )

    counts, offsets, covariance = _compute_time_baselines(residuals.filter("is_normal"))
    time_scores = np.log((np.median(counts) + 1) / (counts + 1)).clip(min=0)
    scores = {
        "time": F.coalesce(
            look_up(time_scores, "time"), F.lit(_MISSING_DEVIATION**2 / 2)
        ),
        "route": F.col("route_surprise"),
    }
    # Whiten the residuals into independent z-scores by forward substitution with the Cholesky factor.
    cholesky = np.linalg.cholesky(
        covariance + _MIN_VARIANCE * np.eye(len(_FEATURE_COLUMNS))
    ).tolist()
    for row, name in enumerate(_FEATURE_COLUMNS):
        residual = F.col(name) - F.coalesce(
            look_up(offsets[:, row], "time"), F.lit(0.0)
        )
        for prev_feature, weight in zip(
            _FEATURE_COLUMNS, cholesky[row][:row], strict=False
        ):
            residual -= weight * F.coalesce(prev_feature, F.lit(0.0))
        residuals = residuals.withColumn(name, residual / cholesky[row][row])
        scores[name] = F.pow(F.coalesce(name, F.lit(_MISSING_DEVIATION)), 2) / 2

    largest = F.greatest(
        *(
            F.struct(score.alias("size"), F.lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return residuals.select(
        *trips.columns,
        sum(scores.values()).alias("score"),
        largest["name"].alias("reason"),
    )


def _signed_log(col_name: str) -> Column:
    return F.signum(finite_or_null(col_name)) * F.log1p(F.abs(finite_or_null(col_name)))


def _compute_route_baselines(features: DataFrame) -> DataFrame:
    """Compute each route's smoothed means and rarity relative to its origin's busiest route. Includes null zones."""
    valid_sums = [
        F.sum(F.when(F.col("is_normal"), F.col(name)).otherwise(0)).alias(name)
        for name in _FEATURE_COLUMNS
    ]
    routes = features.groupBy(*ROUTE_KEYS).agg(
        trip_count(), F.count_if("is_normal").alias("normal"), *valid_sums
    )
    routes = materialize(routes)
    overall = routes.agg(
        *(
            F.try_divide(F.sum(name), F.sum("normal")).alias(name)
            for name in _FEATURE_COLUMNS
        )
    ).first()
    # A 0.5 pseudo-count at the global mean gives every route a baseline and stops a single trip from defining it.
    baselines = [
        ((F.col(name) + (overall[name] or 0.0) / 2) / (F.col("normal") + 0.5)).alias(
            f"usual_{name}"
        )
        for name in _FEATURE_COLUMNS
    ]
    max_trips = F.max("num_trips").over(Window.partitionBy("pickup_zone_id"))
    rarity = F.log(max_trips / F.col("num_trips")).alias("route_surprise")
    return broadcast_if_small(routes.select(*ROUTE_KEYS, *baselines, rarity))


def _compute_time_baselines(
    residuals: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trip count and mean residuals per time of week, and the pooled covariance around those means."""
    dim = len(_FEATURE_COLUMNS)
    moments = residuals.groupBy("time").agg(
        trip_count(),
        F.array(*(F.avg(name) for name in _FEATURE_COLUMNS)),
        F.array(
            *(
                F.avg(F.col(x) * F.col(y))
                for x in _FEATURE_COLUMNS
                for y in _FEATURE_COLUMNS
            )
        ),
    )
    counts = np.zeros(TIMES_OF_WEEK)
    offsets = np.zeros((TIMES_OF_WEEK, dim))
    scatter = np.zeros((dim, dim))
    for time, count, means, second_moments in moments.collect():
        counts[time], offsets[time] = count, means
        scatter += count * (
            np.reshape(second_moments, (dim, dim)) - np.outer(means, means)
        )
    return counts, offsets, scatter / max(counts.sum(), 1)
