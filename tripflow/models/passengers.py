"""Impute missing passenger counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import finite_or_null
from tripflow.functions.times import time_of_week, week_period
from tripflow.operators.joins import broadcast_if_small, join_null_safe
from tripflow.operators.metrics import trip_count
from tripflow.session import materialize

# Grouping hierarchy, from coarsest to finest.
_IMPUTATION_KEYS = ["vendor_id", "time_of_week", "pickup_zone_id"]


def impute_passenger_counts(trips: DataFrame, prior_trips: int = 200) -> DataFrame:
    """Add ``passengers`` (the recorded count, or an imputed value if missing) and an ``is_estimated`` flag.

    The imputed value is the mean count of trips with the same vendor, time of week and pickup zone. At each level,
    the group mean is shrunk towards its parent's estimate with a pseudo-count of ``prior_trips``, which limits
    noise from small groups. Estimates are not rounded, so sums stay unbiased.
    """
    recorded = finite_or_null("passenger_count")
    keyed_trips = trips.withColumn("time_of_week", time_of_week("pickup_datetime"))
    groups = materialize(
        keyed_trips.groupBy(*_IMPUTATION_KEYS).agg(
            F.count(recorded).alias("known"), F.sum(recorded).alias("riders")
        )
    )

    def shrink_to_parent(passenger_sum: Column, num_recorded: Column) -> Column:
        return (
            F.coalesce(passenger_sum, F.lit(0)) + prior_trips * F.col("estimate")
        ) / (num_recorded + prior_trips)

    (global_mean,) = groups.agg(F.try_divide(F.sum("riders"), F.sum("known"))).first()
    groups = groups.withColumn(
        "estimate", F.lit(1.0 if global_mean is None else global_mean)
    )
    for depth in range(1, len(_IMPUTATION_KEYS)):
        level_window = Window.partitionBy(*_IMPUTATION_KEYS[:depth])
        level_estimate = shrink_to_parent(
            F.sum("riders").over(level_window), F.sum("known").over(level_window)
        )
        groups = groups.withColumn("estimate", level_estimate)
    groups = groups.withColumn(
        "estimate", shrink_to_parent(F.col("riders"), F.col("known"))
    )

    estimates = broadcast_if_small(groups.select(*_IMPUTATION_KEYS, "estimate"))
    return join_null_safe(keyed_trips, estimates, _IMPUTATION_KEYS).select(
        *trips.columns,
        F.coalesce(recorded, "estimate").alias("passengers"),
        recorded.isNull().alias("is_estimated")
    )


def sum_weekly_passengers(imputed_trips: DataFrame) -> DataFrame:
    """Sum recorded and imputed passengers per week from the output of ``impute_passenger_counts``."""

    def sum_passengers_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("passengers")).otherwise(0))

    valid_trips = imputed_trips.filter(F.col("pickup_datetime").isNotNull())
    return valid_trips.groupBy(week_period("pickup_datetime").alias("period")).agg(
        trip_count(),
        F.count_if("is_estimated").alias("missing_trips"),
        sum_passengers_if(~F.col("is_estimated")).alias("recorded_passengers"),
        sum_passengers_if(F.col("is_estimated")).alias("imputed_passengers"),
        F.sum("passengers").alias("passenger_count"),
    )
