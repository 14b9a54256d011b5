"""Predict a ride's duration and payment type from its pickup time, distance and zones."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import TIMES_OF_WEEK, time_of_week
from tripflow.models.additive import AdditiveModel
from tripflow.operators.trips import (
    CARD,
    CASH,
    MAX_PLAUSIBLE_SECONDS,
    MIN_PLAUSIBLE_SECONDS,
    has_plausible_distance,
)
from tripflow.operators.zones import borough_number, deduplicate_zones
from tripflow.schemas import BOROUGHS, INT, schema_of
from tripflow.session import create_small_dataframe

# The normal equations are dense, so cardinality is capped. Exceeding the cap raises rather than merging zones.
MAX_ZONE_IDS = 5000
_NO_ZONE_SLOT, _UNSEEN_ZONE_SLOT, _FIRST_ZONE_SLOT = range(3)

# Coarse features are used alongside the pickup zone, so a sparse zone or hour falls back on its borough or day.
_CATEGORY_SIZES = {
    "pickup_borough": len(BOROUGHS) + 1,
    "dropoff_borough": len(BOROUGHS) + 1,
    "time_of_week": TIMES_OF_WEEK,
    "hour": 24,
    "weekend": 2,
}
_NUMERIC_FEATURES = ("log_miles", "log_miles_squared")


def _with_features(
    rides: DataFrame, zones: DataFrame, zone_ids: list[int]
) -> DataFrame:
    """Add feature columns. ``pickup_slot`` indexes ``zone_ids``, reserving one index for null and one for unseen ids."""
    indexed_ids = list(enumerate(zone_ids, _FIRST_ZONE_SLOT))
    zone_index = create_small_dataframe(
        rides.sparkSession, indexed_ids, schema_of(pickup_slot=INT, pickup_zone_id=INT)
    )
    rides = rides.join(zone_index, "pickup_zone_id", "left")
    boroughs = deduplicate_zones(zones).select("zone_id", borough_number())
    for prefix in ("pickup", "dropoff"):
        rides = rides.join(
            boroughs.toDF(f"{prefix}_zone_id", f"{prefix}_borough"),
            f"{prefix}_zone_id",
            "left",
        )
    fallback_index = F.when(F.col("pickup_zone_id").isNull(), _NO_ZONE_SLOT).otherwise(
        _UNSEEN_ZONE_SLOT
    )
    return (
        rides.withColumns(
            {
                "time_of_week": time_of_week("pickup_datetime"),
                "log_miles": F.log1p("trip_distance"),
            }
        )
        .withColumn("pickup_slot", F.coalesce("pickup_slot", fallback_index))
        .selectExpr(
            "*",
            "time_of_week % 24 AS hour",
            "time_of_week div 24 AS weekend",
            "log_miles * log_miles AS log_miles_squared",
        )
        .fillna(0, list(_CATEGORY_SIZES))
    )


def _fit(
    rides: DataFrame, zones: DataFrame, label: Column, prior_rides: float
) -> tuple[AdditiveModel, list[int]]:
    """Fit a model of ``label`` and return it with the pickup zone ids seen in training."""
    zone_rows = (
        rides.select("pickup_zone_id").dropna().distinct().take(MAX_ZONE_IDS + 1)
    )
    if len(zone_rows) > MAX_ZONE_IDS:
        raise ValueError(f"the rides have more than {MAX_ZONE_IDS} pickup zone ids")
    zone_ids = sorted(zone_id for (zone_id,) in zone_rows)
    labelled = _with_features(rides, zones, zone_ids).withColumn("label", label)
    cardinalities = {"pickup_slot": _FIRST_ZONE_SLOT + len(zone_ids), **_CATEGORY_SIZES}
    return (
        AdditiveModel.fit(
            labelled, "label", cardinalities, _NUMERIC_FEATURES, prior_rides
        ),
        zone_ids,
    )


@dataclass(frozen=True)
class DurationModel:
    """An additive model of a ride's log duration, so traffic and location effects are multiplicative."""

    model: AdditiveModel
    zone_ids: list[int]

    @classmethod
    def fit(
        cls, rides: DataFrame, zones: DataFrame, prior_rides: float = 5
    ) -> "DurationModel":
        """Fit the model to the output of ``filter_plausible_rides``."""
        return cls(*_fit(rides, zones, F.log("duration_s"), prior_rides))

    def predict(self, rides: DataFrame, zones: DataFrame) -> DataFrame:
        """Add ``predicted_s``, the predicted duration in seconds, clamped to the plausible range."""
        seconds = F.greatest(
            F.exp(self.model.prediction()), F.lit(MIN_PLAUSIBLE_SECONDS)
        )
        predicted = F.least(seconds, F.lit(MAX_PLAUSIBLE_SECONDS)).alias("predicted_s")
        return _with_features(rides, zones, self.zone_ids).select(
            *rides.columns, predicted
        )


def filter_card_or_cash_rides(trips: DataFrame) -> DataFrame:
    """Keep card or cash trips with a pickup time and a plausible distance, and add ``paid_cash``."""
    is_eligible = (
        F.col("payment_type").isin(CARD, CASH) & F.col("pickup_datetime").isNotNull()
    )
    return trips.filter(is_eligible & has_plausible_distance()).withColumn(
        "paid_cash", F.col("payment_type") == CASH
    )


@dataclass(frozen=True)
class CashModel:
    """Linear discriminant analysis classifier for cash versus card payment.

    A least-squares fit to the binary label gives the discriminant direction in one scan, whereas logistic
    regression would need many.
    """

    model: AdditiveModel
    zone_ids: list[int]

    @classmethod
    def fit(
        cls, rides: DataFrame, zones: DataFrame, prior_rides: float = 25
    ) -> "CashModel":
        """Fit the model to the output of ``filter_card_or_cash_rides``."""
        return cls(*_fit(rides, zones, F.col("paid_cash").cast("double"), prior_rides))

    def predict(self, rides: DataFrame, zones: DataFrame) -> DataFrame:
        """Add ``cash_chance``, the predicted probability of a cash payment."""
        cash_prior = min(max(self.model.label_mean, 0.001), 0.999)
        r_squared = min(max(self.model.explained_share, 0), 0.99)
        class_midpoint = cash_prior + r_squared * (0.5 - cash_prior)
        slope = 1 / ((1 - r_squared) * cash_prior * (1 - cash_prior))
        log_odds = math.log(cash_prior / (1 - cash_prior)) + slope * (
            self.model.prediction() - class_midpoint
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("cash_chance")
        return _with_features(rides, zones, self.zone_ids).select(
            *rides.columns, probability
        )
