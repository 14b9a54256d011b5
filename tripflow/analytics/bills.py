"""Reconcile raw bill totals against their line items, which the trips table does not store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.basics import all_of, finite_or_null
from tripflow.operators.metrics import sum_columns
from tripflow.operators.trips import CARD
from tripflow.operators.zones import with_pickup_borough

BALANCED = "balanced"
UNBALANCED = "unbalanced"
INCOMPLETE = "incomplete"
# Maps each revenue category to its source column.
BILL_ITEM_COLUMNS = {
    "fares": "fare_amount",
    "extras": "extra",
    "tips": "tip_amount",
    "tolls": "tolls_amount",
}
_BALANCE_TOLERANCE = 0.005


def with_bill_status(raw_trips: DataFrame) -> DataFrame:
    """Add ``verdict``: incomplete if any amount is null or non-finite, else whether the items sum to the total."""
    is_complete = all_of(
        *(
            finite_or_null(name).isNotNull()
            for name in (*BILL_ITEM_COLUMNS.values(), "total_amount")
        )
    )
    abs_diff = F.abs(
        sum(map(F.col, BILL_ITEM_COLUMNS.values())) - F.col("total_amount")
    )
    status = (
        F.when(~is_complete, INCOMPLETE)
        .when(abs_diff > _BALANCE_TOLERANCE, UNBALANCED)
        .otherwise(BALANCED)
    )
    return raw_trips.withColumn("verdict", status)


def aggregate_revenue_by_item(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count bills by status and sum the line items of balanced bills, per file month and pickup borough.

    Cash tips are not recorded, so ``card_tip_rate`` (tips / fares) only covers card payments with a positive fare.
    """

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    is_balanced = F.col("verdict") == BALANCED
    is_card_fare = (
        is_balanced & (F.col("payment_type") == CARD) & (F.col("fare_amount") > 0)
    )
    counts = {
        f"{name}_bills": F.count_if(F.col("verdict") == name)
        for name in (BALANCED, UNBALANCED, INCOMPLETE)
    }
    measures = counts | {
        name: sum_if(column, is_balanced) for name, column in BILL_ITEM_COLUMNS.items()
    }
    card_measures = {
        "card_tips": sum_if("tip_amount", is_card_fare),
        "card_fares": sum_if("fare_amount", is_card_fare),
    }

    bills = with_bill_status(raw_trips).groupBy(
        "file_month", F.col("pulocationid").alias("pickup_zone_id")
    )
    per_zone = bills.agg(
        *(expr.alias(name) for name, expr in (measures | card_measures).items())
    )
    tip_rate = (F.sum("card_tips") / F.sum("card_fares")).alias("card_tip_rate")
    return (
        with_pickup_borough(per_zone, zones)
        .groupBy("file_month", "borough")
        .agg(*sum_columns(*measures), tip_rate)
    )
