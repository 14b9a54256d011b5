"""Detect stored results made stale by late-arriving files, republished files or zone changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import week_key, week_period
from tripflow.operators.deliveries import Reload, diff_reload
from tripflow.operators.metrics import sum_by_period, sum_columns
from tripflow.operators.outcomes import filter_valid
from tripflow.operators.partitions import WEEKLY, resolve_runs
from tripflow.operators.ranges import sum_by_week_hour
from tripflow.operators.zones import get_borough_zone_weights, join_pickup_zone
from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.schemas import TRIPS


def find_reports_changed_by_reload(
    requests: DataFrame,
    key_col: str,
    trips: DataFrame,
    zones: DataFrame,
    reload: Reload,
) -> DataFrame:
    """Return valid requests whose report changes on reload, with the changed cell count and before/after totals."""
    old_trips = trips.to(TRIPS).withColumns(
        {"was": F.lit(True), "will_be": ~reload.replaces()}
    )
    new_trips = reload.trips.withColumns({"was": F.lit(False), "will_be": F.lit(True)})
    pickups = join_pickup_zone(
        old_trips.unionByName(new_trips), get_borough_zone_weights(zones), "inner"
    )
    weighted = pickups.selectExpr(
        "*", "if(was, weight, 0) AS before", "if(will_be, weight, 0) AS after"
    )
    return _find_changed_reports(requests, key_col, weighted)


def find_reports_changed_by_zones(
    requests: DataFrame,
    key_col: str,
    trips: DataFrame,
    old_zones: DataFrame,
    new_zones: DataFrame,
) -> DataFrame:
    """Return valid requests whose report changes with a new version of the zones table.

    A new version may move zone ids between boroughs or duplicate different ids. The output has the same
    schema as ``find_reports_changed_by_reload``.
    """
    old_weights = get_borough_zone_weights(old_zones).selectExpr(
        "borough", "zone_id", "weight AS before", "0 AS after"
    )
    new_weights = get_borough_zone_weights(new_zones).selectExpr(
        "borough", "zone_id", "0 AS before", "weight AS after"
    )
    weights = (
        old_weights.unionByName(new_weights)
        .groupBy("borough", "zone_id")
        .agg(*sum_columns("before", "after"))
    )
    return _find_changed_reports(
        requests, key_col, join_pickup_zone(trips, weights, "inner")
    )


def _find_changed_reports(
    requests: DataFrame, key_col: str, pickups: DataFrame
) -> DataFrame:
    return (
        sum_by_week_hour(requests, key_col, pickups, ["before", "after"])
        .groupBy(key_col)
        .agg(
            F.count_if(F.col("before") != F.col("after")).alias("changed_cells"),
            F.sum("before").alias("trips_before"),
            F.sum("after").alias("trips_after"),
        )
        .filter("changed_cells > 0")
    )


def find_stale_week_keys(
    runs: DataFrame,
    trips: DataFrame,
    reload: Reload,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return the requested week keys that need a rerun because a reload adds or removes trips.

    A corrected trip counts as one removal and one addition. Out-of-month trips can cause a file to affect
    weeks far from its own month.
    """
    count_delta = F.col("new_copies") - F.col("old_copies")
    changes = (
        diff_reload(trips, reload)
        .groupBy(week_key(week_period("pickup_datetime")).alias("week_key"))
        .agg(
            F.sum(F.greatest(count_delta, F.lit(0))).alias("added_trips"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("removed_trips"),
        )
    )
    weekly_runs = filter_valid(resolve_runs(runs, calendar)).filter(
        F.col("job_name") == WEEKLY
    )
    return changes.join(
        weekly_runs, F.col("week_key") == F.col("partition_key"), "left_semi"
    )


def compute_week_completeness(trips: DataFrame) -> DataFrame:
    """Compute the cumulative share of each week's final trip count after each monthly file is loaded.

    Use this to choose the weekly job's delay or backfill window.
    """
    week_window = Window.partitionBy("period")
    cumulative_trips = F.sum("num_trips").over(week_window.orderBy("partition_date"))
    return sum_by_period(trips, "partition_date").select(
        "period",
        F.col("partition_date").alias("file_month"),
        "num_trips",
        cumulative_trips.alias("known_trips"),
        (cumulative_trips / F.sum("num_trips").over(week_window)).alias("known_share"),
    )
