"""Queries for trends, routes, zone network analysis, approximate aggregates and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.analytics import (
    cabs,
    districts,
    estimates,
    geography,
    network,
    routes,
    timelines,
    trends,
)
from tripflow.functions.times import timestamp_ntz_lit
from tripflow.models import anomalies, demand, fares, passengers
from tripflow.models.rides import CashModel, DurationModel, filter_card_or_cash_rides
from tripflow.operators.trips import ROUTE_KEYS, filter_plausible_rides, project_trips
from tripflow.periods import Calendar
from tripflow.sources.raw_tables import RawTables

_YEAR_2023 = Calendar(date(2023, 1, 1), date(2024, 1, 1))
_FIRST_QUARTER_2024 = Calendar(date(2024, 1, 1), date(2024, 4, 1))


def borough_week_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly trip counts per borough with the week-over-week change and a four-week moving average."""
    raw = RawTables(spark, data_dir)
    return trends.compute_borough_week_trend(raw.trips(), raw.zones())


def month_borough_zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips by pickup month, borough and zone, with subtotals and a grand total."""
    raw = RawTables(spark, data_dir)
    return trends.rollup_by_month_borough_zone(raw.trips(), raw.zones())


def top_zones_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones per week with their previous week's rank."""
    raw = RawTables(spark, data_dir)
    return trends.rank_top_zones_by_week(raw.trips(), raw.zones())


def zone_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's pickups and revenue in Q1 2024 with Q1 2023."""
    return trends.compare_zones_year_over_year(
        RawTables(spark, data_dir).trips(), year=2024, months=(1, 2, 3)
    )


def daily_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each borough's daily demand against the same weekday in the previous eight weeks."""
    raw = RawTables(spark, data_dir)
    return trends.score_daily_demand_anomalies(raw.trips(), raw.zones())


def vendor_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts and revenue by vendor, source rate code and payment type."""
    return trends.compute_vendor_payment_mix(
        project_trips(RawTables(spark, data_dir).table("raw_trips"))
    )


def borough_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip speeds by borough, hour and weekday."""
    raw = RawTables(spark, data_dir)
    return trends.compute_borough_speed_profile(raw.trips(), raw.zones())


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, a lower bound on the required fleet size."""
    return timelines.compute_peak_concurrent_trips(RawTables(spark, data_dir).trips())


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from a dropoff to the next pickup in the same zone, by zone and hour."""
    return timelines.next_pickup_wait(RawTables(spark, data_dir).trips())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides that could have been pooled with another within five minutes, by zone and hour."""
    return timelines.poolable_trips(RawTables(spark, data_dir).trips())


def chain_rides_into_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain rides into runs that one cab could have served, waiting up to 30 minutes in each dropoff zone."""
    return cabs.build_cab_runs(RawTables(spark, data_dir).trips())


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, distance and revenue per origin-destination pair, with the reverse flow."""
    return routes.compute_zone_flows(RawTables(spark, data_dir).trips())


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's net flow by hour of the week, showing cab surpluses and shortages."""
    return routes.compute_net_flow_by_hour(RawTables(spark, data_dir).trips())


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum trip duration per route."""
    return routes.compute_route_duration_percentiles(
        RawTables(spark, data_dir).trips(), p50_s=50, p90_s=90, p99_s=99, max_s=100
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose total amount is an outlier for their route."""
    return routes.find_fare_outliers(RawTables(spark, data_dir).trips())


def zone_pickup_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups per square kilometre, so that large zones don't dominate the map."""
    raw = RawTables(spark, data_dir)
    return _with_int_ids(
        geography.compute_pickup_density(raw.zones(), raw.trips()), "zone_id"
    )


def neighbour_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent zones with the trip counts between them."""
    raw = RawTables(spark, data_dir)
    return _with_int_ids(
        geography.compute_adjacent_zone_flows(raw.zones(), raw.trips()),
        "zone_a",
        "zone_b",
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank over the trip flow graph."""
    return network.compute_zone_pagerank(RawTables(spark, data_dir).trips())


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each zone to a catchment hub based on its outbound trips."""
    return network.find_catchments(RawTables(spark, data_dir).trips())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-pairs shortest travel times between zones, including pairs with no direct trips."""
    return network.compute_shortest_travel_times(RawTables(spark, data_dir).trips())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service districts using community detection, as an alternative to boroughs."""
    raw = RawTables(spark, data_dir)
    return districts.detect_service_districts(raw.trips(), raw.zones())


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct routes per week and over the trailing four weeks."""
    return estimates.estimate_distinct_routes(RawTables(spark, data_dir).trips())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of total amount and distance per pickup zone."""
    return estimates.estimate_amount_quantiles(RawTables(spark, data_dir).trips())


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of all trips."""
    return estimates.find_frequent_routes(RawTables(spark, data_dir).trips())


def approx_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's demand by hour and weekday from a 10% random sample of trips."""
    raw = RawTables(spark, data_dir)
    return estimates.estimate_demand_profile(raw.trips(), raw.zones())


def fit_fare_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base fare, per-mile rate and per-minute rate for each source rate code."""
    return fares.fit_fare_formula(
        project_trips(RawTables(spark, data_dir).table("raw_trips"))
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of rides from 2024 onward, using a model trained on earlier rides."""
    raw = RawTables(spark, data_dir)
    train_df, test_df = _train_test_split(filter_plausible_rides(raw.trips()))
    predictions = DurationModel.fit(train_df, raw.zones()).predict(test_df, raw.zones())
    return predictions.select(
        "pickup_datetime", *ROUTE_KEYS, "trip_distance", "duration_s", "predicted_s"
    )


def predict_cash_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cash payment probability of rides from 2024 onward, using a model trained on earlier rides."""
    raw = RawTables(spark, data_dir)
    train_df, test_df = _train_test_split(filter_card_or_cash_rides(raw.trips()))
    predictions = CashModel.fit(train_df, raw.zones()).predict(test_df, raw.zones())
    return predictions.select(
        "pickup_datetime", *ROUTE_KEYS, "trip_distance", "paid_cash", "cash_chance"
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily pickups per zone for Q1 2024 from 2023 data and return them with the actuals."""
    return demand.forecast_zone_demand(
        RawTables(spark, data_dir).trips(), _YEAR_2023, _FIRST_QUARTER_2024
    )


def cluster_zones_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by daily demand profile."""
    return demand.cluster_zones(RawTables(spark, data_dir).trips())


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its anomaly score and top contributing feature."""
    return anomalies.score_unusual_trips(RawTables(spark, data_dir).trips())


def impute_missing_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly passenger totals after imputing missing passenger counts."""
    return passengers.sum_weekly_passengers(
        passengers.impute_passenger_counts(RawTables(spark, data_dir).trips())
    )


def _train_test_split(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("pickup_datetime") < timestamp_ntz_lit(_YEAR_2023.end)
    return rides.filter(is_train), rides.filter(~is_train)


def _with_int_ids(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Cast zone ID columns from the zones table's wider type to int, matching the trips table."""
    return rows.withColumns({name: F.col(name).cast("int") for name in id_cols})
