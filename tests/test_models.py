"""Test models against exact solutions, held-out data and injected anomalies."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    parse_datetime,
    data_dir,
    collect_sorted_rows,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.models.additive import AdditiveModel
from tripflow.models.anomalies import score_unusual_trips
from tripflow.models.demand import cluster_zones, forecast_zone_demand
from tripflow.models.fares import fit_fare_formula
from tripflow.models.passengers import impute_passenger_counts, sum_weekly_passengers
from tripflow.models.rides import CashModel, DurationModel, filter_card_or_cash_rides
from tripflow.operators.trips import has_plausible_bill, filter_plausible_rides
from tripflow.periods import Calendar
from tripflow.queries import insights
from tripflow.schemas import DOUBLE, INT, schema_of
from tripflow.session import create_small_dataframe
from tripflow.sources.raw_tables import RawTables

BEFORE_2024_FILTER = "year(pickup_datetime) < 2024"


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1"])
def raw(spark, request):
    return RawTables(spark, data_dir(request.param))


def make_ride(miles, minutes, total_amount, **overrides):
    start = parse_datetime("2023-01-02 08:00")
    end = start + timedelta(minutes=minutes)
    return trip(
        start,
        dropoff_datetime=end,
        trip_distance=float(miles),
        total_amount=float(total_amount),
        **overrides,
    )


def test_additive_model_matches_dense_ridge_regression(spark):
    rng = np.random.default_rng(1)
    factor_a = rng.integers(3, size=200)
    factor_b = rng.integers(4, size=200)
    x = rng.normal(size=200)
    label = factor_a - factor_b + 2 * x + rng.normal(size=200)
    rows = list(
        zip(
            *(column.tolist() for column in (factor_a, factor_b, x, label)), strict=True
        )
    )
    train_df = create_small_dataframe(
        spark, rows, schema_of(a=INT, b=INT, x=DOUBLE, y=DOUBLE)
    )
    model = AdditiveModel.fit(train_df, "y", {"a": 3, "b": 5}, ["x"], prior_rows=7)

    design = np.column_stack(
        [np.eye(3)[factor_a], np.eye(5)[factor_b], np.ones(200), x]
    )
    fitted = design @ np.linalg.solve(
        design.T @ design + np.diag([7] * 8 + [0, 0]), design.T @ label
    )
    assert [
        value for (value,) in train_df.select(model.prediction()).collect()
    ] == pytest.approx(fitted, abs=1e-5)
    assert model.explained_share == pytest.approx(
        1 - np.mean((label - fitted) ** 2) / label.var()
    )


def test_fare_formula_matches_least_squares(raw):
    rides_pdf = filter_plausible_rides(
        raw.trips().where(has_plausible_bill())
    ).toPandas()
    expected = []
    for rate_code, group in rides_pdf.groupby("rate_code_id"):
        design = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.duration_s / 60]
        )
        coefficients, rss, *_ = np.linalg.lstsq(design, group.total_amount)
        if len(group) >= 30:
            expected.append(
                (rate_code, len(group), *coefficients, np.sqrt(rss[0] / len(group)))
            )
    np.testing.assert_allclose(
        collect_sorted_rows(fit_fare_formula(raw.trips())), expected, rtol=1e-8
    )


def test_fare_formula_is_null_for_rank_deficient_groups(spark):
    steps = range(1, 41)
    exact_fit = [
        make_ride(
            step / 10, 1 + step % 7, 3 + step / 5 + (1 + step % 7) / 2, rate_code_id=1.0
        )
        for step in steps
    ]
    constant_distance = [make_ride(0.1, step, step, rate_code_id=2.0) for step in steps]
    constant_speed = [
        make_ride(step * 0.3, step, 5 + step % 3, rate_code_id=3.0) for step in steps
    ]
    edge_cases = [
        make_ride(NAN, 5, 9),
        make_ride(1, 5, NAN),
        make_ride(1, 5, 9, rate_code_id=4.0),
        make_ride(1, 5, 9, rate_code_id=None),
    ]
    fitted, *others = collect_sorted_rows(
        fit_fare_formula(
            create_trips_df(
                spark, exact_fit + constant_distance + constant_speed + edge_cases
            )
        )
    )
    assert fitted == pytest.approx((1, 40, 3, 2, 0.5, 0), abs=1e-6)
    assert others == [(2, 40, None, None, None, None), (3, 40, None, None, None, None)]


def test_duration_model_beats_average_speed_baseline(spark, raw):
    train_df = filter_plausible_rides(raw.trips()).where(BEFORE_2024_FILTER)
    (seconds_per_mile,) = train_df.agg(
        F.sum("duration_s") / F.sum("trip_distance")
    ).first()
    holdout_pdf = insights.predict_trip_duration(spark, raw.folder).toPandas()
    assert (
        len(holdout_pdf)
        == filter_plausible_rides(raw.trips()).count() - train_df.count()
    )
    assert (holdout_pdf.predicted_s > 0).all()
    baseline = seconds_per_mile * holdout_pdf.trip_distance
    mae_ratio = (holdout_pdf.predicted_s - holdout_pdf.duration_s).abs().mean() / (
        baseline - holdout_pdf.duration_s
    ).abs().mean()
    assert mae_ratio < 0.75


def test_cash_model_meets_auc_threshold_and_is_calibrated_on_holdout(spark, raw):
    holdout_pdf = insights.predict_cash_payment(spark, raw.folder).toPandas()
    num_cash = holdout_pdf.paid_cash.sum()
    num_card = (~holdout_pdf.paid_cash).sum()
    auc = (
        holdout_pdf.cash_chance.rank()[holdout_pdf.paid_cash].sum()
        - num_cash * (num_cash + 1) / 2
    ) / (num_cash * num_card)
    assert auc >= (
        0.68
        if filter_card_or_cash_rides(raw.trips()).where(BEFORE_2024_FILTER).count()
        >= 20_000
        else 0.6
    )
    assert holdout_pdf.cash_chance.between(0, 1).all()
    assert holdout_pdf.cash_chance.mean() == pytest.approx(
        holdout_pdf.paid_cash.mean(), abs=0.04
    )


def test_ride_models_learn_synthetic_pattern_and_handle_unseen_zones(spark):
    zones_df = create_zones_df(
        spark,
        [
            (1, "Slow", "Manhattan", None),
            (1, "Slow", None, None),
            (None, "Lost", "Bronx", None),
        ],
    )
    slow_cash = [
        make_ride(miles, 8 * miles, 9, zone=1, payment_type=2) for miles in (1, 2, 3, 4)
    ]
    fast_card = [
        make_ride(miles, 2 * miles, 9, zone=None, payment_type=1)
        for miles in (1, 2, 3, 4)
    ]
    edge_cases = [
        make_ride(NAN, 5, 9),
        make_ride(0, 5, 9),
        trip(None),
        make_ride(2, -5, 9, payment_type=None),
    ]
    train_df = create_trips_df(spark, (slow_cash + fast_card) * 100 + edge_cases)
    # All holdout rides took an hour and were paid by card; these labels must not leak into the predictions.
    holdout_df = create_trips_df(
        spark, [make_ride(2, 60, 9, zone=zone) for zone in (1, -7, None)]
    )

    durations_df = DurationModel.fit(
        filter_plausible_rides(train_df), zones_df
    ).predict(holdout_df, zones_df)
    unseen, slow, fast = (
        seconds
        for _, seconds in collect_sorted_rows(
            durations_df, "pickup_zone_id", "predicted_s"
        )
    )
    assert (slow, fast) == pytest.approx((960, 240), rel=0.03)
    assert fast < unseen < slow
    probabilities_df = CashModel.fit(
        filter_card_or_cash_rides(train_df), zones_df
    ).predict(holdout_df, zones_df)
    unseen, cash, card = (
        probability
        for _, probability in collect_sorted_rows(
            probabilities_df, "pickup_zone_id", "cash_chance"
        )
    )
    assert 0 <= card < 0.05 and card <= unseen <= cash and 0.95 < cash <= 1


def test_forecast_beats_seasonal_naive_baseline(spark, raw):
    forecast_pdf = insights.forecast_zone_demand(spark, raw.folder).toPandas()
    last_week_df = raw.trips().where(
        "date(pickup_datetime) BETWEEN '2023-12-25' AND '2023-12-31'"
    )
    weekday_counts_df = last_week_df.groupBy(
        "pickup_zone_id", F.weekday("pickup_datetime")
    ).count()
    counts = {
        (zone, weekday): count for zone, weekday, count in weekday_counts_df.collect()
    }
    baseline = [
        counts.get((row.zone_id, row.pickup_date.weekday()), 0)
        for row in forecast_pdf.itertuples()
    ]
    assert len(forecast_pdf) == 91 * forecast_pdf.zone_id.nunique()
    assert (forecast_pdf.predicted_trips >= 0).all()
    actual = forecast_pdf.actual_trips
    mse_ratio = ((forecast_pdf.predicted_trips - actual) ** 2).sum() / (
        (baseline - actual) ** 2
    ).sum()
    assert mse_ratio < 0.75


def test_forecast_does_not_leak_horizon_data(spark):
    history = Calendar(date(2023, 2, 1), date(2023, 3, 1))
    horizon = Calendar(date(2023, 3, 1), date(2023, 3, 3))
    history_rows = [trip(str(day)) for day in history.days()] * 2
    other_rows = [trip("2023-03-01")] * 50 + [
        trip("2023-03-01", zone=2),
        trip(None),
        trip("2023-02-05", zone=None),
    ]
    forecast = collect_sorted_rows(
        forecast_zone_demand(
            create_trips_df(spark, history_rows + other_rows), history, horizon
        )
    )
    assert forecast == [
        (1, date(2023, 3, 1), 50, pytest.approx(2)),
        (1, date(2023, 3, 2), 0, pytest.approx(2)),
    ]


@pytest.mark.parametrize("saturdays", [12, 13])
def test_forecast_preserves_total_for_intermittent_demand(spark, saturdays):
    history = Calendar(date(2023, 1, 1), date(2024, 1, 1))
    horizon = Calendar(date(2024, 1, 1), date(2024, 12, 30))
    rows = [
        trip(parse_datetime("2023-01-07") + timedelta(weeks=4 * i))
        for i in range(saturdays)
    ] * 500
    (predicted,) = (
        forecast_zone_demand(create_trips_df(spark, rows), history, horizon)
        .agg(F.sum("predicted_trips"))
        .first()
    )
    assert predicted == pytest.approx(500 * saturdays, rel=0.1)


def test_additive_model_counts_all_rows_in_skewed_group(spark):
    train_df = spark.range(100_110).selectExpr(
        "if(id < 110, 1 + id % 11, 0) AS a", "double(id >= 110) AS y"
    )
    assert AdditiveModel.fit(
        train_df, "y", {"a": 12}, [], prior_rows=1
    ).label_mean == pytest.approx(100_000 / 100_110)


def test_duration_model_fits_separate_effect_per_zone_id(spark, monkeypatch):
    minutes_by_zone = {0: 4, 1021: 8, 2**31 - 1: 16, None: 32}
    zones_df = create_zones_df(spark, [])
    train_df = filter_plausible_rides(
        create_trips_df(
            spark,
            [
                make_ride(2, minutes, 9, zone=zone)
                for zone, minutes in minutes_by_zone.items()
            ]
            * 500,
        )
    )
    model = DurationModel.fit(train_df, zones_df)
    predicted = collect_sorted_rows(
        model.predict(train_df.distinct(), zones_df), "pickup_zone_id", "predicted_s"
    )
    assert predicted == [
        (zone, pytest.approx(60 * minutes, rel=0.03))
        for zone, minutes in minutes_by_zone.items()
    ]
    monkeypatch.setattr("tripflow.models.rides.MAX_ZONE_IDS", 2)
    with pytest.raises(ValueError, match="more than 2"):
        DurationModel.fit(train_df, zones_df)


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("tripflow.models.demand._MAX_CLUSTER_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_zones(RawTables(spark, data_dir("sf0.001")).trips(), restarts=1)


def test_clusters_converge_and_explain_profile_variance(spark, raw):
    pickups_pdf = (
        raw.trips()
        .select("pickup_zone_id", F.hour("pickup_datetime").alias("hour"))
        .dropna()
        .toPandas()
    )
    counts = pickups_pdf.value_counts().unstack(fill_value=0).sort_index()
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    zone_ids, trip_counts, labels, distances = map(
        np.array, zip(*collect_sorted_rows(cluster_zones(raw.trips())), strict=True)
    )
    assert (zone_ids.tolist(), trip_counts.tolist()) == (
        counts.index.tolist(),
        counts.sum(axis=1).tolist(),
    )
    assert [
        zone_ids[labels == label].min() for label in np.unique(labels)
    ] == np.unique(labels).tolist()

    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    assert len(centroids) == 4
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    )
    unexplained_variance_ratio = (distances**2).sum() / (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert unexplained_variance_ratio <= 0.6


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rows = (
        [trip("2023-01-02 08:00", 1)] * 20
        + [trip("2023-01-03 08:30", 2)] * 30
        + [trip("2023-01-02 22:00", 3)] * 20
    )
    edge_cases = [trip(zone=4)] * 19 + [trip(None, 4), trip(zone=None)] * 20
    assert collect_sorted_rows(
        cluster_zones(create_trips_df(spark, rows + edge_cases))
    ) == [(1, 20, 1, 0.0), (2, 30, 1, 0.0), (3, 20, 3, 0.0)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(1)
    normal_rows = []
    for _ in range(1000):
        miles = rng.uniform(2, 4)
        normal_rows.append(
            make_ride(
                miles,
                4 * miles * rng.uniform(0.9, 1.1),
                5 * miles * rng.uniform(0.9, 1.1),
            )
        )
    anomalies = {
        7: ("bill", make_ride(2, 8, 20)),
        8: ("duration", make_ride(4, 8, 20)),
        9: ("distance", make_ride(9, 36, 45)),
        10: ("bill", make_ride(3, 12, -15)),
        11: ("bill", make_ride(3, 12, NAN)),
        12: ("route", make_ride(3, 12, 15, dropoff_zone_id=None)),
    }
    rows = normal_rows + [
        row | {"vendor_id": vendor_id} for vendor_id, (_, row) in anomalies.items()
    ]
    scored = (
        score_unusual_trips(create_trips_df(spark, rows))
        .orderBy(F.desc("score"))
        .collect()
    )
    assert len(scored) == len(rows)
    expected_reasons = {
        vendor_id: reason for vendor_id, (reason, _) in anomalies.items()
    }
    assert {
        row.vendor_id: row.reason for row in scored[: len(anomalies)]
    } == expected_reasons


def test_missing_passenger_counts_are_imputed_from_similar_trips(spark):
    known = [
        trip(zone=1, passenger_count=1.0),
        trip(zone=None, passenger_count=4.0),
    ] * 500
    missing = [trip(zone=zone, passenger_count=None) for zone in (1, None, 3)] + [
        trip(None, 4, passenger_count=NAN)
    ]
    imputed_df = impute_passenger_counts(
        create_trips_df(spark, known + missing), prior_trips=10
    )
    estimates = collect_sorted_rows(
        imputed_df.where("is_estimated"), "pickup_zone_id", "passengers"
    )
    assert [estimate for _, estimate in estimates] == pytest.approx(
        [1, 2.5, 2.5, 4], abs=0.05
    )
    assert collect_sorted_rows(sum_weekly_passengers(imputed_df))[0][
        1:
    ] == pytest.approx((1003, 3, 2500, 7.5, 2507.5))


def test_imputation_uses_trip_weighted_mean_for_unseen_zone(spark):
    rows = [trip(zone=zone) for zone in range(50)] * 10 + [
        trip(zone=99, passenger_count=6.0)
    ] * 5000
    imputed_df = impute_passenger_counts(
        create_trips_df(spark, [*rows, trip(zone=77, passenger_count=None)]),
        prior_trips=10,
    )
    assert imputed_df.where("is_estimated").first().passengers == pytest.approx(
        (500 + 6 * 5000) / 5500
    )


def test_imputation_recovers_total_of_masked_passenger_counts(spark):
    trips_df = (
        RawTables(spark, data_dir("sf0.1")).trips().dropna(subset=["passenger_count"])
    )
    masked = F.expr("if(second(pickup_datetime) < 6, NULL, passenger_count)")
    imputed_df = impute_passenger_counts(
        trips_df.withColumns(
            {"truth": F.col("passenger_count"), "passenger_count": masked}
        )
    )
    estimated, actual = (
        imputed_df.where("is_estimated")
        .agg(F.sum("passengers"), F.sum("truth"))
        .first()
    )
    assert estimated == pytest.approx(actual, rel=0.02)
