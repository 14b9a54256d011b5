"""Tests for trends, quality checks, timelines and staleness, using inputs small enough to verify by hand."""

import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    parse_datetime,
    collect_sorted_rows,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.analytics import bills, quality, staleness, timelines, trends
from tripflow.operators.deliveries import Reload
from tripflow.periods import Calendar
from tripflow.plans.curated import store_bills_for_review
from tripflow.schemas import (
    BIGINT,
    PARTITION_RUNS,
    RAW_TRIPS,
    STRING,
    TIMESTAMP_NTZ,
    schema_of,
)
from tripflow.session import create_small_dataframe

THREE_WEEKS = Calendar(date(2023, 1, 1), date(2023, 1, 22))


@pytest.fixture(scope="module")
def zones(spark):
    return create_zones_df(
        spark,
        [
            (1, "A", "Bronx", None),
            (2, "B", "Queens", None),
            (2, "B again", "Bronx", None),
        ],
    )


@pytest.fixture(scope="module")
def trips(spark):
    return lambda *rows: create_trips_df(spark, list(rows))


def make_ride(pickup, dropoff, start=1, end=2, **overrides):
    """Build a trip on Monday 2023-01-02 with the given pickup and dropoff times."""
    dropoff_datetime = parse_datetime(f"2023-01-02 {dropoff}")
    return trip(
        f"2023-01-02 {pickup}",
        start,
        dropoff_datetime=dropoff_datetime,
        dropoff_zone_id=end,
        **overrides,
    )


@pytest.fixture(params=[1, 8], ids=["no task crowded", "some tasks crowded"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    return session


def generate_edge_case_trips():
    """Generate trips near day and calendar boundaries, with nulls, ties, fractional seconds and many duplicates."""
    rng = random.Random(3)
    midnights = [parse_datetime(f"2023-01-{day:02}") for day in (1, 2, 3, 9, 21, 22)]
    offsets = [-7200, -300, -1e-6, 0, 1e-6, 300, 300.000001, 3600, 21_600]
    timestamps = [
        midnight + timedelta(seconds=offset)
        for midnight in midnights
        for offset in offsets
    ]
    timestamps += [
        None,
        parse_datetime("0001-01-01"),
        parse_datetime("9999-12-31 23:59:59.999998"),
        parse_datetime("9999-12-31 23:59:59.999999"),
    ]
    rows = []
    for _ in range(400):
        pickup, dropoff = rng.choices(timestamps, k=2)
        origin, destination = rng.choices([1, 2, -3, None], weights=[30, 6, 1, 2], k=2)
        rows += [
            trip(pickup, origin, dropoff_datetime=dropoff, dropoff_zone_id=destination)
        ] * rng.choice([1, 1, 2])
    return rows + [make_ride("00:00", "00:00", end=1)] * 200


def test_borough_week_trend(trips, zones):
    trips_df = trips(
        trip("2023-01-01"),
        trip("2023-01-02"),
        trip("2023-01-08 23:59"),
        *[trip("2023-01-16")] * 4,
    )
    assert collect_sorted_rows(
        trends.compute_borough_week_trend(trips_df, zones, THREE_WEEKS)
        .filter("borough = 'Bronx'")
        .drop("borough")
    ) == [
        (parse_datetime("2023-01-03"), 2, None, None, 2.0, 2),
        (parse_datetime("2023-01-10"), 0, -2, -1.0, 1.0, 2),
        (parse_datetime("2023-01-17"), 4, 4, None, 2.0, 6),
    ]


def test_daily_demand_anomalies(trips, zones):
    monday_trips_df = trips(
        trip("2023-01-02"), *[trip("2023-01-09")] * 3, *[trip("2023-01-16")] * 6
    )
    scored_rows = collect_sorted_rows(
        trends.score_daily_demand_anomalies(
            monday_trips_df, zones, THREE_WEEKS, 2
        ).filter("borough = 'Bronx'")
    )
    assert len(scored_rows) == 7 and scored_rows[0] == (
        "Bronx",
        date(2023, 1, 15),
        0,
        0.0,
        0.0,
        None,
    )
    assert scored_rows[1][2:] == pytest.approx((6, 2, 2**0.5, 4 / 2**0.5))


def test_month_borough_zone_rollup(trips, zones):
    rollup_df = trends.rollup_by_month_borough_zone(
        trips(trip(zone=2), trip(zone=2), trip(zone=None)), zones
    )
    assert collect_sorted_rows(
        rollup_df,
        "level",
        "pickup_month",
        "borough",
        "zone_id",
        "num_trips",
        "total_amount",
    ) == [
        ("all", None, None, None, 3, 30),
        ("borough", "2023-01", "Queens", None, 2, 20),
        ("borough", "2023-01", None, None, 1, 10),
        ("month", "2023-01", None, None, 3, 30),
        ("zone", "2023-01", "Queens", 2, 2, 20),
        ("zone", "2023-01", None, None, 1, 10),
    ]


def test_top_zones_by_week(trips, zones):
    pickup_zones_by_week = {
        "2023-01-02": [1, 2, 99, 99],
        "2023-01-09": [2, 2, 2, 1],
        "2023-01-23": [2],
    }
    trips_df = trips(
        *(
            trip(day, zone_id)
            for day, zone_ids in pickup_zones_by_week.items()
            for zone_id in zone_ids
        )
    )
    assert collect_sorted_rows(
        trends.rank_top_zones_by_week(trips_df, zones, places=1)
    ) == [
        (parse_datetime("2023-01-03"), 1, 1, "A", 1, 0.5, None),
        (parse_datetime("2023-01-10"), 1, 2, "B", 3, 0.75, 2),
        (parse_datetime("2023-01-24"), 1, 2, "B", 1, 1.0, None),
    ]


def test_zone_year_over_year(trips):
    days = [
        "2022-01-05",
        "2023-01-05",
        "2023-01-06",
        "2023-04-01",
        *["2024-01-31"] * 3,
        "2024-02-29",
    ]
    comparison_df = trends.compare_zones_year_over_year(
        trips(*map(trip, days)), 2024, [1, 2]
    )
    assert collect_sorted_rows(comparison_df) == [
        (1, 1, 2, 3, 20, 30, 0.5),
        (1, 2, 0, 1, None, 10, None),
    ]


def test_vendor_payment_mix(trips):
    trips_df = trips(
        trip(),
        trip(total_amount=20.0),
        trip(total_amount=NAN),
        trip(payment_type=None),
        trip(vendor_id=2),
    )
    assert collect_sorted_rows(
        trends.compute_vendor_payment_mix(trips_df).drop("pickup_month", "rate_code_id")
    ) == [
        (1, 1, 3, 30, 15, 0.75),
        (1, None, 1, 10, 10, 0.25),
        (2, 1, 1, 10, 10, 1.0),
    ]


def test_borough_speed_profile(trips, zones):
    trips_df = trips(
        make_ride("08:00", "08:10"),
        make_ride("08:30", "08:50", trip_distance=5.0),
        make_ride("08:00", "08:00:59"),
    )
    assert collect_sorted_rows(
        trends.compute_borough_speed_profile(trips_df, zones)
    ) == [("Bronx", 8, 1, 2, 12.0, 15.0)]


def test_column_profile(trips):
    trips_df = trips(
        *(trip(total_amount=amount) for amount in (-2.0, 4.0, 4.0, None, NAN))
    )
    profile_df = quality.profile_columns(trips_df, "partition_date", ["total_amount"])
    assert collect_sorted_rows(profile_df) == [
        ("2023-01", "total_amount", 5, 1, 2, 1, -2, 4, 2)
    ]


def test_quality_status_reports_first_failed_check(trips, zones):
    cases = {
        "no_time": trip(None, 99),
        "reversed": make_ride("09:00", "08:00", partition_date="2023-02"),
        "other_month": trip("2023-02-01", 99),
        "unknown_zone": trip(dropoff_zone_id=None, total_amount=-1.0),
        "bad_measure": trip(trip_distance=NAN),
        "clean": trip(total_amount=0.0),
    }
    trips_df = trips(*(row | {"vendor_id": i} for i, row in enumerate(cases.values())))
    assert collect_sorted_rows(
        quality.with_quality_status(trips_df, zones), "vendor_id", "verdict"
    ) == list(enumerate(cases))


def test_timeliness_by_month(trips):
    trips_df = trips(
        *map(trip, ["2022-12-31", "2023-01-01", "2023-01-02", "2023-02-01", None])
    )
    assert collect_sorted_rows(
        quality.summarize_timeliness_by_month(trips_df).drop("file_month")
    ) == [
        ("2022-12", 1, 0.2, "late", 1),
        ("2023-01", 2, 0.4, "on_time", 1),
        ("2023-02", 1, 0.2, "early", 0),
        (None, 1, 0.2, "unknown", 1),
    ]


def test_duplicate_trips(trips):
    trips_df = trips(
        trip(zone=None),
        trip(zone=None),
        trip(zone=None, partition_date="2023-03"),
        trip(),
    )
    columns = ["pickup_zone_id", "num_copies", "num_files", "first_month", "last_month"]
    duplicates = collect_sorted_rows(quality.find_duplicate_trips(trips_df), *columns)
    assert duplicates == [(None, 3, 2, "2023-01", "2023-03")]


def test_match_refunds(trips):
    amounts_by_zone = {1: [10, -10, -10, 7], 2: [-5, 6, NAN], None: [3, 3, -3, 0]}
    trips_df = trips(
        *(
            trip(zone=zone, total_amount=float(amount))
            for zone, amounts in amounts_by_zone.items()
            for amount in amounts
        )
    )
    columns = [
        "pickup_zone_id",
        "amount",
        "num_refunds",
        "num_charges",
        "num_matched",
        "open_refunds",
    ]
    expected = [(1, 10, 2, 1, 1, 1), (2, 5, 1, 0, 0, 1), (None, 3, 1, 2, 1, 0)]
    assert collect_sorted_rows(quality.match_refunds(trips_df), *columns) == expected


def test_unknown_zone_ids(trips, zones):
    trips_df = trips(
        trip(zone=9),
        trip(zone=9, partition_date="2023-04"),
        trip(dropoff_zone_id=None),
        trip(),
    )
    assert collect_sorted_rows(quality.find_unknown_zone_ids(trips_df, zones)) == [
        ("dropoff", None, 1, 0.25, "2023-01", "2023-01"),
        ("pickup", 9, 2, 0.5, "2023-01", "2023-04"),
    ]


def test_bills_are_itemized_or_stored_for_review(spark, zones, tmp_path):
    bill_values = [
        (1, 10, 2, 13),
        (1, 30, 2, 33.004),
        (2, 5, 0, 6),
        (1, -5, 0, -4),
        (1, 10, 2, 13.01),
        (1, 10, NAN, 13),
    ]
    columns = ["payment_type", "fare_amount", "tip_amount", "total_amount"]
    defaults = {
        "file_month": "2023-01",
        "pulocationid": 2,
        "extra": 1.0,
        "tolls_amount": 0.0,
    }
    rows = [
        defaults | dict(zip(columns, (payment_type, *map(float, amounts))))
        for payment_type, *amounts in bill_values
    ]
    raw_trips_df = spark.createDataFrame(
        [*rows, defaults | {"pulocationid": 9}], RAW_TRIPS
    )
    assert collect_sorted_rows(
        bills.aggregate_revenue_by_item(raw_trips_df, zones).drop("file_month")
    ) == [
        ("Queens", 4, 1, 1, 40, 4, 4, 0, 0.1),
        (None, 0, 0, 1, None, None, None, None, None),
    ]
    review_df = store_bills_for_review(raw_trips_df, str(tmp_path)).read()
    expected = [(13, "incomplete"), (13.01, "unbalanced"), (None, "incomplete")]
    assert collect_sorted_rows(review_df, "total_amount", "verdict") == expected


def test_vendor_feed_gaps(trips):
    trips_df = trips(
        *(
            trip(f"2023-01-02 {time}")
            for time in ("05:00", "05:00", "05:10", "07:10", "07:40", "07:45")
        )
    )
    assert collect_sorted_rows(
        timelines.find_vendor_feed_gaps(trips_df, places=2),
        "place",
        "gap_start",
        "gap_seconds",
    ) == [
        (1, parse_datetime("2023-01-02 05:10"), 7200),
        (2, parse_datetime("2023-01-02 07:10"), 1800),
    ]


def test_peak_concurrent_trips(trips):
    overnight_trip = trip(
        "2023-01-01 23:00", dropoff_datetime=parse_datetime("2023-01-02 01:00")
    )
    intervals = [
        ("08:00", "09:00"),
        ("09:00", "10:00"),
        ("09:30", "09:40"),
        ("09:35", "09:35"),
    ]
    trips_df = trips(overnight_trip, *(make_ride(*interval) for interval in intervals))
    assert collect_sorted_rows(
        timelines.compute_peak_concurrent_trips(
            trips_df, Calendar(date(2023, 1, 1), date(2023, 1, 4))
        )
    ) == [
        (date(2023, 1, 1), 0, 1, parse_datetime("2023-01-01 23:00")),
        (date(2023, 1, 2), 1, 2, parse_datetime("2023-01-02 09:30")),
        (date(2023, 1, 3), 0, 0, parse_datetime("2023-01-03")),
    ]


def test_next_pickup_wait(trips):
    arrivals = [make_ride("07:00", time) for time in ("08:10", "08:40", "11:00")]
    departures = [
        make_ride(time, "23:00", start=2, end=None) for time in ("08:20", "10:40")
    ]
    waits_df = timelines.next_pickup_wait(trips(*arrivals, *departures))
    assert collect_sorted_rows(waits_df) == [
        (2, 8, 2, 2, (600 + 7200) / 2, 7200),
        (2, 11, 1, 0, None, None),
    ]


def test_next_pickup_wait_matches_brute_force(session):
    rows = generate_edge_case_trips()
    start = parse_datetime("2023-01-01")
    end = parse_datetime("2023-01-22")
    pickups = {
        (row["pickup_zone_id"], row["pickup_datetime"])
        for row in rows
        if row["pickup_datetime"]
    }
    waits_by_zone_hour = defaultdict(list)
    for zone, dropoff in (
        (row["dropoff_zone_id"], row["dropoff_datetime"]) for row in rows
    ):
        if zone and dropoff and start <= dropoff < end:
            later_pickups = [
                time
                for pickup_zone, time in pickups
                if pickup_zone == zone and dropoff < time < end
            ]
            waits_by_zone_hour[zone, dropoff.hour].append(
                (min(later_pickups) - dropoff).total_seconds()
                if later_pickups
                else None
            )
    expected = []
    for key, waits in sorted(waits_by_zone_hour.items()):
        matched_waits = [wait for wait in waits if wait]
        expected_row = (
            *key,
            len(waits),
            len(matched_waits),
            fmean(matched_waits) if matched_waits else None,
            max(matched_waits, default=None),
        )
        expected.append(pytest.approx(expected_row, abs=1e-8))
    assert (
        collect_sorted_rows(
            timelines.next_pickup_wait(create_trips_df(session, rows), THREE_WEEKS)
        )
        == expected
    )
    assert (
        collect_sorted_rows(timelines.next_pickup_wait(create_trips_df(session, [])))
        == []
    )


def test_poolable_trips(trips):
    rides = [
        make_ride(time, "07:00") for time in ("05:58", "05:58", "06:03", "06:08:01")
    ] + [make_ride("06:03", "07:00", end=3)]
    assert collect_sorted_rows(timelines.poolable_trips(trips(*rides))) == [
        (1, 5, 1, 1, 1, 1.0),
        (1, 6, 3, 1, 1, 1 / 3),
    ]


@pytest.mark.parametrize("reach", [0, 300, 30_000])
def test_poolable_trips_match_brute_force(session, reach):
    rows = generate_edge_case_trips()
    key_columns = (
        "pickup_zone_id",
        "dropoff_zone_id",
        "pickup_datetime",
        "dropoff_datetime",
    )
    rides = [
        ride
        for ride in {tuple(row[name] for name in key_columns) for row in rows}
        if None not in ride
    ]
    partner_counts = defaultdict(list)
    for origin, destination, pickup, _ in rides:
        num_in_window = sum(
            other[:2] == (origin, destination)
            and abs(other[2] - pickup) <= timedelta(seconds=reach)
            for other in rides
        )
        partner_counts[origin, pickup.hour].append(num_in_window - 1)
    expected = [
        (
            *key,
            len(counts),
            sum(map(bool, counts)),
            sum(counts),
            fmean(map(bool, counts)),
        )
        for key, counts in sorted(partner_counts.items())
    ]
    assert (
        collect_sorted_rows(
            timelines.poolable_trips(create_trips_df(session, rows), reach)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            timelines.poolable_trips(create_trips_df(session, []), reach)
        )
        == []
    )


def test_sliding_demand(trips, zones):
    windows_df = timelines.compute_sliding_demand(
        trips(make_ride("08:00", "09:00"), make_ride("08:44", "09:00"), trip(zone=9)),
        zones,
    )
    window_starts = ["07:15", "07:30", "07:45", "08:00", "08:15", "08:30"]
    expected = [
        (parse_datetime(f"2023-01-02 {start}"), count)
        for start, count in zip(window_starts, [1, 1, 2, 2, 1, 1])
    ]
    assert collect_sorted_rows(windows_df, "window_start", "num_trips") == expected


def test_thirty_minute_gap_ends_session(trips):
    trips_df = trips(
        *(
            trip(f"2023-01-02 {time}")
            for time in ("08:00", "08:29:59", "08:59:58", "09:29:58")
        )
    )
    assert collect_sorted_rows(
        timelines.merge_sessions(timelines.build_partial_sessions(trips_df)),
        "first_pickup",
        "num_trips",
    ) == [
        (parse_datetime("2023-01-02 08:00"), 3),
        (parse_datetime("2023-01-02 09:29:58"), 1),
    ]


def test_reports_become_stale_after_reload_or_zone_change(spark, trips, zones):
    request_rows = [
        (1, "Bronx", parse_datetime("2023-01-02"), parse_datetime("2023-01-03")),
        (2, "Bronx", parse_datetime("2023-01-03"), parse_datetime("2023-01-04")),
    ]
    requests_df = create_small_dataframe(
        spark,
        request_rows,
        schema_of(
            id=BIGINT, borough=STRING, start_time=TIMESTAMP_NTZ, end_time=TIMESTAMP_NTZ
        ),
    )
    stored_df = trips(trip("2023-01-02 08:00"), trip("2023-01-03 08:00", 2))
    shifted_reload = Reload(
        ["2023-01"], trips(trip("2023-01-02 09:00"), trip("2023-01-03 08:59", 2))
    )
    assert collect_sorted_rows(
        staleness.find_reports_changed_by_reload(
            requests_df, "id", stored_df, zones, shifted_reload
        )
    ) == [(1, 2, 1, 1)]
    deduplicated_zones_df = zones.filter(F.col("zone") != "B")
    assert collect_sorted_rows(
        staleness.find_reports_changed_by_zones(
            requests_df, "id", stored_df, zones, deduplicated_zones_df
        )
    ) == [(2, 1, 2, 1)]


def test_stale_week_keys(spark, trips):
    runs_df = create_small_dataframe(
        spark,
        [(1, "weekly", "2023-01-01", None), (2, "weekly", "2023-01-08", None)],
        PARTITION_RUNS,
    )
    stored_df = trips(trip("2023-01-02"), trip("2023-01-09"), trip("2023-01-16"))
    reload = Reload(
        ["2023-01"],
        trips(
            trip("2023-01-02", total_amount=11.0),
            trip("2023-01-08"),
            trip("2023-01-09"),
        ),
    )
    assert collect_sorted_rows(
        staleness.find_stale_week_keys(runs_df, stored_df, reload)
    ) == [("2023-01-01", 2, 1)]


def test_week_completeness(trips):
    trips_df = trips(
        *[trip("2023-01-30")] * 3,
        trip("2023-02-05", partition_date="2023-03"),
        trip(None),
    )
    assert collect_sorted_rows(staleness.compute_week_completeness(trips_df)) == [
        (parse_datetime("2023-01-31"), "2023-01", 3, 3, 0.75),
        (parse_datetime("2023-01-31"), "2023-03", 1, 4, 1.0),
    ]
