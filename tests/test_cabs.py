"""Test cab runs against hand-computed results and a sequential dispatch simulation."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    parse_datetime,
    data_dir,
    collect_sorted_rows,
    trip,
    create_trips_df,
)
from tripflow.analytics import cabs as chaining
from tripflow.analytics.cabs import MAX_WAIT, build_cab_runs
from tripflow.sources.raw_tables import RawTables

# DST starts on this night in the session time zone, skipping an hour.
BASE_TIME = parse_datetime("2023-03-12 01:00")
ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def at_minute(offset):
    return BASE_TIME + timedelta(minutes=offset)


def make_ride(start, end, origin, destination, **overrides):
    return trip(
        at_minute(start),
        origin,
        dropoff_datetime=at_minute(end),
        dropoff_zone_id=destination,
        **overrides,
    )


def simulate_dispatch(trips, max_wait=MAX_WAIT):
    rows = collect_sorted_rows(
        trips,
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_zone_id",
        "dropoff_zone_id",
    )
    cabs, cabs_by_zone = [], defaultdict(list)
    for row in sorted({row for row in rows if None not in row and row[0] < row[1]}):
        pickup, _, origin, destination = row
        cabs_by_zone[origin] = [
            cab for cab in cabs_by_zone[origin] if pickup - cab[-1][1] <= max_wait
        ]
        if available_cabs := [
            cab for cab in cabs_by_zone[origin] if cab[-1][1] <= pickup
        ]:
            cabs_by_zone[origin].remove(
                cab := min(available_cabs, key=lambda cab: (cab[-1][1], cab[-1]))
            )
        else:
            cabs.append(cab := [])
        cab.append(row)
        cabs_by_zone[destination].append(cab)
    idle_times = [
        sum(
            (next_ride[0] - prev_ride[1] for prev_ride, next_ride in zip(cab, cab[1:])),
            timedelta(),
        )
        for cab in cabs
    ]
    return [
        (*cab[0], len(cab), cab[-1][1], cab[-1][3], idle_time.total_seconds())
        for cab, idle_time in zip(cabs, idle_times)
    ]


@pytest.fixture
def small_batches(spark):
    spark.conf.set(ARROW_BATCH_ROWS_KEY, "37")
    yield
    spark.conf.unset(ARROW_BATCH_ROWS_KEY)


def test_assigns_longest_waiting_cab(spark):
    trips = [
        make_ride(0, 10, 7, 1),
        make_ride(2, 12, 8, 1),
        make_ride(1, 12, 9, 1),
        make_ride(40, 50, 1, 2),
        make_ride(40, 50, 1, 2, total_amount=-10.0),
        make_ride(41, 70, 1, 3),
        make_ride(42.5, 45, 1, 4),
        make_ride(50, 130, 2, 999),
        make_ride(70, 70, 3, 3),
        make_ride(70, 75, 3, None),
    ]
    assert collect_sorted_rows(build_cab_runs(create_trips_df(spark, trips))) == [
        (at_minute(0), at_minute(10), 7, 1, 3, at_minute(130), 999, 1800.0),
        (at_minute(1), at_minute(12), 9, 1, 2, at_minute(70), 3, 1740.0),
        (at_minute(2), at_minute(12), 8, 1, 1, at_minute(12), 1, 0.0),
        (at_minute(42.5), at_minute(45), 1, 4, 1, at_minute(45), 4, 0.0),
    ]


@pytest.mark.parametrize("wait_minutes", [0, 30])
def test_skewed_zones_with_ties_span_range_partitions_and_batches(
    spark, small_batches, wait_minutes
):
    rng = random.Random(wait_minutes)
    start_minutes = [
        rng.choice([100, rng.randrange(200), rng.randrange(1500)]) for _ in range(2500)
    ]
    zones = [1, 1, 1, 2, 3]
    rides = [
        make_ride(start, start + rng.randrange(-1, 60), *rng.choices(zones, k=2))
        for start in start_minutes
    ]
    trips = create_trips_df(spark, rides)
    max_wait = timedelta(minutes=wait_minutes)
    assert collect_sorted_rows(build_cab_runs(trips, max_wait)) == simulate_dispatch(
        trips, max_wait
    )


def test_run_length_is_unbounded(spark):
    trips = [make_ride(20 * i, 20 * i + 15, i % 3, (i + 1) % 3) for i in range(3000)]
    assert collect_sorted_rows(
        build_cab_runs(create_trips_df(spark, trips)), "num_rides", "idle_s"
    ) == [(3000, 2999 * 300.0)]


def test_only_runs_crossing_partition_boundaries_are_reshuffled(spark, monkeypatch):
    original_splice = chaining._splice
    shuffled_counts = []

    def splice_spy(segments, merge_round):
        shuffled_counts.append(segments.count())
        return original_splice(segments, merge_round)

    monkeypatch.setattr(chaining, "_splice", splice_spy)
    trips = [
        make_ride(20 * i, 20 * i + 15, zone, zone)
        for i in range(1000)
        for zone in (1, 2, 3)
    ]
    assert (
        collect_sorted_rows(build_cab_runs(create_trips_df(spark, trips)), "num_rides")
        == [(1000,)] * 3
    )
    assert 0 < sum(shuffled_counts) < len(trips) / 10


def test_runs_span_many_small_chunks(spark, small_batches, monkeypatch):
    monkeypatch.setattr(chaining, "_TRIPS_PER_RANGE", 100)
    monkeypatch.setattr(chaining, "_RIDES_PER_STRETCH", 7)
    rng = random.Random(1)
    start_minutes = [
        rng.choice([rng.randrange(300), rng.uniform(0, 300)]) for _ in range(1200)
    ]
    rides = [
        make_ride(
            start, start + rng.randrange(1, 20), *rng.choices([-1, 0, 2**31 - 1], k=2)
        )
        for start in start_minutes
    ]
    outlier_trip = trip(
        "0001-01-02 00:00:00.000001",
        0,
        dropoff_datetime=at_minute(100),
        dropoff_zone_id=0,
    )
    trips = create_trips_df(spark, [*rides, outlier_trip])
    assert collect_sorted_rows(build_cab_runs(trips)) == simulate_dispatch(trips)


def test_published_trips_match_dispatch_simulation(spark):
    trips = RawTables(spark, data_dir("sf0.01")).trips()
    assert collect_sorted_rows(build_cab_runs(trips)) == simulate_dispatch(trips)


def test_rejects_negative_max_wait(spark):
    with pytest.raises(ValueError, match="negative"):
        build_cab_runs(create_trips_df(spark, []), timedelta(seconds=-1))
