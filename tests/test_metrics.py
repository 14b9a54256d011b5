"""Tests for the core metrics against manually calculated results."""

import pytest

from tests.support import (
    SQUARE_WKT,
    parse_datetime,
    collect_sorted_rows,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.operators.demand import (
    build_demand_profile,
    pivot_weekdays,
    with_stack_offsets,
)
from tripflow.operators.metrics import weekly_totals, zone_counts


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "A", "Manhattan"), (4, "D", "Manhattan"), (5, "E", "Manhattan")]
    rows += [(3, "C", "Queens"), (3, "C2", "Queens")]
    return create_zones_df(
        spark, [(2, "B", "Manhattan", None), *((*row, SQUARE_WKT) for row in rows)]
    )


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        ("2023-01-01 23:59:59", 1, 1.0, 10.0),
        ("2023-01-02 00:00:00", 1, 2.0, 20.0),
        ("2023-01-08 23:59:59", 2, None, -5.0),
        ("2023-01-09 00:00:00", 3, None, 30.0),
        ("2023-01-03 08:15:00", 99, 1.0, 7.5),
        ("2023-01-03 08:30:00", None, 3.0, 12.5),
        ("2023-01-04 23:10:00", 5, 1.0, 15.0),
        ("2023-02-01 00:00:00", 1, 1.0, 9.0),
        ("2024-12-30 00:00:00", None, 1.0, 1.0),
    ]
    records = [
        trip(time, zone, passenger_count=passengers, total_amount=amount)
        for time, zone, passengers, amount in rows
    ]
    return create_trips_df(spark, records)


def test_zone_counts_exclude_zones_without_geometry_or_trips(trips, zones):
    assert collect_sorted_rows(zone_counts(trips, zones), "zone", "num_trips") == [
        ("A", 3),
        ("E", 1),
    ]


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        ("2022-12-25", [(parse_datetime("2022-12-27"), 1, 1.0, 1.0, 10.0, 52, 2022)]),
        ("2023-01-01", [(parse_datetime("2023-01-03"), 5, 7.0, 5.0, 50.0, 1, 2023)]),
        ("2023-01-04", [(parse_datetime("2023-01-10"), 1, None, 1.0, 30.0, 2, 2023)]),
        ("2023-01-15", []),
        ("2024-12-29", [(parse_datetime("2024-12-31"), 1, 1.0, 1.0, 1.0, 1, 2024)]),
    ],
)
def test_week_starts_on_monday_and_is_labelled_with_its_tuesday(trips, key, expected):
    assert collect_sorted_rows(weekly_totals(trips, [key])) == expected


@pytest.mark.parametrize(
    ("borough", "expected"),
    [
        (
            "Manhattan",
            [(0, 1, "Monday", 1), (23, 0, "Sunday", 2), (23, 3, "Wednesday", 1)],
        ),
        ("Queens", [(0, 1, "Monday", 2)]),
        ("Bronx", []),
    ],
)
def test_demand_profile_excludes_end_bound_and_fans_out_on_duplicate_zone_ids(
    trips, zones, borough, expected
):
    assert (
        collect_sorted_rows(
            build_demand_profile(trips, zones, borough, "2023-01-01", "2023-02-01")
        )
        == expected
    )


def test_weekday_pivot_and_stacked_bar_offsets(trips, zones):
    profile_df = build_demand_profile(
        trips, zones, "Manhattan", "2023-01-01", "2023-02-01"
    ).filter("hour_of_day = 23")
    assert collect_sorted_rows(pivot_weekdays(profile_df)) == [
        (23, 2, None, None, 1, None, None, None)
    ]
    segments = collect_sorted_rows(
        with_stack_offsets(profile_df), "day_of_week", "bar_bottom", "bar_top"
    )
    assert segments == [("Sunday", 0, 2), ("Wednesday", 2, 3)]
