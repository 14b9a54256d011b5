"""Approximate queries stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import connect_duckdb, data_dir
from tripflow.queries import insights
from tripflow.queries.catalog import expand_sql


@pytest.fixture(scope="module", params=["published", "awkward"])
def folder(request, tmp_path_factory):
    if request.param == "published":
        return data_dir("sf0.1")
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


def run_exact_query(folder, sql):
    return connect_duckdb(folder).sql(expand_sql(sql)).fetchall()


def test_distinct_routes(spark, folder):
    sql = """SELECT period, list((pickup_zone_id, dropoff_zone_id)) FROM ${described_trips}
             WHERE period IS NOT NULL AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY 1"""
    routes = dict(run_exact_query(folder, sql))
    estimates = insights.approx_distinct_routes(spark, folder).collect()
    assert {row.period: row.num_trips for row in estimates} == {
        period: len(rows) for period, rows in routes.items()
    }
    for row in estimates:
        trailing_routes = {
            route
            for weeks in range(4)
            for route in routes.get(row.period - timedelta(weeks=weeks), [])
        }
        assert row.routes_week == pytest.approx(
            len(set(routes[row.period])), rel=0.05, abs=2
        )
        assert row.routes_4_weeks == pytest.approx(
            len(trailing_routes), rel=0.05, abs=2
        )


def test_amount_quantiles(spark, folder):
    sql = """SELECT (measure, pulocationid), list(value ORDER BY value)
             FROM raw_trips UNPIVOT (value FOR measure IN (total_amount, trip_distance))
             WHERE isfinite(value) GROUP BY 1"""
    groups = dict(run_exact_query(folder, sql))
    estimates = insights.approx_amount_quantiles(spark, folder).collect()
    assert {row[:2]: row.num_values for row in estimates} == {
        key: len(values) for key, values in groups.items()
    }
    for measure, zone, num_values, *quantiles in estimates:
        values = groups[measure, zone]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(math.floor((probability - 0.005) * num_values), 1)
            high = math.ceil((probability + 0.005) * num_values)
            assert values[low - 1] <= estimate <= values[high - 1]


def test_sampled_demand_profile(spark, folder):
    sql = "SELECT (borough, hour_of_day, day_of_week_num), count(*) FROM ${described_trips} GROUP BY 1"
    counts = dict(run_exact_query(folder, sql))
    exact_totals = Counter()
    estimated_totals = Counter()
    cells = insights.approx_demand_profile(spark, folder).collect()
    assert len({cell[:3] for cell in cells}) == len(cells) == 840
    for cell in cells:
        assert (
            cell.approx_trips == 10 * cell.sampled_trips <= 10 * counts.get(cell[:3], 0)
        )
        for group in (cell[:3], cell.borough, cell.hour_of_day, "all"):
            exact_totals[group] += counts.get(cell[:3], 0)
            estimated_totals[group] += cell.approx_trips
    assert all(
        abs(estimated_totals[group] - count) <= 18 * math.sqrt(count) + 40
        for group, count in exact_totals.items()
    )
