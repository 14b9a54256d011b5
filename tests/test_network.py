"""Test graph algorithms against dense matrix reference implementations."""

from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    parse_datetime,
    connect_duckdb,
    data_dir,
    collect_sorted_rows,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.analytics.districts import detect_service_districts
from tripflow.analytics.network import (
    find_catchments,
    compute_zone_pagerank,
    compute_shortest_travel_times,
)
from tripflow.analytics.routes import count_trips_by_route
from tripflow.operators.zones import deduplicate_zones
from tripflow.queries.catalog import expected_sql
from tripflow.sources.raw_tables import RawTables


@pytest.fixture(scope="module")
def published(spark):
    return RawTables(spark, data_dir("sf0.01"))


def rides(spark, routes):
    start = parse_datetime("2023-01-02")
    rows = [
        trip(
            start,
            origin,
            dropoff_zone_id=destination,
            dropoff_datetime=start + timedelta(seconds=seconds),
        )
        for origin, destination, seconds in routes
    ]
    return create_trips_df(spark, rows)


def build_weight_matrix(trips_df, zone_ids):
    weights = np.zeros((len(zone_ids), len(zone_ids)))
    for origin, destination, count in count_trips_by_route(trips_df).collect():
        if origin in zone_ids and destination in zone_ids:
            weights[zone_ids.index(origin), zone_ids.index(destination)] = count
    return weights


@pytest.mark.parametrize(
    "routes",
    [None, [(1, 2), (2, 1), (3, 1), (3, 3), (3, -4), (3, -4), (5, None), (7, 8)]],
)
def test_pagerank_matches_stationary_distribution(spark, published, routes):
    trips_df = (
        published.trips()
        if routes is None
        else rides(spark, [(*route, 60) for route in routes])
    )
    zone_ids, scores, trips_out, trips_in = zip(
        *collect_sorted_rows(compute_zone_pagerank(trips_df)), strict=True
    )
    weights = build_weight_matrix(trips_df, zone_ids)
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    exact = np.linalg.solve(
        np.eye(len(zone_ids)) - 0.85 * transition_matrix.T, np.ones(len(zone_ids))
    )
    assert np.abs(scores - exact / exact.sum()).sum() < 1e-8
    assert (list(trips_out), list(trips_in)) == (
        weights.sum(axis=1).tolist(),
        weights.sum(axis=0).tolist(),
    )


def test_catchments_follow_long_chains_into_long_cycles(spark):
    cycle = [(100 + step, 100 + (step + 1) % 21, 60) for step in range(21)]
    chain = [(zone, zone + 1, 60) for zone in range(30, 100)]
    result = collect_sorted_rows(
        find_catchments(
            rides(spark, [*cycle, *chain, (1, 3, 60), (1, 2, 60), (4, 4, 60)])
        )
    )
    assert result[:3] == [(1, 2, 2, 1, 2), (2, None, 2, 0, 2), (3, None, 3, 0, 1)]
    assert [row[2:] for row in result[3:]] == [
        (100, max(100 - zone, 0), 91) for zone in range(30, 121)
    ]


def test_travel_times_break_ties_by_fewest_legs_and_ignore_low_volume_routes(spark):
    legs = [(1, 2, 0.1), (2, 3, 0.2), (1, 3, 0.3), (3, 4, 1), (1, 4, 9)] * 3 + [
        (4, 1, 1)
    ] * 2
    travel_times_df = compute_shortest_travel_times(rides(spark, legs)).filter(
        "from_zone_id IN (1, 4)"
    )
    assert collect_sorted_rows(travel_times_df) == [
        (1, 2, 0.1, 1, 0.1),
        (1, 3, 0.3, 1, 0.3),
        (1, 4, 1.3, 2, 9.0),
    ]


def test_travel_times_match_floyd_warshall(published):
    routes = connect_duckdb(published.folder).sql(
        expected_sql("route_duration_percentiles")
    )
    legs = routes.filter(
        "num_trips >= 3 AND pickup_zone_id <> dropoff_zone_id"
    ).fetchall()
    zone_ids = sorted({zone for leg in legs for zone in leg[:2]})
    # Durations are whole seconds here, so the leg count can be encoded in the low-order digits of the cost.
    cost = np.full((len(zone_ids), len(zone_ids)), np.inf)
    for origin, destination, _, median, *_ in legs:
        cost[zone_ids.index(origin), zone_ids.index(destination)] = 1000 * median + 1
    for via in range(len(zone_ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    expected = [
        (zone_ids[a], zone_ids[b], *divmod(cost[a, b], 1000))
        for a, b in np.argwhere(np.isfinite(cost))
        if a != b
    ]
    assert (
        collect_sorted_rows(
            compute_shortest_travel_times(published.trips()).drop("direct_s")
        )
        == expected
    )


def build_modularity_matrix(trips_df, zone_ids):
    weights = build_weight_matrix(trips_df, zone_ids) * (1 - np.eye(len(zone_ids)))
    normalized_weights = (weights + weights.T) / (2 * weights.sum())
    return normalized_weights - np.outer(
        normalized_weights.sum(axis=1), normalized_weights.sum(axis=1)
    )


def build_membership_matrix(labels):
    return (np.array(labels)[:, None] == np.unique(labels)).astype(float)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_district_modularity_is_locally_optimal_and_no_worse_than_boroughs(
    spark, scale
):
    raw = RawTables(spark, data_dir(scale))
    zone_ids, _, labels, reported_modularity = zip(
        *collect_sorted_rows(detect_service_districts(raw.trips(), raw.zones())),
        strict=True
    )
    modularity_matrix = build_modularity_matrix(raw.trips(), zone_ids)
    membership = build_membership_matrix(labels)
    community_matrix = membership.T @ modularity_matrix @ membership
    assert reported_modularity == pytest.approx(
        [community_matrix.trace()] * len(zone_ids), abs=1e-9
    )
    assert all(zone_ids[labels.index(label)] == label for label in labels)

    affinities = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ membership
    assert (
        2 * (affinities - (affinities * membership).sum(axis=1, keepdims=True)).max()
        <= 0.001
    )
    assert 2 * (community_matrix - np.diag(community_matrix.diagonal())).max() <= 0.001
    borough_by_zone = dict(
        deduplicate_zones(raw.zones()).select("zone_id", "borough").collect()
    )
    borough_membership = build_membership_matrix(
        [str(borough_by_zone.get(zone)) for zone in zone_ids]
    )
    assert (
        community_matrix.trace()
        >= (borough_membership.T @ modularity_matrix @ borough_membership).trace()
    )


@pytest.mark.parametrize("boroughs", ["ababab", "aaaaaa", "abcdef"])
def test_districts_separate_two_cliques_regardless_of_boroughs(spark, boroughs):
    clique_routes = [
        (a, b, 60) for clique in ((0, 1, 2), (3, 4, 5)) for a in clique for b in clique
    ] * 3
    zones_df = create_zones_df(
        spark, [(zone, "Z", borough, None) for zone, borough in enumerate(boroughs)]
    )
    districts_df = detect_service_districts(
        rides(spark, [*clique_routes, (2, 3, 60), (9, None, 60)]), zones_df
    )
    assert collect_sorted_rows(districts_df, "zone_id", "community") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 3),
        (5, 3),
    ]
