"""Graph analytics with zones as nodes and routes as edges.

Trips are scanned only to build the route table, whose size is independent of trip volume. The iterative
algorithms join on that table until convergence and checkpoint their intermediate results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.analytics.routes import (
    count_trips_by_route,
    compute_route_duration_percentiles,
)
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.metrics import sum_columns
from tripflow.session import materialize, materialize_with_stats

# Virtual node that routes all PageRank teleports. Its id is outside the range of zone ids.
_TELEPORT_NODE_ID = -(2**62)
_ITERATIONS_PER_CHECK = 10
_ROWS_PER_PARTITION = 100_000
_MICROS_PER_SECOND = 1_000_000
_ZONE_PAIR_COLUMNS = ["from_zone_id", "to_zone_id"]


def filter_interzone_trips(trips: DataFrame) -> DataFrame:
    """Return trips whose pickup and dropoff zones are non-null and different."""
    return trips.filter(F.col("pickup_zone_id") != F.col("dropoff_zone_id"))


def compact(graph: DataFrame) -> DataFrame:
    """Materialize a zone or route table and coalesce it based on its row count.

    Task and shuffle overhead is incurred on every iteration and dominates the runtime for a single city.
    """
    graph = materialize_with_stats(graph)
    return graph.coalesce(_choose_num_partitions(graph))


def _choose_num_partitions(graph: DataFrame) -> int:
    return graph.count() // _ROWS_PER_PARTITION + 1


def compute_zone_traffic(routes: DataFrame) -> DataFrame:
    """Aggregate route counts into ``trips_out`` and ``trips_in`` for each origin or destination ``zone_id``."""
    outgoing = routes.select(F.col("pickup_zone_id"), "num_trips", F.lit(0))
    incoming = routes.select(F.col("dropoff_zone_id"), F.lit(0), "num_trips")
    endpoints = outgoing.union(incoming).toDF("zone_id", "trips_out", "trips_in")
    return endpoints.groupBy("zone_id").agg(*sum_columns("trips_out", "trips_in"))


def compute_zone_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank of each zone, with routes weighted by trip count.

    Teleports go through one virtual node instead of linking every pair of zones, so an iteration is one join and
    one aggregation. Dropping that node and renormalizing gives the standard scores. Iteration stops once the
    L1 error over all nodes is within ``tolerance``.
    """
    routes = materialize(count_trips_by_route(trips))
    zones = materialize(compute_zone_traffic(routes))
    teleport_node = F.lit(_TELEPORT_NODE_ID)
    teleport_prob = F.lit(1 - damping)
    origin_share = F.col("num_trips") / F.sum("num_trips").over(
        Window.partitionBy("pickup_zone_id")
    )
    transitions = materialize(
        routes.select("pickup_zone_id", "dropoff_zone_id", damping * origin_share)
        .union(
            zones.select(
                "zone_id",
                teleport_node,
                F.when(F.col("trips_out") > 0, teleport_prob).otherwise(1.0),
            )
        )
        .union(
            zones.select(
                teleport_node, "zone_id", F.lit(damping / max(zones.count(), 1))
            )
        )
        .union(zones.limit(1).select(teleport_node, teleport_node, teleport_prob))
        .toDF("node", "target", "chance")
    )
    ranks = transitions.filter(F.col("node") == teleport_node).selectExpr(
        "target AS node", "chance AS share"
    )
    num_partitions = _choose_num_partitions(transitions)
    transitions = broadcast_if_small(transitions)

    # Each iteration scales the error by at most the damping factor, so the latest delta bounds the remaining error.
    contraction = damping**_ITERATIONS_PER_CHECK
    target_node = F.expr("target AS node")
    incoming_rank = F.expr("sum(chance * share) AS share")
    delta = 2.0
    while delta * contraction / (1 - contraction) > tolerance:
        prev_ranks = ranks = ranks.coalesce(num_partitions)
        for _ in range(_ITERATIONS_PER_CHECK):
            ranks = (
                ranks.join(transitions, "node").groupBy(target_node).agg(incoming_rank)
            )
        ranks = materialize(ranks)
        compared = ranks.join(prev_ranks.toDF("node", "before"), "node")
        delta = compared.selectExpr("sum(abs(share - before))").first()[0] or 0.0

    scored = zones.join(ranks, F.col("zone_id") == F.col("node"))
    (total_zone_rank,) = (
        ranks.filter(F.col("node") != teleport_node).agg(F.sum("share")).first()
    )
    return scored.select(
        "zone_id",
        (F.col("share") / total_zone_rank).alias("score"),
        "trips_out",
        "trips_in",
    )


def find_catchments(trips: DataFrame) -> DataFrame:
    """Return each zone's most frequent destination and the hub reached by following those destinations.

    A hub is a cycle or a sink zone, identified by its lowest zone id. Pointer doubling resolves a path of
    n zones in about log2(n) iterations.
    """
    routes = compact(count_trips_by_route(filter_interzone_trips(trips)))
    top_dropoff = F.min(F.struct(-F.col("num_trips"), "dropoff_zone_id"))[
        "dropoff_zone_id"
    ].alias("next_zone_id")
    top_destinations = routes.groupBy(F.col("pickup_zone_id").alias("zone_id")).agg(
        top_dropoff
    )
    edges = compact(
        compute_zone_traffic(routes)
        .select("zone_id")
        .join(top_destinations, "zone_id", "left")
    )
    successor = F.coalesce("next_zone_id", "zone_id")

    # At convergence every pointer is inside a hub, and each hub member holds the minimum id of its whole cycle.
    pointers = edges.select(
        "zone_id", successor.alias("ahead"), F.col("zone_id").alias("value")
    )
    converged = _run_pointer_doubling(pointers, "least(value, further_value)")
    hubs = converged.join(
        converged.select(F.col("ahead").alias("zone_id")), "zone_id", "left_semi"
    )
    hubs = materialize_with_stats(
        hubs.select(
            F.col("zone_id").alias("member"), F.col("value").alias("hub_zone_id")
        )
    )

    not_in_hub = F.col("member").isNull()
    hub_pointers = edges.join(hubs, F.col("zone_id") == F.col("member"), "left").select(
        "zone_id",
        F.when(not_in_hub, successor).otherwise(F.col("zone_id")).alias("ahead"),
        not_in_hub.cast("int").alias("value"),
    )
    return (
        _run_pointer_doubling(hub_pointers, "value + further_value")
        .join(hubs, F.col("ahead") == F.col("member"))
        .join(edges, "zone_id")
        .select("zone_id", "next_zone_id", "hub_zone_id", F.col("value").alias("hops"))
        .withColumn(
            "catchment_size", F.count("*").over(Window.partitionBy("hub_zone_id"))
        )
    )


def _run_pointer_doubling(pointers: DataFrame, combine_expr: str) -> DataFrame:
    """Run pointer doubling on ``zone_id``, ``ahead`` and ``value`` until the target count and value sum converge."""
    summary = None
    while True:
        successors = pointers.toDF("ahead", "further_ahead", "further_value")
        doubled = pointers.join(successors, "ahead").selectExpr(
            "zone_id", "further_ahead", combine_expr
        )
        pointers = materialize_with_stats(doubled.toDF(*pointers.columns))
        prev_summary = summary
        summary = pointers.selectExpr("count(DISTINCT ahead)", "sum(value)").first()
        if summary == prev_summary:
            return pointers


def compute_shortest_travel_times(
    trips: DataFrame, min_leg_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest paths between zones, weighting each leg by its route's median duration.

    Iteration k extends only the paths improved in iteration k - 1, so ties resolve to the fewest legs. Durations
    are summed as integer microseconds so that ties compare exactly.
    """
    medians = compute_route_duration_percentiles(
        filter_interzone_trips(trips), median_s=50
    ).filter(F.col("num_trips") >= min_leg_trips)
    leg_micros = F.rint(F.col("median_s") * _MICROS_PER_SECOND).cast("bigint")
    legs = materialize(
        medians.select("pickup_zone_id", "dropoff_zone_id", leg_micros).toDF(
            *_ZONE_PAIR_COLUMNS, "time"
        )
    )
    shortest_paths = legs.selectExpr("*", "time AS direct", "1 AS num_legs")
    next_legs = broadcast_if_small(legs.toDF("to_zone_id", "next_zone_id", "next_time"))

    min_aggs = [
        F.min(name).alias(name) for name in ("time", "direct", "num_legs", "offer")
    ]
    path_length = 1
    while not (
        frontier := shortest_paths.filter(f"num_legs = {path_length}")
    ).isEmpty():
        path_length += 1
        candidates = (
            frontier.join(next_legs, "to_zone_id")
            .filter("from_zone_id != next_zone_id")
            .selectExpr(
                "from_zone_id",
                "next_zone_id AS to_zone_id",
                "time + next_time AS offer",
            )
        )
        shortest_paths = materialize_with_stats(
            shortest_paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*_ZONE_PAIR_COLUMNS)
            .agg(*min_aggs)
            .selectExpr(
                *_ZONE_PAIR_COLUMNS,
                "least(time, offer) AS time",
                "direct",
                f"if(time IS NULL OR offer < time, {path_length}, num_legs) AS num_legs",
            )
        )
    return shortest_paths.select(
        *_ZONE_PAIR_COLUMNS,
        (F.col("time") / _MICROS_PER_SECOND).alias("best_s"),
        "num_legs",
        (F.col("direct") / _MICROS_PER_SECOND).alias("direct_s"),
    )
