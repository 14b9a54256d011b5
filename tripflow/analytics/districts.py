"""Cluster zones into service districts so that most trips stay within one district.

Uses Louvain-style community detection (Blondel et al., 2008): move individual zones, then whole districts, until
neither improves weighted modularity. The search starts with one district per zone. If the result scores worse
than grouping by borough, it restarts from the boroughs; every pass increases modularity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.analytics.network import filter_interzone_trips, compact
from tripflow.analytics.routes import count_trips_by_route
from tripflow.operators.metrics import sum_columns
from tripflow.operators.zones import deduplicate_zones
from tripflow.session import materialize_with_stats

# One local-move pass. Each node (`unit`) proposes the district with the highest modularity gain, assuming no other
# node moves. Only moves guaranteed to gain when applied together are accepted, always including the best one.
# A district either receives or loses nodes in a pass, as determined by its best proposal. Moves in the same direction
# then reduce each other's gain by at most the product of their degrees, which the lower-gain move must cover.
_MOVE_NODES_SQL = """
WITH pulls AS (
    SELECT unit, district, target, sum(weight) AS weight, sum(if(unit = other, 0, weight)) AS pull
    FROM {placed_links}
    GROUP BY unit, district, target
), sized AS (
    SELECT unit, district, target,
           (pull - sum(if(target = district, pull, 0)) OVER (PARTITION BY unit)) / :total AS extra_pull,
           sum(weight) OVER (PARTITION BY unit) / :total AS degree,
           sum(weight) OVER (PARTITION BY target) / :total AS target_degree,
           sum(weight) OVER (PARTITION BY district) / :total AS district_degree
    FROM pulls
), wishes AS (
    SELECT unit, district, degree, max(struct(
        if(target = district, 0, 2 * (extra_pull - degree * (target_degree - district_degree + degree))) AS gain,
        target
    )) AS best
    FROM sized
    GROUP BY unit, district, degree
), sides AS (
    SELECT unit, district, degree, best,
           first(enters) OVER best_first = enters AS agrees,
           (sum(degree) OVER best_first) - degree AS degree_ahead
    FROM wishes LATERAL VIEW explode(map(false, district, true, best.target)) AS enters, touched
    WINDOW best_first AS (PARTITION BY touched ORDER BY best.gain DESC, unit)
)
SELECT unit, district, best.target,
       bool_and(agrees) AND best.gain > greatest(:min_gain, 2 * degree * sum(degree_ahead)) AS moves
FROM sides
GROUP BY unit, district, degree, best
"""


def detect_service_districts(
    trips: DataFrame, zones: DataFrame, min_gain: float = 2e-4
) -> DataFrame:
    """Return each zone's ``community``, labelled by its lowest zone id, and the overall ``modularity``.

    At convergence, neither moving a zone to a connected district nor merging two gains more than ``min_gain``.
    """
    both_directions = "explode(map(pickup_zone_id, dropoff_zone_id, dropoff_zone_id, pickup_zone_id)) AS (unit, other)"
    edges = count_trips_by_route(filter_interzone_trips(trips)).selectExpr(
        both_directions, "num_trips AS weight"
    )
    edges = compact(edges.groupBy("unit", "other").agg(*sum_columns("weight")))
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)

    degrees = edges.groupBy("unit").agg(F.sum("weight").alias("num_trips"))
    nodes = degrees.join(deduplicate_zones(zones), F.expr("unit = zone_id"), "left")
    borough_assignments = nodes.selectExpr(
        "unit", "min(unit) OVER (PARTITION BY borough) AS district"
    )
    assignments, modularity = _optimize_modularity(
        edges, _init_singleton_districts(edges), total_weight, min_gain
    )
    if modularity < _compute_modularity(
        _aggregate_district_graph(edges, borough_assignments), total_weight
    ):
        assignments, modularity = _optimize_modularity(
            edges, materialize_with_stats(borough_assignments), total_weight, min_gain
        )

    return assignments.join(degrees, "unit").select(
        F.col("unit").alias("zone_id"),
        "num_trips",
        F.expr("min(unit) OVER (PARTITION BY district) AS community"),
        F.lit(modularity).alias("modularity"),
    )


def _optimize_modularity(
    edges: DataFrame, assignments: DataFrame, total_weight: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Alternate zone moves and district merges until convergence. Return the assignments and their modularity."""
    while True:
        assignments, _ = _run_local_moves(edges, assignments, total_weight, min_gain)
        district_edges = compact(_aggregate_district_graph(edges, assignments))
        merged, any_merged = _run_local_moves(
            district_edges,
            _init_singleton_districts(district_edges),
            total_weight,
            min_gain,
        )
        if not any_merged:
            return assignments, _compute_modularity(district_edges, total_weight)
        remapped = assignments.join(merged.toDF("district", "merged"), "district")
        assignments = materialize_with_stats(
            remapped.selectExpr("unit", "merged AS district")
        )


def _init_singleton_districts(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("unit", "unit AS district").distinct()


def _with_districts(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the districts of each edge's source node (``district``) and destination node (``target``)."""
    return edges.join(assignments, "unit", "left").join(
        assignments.toDF("other", "target"), "other", "left"
    )


def _aggregate_district_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Collapse each district into a single node, summing the edge weights."""
    district_edges = (
        _with_districts(edges, assignments)
        .groupBy("district", "target")
        .agg(*sum_columns("weight"))
    )
    return district_edges.toDF("unit", "other", "weight")


def _compute_modularity(district_edges: DataFrame, total_weight: float) -> float:
    internal_share = F.expr("sum(if(unit = other, weight, 0))") / total_weight
    degree = F.sum("weight") / total_weight
    terms = district_edges.groupBy("unit").agg(
        (internal_share - degree * degree).alias("term")
    )
    return terms.agg(F.sum("term")).first()[0] or 0.0


def _run_local_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: float, min_gain: float
) -> tuple[DataFrame, bool]:
    """Move nodes between districts until convergence. Return the assignments and whether any node moved."""
    any_moved = False
    while True:
        params = {"total": total_weight, "min_gain": min_gain}
        proposals = edges.sparkSession.sql(
            _MOVE_NODES_SQL, params, placed_links=_with_districts(edges, assignments)
        )
        proposals = materialize_with_stats(proposals)
        if proposals.filter("moves").isEmpty():
            return assignments, any_moved
        assignments = proposals.selectExpr(
            "unit", "if(moves, target, district) AS district"
        )
        any_moved = True
