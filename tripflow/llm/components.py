"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import materialize_table
from tripflow.operators.joins import join_salted

_EDGE_COLUMNS = ("left", "right")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another in ``input_edges`` (``left``, ``right``).

    A component is identified by one of its nodes. Each iteration relabels every node with the minimum-hash node
    among itself and its neighbours. This shrinks any graph by a constant factor, so even a long chain converges in
    O(log n) iterations. The edges of high-degree nodes are aggregated map-side before the shuffle.
    """
    edges = _distinct_edges(input_edges)
    label_maps = []
    while not edges.isEmpty():
        neighbours = edges.select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), *_EDGE_COLUMNS
        )
        neighbours = neighbours.select(
            "node", F.explode(F.array(*_EDGE_COLUMNS)).alias("other")
        )
        min_hash_node = F.min_by("other", F.xxhash64(F.lit(len(label_maps)), "other"))
        degree = F.count_if(F.col("other") != F.col("node"))
        nodes = materialize_table(
            neighbours.groupBy("node").agg(
                min_hash_node.alias("component"), degree.alias("count")
            ),
            "component-names",
        )
        labels = nodes.drop("count")
        edges = _distinct_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "left", labels, nodes), "right", labels, nodes
            )
        )
        label_maps.append(labels)
    if not label_maps:
        return edges.toDF("node", "component")
    return materialize_table(
        reduce(
            lambda acc, labels: _relabel_nodes(labels, "component", acc),
            reversed(label_maps),
        ),
        "components",
    )


def with_min_doc_id(members: DataFrame, output_column: str) -> DataFrame:
    """Add the minimum ``doc_id`` of each row's ``component`` as ``output_column``."""
    aggregates = F.min("doc_id").alias(output_column), F.count("*").alias("count")
    component_stats = materialize_table(
        members.groupBy("component").agg(*aggregates), "component-leaders"
    )
    return join_salted(
        members, component_stats.drop("count"), ["component"], counts=component_stats
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least(*_EDGE_COLUMNS).alias("left"), F.greatest(*_EDGE_COLUMNS).alias("right")
    )
    return materialize_table(
        canonical_edges.filter(F.col("left") != F.col("right")).distinct(),
        "component-edges",
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, degrees: DataFrame | None = None
) -> DataFrame:
    counts = (
        None
        if degrees is None
        else degrees.select(F.col("node").alias(column), "count")
    )
    joined = join_salted(df, labels.toDF(column, "new_name"), [column], "left", counts)
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
