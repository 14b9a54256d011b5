"""Tests for connected components, prefix sums and range partitioning of documents."""

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from tests.llm.corpora import brute_force_components, create_documents_df
from tests.support import collect_sorted_rows
from tripflow.llm.components import connected_components
from tripflow.llm.order import range_partition_by_doc_id, with_exclusive_prefix_sum
from tripflow.schemas import BIGINT, schema_of
from tripflow.session import create_small_dataframe


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(200)),
        *((-1, node) for node in range(1000, 1500)),
        (7000, 7000),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(120)]
    actual = dict(
        connected_components(
            create_small_dataframe(
                spark, edges * 2, schema_of(left=BIGINT, right=BIGINT)
            )
        ).collect()
    )
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys() - {7000}
    assert all(component_id in expected[node] for node, component_id in actual.items())
    assert len(set(actual.values())) == len(set(expected.values())) - 1


def test_prefix_sum_handles_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).select(
        "id", (F.col("id") >= 900).alias("group"), F.col("id").alias("value")
    )
    expected = [
        (row_id, sum(range(900 * (row_id >= 900), row_id))) for row_id in range(1000)
    ]
    assert (
        collect_sorted_rows(
            with_exclusive_prefix_sum(df, "group", ["id"], "value"), "id", "before"
        )
        == expected
    )


def test_range_partitions_are_balanced_regardless_of_id_gaps_and_input_partitioning(
    spark,
):
    ids = [*range(-5, 20), *(2**62 + offset for offset in range(25))]
    documents = create_documents_df(spark, [(doc_id, "text") for doc_id in ids])
    for input_df in (documents, documents.repartition(5)):
        actual = (
            range_partition_by_doc_id(input_df, 8)
            .select("doc_id", "block", F.spark_partition_id())
            .collect()
        )
        assert list(map(tuple, actual)) == [
            (doc_id, i // 8, i // 8) for i, doc_id in enumerate(ids)
        ]


def test_skewed_doc_id_is_split_across_blocks(spark):
    documents = create_documents_df(
        spark, [(1, "first"), *((None, f"text {i}") for i in range(399))]
    )
    actual = range_partition_by_doc_id(documents, 50).collect()
    assert [row.doc_id for row in actual] == [1] + [None] * 399
    assert max(Counter(row.block for row in actual).values()) < 100
