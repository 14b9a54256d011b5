"""Tests for source mixing against a reference allocation and the error bounds of systematic sampling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents,
)
from tests.support import data_dir, collect_sorted_rows
from tripflow.llm import queries
from tripflow.llm.mixing import MixConfig, mix_sources, plan_mix, weights_by_name
from tripflow.operators import joins

SOURCES = ["hot"] * 12 + ["Z", "Z", "a", "a", "a", "é", None]
ROWS = [
    (doc_id, "word " * (1 + doc_id * 7 % 90), "en", SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(1900)
]


def expected_source_targets(sizes, weights, budget, max_copies):
    targets, unallocated = {}, set(sizes)
    while unallocated:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source
            for source in unallocated
            if scale * weights[source] > max_copies * sizes[source]
        }
        targets |= {
            source: min(scale * weights[source], max_copies * sizes[source])
            for source in capped or unallocated
        }
        unallocated -= targets.keys()
    return targets


def assert_matches_training_mix(plan_df, documents):
    word_counts = {
        row.doc_id: len((row.text or "").encode().split())
        for row in documents.collect()
    }
    rows, sizes = plan_df.collect(), Counter()
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(word_counts.items())
    for row in rows:
        sizes[row.source] += row.size
    weights = {
        source: [3, 1, 2][i % 3] for i, (source,) in enumerate(sort_rows(zip(sizes)))
    }
    for source, target in expected_source_targets(
        sizes, weights, 1.5 * sizes.total(), 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(abs(row.copies - target / sizes[source]) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / sizes[source]
            )
            <= 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_meets_source_targets_on_published_dataset(spark):
    mixed_df = queries.get_source_mix(spark, data_dir("sf0.01"))
    assert_matches_training_mix(
        mixed_df, queries.read_table(spark, data_dir("sf0.01"), "documents")
    )
    assert mixed_df.where("taken != copies * size").isEmpty()


def test_skewed_source_sampling_is_independent_of_partitioning(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plan_df = plan_mix(
        create_documents_df(session, ROWS).repartition(5), queries.build_training_mix()
    )
    assert_matches_training_mix(plan_df, create_documents_df(spark, ROWS))
    mixed_df = mix_sources(
        create_documents_df(spark, ROWS), queries.build_training_mix()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        dict(collect_sorted_rows(plan_df, "doc_id", "copies"))
    )
    assert not re.search("Python|Arrow|Pandas", plan(mixed_df))


def test_mix_plan_is_unchanged_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    expected = collect_sorted_rows(
        plan_mix(create_documents_df(spark, ROWS), queries.build_training_mix())
    )
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    assert (
        collect_sorted_rows(
            plan_mix(create_documents_df(spark, ROWS), queries.build_training_mix())
        )
        == expected
    )


def test_empty_string_and_null_are_distinct_sources(spark):
    documents = create_documents_df(
        spark, [(1, "one", "en", ""), (2, "two words", "en", None)]
    )
    plan_df = plan_mix(documents, MixConfig(weights_by_name({"": 1}), budget=2))
    assert collect_sorted_rows(plan_df, "doc_id", "source_size", "copies") == [
        (1, 1, 2),
        (2, 2, 0),
    ]


def test_excludes_unweighted_sources_and_caps_copies_when_budget_is_unreachable(spark):
    config = MixConfig(
        weights_by_name({"a": 5, None: 0.1, "Z": -1}), budget=10, max_copies=3
    )
    copies = collect_sorted_rows(
        plan_mix(create_documents_df(spark, ROWS), config)
        .select("source", "copies")
        .distinct()
    )
    assert copies == [("Z", 0), ("a", 3), ("hot", 0), ("é", 0), (None, 3)]


def test_handles_edge_case_rows(spark):
    documents = create_edge_case_documents(spark)
    upsampled_df = mix_sources(documents, MixConfig(F.lit(1), budget=2))
    assert upsampled_df.dtypes == documents.dtypes
    expected = [row for row in EDGE_CASE_ROWS if row[3] != "blank"] * 2
    assert collect_sorted_rows(
        upsampled_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert (
        mix_sources(
            create_documents_df(spark, rows), queries.build_training_mix()
        ).collect()
        == []
    )
