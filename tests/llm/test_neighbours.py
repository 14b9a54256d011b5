"""Tests for nearest-neighbour search with multi-index hashing, checked against brute force."""

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import INF, NAN, data_dir, collect_sorted_rows
from tripflow.llm import queries
from tripflow.llm.neighbours import (
    HashingConfig,
    MultiIndex,
    Rotation,
    choose_num_query_blocks,
    find_nearest_neighbours,
)


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def compute_recall(neighbours_df, ids, vectors, k=5):
    """Validate every score and rank, then return recall@k and the number of queries."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query_id)])) | {
            query_id: -2
        }
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            [cosines[vec_id] for vec_id in rows.vec_id], abs=1e-12
        )
        hits += [
            vec_id in set(rows.vec_id)
            for vec_id in sorted(cosines, key=cosines.get)[-k:]
        ]
    return np.mean(hits), len(hits) // k


def test_search_returns_exactly_the_codes_within_hamming_radius():
    rng = np.random.default_rng(1)
    bits = rng.random((3000, 128)) < np.linspace(0, 0.5, 3000)[:, None]
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes)
    for row, min_candidates in [(0, 1), (10, 300), (2999, 20), (1500, 9999)]:
        candidates, radius = index.search(codes[row], min_candidates)
        assert (
            candidates.tolist()
            == np.flatnonzero((bits != bits[row]).sum(axis=1) <= radius).tolist()
        )
        assert len(candidates) >= min(min_candidates, 3000)


def test_learned_rotation_is_orthogonal_and_quantizes_better_than_random():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20, 64)).repeat(30, axis=0) + 0.3 * rng.normal(
        size=(600, 64)
    )
    learned = Rotation.learn(vectors, 64)
    random_axes = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert learned.axes @ learned.axes.T == pytest.approx(np.eye(64), abs=1e-9)
    centred = vectors - learned.centre
    assert (
        np.abs(centred @ learned.axes).mean()
        > 1.05 * np.abs(centred @ random_axes).mean()
    )


def test_recall_on_published_dataset(spark):
    ids, vectors = zip(
        *collect_sorted_rows(
            queries.read_table(spark, data_dir("sf0.1"), "embeddings"),
            "vec_id",
            "embedding",
        )
    )
    recall, num_queries = compute_recall(
        queries.embedding_neighbours(spark, data_dir("sf0.1")), ids, np.array(vectors)
    )
    assert recall >= 0.9 and num_queries == sum(vec_id % 50 == 0 for vec_id in ids)


def test_recall_across_multiple_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(3).normal(size=(6000, 32)) + 0.5
    df = create_vectors_df(spark, list(enumerate(vectors.tolist())))
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id < 60"), 5, HashingConfig(shard_rows=2000, query_rows=25)
    )
    recall, num_queries = compute_recall(neighbours_df, list(range(6000)), vectors)
    assert recall >= 0.9 and num_queries == 60
    assert collect_sorted_rows(neighbours_df) == collect_sorted_rows(
        find_nearest_neighbours(
            df, df.where("vec_id < 60"), 5, HashingConfig(shard_rows=2000)
        )
    )


@pytest.mark.parametrize(
    ("asked", "idle", "blocks"), [(0, 8, 1), (5000, 8, 8), (5000, 0, 1), (10**6, 8, 31)]
)
def test_query_block_count_depends_on_query_count_and_idle_cores(asked, idle, blocks):
    assert choose_num_query_blocks(asked, HashingConfig().query_rows, idle) == blocks


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    df = create_vectors_df(
        spark,
        [
            (vec_id, [0.1, 0.7, 0.3 if vec_id % 3 else -1.0 - vec_id])
            for vec_id in range(900)
        ],
    )
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id = 2"), 3, HashingConfig(shard_rows=200)
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 1),
        (2, 4),
        (3, 5),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 0.0])] * 2 + [
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (3, [0.0, 1.0]),
        (3, [2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = with_conflicting_columns(
        create_vectors_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    actual = collect_sorted_rows(
        find_nearest_neighbours(df, df.where("vec_id = 0 OR vec_id >= 10"), 5)
    )
    assert actual == [
        (0, 1, 3, 1.0),
        (0, 2, 1, pytest.approx(0.5**0.5)),
        (0, 3, 2, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(
            create_vectors_df(spark, rows), create_vectors_df(spark, rows), 5
        ).collect()
        == []
    )
