"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using a rotation learned by iterative quantisation (Gong and Lazebnik, 2011).
Codes are split into m substrings, each with its own hash table. Two codes that differ in fewer than m * (s + 1)
bits differ in at most s bits of some substring, so probing within s bits of each query substring finds every code
within that Hamming radius. The radius grows until it contains enough candidates, which are all reranked by exact
cosine similarity.

Rows are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each query block is
replicated to every shard.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import is_finite

_SUBSTRING_DTYPE = np.dtype(np.uint16)
_SUBSTRING_BITS = 8 * _SUBSTRING_DTYPE.itemsize
_ROTATION_STEPS = 20
# Smaller query blocks do not justify the cost of replicating and re-indexing a shard.
_MIN_BLOCK_QUERIES = 128
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HashingConfig:
    """Configuration for multi-index hashing.

    ``code_bits`` must be a multiple of 64. The rotation is learned on at most ``training_rows`` vectors.

    Each shard of about ``shard_rows`` rows reranks at least ``shortlist`` candidates per requested neighbour;
    more candidates improve recall. A task processes one shard and a block of up to about ``query_rows`` queries.
    Every shard is shuffled and indexed once per query block. The block size does not affect results.
    """

    code_bits: int = 256
    training_rows: int = 4096
    shortlist: int = 40
    shard_rows: int = 32_768
    query_rows: int = 32_768


@dataclass(frozen=True)
class Rotation:
    """Encodes unit vectors as binary codes by subtracting ``centre``, projecting onto ``axes`` and taking signs."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(cls, vectors: np.ndarray, code_bits: int) -> "Rotation":
        """Fit the rotation by alternately binarising the rotated sample and minimising the quantisation error."""
        centre = vectors.mean(axis=0)
        centred = vectors - centre
        axes = _orthonormalize(
            np.random.default_rng(0).standard_normal((vectors.shape[1], code_bits))
        )
        for _ in range(_ROTATION_STEPS):
            # Add the previous axes to stabilise directions in which the sample has no variance.
            axes = _orthonormalize(centred.T @ np.sign(centred @ axes) + axes)
        return cls(centre, axes)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code, packed into a row of 64-bit words."""
        rotated = (vectors - self.centre).astype(np.float32) @ self.axes.astype(
            np.float32
        )
        return np.packbits(rotated > 0, axis=1).view(np.uint64)


class MultiIndex:
    """One hash table per code substring, stored as a shard's row indices sorted by bucket, plus bucket offsets."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        substrings = codes.view(_SUBSTRING_DTYPE)
        self._tables = substrings.shape[1]
        self._table_starts = np.arange(self._tables) << _SUBSTRING_BITS
        buckets = (substrings + self._table_starts).ravel()
        self._rows = (np.argsort(buckets) // self._tables).astype(np.int32)
        self._sizes = np.bincount(
            buckets, minlength=self._tables << _SUBSTRING_BITS
        ).astype(np.int32)
        self._ends = np.cumsum(self._sizes, dtype=np.int32)
        self._filled = self._sizes > 0
        popcounts = np.bitwise_count(np.arange(1 << _SUBSTRING_BITS))
        self._flips = [
            np.flatnonzero(popcounts == num_bits)
            for num_bits in range(_SUBSTRING_BITS + 1)
        ]

    def search(self, code: np.ndarray, min_candidates: int) -> tuple[np.ndarray, int]:
        """Return all row indices within a Hamming radius of ``code``, and that radius.

        The radius grows until it covers at least ``min_candidates`` rows or the whole shard.
        """
        query_buckets = code.view(_SUBSTRING_DTYPE) + self._table_starts
        seen = np.zeros(len(self._codes), bool)
        for num_bits, flip_masks in enumerate(self._flips):
            buckets = (query_buckets[:, None] ^ flip_masks).ravel()
            buckets = buckets.compress(self._filled.take(buckets))
            sizes = self._sizes.take(buckets)
            offsets = np.repeat(
                self._ends.take(buckets) - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            seen[self._rows.take(offsets)] = True

            rows = np.flatnonzero(seen)
            radius = self._tables * (num_bits + 1) - 1
            rows = rows[
                sum(
                    np.bitwise_count(self._codes.take(rows, axis=0) ^ code).T,
                    np.int16(0),
                )
                <= radius
            ]
            if len(rows) >= min(min_candidates, len(seen)):
                break
        return rows, radius


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: HashingConfig = HashingConfig(),
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id and
    gets all candidates if there are fewer than ``k``. Ties go to the smaller id. Rows with a null id are excluded,
    as are vectors that are null, are all zeros, contain a null or non-finite value, or do not have the most common
    dimension. Duplicate ids are merged, keeping the highest score. Empty input gives empty output.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    dim_counts_df = vectors.groupBy(F.size("embedding").alias("size")).count()
    dim, num_vectors = dim_counts_df.orderBy(F.desc("count"), "size").first() or (0, 0)
    vectors, queries = (
        df.filter(F.size("embedding") == dim) for df in (vectors, queries)
    )

    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(config.training_rows)
        .toArrow()
    )
    rotation = (
        Rotation.learn(_normalize_vectors(sample), config.code_bits)
        if num_vectors
        else None
    )

    num_shards = ceil(num_vectors / config.shard_rows) or 1
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = choose_num_query_blocks(
        queries.count(), config.query_rows, num_cores // num_shards
    )
    vector_groups = _partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    search = partial(_search_shard, rotation, k, k * config.shortlist)
    candidates_df = vector_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: search(shard, block),
        "query_id long, vec_id long, score double",
    )

    deduplicated_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def choose_num_query_blocks(
    num_queries: int, query_rows: int, cores_per_shard: int
) -> int:
    """Return the fewest query blocks that respect ``query_rows``, or more if cores would otherwise be idle."""
    return max(
        1,
        ceil(num_queries / query_rows),
        min(cores_per_shard, num_queries // _MIN_BLOCK_QUERIES),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    all_finite = F.forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors_df = df.select(F.col("vec_id").cast("long"), "embedding")
    return vectors_df.filter(F.col("vec_id").isNotNull() & all_finite & is_nonzero)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Assign each row a partition by hashing its id, then replicate it for each partition of the other side."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    replicated_df = df.withColumn(partition_col, partition_id).withColumn(
        replica_col, replica_id
    )
    return replicated_df.select(
        *(F.col(name).alias(name) for name in ("shard", "block", "vec_id", "embedding"))
    )


def _search_shard(
    rotation: Rotation, k: int, shortlist_size: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(shard) or not len(block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    ids = shard["vec_id"].to_numpy()
    vectors = _normalize_vectors(shard)
    queries = _normalize_vectors(block)
    index = MultiIndex(rotation.codes(vectors))
    # Over-fetch so that duplicate ids and the query's own id do not count towards the shortlist.
    min_candidates = shortlist_size + len(ids) - len(np.unique(ids)) + 1
    results = []
    for query_id, query, code in zip(
        block["vec_id"].to_pylist(), queries, rotation.codes(queries)
    ):
        rows, _ = index.search(code, min_candidates)
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, this sum gives identical vectors identical scores regardless of row position.
        scores = (vectors[rows] * query).sum(axis=1)
        order = np.lexsort([ids[rows], -scores])
        top_k = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is exact, and avoids overflow and underflow when the values are squared.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right
