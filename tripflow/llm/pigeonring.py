"""Hamming distance search over 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of n consecutive segments has at most n * d / m differing bits. Chains with an
error budget below one must match exactly and form the bucket key. Longer chains prune the candidates within each
bucket, and the full Hamming distance is computed only for the remaining pairs.

Oversized buckets are never collected. Their members share the key bits, so they are split again using a new ring
over the remaining bits. Fingerprints are distinct, so buckets shrink as fewer bits remain and splitting terminates.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import materialize_table
from tripflow.operators.joins import join_salted

MAX_BUCKET_SIZE = 512
_BUCKET_COLUMNS = ["chain", "key"]


class Chain(NamedTuple):
    """Filters for one starting segment: an exact-match bit mask and a list of (mask, max differing bits) pairs."""

    key_bits: int
    budgets: list[tuple[int, int]]


def build_ring_chains(max_distance: int, fixed_mask: int = 0) -> list[Chain]:
    """Build one chain per segment of the ring of bits outside ``fixed_mask``.

    Fingerprints that match on ``fixed_mask`` and are within ``max_distance`` pass at least one chain.
    """
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    ring_size = min(2 * max_distance + 1, len(free_bits))
    segments = [
        sum(
            free_bits[
                len(free_bits) * i // ring_size : len(free_bits) * (i + 1) // ring_size
            ]
        )
        for i in range(ring_size)
    ]
    chains = []
    for start in range(ring_size):
        prefix_masks = accumulate(segments[start:] + segments[:start], or_)
        filters = [
            (mask, length * max_distance // ring_size)
            for length, mask in enumerate(prefix_masks, 1)
        ]
        key_bits = reduce(
            or_, (mask for mask, budget in filters if budget == 0), fixed_mask
        )
        chains.append(
            Chain(
                key_bits,
                [
                    (mask, budget)
                    for mask, budget in filters
                    if 0 < budget < max_distance
                ],
            )
        )
    return chains


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``, but each bucket emits fewer
    edges than it has members. Pairwise comparison is limited to ``max_bucket_size`` fingerprints per bucket.
    """
    if not 1 <= 2**max_distance <= max_bucket_size:
        raise ValueError(
            f"buckets of {max_bucket_size} cannot be kept to at a distance of {max_distance}"
        )
    members = fingerprints.select("fingerprint", F.lit(0).alias("parent"))
    pending_masks = {0: 0}
    edge_dfs = []
    while pending_masks:
        chains, masks_by_parent = [], {}
        for parent, fixed_mask in pending_masks.items():
            ring = build_ring_chains(max_distance, fixed_mask)
            masks_by_parent[parent] = {
                i: _to_signed_int64(chain.key_bits)
                for i, chain in enumerate(ring, len(chains))
            }
            chains += ring
        entries = _build_bucket_entries(members, masks_by_parent)
        sizes = materialize_table(
            entries.groupBy(*_BUCKET_COLUMNS).count().filter("count > 1"),
            "ring-buckets",
        )
        oversized = sizes.filter(F.col("count") > max_bucket_size)

        candidates = join_salted(
            entries,
            sizes.filter(F.col("count") <= max_bucket_size),
            _BUCKET_COLUMNS,
            "left_semi",
            sizes,
        )
        buckets = candidates.groupBy(*_BUCKET_COLUMNS).agg(
            F.sort_array(F.collect_list("fingerprint")).alias("members")
        )
        edge_dfs.append(
            buckets.mapInArrow(
                partial(_link_buckets, chains, max_distance), "left long, right long"
            )
        )

        oversized_entries = join_salted(
            entries, oversized, _BUCKET_COLUMNS, "left_semi", sizes
        )
        members = oversized_entries.select(
            "fingerprint", F.col("chain").alias("parent")
        )
        pending_masks = {
            row.chain: chains[row.chain].key_bits
            for row in oversized.select("chain").distinct().collect()
        }
    return reduce(DataFrame.union, edge_dfs)


def _build_bucket_entries(
    members: DataFrame, masks_by_parent: dict[int, dict[int, int]]
) -> DataFrame:
    """Explode each member into one row per ``chain`` of its ``parent``, with the masked fingerprint as ``key``."""
    lookup = F.from_json(
        F.lit(json.dumps(masks_by_parent)), "map<string, map<string, long>>"
    )
    chain_masks = lookup.cast("map<int, map<int, long>>")[F.col("parent")]
    exploded = members.select(
        "fingerprint", F.explode(chain_masks).alias("chain", "key_bits")
    )
    return exploded.select(
        "fingerprint",
        "chain",
        F.col("fingerprint").bitwiseAND(F.col("key_bits")).alias("key"),
    )


def _link_buckets(
    chains: Sequence[Chain], max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the connected components in each bucket and yield edges from each component's root to its other members."""
    filters = np.zeros(
        (max(len(chain.budgets) for chain in chains), 2, len(chains)), np.uint64
    )
    for chain_id, chain in enumerate(chains):
        for step, mask_and_budget in enumerate(chain.budgets):
            filters[step, :, chain_id] = mask_and_budget

    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        chain_ids = np.repeat(batch["chain"].to_numpy(), sizes)
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(fingerprints))
        active_indices = roots.copy()
        for offset in range(1, sizes.max(initial=0)):
            left = active_indices = active_indices[
                active_indices + offset < bucket_end[active_indices]
            ]
            left = left[roots[left] != roots[left + offset]]
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            for masks, budgets in filters:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[chain_ids[left]])
                    <= budgets[chain_ids[left]]
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= max_distance]
            _union_sets(roots, left, left + offset)
        is_non_root = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {
                "left": fingerprints[roots[is_non_root]],
                "right": fingerprints[is_non_root],
            }
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every member points to its set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        pair_roots = roots[left[is_disjoint]], roots[right[is_disjoint]]
        roots[np.maximum(*pair_roots)] = np.minimum(*pair_roots)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)
