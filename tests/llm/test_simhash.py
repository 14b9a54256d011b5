"""Tests for SimHash against a per-bit majority vote, and for pigeonring edges against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    sort_rows,
    create_edge_case_documents,
    prose,
)
from tests.support import data_dir, collect_sorted_rows
from tripflow.llm import queries
from tripflow.llm.pigeonring import find_hamming_edges, build_ring_chains
from tripflow.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tripflow.schemas import BIGINT, schema_of
from tripflow.session import create_small_dataframe


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def brute_force_hamming_components(fingerprints, max_distance):
    return brute_force_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def brute_force_simhash_clusters(rows):
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    components = brute_force_hamming_components({bits for _, bits in fingerprints}, 2)
    for doc_id, bits in fingerprints:
        member_ids = {
            other_id
            for other_id, other_bits in fingerprints
            if other_bits in components[bits]
        } - {None}
        yield doc_id, f"{bits:016x}", min(member_ids, default=None)


@given(st.text("aB É\t\n\v\x1c\x85\xa0", max_size=30))
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode()) % 2**64 == fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_ring_chains_accept_all_near_pairs_and_prune_distant_pairs(distance):
    def passes_chain(diff_bits, chain):
        within_budget = all(
            (diff_bits & mask).bit_count() <= budget for mask, budget in chain.budgets
        )
        return within_budget and not diff_bits & chain.key_bits

    chains = build_ring_chains(distance)
    for flipped_bits in combinations(range(64), distance):
        assert any(
            passes_chain(sum(1 << bit for bit in flipped_bits), chain)
            for chain in chains
        )
    assert distance == 1 or not any(
        passes_chain(~chain.key_bits % 2**64, chain) for chain in chains
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(2, 512), (2, 24), (3, 100), (0, 1)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, bucket_limit):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(6)]
    fingerprints = set()
    for centre in rng.choices(centres, [10, 1, 1, 1, 1, 1], k=500):
        fingerprints.add(
            (
                centre
                ^ sum(
                    1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(3, 6))
                )
            )
            - 2**63
        )
    df = create_small_dataframe(
        spark, list(zip(fingerprints)), schema_of(fingerprint=BIGINT)
    )
    assert brute_force_components(
        fingerprints, find_hamming_edges(df, distance, bucket_limit).collect()
    ) == brute_force_hamming_components(fingerprints, distance)


def test_matches_brute_force_on_published_dataset(spark):
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.simhash_groups(spark, data_dir("sf0.01"))
    ) == list(brute_force_simhash_clusters(rows))


def test_clusters_near_duplicate_prefixes_transitively(spark):
    words = prose(1, 1200).split()
    rows = [(-size, " ".join(words[:size])) for size in range(1000, 1200)]
    expected = sorted(brute_force_simhash_clusters(rows))
    assert 1 < 5 * len({row[2] for row in expected}) < len({row[1] for row in expected})
    groups_df = near_duplicate_groups(create_documents_df(spark, rows))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (doc_id, component) for doc_id, _, component in expected
    ]


def test_handles_edge_case_rows(spark):
    documents = create_edge_case_documents(spark)
    groups = collect_sorted_rows(
        near_duplicate_groups(documents), "doc_id", "component_id"
    )
    assert groups == sort_rows(
        (doc_id, component)
        for doc_id, _, component in brute_force_simhash_clusters(EDGE_CASE_ROWS)
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.dtypes == documents.dtypes
    expected = [EDGE_CASE_ROWS[i] for i in (0, 2, 4, 5, 6, 9, 10, 11)]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
