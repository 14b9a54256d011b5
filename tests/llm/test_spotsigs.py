"""Tests for SpotSigs against a pure-Python reference, and for clustering against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    sort_rows,
    create_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows
from tripflow.llm.spotsigs import (
    STOP_WORDS,
    fingerprint_documents,
    likeness,
    cluster_similar_documents,
    spot_signatures,
)
from tripflow.operators import joins


def compute_spot_signatures(text, chain_length=2, distance=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchor_positions = [
        i for i, word in enumerate(words) if word in STOP_WORDS
    ] or range(len(words))
    signatures = set()
    for i in anchor_positions:
        following = [word for word in words[i + 1 : i + 100] if word not in STOP_WORDS]
        signatures.add((words[i], *following[distance - 1 :: distance][:chain_length]))
    return signatures or {text or ""}


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["new", "the", "", "of course it"]
        )
    return " ".join(words)


def expected_cluster_ids(rows, threshold):
    signatures = [compute_spot_signatures(row[1]) for row in rows]
    indices = range(len(rows))
    edges = [
        (i, j)
        for i, j in combinations(indices, 2)
        if jaccard_similarity(signatures[i], signatures[j]) >= threshold
    ]
    member_ids = [
        {rows[j][0] for j in members} - {None}
        for members in brute_force_components(indices, edges).values()
    ]
    return sort_rows(
        (row[0], min(ids, default=None)) for row, ids in zip(rows, member_ids)
    )


@pytest.mark.parametrize(("chain_length", "distance"), [(2, 1), (3, 2)])
def test_signature_similarity_matches_reference_jaccard(
    spark, plan, chain_length, distance
):
    rng = random.Random(1)
    texts = [prose(seed, 60, lang) for seed, lang in enumerate(["en", "de", "fr"] * 10)]
    pairs = [
        (text, apply_random_edits(text, rng, num_edits))
        for num_edits, text in enumerate(texts)
    ]
    pairs += [
        ("The big, BAD wolf", "the big bad cat"),
        ("no anchors here", "no anchors there"),
        (None, ""),
        ("?", "!"),
    ]
    pairs_df = spark.createDataFrame(pairs, "left string, right string")
    signature_columns = (
        spot_signatures(column, chain_length=chain_length, distance=distance)
        for column in pairs_df.columns
    )
    similarity_df = pairs_df.select(likeness(*signature_columns))
    expected = [
        jaccard_similarity(
            *(compute_spot_signatures(text, chain_length, distance) for text in pair)
        )
        for pair in pairs
    ]
    assert [value for (value,) in similarity_df.collect()] == expected
    assert not re.search("Python|Arrow|Pandas", plan(similarity_df))


def test_prunes_pairs_with_size_ratio_below_threshold(spark):
    small = F.sequence(F.lit(1), F.lit(7))
    large = F.sequence(F.lit(1), F.lit(10))
    assert tuple(
        spark.range(1)
        .select(likeness(small, large, 0.7), likeness(small, large, 0.8))
        .first()
    ) == (0.7, 0.0)


def test_fingerprint_ignores_navigation_boilerplate(spark):
    article = f"{prose(1, 100)} last words"
    rows = [
        (1, article),
        (2, f"Home | News | Sport\n{article}\nContact | Imprint"),
        (3, prose(2, 100)),
    ]
    original, with_boilerplate, unrelated = (
        row.fingerprint
        for row in fingerprint_documents(create_documents_df(spark, rows)).collect()
    )
    assert original == with_boilerplate != unrelated


@pytest.mark.parametrize(
    ("threshold", "share_rows"), [(0.8, 256), (0.8, 2), (0.5, 256)]
)
def test_clusters_match_brute_force(spark, monkeypatch, threshold, share_rows):
    monkeypatch.setattr(joins, "_MIN_SHARE_ROWS", share_rows)
    rng = random.Random(2)
    originals = [prose(0, 200)] * 10 + [prose(seed, 15 * seed) for seed in range(1, 20)]
    rows = [
        (doc_id, apply_random_edits(rng.choice(originals), rng, rng.randrange(14)))
        for doc_id in range(250)
    ]
    actual = collect_sorted_rows(
        cluster_similar_documents(create_documents_df(spark, rows), threshold),
        "doc_id",
        "class_id",
    )
    assert actual == expected_cluster_ids(rows, threshold)
    assert 20 <= len({class_id for _, class_id in actual}) < 200


def test_handles_edge_case_rows(spark):
    documents = create_edge_case_documents(spark)
    fingerprints_df = fingerprint_documents(documents)
    assert fingerprints_df.columns == [*documents.columns, "length_class"]
    pairs = {
        (text or "", fingerprint)
        for text, fingerprint in collect_sorted_rows(
            fingerprints_df, "text", "fingerprint"
        )
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert collect_sorted_rows(
        cluster_similar_documents(documents), "doc_id", "class_id"
    ) == expected_cluster_ids(EDGE_CASE_ROWS, 0.8)


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_documents(create_documents_df(spark, [])).collect() == []
