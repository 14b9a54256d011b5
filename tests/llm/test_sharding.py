"""Tests for slot table balance and stability, and for shard assignment against a reference hash lookup."""

import re
from collections import Counter

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents,
)
from tests.support import data_dir, list_parquet_files, collect_sorted_rows
from tripflow.llm import queries
from tripflow.llm.sharding import assign_shards, build_slot_table, write_shards


def expected_shard(key, slot_table):
    return slot_table[
        int.from_bytes(xxhash.xxh64_digest(str(key).encode(), 42), signed=True)
        % len(slot_table)
    ]


def test_slot_table_is_balanced_and_independent_of_shard_order():
    slot_table = build_slot_table(range(64))
    assert set(Counter(slot_table).values()) == {1024, 1025}
    assert build_slot_table(reversed(range(64))) == slot_table


@pytest.mark.parametrize("changed", [set(range(65)), set(range(64)) - {17}])
def test_adding_or_removing_shard_reassigns_few_unrelated_slots(changed):
    moves = [
        move
        for move in zip(build_slot_table(range(64)), build_slot_table(changed))
        if move[0] != move[1]
    ]
    unnecessary_moves = [
        move for move in moves if changed.intersection(range(64)).issuperset(move)
    ]
    assert len(unnecessary_moves) < 0.01 * 65_537


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 65_536), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="slots"):
        build_slot_table(range(shards), slots)


def test_matches_reference_shards_on_published_dataset(spark):
    slot_table = build_slot_table(range(queries.NUM_SHARDS))
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        queries.document_shards(spark, data_dir("sf0.001")),
        "doc_id",
        "shard",
        "n_bytes",
    )
    assert actual == [
        (doc_id, expected_shard(doc_id, slot_table), len(text.encode()))
        for doc_id, text in rows
    ]


def test_shard_assignment_avoids_shuffle_and_python_udfs(spark, plan):
    physical_plan = plan(
        assign_shards(
            create_documents_df(spark, EDGE_CASE_ROWS), build_slot_table(range(3), 7)
        )
    )
    assert "BroadcastHashJoin" in physical_plan and not re.search(
        "Exchange hash|Python|Arrow", physical_plan
    )


def test_skewed_key_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(0, 6000, 1, 6).selectExpr(
        "7 AS doc_id", "sha2(string(id), 256) AS text"
    )
    assert (
        write_shards(df, f"{tmp_path}/shards", build_slot_table(range(3), 7)).count()
        == 6000
    )
    files = list_parquet_files(tmp_path)
    assert len(files) > 2 and len({file.parent for file in files}) == 1


def test_handles_edge_case_rows(spark, tmp_path):
    slot_table = build_slot_table([5, 8, 13], 101)
    written_df = write_shards(
        create_edge_case_documents(spark), f"{tmp_path}/shards", slot_table
    )
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "lang", "source", "slot"
    ) == sort_rows((*row, "extra") for row in EDGE_CASE_ROWS)
    assignments = set(collect_sorted_rows(written_df, "doc_id", "shard"))
    assert len(assignments) == len(dict(assignments))
    assert all(
        shard == expected_shard(doc_id, slot_table)
        for doc_id, shard in assignments
        if doc_id is not None
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            create_documents_df(spark, []),
            f"{tmp_path}/shards",
            build_slot_table([0], 2),
        ).collect()
        == []
    )
