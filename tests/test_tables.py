"""Tests for table write semantics and recovery from failed or interrupted writes."""

import time
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import list_parquet_files, collect_sorted_rows, stop
from tripflow.schemas import BIGINT, STRING, schema_of
from tripflow.session import materialize, run_concurrently, create_small_dataframe
from tripflow.sources.folders import Folder
from tripflow.sources.keyed import KeyedTable
from tripflow.sources.tables import ParquetTable

SCHEMA = schema_of(key=STRING, value=BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, SCHEMA)


@pytest.fixture
def plain(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "plain"), SCHEMA, partition_by="key")


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["key"], hash_shards=4)


def create_failing_df(spark):
    return spark.range(4).select(
        F.lit("a").alias("key"), F.expr("if(id = 3, raise_error('lost'), id) AS value")
    )


def test_missing_tables_read_as_empty(plain, keyed):
    assert collect_sorted_rows(plain.read()) == collect_sorted_rows(keyed.read()) == []
    assert (
        plain.read().dtypes
        == keyed.read().dtypes
        == [("key", "string"), ("value", "bigint")]
    )


def test_registering_same_name_is_thread_safe(
    spark, plain, rows, tmp_path, monkeypatch
):
    plain.replace(rows(("a", 1)))
    tables = [plain, ParquetTable(spark, str(tmp_path / "absent"), SCHEMA)]
    original_lookup = spark.table

    def delayed_lookup(name):
        time.sleep(1)
        return original_lookup(name)

    monkeypatch.setattr(spark, "table", delayed_lookup)
    assert run_concurrently(
        spark, lambda table: collect_sorted_rows(table.register("contested")), tables
    ) == [[("a", 1)], []]


def test_replace_partitions_affects_only_listed_partitions(plain, rows):
    plain.replace(rows(("a", 1), ("b", 2), ("c", 3)))
    files_before = list_parquet_files(f"{plain.path}/key=c")
    plain.replace_partitions(rows(("a", 10), ("a", 10)), ["a", "b", "never"])
    assert collect_sorted_rows(plain.read()) == [("a", 10), ("a", 10), ("c", 3)]
    assert list_parquet_files(f"{plain.path}/key=c") == files_before


def test_partition_values_round_trip(plain, rows):
    edge_cases = [("001", 1), ("2023-01-01", 2), ("a/b=c%d '", 3), (None, 4)]
    plain.replace(rows(*edge_cases))
    assert collect_sorted_rows(plain.read()) == edge_cases
    plain.replace(rows(("001", 5)))
    assert collect_sorted_rows(plain.read()) == [("001", 5)]


def test_delete_partition_requires_exact_match(plain, rows):
    plain.append(rows(("a", 1), ("ab", 2)))
    for value in ("*", "", "../plain", None, "a", "a"):
        plain.delete_partition(value)
    assert collect_sorted_rows(plain.read()) == [("ab", 2)]


def test_append_ignores_orphaned_files_from_killed_append(plain, rows):
    # Simulate the output of a committed task whose job never committed.
    rows(("a", 1)).drop("key").write.parquet(
        f"{plain.path}/_temporary/0/task_202301010000_0001_m_000000/key=a"
    )
    plain.append(rows(("a", 1)))
    assert collect_sorted_rows(plain.read()) == [("a", 1)]


def test_writes_reject_missing_column(plain, keyed, rows):
    for write in (plain.append, plain.replace, keyed.upsert, keyed.replace):
        with pytest.raises(PySparkException, match="value"):
            write(rows(("a", 1)).drop("value"))


@pytest.mark.parametrize("partition_by", ["key", None])
def test_failed_replace_keeps_rows_and_empty_replace_truncates(
    spark, tmp_path, rows, partition_by
):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, partition_by)
    (tmp_path / "_notes.txt").write_text("not ours")
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(create_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(rows())
    assert collect_sorted_rows(table.read()) == []
    assert (tmp_path / "_notes.txt").exists()


@pytest.mark.parametrize(("moves", "value"), [(0, 1), (1, 1), (2, 10)])
def test_interrupted_swap_leaves_partition_consistent(
    spark, plain, rows, monkeypatch, moves, value
):
    successful_moves = iter([Folder.move] * moves)
    plain.replace(rows(("a", 1), ("b", 2)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", lambda *args: next(successful_moves, stop)(*args))
        plain.replace_partitions(rows(("a", 10)), ["a"])
    assert Path(plain.path, "key=a").exists() == (moves != 1)

    reopened = ParquetTable(spark.newSession(), plain.path, SCHEMA, partition_by="key")
    assert collect_sorted_rows(reopened.read()) == [("a", value), ("b", 2)]
    assert (collect_sorted_rows(reopened.read(["a"])), sorted(reopened.versions())) == (
        [("a", value)],
        ["a", "b"],
    )
    plain.append(rows(("a", 20)))
    assert collect_sorted_rows(spark.read.parquet(plain.path), "key", "value") == [
        ("a", value),
        ("a", 20),
        ("b", 2),
    ]


def test_keyed_rows_are_inserted_updated_and_deleted(keyed, rows):
    keyed.upsert(rows(("a", 1), ("b", 2), (None, 3)))
    keyed.upsert(rows((None, 30), ("c", 4)))
    keyed.merge(rows(("a", 0)), lambda existing, _: existing.limit(0))
    assert collect_sorted_rows(keyed.read()) == [("b", 2), ("c", 4), (None, 30)]
    assert collect_sorted_rows(keyed.lookup(rows(("c", 0), ("z", 0)))) == [("c", 4)]


def test_emptied_shard_does_not_expose_stale_rows(keyed, rows):
    for records in ([("a", 1)], [("a", 2)], [], [("b", 3)], []):
        keyed.replace(rows(*records))
        assert collect_sorted_rows(keyed.read()) == records


def test_upsert_rewrites_only_affected_shard(keyed, rows):
    keyed.upsert(rows(*((str(i), i) for i in range(40))))
    files_before = list_parquet_files(keyed.path)
    keyed.upsert(rows(("7", 70)))
    assert (
        len({file.parent for file in list_parquet_files(keyed.path) ^ files_before})
        == 1
    )


def test_snapshot_is_isolated_from_later_writes(keyed, rows):
    snapshots = [keyed.snapshot()]
    for value in range(4):
        keyed.upsert(rows(("a", value)))
        snapshots.append(keyed.snapshot())
    assert [collect_sorted_rows(snapshot) for snapshot in snapshots] == [
        [],
        *([("a", value)] for value in range(4)),
    ]


def test_snapshot_retries_after_concurrent_writes(keyed, rows, monkeypatch):
    later_values = iter([2, 3])

    def write_then_materialize(df):
        for value in later_values:
            keyed.replace(rows(("a", value)))
        return materialize(df)

    keyed.replace(rows(("a", 1)))
    monkeypatch.setattr("tripflow.sources.keyed.materialize", write_then_materialize)
    assert collect_sorted_rows(keyed.snapshot()) == [("a", 3)]


def test_snapshot_of_corrupt_table_fails(keyed, rows):
    keyed.replace(rows(("a", 1)))
    for file in list_parquet_files(keyed.path):
        # Deliberately corrupted for the test.
        file.write_bytes(b"unreadable")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        keyed.snapshot()


def test_merge_skips_replayed_step(keyed, rows):
    def sum_by_key(existing, updates):
        return existing.union(updates).groupBy("key").agg(F.sum("value").alias("value"))

    for step in (0, 1, 1, 0, 2):
        keyed.merge(rows(("a", 1)), sum_by_key, step)
    assert (collect_sorted_rows(keyed.read()), keyed.last_step()) == ([("a", 3)], 2)


def test_interrupted_keyed_write_preserves_previous_state(
    spark, keyed, rows, monkeypatch
):
    def torn_write(folder, name, text):
        Path(folder.path, name).write_text(text[:9])
        raise KeyboardInterrupt

    keyed.upsert(rows(("a", 1)), step=1)
    with pytest.raises(PySparkException, match="lost"):
        keyed.replace(create_failing_df(spark), step=2)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "write_text", torn_write)
        keyed.upsert(rows(*((key, 2) for key in "abcdefgh")), step=2)
    assert (collect_sorted_rows(keyed.read()), keyed.last_step()) == ([("a", 1)], 1)
    keyed.upsert(rows(("a", 3)), step=2)
    assert collect_sorted_rows(keyed.read()) == [("a", 3)]


def test_keyed_table_preserves_sharding_across_sessions(spark, keyed, rows):
    keyed.upsert(rows(*((key, 1) for key in "abcdef")))
    reopened = KeyedTable(
        spark.newSession(), keyed.path, SCHEMA, ["key"], hash_shards=7
    )
    reopened.upsert(rows(*((key, 2) for key in "abc")))
    assert collect_sorted_rows(reopened.read()) == [
        ("a", 2),
        ("b", 2),
        ("c", 2),
        ("d", 1),
        ("e", 1),
        ("f", 1),
    ]
