"""Tests for the end-to-end fetch, load and rebuild job."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.raw_folder import ZONE_CSV, write_month_file
from tests.support import list_parquet_files, collect_sorted_rows, stop
from tripflow.plans import fetching
from tripflow.plans.warehouse import Warehouse


@pytest.fixture
def published(tmp_path):
    (folder := tmp_path / "published").mkdir()
    for month in ("2023-01", "2023-02", "2023-03"):
        write_month_file(folder, month, 2)
    (folder / "zones.csv").write_text(ZONE_CSV)
    return folder


@pytest.fixture
def run(warehouse, published, tmp_path):
    """Run the initial load and provide a callable that reruns the job, returning its actions and the zone map's trip count."""

    def run_job():
        keys = ["2023-01-01", "2023-02-01", "2023-03-01"]
        urls = f"{published}/taxi_trips_{{}}.parquet", f"{published}/zones.csv"
        actions = fetching.fetch_and_load(warehouse, f"{tmp_path}/raw", keys, *urls)
        return " ".join(actions.values()), warehouse.zone_map.read().first().num_trips

    assert run_job() == ("loaded loaded loaded", 6)
    return run_job


def test_reloads_only_changed_sources_even_after_interruption(
    warehouse, published, run, monkeypatch
):
    initial_files = list_parquet_files(warehouse.root)
    assert run() == ("unchanged unchanged unchanged", 6)
    assert list_parquet_files(warehouse.root) == initial_files

    write_month_file(published, "2023-02", 5)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fetching, "load_trips", stop)
        run()
    assert run() == ("unchanged loaded unchanged", 9)
    assert (
        list_parquet_files(f"{warehouse.trips.path}/partition_date=2023-01")
        <= initial_files
    )


def test_incompatible_files_are_rejected_and_empty_file_clears_partition(
    warehouse, published, run
):
    write_month_file(published, "2023-01", 1, payment_type=[5e9])
    write_month_file(published, "2023-02", 0)
    pq.write_table(
        pa.table({"VendorID": [1]}), published / "taxi_trips_2023-03.parquet"
    )
    assert run() == ("refused loaded refused", 4)
    assert run() == ("unchanged unchanged unchanged", 4)
    rejected_files = collect_sorted_rows(
        warehouse.sources.read().filter("action = 'refused'"), "file_name"
    )
    assert rejected_files == [
        ("taxi_trips_2023-01.parquet",),
        ("taxi_trips_2023-03.parquet",),
    ]


def test_single_large_row_group_is_sorted_by_multiple_tasks(spark, published, tmp_path):
    amounts = np.arange(2_100_000.0)
    source_path = published / "taxi_trips_2023-01.parquet"
    pickups = np.datetime64("2023-01-01", "us") + (amounts % 31).astype(
        "timedelta64[D]"
    )
    write_month_file(
        published,
        "2023-01",
        len(amounts),
        total_amount=amounts,
        tpep_pickup_datetime=pickups,
    )
    pq.write_table(pq.read_table(source_path), source_path, row_group_size=len(amounts))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    warehouse = Warehouse(session, f"{tmp_path}/warehouse", counts_hours=False)
    urls = f"{published}/taxi_trips_{{}}.parquet", f"{published}/zones.csv"
    fetching.fetch_and_load(warehouse, f"{tmp_path}/raw", ["2023-01-01"], *urls)

    # Each output file contains the rows sorted by one task.
    output_tables = [
        pq.ParquetFile(file).read() for file in list_parquet_files(warehouse.trips.path)
    ]
    assert max(map(len, output_tables)) < len(amounts) / 2
    assert all(
        table["pickup_date"].equals(table["pickup_date"].sort())
        for table in output_tables
    )
    assert np.array_equal(
        np.sort(pa.concat_tables(output_tables)["total_amount"]), amounts
    )
