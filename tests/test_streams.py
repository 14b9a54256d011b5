"""Streaming results must match the batch result, regardless of arrival order or where a stream is interrupted."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.odd_tables import generate_edge_case_tables, write_table, write_tables
from tests.support import assert_tables_equal, connect_duckdb, collect_sorted_rows
from tripflow.plans.reports import ReportStore
from tripflow.queries.catalog import expected_sql
from tripflow.sources.raw_tables import RawTables
from tripflow.streaming import trips
from tripflow.streaming.deliveries import stream_trip_loads
from tripflow.streaming.requests import (
    run_order_table,
    stream_reports,
    stream_run_orders,
)

TABLES = generate_edge_case_tables(seed=2)
LIVE_TABLES = {
    "stream_weekly_totals": lambda raw, path: trips.LiveWeeklyTotals(raw.spark, path),
    "stream_zone_counts": lambda raw, path: trips.LiveZoneCounts(
        raw.spark, path, raw.zones()
    ),
    "stream_sliding_demand": lambda raw, path: trips.LiveSlidingDemand(
        raw.spark, path, raw.zones()
    ),
    "stream_zone_busy_spells": lambda raw, path: trips.LiveBusySessions(
        raw.spark, path
    ),
    "stream_distinct_trips": lambda raw, path: trips.LiveDistinctTrips(raw.spark, path),
    "stream_standing_requests": lambda raw, path: trips.LiveStandingReports(
        raw.spark, path, raw.valid_requests(), raw.zones()
    ),
}


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    return RawTables(spark, write_tables(tmp_path_factory.mktemp("whole"), TABLES))


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Feed a table to a stream in batches, restarting the stream for each. The second batch is replayed."""
    source = RawTables(spark, tmp_path / "arrivals")
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_before_checkpoint(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, process_then_fail)

    def run(name, batches, start_query):
        for index, rows in enumerate(batches):
            write_table(
                tmp_path / "arrivals" / f"{name}.parquet" / f"{index}.parquet",
                name,
                rows,
            )
            if index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", fail_before_checkpoint
                    )
                    start_query(source).awaitTermination()
            start_query(source).awaitTermination()

    return run


def split_into_random_thirds(name):
    rows = random.Random(3).sample(TABLES[name], len(TABLES[name]))
    return [rows[start::3] for start in range(3)]


def assert_equals_batch(result, raw_tables, name):
    assert_tables_equal(
        result, connect_duckdb(raw_tables.folder).sql(expected_sql(name))
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_tables_match_batch_results(whole, deliver, tmp_path, name):
    live = LIVE_TABLES[name](whole, str(tmp_path / "live"))
    deliver(
        "raw_trips",
        split_into_random_thirds("raw_trips"),
        lambda source: live.start(source.trip_stream()),
    )
    assert_equals_batch(
        live.read().drop("borough") if name == "stream_zone_counts" else live.read(),
        whole,
        name,
    )


def test_reports_keep_latest_request_regardless_of_arrival_order(
    spark, whole, deliver, tmp_path
):
    store = ReportStore(spark, str(tmp_path / "reports"))
    deliver(
        "request_files",
        split_into_random_thirds("request_files"),
        lambda source: stream_reports(
            store, source.stream("request_files"), whole.trips, whole.zones
        ),
    )
    assert_equals_batch(store.lines().drop("poll_no"), whole, "stream_request_reports")
    invalid = whole.decoded_requests().filter("error IS NOT NULL")
    assert collect_sorted_rows(
        store.rejected_files.read(), "file_name", "error"
    ) == collect_sorted_rows(invalid, "file_name", "error")


def test_creates_one_run_order_per_request_version(spark, whole, deliver, tmp_path):
    orders = run_order_table(spark, str(tmp_path / "orders"))
    batches = split_into_random_thirds("request_listings")
    deliver(
        "request_listings",
        batches,
        lambda source: stream_run_orders(orders, source.stream("request_listings")),
    )
    assert_equals_batch(
        orders.read().select("run_key", "file_name", "mtime_ms"),
        whole,
        "stream_request_versions",
    )


def test_older_delivery_does_not_overwrite_newer(whole, deliver, warehouse):
    by_id = {row["delivery_id"]: row for row in TABLES["trip_deliveries"]}
    warehouse.trips.replace(whole.trips())
    deliver(
        "trip_deliveries",
        [
            [by_id[delivery_id] for delivery_id in batch]
            for batch in ([2, 8, 5], [4, 6, 3], [1, 7, 2, 1])
        ],
        lambda source: stream_trip_loads(
            warehouse,
            source.stream("trip_deliveries"),
            lambda: whole.table("reissued_trips"),
        ),
    )
    assert_equals_batch(
        warehouse.trips.read().drop("pickup_date"), whole, "reload_trip_months"
    )
    assert_equals_batch(
        warehouse.deliveries.read().drop("fetched_at", "http_status", "url"),
        whole,
        "check_deliveries",
    )


def test_polling_stream_stays_active_and_enforces_minimum_interval(
    spark, whole, tmp_path
):
    live = trips.LiveWeeklyTotals(spark, str(tmp_path))
    with pytest.raises(ValueError, match="at least 5 seconds"):
        live.start(whole.trip_stream(), poll_seconds=4)
    query = live.start(whole.trip_stream(files_per_batch=1), poll_seconds=5)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_equals_batch(live.read(), whole, "stream_weekly_totals")
