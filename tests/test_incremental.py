"""The cost of an incremental job must scale with the incoming data, not with the stored data."""

import json
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import generate_edge_case_tables, write_table, write_tables
from tests.support import (
    assert_tables_equal,
    parse_datetime,
    connect_duckdb,
    list_parquet_files,
    collect_sorted_rows,
    stop,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.operators.deliveries import Reload
from tripflow.operators.demand import build_demand_profiles, build_demand_profile
from tripflow.operators.polls import run_key
from tripflow.plans.ledger import RunLedger
from tripflow.plans.loads import overwrite_months, delete_month
from tripflow.plans.replay import replay_partition_runs, run_log_with_missed_trips
from tripflow.plans.reports import (
    ReportStore,
    process_request_files,
    refresh_reports,
    store_request_reports,
)
from tripflow.plans.warehouse import Warehouse
from tripflow.queries.catalog import expected_sql
from tripflow.schemas import BIGINT, REQUEST_FILES, schema_of
from tripflow.session import create_small_dataframe
from tripflow.sources.raw_tables import RawTables
from tripflow.sources.versioned import VersionedTable
from tripflow.streaming.trips import (
    LiveBusySessions,
    LiveDistinctTrips,
    LiveStandingReports,
)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return RawTables(
        spark,
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()),
    )


@pytest.fixture
def paged(spark):
    """Return a session that writes few files with small Parquet pages and disables AQE to keep scan metrics accessible."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("parquet.page.row.count.limit", "100")
    return session


def count_rows_scanned(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def count_rows_written(folder, write_fn):
    existing_files = list_parquet_files(folder)
    write_fn()
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(folder) - existing_files
    )


def corrupt_files(files):
    for file in files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")


def request_report(store, pickups, zones_df, start, end):
    body = json.dumps({"borough": "Bronx", "start_date": start, "end_date": end})
    process_request_files(
        store,
        create_small_dataframe(store.spark, [("a.json", True, 0, body)], REQUEST_FILES),
        pickups,
        zones_df,
    )
    return collect_sorted_rows(store.report("a"))


def test_versioned_upsert_appends_only_input_rows_and_preserves_reader_snapshot(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), schema_of(id=BIGINT, value=BIGINT), ["id"]
    )
    table.upsert(spark.range(20_000).selectExpr("id", "0L AS value"))
    snapshot_df = table.read()
    for value in (1, 2, 3):
        updates_df = spark.range(100).selectExpr("id", f"{value} AS value")
        assert count_rows_written(tmp_path, partial(table.upsert, updates_df)) == 100
    assert collect_sorted_rows(snapshot_df.groupBy("value").count()) == [(0, 20_000)]
    for _ in range(2):
        assert collect_sorted_rows(table.read().groupBy("value").count()) == [
            (0, 19_900),
            (3, 100),
        ]
        table.compact()
    assert len(list(tmp_path.glob("write_no=*"))) == 1


def test_ledger_scans_and_writes_few_rows_for_small_batch(paged, tmp_path):
    def create_file_versions(start, end):
        files_df = paged.range(start, end).selectExpr(
            "string(id) AS file_name", "id * 3600000 AS mtime_ms"
        )
        return files_df.select(run_key(), "*").selectExpr(
            "*", "1L AS poll_no", "'{}' AS body", "1L AS times_offered"
        )

    ledger = RunLedger(paged, str(tmp_path))
    ledger.record(1, create_file_versions(0, 20_000), create_file_versions(0, 0))
    matched_df = ledger.lookup(create_file_versions(19_998, 20_003))
    assert count_rows_scanned(matched_df) <= 200 and matched_df.count() == 2
    updates_df = create_file_versions(19_998, 20_000).selectExpr(
        "run_key", "file_name", "mtime_ms", "2L AS times_offered"
    )
    assert (
        count_rows_written(
            tmp_path,
            lambda: ledger.record(2, create_file_versions(20_000, 20_003), updates_df),
        )
        == 5
    )
    ledger.compact()
    assert collect_sorted_rows(
        ledger.read().groupBy("body", "times_offered").count()
    ) == [("{}", 1, 20_001), ("{}", 2, 2)]
    assert ledger.last_pass() == 2


def test_trip_deduplication_prunes_lookup_by_pickup_date(paged, tmp_path):
    job = LiveDistinctTrips(paged, str(tmp_path))
    start = parse_datetime("2023-01-01")
    job.apply_batch(
        create_trips_df(
            paged,
            [trip(start + timedelta(minutes=10 * step)) for step in range(12_000)],
        ),
        0,
    )
    batch_df = create_trips_df(
        paged,
        [trip("2023-01-05"), trip("2023-02-05"), trip("2023-03-05 00:01"), trip(None)],
    )
    dates_df = batch_df.selectExpr("date(pickup_datetime) AS pickup_date")
    assert count_rows_scanned(job.table.read_alongside(dates_df)) < 1200
    assert count_rows_written(tmp_path, lambda: job.apply_batch(batch_df, 1)) == 2


def test_late_arriving_pickup_merges_sessions_across_midnight_and_rewrites_only_its_month(
    spark, tmp_path
):
    job = LiveBusySessions(spark, str(tmp_path))
    isolated_trips = [
        trip(parse_datetime("2023-03-01") + timedelta(hours=step))
        for step in range(2000)
    ]
    job.apply_batch(
        create_trips_df(
            spark, [trip("2023-01-31 23:40"), trip("2023-02-01 00:20"), *isolated_trips]
        ),
        0,
    )
    assert (
        count_rows_written(
            tmp_path,
            lambda: job.apply_batch(create_trips_df(spark, [trip("2023-02-01")]), 1),
        )
        == 1
    )
    assert collect_sorted_rows(job.read()) == [
        (1, parse_datetime("2023-01-31 23:40"), parse_datetime("2023-02-01 00:20"), 3)
    ]


def test_request_added_after_restart_is_backfilled(spark, awkward, tmp_path):
    source = RawTables(spark, tmp_path / "arrivals")
    rows = generate_edge_case_tables()["raw_trips"]
    for batch, request_id_limit in [(rows[:600], 30), (rows[600:], 60), ([], 80)]:
        if batch:
            write_table(
                tmp_path
                / "arrivals"
                / "raw_trips.parquet"
                / f"{request_id_limit}.parquet",
                "raw_trips",
                batch,
            )
        requests_df = awkward.valid_requests().filter(
            f"request_id < {request_id_limit}"
        )
        job = LiveStandingReports(
            spark, f"{tmp_path}/live", requests_df, awkward.zones()
        )
        job.start(source.trip_stream()).awaitTermination()
    assert_tables_equal(
        job.read(),
        connect_duckdb(awkward.folder).sql(expected_sql("stream_standing_requests")),
    )


def test_hourly_counts_match_trips_after_reload_and_month_deletion(awkward, warehouse):
    def assert_profiles_match():
        requests_df = awkward.valid_requests()
        zones_df = awkward.zones()
        hourly_df = warehouse.hourly.pickups_for(requests_df)
        trips_df = warehouse.trips.read()
        profiles = [
            collect_sorted_rows(
                build_demand_profiles(requests_df, "request_id", df, zones_df)
            )
            for df in (hourly_df, trips_df)
        ]
        assert profiles[0] == profiles[1] != []

    overwrite_months(warehouse, Reload(awkward.file_months(), awkward.trips()))
    november_files = list_parquet_files(
        f"{warehouse.hourly.table.path}/partition_date=2023-11"
    )
    overwrite_months(warehouse, awkward.pending_reload())
    assert_profiles_match()
    delete_month(warehouse, "2023-06")
    assert_profiles_match()
    assert sorted(warehouse.hourly.table.partitions()) == sorted(
        warehouse.trips.partitions()
    )
    assert (
        november_files
        and list_parquet_files(f"{warehouse.hourly.table.path}/partition_date=2023-11")
        == november_files
    )


def test_full_hours_skip_trip_files_and_partial_hour_scans_only_its_day(
    paged, tmp_path
):
    warehouse = Warehouse(paged, f"{tmp_path}/warehouse")
    store = ReportStore(paged, f"{tmp_path}/reports")
    trips_df = create_trips_df(
        paged,
        [
            trip(parse_datetime("2023-01-01") + timedelta(minutes=5 * step))
            for step in range(8000)
        ],
    )
    zones_df = create_zones_df(paged, [(1, "A", "Bronx", None)])
    overwrite_months(warehouse, Reload(["2023-01"], trips_df.coalesce(1)))

    unaligned_range_df = paged.sql(
        "SELECT TIMESTAMP_NTZ '2023-01-03 08:12' AS start_time, TIMESTAMP_NTZ '2023-01-20' AS end_time"
    )
    pickups_df = warehouse.hourly.pickups_for(unaligned_range_df)
    pickups_df.collect()
    trip_scan = pickups_df._jdf.queryExecution().executedPlan().collectLeaves().last()
    assert 288 <= trip_scan.metrics().apply("numOutputRows").value() <= 500

    corrupt_files(list_parquet_files(warehouse.trips.path))
    bounds = "2023-01-03 08:00:00", "9999-01-01"
    assert request_report(
        store, warehouse.hourly, zones_df, *bounds
    ) == collect_sorted_rows(build_demand_profile(trips_df, zones_df, "Bronx", *bounds))


def test_interrupted_hourly_refresh_keeps_stale_counts_but_does_not_serve_them(
    spark, warehouse, monkeypatch
):
    overwrite_months(warehouse, Reload(["2023-01"], create_trips_df(spark, [trip()])))
    reload = Reload(["2023-01"], create_trips_df(spark, [trip()] * 3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.hourly.table, "replace_partitions", stop)
        overwrite_months(warehouse, reload)
    assert collect_sorted_rows(warehouse.hourly.table.read(), "num_trips") == [(1,)]
    assert collect_sorted_rows(warehouse.hourly.read(), "num_trips") == [(3,)]
    warehouse.hourly.refresh()
    assert collect_sorted_rows(warehouse.hourly.table.read(), "num_trips") == [(3,)]


def test_refresh_rewrites_only_stale_reports_and_is_idempotent(
    spark, awkward, tmp_path
):
    store = ReportStore(spark, str(tmp_path))
    inputs = (awkward.valid_requests(), awkward.trips(), awkward.zones())
    stale_count = len(connect_duckdb(awkward.folder).sql(expected_sql("stale_reports")))
    assert (
        0
        < stale_count
        < count_rows_written(tmp_path, lambda: store_request_reports(store, *inputs))
    )
    for expected in (stale_count, 0):
        assert (
            count_rows_written(
                tmp_path,
                lambda: refresh_reports(store, *inputs, awkward.pending_reload()),
            )
            == expected
        )
    assert (
        count_rows_written(tmp_path, lambda: store_request_reports(store, *inputs)) == 0
    )


def test_replay_resumes_from_run_log_after_interruption(
    awkward, warehouse, monkeypatch
):
    runs_df = awkward.table("partition_runs")
    replay_partition_runs(
        warehouse, runs_df.filter("ordered_at < '2023-07-01'"), awkward.trips()
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.run_log, "upsert", stop)
        replay_partition_runs(warehouse, runs_df, awkward.trips())
    for _ in range(2):
        replay_partition_runs(warehouse, runs_df, awkward.trips())
    assert_tables_equal(
        run_log_with_missed_trips(warehouse),
        connect_duckdb(awkward.folder).sql(expected_sql("replay_run_orders")),
    )
    weekly_runs_df = warehouse.run_log.read().filter(
        "job_name = 'weekly' AND num_trips > 0"
    )
    stored_totals = collect_sorted_rows(
        warehouse.weekly_totals.read(), "week_key", "num_trips"
    )
    assert stored_totals == collect_sorted_rows(
        weekly_runs_df, "partition_key", "num_trips"
    )
    assert (
        warehouse.rejected_orders.read().count() + warehouse.run_log.read().count()
        == runs_df.count()
    )
