"""Tests for trip and zone file loads, reloads of republished months, and scheduled jobs."""

import json
from datetime import UTC, date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.raw_folder import ZONE_CSV, write_month_file
from tests.support import (
    SQUARE_WKT,
    assert_tables_equal,
    parse_datetime,
    connect_duckdb,
    data_dir,
    list_parquet_files,
    collect_sorted_rows,
    stop,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.operators.deliveries import Reload
from tripflow.periods import DEFAULT_CALENDAR, Calendar
from tripflow.plans import scheduled
from tripflow.plans.curated import ValidatedTrips, build_trip_calendar
from tripflow.plans.loads import load_trips, load_zones
from tripflow.plans.rollups import weekly_rollup, zone_rollup
from tripflow.plans.warehouse import Warehouse
from tripflow.queries.catalog import expected_sql
from tripflow.queries.loads import load_audit
from tripflow.schemas import RAW_TRIPS
from tripflow.sources.raw_tables import RawTables


@pytest.fixture
def raw(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    write_month_file(folder, "2023-01", 3)
    write_month_file(folder, "2023-02", 12)
    (folder / "taxi_zones.csv").write_text(ZONE_CSV)
    return folder


def month_sizes(warehouse):
    return dict(warehouse.trips.read().groupBy("partition_date").count().collect())


def test_reload_casts_drifted_types_and_preserves_other_partitions(
    spark, warehouse, raw
):
    load_trips(warehouse, str(raw), ["2023-01", "2023-02"])
    february_files = list_parquet_files(
        f"{warehouse.trips.path}/partition_date=2023-02"
    )
    utc_timestamps = pa.array(
        [parse_datetime("2023-03-12 02:30").replace(tzinfo=UTC)] * 2
    )
    write_month_file(
        raw,
        "2023-01",
        2,
        payment_type=[2.5, 3.5],
        VendorID=["7", None],
        tpep_pickup_datetime=utc_timestamps,
    )
    load_trips(warehouse, str(raw), ["2023-01"])

    january_df = Warehouse(spark.newSession(), warehouse.root).trips.read(["2023-01"])
    expected = [
        (2, 7, parse_datetime("2023-03-12 02:30")),
        (4, None, parse_datetime("2023-03-12 02:30")),
    ]
    assert (
        collect_sorted_rows(january_df, "payment_type", "vendor_id", "pickup_datetime")
        == expected
    )
    assert (
        list_parquet_files(f"{warehouse.trips.path}/partition_date=2023-02")
        == february_files
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_overflow_fails_load_and_empty_file_clears_partition(
    spark, tmp_path, raw, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    load_trips(warehouse, str(raw), ["2023-01", "2023-02"])
    write_month_file(raw, "2023-01", 2, payment_type=[1.0, 5e9])
    with pytest.raises(PySparkException, match="payment_type does not fit int"):
        load_trips(warehouse, str(raw), ["2023-01"])
    assert month_sizes(warehouse) == {"2023-01": 3, "2023-02": 12}
    write_month_file(raw, "2023-01", 0)
    load_trips(warehouse, str(raw), ["2023-01"])
    assert month_sizes(warehouse) == {"2023-02": 12}


def test_audit_records_total_row_count_after_each_month(warehouse, raw):
    load_trips(warehouse, str(raw), ["2023-02", "2023-01"])
    load_trips(warehouse, str(raw), ["2023-01"])
    audit_rows = collect_sorted_rows(
        warehouse.audit.read(), "partition_key", "row_count", "preview_rows", "preview"
    )
    assert [entry[:3] for entry in audit_rows] == [
        ("2023-01", 3, 3),
        ("2023-01", 15, 10),
        ("2023-02", 15, 10),
    ]
    assert [len(json.loads(entry[3])) for entry in audit_rows] == [3, 10, 10]
    assert {row["partition_date"] for row in json.loads(audit_rows[0][3])} == {
        "2023-01"
    }


def test_reload_audit_counts_retained_rows_without_reading_other_partitions(
    warehouse, raw
):
    months = ["2023-01", "2023-02", "2023-03"]
    for month in months:
        write_month_file(raw, month, 10)
    load_trips(warehouse, str(raw), months)
    load_trips(warehouse, str(raw), months)
    for file in list_parquet_files(warehouse.trips.path):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    write_month_file(raw, "2023-02", 14)
    load_trips(warehouse, str(raw), ["2023-02"])
    audit_rows = collect_sorted_rows(
        warehouse.audit.read(), "recorded_at", "partition_key", "row_count"
    )
    assert [count for _, _, count in audit_rows] == [10, 20, 30, 30, 30, 30, 34]


def test_initial_load_audit_has_running_counts_and_previews(spark):
    audit_df = load_audit(spark, data_dir("sf0.001"))
    expected = connect_duckdb(data_dir("sf0.001")).sql(
        expected_sql("audited_row_counts")
    )
    assert_tables_equal(audit_df.drop("preview_rows", "preview"), expected)
    for row in audit_df.collect():
        assert (
            row.preview_rows
            == len(json.loads(row.preview))
            == (5 if row.dataset == "zone_counts" else 10)
        )


@pytest.mark.parametrize(
    "bad_line", ["3,1.0,,Short", "3,1.0,,Odd,n/a,Bronx", "3,1.0,,Long,3,Bronx,extra"]
)
def test_malformed_zone_lines_fail_in_strict_mode_and_are_quarantined_otherwise(
    warehouse, raw, bad_line
):
    path = raw / "taxi_zones.csv"
    load_zones(warehouse, str(path))
    initial_zones = [
        (1, 'Quay, "Old"', "Manhattan", SQUARE_WKT, 1),
        (2, "Flats", "Queens", None, 2),
    ]
    assert collect_sorted_rows(warehouse.zones.read()) == initial_zones

    # Append a deliberately malformed line, followed by a valid one.
    path.write_text(f"{ZONE_CSV}{bad_line}\n4,1.0,,New,4,Bronx\n")
    with pytest.raises(ValueError, match="line 4"):
        load_zones(warehouse, str(path), strict=True)
    assert collect_sorted_rows(warehouse.zones.read()) == initial_zones

    load_zones(warehouse, str(path))
    assert collect_sorted_rows(warehouse.zones.read()) == [
        *initial_zones,
        (4, "New", "Bronx", None, 4),
    ]
    assert collect_sorted_rows(
        warehouse.rejected_zone_lines.read(), "line_no", "line_text"
    ) == [(4, bad_line)]


def test_direct_load_and_monthly_job_load_published_zones_identically(
    spark, warehouse, raw
):
    lines = collect_sorted_rows(
        RawTables(spark, data_dir("sf0.001")).table("zone_csv_lines")
    )
    (raw / "taxi_zones.csv").write_text("".join(f"{text}\n" for _, text in lines))
    expected = connect_duckdb(data_dir("sf0.001")).sql(expected_sql("load_zones"))
    for load in (
        load_zones,
        lambda _warehouse, _path: scheduled.run_monthly_update(warehouse, str(raw), []),
    ):
        warehouse.zones.replace(create_zones_df(spark, []))
        load(warehouse, f"{raw}/taxi_zones.csv")
        assert_tables_equal(warehouse.zones.read().drop("zone_row"), expected)
        rejected_lines = collect_sorted_rows(
            warehouse.rejected_zone_lines.read(), "line_no", "line_text"
        )
        assert 0 < len(rejected_lines) == len(lines) - 1 - len(expected)
        assert all(lines[line_no - 1][1] == text for line_no, text in rejected_lines)


def test_zone_csv_requires_only_four_columns_and_supports_multiline_fields(
    warehouse, raw
):
    # The fifth line is deliberately malformed.
    lines = [
        "borough,the_geom,LocationID,zone",
        'Bronx,"",1,"two',
        '""or"" three',
        'lines"',
    ]
    lines += ['Bronx,"open,2,B', "Queens,,3,C", ',"a', 'b",4,']
    (raw / "zones.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    load_zones(warehouse, f"{raw}/zones.csv")
    assert collect_sorted_rows(warehouse.zones.read()) == [
        (1, 'two\r\n"or" three\r\nlines', "Bronx", None, 1),
        (3, "C", "Queens", None, 5),
        (4, None, None, "a\r\nb", 6),
    ]
    assert collect_sorted_rows(warehouse.rejected_zone_lines.read()) == [
        (5, lines[4], "bad_quotes")
    ]

    (raw / "zones.csv").write_text("LocationID,zone\n1,A\n")
    with pytest.raises(ValueError, match="lacks"):
        load_zones(warehouse, f"{raw}/zones.csv")
    assert warehouse.zones.read().count() == 3


def test_calendar_includes_only_complete_windows():
    assert (len(DEFAULT_CALENDAR.month_keys()), len(DEFAULT_CALENDAR.week_keys())) == (
        15,
        65,
    )
    unaligned_calendar = Calendar(date(2023, 1, 20), date(2023, 3, 4))
    assert unaligned_calendar.month_keys() == ["2023-02-01"]
    assert (unaligned_calendar.week_keys()[0], unaligned_calendar.week_keys()[-1]) == (
        "2023-01-22",
        "2023-02-19",
    )


@pytest.mark.parametrize(
    "key", ["2022-12-01", "2024-04-01", "2023-01-15", "2023-01", None]
)
def test_monthly_job_rejects_invalid_keys_before_loading(warehouse, raw, key):
    with pytest.raises(ValueError, match="not a month key"):
        scheduled.run_monthly_update(warehouse, str(raw), ["2023-01-01", key])
    assert warehouse.trips.partitions() == []


@pytest.mark.parametrize("step", ["load_zones", "store_zone_map"])
def test_monthly_job_recovers_after_interruption(warehouse, raw, monkeypatch, step):
    keys = ["2023-02-01", "2023-01-01", "2023-02-01"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scheduled, step, stop)
        scheduled.run_monthly_update(warehouse, str(raw), keys)
    scheduled.run_monthly_update(warehouse, str(raw), keys)
    assert month_sizes(warehouse) == {"2023-01": 3, "2023-02": 12}
    assert collect_sorted_rows(
        warehouse.zone_map.read(), "num_trips", "shade", "max_x", "in_view"
    ) == [(15, 0.0, 1.0, False)]
    assert set(warehouse.audit.partitions()) == {
        "trips",
        "zones",
        "zone_counts",
        "zone_map",
    }


def test_weekly_job_overwrites_and_clears_only_requested_weeks(spark, warehouse):
    initial_df = create_trips_df(
        spark, [trip("2023-01-02"), trip("2023-01-09"), trip("2023-01-16")]
    )
    scheduled.run_weekly_update(
        warehouse, initial_df, ["2023-01-01", "2023-01-08", "2023-01-15"]
    )
    scheduled.run_weekly_update(
        warehouse,
        create_trips_df(spark, [trip("2023-01-02")] * 2),
        ["2023-01-01", "2023-01-08"],
    )
    assert collect_sorted_rows(
        warehouse.weekly_totals.read(), "week_key", "num_trips"
    ) == [("2023-01-01", 2), ("2023-01-15", 1)]
    assert ("2023-01-08", 0, "[]") in collect_sorted_rows(
        warehouse.audit.read(), "partition_key", "row_count", "preview"
    )
    with pytest.raises(ValueError, match="not a week key"):
        scheduled.run_weekly_update(warehouse, initial_df, ["2023-01-02"])


def test_weekly_rollup_recomputes_only_affected_weeks(spark, tmp_path):
    rollup = weekly_rollup(spark, str(tmp_path))
    other_partition_trips = [
        trip(day, partition_date="2023-02") for day in ("2023-01-03", "2004-01-06")
    ]
    rollup.rebuild(
        create_trips_df(
            spark, [trip("2023-01-03"), trip("2023-01-10"), *other_partition_trips]
        )
    )
    unaffected_files = list_parquet_files(tmp_path / "shard=2004")
    reload = Reload(["2023-01"], create_trips_df(spark, [trip("2023-01-17")] * 2))
    expected = [
        (parse_datetime("2004-01-06"), 1, 1),
        (parse_datetime("2023-01-03"), 1, 2),
        (parse_datetime("2023-01-17"), 2, 0),
    ]
    assert (
        collect_sorted_rows(
            rollup.apply(reload), "period", "num_trips", "previous_trips"
        )
        == expected
    )
    assert collect_sorted_rows(rollup.apply(reload), "period", "num_trips") == [
        row[:2] for row in expected
    ]
    assert (
        unaffected_files
        and list_parquet_files(tmp_path / "shard=2004") == unaffected_files
    )


def test_zone_rollup_drops_zones_with_no_remaining_trips(spark, tmp_path):
    zones_df = create_zones_df(
        spark, [(1, None, "Manhattan", SQUARE_WKT), (2, "B", "Manhattan", SQUARE_WKT)]
    )
    rollup = zone_rollup(spark, str(tmp_path), zones_df)
    rollup.rebuild(
        create_trips_df(
            spark, [trip(zone=1), trip(zone=2), trip(zone=1, partition_date="2023-02")]
        )
    )
    assert collect_sorted_rows(
        rollup.apply(Reload(["2023-01"], create_trips_df(spark, [])))
    ) == [(None, SQUARE_WKT, 1, 2)]


def test_trip_calendar_rebuild_drops_stale_partitions(spark, tmp_path):
    build_trip_calendar(
        create_trips_df(spark, [trip("2004-01-01"), trip(None)]), str(tmp_path)
    )
    assert build_trip_calendar(
        create_trips_df(spark, [trip("2023-01-01")]), str(tmp_path)
    ).partitions() == ["2023-01"]


def test_rerun_overwrites_month_in_clean_and_quarantine_tables(spark, tmp_path):
    def create_raw_trip_df(month, amount):
        timestamp = parse_datetime(f"{month}-05")
        row = dict.fromkeys(
            ["tpep_pickup_datetime", "tpep_dropoff_datetime"], timestamp
        )
        row |= {
            "file_month": month,
            "pulocationid": 1,
            "dolocationid": 1,
            "trip_distance": 0.0,
        }
        return spark.createDataFrame(
            [row | {"total_amount": amount, "tip_amount": 2.0}], RAW_TRIPS
        )

    validated_trips = ValidatedTrips(spark, str(tmp_path))
    zones_df = create_zones_df(spark, [(1, "A", "Bronx", None)] * 2)
    validated_trips.replace_months(
        create_raw_trip_df("2023-01", -1.0).union(create_raw_trip_df("2023-02", -1.0)),
        zones_df,
        ["2023-01", "2023-02"],
    )
    validated_trips.replace_months(
        create_raw_trip_df("2023-01", 0.0).union(create_raw_trip_df("2023-02", 0.0)),
        zones_df,
        ["2023-01"],
    )
    assert collect_sorted_rows(validated_trips.verdict_counts()) == [
        ("2023-01", "clean", 1),
        ("2023-02", "bad_measure", 1),
    ]
    assert collect_sorted_rows(
        validated_trips.quarantine.read().drop("verdict")
    ) == collect_sorted_rows(create_raw_trip_df("2023-02", -1.0))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_large_partition_of_identical_trips_is_sorted_in_small_chunks(
    spark, raw, tmp_path, monkeypatch, adaptive
):
    monkeypatch.setattr("tripflow.sources.tables._MOST_SORTED_ROWS", 2000)
    monkeypatch.setattr("tripflow.sources.tables._PORTION_ROWS", 500)
    write_month_file(raw, "2023-01", 6000)
    write_month_file(raw, "2023-02", 1500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    warehouse = Warehouse(session, f"{tmp_path}/warehouse", counts_hours=False)
    load_trips(warehouse, str(raw), ["2023-01", "2023-02"])

    # Each output file contains the rows sorted by one task.
    january_row_counts, february_row_counts = (
        [
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(
                f"{warehouse.trips.path}/partition_date={month}"
            )
        ]
        for month in ("2023-01", "2023-02")
    )
    assert sum(january_row_counts) == 6000 and max(january_row_counts) <= 1000
    assert february_row_counts == [1500]
