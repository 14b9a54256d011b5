"""End-to-end CLI tests, from landing raw files to generating a requested report."""

import json

import pytest

from tests.raw_folder import ZONE_CSV, write_month_file
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    data_dir,
    collect_sorted_rows,
)
from tripflow.cli import main
from tripflow.plans.reports import ReportStore
from tripflow.queries.catalog import expected_sql
from tripflow.streaming.trips import LiveWeeklyTotals


def test_pipeline_runs_end_to_end(spark, warehouse, tmp_path):
    source_dir = tmp_path / "published"
    requests_dir = tmp_path / "requests"
    reports_dir = tmp_path / "reports"
    source_dir.mkdir()
    requests_dir.mkdir()
    write_month_file(source_dir, "2023-01", 3)
    write_month_file(source_dir, "2023-02", 2)
    (source_dir / "zones.csv").write_text(ZONE_CSV)
    report_request = {
        "borough": "Manhattan",
        "start_date": "2023-01-01",
        "end_date": "2024-01-01",
    }
    (requests_dir / "a.json").write_text(json.dumps(report_request))

    def run(command, *args):
        main([command, f"--warehouse={warehouse.root}", *args])

    raw_arg = f"--raw={tmp_path}/raw"
    months = ["2023-01-01", "2023-02-01"]
    url_args = (
        f"--trips-url={source_dir}/taxi_trips_{{}}.parquet",
        f"--zones-url={source_dir}/zones.csv",
    )
    run("land", raw_arg, *url_args, months[0])
    run("monthly", raw_arg, months[0])
    run("update", raw_arg, *url_args, months[1])
    run("zones", "--strict", f"{source_dir}/zones.csv")
    run("weekly", "2023-01-01")
    run(
        "report",
        f"--reports={reports_dir}",
        "b.json",
        "Manhattan",
        "2023-01-01",
        "2024-01-01",
    )
    run("withdraw", "2023-02-01")
    run("watch", f"--reports={reports_dir}", f"--requests={requests_dir}")
    main(["compact", f"--reports={reports_dir}"])

    assert collect_sorted_rows(warehouse.zone_counts.read(), "num_trips") == [(5,)]
    assert collect_sorted_rows(
        warehouse.weekly_totals.read(), "week_key", "num_trips"
    ) == [("2023-01-01", 3)]
    report_rows = collect_sorted_rows(
        ReportStore(spark, str(reports_dir)).lines(),
        "report_id",
        "day_of_week",
        "num_trips",
    )
    assert report_rows == [("a", "Tuesday", 3), ("b", "Friday", 2), ("b", "Tuesday", 3)]


def test_query_writes_result(spark, tmp_path):
    main(
        [
            "query",
            f"--data={data_dir('sf0.001')}",
            f"--out={tmp_path}/plan",
            "backfill_plan",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/plan").count() == 80


def test_streams_process_available_data_and_are_idempotent(spark, warehouse, tmp_path):
    data_arg = f"--data={data_dir('sf0.001')}"
    for _ in range(2):
        main(["follow", data_arg, "weekly-totals", f"{tmp_path}/weeks"])
        main(["reload", data_arg, f"--warehouse={warehouse.root}"])
    connection = connect_duckdb(data_dir("sf0.001"))
    assert_tables_equal(
        LiveWeeklyTotals(spark, f"{tmp_path}/weeks").read(),
        connection.sql(expected_sql("weekly_totals")),
    )
    assert_tables_equal(
        warehouse.trips.read().drop("pickup_date"),
        connection.sql(expected_sql("coerce_schema")),
    )


def test_partition_key_outside_calendar_is_usage_error(warehouse, capsys):
    with pytest.raises(SystemExit):
        main(["weekly", f"--warehouse={warehouse.root}", "2025-01-05"])
    assert "not a week key" in capsys.readouterr().err
    main(
        [
            "--calendar-end=2026-01-01",
            "weekly",
            f"--warehouse={warehouse.root}",
            "2025-01-05",
        ]
    )
