"""Queries that validate, track and process report requests."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.analytics.staleness import (
    find_reports_changed_by_reload,
    find_reports_changed_by_zones,
)
from tripflow.operators import demand, requests
from tripflow.operators.outcomes import filter_valid
from tripflow.operators.polls import filter_changed_files, detect_file_changes
from tripflow.operators.ranges import compute_request_totals
from tripflow.plans.reports import (
    ReportStore,
    validate_and_quarantine_configs,
    process_request,
    process_request_files,
    refresh_reports,
    store_request_reports,
)
from tripflow.plans.watcher import FolderWatcher, create_report_watcher
from tripflow.session import scratch_path
from tripflow.sources.raw_tables import RawTables


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a single report: Manhattan trips by hour and weekday over the winter holidays."""
    raw = RawTables(spark, data_dir)
    store = ReportStore.scratch(spark)
    request = {
        "filename": "holidays.json",
        "borough": "Manhattan",
        "start": "2023-12-01",
        "end": "2024-01-15",
    }
    return store.report(process_request(store, raw.trips(), raw.zones(), **request))


def validate_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request file with its parsed fields or rejection reason."""
    decoded = RawTables(spark, data_dir).decoded_requests()
    return decoded.select(
        "file_name", "error", "report_id", "borough", "start_time", "end_time"
    )


def report_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid request files whose report names collide, and identify which takes precedence."""
    return requests.find_report_name_collisions(
        filter_valid(RawTables(spark, data_dir).decoded_requests())
    )


def adhoc_request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a folder of request files and return the stored reports."""
    raw = RawTables(spark, data_dir)
    store = ReportStore.scratch(spark)
    process_request_files(
        store,
        requests.filter_request_files(raw.table("request_files")),
        raw.trips(),
        raw.zones(),
    )
    return store.lines().drop("poll_no")


def poll_request_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all polls of a changing request folder and return the stored reports."""
    raw = RawTables(spark, data_dir)
    store = ReportStore.scratch(spark)
    create_report_watcher(store, raw.trips, raw.zones).catch_up(
        raw.table("request_listings")
    )
    return store.lines()


def changed_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's request files that are new or modified since the previous poll."""
    return filter_changed_files(
        detect_file_changes(RawTables(spark, data_dir).table("request_listings"))
    )


def request_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watcher's stored cursor after all polls."""
    return _build_caught_up_watcher(spark, data_dir).cursor.read()


def request_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watcher's stored ledger after all polls, with one row per request file version."""
    return _build_caught_up_watcher(spark, data_dir).ledger.read()


def answer_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report lines for each valid request in the request table, quarantining invalid requests."""
    raw = RawTables(spark, data_dir)
    valid_requests = validate_and_quarantine_configs(
        ReportStore.scratch(spark), raw.table("request_configs")
    )
    return demand.build_demand_profiles(
        valid_requests, "request_id", raw.trips(), raw.zones()
    )


def demand_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each request's report to one row per hour and one column per weekday."""
    return demand.pivot_weekdays(_build_report_lines(spark, data_dir), "request_id")


def demand_stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end offsets of the weekday segments in each request's hourly stacked bar chart."""
    return demand.with_stack_offsets(
        _build_report_lines(spark, data_dir).drop("day_of_week_num"), "request_id"
    )


def report_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, row count and first ten lines of each request's report."""
    valid_requests = RawTables(spark, data_dir).valid_requests()
    return demand.build_report_previews(
        valid_requests, _build_report_lines(spark, data_dir), "request_id"
    )


def request_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's actual trip count and its reported count, which duplicate zone rows inflate."""
    raw = RawTables(spark, data_dir)
    return compute_request_totals(
        raw.valid_requests(), "request_id", raw.trips(), raw.zones()
    )


def stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose reports become stale after the pending reload."""
    raw = RawTables(spark, data_dir)
    return find_reports_changed_by_reload(
        raw.valid_requests(),
        "request_id",
        raw.trips(),
        raw.zones(),
        raw.pending_reload(),
    )


def refresh_stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reports affected by the pending reload and return all stored reports."""
    raw = RawTables(spark, data_dir)
    store = ReportStore.scratch(spark)
    valid_requests = validate_and_quarantine_configs(
        store, raw.table("request_configs")
    )
    store_request_reports(store, valid_requests, raw.trips(), raw.zones())
    refresh_reports(
        store, valid_requests, raw.trips(), raw.zones(), raw.pending_reload()
    )
    lines = demand.with_day_name(
        store.by_request_id.read().selectExpr(
            "request_id", "inline(lines)", "refreshed"
        )
    )
    return lines.select(
        "request_id", *demand.HOUR_WEEKDAY_KEYS, "day_of_week", "num_trips", "refreshed"
    )


def zone_edition_stale_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose reports become stale after the new zone file is loaded."""
    raw = RawTables(spark, data_dir)
    return find_reports_changed_by_zones(
        raw.valid_requests(),
        "request_id",
        raw.trips(),
        raw.zones(),
        raw.pending_zones(),
    )


def _build_caught_up_watcher(spark: SparkSession, data_dir: str) -> FolderWatcher:
    watcher = FolderWatcher(spark, scratch_path(spark, "watcher"))
    watcher.catch_up(RawTables(spark, data_dir).table("request_listings"))
    return watcher


def _build_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return demand.build_demand_profiles(
        raw.valid_requests(), "request_id", raw.trips(), raw.zones()
    )
