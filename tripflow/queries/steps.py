"""Standalone queries that run individual pipeline steps so their output can be inspected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import basics, geometry, times
from tripflow.operators import (
    demand,
    maps,
    metrics,
    ordering,
    partitions,
    polls,
    requests,
    trips,
    zones,
)
from tripflow.operators.outcomes import filter_valid
from tripflow.operators.ranges import compute_request_totals
from tripflow.periods import DEFAULT_CALENDAR
from tripflow.plans.reports import ReportStore, process_request_files
from tripflow.plans.warehouse import Warehouse
from tripflow.schemas import TRIPS
from tripflow.sources.raw_tables import RawTables


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip Parquet files with their source schema."""
    return spark.read.parquet(RawTables(spark, data_dir).path("raw_trips"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trips table for SQL access and read it by name."""
    return (
        _build_loaded_warehouse(spark, data_dir)
        .trips.register("stored_trips")
        .to(TRIPS)
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month after calling ``ensure`` on an existing trips table."""
    table = _build_loaded_warehouse(spark, data_dir).trips
    table.ensure()
    return ordering.row_count(table.read(), "partition_date")


def delete_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after deleting its latest monthly partition."""
    table = _build_loaded_warehouse(spark, data_dir).trips
    table.delete_partition(max(table.partitions(), default=None))
    return table.read().to(TRIPS)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after appending the reissued rows to the initial load."""
    table = _build_loaded_warehouse(spark, data_dir).trips
    table.append(RawTables(spark, data_dir).pending_reload().trips)
    return table.read().to(TRIPS)


def replace_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month after overwriting the partitions of the reissued months."""
    table = _build_loaded_warehouse(spark, data_dir).trips
    reload = RawTables(spark, data_dir).pending_reload()
    table.replace_partitions(reload.trips, reload.months)
    return ordering.row_count(table.read(), "partition_date")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips table after a full refresh with only the reissued months."""
    table = _build_loaded_warehouse(spark, data_dir).trips
    table.replace(RawTables(spark, data_dir).pending_reload().trips)
    return table.read().to(TRIPS)


def save_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weekly totals by week key and return the stored rows."""
    table = Warehouse.scratch(spark).weekly_totals
    totals_df = metrics.weekly_totals(_trips(spark, data_dir))
    table.upsert(totals_df.withColumn("week_key", times.week_key("period")))
    return table.read()


def save_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the reports and return the source file and row count of each, including empty reports."""
    raw = RawTables(spark, data_dir)
    store = ReportStore.scratch(spark)
    process_request_files(
        store,
        requests.filter_request_files(raw.table("request_files")),
        raw.trips(),
        raw.zones(),
    )
    return store.reports.read().select("report_id", "file_name", "row_count")


def project_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten retained columns of the raw trips and rename them to match the trips table."""
    return trips.project_trips(RawTables(spark, data_dir).table("raw_trips"))


def coerce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the rows of the current deliveries to the declared schema, resolving type drift."""
    return RawTables(spark, data_dir).pending_reload().trips


def tag_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed trips, each tagged with the month of its source file."""
    return _trips(spark, data_dir)


def project_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw zone columns to match the zones table and add each row's pickup count."""
    raw = RawTables(spark, data_dir)
    return metrics.with_pickup_count(
        zones.project_zones(raw.table("raw_zones")), raw.trips()
    )


def filter_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Manhattan zone rows with their pickup counts."""
    return zones.filter_borough(project_zones(spark, data_dir), metrics.MAP_BOROUGH)


def filter_has_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone rows that have a geometry, with their pickup counts."""
    return zones.filter_has_geometry(project_zones(spark, data_dir))


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips picked up within the default calendar's date range."""
    return trips.filter_time_range(
        _trips(spark, data_dir), DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end
    )


def filter_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in the requested weekly partitions."""
    raw = RawTables(spark, data_dir)
    return trips.filter_weeks(
        raw.trips(),
        partitions.get_requested_partition_keys(
            raw.table("partition_runs"), partitions.WEEKLY
        ),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request config with its parsed time range or validation error."""
    validated_df = requests.validate_requests(
        RawTables(spark, data_dir).table("request_configs")
    )
    return validated_df.select("request_id", "error", "start_time", "end_time")


def join_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to every zone row matching its pickup zone, omitting the geometry."""
    raw = RawTables(spark, data_dir)
    return zones.join_pickup_zone(raw.trips(), raw.zones().drop("geometry"))


def semi_join_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips picked up in Manhattan, using a semi join to avoid duplicating rows."""
    raw = RawTables(spark, data_dir)
    return zones.semi_join_borough(raw.trips(), raw.zones(), metrics.MAP_BOROUGH)


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals of the matching trips for each valid request file."""
    raw = RawTables(spark, data_dir)
    return compute_request_totals(
        filter_valid(raw.decoded_requests()), "file_name", raw.trips(), raw.zones()
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report rows for each valid request file, before deduplication by report name."""
    raw = RawTables(spark, data_dir)
    valid_df = filter_valid(raw.decoded_requests())
    return demand.build_demand_profiles(valid_df, "file_name", raw.trips(), raw.zones())


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and modified request files in each poll."""
    changes_df = polls.detect_file_changes(
        RawTables(spark, data_dir).table("request_listings")
    )
    return ordering.row_count(
        polls.filter_changed_files(changes_df), "poll_no", "change"
    )


def snapshot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor as of the latest poll, derived from the listings alone."""
    listings_df = RawTables(spark, data_dir).table("request_listings")
    return polls.get_cursor_snapshot(
        polls.detect_file_changes(listings_df),
        listings_df.agg(F.max("poll_no")).first()[0],
    )


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unprocessed file versions, treating those in the first poll as already processed."""
    listings_df = RawTables(spark, data_dir).table("request_listings")
    first_poll_df = listings_df.filter(
        F.col("poll_no") == listings_df.agg(F.min("poll_no")).first()[0]
    )
    processed_df = requests.filter_request_files(first_poll_df).select(polls.run_key())
    return polls.dedupe_requests(
        polls.summarize_file_versions(
            polls.filter_changed_files(polls.detect_file_changes(listings_df))
        ),
        processed_df,
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trips."""
    return ordering.row_count(_trips(spark, data_dir))


def count_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by zone name, borough and geometry across all boroughs."""
    raw = RawTables(spark, data_dir)
    return metrics.count_by_zone(
        metrics.count_pickups_per_zone(raw.trips()), raw.zones()
    )


def scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the zone counts within each borough for map shading."""
    return maps.scale_counts(count_by_zone(spark, data_dir), "borough")


def sum_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly totals for each monthly source file."""
    return metrics.sum_by_period(_trips(spark, data_dir), "partition_date")


def extend_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the week number and year to each monthly file's weekly totals."""
    return metrics.with_week_labels(sum_by_period(spark, data_dir))


def count_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup hour and weekday, excluding null pickup times."""
    return demand.count_by_hour_weekday(
        _trips(spark, data_dir).dropna(subset=["pickup_datetime"])
    )


def pivot_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot citywide demand into one column per weekday."""
    return demand.pivot_weekdays(count_by_hour_weekday(spark, data_dir))


def stack_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide demand with the offsets for a stacked bar chart."""
    return demand.with_stack_offsets(count_by_hour_weekday(spark, data_dir))


def sort_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the weekly totals chronologically."""
    return ordering.sort_result(
        metrics.weekly_totals(_trips(spark, data_dir)), ["period"]
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten trips, ordered by all columns so the preview is deterministic."""
    trips_df = _trips(spark, data_dir)
    return ordering.preview_rows(trips_df, order=trips_df.columns)


def head_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the citywide demand report."""
    return ordering.preview_rows(
        count_by_hour_weekday(spark, data_dir), order=demand.HOUR_WEEKDAY_KEYS
    )


def reformat_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by source file month, reformatted as a monthly partition key."""
    return _count_trips_by(
        spark,
        data_dir,
        partition_key=times.reformat_date("partition_date", "yyyy-MM", "yyyy-MM-dd"),
    )


def week_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by week label."""
    return _count_trips_by(spark, data_dir, period=times.week_period("pickup_datetime"))


def week_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by week key and add the end of each weekly window."""
    week_key = times.week_key(times.week_period("pickup_datetime"))
    return _count_trips_by(spark, data_dir, week_key=week_key).withColumn(
        "week_end", times.week_end("week_key")
    )


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by ISO week number across all years."""
    return _count_trips_by(
        spark, data_dir, week_number=times.iso_week("pickup_datetime")
    )


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup year, which exposes incorrect timestamps."""
    return _count_trips_by(spark, data_dir, year=times.calendar_year("pickup_datetime"))


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup hour."""
    return _count_trips_by(
        spark, data_dir, hour_of_day=times.hour_of_day("pickup_datetime")
    )


def weekday_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup weekday number (Sunday = 0)."""
    return _count_trips_by(
        spark, data_dir, day_of_week_num=times.weekday_number("pickup_datetime")
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup weekday and add the weekday name."""
    return weekday_number(spark, data_dir).withColumn(
        "day_of_week", times.weekday_name("day_of_week_num")
    )


def file_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the report ID from each request config's file name."""
    configs_df = RawTables(spark, data_dir).table("request_configs")
    return configs_df.select(
        "request_id", basics.file_stem("filename").alias("report_id")
    )


def fill_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart title for each valid request."""
    return (
        RawTables(spark, data_dir)
        .valid_requests()
        .select("request_id", demand.report_title())
    )


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the request files and return the valid ones."""
    valid_df = filter_valid(RawTables(spark, data_dir).decoded_requests())
    return valid_df.select(
        "file_name", "mtime_ms", "report_id", "borough", "start_time", "end_time"
    )


def decode_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone row's pickup count and the bounding box of its decoded geometry."""
    decoded_df = maps.decode_geometry(project_zones(spark, data_dir)).select(
        "zone_row", "num_pickups", "shape"
    )
    return decoded_df.withColumns(geometry.shape_bounds("shape")).drop("shape")


def in_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone row's pickup count and whether the zone is in the Manhattan viewport."""
    in_view = geometry.in_viewport("shape", maps.MANHATTAN_VIEW).alias("in_view")
    return maps.decode_geometry(project_zones(spark, data_dir)).select(
        "zone_row", "num_pickups", in_view
    )


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly windows with the row count of each month's source file."""
    counts_df = _count_trips_by(spark, data_dir, file_month=F.col("partition_date"))
    return (
        partitions.month_calendar(spark).join(counts_df, "file_month", "left").fillna(0)
    )


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly windows with the trip count for each partition key."""
    counts_df = _count_trips_by(
        spark,
        data_dir,
        partition_key=times.week_key(times.week_period("pickup_datetime")),
    )
    return (
        partitions.week_calendar(spark)
        .join(counts_df, "partition_key", "left")
        .fillna(0)
    )


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).trips()


def _count_trips_by(
    spark: SparkSession, data_dir: str, **group_cols: Column
) -> DataFrame:
    return (
        _trips(spark, data_dir)
        .withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(metrics.trip_count())
    )


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.trips.replace(_trips(spark, data_dir))
    return warehouse
