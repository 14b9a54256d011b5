"""Data quality checks on the source trips and zones."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.analytics import bills, geography, quality, staleness, timelines
from tripflow.plans.curated import ValidatedTrips, store_bills_for_review
from tripflow.session import scratch_path
from tripflow.sources.raw_tables import RawTables


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each monthly file: null count, distinct count, min, max and mean."""
    return quality.profile_columns(
        RawTables(spark, data_dir).table("raw_trips"), "file_month"
    )


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into clean and quarantine tables and return counts by month and validation result."""
    raw = RawTables(spark, data_dir)
    validated_trips = ValidatedTrips(spark, scratch_path(spark, "checked-trips"))
    validated_trips.replace_months(
        raw.table("raw_trips"), raw.zones(), raw.file_months()
    )
    return validated_trips.verdict_counts()


def reconcile_bill_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by file, borough and line item. Incomplete or unreconciled bills are stored for review."""
    raw = RawTables(spark, data_dir)
    store_bills_for_review(
        raw.table("raw_trips"), scratch_path(spark, "bills-for-review")
    )
    return bills.aggregate_revenue_by_item(raw.table("raw_trips"), raw.zones())


def stray_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by file month and pickup month to show late and early records."""
    return quality.summarize_timeliness_by_month(RawTables(spark, data_dir).trips())


def week_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness of each week's trip count as of each monthly file."""
    return staleness.compute_week_completeness(RawTables(spark, data_dir).trips())


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within and across source files."""
    return quality.find_duplicate_trips(RawTables(spark, data_dir).trips())


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse, keeping unmatched refunds."""
    return quality.match_refunds(RawTables(spark, data_dir).trips())


def unknown_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs referenced by trips but missing from the zone file. Reports silently drop those trips."""
    raw = RawTables(spark, data_dir)
    return quality.find_unknown_zone_ids(raw.trips(), raw.zones())


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vendor's twenty longest gaps between pickups, which suggest missing data."""
    return timelines.find_vendor_feed_gaps(RawTables(spark, data_dir).trips())


def zone_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone row with any data quality issues that distort reports and the number of affected trips."""
    raw = RawTables(spark, data_dir)
    return geography.validate_zone_table(raw.zones(), raw.trips()).withColumnRenamed(
        "zone_row", "objectid"
    )


def zone_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone IDs added, removed or changed by the new zone file, with affected trip counts."""
    raw = RawTables(spark, data_dir)
    return geography.diff_zone_versions(raw.zones(), raw.pending_zones(), raw.trips())
