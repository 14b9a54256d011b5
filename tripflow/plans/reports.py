"""Process report requests and store one report per name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tripflow.analytics.staleness import find_reports_changed_by_reload
from tripflow.functions.basics import file_stem
from tripflow.functions.times import weekday_name
from tripflow.operators.deliveries import Reload
from tripflow.operators.demand import (
    HOUR_WEEKDAY_KEYS,
    build_demand_profiles,
    build_demand_profile,
    report_title,
    with_day_name,
)
from tripflow.operators.ordering import PREVIEW_ROWS
from tripflow.operators.outcomes import filter_valid, rejected
from tripflow.operators.requests import (
    FILE_PRECEDENCE,
    REQUEST_FIELDS,
    decode_requests,
    get_latest_per_report,
    validate_requests,
)
from tripflow.operators.trips import filter_time_range
from tripflow.plans.audit import to_json_with_nulls
from tripflow.plans.hourly import HourlyPickups
from tripflow.schemas import BIGINT, BOOLEAN, REQUEST_CONFIGS, STRING, TRIPS, schema_of
from tripflow.session import materialize, scratch_path, create_small_dataframe
from tripflow.sources.request_folder import scan_request_files
from tripflow.sources.tables import ParquetTable
from tripflow.sources.versioned import VersionedTable

# Data source for reports: pre-aggregated hourly counts, or the trips DataFrame for an ad hoc run.
Pickups = HourlyPickups | DataFrame

_CONTENT_SCHEMA = schema_of(
    title=STRING,
    row_count=BIGINT,
    preview=STRING,
    lines=ArrayType(
        schema_of(hour_of_day=BIGINT, day_of_week_num=BIGINT, num_trips=BIGINT)
    ),
)
_REPORTS_SCHEMA = StructType(
    [
        *schema_of(report_id=STRING, file_name=STRING, mtime_ms=BIGINT, poll_no=BIGINT),
        *_CONTENT_SCHEMA,
    ]
)
_NUMBERED_REPORTS_SCHEMA = StructType(
    [*schema_of(request_id=BIGINT, refreshed=BOOLEAN), *_CONTENT_SCHEMA]
)
_REJECTED_FILES_SCHEMA = schema_of(file_name=STRING, mtime_ms=BIGINT, error=STRING)
_REJECTED_CONFIGS_SCHEMA = StructType([*REQUEST_CONFIGS, *schema_of(error=STRING)])
_PRECEDENCE = ("poll_no", *FILE_PRECEDENCE)


class ReportStore:
    """Tables of reports and rejected requests under one root directory.

    Each report is one row keyed by ``report_id``, with its title, row count, preview and up to 168 sorted lines;
    a file per report would create millions of small files. A report with no trips has a row with empty ``lines``.
    Reports built from a request table are stored separately in ``by_request_id``. Report writes are append-only;
    existing rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self.reports = VersionedTable(
            spark, f"{root}/reports", _REPORTS_SCHEMA, ["report_id"]
        )
        self.by_request_id = VersionedTable(
            spark, f"{root}/by_request_id", _NUMBERED_REPORTS_SCHEMA, ["request_id"]
        )
        self.rejected_files = VersionedTable(
            spark, f"{root}/rejected_files", _REJECTED_FILES_SCHEMA, FILE_PRECEDENCE
        )
        self.rejected_configs = ParquetTable(
            spark, f"{root}/rejected_configs", _REJECTED_CONFIGS_SCHEMA
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ReportStore":
        """Create an empty store in the session's shared scratch directory for an ad hoc run."""
        return cls(spark, scratch_path(spark, "reports"))

    def lines(self) -> DataFrame:
        """Return the lines of all reports, with each report's source file and poll number."""
        return with_day_name(
            self.reports.read().select(
                "report_id", "file_name", "poll_no", F.inline("lines")
            )
        )

    def report(self, report_id: str) -> DataFrame:
        """Return the lines of one report, ordered by hour and then weekday."""
        return with_day_name(
            self.reports.read()
            .filter(F.col("report_id") == report_id)
            .select(F.inline("lines"))
        )


def process_request(
    store: ReportStore,
    trips: Pickups,
    zones: DataFrame,
    filename: str,
    borough: str,
    start: str,
    end: str,
) -> str:
    """Build and store the report for one request and return its ``report_id``. Raises if the request is invalid."""
    schema = schema_of(**dict.fromkeys(REQUEST_FIELDS, STRING))
    request = validate_requests(
        create_small_dataframe(store.spark, [(filename, borough, start, end)], schema)
    )
    request = request.withColumns(
        {"report_id": file_stem("filename"), "file_name": F.col("filename")}
    )
    error, report_id = request.select("error", "report_id").first()
    if error:
        raise ValueError(
            f"{error}: cannot report {filename!r} on {borough!r} from {start!r} to {end!r}"
        )
    if isinstance(trips, DataFrame):
        lines = build_demand_profile(trips, zones, borough, start, end).withColumn(
            "report_id", F.lit(report_id)
        )
    else:
        lines = build_demand_profiles(
            request,
            "report_id",
            filter_time_range(trips.pickups_for(request), start, end),
            zones,
        )
    store.reports.upsert(
        _build_reports(request, lines, "report_id").to(_REPORTS_SCHEMA)
    )
    return report_id


def process_request_folder(
    store: ReportStore, folder: str, trips: Pickups, zones: DataFrame
) -> None:
    """Process every request file in a folder."""
    process_request_files(store, scan_request_files(store.spark, folder), trips, zones)


def process_request_files(
    store: ReportStore,
    files: DataFrame,
    trips: Pickups,
    zones: DataFrame,
    keep_newer: bool = False,
) -> None:
    """Upsert the reports requested by ``files`` in a single scan of the pickups, and quarantine invalid files.

    ``files`` has ``file_name``, ``mtime_ms``, ``body`` and optionally ``poll_no``. Only the latest file per report
    is used. With ``keep_newer``, only a newer file replaces a stored report, so arrival order does not matter.
    """
    if "poll_no" not in files.columns:
        files = files.withColumn("poll_no", F.lit(None).cast(BIGINT))
    decoded = materialize(decode_requests(files))
    num_rejected, start, end = decoded.agg(
        F.count("error"), F.min("start_time"), F.max("end_time")
    ).first()
    if num_rejected:
        store.rejected_files.upsert(
            rejected(decoded)
            .groupBy(*FILE_PRECEDENCE)
            .agg(F.min("error").alias("error"))
        )
    if start is None:
        return

    latest_requests = get_latest_per_report(filter_valid(decoded), _PRECEDENCE)
    if keep_newer:
        stored = store.reports.lookup(latest_requests).select(
            "report_id", F.struct(*FILE_PRECEDENCE).alias("stored")
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*FILE_PRECEDENCE) > F.col("stored")
        )
        latest_requests = latest_requests.join(stored, "report_id", "left").filter(
            is_newer
        )
    # The key is repeated on a report's 168 hour/weekday rows, so use a numeric surrogate key instead of the name.
    latest_requests = materialize(
        latest_requests.withColumn("report_no", F.monotonically_increasing_id())
    )
    pickups = (
        trips if isinstance(trips, DataFrame) else trips.pickups_for(latest_requests)
    )
    lines = build_demand_profiles(
        latest_requests, "report_no", filter_time_range(pickups, start, end), zones
    )
    store.reports.upsert(_build_reports(latest_requests, lines, "report_no"))


def _build_reports(requests: DataFrame, lines: DataFrame, join_key: str) -> DataFrame:
    def add_weekday_name(line: Column) -> Column:
        day = weekday_name(line["day_of_week_num"]).alias("day_of_week")
        return F.struct(
            *(line[name].alias(name) for name in HOUR_WEEKDAY_KEYS),
            day,
            line["num_trips"].alias("num_trips"),
        )

    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*HOUR_WEEKDAY_KEYS, "num_trips"))
    ).alias("lines")
    reports = requests.join(lines.groupBy(join_key).agg(sorted_lines), join_key, "left")
    summary_columns = {
        "title": report_title(),
        "row_count": F.size("lines"),
        "preview": to_json_with_nulls(
            F.transform(F.slice("lines", 1, PREVIEW_ROWS), add_weekday_name)
        ),
    }
    return reports.withColumn("lines", F.coalesce("lines", F.array())).withColumns(
        summary_columns
    )


def validate_and_quarantine_configs(
    store: ReportStore, configs: DataFrame
) -> DataFrame:
    """Return the valid request configs and quarantine the rest with their rejection reasons."""
    validated = validate_requests(configs)
    store.rejected_configs.replace(rejected(validated))
    return filter_valid(validated)


def store_request_reports(
    store: ReportStore, requests: DataFrame, trips: DataFrame, zones: DataFrame
) -> None:
    """Store a report, keyed by ``request_id``, for each valid request that does not have one yet."""
    pending = requests.join(store.by_request_id.read(), "request_id", "left_anti")
    reports = _build_reports(
        pending,
        build_demand_profiles(pending, "request_id", trips, zones),
        "request_id",
    )
    store.by_request_id.upsert(reports.withColumn("refreshed", F.lit(False)))


def refresh_reports(
    store: ReportStore,
    requests: DataFrame,
    trips: DataFrame,
    zones: DataFrame,
    reload: Reload,
) -> None:
    """Rebuild the stored reports affected by ``reload`` and mark them ``refreshed``; ``trips`` is the pre-reload data.

    Stale requests are detected from the reloaded months only. Reports that are already up to date are not
    written, so the refresh is idempotent.
    """
    changed = find_reports_changed_by_reload(
        requests, "request_id", trips.filter(reload.replaces()), zones, reload
    )
    stale = materialize(requests.join(changed, "request_id", "left_semi"))
    current_trips = trips.to(TRIPS).filter(~reload.replaces()).unionByName(reload.trips)
    reports = _build_reports(
        stale,
        build_demand_profiles(stale, "request_id", current_trips, zones),
        "request_id",
    )
    updates = reports.join(
        store.by_request_id.lookup(stale), ["request_id", "lines"], "left_anti"
    )
    store.by_request_id.upsert(updates.withColumn("refreshed", F.lit(True)))
