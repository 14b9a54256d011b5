"""Detect changes to request files across successive directory listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import fill_template
from tripflow.functions.times import DAY_SECONDS
from tripflow.operators.requests import filter_request_files

VERSION_KEYS = ["file_name", "mtime_ms"]

# Identifies one version of a request file by its name and modification time.
RUN_KEY_TEMPLATE = "adhoc_request_{}_{}"


def run_key() -> Column:
    """Build the ``run_key`` column for a listed file."""
    return fill_template(RUN_KEY_TEMPLATE, *VERSION_KEYS).alias("run_key")


def with_modified_day(versions: DataFrame) -> DataFrame:
    """Add ``modified_day`` in days since the Unix epoch. New versions are recent, so it separates them from history."""
    return versions.withColumn(
        "modified_day", F.expr(f"mtime_ms div {DAY_SECONDS * 1000}")
    )


def detect_file_changes(
    listings: DataFrame, cursor: DataFrame | None = None
) -> DataFrame:
    """Compare each poll in ``listings`` with the previous poll, and the first with ``cursor``.

    Returns one row per poll and request file. ``change`` is ``new``, ``modified`` (the mtime changed in either
    direction) or null. ``since_poll_no`` is the poll since which this version has been continuously listed.
    Takes one shuffle regardless of the number of polls, and each window partition has at most one row per poll.
    """
    polls = (
        listings.select("poll_no")
        .distinct()
        .withColumn("turn", F.row_number().over(Window.orderBy("poll_no")))
    )
    file_states = (
        filter_request_files(listings)
        .select("poll_no", *VERSION_KEYS)
        .join(polls, "poll_no")
    )
    file_states = file_states.withColumn("since_poll_no", F.col("poll_no"))
    if cursor is not None:
        file_states = file_states.unionByName(
            cursor.withColumn("turn", F.lit(0)), allowMissingColumns=True
        )

    file_window = Window.partitionBy("file_name").orderBy("turn")
    previous_mtime = F.when(
        F.lag("turn").over(file_window) == F.col("turn") - 1,
        F.lag("mtime_ms").over(file_window),
    )
    change_type = F.when(F.col("previous_mtime_ms").isNull(), "new").when(
        F.col("previous_mtime_ms") != F.col("mtime_ms"), "modified"
    )
    since_poll_no = F.max(
        F.when(F.col("change").isNotNull(), F.col("since_poll_no"))
    ).over(file_window)
    return (
        file_states.withColumn("previous_mtime_ms", previous_mtime)
        .withColumn("change", change_type)
        .withColumn("since_poll_no", since_poll_no)
        .filter(F.col("turn") > 0)
        .select(
            "poll_no",
            "file_name",
            "change",
            "mtime_ms",
            "previous_mtime_ms",
            "since_poll_no",
        )
    )


def filter_changed_files(file_states: DataFrame) -> DataFrame:
    """Return the rows for files that are new or modified since the previous poll."""
    return file_states.filter(F.col("change").isNotNull()).drop("since_poll_no")


def get_cursor_snapshot(file_states: DataFrame, poll_no: int) -> DataFrame:
    """Return the cursor after a poll. It contains exactly the files in that poll, so deleted files are dropped."""
    return file_states.filter(F.col("poll_no") == poll_no).select(
        *VERSION_KEYS, "since_poll_no"
    )


def summarize_file_versions(changes: DataFrame) -> DataFrame:
    """Aggregate ``filter_changed_files`` output to one row per version, with its first poll and occurrence count."""
    versions = changes.groupBy(*VERSION_KEYS).agg(
        F.min("poll_no").alias("poll_no"), F.count("*").alias("times_offered")
    )
    return versions.select(run_key(), "*")


def dedupe_requests(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the file versions that have no run recorded in ``ledger``."""
    return versions.join(ledger.select("run_key"), "run_key", "left_anti")
