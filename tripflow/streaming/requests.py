"""Streaming jobs for request files and directory listings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.polls import VERSION_KEYS, run_key, with_modified_day
from tripflow.operators.requests import filter_request_files
from tripflow.plans.reports import Pickups, ReportStore, process_request_files
from tripflow.plans.watcher import FolderWatcher
from tripflow.schemas import BIGINT, STRING, schema_of
from tripflow.sources.tables import ParquetTable
from tripflow.streaming.runner import append_new_rows, start_foreach_batch

_RUN_ORDER_SCHEMA = schema_of(
    run_key=STRING,
    file_name=STRING,
    mtime_ms=BIGINT,
    modified_day=BIGINT,
    modified_span=BIGINT,
)
_SPAN_DAYS = 32


def stream_reports(
    store: ReportStore,
    files_df: DataFrame,
    read_trips: Callable[[], Pickups],
    read_zones: Callable[[], DataFrame],
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Build reports from a stream of directory entries, using each report's latest file regardless of arrival order.

    Trips and zones are reread for each micro-batch to include newly loaded data.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_request_files(
            store, batch_df, read_trips(), read_zones(), keep_newer=True
        )

    return start_foreach_batch(
        filter_request_files(files_df), process_batch, store.root, poll_seconds
    )


def stream_request_folder(
    watcher: FolderWatcher, folder: str, poll_seconds: int | None = None
) -> StreamingQuery:
    """Poll a directory on a Spark trigger, either once or every ``poll_seconds``.

    Spark's file source never rereads a path, so it would miss modified files. A rate stream only triggers
    the polls, and the watcher's cursor detects new or changed files.
    """
    trigger_df = (
        watcher.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_foreach_batch(
        trigger_df,
        lambda _batch_df, _batch_id: watcher.poll(folder),
        watcher.cursor.path,
        poll_seconds,
    )


def run_order_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the sink table for ``stream_run_orders``, partitioned and sorted by file modification date."""
    return ParquetTable(
        spark,
        path,
        _RUN_ORDER_SCHEMA,
        partition_by="modified_span",
        sort_by="modified_day",
    )


def stream_run_orders(
    orders_table: ParquetTable, listings_df: DataFrame, poll_seconds: int | None = None
) -> StreamingQuery:
    """Append one run order per request file version when it first appears in a listing."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        versions_df = with_modified_day(
            batch_df.select(*VERSION_KEYS).distinct().select(run_key(), *VERSION_KEYS)
        )
        append_new_rows(
            orders_table,
            versions_df.withColumn(
                "modified_span", F.expr(f"modified_day div {_SPAN_DAYS}")
            ),
        )

    return start_foreach_batch(
        filter_request_files(listings_df),
        process_batch,
        orders_table.path,
        poll_seconds,
    )
