"""Reload monthly trip data from a stream of file delivery notifications."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.plans.loads import apply_deliveries
from tripflow.plans.warehouse import Warehouse
from tripflow.streaming.runner import start_foreach_batch


def stream_trip_loads(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    read_files: Callable[[], DataFrame],
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Start a query that updates each month of the trips table to its latest valid delivery.

    Streams delivery notifications rather than the files, because Spark never rereads a processed path.
    The files are reopened for each micro-batch and must be fully written before their notification is sent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_deliveries(warehouse, batch_df, read_files())

    return start_foreach_batch(
        deliveries_df, process_batch, warehouse.deliveries.path, poll_seconds
    )
