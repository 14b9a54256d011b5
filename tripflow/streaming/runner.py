"""Helpers for running ``foreachBatch`` streaming queries.

These streams use no watermarks: files arrive months late and timestamps can be off by years, so any watermark
would drop valid rows. Each job stores its checkpoint inside its output directory, so the two are
always moved or removed together.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.joins import broadcast_if_small, join_null_safe
from tripflow.session import materialize
from tripflow.sources.tables import ParquetTable, rebalance_with_salt

MIN_POLL_SECONDS = 5


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_folder: str,
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``. A restart may replay the last batch.

    With ``poll_seconds``, the query triggers at that interval. Otherwise it processes all available data and stops.
    """
    if poll_seconds is not None and poll_seconds < MIN_POLL_SECONDS:
        raise ValueError(f"polls must be at least {MIN_POLL_SECONDS} seconds apart")
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_new_rows(table: ParquetTable, df: DataFrame) -> None:
    """Idempotently append rows not already in ``table``, using null-safe equality. ``df`` must have no duplicates.

    Deduplicates against the table itself, since a state store would need a second full copy of it. Only the
    days present in the batch are read, and a small batch is broadcast to filter them before any shuffle.
    """
    new_df = df.to(table.schema)
    if table.partitions():
        batch_df = materialize(new_df)
        row_hash = F.xxhash64(*table.schema.names)
        hashes_df = broadcast_if_small(batch_df.select(row_hash.alias("fingerprint")))
        candidates_df = table.read_alongside(batch_df).join(
            hashes_df, row_hash == F.col("fingerprint"), "left_semi"
        )
        new_df = join_null_safe(
            batch_df, candidates_df, table.schema.names, "left_anti"
        )
    table.append(rebalance_with_salt(new_df, table.partition_by))
