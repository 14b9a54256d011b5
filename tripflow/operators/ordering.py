"""Sorting, previews, and exact ranks within groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import broadcast_if_small
from tripflow.session import materialize

PREVIEW_ROWS = 10
_BANDS_PER_DOUBLING = 16


def row_count(df: DataFrame, *group_by: str) -> DataFrame:
    """Compute ``row_count`` per group. Without grouping columns, return one row even for empty input."""
    return df.groupBy(*group_by).agg(F.count("*").alias("row_count"))


def preview_rows(
    df: DataFrame, limit: int = PREVIEW_ROWS, order: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, or arbitrary rows if it is empty. Neither needs a full sort."""
    return (sort_result(df, order) if order else df).limit(limit)


def sort_result(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by the ``order`` columns, ascending with nulls last."""
    return df.orderBy(*(F.asc_nulls_last(name) for name in order))


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group of non-null ``keys``, and ``group_size``.

    A window would sort an entire group in one task. Range partitioning instead spreads a large group across as
    many tasks as needed. Each partition is numbered locally, and only the partition sizes are combined.
    """
    partitioned = df.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    # Range boundaries are sampled, so materialize to ensure the count and the join see the same partitions.
    indexed = materialize(
        partitioned.withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*keys)
    partition_stats = (
        indexed.groupBy(*keys, "slice")
        .agg(F.count("*").alias("size"), F.max("position").alias("last_position"))
        .withColumn("last_place", F.sum("size").over(group_window.orderBy("slice")))
        .withColumn("group_size", F.sum("size").over(group_window))
    )
    row_number = F.col("last_place") - (F.col("last_position") - F.col("position"))
    return indexed.join(partition_stats, [*keys, "slice"]).select(
        *df.columns, row_number.alias("place"), "group_size"
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``num_values`` and exact percentiles of a positive, finite column per group of non-null ``keys``.

    ``percentiles`` maps output column names to percentiles; percentile p is the value at rank ceil(p * n / 100).
    No group is fully sorted. The first pass builds a histogram of narrow buckets (``band``) and finds the bucket
    containing each target rank. The second ranks the distinct values within each of those buckets.
    """
    bucket = F.floor(F.log2(value_column) * _BANDS_PER_DOUBLING).cast("int")
    bucketed = df.select(*keys, value_column, bucket.alias("band"))
    target_ranks = {
        name: F.expr(f"(num_values * {percent:d} + 99) div 100")
        for name, percent in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    histogram = (
        bucketed.groupBy(*keys, "band")
        .count()
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("band")) - F.col("count")
        )
        .withColumn("num_values", F.sum("count").over(group_window))
    )
    contains_target_rank = F.lit(False)
    for rank in target_ranks.values():
        contains_target_rank |= (rank - F.col("below")).between(1, F.col("count"))
    target_buckets = broadcast_if_small(
        materialize(histogram.filter(contains_target_rank).drop("count"))
    )

    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_column)
    ranked = (
        bucketed.join(target_buckets, [*keys, "band"])
        .groupBy(*keys, "band", "below", "num_values", value_column)
        .count()
        .withColumn("reached", F.col("below") + F.sum("count").over(bucket_window))
    )
    percentile_aggs = [
        F.min(F.when(F.col("reached") >= rank, F.col(value_column))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return ranked.groupBy(*keys, "num_values").agg(*percentile_aggs)
