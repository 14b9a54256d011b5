"""Distributed prefix sums and deterministic range partitioning, without a single-partition sort."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.corpus import doc_id_sort_key, materialize_table, text_bytes
from tripflow.operators.ordering import number_rows

# The block size grows as needed to respect this limit, which keeps the boundary list within one megabyte.
MAX_BLOCKS = 2**17


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows of each group, ordered by ``order_cols``.

    ``group_col`` must be non-null. Large groups are range-partitioned and summed in parallel; only the
    per-partition totals are combined.
    """
    value_type = df.schema[value_col].dataType
    # Range boundaries are sampled, so materialize to give the aggregation and the join the same partition ids.
    partitioned_df = materialize_table(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "range", F.spark_partition_id()
        ),
        "ranges",
    )

    def sum_preceding(window: Window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0)).cast(
            value_type
        )

    totals_df = partitioned_df.groupBy(group_col, "range").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = totals_df.select(
        group_col,
        "range",
        sum_preceding(Window.partitionBy(group_col).orderBy("range")).alias("base"),
    )
    prefix_sum = F.col("base") + sum_preceding(
        Window.partitionBy(group_col, "range").orderBy(*order_cols)
    )
    return partitioned_df.join(offsets_df, [group_col, "range"]).select(
        *df.columns, prefix_sum.alias("before")
    )


def compute_block_boundaries(documents: DataFrame, block_rows: int) -> list[int]:
    """Return the last ``doc_id_sort_key`` of each block of ``block_rows`` documents, ascending. Reads only the ids."""
    numbered_df = number_rows(
        documents.select(doc_id_sort_key().alias("id")), [], ["id"]
    )
    block_size = F.greatest(F.lit(block_rows), F.ceil(F.col("group_size") / MAX_BLOCKS))
    boundaries_df = numbered_df.filter(
        (F.col("place") % block_size == 0) | (F.col("place") == F.col("group_size"))
    )
    return sorted(row.id for row in boundaries_df.select("id").collect())


def count_boundaries_passed(
    boundaries: Sequence[int], predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading ``boundaries`` that satisfy ``predicate``, by binary search. They must be sorted ascending."""
    boundary_array = F.split(F.lit(",".join(map(str, boundaries))), ",").try_cast(
        "array<long>"
    )
    strides = F.array(
        *(F.lit(2**bit) for bit in range(len(boundaries).bit_length(), -1, -1))
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            predicate(F.get(boundary_array, count + stride - 1)), count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def range_partition_by_doc_id(documents: DataFrame, block_rows: int) -> DataFrame:
    """Return ``block``, ``doc_id`` and binary ``text``, with one sorted partition per block of consecutive documents.

    Unlike the sampled boundaries of a Spark sort, the blocks are deterministic across runs and clusters. Null ids
    sort last. If one id fills several blocks, its rows are distributed among them by a hash of the text.
    """
    boundaries = compute_block_boundaries(documents, block_rows)
    first_block = count_boundaries_passed(
        boundaries, lambda boundary: boundary < doc_id_sort_key()
    )
    blocks_for_id = (
        count_boundaries_passed(
            boundaries, lambda boundary: boundary <= doc_id_sort_key()
        )
        - first_block
    )
    block = first_block + F.when(
        blocks_for_id > 1, F.pmod(F.hash("text"), blocks_for_id)
    ).otherwise(0)
    assigned_df = documents.select(
        block.alias("block"), F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    partitioned_df = assigned_df.repartitionById(max(len(boundaries), 1), "block")
    return partitioned_df.sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
