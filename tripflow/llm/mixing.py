"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected number of copies: the source's target divided by its size. The
cumulative sum of these values is shifted by one random offset per source, and each document is emitted once for
every integer in its interval of that sum. Documents are sorted by size, so the number of words sampled from a
source differs from its target by at most the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.basics import look_up
from tripflow.llm.corpus import (
    build_keyed_rows,
    materialize_table,
    select_rows_by_key,
    text_words,
    uniform_hash,
)
from tripflow.llm.order import with_exclusive_prefix_sum
from tripflow.operators.joins import is_broadcastable, join_salted

# Decimal sums are exact, so they do not depend on how the rows are partitioned.
_DECIMAL_TYPE = "decimal(30, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weight`` is evaluated on the per-source table (``source``, ``source_size``); sources with a null or
    non-positive weight are excluded. The total word budget is ``budget`` times the corpus word count. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight.
    """

    weight: Column
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Map each source to its weight, defaulting to 0. The key None matches a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return look_up(weights, (rank - 1) % len(weights))


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to sample.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``row_key``.

    Null and empty texts have size 0, and a source with no words gets no copies. Null is treated as a separate
    source. Rows with duplicate or null ids are sampled like any other. Ties in size are broken by a seeded hash, so
    the plan is deterministic. Other columns are ignored, and empty input gives an empty plan.
    """
    keyed_df = build_keyed_rows(documents).select(
        "row_key", "row.doc_id", "row.source", "row.text"
    )
    sizes_df = materialize_table(
        keyed_df.withColumn("size", F.size(text_words()).cast("long")).drop("text"),
        "mix-sizes",
    )
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets_df = materialize_table(
        _compute_source_targets(sources_df, config), "mix-targets"
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _DECIMAL_TYPE
    )
    sampling_df = _with_targets(sizes_df, targets_df).withColumns(
        {
            "expected": expected_copies,
            "draw": F.xxhash64("row_key.id", F.lit(config.seed)),
        }
    )
    cumulative_df = with_exclusive_prefix_sum(
        sampling_df, "source_no", ["size", "draw", "row_key"], "expected"
    )
    start = F.col("before") + uniform_hash("source", F.lit(config.seed)).cast(
        _DECIMAL_TYPE
    )
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    return cumulative_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "row_key",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    sampled_df = plan_mix(documents, config).filter("copies > 0")
    return select_rows_by_key(
        documents, sampled_df.groupBy("row_key").agg(F.sum("copies").alias("copies"))
    )


def _with_targets(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join each row to its source's target, using a broadcast join if possible or a salted join to handle skew."""
    # Hashing gives a fixed-width join key regardless of name length. The empty string represents a null source.
    join_key = F.coalesce(F.md5(F.col("source").cast("string")), F.lit(""))
    keyed_df = sizes_df.withColumn("digest", join_key)
    lookup_df = targets_df.withColumn("digest", join_key).drop("source")
    if is_broadcastable(lookup_df):
        return keyed_df.join(F.broadcast(lookup_df), "digest").drop("digest")
    return join_salted(keyed_df, lookup_df, ["digest"]).drop("digest")


def _compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` and ``source_no``. The unpartitioned windows see only one row per source.

    Targets are allocated by water-filling: sources reach their caps in order of limit / weight. For each source,
    assuming that all earlier ones are capped gives a candidate level in words per unit of weight. The maximum
    candidate is the level that iterative redistribution would converge to.
    """
    weighted_df = sources_df.withColumn("weight", config.weight.cast("double"))
    has_positive_weight = F.col("weight") > 0
    limits_df = weighted_df.withColumns(
        {
            "limit": F.when(
                has_positive_weight, F.col("source_size") * config.max_copies
            ).otherwise(0),
            "weight": F.when(has_positive_weight, F.col("weight")).otherwise(0.0),
        }
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.try_divide("limit", "weight"), "source")
    allocated_words = F.sum("limit").over(saturation_window) - F.col("limit")
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide("limit", "weight").desc(), F.desc("source"))
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * config.budget - allocated_words,
        remaining_weight,
    )
    target = F.least("limit", F.col("weight") * F.max("level").over(global_window))
    return limits_df.withColumn("level", level).select(
        "source",
        "source_size",
        target.alias("target"),
        F.row_number().over(saturation_window).alias("source_no"),
    )
