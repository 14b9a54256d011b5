"""Join helpers.

Joins with the zones table use no hint: Spark broadcasts it if its size on disk allows, and otherwise shuffles
with skew handling. Spark cannot estimate the size of a table derived from the trips until it has shuffled the
other side, so those tables use ``broadcast_if_small``. When both sides are large and a single key may account for
a third of the rows, use ``join_salted``.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.basics import all_of
from tripflow.session import materialize

# At up to about 100 bytes per row, this caps a broadcast at 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000
_BITMAP_WORDS = 2**22
# Minimum target rows per salt bucket and maximum bucket count. Buckets grow to stay within that count.
_MIN_SHARE_ROWS, _MAX_SHARES = 256, 2**16


def is_broadcastable(rows: DataFrame) -> bool:
    """Check the row count against the broadcast limit.

    ``rows`` should be materialized and must have only a few fixed-width columns.
    """
    return rows.count() <= BROADCAST_ROW_LIMIT


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` passes ``is_broadcastable``; otherwise joins fall back to a shuffle."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join on non-null ``keys``, salting hot keys to mitigate skew.

    ``rows`` is salted with a hash of its columns, and each hot key's row in ``lookup_df`` is replicated to every
    salt bucket. Only keys that need multiple buckets are broadcast, so the bucket limit bounds the broadcast.
    ``counts`` is an optional materialized table of the keys and their ``count`` in ``rows``; it may omit rare keys.
    """
    keys, count = list(keys), F.col("count")
    if counts is None:
        counts = materialize(
            rows.groupBy(*keys).count().filter(count > _MIN_SHARE_ROWS)
        )
    (skewed_row_count,) = (
        counts.filter(count > _MIN_SHARE_ROWS).agg(F.sum(count)).first()
    )
    if not skewed_row_count:
        return rows.join(lookup_df, keys, how)

    rows_per_salt = max(_MIN_SHARE_ROWS, ceil(skewed_row_count / _MAX_SHARES))
    hot_keys = counts.filter(count > rows_per_salt).select(
        *keys, F.ceil(count / rows_per_salt).cast("int")
    )
    hot_keys = F.broadcast(hot_keys.toDF(*keys, "_shares"))
    num_salts = F.coalesce("_shares", F.lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_share", F.pmod(F.xxhash64(*rows.columns), num_salts).cast("int")
    )
    replicated = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*keys, "_share"], how)
        .drop("_share")
    )


def prefilter_by_hash(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = _BITMAP_WORDS,
) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` may occur in ``keys_df``, without shuffling ``rows``.

    Uses a single-hash Bloom filter with a fixed size of ``num_words`` words, which bounds the broadcast. The
    false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("bitmap_word")).agg(
        F.bit_or(mask).alias("bitmap_bits")
    )
    is_set = (word_index == F.col("bitmap_word")) & (
        F.bit_get("bitmap_bits", bit_index) == 1
    )
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) equi-join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        *(F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
