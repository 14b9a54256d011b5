"""Compute time-range aggregates for any number of requests in a single scan of the trips.

Requests and trips both grow, and a range may span centuries, so a range join between them would be quadratic.
Instead, trips are pre-aggregated once by borough and hour, at one-second granularity in hours that are split
by a request boundary. Each request then needs a bounded number of lookups, regardless of its range length
or trip count.

Requests are rows with a requestable ``borough``, and ``start_time`` and ``end_time`` in whole seconds. A
``tick`` encodes a borough and a second as one integer, with a separate contiguous range for each borough.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    WEEK_HOURS,
    WEEK_SECONDS,
    seconds_since_year_one,
)
from tripflow.operators.joins import is_broadcastable, join_salted, prefilter_by_hash
from tripflow.operators.metrics import sum_columns, trip_count
from tripflow.operators.zones import (
    get_borough_zone_weights,
    borough_number,
    join_pickup_zone,
)
from tripflow.session import materialize, get_shuffle_partitions

# Sizes of the aligned blocks that ranges are decomposed into. Each divides the next, and the last
# exceeds the span of years 1 to 9999.
_BLOCK_SIZES_SECONDS = (
    1,
    10,
    60,
    600,
    HOUR_SECONDS,
    6 * HOUR_SECONDS,
    *(DAY_SECONDS * 8**n for n in range(9)),
)

# Size of each borough's tick range: a whole number of weeks and blocks, large enough for any timestamp.
_TICKS_PER_BOROUGH = 7 * _BLOCK_SIZES_SECONDS[-1]

# Split hours are stored modulo this prime, which caps the number of values broadcast. A collision only
# aggregates an hour at finer granularity than needed and does not affect results.
_BITMAP_HOURS = 500_009

# Maximum rows in the broadcast Bloom filter of blocks used by the ranges (about 10 MB).
_BLOCK_FILTER_WORDS = 2**18

_BITS_PER_WORD = 64
_IS_MID_HOUR_SQL = f"tick % {HOUR_SECONDS} != 0"


def sum_by_week_hour(
    requests: DataFrame, key: str, pickups: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Sum ``weights`` over each request's range, grouped by ``hour_of_day`` and ``day_of_week_num``.

    ``pickups`` has ``borough``, ``pickup_datetime`` and the integer weight columns. Each sum is the running total
    for that hour of the week at the request's end minus the total at its start. The result has 168 rows for each
    request with a non-empty range, including zeros, and is partitioned by the unique column ``key``.
    """
    spans = _request_spans(requests.filter("start_time < end_time"), key)
    totals = materialize(
        _running_totals(_snap_to_ticks(pickups, spans), spans, weights)
    )
    join_mid_hour = _make_totals_lookup(totals.filter(_IS_MID_HOUR_SQL))
    join_hourly = _make_totals_lookup(totals.filter(f"NOT {_IS_MID_HOUR_SQL}"))

    for bound in ("start", "end"):
        spans = join_mid_hour(spans, bound, f"{bound}_cut")
    # Requests are small but expensive to process. Repartition before exploding, or Spark would use a single task.
    repartitioned = spans.repartition(
        get_shuffle_partitions(requests.sparkSession), key
    )
    request_hours = repartitioned.selectExpr(
        "*", f"explode(sequence(0L, {WEEK_HOURS - 1})) AS since_monday"
    )
    for bound in ("start", "end"):
        # Except for the hour a bound splits, each hour of the week has the same total at the bound as at its next start.
        hour_sql = f"{bound} div {HOUR_SECONDS}"
        hour_start = F.expr(
            f"({hour_sql} + pmod(since_monday - {hour_sql}, {WEEK_HOURS})) * {HOUR_SECONDS}"
        )
        request_hours = join_hourly(
            request_hours.withColumn(f"{bound}_hour", hour_start),
            f"{bound}_hour",
            f"{bound}_totals",
        )

    def build_total_sql(bound: str, weight: str) -> str:
        return (
            f"if({bound}_hour < {bound}, {bound}_cut.{weight}, {bound}_totals.{weight})"
        )

    return request_hours.selectExpr(
        key,
        "since_monday % 24 AS hour_of_day",
        "(since_monday div 24 + 1) % 7 AS day_of_week_num",
        *(
            f"{build_total_sql('end', weight)} - {build_total_sql('start', weight)} AS {weight}"
            for weight in weights
        ),
    )


def _make_totals_lookup(
    totals: DataFrame,
) -> Callable[[DataFrame, str, str], DataFrame]:
    """Return a function that joins ``totals`` by tick, using a broadcast join if small and a salted join otherwise."""
    can_broadcast = is_broadcastable(totals)

    def join_totals(df: DataFrame, tick_column: str, output_column: str) -> DataFrame:
        lookup = totals.toDF(tick_column, output_column)
        return (
            df.join(F.broadcast(lookup), tick_column, "left")
            if can_broadcast
            else join_salted(df, lookup, [tick_column], "left")
        )

    return join_totals


def _to_tick(timestamp_column: str) -> Column:
    return borough_number() * _TICKS_PER_BOROUGH + seconds_since_year_one(
        timestamp_column
    )


def _request_spans(requests: DataFrame, key: str) -> DataFrame:
    """Return each request's ``start`` and ``end`` ticks. Reversed ranges become empty."""
    ticks = requests.select(
        key, _to_tick("start_time").alias("start"), _to_tick("end_time").alias("end")
    )
    return materialize(ticks.withColumn("end", F.greatest("start", "end")))


def _explode_bounds(spans: DataFrame) -> DataFrame:
    return spans.selectExpr("explode(array(start, end)) AS tick")


def _snap_to_ticks(pickups: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each pickup's ``tick``, truncated to the hour unless a request boundary splits that hour."""
    hour_bucket_sql = f"tick div {HOUR_SECONDS} % {_BITMAP_HOURS} AS dial"
    split_hours = (
        _explode_bounds(spans)
        .filter(_IS_MID_HOUR_SQL)
        .selectExpr(hour_bucket_sql, "true AS is_cut")
        .distinct()
    )
    return (
        pickups.filter("pickup_datetime IS NOT NULL")
        .withColumn("tick", _to_tick("pickup_datetime"))
        .selectExpr("*", hour_bucket_sql)
        .join(F.broadcast(split_hours), "dial", "left")
        .withColumn("tick", F.expr(f"if(is_cut, tick, tick - tick % {HOUR_SECONDS})"))
    )


def _running_totals(
    pickups: DataFrame, spans: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Compute exclusive running ``totals`` per hour of the week at each ``tick`` that a request looks up.

    The lookup ticks are the mid-hour bounds and the start of every hour in a bound's week and the following week.
    Each window partition covers one borough and hour of the week, so it has at most 3600 rows per week of history.
    """
    bounds = _explode_bounds(spans)
    monday_sql = f"tick - tick % {WEEK_SECONDS}"
    weeks = bounds.selectExpr(
        f"explode(array({monday_sql}, {monday_sql} + {WEEK_SECONDS})) AS monday"
    ).distinct()
    hours = weeks.selectExpr(
        f"explode(sequence(monday, monday + {WEEK_SECONDS - 1}, {HOUR_SECONDS})) AS tick"
    )
    lookup_ticks = hours.union(bounds.filter(_IS_MID_HOUR_SQL)).selectExpr(
        "tick", "true", *("0" for _ in weights)
    )
    window_sql = f"PARTITION BY tick div {_TICKS_PER_BOROUGH}, tick div {HOUR_SECONDS} % {WEEK_HOURS} ORDER BY tick"
    prefix_sums_sql = ", ".join(
        f"sum({name}) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) - {name} AS {name}"
        for name in weights
    )
    return (
        pickups.selectExpr("tick", "false AS is_wanted", *weights)
        .union(lookup_ticks)
        .groupBy("tick")
        .agg(F.bool_or("is_wanted").alias("is_wanted"), *sum_columns(*weights))
        .selectExpr("tick", "is_wanted", f"struct({prefix_sums_sql}) AS totals")
        .filter("is_wanted")
        .drop("is_wanted")
    )


def compute_request_totals(
    requests: DataFrame, key: str, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute total and reported trips, distinct zones, revenue, and first and last pickup per request ``key``.

    Min, max and distinct counts cannot be derived by subtracting running totals, and one huge or NaN amount would
    corrupt all later totals. Each range is therefore decomposed into a few aligned blocks that store their zones
    as bitmaps. Most short blocks belong to no range and are filtered out before the aggregation and shuffle.
    """
    spans = _request_spans(requests, key)
    zone_index = (
        F.row_number().over(Window.partitionBy("borough").orderBy("zone_id")) - 1
    )
    zone_lookup = (
        get_borough_zone_weights(zones)
        .withColumn("bit", zone_index)
        .selectExpr(
            "*",
            f"bit div {_BITS_PER_WORD} AS word",
            f"shiftleft(1L, bit % {_BITS_PER_WORD}) AS zone_bits",
        )
    )
    zone_bits = F.bit_or("zone_bits").alias("zone_bits")
    tick_totals = (
        _snap_to_ticks(join_pickup_zone(trips, zone_lookup, "inner"), spans)
        .groupBy("word", "tick")
        .agg(
            trip_count(),
            F.sum("weight").alias("reported_trips"),
            *sum_columns("total_amount"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            zone_bits,
        )
    )
    rollup_aggs = [
        *sum_columns("num_trips", "reported_trips", "total_amount"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    ]
    request_blocks = _covering_blocks(
        spans.repartition(get_shuffle_partitions(requests.sparkSession), key)
    )
    block_sizes = F.explode(F.lit(list(_BLOCK_SIZES_SECONDS[:-1])))
    tick_blocks = tick_totals.withColumn("length", block_sizes).withColumn(
        "block", F.expr("tick div length")
    )
    block_totals = (
        prefilter_by_hash(
            tick_blocks, request_blocks, ["length", "block"], _BLOCK_FILTER_WORDS
        )
        .groupBy("word", "length", "block")
        .agg(*rollup_aggs, zone_bits)
    )
    # Force a sort-merge join, as both sides grow with the requests. Spark's size estimate for the request blocks
    # ignores the explode, so it would otherwise broadcast them.
    totals = (
        request_blocks.join(block_totals.hint("merge"), ["length", "block"])
        .groupBy(key, "word")
        .agg(*rollup_aggs, zone_bits)
        .groupBy(key)
        .agg(*rollup_aggs, F.sum(F.bit_count("zone_bits")).alias("num_zones"))
    )
    count_columns = ["num_trips", "reported_trips", "num_zones"]
    request_totals = (
        spans.select(key).join(totals, key, "left").fillna(0, count_columns)
    )
    return request_totals.select(
        key, *count_columns, "total_amount", "first_pickup", "last_pickup"
    )


def _covering_blocks(spans: DataFrame) -> DataFrame:
    """Return one row per span and block (``length``, ``block``) where the span contains the block but not its parent."""
    levels = F.map_from_arrays(
        F.lit(list(_BLOCK_SIZES_SECONDS[:-1])), F.lit(list(_BLOCK_SIZES_SECONDS[1:]))
    )
    per_level = spans.select(
        "*", F.explode(levels).alias("length", "parent")
    ).selectExpr(
        "*",
        "(start + length - 1) div length AS first",
        "end div length AS stop",
        "(start + parent - 1) div parent * (parent div length) AS inner_first",
        "end div parent * (parent div length) AS inner_stop",
    )

    def build_range_sql(start: str, stop: str) -> str:
        return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"

    edge_blocks_sql = f"concat({build_range_sql('first', 'inner_first')}, {build_range_sql('inner_stop', 'stop')})"
    return per_level.selectExpr(
        "*",
        f"explode(if(inner_first < inner_stop, {edge_blocks_sql}, {build_range_sql('first', 'stop')})) AS block",
    )
