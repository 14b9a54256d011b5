"""Infer the runs (ride sequences) that individual cabs could have driven, since trips have no cab id.

Cabs join a FIFO queue in their dropoff zone. That queue alone determines each ride's successor, so all rides are
matched at once. The rides are then split into time-ordered chunks and linked within each chunk, so only runs that
cross a chunk boundary are shuffled again. No task needs to hold an entire zone, day or run.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.analytics.queues import CALL, GIVES_UP, JOINS, match_fifo_events
from tripflow.functions.times import seconds_between
from tripflow.operators.trips import ROUTE_KEYS
from tripflow.session import materialize, get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WAIT = timedelta(minutes=30)

_RIDE_COLUMNS = ("pickup_datetime", "dropoff_datetime", *ROUTE_KEYS)
_RUN_START_COLUMNS = (
    "first_pickup",
    "first_dropoff",
    "first_pickup_zone_id",
    "first_dropoff_zone_id",
)
_RUN_END_COLUMNS = ("last_dropoff", "last_zone_id")
_SEGMENT_SCHEMA = (
    "first_pickup timestamp_ntz, first_dropoff timestamp_ntz, first_pickup_zone_id int, first_dropoff_zone_id int, "
    "inward long, last_dropoff timestamp_ntz, last_zone_id int, onward long, num_rides long, "
    "driven interval day to second"
)
_TRIPS_PER_RANGE = 1_000_000
_RIDES_PER_STRETCH = 500_000
_MERGES_PER_CHECKPOINT = 4


def build_cab_runs(trips: DataFrame, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """Return one row per cab: its first ride, ``num_rides``, last dropoff time and zone, and ``idle_s`` between rides.

    A ride is a distinct, non-null (pickup time, dropoff time, pickup zone, dropoff zone) with a positive duration.
    Ordered by those four columns, each ride is assigned the cab that has waited longest in its pickup zone, up to
    ``max_wait``. Ties go to the cab from the earlier ride. If no cab is waiting, the ride is assigned a new one.
    """
    if max_wait < timedelta(0):
        raise ValueError("the longest wait cannot be negative")
    rides = (
        trips.select(*_RIDE_COLUMNS)
        .dropna()
        .filter("pickup_datetime < dropoff_datetime")
        .distinct()
    )
    # Keep range partitions small enough to sort in memory, regardless of the session's shuffle partition count.
    num_partitions = max(
        get_shuffle_partitions(trips.sparkSession), trips.count() // _TRIPS_PER_RANGE
    )
    is_complete = (F.col("inward") < 0) & F.col("onward").isNull()
    checkpoints = [
        materialize(
            _build_run_segments(
                _build_ride_events(rides, max_wait, num_partitions), num_partitions
            )
        )
    ]
    iterations = count()
    while not (incomplete := checkpoints[-1].filter(~is_complete)).isEmpty():
        checkpoints.append(
            materialize(
                reduce(_splice, islice(iterations, _MERGES_PER_CHECKPOINT), incomplete)
            )
        )
    runs = reduce(DataFrame.unionByName, checkpoints).filter(is_complete)
    idle_seconds = seconds_between(
        F.col("first_pickup") + F.col("driven"), "last_dropoff"
    )
    return runs.select(
        *_RUN_START_COLUMNS,
        "num_rides",
        *_RUN_END_COLUMNS,
        idle_seconds.alias("idle_s"),
    )


def _build_ride_events(
    rides: DataFrame, max_wait: timedelta, num_partitions: int
) -> DataFrame:
    """Return two events per ride: ``CALL`` with its incoming link id and ``GIVES_UP`` with its outgoing link id.

    The ``joint`` column holds the link id. A ride's outgoing id equals the next ride's incoming id. The outgoing id
    is null at the end of a run, and the incoming id is a unique negative number at the start of a run.
    """
    timeout = F.expr(f"INTERVAL '{max_wait.total_seconds():f}' SECOND")

    def build_event(kind: int, endpoint: str, other_endpoint: str) -> Column:
        timestamp = F.col(f"{endpoint}_datetime")
        return F.struct(
            F.col(f"{endpoint}_zone_id").alias("zone_id"),
            (timestamp + timeout if kind == GIVES_UP else timestamp).alias("instant"),
            F.lit(kind).alias("kind"),
            (F.col(f"{other_endpoint}_datetime") - timestamp).alias("until_other_end"),
            F.col(f"{other_endpoint}_zone_id").alias("other_zone_id"),
        )

    ride_events = [
        build_event(CALL, "pickup", "dropoff"),
        *(build_event(kind, "dropoff", "pickup") for kind in (JOINS, GIVES_UP)),
    ]
    events = rides.select(F.inline(F.array(*ride_events)))
    # Every zone's queue ends empty, so all zones can be concatenated into one queue. Events with the same kind, zone
    # and timestamp share one ride endpoint, so breaking ties on the other endpoint sorts them in ride order.
    matched = match_fifo_events(
        events, events.columns, events.drop("kind").columns, num_partitions
    )
    is_call = F.col("kind") == CALL
    event_time = F.col("instant")
    until_other_end = F.col("until_other_end")
    return matched.select(
        F.when(is_call, event_time)
        .otherwise(event_time - timeout + until_other_end)
        .alias("pickup"),
        F.abs(until_other_end).alias("driven"),
        F.when(is_call, F.col("zone_id"))
        .otherwise(F.col("other_zone_id"))
        .alias("origin"),
        F.when(is_call, F.col("other_zone_id"))
        .otherwise(F.col("zone_id"))
        .alias("destination"),
        "kind",
        F.coalesce("member", F.when(is_call, -F.col("number"))).alias("joint"),
    )


def _build_run_segments(events: DataFrame, num_partitions: int) -> DataFrame:
    """Return one segment per run and chunk, with its incoming (``inward``) and outgoing (``onward``) link ids."""
    ride_keys = ("pickup", "driven", "origin", "destination")
    sorted_events = (
        events.repartitionByRange(num_partitions, *ride_keys)
        .sortWithinPartitions(*ride_keys, "kind")
        .select(*ride_keys, "joint")
    )
    return sorted_events.mapInArrow(
        lambda batches: map(_link_rides_in_chunk, _iter_event_chunks(batches)),
        _SEGMENT_SCHEMA,
    )


def _iter_event_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's sorted events in chunks of bounded size, keeping both events of a ride together."""
    buffer, chunk_size = [], 2 * _RIDES_PER_STRETCH
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= chunk_size:
            events = pa.Table.from_batches(buffer)
            buffer = events[chunk_size:].to_batches()
            yield events[:chunk_size]
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _link_rides_in_chunk(events: pa.Table) -> pa.RecordBatch:
    """Merge rides into run segments by resolving every link whose two rides are both in this chunk."""
    pickup, duration, origin, destination = (
        column.to_numpy()[::2] for column in events.drop_columns("joint").columns
    )
    in_link, out_link = events["joint"].fill_null(0).to_numpy().reshape(-1, 2).T
    _, predecessors, successors = np.intersect1d(out_link, in_link, return_indices=True)
    # Pointer jumping: point each ride at its predecessor, then double the hop until it reaches the segment's first ride.
    parent = np.arange(len(pickup))
    parent[successors] = predecessors
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    last = np.delete(np.arange(len(pickup)), predecessors)
    first = parent[last]
    dropoff = pickup + duration
    total_duration = np.zeros_like(duration)
    np.add.at(total_duration, parent, duration)
    return pa.record_batch(
        {
            **dict(
                zip(
                    _RUN_START_COLUMNS,
                    (pickup[first], dropoff[first], origin[first], destination[first]),
                )
            ),
            "inward": in_link[first],
            **dict(zip(_RUN_END_COLUMNS, (dropoff[last], destination[last]))),
            "onward": pa.array(out_link[last], mask=out_link[last] == 0),
            "num_rides": np.bincount(parent)[first],
            "driven": total_duration[first],
        }
    )


def _splice(segments: DataFrame, turn: int) -> DataFrame:
    """Merge adjacent segments that select the same link, where each selects its link with the lower hash.

    On average a pass resolves at least a third of the links, so the pass count is logarithmic in the longest run.
    """
    in_link = F.col("inward")
    out_link = F.col("onward")
    use_out_link = out_link.isNotNull() & (
        (in_link < 0)
        | (F.xxhash64(F.lit(turn), out_link) < F.xxhash64(F.lit(turn), in_link))
    )
    merged = segments.groupBy(
        F.when(use_out_link, out_link).otherwise(in_link).alias("joint")
    ).agg(
        *(
            F.min_by(name, "first_pickup").alias(name)
            for name in (*_RUN_START_COLUMNS, "inward")
        ),
        *(
            F.max_by(name, "first_pickup").alias(name)
            for name in (*_RUN_END_COLUMNS, "onward")
        ),
        *(F.sum(name).alias(name) for name in ("num_rides", "driven")),
    )
    return merged.drop("joint")
