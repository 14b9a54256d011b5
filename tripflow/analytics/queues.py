"""Distributed simulation of a FIFO queue with timeouts, using a parallel prefix scan.

Members are numbered on arrival and leave in that order, so the departure count fully describes the queue. A
dequeue increments that count, which is bounded above by the enqueue count and below by the timeout count.
With the state defined as departures minus dequeue attempts, each event simply clamps the state, and a sequence
of clamps composes into a single clamp. The sorted events are therefore split into evenly sized range partitions,
each partition is reduced to one pair of clamp bounds, and those bounds are folded on the driver to get the
initial state of every partition.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripflow.session import materialize, get_shuffle_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JOINS, CALL, GIVES_UP = _KINDS = range(3)
_UNBOUNDED_STATE_RANGE = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def match_fifo_events(
    events: DataFrame,
    order_cols: Sequence[str],
    payload_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Match dequeue (``CALL``) events to queue members in FIFO order.

    Returns ``kind``, the ``payload_cols``, ``number`` and ``member`` for every ``CALL`` and ``GIVES_UP`` event.
    ``number`` is the 1-based sequence number within the event kind. ``member`` is the dequeued member's number, set
    on both the ``CALL`` and that member's ``GIVES_UP`` event, and is null for unmatched events.

    ``order_cols`` must sort the events without ties. Every member must have an enqueue (``JOINS``) event and a later
    timeout (``GIVES_UP``) event, and members must time out in enqueue order. ``num_partitions`` is the number of
    range partitions and defaults to the session's shuffle partition count.
    """
    num_partitions = num_partitions or get_shuffle_partitions(events.sparkSession)
    sorted_events = (
        events.repartitionByRange(num_partitions, *order_cols)
        .sortWithinPartitions(*order_cols)
        .select("kind", *payload_cols)
    )
    # Range boundaries are sampled, so materialize to keep the partitions stable across the three reads below.
    partitioned = materialize(sorted_events).withColumn("range", F.spark_partition_id())
    offsets = _count_preceding_events(partitioned, num_partitions)
    initial_states = _compute_initial_states(partitioned, offsets)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = None
        for batch, running_counts, low, high in _iter_clamp_bounds(batches, offsets):
            prev_state = (
                initial_states[batch["range"][0].as_py()]
                if states is None
                else states[-1]
            )
            states = np.clip(prev_state, low, high)
            kinds = batch["kind"].to_numpy()
            seq_num = np.choose(kinds, running_counts.T)
            # The state changes only when a dequeue finds the queue empty or a member times out while still queued.
            is_unmatched = np.diff(states, prepend=prev_state) != 0
            member = pa.array(
                np.where(kinds == CALL, seq_num + states, seq_num), mask=is_unmatched
            )
            result = (
                batch.drop_columns("range")
                .append_column("number", seq_num)
                .append_column("member", member)
            )
            yield result.filter(kinds != JOINS)

    added_fields = [StructField(name, LongType()) for name in ("number", "member")]
    return partitioned.mapInArrow(
        match_partition, StructType([*sorted_events.schema, *added_fields])
    )


def _count_preceding_events(partitioned: DataFrame, num_partitions: int) -> np.ndarray:
    """For each partition and event kind, count the events in all preceding partitions."""
    counts = np.zeros((num_partitions, len(_KINDS)), np.int64)
    for partition_id, kind, count in (
        partitioned.groupBy("range", "kind").count().collect()
    ):
        counts[partition_id, kind] = count
    return counts.cumsum(axis=0) - counts


def _compute_initial_states(
    partitioned: DataFrame, offsets: np.ndarray
) -> dict[int, int]:
    """Return the queue state at the start of each non-empty partition."""

    def compose_clamps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = None
        bounds = _UNBOUNDED_STATE_RANGE
        for batch, _, low, high in _iter_clamp_bounds(batches, offsets):
            partition_id = batch["range"][:1]
            bounds = np.clip(bounds, low[-1], high[-1])
        if partition_id is not None:
            yield pa.record_batch(
                {"range": partition_id, "low": bounds[:1], "high": bounds[1:]}
            )

    clamps = partitioned.select("range", "kind").mapInArrow(
        compose_clamps, "range int, low long, high long"
    )
    initial_states, state = {}, 0
    for partition_id, low, high in sorted(clamps.collect()):
        initial_states[partition_id], state = state, min(max(state, low), high)
    return initial_states


def _iter_clamp_bounds(
    batches: Iterable[pa.RecordBatch], offsets: np.ndarray
) -> Iterator[tuple]:
    """Yield each non-empty batch of a partition with per-event running counts by kind and clamp bounds.

    The low and high bounds are cumulative from the start of the batch.
    """
    running_counts = None
    for batch in filter(len, batches):
        prev_counts = (
            offsets[batch["range"][0].as_py()]
            if running_counts is None
            else running_counts[-1]
        )
        running_counts = prev_counts + np.equal.outer(
            batch["kind"].to_numpy(), _KINDS
        ).cumsum(axis=0)
        low, high = (
            running_counts[:, kind] - running_counts[:, CALL]
            for kind in (GIVES_UP, JOINS)
        )
        for step in 2 ** np.arange((len(batch) - 1).bit_length()):
            low[step:], high[step:] = [
                np.clip(bound[:-step], low[step:], high[step:]) for bound in (low, high)
            ]
        yield batch, running_counts, low, high
