"""Document sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin,
assigning each shard its next free slot. Slot counts therefore differ by at most one, and adding or removing a shard
moves few documents between the other shards. Assigning a row takes one hash and one lookup in the broadcast table.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Limits the size of the broadcast table, which stores two integers per slot.
MAX_SLOTS = 2**21


def build_slot_table(
    shards: Iterable[int], num_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the lookup table that maps each slot to a shard.

    Set ``num_slots`` to about 100 times the maximum expected shard count, and keep it fixed when the shards change.
    """
    shard_ids = sorted(set(shards))
    if not 2 <= num_slots <= MAX_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, isqrt(num_slots) + 1)
    ):
        raise ValueError(
            f"slots must be a prime of at most {MAX_SLOTS}, not {num_slots}"
        )
    if not 0 < len(shard_ids) <= num_slots:
        raise ValueError(
            f"a table of {num_slots} slots cannot serve {len(shard_ids)} shards"
        )

    permutations = {shard: _slot_permutation(shard, num_slots) for shard in shard_ids}
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), num_slots):
        shard_by_slot[
            next(slot for slot in permutations[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(num_slots)]


def assign_shards(
    documents: DataFrame, slot_table: list[int], key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` column by hashing each row's ``key`` into ``slot_table``, without a shuffle.

    Equal keys map to the same shard, as do all null keys. All rows are preserved regardless of their text, and all
    columns are preserved except an existing ``shard``, which is replaced. Empty input returns no rows.
    """
    shard_array = F.split(F.lit(",".join(map(str, slot_table))), ",").cast("array<int>")
    lookup = documents.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(len(slot_table))).cast(
        "int"
    )
    with_slots = documents.drop("shard").select(
        F.struct("*").alias("row"), slot.alias("slot")
    )
    return with_slots.join(F.broadcast(lookup), "slot").select("row.*", "shard")


def write_shards(
    documents: DataFrame, output_dir: str, slot_table: list[int], key: str = "doc_id"
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new ``output_dir``, partitioned by shard, and read it back.

    A shard that is too large for one task, due to its share of the data or a hot key, is split across tasks.
    """
    sharded = assign_shards(documents, slot_table, key)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. ``num_slots`` is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % num_slots
    stride = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))
