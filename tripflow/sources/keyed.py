"""Parquet tables with atomic updates by key, for state that could not be rebuilt after a partial write."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.operators.joins import join_null_safe
from tripflow.session import materialize, get_shuffle_partitions, create_small_dataframe
from tripflow.sources.folders import Folder
from tripflow.sources.tables import conform_to_schema, dynamic_overwrite_writer

# Commits alternate between two pointer files, so an interrupted write leaves the previous pointer intact.
_POINTER_FILES = ("_live-0.json", "_live-1.json")

# Shuffle partitions are sized for the trips table; keyed tables are much smaller.
_SHUFFLE_PARTITIONS_PER_SHARD = 8

_SNAPSHOT_ATTEMPTS = 5


@dataclass(frozen=True)
class _Pointer:
    hash_shards: int
    writes: int = 0
    step: int | None = None
    live_sides: dict[str, int] = field(default_factory=dict)

    def has_seen(self, step: int | None) -> bool:
        return step is not None and self.step is not None and step <= self.step

    def idle_side(self, shard: str) -> int:
        return 1 - self.live_sides.get(shard, 1)


class KeyedTable:
    """A table that supports upserts by key and commits every write atomically.

    Keys are distributed across shards, and a write reads and rewrites only the affected shards. Each shard
    has two folders (sides), as in a blue-green deployment: Spark writes the idle one, then a small pointer
    file marks it as live. A DataFrame from ``read`` therefore stays valid only through the next write;
    readers that may fall behind the writer should use ``snapshot``.

    A write may include a ``step``, such as a batch ID or poll number, which is committed with its rows. A
    write whose step is not greater than the committed one is skipped, so replays after a restart are idempotent.

    ``shard_by`` is a non-null integer expression derived from the keys. If omitted, keys are hashed into
    ``hash_shards`` shards. That count is fixed by the first write and by default scales with that session's
    shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        shard_by: Column | None = None,
        hash_shards: int | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._folder = Folder(spark, path)
        self._shard_by = shard_by
        self._hash_shards = hash_shards or max(
            1, get_shuffle_partitions(spark) // _SHUFFLE_PARTITIONS_PER_SHARD
        )

    @property
    def path(self) -> str:
        """The table's storage location."""
        return self._folder.path

    def last_step(self) -> int | None:
        """Return the last committed step, or ``None`` if no write has included one."""
        return self._pointer().step

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        pointer = self._pointer()
        return self._read(pointer, pointer.live_sides)

    def snapshot(self) -> DataFrame:
        """Checkpoint a consistent snapshot of the table to shared storage, isolated from later writes.

        Retries if a concurrent write invalidates the read, and raises ``TimeoutError`` once attempts run out.
        """
        for _ in range(_SNAPSHOT_ATTEMPTS):
            pointer = self._pointer()
            try:
                df = self._read(pointer, pointer.live_sides)
                # File names are never reused, so after a consistent listing the copy either is complete or fails.
                if self._pointer() == pointer:
                    return materialize(df)
            except (Py4JJavaError, PySparkException):
                if self._pointer() == pointer:
                    raise
        raise TimeoutError(f"{self.path} is rewritten faster than it can be copied")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, reading only the relevant shards."""
        pointer = self._pointer()
        shards = (
            self._shards_of(pointer, keys)
            if len(pointer.live_sides) > 1
            else pointer.live_sides
        )
        return self._matching(self._read(pointer, shards), keys, "left_semi")

    def replace(self, df: DataFrame, step: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        pointer = self._pointer()
        if not pointer.has_seen(step):
            self._write(pointer, df, pointer.live_sides, step)

    def upsert(self, df: DataFrame, step: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        self.merge(df, lambda _, changes_df: changes_df, step)

    def add(self, df: DataFrame, measures: Sequence[str], step: int) -> None:
        """Add the ``measures`` in ``df`` to existing rows matching on all other columns. Expects distinct rows."""

        def sum_measures(existing_df: DataFrame, delta_df: DataFrame) -> DataFrame:
            group_cols = [name for name in self.schema.names if name not in measures]
            return (
                existing_df.unionByName(delta_df)
                .groupBy(*group_cols)
                .agg(*(F.sum(name).alias(name) for name in measures))
            )

        if self._pointer().live_sides:
            self.merge(conform_to_schema(df, self.schema), sum_measures, step)
        else:
            self.replace(df, step)

    def merge(
        self,
        changes_df: DataFrame,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
        step: int | None = None,
    ) -> None:
        """Replace the rows whose keys appear in ``changes_df`` with ``merge_func(matched rows, changes_df)``.

        ``merge_func`` may only return rows for those keys. Any of those keys it omits is deleted.
        """
        pointer = self._pointer()
        if pointer.has_seen(step):
            return
        if not pointer.live_sides:
            self._write(
                pointer, merge_func(self._read(pointer, []), changes_df), [], step
            )
            return
        changes_df = materialize(changes_df)
        shards = self._shards_of(pointer, changes_df)
        existing_df = self._read(pointer, shards)
        merged_df = conform_to_schema(
            merge_func(
                self._matching(existing_df, changes_df, "left_semi"), changes_df
            ),
            self.schema,
        )
        self._write(
            pointer,
            self._matching(existing_df, changes_df, "left_anti").unionByName(merged_df),
            shards,
            step,
        )

    def _matching(self, existing_df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            existing_df, keys.select(*self.keys).distinct(), self.keys, how
        )

    def _shard(self, pointer: _Pointer) -> Column:
        if self._shard_by is not None:
            return self._shard_by
        return (
            F.pmod(F.xxhash64(*self.keys), F.lit(pointer.hash_shards))
            if pointer.hash_shards > 1
            else F.lit(0)
        )

    def _shards_of(self, pointer: _Pointer, keys: DataFrame) -> list[str]:
        typed_keys_df = keys.to(StructType([self.schema[key] for key in self.keys]))
        return [
            str(shard)
            for (shard,) in typed_keys_df.select(self._shard(pointer))
            .distinct()
            .collect()
        ]

    def _read(self, pointer: _Pointer, shards: Iterable[str]) -> DataFrame:
        live_sides = pointer.live_sides
        paths = [
            f"{self.path}/shard={shard}/side={live_sides[shard]}"
            for shard in shards
            if shard in live_sides
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("ignoreMissingFiles", False)
            .parquet(*paths)
        )

    def _write(
        self,
        pointer: _Pointer,
        df: DataFrame,
        replaced_shards: Iterable[str],
        step: int | None,
    ) -> None:
        side_zero_shards = [
            int(shard) for shard, side in pointer.live_sides.items() if side == 0
        ]
        sharded_df = conform_to_schema(df, self.schema).withColumn(
            "shard", self._shard(pointer)
        )
        if self._shard_by is not None or pointer.hash_shards > 1:
            # Rebalance to avoid small files; otherwise every task would write a file to every shard.
            sharded_df = sharded_df.hint("rebalance", "shard")
        stale_files = self._idle_files(pointer)
        output_df = sharded_df.withColumn(
            "side", F.col("shard").isin(side_zero_shards).cast("int")
        )
        dynamic_overwrite_writer(output_df, "shard", "side").parquet(self.path)

        live_sides = {
            shard: pointer.live_sides[shard]
            for shard in pointer.live_sides.keys() - set(replaced_shards)
        }
        for shard in self._idle_files(pointer):
            # An idle side that still contains a stale file received no rows in this write.
            if shard not in stale_files or not self._folder.has(stale_files[shard]):
                live_sides[shard] = pointer.idle_side(shard)
        new_pointer = _Pointer(
            pointer.hash_shards,
            pointer.writes + 1,
            pointer.step if step is None else step,
            live_sides,
        )
        self._folder.write_note(
            _POINTER_FILES[new_pointer.writes % 2], asdict(new_pointer)
        )

    def _idle_files(self, pointer: _Pointer) -> dict[str, str]:
        return {
            shard: sample_file
            for shard, subfolder in self._folder.partitions("shard").items()
            if (
                sample_file := self._folder.any_data_file(
                    f"{subfolder}/side={pointer.idle_side(shard)}"
                )
            )
        }

    def _pointer(self) -> _Pointer:
        pointers = [
            _Pointer(**metadata)
            for metadata in map(self._folder.read_note, _POINTER_FILES)
            if metadata
        ]
        return max(
            pointers,
            key=lambda pointer: pointer.writes,
            default=_Pointer(self._hash_shards),
        )
