"""Merge-on-read tables that upsert by appending row versions, so write cost depends only on the incoming data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.schemas import BIGINT, schema_of
from tripflow.sources.tables import ParquetTable


class VersionedTable:
    """A table where each write adds a partition and reads return the latest row per key. ``keys`` must be non-null.

    Existing files are never rewritten, so a DataFrame from ``read`` stays valid until the next ``compact``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        versioned_schema = StructType([*schema, *schema_of(write_no=BIGINT)])
        self._writes = ParquetTable(
            spark, path, versioned_schema, partition_by="write_no", sort_by=keys[0]
        )

    @property
    def path(self) -> str:
        """The table's storage path."""
        return self._writes.path

    def read(self) -> DataFrame:
        """Return the latest row per key. Filters on the first key column are pushed down to the scan."""
        return self._latest(self._writes.read())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys``."""
        return self._latest(
            self._writes.read().join(keys.select(*self.keys), self.keys, "left_semi")
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` without reading existing rows. Keys must be unique within ``df``."""
        self._writes.put_partition(self._next_write(), df)

    def compact(self) -> None:
        """Compact the latest rows into one partition to keep reads fast after many small writes."""
        self._writes.replace(
            self.read().withColumn("write_no", F.lit(self._next_write()))
        )

    def _next_write(self) -> int:
        return max(map(int, self._writes.partitions()), default=0) + 1

    def _latest(self, df: DataFrame) -> DataFrame:
        if len(self._writes.partitions()) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("write_no"))
            )
            df = df.withColumn("age", version_rank).filter("age = 1")
        return df.select(*self.schema.names)
