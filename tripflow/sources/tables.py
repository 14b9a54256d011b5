"""Plain partitioned Parquet tables."""

import math
import secrets
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.basics import is_in_values
from tripflow.session import create_small_dataframe
from tripflow.sources.folders import REPLACED_FOLDER, SWAP_FOLDER, Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION_COLUMN = "edition"
_NUM_SALT_BUCKETS = 16
_REGISTRATION_LOCK = threading.Lock()

_MOST_SORTED_ROWS = 2_000_000
_PORTION_ROWS = 250_000
# Up to this many shuffle partitions, a task streams its rows to disk. Above it, rows are buffered in memory first.
_STREAMED_PARTITIONS = 200


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``. Unlike ``DataFrame.to``, raise if a column is missing."""
    return df.selectExpr(*(f"`{name}`" for name in schema.names)).to(schema)


def dynamic_overwrite_writer(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a writer that stages its output and then overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_columns)


def rebalance_with_salt(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance rows that are spread thinly across tasks to avoid writing many small files.

    Salting distributes each partition over a few tasks, and Spark further splits any that are still too large.
    """
    salted_df = df.withColumn("salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.hint("rebalance", partition_column, "salt").drop("salt")


def split_oversized_partitions(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition ``df`` so each write task can sort in memory, regardless of input file or row group size.

    Counts the rows per Spark partition and returns ``df`` unchanged if none is oversized. Otherwise, range-partitions
    evenly by ``partition_column`` and then read order, which also splits up identical rows. For retries to be
    deterministic, ``df`` must have a repeatable row order, as file scans do.
    """
    max_rows, total_rows = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    if max_rows is None or max_rows <= _MOST_SORTED_ROWS:
        return df
    num_partitions = math.ceil(
        max(
            min(total_rows / _PORTION_ROWS, _STREAMED_PARTITIONS),
            total_rows / _MOST_SORTED_ROWS,
        )
    )
    indexed_df = df.withColumn("read_order", F.monotonically_increasing_id())
    return indexed_df.repartitionByRange(
        num_partitions, partition_column, "read_order"
    ).drop("read_order")


class ParquetTable:
    """A directory of Parquet files with a declared schema, readable by any Parquet reader.

    Overwrites are staged, and each partition's old directory is kept until its replacement is in place, so a
    failed or interrupted write leaves every partition intact. Old directories are archived under
    ``REPLACED_FOLDER``. A table without ``partition_by`` has one constant partition.

    Files are sorted by ``sort_by`` so filters on it can skip Parquet pages. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by or _SINGLE_PARTITION_COLUMN
        self._layout = [self.partition_by, *([sort_by] if sort_by else [])]
        self._folder = Folder(spark, path)

    @property
    def path(self) -> str:
        """The table's storage path."""
        return self._folder.path

    def ensure(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        self._folder.create()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``partitions``. Return an empty DataFrame if it does not exist."""
        if not self._folder.exists():
            return create_small_dataframe(self.spark, [], self.schema)
        df = self._scan(self.path, partitions)
        if swap_dirs := self._displaced().values():
            df = df.union(
                self._scan(f"{self.path}/{SWAP_FOLDER}", partitions, swap_dirs)
            )
        return df

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the table, filtering each partition or sort column present in ``df`` to its values in ``df``.

        These columns must have low cardinality, such as months or days.
        """
        filter_columns = [name for name in self._layout if name in df.columns]
        distinct_rows = (
            df.select(*(F.col(name).cast("string") for name in filter_columns))
            .distinct()
            .collect()
        )
        existing_df = self.read()
        for name in filter_columns:
            existing_df = existing_df.filter(
                is_in_values(
                    name,
                    {row[name] for row in distinct_rows},
                    self.schema[name].dataType,
                )
            )
        return existing_df

    def register(self, view_name: str) -> DataFrame:
        """Register the table's current rows as a temporary view and return it."""
        df = self.read()
        # Prevent another thread from replacing the view between registration and lookup.
        with _REGISTRATION_LOCK:
            df.createOrReplaceTempView(view_name)
            return self.spark.table(view_name)

    def partitions(self) -> list[str | None]:
        """Return the values of all non-empty partitions."""
        return list(self._subfolders(self._folder) | self._displaced())

    def versions(self) -> dict[str | None, str]:
        """Return a version token per partition that changes on every write to it, without opening any files."""
        swap_dirs = {
            value: f"{SWAP_FOLDER}/{name}" for value, name in self._displaced().items()
        }
        partition_dirs = self._subfolders(self._folder) | swap_dirs
        return {
            value: self._folder.version(name) for value, name in partition_dirs.items()
        }

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._settle_swaps()
        # Appends share a staging directory by default, so a job would commit files left behind by a killed job.
        writer = self._arrange(df).write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, self.partitions())

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str | None]
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any of ``partitions`` that receive no rows."""
        self._settle_swaps()
        existing_dirs = self._subfolders(self._folder)
        archive_dir = _new_archive_path()
        with self._folder.temporary() as staging_dir:
            self._arrange(df).write.partitionBy(self.partition_by).parquet(
                f"{self.path}/{staging_dir}"
            )
            new_dirs = self._subfolders(self._folder.subfolder(staging_dir))
            for value, name in new_dirs.items():
                if value in existing_dirs:
                    self._folder.move(name, f"{SWAP_FOLDER}/{name}")
                self._folder.move(f"{staging_dir}/{name}", name)
                if value in existing_dirs:
                    self._folder.move(f"{SWAP_FOLDER}/{name}", f"{archive_dir}/{name}")
        for value in existing_dirs.keys() & set(partitions) - new_dirs.keys():
            self._folder.move(
                existing_dirs[value], f"{archive_dir}/{existing_dirs[value]}"
            )

    def put_partition(self, partition: str | int, df: DataFrame) -> None:
        """Atomically overwrite one partition with ``df``, adding the partition column."""
        self.replace_partitions(
            df.withColumn(self.partition_by, F.lit(partition)), [str(partition)]
        )

    def delete_partition(self, partition: str | None) -> None:
        """Drop a partition, if it exists, by archiving its directory."""
        self._settle_swaps()
        if name := self._subfolders(self._folder).get(partition):
            self._folder.move(name, f"{_new_archive_path()}/{name}")

    def _displaced(self) -> dict[str | None, str]:
        """Return the partitions that an interrupted write moved to the swap directory but never replaced."""
        swap_dirs = self._subfolders(self._folder.subfolder(SWAP_FOLDER))
        return {
            value: name
            for value, name in swap_dirs.items()
            if not self._folder.has(name)
        }

    def _settle_swaps(self) -> None:
        for name in self._subfolders(self._folder.subfolder(SWAP_FOLDER)).values():
            self._folder.move(
                f"{SWAP_FOLDER}/{name}",
                f"{_new_archive_path()}/{name}" if self._folder.has(name) else name,
            )

    def _subfolders(self, folder: Folder) -> dict[str | None, str]:
        partition_dirs = folder.partitions(self.partition_by)
        return {
            None if value == _NULL_PARTITION else value: name
            for value, name in partition_dirs.items()
        }

    def _scan(
        self,
        base_path: str,
        partitions: Iterable[str] | None,
        subdirs: Iterable[str] = ("",),
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{name}" for name in subdirs))
        if partitions is not None:
            df = df.filter(F.col(self.partition_by).isin(list(partitions)))
        return df.select(*self.schema.names)

    def _arrange(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        if self.partition_by not in df.columns:
            df = df.withColumn(_SINGLE_PARTITION_COLUMN, F.lit("current"))
        return df.sortWithinPartitions(*self._layout) if len(self._layout) > 1 else df


def _new_archive_path() -> str:
    return f"{REPLACED_FOLDER}/{uuid.uuid4().hex}"
