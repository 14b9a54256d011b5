"""List and read a directory of request files.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, all of which count as requests,
and never reprocess a file. Tasks therefore list the directory directly and read only the required files.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.operators.requests import filter_request_files
from tripflow.schemas import BIGINT, BOOLEAN, STRING, schema_of
from tripflow.session import materialize, get_shuffle_partitions
from tripflow.sources.transfer import describe_entries, list_entries, read_texts

_ENTRY_SCHEMA = schema_of(file_name=STRING, is_file=BOOLEAN, mtime_ms=BIGINT)
_FILES_PER_TASK = 200


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a non-recursive snapshot of the directory's entries as ``file_name``, ``is_file`` and ``mtime_ms``.

    The directory is listed once, in batches. Metadata lookups run in parallel, scaling with the number of entries.
    """
    arrow_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def list_entry_batches(
        _batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in list_entries(folder):
            yield pa.record_batch(list(zip(*entries)), schema=arrow_schema)

    def add_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = describe_entries(folder, list(zip(*batch.to_pydict().values())))
            yield pa.record_batch(list(zip(*entries)), schema=arrow_schema)

    entries_df = spark.range(1, numPartitions=1).mapInArrow(
        list_entry_batches, _ENTRY_SCHEMA
    )
    return materialize(
        entries_df.repartition("file_name").mapInArrow(add_file_metadata, _ENTRY_SCHEMA)
    )


def with_bodies(entries_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``body`` column with each file's text, or null if the file no longer exists or is not UTF-8."""

    @F.pandas_udf(STRING)
    def read_bodies(file_names: pd.Series) -> pd.Series:
        return pd.Series(read_texts(folder, file_names.tolist()), dtype=object)

    num_partitions = min(
        entries_df.count() // _FILES_PER_TASK + 1,
        get_shuffle_partitions(entries_df.sparkSession),
    )
    return entries_df.repartition(num_partitions, "file_name").withColumn(
        "body", read_bodies.asNondeterministic()("file_name")
    )


def scan_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directory's request files with their modification times and contents."""
    return with_bodies(filter_request_files(list_folder(spark, folder)), folder)
