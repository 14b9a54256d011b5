"""Ledger of processed request file versions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.polls import VERSION_KEYS, with_modified_day
from tripflow.schemas import BIGINT, STRING, schema_of
from tripflow.sources.tables import ParquetTable

_LEDGER_SCHEMA = schema_of(
    run_key=STRING,
    file_name=STRING,
    mtime_ms=BIGINT,
    poll_no=BIGINT,
    body=STRING,
    times_offered=BIGINT,
    modified_day=BIGINT,
    pass_no=BIGINT,
)


class RunLedger:
    """Append-only ledger that exposes one row per processed file version.

    Each batch adds one ``pass_no`` partition holding its new runs with their bodies, plus a count-only row for each
    version seen again. Lookups read only the Parquet pages for the candidate files' modification dates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = ParquetTable(
            spark, path, _LEDGER_SCHEMA, partition_by="pass_no", sort_by="modified_day"
        )

    def last_pass(self) -> int | None:
        """Return the poll number of the latest recorded batch, or None if there is none."""
        return max(map(int, self._entries.partitions()), default=None)

    def read(self) -> DataFrame:
        """Return each ``run_key`` with its version, the poll and body it was processed with, and ``times_offered``."""
        aggregations = (
            F.min("poll_no").alias("poll_no"),
            F.max("body").alias("body"),
            _max_times_offered(),
        )
        return self._entries.read().groupBy("run_key", *VERSION_KEYS).agg(*aggregations)

    def lookup(self, candidates: DataFrame) -> DataFrame:
        """Return ``run_key`` and the current ``times_offered`` for the ``candidates`` already processed."""
        entries = self._entries
        pruned = (
            entries.read_alongside(with_modified_day(candidates))
            if entries.partitions()
            else entries.read()
        )
        return (
            pruned.join(candidates, "run_key", "left_semi")
            .groupBy("run_key")
            .agg(_max_times_offered())
        )

    def record(self, poll_no: int, new_runs: DataFrame, duplicates: DataFrame) -> None:
        """Append a batch atomically. ``duplicates`` are known versions with their updated ``times_offered``."""
        self._entries.put_partition(
            poll_no,
            with_modified_day(
                new_runs.unionByName(duplicates, allowMissingColumns=True)
            ),
        )

    def compact(self) -> None:
        """Compact all partitions into one to keep lookups fast after many small batches."""
        if (poll_no := self.last_pass()) is not None:
            self._entries.replace(
                with_modified_day(self.read()).withColumn("pass_no", F.lit(poll_no))
            )


def _max_times_offered() -> Column:
    return F.max("times_offered").alias("times_offered")
