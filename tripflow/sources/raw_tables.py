"""Readers for raw input tables, each exported as a ``NAME.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators.deliveries import Reload, pending_reload
from tripflow.operators.outcomes import filter_valid
from tripflow.operators.requests import (
    decode_requests,
    filter_request_files,
    validate_requests,
)
from tripflow.operators.trips import to_trips_schema
from tripflow.operators.zones import parse_zone_lines, project_zones

TABLE_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "trip_deliveries": schemas.TRIP_DELIVERIES,
    "reissued_trips": schemas.REISSUED_TRIPS,
    "raw_zones": schemas.RAW_ZONES,
    "zone_csv_lines": schemas.TEXT_LINES,
    "partition_runs": schemas.PARTITION_RUNS,
    "request_files": schemas.REQUEST_FILES,
    "request_listings": schemas.REQUEST_LISTINGS,
    "request_configs": schemas.REQUEST_CONFIGS,
}


class RawTables:
    """Batch and streaming reader for the tables in ``TABLE_SCHEMAS``, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table_name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches one file.
        return reader.parquet(re.sub(r"parquet\Z", "{parquet}", self.path(table_name)))

    def trips(self) -> DataFrame:
        """Return each month's originally published trips in the trips table schema."""
        return to_trips_schema(self.table("raw_trips"), F.col("file_month"))

    def file_months(self) -> list[str]:
        """Return the sorted, distinct file months in the raw trips."""
        return sorted(
            month
            for (month,) in self.table("raw_trips")
            .select("file_month")
            .distinct()
            .collect()
        )

    def trip_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the rows of ``trips`` as a streaming DataFrame."""
        return to_trips_schema(
            self.stream("raw_trips", files_per_batch), F.col("file_month")
        )

    def zones(self) -> DataFrame:
        """Return the raw zones in the zones table schema."""
        return project_zones(self.table("raw_zones"))

    def pending_zones(self) -> DataFrame:
        """Return the valid rows of the newer zone file in the zones table schema."""
        return filter_valid(parse_zone_lines(self.table("zone_csv_lines"))).select(
            *schemas.ZONES.names
        )

    def decoded_requests(self) -> DataFrame:
        """Decode and validate the request files in the ``request_files`` table."""
        return decode_requests(filter_request_files(self.table("request_files")))

    def valid_requests(self) -> DataFrame:
        """Return the valid rows of ``request_configs`` with parsed timestamps."""
        return filter_valid(validate_requests(self.table("request_configs")))

    def pending_reload(self) -> Reload:
        """Return the republished months, each with the rows of its latest valid delivery."""
        return pending_reload(
            self.table("trip_deliveries"), self.table("reissued_trips")
        )
