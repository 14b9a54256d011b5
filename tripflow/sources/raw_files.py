"""Readers for the raw folder: one Parquet file of trips per month and one CSV of zones."""

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.outcomes import filter_valid
from tripflow.operators.trips import to_trips_schema
from tripflow.operators.zones import merge_multiline_records, parse_zone_lines
from tripflow.schemas import TRIPS, ZONES
from tripflow.session import materialize, run_concurrently, create_small_dataframe
from tripflow.sources.folders import SWAP_FOLDER, Folder

# Default location and names of the raw files; TRIP_FILE_NAME is formatted with the month.
DEFAULT_RAW_FOLDER = "data/raw"
TRIP_FILE_NAME = "taxi_trips_{}.parquet"
ZONE_FILE_NAME = "taxi_zones.csv"


def scan_trip_file(spark: SparkSession, raw_folder: str, month: str) -> DataFrame:
    """Read one month's trip file with its source schema, falling back to the backup after an interrupted swap."""
    folder = Folder(spark, raw_folder)
    file_name = TRIP_FILE_NAME.format(month)
    if not folder.has(file_name) and folder.has(f"{SWAP_FOLDER}/{file_name}"):
        file_name = f"{SWAP_FOLDER}/{file_name}"
    return spark.read.parquet(f"{raw_folder}/{file_name}")


def read_trip_files(
    spark: SparkSession, raw_folder: str, months: Sequence[str]
) -> DataFrame:
    """Read the trip files for ``months``, cast them to the trips schema and union them.

    A single scan cannot handle the type drift between files, so each file is read and cast separately.
    """
    monthly_dfs = run_concurrently(
        spark,
        lambda month: to_trips_schema(scan_trip_file(spark, raw_folder, month), month),
        months,
    )
    return (
        reduce(DataFrame.union, monthly_dfs)
        if monthly_dfs
        else create_small_dataframe(spark, [], TRIPS)
    )


def scan_zone_file(
    spark: SparkSession, path: str, keep_empty_text: bool = False
) -> DataFrame:
    """Parse and validate every zone CSV record with ``parse_zone_lines``, resolving columns by header name."""
    lines_df = _read_numbered_lines(spark, path)
    header_row = lines_df.filter("line_no = 1").first()
    header = next(csv.reader([header_row.line_text])) if header_row else []
    records_df = merge_multiline_records(lines_df, len(header))
    return materialize(parse_zone_lines(records_df, header, keep_empty_text))


def read_zone_file(
    spark: SparkSession, path: str, keep_empty_text: bool = False
) -> DataFrame:
    """Return the valid zone CSV records in the zones table schema."""
    return filter_valid(scan_zone_file(spark, path, keep_empty_text)).select(
        *ZONES.names
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file as ``line_no`` (1-based) and ``line_text``, numbered in file order across input splits."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    line_no = F.row_number().over(
        Window.orderBy("file_path", "file_block_start", "read_order")
    )
    return materialize(
        lines_df.select(line_no.cast("bigint").alias("line_no"), "line_text")
    )
