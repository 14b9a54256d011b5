"""Helpers for building small inputs and comparing results."""

import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripflow.schemas import TRIPS, ZONES
from tripflow.session import build_session, create_small_dataframe
from tripflow.sources.raw_tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
SQUARE_WKT = "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"


def start_session(temp_dir: Path) -> SparkSession:
    """Start a local session in a time zone with DST to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    # Tests run many short jobs, which are fastest with only the JVM's C1 JIT compiler.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    return build_session("local[*]", spark_conf)


def data_dir(scale_factor: str) -> str:
    """Return the raw table directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def connect_duckdb(directory: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``directory``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(directory, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def assert_tables_equal(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual_table = _sort_table(actual.toArrow())
    expected_table = _sort_table(expected.to_arrow_table())
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name].to_numpy(),
                expected_table[name].to_numpy(),
                1e-9,
                1e-7,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(expected_table[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def parse_datetime(text: str | None) -> datetime | None:
    """Parse an ISO string as a wall-clock datetime, passing through ``None``."""
    return None if text is None else datetime.fromisoformat(text)


def trip(
    pickup: str | datetime | None = "2023-01-02 08:00",
    zone: int | None = 1,
    **overrides,
) -> dict:
    """Build a typed trip row, using defaults for unspecified columns."""
    pickup = parse_datetime(pickup) if isinstance(pickup, str) else pickup
    defaults = {
        "vendor_id": 1,
        "pickup_zone_id": zone,
        "dropoff_zone_id": 2,
        "rate_code_id": 1.0,
        "payment_type": 1,
        "dropoff_datetime": pickup,
        "pickup_datetime": pickup,
        "trip_distance": 1.0,
        "passenger_count": 1.0,
        "total_amount": 10.0,
        "partition_date": "2023-01",
    }
    return defaults | overrides


def create_trips_df(spark: SparkSession, trips: list[dict]) -> DataFrame:
    """Create a trips DataFrame from rows built by ``trip``."""
    return create_small_dataframe(
        spark, [[row[name] for name in TRIPS.names] for row in trips], TRIPS
    )


def create_zones_df(spark: SparkSession, zones: list[tuple]) -> DataFrame:
    """Create a zones DataFrame from ``(zone_id, zone, borough, geometry)`` rows, numbered in input order."""
    return create_small_dataframe(
        spark, [(*zone, row_number) for row_number, zone in enumerate(zones, 1)], ZONES
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def list_parquet_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def stop(*_args, **_kwargs) -> None:
    """Simulate a process interruption at the step this stub replaces."""
    raise InterruptedError
