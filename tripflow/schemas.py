"""Schema definitions for the raw inputs and the core trips and zones tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

# Valid boroughs for report requests.
BOROUGHS = ("Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIP_VALUES = schema_of(
    vendor_id=INT,
    pickup_zone_id=INT,
    dropoff_zone_id=INT,
    rate_code_id=DOUBLE,
    payment_type=INT,
    dropoff_datetime=TIMESTAMP_NTZ,
    pickup_datetime=TIMESTAMP_NTZ,
    trip_distance=DOUBLE,
    passenger_count=DOUBLE,
    total_amount=DOUBLE,
)

# partition_date is the month of the trip's source file, which may differ from its pickup month.
TRIPS = StructType([*TRIP_VALUES, StructField("partition_date", STRING)])

# zone_id is not unique; zone_row is the row number in the zone file.
ZONES = schema_of(
    zone_id=BIGINT, zone=STRING, borough=STRING, geometry=STRING, zone_row=BIGINT
)


def _raw_trip_column_types(
    count_type: DataType, payment_type: DataType
) -> dict[str, DataType]:
    return {
        "vendorid": INT,
        "tpep_pickup_datetime": TIMESTAMP_NTZ,
        "tpep_dropoff_datetime": TIMESTAMP_NTZ,
        "passenger_count": count_type,
        "trip_distance": DOUBLE,
        "ratecodeid": count_type,
        "store_and_fwd_flag": STRING,
        "pulocationid": INT,
        "dolocationid": INT,
        "payment_type": payment_type,
        "fare_amount": DOUBLE,
        "extra": DOUBLE,
        "tip_amount": DOUBLE,
        "tolls_amount": DOUBLE,
        "total_amount": DOUBLE,
    }


RAW_TRIPS = schema_of(
    file_month=STRING, **_raw_trip_column_types(count_type=BIGINT, payment_type=INT)
)
REISSUED_TRIPS = schema_of(
    delivery_id=BIGINT, **_raw_trip_column_types(count_type=DOUBLE, payment_type=DOUBLE)
)
TRIP_DELIVERIES = schema_of(
    delivery_id=BIGINT,
    file_month=STRING,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    url=STRING,
)
RAW_ZONES = schema_of(
    objectid=BIGINT, the_geom=STRING, zone=STRING, locationid=INT, borough=STRING
)
TEXT_LINES = schema_of(line_no=BIGINT, line_text=STRING)
PARTITION_RUNS = schema_of(
    run_id=BIGINT, job_name=STRING, partition_key=STRING, ordered_at=TIMESTAMP_NTZ
)
REQUEST_FILES = schema_of(
    file_name=STRING, is_file=BOOLEAN, mtime_ms=BIGINT, body=STRING
)
REQUEST_LISTINGS = StructType(
    [*schema_of(poll_no=BIGINT, polled_at=TIMESTAMP_NTZ), *REQUEST_FILES]
)
REQUEST_CONFIGS = schema_of(
    request_id=BIGINT,
    submitted_at=TIMESTAMP_NTZ,
    filename=STRING,
    borough=STRING,
    start_date=STRING,
    end_date=STRING,
)
