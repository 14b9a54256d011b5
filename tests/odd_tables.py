"""Small synthetic raw tables covering many edge cases."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import INF, NAN, parse_datetime
from tripflow.sources.raw_tables import TABLE_SCHEMAS

# Calendar and week boundaries, DST gaps and overlaps, and implausible timestamps.
BASE_TIMESTAMPS = [
    parse_datetime(text)
    for text in (
        "2023-01-01 00:00",
        "2023-01-02 00:00",
        "2023-03-12 02:00",
        "2023-06-01 00:00",
        "2023-11-05 01:00",
        "2023-12-01 00:00",
        "2024-01-01 00:00",
        "2024-01-15 00:00",
        "2024-02-29 06:00",
        "2024-04-01 00:00",
        "2024-12-30 12:00",
        "1970-01-01 00:00",
        "1582-10-10 00:00",
        "9000-01-01 00:00",
    )
]
OFFSETS = [
    0,
    0,
    1e-6,
    -1e-6,
    0.5,
    1,
    -1,
    299,
    300,
    300.000001,
    -300,
    900,
    1799.999999,
    1800,
    -1800,
    3600,
    5400,
    86400,
]
DURATIONS = [
    None,
    -60,
    0,
    0.25,
    60,
    300,
    300,
    600.5,
    1800,
    3600,
    10800,
    10801,
    400 * 86400,
]
ZONE_IDS = [1] * 8 + [2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 99, -1, 2**31 - 1, None]
AMOUNTS = [10.0] * 6 + [
    -10.0,
    -10.0,
    12.5,
    2.5,
    2.4,
    40.0,
    40.5,
    0.0,
    -0.0,
    1e-300,
    1e6,
    None,
]

ZONES = [
    (
        1,
        "Harbour",
        "Manhattan",
        "POLYGON ((-74 40.7, -73.9 40.7, -73.9 40.8, -74 40.8, -74 40.7))",
    ),
    (
        2,
        None,
        "Manhattan",
        "polygon((-7.39e1 +40.7,-73.8 40.7,-73.8 40.8,-73.90 40.80))",
    ),
    (
        3,
        "Bridge",
        None,
        "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4), (1 1, 1 2, 2 2, 2 1)), ((5 5, 6 5, 6 6)))",
    ),
    (3, "Bridge", "Queens", "POLYGON EMPTY"),
    (3, "Bridge", "Manhattan", "POINT (1 2)"),
    (
        4,
        "Harbour",
        "Manhattan",
        "POLYGON ((-74 40.7, -73.9 40.7, -73.9 40.8, -74 40.8, -74 40.7))",
    ),
    (5, 'Quay, "Old"', "Bronx", "POLYGON ((-0 0, 4 0, 2 -.5, 0 0))"),
    (5, 'Quay, "Old"', "Bronx", "POLYGON ((-0 0, 4 0, 2 -.5, 0 0))"),
    (6, "Señal", "Manhattan ", "POLYGON ((4 4, 5 5, 4 5"),
    (7, "Flats", "Manhattan", None),
    (8, "", "Manhattan", ""),
    (9, " two\nlines\\", "Manhattan", "POLYGON ((4 4,\n\t9 9, 9 4))"),
    (10, "Idle", "Brooklyn", "MULTIPOLYGON EMPTY"),
    (None, "Nowhere", "Manhattan", "POLYGON ((0 0, 4 0, 4 4))"),
]
ZONE_LINES = [
    "OBJECTID,the_geom,zone,LocationID,borough",
    f'1,"{ZONES[0][3]}",Harbour,1,Manhattan',
    f'2,"{ZONES[6][3]}","Quay, ""Old""",5,Bronx',
    '3,"",Flats,"7",Queens',
    "4,, spaced ,9223372036854775807,",
    ",,,,",
    "",
    "5,,Too big,9223372036854775808,Bronx",
    "6,,Padded, 12,Bronx",
    "7,,Fraction,1.0,Bronx",
    '8,,Mis"placed,13,Bronx',
    '9,,"Closed"early,14,Bronx',
    '10,"POLYGON ((0 0,Open,15,Bronx',
]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the raw table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every raw table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    months = ["2023-01", "2023-03", "2023-06", "2023-11", "2024-01"]
    trips = [_random_trip(rng) | {"file_month": rng.choice(months)} for _ in range(900)]
    trips += [
        rng.choice(trips[:30]) | {"file_month": rng.choice(months)} for _ in range(300)
    ]
    for row, value in zip(trips[100:], [NAN, NAN, INF, -INF], strict=False):
        row.update(total_amount=value, trip_distance=value)
    trips += trips[100:102]

    payment_types_by_delivery = {
        1: [1],
        2: [0.5, 1.5, 2.5, None],
        3: [1, NAN],
        5: [2147483647.5],
        6: [-2147483648.5],
        7: [1],
        99: [1],
    }
    reissued_trips = [
        row | {"delivery_id": delivery_id, "payment_type": rng.choice(payment_types)}
        for delivery_id, payment_types in payment_types_by_delivery.items()
        for row in rng.sample(trips, 80)
    ]
    deliveries = [
        (1, "2023-01", parse_datetime("2023-05-01"), 200),
        (2, "2023-01", parse_datetime("2023-05-01"), 200),
        (3, "2023-01", parse_datetime("2023-06-01"), 200),
        (4, "2023-03", parse_datetime("2023-06-01"), 200),
        (5, "2023-06", parse_datetime("2023-08-01"), 200),
        (6, "2024-02", parse_datetime("2024-04-01"), 200),
        (7, "2023-11", parse_datetime("2024-01-01"), None),
        (8, "2024-02", parse_datetime("2024-03-01"), 200),
    ]
    runs = [
        ("monthly", "2023-01-01"),
        ("monthly", "2023-01-01"),
        ("monthly", "2023-02-01"),
        ("monthly", "2023-11-01"),
        ("monthly", "2024-04-01"),
        ("monthly", "2023-06-01 "),
        ("monthly", "2023-06-01\n"),
        ("monthly", None),
        ("weekly", "2023-01-01"),
        ("weekly", "2023-03-05"),
        ("weekly", "2023-07-02"),
        ("weekly", "2024-03-24"),
        ("weekly", "2024-03-31"),
        ("weekly", "2023-02-30"),
        ("weekly", "2023-1-8"),
        ("Weekly", "2023-01-08"),
    ]
    file_names = [
        "a.json",
        "a.2.json",
        "A.json",
        ".json",
        "_b.json",
        "007.json",
        "é=1%.json",
        "c.JSON",
        "d.txt",
    ]
    file_names += [f"hot.{i}.json" for i in range(12)] + [
        f"r{i}.json" for i in range(15)
    ]
    listings = [
        _random_file_entry(rng, name)
        | {"poll_no": poll_no, "polled_at": parse_datetime("2024-01-01")}
        for poll_no in (-3, 0, 4, 5, 6, 9, 20)
        for name in (["d.txt"] if poll_no == 5 else rng.sample(file_names, 30))
    ]
    return {
        "raw_trips": trips,
        "reissued_trips": reissued_trips,
        "trip_deliveries": _rows_to_dicts(
            "trip_deliveries",
            [(*row, "https://example.org/trips") for row in deliveries],
        ),
        "raw_zones": _rows_to_dicts(
            "raw_zones",
            [
                (n, geometry, zone, zone_id, borough)
                for n, (zone_id, zone, borough, geometry) in enumerate(ZONES)
            ][::-1],
        ),
        "zone_csv_lines": _rows_to_dicts("zone_csv_lines", enumerate(ZONE_LINES, 1)),
        "partition_runs": _rows_to_dicts(
            "partition_runs",
            [(n, *run, rng.choice(BASE_TIMESTAMPS)) for n, run in enumerate(runs)],
        ),
        "request_files": [_random_file_entry(rng, name) for name in file_names],
        "request_listings": listings,
        "request_configs": [
            _random_request(rng)
            | {
                "request_id": n,
                "submitted_at": BASE_TIMESTAMPS[0],
                "filename": "x.json" if n else None,
            }
            for n in range(80)
        ],
    }


def _rows_to_dicts(table_name: str, rows) -> list[dict]:
    return [
        dict(zip(TABLE_SCHEMAS[table_name].names, row, strict=True)) for row in rows
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSETS))


def _random_trip(rng: random.Random) -> dict:
    pickup = _random_timestamp(rng)
    duration = rng.choice(DURATIONS)
    return {
        "vendorid": rng.choice([1, 1, 1, 2, None]),
        "tpep_pickup_datetime": pickup if rng.random() > 0.03 else None,
        "tpep_dropoff_datetime": (
            None if duration is None else pickup + timedelta(seconds=duration)
        ),
        "passenger_count": rng.choice([0, 1, 2, None]),
        "trip_distance": rng.choice(
            [0.0, 1.0, 1.0, 2.5, 7.0, 100.0, 100.5, -1.0, None]
        ),
        "ratecodeid": rng.choice([1, 1, 1, 99, None]),
        "pulocationid": rng.choice(ZONE_IDS),
        "dolocationid": rng.choice(ZONE_IDS),
        "payment_type": rng.choice([1, 1, 2, None]),
        "total_amount": rng.choice(AMOUNTS),
    }


def _random_request(rng: random.Random) -> dict:
    def random_date_bound() -> str | None:
        edge_cases = ["0001-01-01", "9999-12-31 23:59:59", "2023-06-01"]
        edge_cases += ["0000-01-01", "2023-02-29", "2023-06-01 24:00:00", None]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.25
            else _random_timestamp(rng).isoformat(" ", "seconds")
        )

    borough = rng.choice(
        ["Manhattan"] * 8 + ["Queens", "Bronx", "Brooklyn", "Manhattan ", None]
    )
    return {
        "borough": borough,
        "start_date": random_date_bound(),
        "end_date": random_date_bound(),
    }


def _random_file_entry(rng: random.Random, file_name: str) -> dict:
    body = json.dumps(
        _random_request(rng)
        | rng.choice([{}] * 6 + [{"filename": "a.b"}, {"filename": None}])
    )
    return {
        "file_name": file_name,
        "is_file": rng.random() > 0.05,
        "mtime_ms": rng.choice([100, 100, 100, 90, -5]),
        "body": rng.choice([body] * 12 + [None, body[:-1], f"[{body}]"]),
    }
