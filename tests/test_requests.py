"""Test request decoding, processing and storage. All request bodies, including invalid ones, are synthetic."""

import json
import os
import random
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta

import pytest

from tests.support import (
    parse_datetime,
    collect_sorted_rows,
    stop,
    trip,
    create_trips_df,
    create_zones_df,
)
from tripflow.operators import joins
from tripflow.operators.demand import build_demand_profiles
from tripflow.operators.ranges import compute_request_totals
from tripflow.operators.requests import decode_requests
from tripflow.plans.reports import (
    ReportStore,
    validate_and_quarantine_configs,
    process_request,
    process_request_files,
    process_request_folder,
)
from tripflow.plans.watcher import FolderWatcher
from tripflow.schemas import (
    BIGINT,
    BOROUGHS,
    REQUEST_CONFIGS,
    REQUEST_FILES,
    REQUEST_LISTINGS,
    STRING,
    TIMESTAMP_NTZ,
    schema_of,
)
from tripflow.session import create_small_dataframe
from tripflow.streaming.requests import stream_request_folder

REQUEST_FIELDS_JSON = (
    '"borough": "Bronx", "start_date": "2023-01-01", "end_date": "2023-02-01 10:00:00"'
)


def make_request_body(extra: str = "") -> str:
    return f"{{{REQUEST_FIELDS_JSON}{extra}}}"


NO_TRIPS_BODY = make_request_body(', "borough": "Queens"')
BODIES_BY_ERROR = {
    None: [
        make_request_body(),
        f"\n\t {make_request_body()}\r\n",
        make_request_body(', "Borough": 1, "unparsed": "x"'),
        make_request_body(', "old": {"borough": 1, "borough": 2}'),
        '{"borough": {"a": 1, "a": 2}, ' + REQUEST_FIELDS_JSON + "}",
        make_request_body(', "\\u0062orough": "\\u0051ueens"'),
        make_request_body(', "end_date": "0001-01-01"'),
        make_request_body(', "filename": 1, "filename": ""'),
        make_request_body(', "note": ' + json.dumps("]}" * 50_000)),
        make_request_body(f', "a": {"1" * 1000}'),
        make_request_body(f', "{"a" * 50_000}": 1'),
        make_request_body(f', "a": {"[" * 998}{"]" * 998}'),
    ],
    "malformed": [
        None,
        "",
        " ",
        "null",
        '"text"',
        f"[{make_request_body()}]",
        make_request_body()[:-1],
        make_request_body() + make_request_body(),
        f"{make_request_body()},{make_request_body()}",
        make_request_body() + "]",
        make_request_body() + "}",
        make_request_body() + " x",
        make_request_body(","),
        make_request_body().replace('"', "'"),
        make_request_body(', "a": NaN'),
        make_request_body(', "a": 01'),
        make_request_body(', "a": "\t"'),
        make_request_body(', "a": "\\q"'),
        make_request_body(", a: 1"),
        make_request_body(" /* note */"),
        "\ufeff" + make_request_body(),
        "\f" + make_request_body(),
        make_request_body(f', "a": {"1" * 1001}'),
        make_request_body(f', "{"a" * 50_001}": 1'),
        make_request_body(f', "a": {"[" * 999}{"]" * 999}'),
    ],
    "bad_field": [
        "{}",
        f'{{"inner": {make_request_body()}}}',
        make_request_body().replace("borough", "Borough"),
        make_request_body(', "borough": null'),
        make_request_body(', "borough": ["Bronx"]'),
        make_request_body(', "start_date": 20230101'),
        make_request_body(', "filename": null'),
        make_request_body(', "filename": {"a": 1, "a": 2}'),
        make_request_body(', "filename": true, "borough": "Atlantis"'),
        make_request_body(', "borough": {"a": 1, "a": 2}'),
        make_request_body(', "filename": "b", "filename": [{"a": 1, "a": 2}]'),
    ],
    "bad_borough": [
        make_request_body(', "borough": "bronx"'),
        make_request_body(', "borough": "Bronx ", "end_date": ""'),
    ],
    "bad_date": [
        make_request_body(f', "end_date": "{text}"')
        for text in (
            "",
            "2023-02-29",
            "2023-2-1",
            "0000-01-01",
            "2023-02-01T10:00:00",
            "2023-02-01 10:00",
            "2023-02-01\\n",
            "2023-02-01 24:00:00",
            "2023-02-01 23:59:60",
            "2023-02-01 10:00:00.5",
            " 2023-02-01",
            "２０２３-02-01",
        )
    ],
}


@pytest.fixture
def tables(spark):
    return create_trips_df(spark, [trip("2023-01-02 08:00")]), create_zones_df(
        spark, [(1, "A", "Bronx", None)]
    )


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, str(tmp_path / "reports"))


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "requests").mkdir()
    return tmp_path / "requests"


def write_request_file(folder, name, body, mtime):
    (folder / name).write_bytes(body if isinstance(body, bytes) else body.encode())
    os.utime(folder / name, (mtime, mtime))


@pytest.mark.parametrize("error", BODIES_BY_ERROR)
def test_decode_requests_reports_first_validation_error(spark, error):
    files_df = create_small_dataframe(
        spark,
        [(repr(body)[:200], True, 0, body) for body in BODIES_BY_ERROR[error]],
        REQUEST_FILES,
    )
    assert [
        row
        for row in collect_sorted_rows(decode_requests(files_df), "file_name", "error")
        if row[1] != error
    ] == []


def expected_validation_error(body: str) -> str | None:
    def is_valid_timestamp(value: str) -> bool:
        with suppress(ValueError):
            parsed = datetime.fromisoformat(value)
            return value in (
                str(parsed.date()),
                str(parsed.replace(microsecond=0, tzinfo=None)),
            )
        return False

    try:
        request = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(request, dict):
        return "malformed"
    values = [
        request.get("filename", ""),
        *map(request.get, ("borough", "start_date", "end_date")),
    ]
    if not all(isinstance(value, str) for value in values):
        return "bad_field"
    if values[1] not in BOROUGHS:
        return "bad_borough"
    return None if all(map(is_valid_timestamp, values[2:])) else "bad_date"


@pytest.mark.parametrize("seed", range(3))
def test_validation_of_fuzzed_bodies_matches_strict_parser(spark, seed):
    rng = random.Random(seed)
    valid_bodies = [
        make_request_body(),
        make_request_body(
            ', "filename": "a.b", "n": [-1.5e3, true, null, {"a": {}, "a": "\\u00e9\\n"}]'
        ),
    ]
    fragments = [
        *'{}[]",:\\ \n\t\0/e.-+0é',
        "",
        "",
        "",
        "null",
        "NaN",
        ',"borough":',
        ',"filename":',
        '{"a":1,"a":2}',
    ]
    bodies = []
    for _ in range(20_000):
        body = rng.choice(valid_bodies)
        for _ in range(rng.randint(1, 3)):
            position = rng.choice(
                [0, len(body), len(body) - 1, *rng.choices(range(len(body)), k=5)]
            )
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.choice([0, 0, 1, 2]) :]
            )
        bodies.append(body)
    files_df = create_small_dataframe(
        spark,
        [("a.json", True, i, body) for i, body in enumerate(bodies)],
        REQUEST_FILES,
    )
    errors = collect_sorted_rows(decode_requests(files_df), "mtime_ms", "error")
    assert [
        (bodies[i], error)
        for i, error in errors
        if error != expected_validation_error(bodies[i])
    ] == []
    assert {error for _, error in errors} == set(BODIES_BY_ERROR)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_ROW_LIMIT, -1])
def test_batched_requests_match_brute_force_counts(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    rng = random.Random(5)

    def random_timestamp():
        return parse_datetime("2023-03-12 02:00") + timedelta(
            seconds=int(rng.choice([-1, 1]) * 10 ** rng.uniform(0, 9))
        )

    zones = [(zone, "Z", "Bronx", None) for zone in range(150)] + [
        (0, "Z", "Queens", None)
    ]
    pickups = [
        random_timestamp() + timedelta(microseconds=rng.randrange(2))
        for _ in range(2000)
    ]
    trips = [(pickup, rng.randrange(160)) for pickup in pickups]
    ranges = [
        (request_id, "Bronx", random_timestamp(), random_timestamp())
        for request_id in range(120)
    ]
    schema = schema_of(
        id=BIGINT, borough=STRING, start_time=TIMESTAMP_NTZ, end_time=TIMESTAMP_NTZ
    )
    requests_df = create_small_dataframe(spark, ranges, schema)
    inputs = (
        requests_df,
        "id",
        create_trips_df(spark, [trip(*row) for row in trips]),
        create_zones_df(spark, zones),
    )

    expected_counts, expected_totals = Counter(), []
    for request_id, _, start, end in ranges:
        matched = [
            (time, zone) for time, zone in trips if start <= time < end and zone < 150
        ]
        for time, zone in matched:
            expected_counts[request_id, time.hour, time.isoweekday() % 7] += (
                2 if zone == 0 else 1
            )
        expected_totals.append(
            (
                request_id,
                len(matched),
                len({zone for _, zone in matched}),
                max(matched, default=[None])[0],
            )
        )
    assert collect_sorted_rows(
        build_demand_profiles(*inputs).drop("day_of_week")
    ) == sorted((*key, n) for key, n in expected_counts.items())
    assert (
        collect_sorted_rows(
            compute_request_totals(*inputs),
            "id",
            "num_trips",
            "num_zones",
            "last_pickup",
        )
        == expected_totals
    )


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_totals_are_exact_around_range_boundaries_at_any_alignment(
    spark, monkeypatch, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr("tripflow.operators.ranges._BLOCK_FILTER_WORDS", 1)
    seconds = [0, 21_600, 46_800, 90_600, 111_660, 133_270, 154_873, 154_874, 259_200]
    bounds = [
        parse_datetime("2023-03-11") + timedelta(seconds=second) for second in seconds
    ]
    offsets = [
        sign * offset
        for sign in (-1, 1)
        for offset in (0, 1e-6, 1, 10, 60, 70, 600, 3600, 21_600)
    ]
    times = [
        bound + timedelta(seconds=offset) for bound in bounds for offset in offsets
    ]
    trips = [(time, i % 3, i / 4 if i % 5 else None) for i, time in enumerate(times)]
    ranges = [
        (f"{start} to {end}", "Bronx", start, end) for start in bounds for end in bounds
    ]

    expected = []
    for request_id, _, start, end in ranges:
        matched = [row for row in trips if start <= row[0] < end and row[1] < 2]
        pickups, zone_ids, amounts = (
            [row[n] for row in matched if row[n] is not None] for n in range(3)
        )
        counts = (len(zone_ids), len(zone_ids) + zone_ids.count(0), len(set(zone_ids)))
        revenue = sum(amounts) if amounts else None
        expected.append(
            (
                request_id,
                *counts,
                revenue,
                min(pickups, default=None),
                max(pickups, default=None),
            )
        )
    schema = schema_of(
        id=STRING, borough=STRING, start_time=TIMESTAMP_NTZ, end_time=TIMESTAMP_NTZ
    )
    rows = [trip(time, zone, total_amount=amount) for time, zone, amount in trips] + [
        trip(None),
        trip(bounds[1], None),
    ]
    zones = [
        (0, "Z", "Bronx", None),
        (0, "Z", "Queens", None),
        (1, "Z", "Bronx", None),
        (None, "Z", "Bronx", None),
    ]
    totals_df = compute_request_totals(
        create_small_dataframe(spark, ranges, schema),
        "id",
        create_trips_df(spark, rows),
        create_zones_df(spark, zones),
    )
    assert collect_sorted_rows(totals_df) == expected


def test_totals_are_summed_for_duplicate_keys_and_zero_for_null_keys(spark):
    schema = schema_of(
        id=BIGINT, borough=STRING, start_time=TIMESTAMP_NTZ, end_time=TIMESTAMP_NTZ
    )
    ranges = [
        (
            key,
            "Bronx",
            parse_datetime("2023-01-02 07:59:59"),
            parse_datetime("2023-01-03"),
        )
        for key in (1, 1, None)
    ]
    tables = (
        create_trips_df(spark, [trip()]),
        create_zones_df(spark, [(1, "Z", "Bronx", None)]),
    )
    totals_df = compute_request_totals(
        create_small_dataframe(spark, ranges, schema), "id", *tables
    )
    assert collect_sorted_rows(totals_df, "id", "num_trips", "num_zones") == [
        (1, 2, 1),
        (1, 2, 1),
        (None, 0, 0),
    ]


def test_process_request_stores_report_with_title_row_count_and_preview(store, tables):
    assert (
        process_request(
            store, *tables, "007.v2.json", "Bronx", "2023-01-01", "2023-02-01"
        )
        == "007"
    )
    assert collect_sorted_rows(store.report("007")) == [(8, 1, "Monday", 1)]
    report = store.reports.read().first()
    assert (
        report.title
        == "Number of trips by hour of day in Bronx, from 2023-01-01 to 2023-02-01"
    )
    assert report.row_count == 1
    expected_row = {
        "hour_of_day": 8,
        "day_of_week_num": 1,
        "day_of_week": "Monday",
        "num_trips": 1,
    }
    assert json.loads(report.preview) == [expected_row]


def test_invalid_request_configs_are_quarantined_with_reasons(spark, store):
    configs = [
        ("a", "Bronx", "2023-01-01"),
        (None, "Bronx", "x"),
        ("a", "bronx", "x"),
        ("a", "Bronx", "2023-02-30"),
    ]
    rows = [
        (request_id, None, *config, "2024-01-01")
        for request_id, config in enumerate(configs)
    ]
    assert collect_sorted_rows(
        validate_and_quarantine_configs(
            store, create_small_dataframe(spark, rows, REQUEST_CONFIGS)
        ),
        "request_id",
    ) == [(0,)]
    reasons = ["bad_field", "bad_borough", "bad_date"]
    assert collect_sorted_rows(store.rejected_configs.read()) == [
        (*row, reason) for row, reason in zip(rows[1:], reasons)
    ]


@pytest.mark.parametrize(
    ("borough", "end", "error"),
    [("Atlantis", "2023-02-01", "bad_borough"), ("Bronx", "soon", "bad_date")],
)
def test_process_request_rejects_invalid_request(store, tables, borough, end, error):
    with pytest.raises(ValueError, match=error):
        process_request(store, *tables, "a.json", borough, "2023-01-01", end)


def test_folder_processing_handles_special_file_names_and_rerun_can_clear_report(
    store, tables, folder
):
    for name in ("a.json", "_b.json", ".c.json", "50%=é.json", "d.JSON", "e.txt"):
        write_request_file(folder, name, make_request_body(), 100)
    write_request_file(folder, "empty.json", "", 100)
    write_request_file(folder, "binary.json", b"\xff", 100)
    (folder / "sub.json").mkdir()
    process_request_folder(store, str(folder), *tables)
    assert collect_sorted_rows(store.lines(), "report_id") == [
        ("",),
        ("50%=é",),
        ("_b",),
        ("a",),
    ]
    quarantined = collect_sorted_rows(store.rejected_files.read(), "file_name", "error")
    assert quarantined == [("binary.json", "malformed"), ("empty.json", "malformed")]

    write_request_file(folder, "a.json", NO_TRIPS_BODY, 50)
    process_request_folder(store, str(folder), *tables)
    assert collect_sorted_rows(store.reports.read(), "report_id", "row_count") == [
        ("", 1),
        ("50%=é", 1),
        ("_b", 1),
        ("a", 0),
    ]


def test_watcher_processes_each_file_version_once(spark, tmp_path):
    polls = [
        ({"a.json": 100, "b.json": 100}, ["a.json", "b.json"]),
        ({"a.json": 100, "b.json": 100}, []),
        ({"a.json": 90, "b.json": 100}, ["a.json"]),
        ({}, []),
        ({"a.json": 100, "b.json": 100, "c.json": 1}, ["c.json"]),
    ]
    processed = []
    for poll_no, (files, expected) in enumerate(polls, 1):
        folder = tmp_path / f"poll-{poll_no}"
        folder.mkdir()
        for name, mtime in files.items():
            write_request_file(folder, name, make_request_body(), mtime)
        state_dir = str(tmp_path / "state")
        watcher = FolderWatcher(
            spark,
            state_dir,
            lambda batch_df: processed.extend(
                collect_sorted_rows(batch_df, "file_name", "body")
            ),
        )
        processed.clear()
        assert watcher.poll(str(folder)) == poll_no
        assert processed == [(name, make_request_body()) for name in expected]
        cursor = dict(
            collect_sorted_rows(watcher.cursor.read(), "file_name", "mtime_ms")
        )
        assert cursor == {name: 1000 * mtime for name, mtime in files.items()}
    ledger = collect_sorted_rows(
        watcher.ledger.read(), "file_name", "poll_no", "times_offered"
    )
    assert ledger == [
        ("a.json", 1, 2),
        ("a.json", 3, 1),
        ("b.json", 1, 2),
        ("c.json", 5, 1),
    ]


@pytest.mark.parametrize("stopped_table", ["reports", "ledger", "cursor"])
def test_interrupted_catch_up_recovers_idempotently_with_new_polls(
    spark, store, tables, monkeypatch, stopped_table
):
    polls = [
        (1, "a.json", 9, NO_TRIPS_BODY),
        (1, "b.json", 9, make_request_body()),
        (2, "a.json", 5, make_request_body()),
        (2, "b.json", 10, "{"),
        (3, "a.json", 9, NO_TRIPS_BODY),
        (3, "b.json", 10, NO_TRIPS_BODY),
    ]
    entries = [
        (poll_no, None, name, True, mtime, body) for poll_no, name, mtime, body in polls
    ]
    listings_df = create_small_dataframe(spark, entries, REQUEST_LISTINGS)
    watcher = FolderWatcher(
        spark,
        store.root,
        lambda batch_df: process_request_files(store, batch_df, *tables),
    )
    watcher.catch_up(listings_df.filter("poll_no = 1"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        write_method = {"reports": "upsert", "ledger": "record", "cursor": "replace"}[
            stopped_table
        ]
        patch.setattr(
            getattr(store if stopped_table == "reports" else watcher, stopped_table),
            write_method,
            stop,
        )
        watcher.catch_up(listings_df.filter("poll_no <= 2"))
    watcher.catch_up(listings_df)
    watcher.catch_up(listings_df)
    assert collect_sorted_rows(store.lines(), "report_id", "poll_no") == [
        ("a", 2),
        ("b", 1),
    ]
    assert collect_sorted_rows(watcher.cursor.read()) == [
        ("a.json", 9, 3),
        ("b.json", 10, 2),
    ]
    ledger = collect_sorted_rows(
        watcher.ledger.read(), "file_name", "mtime_ms", "times_offered"
    )
    assert ledger == [
        ("a.json", 5, 1),
        ("a.json", 9, 2),
        ("b.json", 9, 1),
        ("b.json", 10, 1),
    ]


def test_folder_stream_detects_modified_files_after_restart(spark, tmp_path, folder):
    watcher = FolderWatcher(spark, str(tmp_path / "state"))
    for mtime in (1, 2, 3):
        write_request_file(folder, "a.json", make_request_body(), mtime)
        stream_request_folder(watcher, str(folder)).awaitTermination()
    assert collect_sorted_rows(watcher.ledger.read(), "mtime_ms") == [
        (1000,),
        (2000,),
        (3000,),
    ]
