"""Tests for copying sources into the raw folder. File contents are synthetic and HTTP responses are mocked."""

import io
from pathlib import Path

import pytest
from pyarrow import fs

from tests.raw_folder import write_month_file
from tests.support import collect_sorted_rows
from tripflow.plans.loads import land_sources
from tripflow.sources import transfer
from tripflow.sources.folders import REPLACED_FOLDER, SWAP_FOLDER
from tripflow.sources.landing import land_files, build_raw_sources
from tripflow.sources.raw_files import scan_trip_file


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def published(tmp_path):
    folder = tmp_path / "published"
    (folder / "taxi_trips_2023-02.parquet" / "nested").mkdir(parents=True)
    (folder / "taxi_trips_2023-01.parquet").write_bytes(b"january")
    (folder / "taxi_trips_2023-02.parquet" / "part-0.gz").write_bytes(b"feb")
    (folder / "taxi_trips_2023-02.parquet" / "nested" / "part-1").write_bytes(b"ruary")
    (folder / "taxi_zones.csv").write_bytes(b"zones")
    return folder


@pytest.fixture
def sources(published):
    url = published.as_uri()
    return build_raw_sources(
        ["2023-01", "2023-02"], url + "/taxi_trips_{}.parquet", url + "/taxi_zones.csv"
    )


def test_landing_copies_sources_exactly_and_is_idempotent(
    warehouse, published, sources, tmp_path
):
    for _ in range(2):
        land_sources(warehouse, sources, str(tmp_path / "raw"))
        assert read_folder_contents(tmp_path / "raw") == read_folder_contents(published)
        assert len(list((tmp_path / "raw").iterdir())) == 3
    receipts = collect_sorted_rows(
        warehouse.receipts.read(), "fetched_month", "size_bytes", "error"
    )
    assert receipts == [("2023-01", 7, None), ("2023-02", 8, None), (None, 5, None)]


def test_newer_sources_replace_older_copies(spark, published, sources, tmp_path):
    raw_dir = tmp_path / "raw"
    land_files(spark, sources, str(raw_dir))
    (published / "taxi_trips_2023-01.parquet").write_bytes(b"JANUARY")
    (raw_dir / "taxi_trips_2023-02.parquet" / "outdated-part").write_bytes(b"old")
    land_files(spark, sources, str(raw_dir))
    assert {
        name: data
        for name, data in read_folder_contents(raw_dir).items()
        if REPLACED_FOLDER not in name
    } == read_folder_contents(published)
    assert b"old" in read_folder_contents(raw_dir / REPLACED_FOLDER).values()


def test_backup_from_interrupted_swap_is_readable_and_restored(spark, tmp_path):
    (swap_dir := tmp_path / SWAP_FOLDER).mkdir()
    write_month_file(swap_dir, "2023-01", 3)
    backup_contents = read_folder_contents(swap_dir)
    assert scan_trip_file(spark.newSession(), str(tmp_path), "2023-01").count() == 3
    land_files(
        spark,
        build_raw_sources(
            ["2023-01"], f"{tmp_path}/missing-{{}}", f"{tmp_path}/missing"
        ),
        str(tmp_path),
    )
    assert read_folder_contents(tmp_path) == backup_contents


def test_http_source_version_uses_validator_headers(monkeypatch):
    def get_version(**headers):
        response = io.BytesIO()
        response.headers = headers
        monkeypatch.setattr(transfer, "urlopen", lambda request, timeout: response)
        return transfer.get_source_version("https://example.org/file")

    assert (
        get_version(ETag="1") == get_version(ETag="1") != get_version(ETag="2")
        and get_version() is None
    )


@pytest.mark.parametrize(
    "files",
    [fs.LocalFileSystem(), fs.SubTreeFileSystem("/", fs.LocalFileSystem())],
    ids=type,
)
def test_lists_folder_in_batches(published, monkeypatch, files):
    monkeypatch.setattr(transfer, "LISTING_BATCH", 2)
    monkeypatch.setattr(transfer, "locate", lambda folder: (files, folder))
    batches = [
        transfer.describe_entries(str(published), batch)
        for batch in transfer.list_entries(str(published))
    ]
    expected = [
        (path.name, path.is_file(), path.stat().st_mtime_ns // 10**6)
        for path in published.iterdir()
    ]
    assert list(map(len, batches)) == [2, 1] and sorted(sum(batches, [])) == sorted(
        expected
    )


def test_failed_fetch_keeps_existing_copy_and_does_not_block_other_sources(
    warehouse, published, sources, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "taxi_zones.csv").write_bytes(b"older")
    sources[-1] = sources[-1]._replace(url=(published / "missing.csv").as_uri())
    with pytest.raises(OSError, match="missing.csv"):
        land_sources(warehouse, sources, str(raw_dir))
    assert read_folder_contents(raw_dir) == read_folder_contents(published) | {
        "taxi_zones.csv": b"older"
    }
    assert collect_sorted_rows(
        warehouse.receipts.read().filter("error IS NOT NULL"), "file_name"
    ) == [("taxi_zones.csv",)]


@pytest.mark.parametrize(
    ("status", "length", "error"),
    [(200, 4, None), (206, 4, "status 206"), (200, 9, "4 of 9")],
)
def test_fetch_saves_only_complete_successful_http_responses(
    tmp_path, monkeypatch, status, length, error
):
    response = io.BytesIO(b"data")
    response.status, response.length = status, length
    monkeypatch.setattr(transfer, "urlopen", lambda url, timeout: response)
    target = tmp_path / "copy"
    if error:
        with pytest.raises(OSError, match=error):
            transfer.fetch(
                "https://example.org/file", "", fs.LocalFileSystem(), str(target)
            )
        assert not target.exists()
    else:
        transfer.fetch(
            "https://example.org/file", "", fs.LocalFileSystem(), str(target)
        )
        assert target.read_bytes() == b"data"
