"""Utilities for listing, reading and copying files inside Spark tasks.

This module has no intra-package imports and is pickled by value with each task, so executors need only PyArrow.
"""

import hashlib
import os
import sys
import uuid
from collections.abc import Iterator
from http import HTTPStatus
from itertools import islice
from typing import BinaryIO
from urllib.parse import urlparse
from urllib.request import Request, urlopen

from pyarrow import fs
from pyspark import cloudpickle

FETCH_TIMEOUT_SECONDS = 60
LISTING_BATCH = 10_000
_CHUNK_BYTES = 8 * 1024 * 1024
_NANOS_PER_MILLI = 1_000_000

# A directory entry: (name, is_file, modification time in milliseconds).
Entry = tuple[str, bool | None, int | None]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(uri: str, *children: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to a filesystem and path, appending any non-empty ``children``."""
    filesystem, path = fs.FileSystem.from_uri(
        uri if urlparse(uri).scheme else os.path.abspath(uri)
    )
    return filesystem, "/".join([path.rstrip("/"), *filter(None, children)])


def is_http_url(url: str) -> bool:
    """Return whether ``url`` uses HTTP or HTTPS."""
    return urlparse(url).scheme in ("http", "https")


def list_files_recursive(uri: str, *children: str) -> list[str] | None:
    """Return the sorted relative paths of all files under a directory, or None if the path is not a directory."""
    if is_http_url(uri):
        return None
    filesystem, path = locate(uri, *children)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return None
    file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return sorted(
        info.path.removeprefix(f"{path}/") for info in file_infos if info.is_file
    )


def get_source_version(url: str) -> str | None:
    """Return a metadata-only version token that changes on every write to the source, or None if unavailable."""
    if is_http_url(url):
        try:
            with urlopen(
                Request(url, method="HEAD"), timeout=FETCH_TIMEOUT_SECONDS
            ) as response:
                metadata = [
                    value
                    for header in ("ETag", "Last-Modified")
                    if (value := response.headers.get(header))
                ]
        except OSError:
            return None
    else:
        filesystem, path = locate(url)
        file_infos = filesystem.get_file_info(
            [f"{path}/{part}" for part in list_files_recursive(url) or []] or [path]
        )
        metadata = [
            (info.path, info.size, info.mtime_ns) for info in file_infos if info.is_file
        ]
    return (
        hashlib.sha256(repr((url, metadata)).encode()).hexdigest() if metadata else None
    )


def fetch(
    url: str, part: str, filesystem: fs.FileSystem, target_path: str
) -> tuple[int, str]:
    """Stream a source file to ``target_path``, publishing it only when complete. Return its size and SHA-256 digest."""
    filesystem.create_dir(target_path.rpartition("/")[0])
    # Two attempts of the same task may run concurrently, so each writes to a unique temporary path.
    temp_path = f"{target_path.removesuffix(part).rstrip('/')}.{uuid.uuid4().hex}"
    size, digest = 0, hashlib.sha256()
    source, expected_size = _open_source(url, part)
    with source, filesystem.open_output_stream(temp_path, compression=None) as sink:
        while chunk := source.read(_CHUNK_BYTES):
            size += sink.write(chunk)
            digest.update(chunk)
    if expected_size is not None and size != expected_size:
        raise OSError(f"got {size} of {expected_size} bytes")
    filesystem.move(temp_path, target_path)
    return size, digest.hexdigest()


def _open_source(url: str, part: str) -> tuple[BinaryIO, int | None]:
    if not is_http_url(url):
        filesystem, path = locate(url, part)
        source = filesystem.open_input_file(path)
        return source, source.size()
    response = urlopen(url, timeout=FETCH_TIMEOUT_SECONDS)
    if response.status != HTTPStatus.OK:
        response.close()
        raise OSError(f"HTTP status {response.status}")
    return response, response.length


def compute_file_digest(filesystem: fs.FileSystem, path: str) -> str | None:
    """Return a file's SHA-256 digest, as computed by ``fetch``, or None if the file does not exist."""
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_stream(path, compression=None) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def list_entries(folder: str) -> Iterator[list[Entry]]:
    """Yield a directory's entries in batches.

    Local filesystems stream names only, so ``describe_entries`` can look up file types and modification times
    in other tasks. Object store listings include all three fields.
    """
    filesystem, path = locate(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        entries = ((entry.name, None, None) for entry in os.scandir(path))
    else:
        entries = map(_as_entry, filesystem.get_file_info(fs.FileSelector(path)))
    while batch := list(islice(entries, LISTING_BATCH)):
        yield batch


def describe_entries(folder: str, entries: list[Entry]) -> list[Entry]:
    """Fill in missing file types and modification times. Entries that no longer exist get ``is_file=False``."""
    filesystem, path = locate(folder)
    paths_to_stat = [
        f"{path}/{name}" for name, is_file, _ in entries if is_file is None
    ]
    return [
        *(entry for entry in entries if entry[1] is not None),
        *map(_as_entry, filesystem.get_file_info(paths_to_stat)),
    ]


def _as_entry(info: fs.FileInfo) -> Entry:
    return info.base_name, info.is_file, (info.mtime_ns or 0) // _NANOS_PER_MILLI


def read_texts(folder: str, file_names: list[str]) -> list[str | None]:
    """Read the named files as text, returning None for any that no longer exist or are not UTF-8."""
    filesystem, path = locate(folder)

    def read_text(file_name: str) -> str | None:
        try:
            with filesystem.open_input_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                return stream.read().decode()
        except (FileNotFoundError, UnicodeDecodeError):
            return None

    return [read_text(file_name) for file_name in file_names]
