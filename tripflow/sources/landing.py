"""Copy source files into the raw folder in parallel across executors."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow.schemas import BIGINT, BOOLEAN, STRING, schema_of
from tripflow.session import create_small_dataframe
from tripflow.sources.folders import REPLACED_FOLDER, SWAP_FOLDER
from tripflow.sources.raw_files import TRIP_FILE_NAME, ZONE_FILE_NAME
from tripflow.sources.transfer import (
    compute_file_digest,
    fetch,
    list_files_recursive,
    locate,
)

RECEIPT_SCHEMA = schema_of(
    file_name=STRING, fetched_month=STRING, url=STRING, size_bytes=BIGINT, error=STRING
)

_PART_SCHEMA = schema_of(file_name=STRING, url=STRING, part=STRING)
_COPY_RESULT_SCHEMA = schema_of(
    file_name=STRING, size_bytes=BIGINT, unchanged=BOOLEAN, error=STRING
)


class Source(NamedTuple):
    """A source file or folder to copy into the raw folder as ``file_name``."""

    file_name: str
    fetched_month: str | None
    url: str


def build_raw_sources(
    months: Iterable[str], trips_url: str, zones_url: str
) -> list[Source]:
    """Build the monthly trip sources and the zone source. ``trips_url`` has a ``{}`` placeholder for the month."""
    trip_sources = [
        Source(TRIP_FILE_NAME.format(month), month, trips_url.replace("{}", month))
        for month in months
    ]
    return [*trip_sources, Source(ZONE_FILE_NAME, None, zones_url)]


def land_files(
    spark: SparkSession, sources: Sequence[Source], raw_folder: str
) -> DataFrame:
    """Copy each source into ``raw_folder`` and return one receipt row per source.

    Tasks copy into a staging folder, and a source replaces its previous version only once it is fully copied.
    If a copy fails, its receipt records the ``error`` and the previous version is left intact. Folders cannot
    be overwritten atomically, so an outdated folder is moved to ``SWAP_FOLDER`` until the new one is in place,
    then archived under ``REPLACED_FOLDER``. If the swap is interrupted, the next run restores the old folder.
    """
    _settle_swaps(raw_folder)
    filesystem, staging_dir = locate(raw_folder, f"_incoming-{uuid.uuid4().hex}")
    parts_by_source = {source: list_files_recursive(source.url) for source in sources}
    filesystem.create_dir(staging_dir)
    try:
        results_by_name = _copy_parts(spark, parts_by_source, raw_folder, staging_dir)
        for source in sources:
            result = results_by_name[source.file_name]
            is_unchanged = result.unchanged and parts_by_source[
                source
            ] == list_files_recursive(raw_folder, source.file_name)
            if result.error is None and not is_unchanged:
                _publish(
                    f"{staging_dir}/{source.file_name}", raw_folder, source.file_name
                )
    finally:
        filesystem.delete_dir(staging_dir)
    results = [results_by_name[source.file_name] for source in sources]
    receipts = [
        (*source, None if result.error else result.size_bytes, result.error)
        for source, result in zip(sources, results, strict=True)
    ]
    return create_small_dataframe(spark, receipts, RECEIPT_SCHEMA)


def _copy_parts(
    spark: SparkSession,
    parts_by_source: dict[Source, list[str] | None],
    raw_folder: str,
    staging_dir: str,
) -> dict[str, Row]:
    """Copy all source files into ``staging_dir`` and return one summary per source."""

    def copy_part(file_name: str, url: str, part: str) -> dict:
        filesystem, target_path = locate(raw_folder, file_name, part)
        try:
            size, digest = fetch(
                url, part, filesystem, f"{staging_dir}/{file_name}/{part}".rstrip("/")
            )
        except (OSError, HTTPException) as error:
            return {
                "file_name": file_name,
                "unchanged": False,
                "error": f"{type(error).__name__}: {error}",
            }
        return {
            "file_name": file_name,
            "size_bytes": size,
            "unchanged": digest == compute_file_digest(filesystem, target_path),
        }

    def copy_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [copy_part(**row) for row in batch.to_pylist()],
                to_arrow_schema(_COPY_RESULT_SCHEMA),
            )

    part_rows = [
        (source.file_name, source.url, part)
        for source, parts in parts_by_source.items()
        for part in parts or [""]
    ]
    num_tasks = max(1, min(len(part_rows), spark.sparkContext.defaultParallelism))
    results_df = (
        create_small_dataframe(spark, part_rows, _PART_SCHEMA)
        .repartition(num_tasks)
        .mapInArrow(copy_batches, _COPY_RESULT_SCHEMA)
    )
    summaries_df = results_df.groupBy("file_name").agg(
        F.sum("size_bytes").alias("size_bytes"),
        F.bool_and("unchanged").alias("unchanged"),
        F.min("error").alias("error"),
    )
    return {summary.file_name: summary for summary in summaries_df.collect()}


def _publish(staged_path: str, raw_folder: str, file_name: str) -> None:
    filesystem, target_path = locate(raw_folder, file_name)
    target_info = filesystem.get_file_info(target_path)
    if target_info.type == fs.FileType.NotFound or (
        target_info.is_file and filesystem.get_file_info(staged_path).is_file
    ):
        filesystem.move(staged_path, target_path)
        return
    _, swap_dir = locate(raw_folder, SWAP_FOLDER)
    filesystem.create_dir(swap_dir)
    filesystem.move(target_path, f"{swap_dir}/{file_name}")
    try:
        filesystem.move(staged_path, target_path)
    finally:
        _settle_swaps(raw_folder)


def _settle_swaps(raw_folder: str) -> None:
    """Restore each backup in ``SWAP_FOLDER``, or archive it if its replacement has been published."""
    filesystem, root = locate(raw_folder)
    for backup in filesystem.get_file_info(
        fs.FileSelector(f"{root}/{SWAP_FOLDER}", allow_not_found=True)
    ):
        is_replaced = (
            filesystem.get_file_info(f"{root}/{backup.base_name}").type
            != fs.FileType.NotFound
        )
        target_dir = (
            f"{root}/{REPLACED_FOLDER}/{uuid.uuid4().hex}" if is_replaced else root
        )
        filesystem.create_dir(target_dir)
        filesystem.move(backup.path, f"{target_dir}/{backup.base_name}")
