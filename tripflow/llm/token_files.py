"""Write a corpus to token files and read back all or a subset of its documents.

Each task attempt writes to a unique file name. The manifest, which Spark commits last, lists only the files from
committed attempts. Readers use the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Collection, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.llm.corpus import broadcast_model
from tripflow.llm.frames import FrameReader, FrameWriter, StoredDocument
from tripflow.llm.order import range_partition_by_doc_id
from tripflow.llm.tokens import TOKEN_ID, TextEncoder
from tripflow.sources.transfer import locate

FILE_ROWS = 8192
FRAME_IDS = 32_768
_BATCH_IDS = 2**21
_FILE_STATS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ("block", "n_documents", "n_tokens", "first_id", "last_id"), pa.int64()
        ),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    token_dir: str,
    tokenizer_file: str,
    end_id: int,
    file_rows: int = FILE_ROWS,
    tokens_per_frame: int = FRAME_IDS,
) -> DataFrame:
    """Tokenize ``documents``, write them to a new ``token_dir`` in ascending ``doc_id`` order and return the manifest.

    Each document ends with ``end_id``. A null or empty text produces only that token, and a very long text produces
    an oversized frame. Rows with duplicate ids are all written, ordered by text, and null ids sort last. Other
    columns are ignored. Empty input produces an empty manifest and no token files.
    """
    spark = documents.sparkSession
    encoder = broadcast_model(spark, TextEncoder(tokenizer_file, end_id))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = locate(token_dir)
        for block, block_documents in groupby(
            encoder.value.documents(batches), lambda document: document.block
        ):
            file_name = f"tokens-{block:06d}-{uuid.uuid4().hex}.zst"
            doc_ids, n_tokens = [], 0
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{file_name}", compression=None
            ) as stream:
                writer = FrameWriter(stream, encoder.value.largest_id, tokens_per_frame)
                for document in block_documents:
                    writer.add(document.doc_id, document.ids)
                    doc_ids.append(document.doc_id)
                    n_tokens += len(document.ids)
                writer.finish()
            valid_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
            yield pa.record_batch(
                [
                    [file_name],
                    [block],
                    [len(doc_ids)],
                    [n_tokens],
                    valid_ids[:1],
                    valid_ids[-1:],
                ],
                _FILE_STATS_SCHEMA,
            )

    file_stats = range_partition_by_doc_id(documents, file_rows).mapInArrow(
        write_partition, from_arrow_schema(_FILE_STATS_SCHEMA)
    )
    start = F.sum("n_tokens").over(Window.orderBy("block")) - F.col("n_tokens")
    file_stats.withColumn("start", start).write.parquet(_manifest_path(token_dir))
    return read_manifest(spark, token_dir)


def read_manifest(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read the ``block``, ``n_documents``, ``n_tokens``, ``first_id``, ``last_id`` and ``start`` of each ``file``."""
    return spark.read.parquet(_manifest_path(token_dir))


def read_token_files(
    spark: SparkSession, token_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``token_ids``.

    Token ids are encoded as little-endian 32-bit integers. If ``doc_ids`` is given, only the files and frames that
    contain them are read. A frame checksum mismatch fails the job.
    """
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = locate(token_dir)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                    yield from _to_record_batches(
                        FrameReader(stream).documents(requested_ids), entry["start"]
                    )

    manifest = read_manifest(spark, token_dir)
    repartitioned = manifest.repartitionById(
        max(manifest.count(), 1), F.col("block").cast("int")
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_DOCUMENT_SCHEMA))


def _manifest_path(token_dir: str) -> str:
    return f"{token_dir.rstrip('/')}/manifest"


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    first_id = entry["first_id"]
    last_id = entry["last_id"]
    return first_id is not None and requested_ids.searchsorted(
        first_id
    ) < requested_ids.searchsorted(last_id, "right")


def _to_record_batches(
    documents: Iterator[StoredDocument], file_start: int
) -> Iterator[pa.RecordBatch]:
    for _, batch in groupby(documents, lambda document: document.start // _BATCH_IDS):
        rows = [
            (doc_id, file_start + offset, len(ids), ids.astype(TOKEN_ID).tobytes())
            for doc_id, offset, ids in batch
        ]
        yield pa.record_batch(list(zip(*rows)), _DOCUMENT_SCHEMA)
