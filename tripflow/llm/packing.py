"""Pack documents into training sequences by dynamic programming, preserving document order.

The token ids of consecutive documents are concatenated and cut into context windows. A cut at a document boundary
is free, a cut at a sentence boundary incurs a penalty, and each padding token costs one. The optimal solution at a
position extends the solution at a position at most one window earlier. A monotonic queue tracks the best such
predecessor, so the search is linear in the number of sentences.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.llm.corpus import broadcast_model
from tripflow.llm.order import range_partition_by_doc_id
from tripflow.llm.tokens import TOKEN_ID, EncodedDocument, TextEncoder

_SEQUENCES_PER_BLOCK = 2**40
_INT_COLUMNS = (
    "doc_id",
    "copy",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "sequence_tokens",
)
_SEGMENT_SCHEMA = pa.schema(
    {**dict.fromkeys(_INT_COLUMNS, pa.int64()), "token_ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing: the context ``window`` size and cut penalties, measured in padding tokens.

    Only sentences longer than ``long_sentence`` tokens may be split, at multiples of that length. Blocks of
    ``block_rows`` documents are packed in parallel, each in chunks of about ``run_ids`` tokens to bound memory
    use. The last window of each chunk may be partly filled.
    """

    window: int = 2048
    sentence_penalty: int = 32
    inside_sentence_penalty: int = 128
    long_sentence: int = 128
    block_rows: int = 8192
    run_ids: int = 2**22


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cut positions that minimise total padding plus ``penalties``, including the first and last position.

    ``positions`` must ascend in steps of at most ``window``. Ties go to the later cut.
    """
    predecessors = [0] * len(positions)
    # A window from j to i needs window - (i - j) padding, so starts can be ranked by cost plus position for any i.
    start_queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[index] - positions[start_queue[0][1]] > window:
            start_queue.popleft()
        min_adjusted_cost, predecessors[index] = start_queue[0]
        adjusted_cost = min_adjusted_cost + window + penalties[index]
        while start_queue[-1][0] >= adjusted_cost:
            start_queue.pop()
        start_queue.append((adjusted_cost, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document segment.

    Every token, including the trailing ``end_id``, belongs to exactly one segment. A segment holds ``length`` of its
    document's ``doc_tokens`` tokens from ``start``, stored as little-endian 32-bit ``token_ids``. It begins at
    ``offset`` in a sequence of ``sequence_tokens`` tokens. ``sequence_id`` increases with ``doc_id``, with gaps
    between blocks. The output is deterministic.

    A null or empty text produces only ``end_id``, and a very long text spans multiple sequences. Rows with duplicate
    ids are all packed, ordered by text and numbered from 0 in ``copy``. Null ids sort last. Other columns are
    ignored, and empty input gives empty output.
    """
    encoder = broadcast_model(
        documents.sparkSession, TextEncoder(tokenizer_file, end_id)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_documents in groupby(
            encoder.value.documents(batches), lambda document: document.block
        ):
            next_sequence_id = block * _SEQUENCES_PER_BLOCK
            for chunk in _iter_document_chunks(block_documents, config.run_ids):
                segments = _pack_chunk(chunk, config, next_sequence_id)
                next_sequence_id = segments["sequence_id"][-1].as_py() + 1
                yield segments

    return range_partition_by_doc_id(documents, config.block_rows).mapInArrow(
        pack_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _iter_document_chunks(
    documents: Iterable[EncodedDocument], tokens_per_chunk: int
) -> Iterator[list[tuple[int, EncodedDocument]]]:
    """Yield chunks of about ``tokens_per_chunk`` tokens, pairing each document with its index within its ``doc_id``."""
    chunk, num_tokens = [], 0
    for _, copies in groupby(documents, lambda document: document.doc_id):
        for copy_index, document in enumerate(copies):
            chunk.append((copy_index, document))
            num_tokens += len(document.ids)
            if num_tokens >= tokens_per_chunk:
                yield chunk
                chunk, num_tokens = [], 0
    if chunk:
        yield chunk


def _find_candidate_cuts(
    doc_boundaries: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list, list]:
    """Return a chunk's candidate cut positions in ascending order, and the penalty for each."""
    boundaries = np.sort(np.concatenate([doc_boundaries, sentence_ends]))
    step = min(config.long_sentence, config.window)
    mid_sentence_cuts = [
        np.arange(boundaries[i], boundaries[i + 1], step)
        for i in np.flatnonzero(np.diff(boundaries) > step)
    ]
    candidates = np.concatenate([doc_boundaries, sentence_ends, *mid_sentence_cuts])
    penalties = np.repeat(
        [0, config.sentence_penalty, config.inside_sentence_penalty],
        [len(doc_boundaries), len(sentence_ends), len(candidates) - len(boundaries)],
    )
    positions, first_indices = np.unique(candidates, return_index=True)
    return positions.tolist(), penalties[first_indices].tolist()


def _pack_chunk(
    chunk: list[tuple[int, EncodedDocument]],
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    copy_indices, documents = zip(*chunk)
    doc_boundaries = np.cumsum([0, *(len(document.ids) for document in documents)])
    sentence_ends = np.concatenate(
        [
            document.sentence_ends + offset
            for document, offset in zip(documents, doc_boundaries)
        ]
    )
    cuts = np.array(
        choose_cuts(
            *_find_candidate_cuts(doc_boundaries, sentence_ends, config), config.window
        )
    )

    segment_boundaries = np.union1d(doc_boundaries, cuts)
    starts = segment_boundaries[:-1]
    doc_indices = doc_boundaries.searchsorted(starts, "right") - 1
    sequence_indices = cuts.searchsorted(starts, "right") - 1
    token_ids = pa.py_buffer(np.concatenate([document.ids for document in documents]))
    byte_offsets = pa.py_buffer(
        (segment_boundaries * TOKEN_ID.itemsize).astype(np.int32)
    )
    columns = {
        "doc_id": pa.array(
            [document.doc_id for document in documents], pa.int64()
        ).take(doc_indices),
        "copy": np.take(copy_indices, doc_indices),
        "start": starts - doc_boundaries[doc_indices],
        "length": np.diff(segment_boundaries),
        "doc_tokens": np.diff(doc_boundaries)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
        "sequence_tokens": np.diff(cuts)[sequence_indices],
        "token_ids": pa.Array.from_buffers(
            pa.binary(), len(starts), [None, byte_offsets, token_ids]
        ),
    }
    return pa.record_batch(columns, schema=_SEGMENT_SCHEMA)
