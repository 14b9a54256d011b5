"""Token file format: documents stored in independent zstandard frames, using the Zstandard Seekable Format.

    frame ... frame   whole documents as little-endian token ids; each frame decompresses independently
    document index    a skippable frame: bytes per token id, then the doc_id, frame and length of each document
    seek table        a skippable frame: compressed size, decompressed size and checksum per frame, then the footer

Any zstandard tool can decompress the file to raw token ids.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import xxhash
import zstandard

# Magic numbers and layouts of the seekable format. The document index uses its own skippable-frame magic number.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("frame", "<u4"), ("length", "<u4")]
)


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or corrupted."""


class StoredDocument(NamedTuple):
    """A document's token ids and their start offset in the file, measured in tokens."""

    doc_id: int | None
    start: int
    ids: np.ndarray


class FrameWriter:
    """Writes documents to a stream, flushing a frame once it holds at least ``frame_ids`` tokens."""

    def __init__(self, stream: BinaryIO, max_token_id: int, frame_ids: int) -> None:
        self._stream, self._frame_ids = stream, frame_ids
        self._id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._compressor = zstandard.ZstdCompressor()
        self._pending = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self._index: list[tuple[int, bool, int, int]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append a document."""
        self._index.append(
            (doc_id or 0, doc_id is not None, len(self._frames), len(token_ids))
        )
        self._pending += token_ids.astype(self._id_type).tobytes()
        if len(self._pending) >= self._frame_ids * self._id_type.itemsize:
            self._close_frame()

    def finish(self) -> None:
        """Write the last frame, the document index and the seek table."""
        if self._pending:
            self._close_frame()
        index = (
            bytes([self._id_type.itemsize])
            + np.array(self._index, _INDEX_ENTRY).tobytes()
        )
        self._write(
            _build_skippable_frame(
                _INDEX_MAGIC,
                zstandard.ZstdCompressor(write_checksum=True).compress(index),
            ),
            b"",
        )
        footer = struct.pack(_FOOTER, len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(self._frames, _SEEK_ENTRY).tobytes() + footer,
            )
        )

    def _close_frame(self) -> None:
        self._write(self._compressor.compress(self._pending), self._pending)
        self._pending = bytearray()

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class FrameReader:
    """Reads documents from a seekable stream, decompressing only the frames that contain them."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        num_frames, descriptor, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, struct.calcsize(_FOOTER))
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end in a seek table")
        table_size = num_frames * _SEEK_ENTRY.itemsize
        self._frames = np.frombuffer(
            self._read(footer_offset - table_size, table_size), _SEEK_ENTRY
        )
        self._frame_starts = _start_offsets(self._frames["stored"])

        index = _decompress(
            self._stored_frame(num_frames - 1)[struct.calcsize(_SKIPPABLE_HEADER) :]
        )
        self._id_type = np.dtype(f"<u{index[0]}")
        self._index = np.frombuffer(index, _INDEX_ENTRY, offset=1)

    def documents(self, doc_ids: np.ndarray | None = None) -> Iterator[StoredDocument]:
        """Yield documents in write order, optionally filtered to ``doc_ids``."""
        index = self._index
        starts = _start_offsets(index["length"])
        offsets_in_frame = (
            starts - starts[np.searchsorted(index["frame"], index["frame"])]
        )
        selected = (
            np.ones(len(index), bool)
            if doc_ids is None
            else index["has_id"] & np.isin(index["doc_id"], doc_ids)
        )
        current_frame, token_ids = None, None
        for i in np.flatnonzero(selected):
            doc_id, has_id, frame_index, length = index[i].item()
            if frame_index != current_frame:
                current_frame = frame_index
                token_ids = self._frame_ids(frame_index)
            yield StoredDocument(
                doc_id if has_id else None,
                int(starts[i]),
                token_ids[offsets_in_frame[i] :][:length],
            )

    def _frame_ids(self, frame: int) -> np.ndarray:
        content = _decompress(self._stored_frame(frame))
        if (len(content), _checksum(content)) != self._frames[frame].item()[1:]:
            raise CorruptTokenFile(f"frame {frame} does not match its checksum")
        return np.frombuffer(content, self._id_type)

    def _stored_frame(self, frame: int) -> bytes:
        return self._read(
            int(self._frame_starts[frame]), int(self._frames["stored"][frame])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("the file is shorter than its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64) - sizes


def _decompress(frame: bytes) -> bytes:
    try:
        return zstandard.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptTokenFile(str(error)) from error
