"""Tokenize text inside Spark tasks.

A BPE tokenizer pre-tokenizes text into words and encodes each independently, and most words in a corpus repeat.
Texts are therefore split at guaranteed token boundaries, and each distinct segment is encoded once and cached.
"""

import os
import string
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token id dtype returned by operators: little-endian uint32.
TOKEN_ID = np.dtype("<u4")

_CHUNK_BYTES = 4 * 2**20
_REMEMBERED_PIECES = 2**19
_PIECES_PER_CALL = 256
_PROBE_TEXT = (
    "It's a  probe, e.g. of 12.5%...\n\nÉté   x\t'll \N{COMBINING ACUTE ACCENT}end. "
)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SEPARATOR = _byte_mask(b" \n")
_IS_LETTER = _byte_mask(string.ascii_letters.encode())
_IS_PERIOD_OR_COMMA = _byte_mask(b".,")
_IS_SENTENCE_END = _byte_mask(b".!?")
# Leading bytes of all UTF-8 whitespace characters.
_MAY_BE_WHITESPACE = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


class EncodedDocument(NamedTuple):
    """A document's token ids, terminated by the end token, and the token offset of each sentence or line end."""

    block: int
    doc_id: int | None
    ids: np.ndarray
    sentence_ends: np.ndarray


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` with ``end_id`` appended.

    Broadcast it so that each worker reuses its segment cache across tasks. Tokenizers that do not pre-tokenize
    text into words are rejected.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], TOKEN_ID)
        self._known: dict[bytes, bytes] = {}
        # The tokenizer splits on special tokens first, so whitespace before one behaves like trailing whitespace.
        specials = self._tokenizer.get_added_tokens_decoder().values()
        self._opens_word = ~(
            _MAY_BE_WHITESPACE
            | _byte_mask(bytes(token.content.encode()[0] for token in specials))
        )
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())

        [(ids, _)] = self.encode([_PROBE_TEXT.encode()])
        if (
            ids[:-1].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{tokenizer_file} does not encode words independently of each other"
            )

    def documents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedDocument]:
        """Encode rows of ``block``, ``doc_id`` and binary ``text`` in input order, in chunks of a few megabytes."""
        for batch in batches:
            chunk_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _CHUNK_BYTES
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
            ):
                chunk = batch[start:end].to_pydict()
                for block, doc_id, encoded in zip(
                    chunk["block"], chunk["doc_id"], self.encode(chunk["text"])
                ):
                    yield EncodedDocument(block, doc_id, *encoded)

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and sentence end offsets of each text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        splits = _find_split_offsets(data, text_starts, self._opens_word)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        ids, token_offsets = self._encode_pieces(segments)

        before = data[splits[1:-1] - 1]
        after = data[splits[1:-1]]
        ends = token_offsets[1:-1][
            (_IS_SENTENCE_END[before] & _IS_SEPARATOR[after]) | (after == ord("\n"))
        ]
        for start, end in pairwise(
            token_offsets[np.searchsorted(splits, text_starts)].tolist()
        ):
            sentence_ends = ends[
                ends.searchsorted(start, "right") : ends.searchsorted(end)
            ]
            yield np.concatenate(
                [ids[start:end], self._end], dtype=TOKEN_ID
            ), sentence_ends - start

    def _encode_pieces(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each segment, then the total length."""
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([segment for segment in distinct if segment not in self._known])
        packed = pa.array(
            [self._known[segment] for segment in distinct], pa.large_binary()
        ).take(dict_encoded.indices)
        # Evict the newest cache entries first, since the earliest segments tend to be the most frequent.
        if len(self._known) > _REMEMBERED_PIECES:
            while len(self._known) > _REMEMBERED_PIECES * 3 // 4:
                self._known.popitem()

        _, offsets_buffer, data_buffer = packed.buffers()
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(segments) + 1)
            // TOKEN_ID.itemsize
        )
        return np.frombuffer(data_buffer, TOKEN_ID, token_offsets[-1]), token_offsets

    def _learn(self, segments: list[bytes]) -> None:
        # Spark already runs one task per core, so the tokenizer's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for start in range(0, len(segments), _PIECES_PER_CALL):
            batch = segments[start : start + _PIECES_PER_CALL]
            words = [segment.decode(errors="replace") for segment in batch]
            for segment, encoding in zip(
                batch,
                self._tokenizer.encode_batch_fast(words, add_special_tokens=False),
            ):
                self._known[segment] = struct.pack(f"<{len(encoding)}I", *encoding.ids)


def _find_split_offsets(
    data: np.ndarray, text_starts: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Return split offsets: text boundaries, the last separator before a word, and punctuation after a letter."""
    is_split = np.zeros(len(data) + 1, bool)
    left, right = data[:-1], data[1:]
    is_split[:-2] = _IS_SEPARATOR[left] & is_word_start[right]
    # Do not split at a text's trailing separator, even if the next text starts with a word.
    is_split[text_starts[text_starts > 0] - 1] = False
    is_split[1:-1] |= _IS_LETTER[left] & _IS_PERIOD_OR_COMMA[right]
    is_split[text_starts] = True
    return np.flatnonzero(is_split)
