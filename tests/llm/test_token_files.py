"""Test token ids against the reference tokenizer, and token files with exact round trips."""

import io
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents,
    prose,
)
from tests.support import data_dir, collect_sorted_rows
from tripflow.llm import queries, tokens
from tripflow.llm.frames import CorruptTokenFile, FrameReader, FrameWriter
from tripflow.llm.token_files import read_token_files, write_token_files
from tripflow.llm.tokens import TextEncoder, tokenizer_path

BYTE_TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    *"aZé字1'.,!-\n\r\t\0\x1c\x85\xa0Σ🙂",
    *map(chr, (0x301, 0x2003, 0x3000)),
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


@cache
def encoders(name):
    return TextEncoder(tokenizer_path(name), 2), Tokenizer.from_file(
        tokenizer_path(name)
    )


def expected_contents(rows):
    sorted_rows = sort_rows((row[0], (row[1] or "").encode()) for row in rows)
    encodings = encoders(BYTE_TOKENIZER_PATH)[1].encode_batch(
        [text.decode() for _, text in sorted_rows], add_special_tokens=False
    )
    token_arrays = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(sorted_rows, offsets, token_arrays)
    ]


def build_token_file(documents, largest_id=100):
    writer = FrameWriter(stream := io.BytesIO(), largest_id, frame_ids=50)
    for doc_id, ids in documents:
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=6
    )
)
@example(texts=["", "end\n\n", "", "a"])
@example(texts=["end\n\n<|endoftext|>next"])
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = encoders(name)
    actual = [
        ids.tolist() for ids, _ in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 40)
    encoder, tokenizer = encoders(BYTE_TOKENIZER_PATH)
    for text in (prose(seed % 3, 100) for seed in range(6)):
        [(ids, _)] = encoder.encode([text.encode()])
        assert ids[:-1].tolist() == tokenizer.encode(text).ids


def test_rejects_context_dependent_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        TextEncoder(str(tmp_path / "prefixed.json"), 2)


@pytest.mark.parametrize(("largest_id", "id_type"), [(65_535, "<u2"), (65_536, "<u4")])
def test_standard_zstd_reader_returns_raw_token_ids(largest_id, id_type):
    documents = [(i, [largest_id - i] * (1 + i * 9)) for i in range(20)]
    content = build_token_file(documents, largest_id)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, id_type).tolist() == [
        token_id for _, ids in documents for token_id in ids
    ]
    assert [
        (doc_id, ids.tolist())
        for doc_id, _, ids in FrameReader(io.BytesIO(content)).documents()
    ] == documents


def test_corrupt_frame_is_detected_without_affecting_other_frames():
    rng = np.random.default_rng(1)
    documents = [
        (doc_id, rng.integers(65_000, size=60).tolist()) for doc_id in range(3)
    ]
    # Simulate corruption: flip one bit in the first frame, then truncate the file.
    content = bytearray(build_token_file(documents, 65_000))
    content[40] ^= 1
    reader = FrameReader(io.BytesIO(content))
    assert [
        (offset, ids.tolist()) for _, offset, ids in reader.documents(np.array([2]))
    ] == [(120, documents[2][1])]
    with pytest.raises(CorruptTokenFile, match="checksum"):
        list(reader.documents(np.array([0])))
    for truncated in (content[:-1], content[:3], content[-20:]):
        with pytest.raises(CorruptTokenFile):
            FrameReader(io.BytesIO(truncated))


def test_published_documents_round_trip(spark):
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_contents(rows)
    ]
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, data_dir("sf0.001")))
        == expected
    )


def test_read_prunes_files_by_manifest_and_doc_id(spark, tmp_path):
    rows = [(3 * i, prose(i, i)) for i in range(40)]
    manifest = write_token_files(
        create_documents_df(spark, rows).repartition(3),
        str(tmp_path),
        BYTE_TOKENIZER_PATH,
        2,
        10,
        100,
    )
    file_names = [name for _, name in collect_sorted_rows(manifest, "block", "file")]
    # Simulate an orphan file from a failed task attempt, then an unreadable file.
    Path(tmp_path, "tokens-000000-lost.zst").write_bytes(b"half a fi")
    assert len(file_names) == 4 and collect_sorted_rows(
        read_token_files(spark, str(tmp_path))
    ) == expected_contents(rows)
    Path(tmp_path, file_names[1]).write_bytes(b"unreadable")
    expected = [row for row in expected_contents(rows) if row[0] in (27, 60, 117)]
    assert (
        collect_sorted_rows(
            read_token_files(spark, str(tmp_path), [117, 27, 28, 60, 999])
        )
        == expected
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    write_token_files(
        create_edge_case_documents(spark),
        tmp_path.as_uri(),
        BYTE_TOKENIZER_PATH,
        2,
        file_rows=5,
    )
    assert collect_sorted_rows(
        read_token_files(spark, tmp_path.as_uri())
    ) == expected_contents(EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(
            read_token_files(spark, tmp_path.as_uri(), [0, 1]), "doc_id"
        )
        == [(1,)] * 3
    )


def test_empty_table_round_trip(spark, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), BYTE_TOKENIZER_PATH, 2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
