"""Tests for sequence packing: cut points against exhaustive search, and exact round trips of token ids."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents,
    prose,
)
from tests.support import data_dir, collect_sorted_rows
from tripflow.llm import queries
from tripflow.llm.packing import PackingConfig, choose_cuts, pack_documents
from tripflow.llm.tokens import tokenizer_path

WORD_TOKENIZER_PATH = tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    return lambda text: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
    )


def get_sequence_lengths(segments, window):
    """Return the length of each sequence, asserting that its segments are contiguous and fit in ``window``."""
    lengths = defaultdict(int)
    for segment in segments:
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    assert all(
        segment.sequence_tokens == lengths[segment.sequence_id] <= window
        for segment in segments
    )
    return list(lengths.values())


def collect_packed_segments(documents, config):
    return (
        pack_documents(documents, WORD_TOKENIZER_PATH, 1, config)
        .orderBy("sequence_id", "offset")
        .collect()
    )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=10)
)
def test_choose_cuts_minimizes_cost(steps):
    positions = list(accumulate((step for step, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(cuts):
        paddings = [10 - (end - start) for start, end in pairwise(cuts)]
        return (
            sum(paddings) + sum(penalties[positions.index(cut)] for cut in cuts)
            if min(paddings) >= 0
            else np.inf
        )

    candidates = (
        inner_cuts
        for size in range(len(steps))
        for inner_cuts in combinations(positions[1:-1], size)
    )
    actual = choose_cuts(positions, penalties, 10)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )


def test_packs_published_dataset_losslessly(spark, encode):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, data_dir("sf0.001"), "documents"),
            "doc_id",
            "text",
        )
    )
    tokens_by_doc = {doc_id: encode(text) for doc_id, text in texts.items()}
    packed_counts = defaultdict(int)
    segments = (
        queries.packed_pieces(spark, data_dir("sf0.001"))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for segment in segments:
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert list(packed_counts.items()) == [
        (doc_id, len(token_ids)) for doc_id, token_ids in tokens_by_doc.items()
    ]
    assert np.mean(get_sequence_lengths(segments, 2048)) > 0.97 * 2048


def test_cuts_prefer_document_then_sentence_then_word_boundaries(spark):
    rows = [
        (1, "a a a a a"),
        (2, "b b. b b"),
        (3, "c c c c c c. c c c c c c"),
        (4, "d " * 14),
    ]
    segments = collect_packed_segments(
        create_documents_df(spark, rows), PackingConfig(window=10, sentence_penalty=20)
    )
    assert [(segment.doc_id, segment.length) for segment in segments] == [
        (1, 6),
        (2, 6),
        (3, 7),
        (3, 7),
        (4, 10),
        (4, 5),
    ]


def test_packing_is_deterministic_and_preserves_order_across_blocks_and_runs(
    spark, encode
):
    rows = [(doc_id, prose(doc_id, doc_id * 3 % 70)) for doc_id in range(150)]
    config = PackingConfig(window=128, block_rows=40, run_ids=1500)
    segments = collect_packed_segments(create_documents_df(spark, rows), config)
    assert b"".join(segment.token_ids for segment in segments) == b"".join(
        encode(text).tobytes() for _, text in rows
    )
    assert np.mean(get_sequence_lengths(segments, 128)) > 0.7 * 128
    assert (
        collect_packed_segments(
            create_documents_df(spark, rows[::-1]).repartition(7), config
        )
        == segments
    )


def test_handles_edge_case_rows(spark, encode):
    segments = collect_packed_segments(
        create_edge_case_documents(spark), PackingConfig()
    )
    tokens_by_copy = defaultdict(bytes)
    get_sequence_lengths(segments, 2048)
    for segment in segments:
        tokens_by_copy[segment.doc_id, segment.copy] += segment.token_ids
    sorted_rows = sort_rows((row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS)
    expected = [
        (doc_id, encode(text.decode()).tobytes()) for doc_id, text in sorted_rows
    ]
    assert [
        (doc_id, token_ids) for (doc_id, _), token_ids in tokens_by_copy.items()
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_packed_segments(create_documents_df(spark, []), PackingConfig()) == []
    )
