"""Tests for passage deduplication, checked against a brute-force count of sliding windows."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    create_edge_case_documents,
    prose,
)
from tests.support import data_dir, collect_sorted_rows
from tripflow.llm import queries
from tripflow.llm.passages import find_repeated_passages, remove_repeated_passages
from tripflow.llm.suffixes import sparse_suffixes


def brute_force_passage_dedup(rows, window_size):
    """Yield the id, repeated word count, removed word count and remaining words of each document."""
    words_by_doc = {doc_id: text.encode().split() for doc_id, text in sorted(rows)}
    windows = {
        doc_id: list(zip(*(words[i:] for i in range(window_size))))
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen = set()
    for doc_id, words in words_by_doc.items():
        repeated, removed = set(), set()
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                repeated.update(range(start, start + window_size))
                removed.update(
                    range(start, start + window_size) if window in seen else ()
                )
                seen.add(window)
        yield doc_id, len(repeated), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_equals_brute_force(result_df, rows, window_size):
    results = sorted(result_df.collect())
    texts = dict(rows)
    summaries = [
        (row.doc_id, row.repeated_words, row.removed_words, row.text.encode().split())
        for row in results
    ]
    assert summaries == list(brute_force_passage_dedup(rows, window_size))
    for row in results:
        text = texts[row.doc_id]
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text
    assert (
        0
        < sum(row.removed_words for row in results)
        < sum(len(text.split()) for text in texts.values())
    )


@given(st.lists(st.sampled_from("abc"), max_size=60), st.integers(1, 20))
def test_every_window_belongs_to_exactly_one_span(words, window_size):
    suffixes = sparse_suffixes(" ".join(words).encode(), window_size).tolist()
    spans = [
        (range(start, start + size - window_size + 1), start + offset)
        for _, _, start, size, offset in suffixes
    ]
    windows = [
        (start, suffix_start)
        for window_starts, suffix_start in spans
        for start in window_starts
    ]
    assert [start for start, _ in windows] == list(range(len(words) - window_size + 1))
    suffix_offsets = {
        (tuple(words[start : start + window_size]), suffix_start - start)
        for start, suffix_start in windows
    }
    assert len(suffix_offsets) == len(dict(suffix_offsets))


def test_sparse_suffixes_samples_small_fraction_of_positions():
    assert len(sparse_suffixes(prose(1, 20_000).encode(), 50)) < 20_000 / 15


def test_matches_brute_force_on_published_dataset(spark):
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    assert_equals_brute_force(
        queries.repeated_passages(spark, data_dir("sf0.001")), rows, 50
    )


@pytest.mark.parametrize("bucket_limit", [2, 1000])
def test_matches_brute_force_on_two_word_vocabulary(spark, bucket_limit):
    rng = random.Random(bucket_limit)
    rows = [
        (doc_id, " ".join(rng.choices(["é", "b\n"], k=rng.randrange(70))))
        for doc_id in range(80)
    ]
    assert_equals_brute_force(
        find_repeated_passages(create_documents_df(spark, rows), 14, bucket_limit),
        rows,
        14,
    )


def test_deduplicates_overlapping_excerpts_of_common_passage(spark):
    rng = random.Random(1)
    passage = prose(-1, 90).split()
    excerpts = [
        " ".join(passage[rng.randrange(30) : 90 - rng.randrange(30)])
        for _ in range(600)
    ]
    rows = [
        (seed, f"{prose(seed, seed % 40)}\n{excerpt} {prose(-2 - seed, 30)}")
        for seed, excerpt in enumerate(excerpts)
    ]
    too_short = prose(1001, 49)
    long_enough = prose(1002, 50)
    rows += [
        (1000, "ha " * 500),
        (1001, f"{too_short} x {too_short} y {long_enough} z {long_enough}"),
    ]
    assert_equals_brute_force(
        find_repeated_passages(create_documents_df(spark, rows)), rows, 50
    )


def test_handles_edge_case_rows(spark):
    partial_duplicate = (7, f"  Before.\n{prose(1, 80)}\n", "en", "web")
    documents = create_edge_case_documents(spark).unionByName(
        create_documents_df(spark, [partial_duplicate]), allowMissingColumns=True
    )
    deduped_df = remove_repeated_passages(documents)
    assert deduped_df.dtypes == documents.dtypes
    expected = [row for row in EDGE_CASE_ROWS if row[0] != 2] + [
        (7, "  Before.", "en", "web")
    ]
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(expected)
    assert deduped_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).collect() == []
