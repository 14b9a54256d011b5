"""End-to-end tests of the corpus pipeline on known dirty rows, edge cases and empty input."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    create_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tripflow.llm.corpus import materialize_table

REPEATED_PASSAGE = prose(-1, 60)
CLEAN_ROWS = [
    (seed, prose(seed, 2 * seed, lang), lang, f"s{seed % 4}")
    for seed, lang in enumerate(["en", "de"] * 30, 100)
]
DIRTY_ROWS = [
    (200, "$$$ 12345 ###"),
    (201, CLEAN_ROWS[0][1]),
    (202, prose(202, 3000)),
    (203, prose(202, 3000).upper() + " more"),
    (204, f"{prose(204, 80)} one {REPEATED_PASSAGE}"),
    (205, f"{prose(205, 80)} two {REPEATED_PASSAGE} three"),
]


def test_each_stage_applies_its_transform_and_preserves_clean_documents(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS)
    ).union(create_edge_case_documents(spark))
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize_table(stage(spark, docs, ""), name))
    assert all(result.dtypes == input_dtypes for result in results[:-1])
    without_edge_cases = (
        result.filter("doc_id BETWEEN 100 AND 999") for result in results[:-1]
    )
    lang_filtered, doc_deduped, passage_deduped, mixed = (
        collect_sorted_rows(result, "doc_id", "text") for result in without_edge_cases
    )

    assert lang_filtered == [row[:2] for row in CLEAN_ROWS + DIRTY_ROWS[1:]]
    assert doc_deduped == [row for row in lang_filtered if row[0] not in (201, 203)]
    assert passage_deduped == [*doc_deduped[:-1], (205, f"{prose(205, 80)} two three")]
    assert set(mixed) <= set(passage_deduped) and max(Counter(mixed).values()) == 2
    assert collect_sorted_rows(
        results[-1].filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(results[-2], "doc_id")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    segments_df = corpus_pipeline.run(spark, str(tmp_path))
    assert segments_df.collect() == [] and {
        "doc_id",
        "sequence_id",
        "token_ids",
    } <= set(segments_df.columns)
