"""Tests for language identification: held-out accuracy, calibration, rejection and edge cases."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    prose,
)
from tests.support import data_dir, collect_sorted_rows
from tripflow.llm import language, queries
from tripflow.llm.examples import SampleBounds, split_examples
from tripflow.llm.language import (
    drop_rejected,
    identify_languages,
    iter_subword_buckets,
    train_language_model,
)

LANGUAGES = ["en"] * 8 + ["de", "fr"]
LABELLED_ROWS = [
    (seed, prose(seed, 20 + seed, lang), lang)
    for seed, lang in enumerate(LANGUAGES * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents_df(spark, LABELLED_ROWS))


def test_accuracy_on_held_out_documents(spark):
    documents = queries.read_table(spark, data_dir("sf0.01"), "documents")
    predictions = (
        queries.document_languages(spark, data_dir("sf0.01"))
        .join(documents, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == documents.count()
        and 0.15 < len(held_out) / len(predictions) < 0.25
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert (
        predictions.score.between(0, 1).all()
        and not predictions[predictions.n_chars > 100].rejected.any()
    )


def test_subwords_respect_word_boundaries_and_are_independent_of_chunk_size(
    monkeypatch,
):
    def count_buckets(text):
        return Counter(
            np.concatenate(list(iter_subword_buckets(text.encode()))).tolist()
        )

    assert count_buckets("ab").total() == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    assert count_buckets("Ab, 12 É!") == count_buckets("ab") + count_buckets("é")
    expected = count_buckets(prose(1, 200, "fr"))
    monkeypatch.setattr(language, "_CHUNK_CHARS", 7)
    assert count_buckets(prose(1, 200, "fr")) == expected


def test_prediction_uses_full_text(spark, model):
    text = f"{prose(900, 20_000)} {prose(900, 80_000, 'de')}"
    assert (
        identify_languages(create_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "de"
    )


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    texts = [
        prose(901, 12, "fr"),
        "Съешь же ещё этих мягких булок",
        "吾輩は猫である名前はまだ無い",
        "12 + 34",
        "",
        None,
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    predictions = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected")
    assert [rejected for _, _, rejected in predictions] == [False] + [True] * 5
    assert [lang for _, lang, _ in predictions][::3] == ["fr", "und"] and predictions[
        1
    ][1] in LANGUAGES


def test_scores_are_calibrated_under_label_noise(spark):
    rng = random.Random(2)
    languages = rng.choices(["en", "de"], k=1200)
    labels = [
        lang if seed % 5 < 3 else rng.choice(["en", "de"])
        for seed, lang in enumerate(languages)
    ]
    noisy_rows = [
        (seed, prose(seed, 40, lang), labels[seed])
        for seed, lang in enumerate(languages)
    ]
    test_df = create_documents_df(
        spark,
        [
            (seed, prose(-seed, 40, lang))
            for seed, lang in enumerate(languages[:200], 1)
        ],
    )
    scores = (
        identify_languages(
            test_df, train_language_model(create_documents_df(spark, noisy_rows))
        )
        .toPandas()
        .score
    )
    assert scores.mean() == pytest.approx(0.8, abs=0.06)


def test_split_returns_bounded_sample_with_all_labels_and_remainder(spark):
    rows = [*LABELLED_ROWS, (999, "one of a kind", "xx"), *[LABELLED_ROWS[0]] * 100]
    labelled_df = create_documents_df(spark, rows).selectExpr(
        "lang AS label", "binary(text) AS text"
    )
    examples, remaining_df = split_examples(
        labelled_df, SampleBounds(rows=20, text_bytes=10**6)
    )
    assert len(set(examples)) == len(examples) <= 20
    assert {label for label, _ in examples} == {"en", "de", "fr", "xx"}
    assert collect_sorted_rows(remaining_df) == [
        row for row in collect_sorted_rows(labelled_df) if row not in examples
    ]


def test_handles_edge_case_rows(spark, model):
    documents = create_edge_case_documents(spark)
    predictions = collect_sorted_rows(
        identify_languages(documents, train_language_model(documents)),
        "text",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, lang, score in predictions:
        assert (
            lang in (("en", "de") if any(map(str.isalpha, text or "")) else ("und",))
            and 0 <= score <= 1
        )
    accepted_df = drop_rejected(documents, model)
    assert accepted_df.dtypes == documents.dtypes
    assert collect_sorted_rows(accepted_df, "doc_id", "score") == [
        (doc_id, "extra") for doc_id in (1, 1, 1, 2, 2**63 - 2, None, None)
    ]


def test_untrained_model_rejects_only_texts_without_letters(spark):
    untrained_model = train_language_model(create_documents_df(spark, []))
    assert (
        identify_languages(create_documents_df(spark, []), untrained_model).count() == 0
    )
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "words"), (2, "1")]), untrained_model
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
