"""Tests for toxicity scoring by compression distance. The insults are synthetic nonsense words."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows
from tripflow.llm import queries
from tripflow.llm.examples import SampleBounds
from tripflow.llm.toxicity import score_toxicity, train_toxicity_model
from tripflow.schemas import BIGINT, INT, schema_of
from tripflow.session import create_small_dataframe

INSULTS = ["zark", "blorfhead", "snivvet", "grobnak", "vex"]


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 40):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, schema_of(doc_id=BIGINT, toxic=INT))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, (prose if seed % 5 else insulting)(seed, 20 + seed))
        for seed in range(400)
    ]
    # Many near-duplicates of a toxic document must not cause its harmless words to be learned as toxic.
    rows += [
        (seed, f"{insulting(0, 90)} marigold {seed}") for seed in range(1000, 1300, 5)
    ]
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    )
    return train_toxicity_model(
        create_documents_df(spark, rows),
        labels,
        SampleBounds(rows=200, text_bytes=10**6),
    )


def test_classifies_held_out_documents(spark):
    scored_df = queries.toxicity_scores(spark, data_dir("sf0.1"))
    results = scored_df.join(
        queries.read_table(spark, data_dir("sf0.1"), "labels"), "doc_id", "left"
    ).toPandas()
    assert (
        results.score.between(0, 1).all()
        and (results.predicted == (results.score >= 0.5)).all()
    )
    toxic, non_toxic = (
        results[results.held_out & (results.toxic == label)] for label in (1, 0)
    )
    assert (toxic.score.to_numpy()[:, None] > non_toxic.score.to_numpy()).mean() > 0.95
    assert toxic.predicted.mean() > 0.85 and non_toxic.predicted.mean() < 0.02


def test_detects_toxicity_at_any_position_without_false_positives(spark, model):
    toxic_passage = " ".join(
        f"{word.upper()}! {prose(seed, 9)}" for seed, word in enumerate(INSULTS * 6)
    )
    toxic = [
        insulting(500, 15),
        insulting(501, 900),
        f"{prose(502, 20_000)} {toxic_passage}",
    ]
    non_toxic = [
        prose(503, 5),
        prose(502, 20_000),
        "marigold marigold and zarkless convexity",
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(toxic + non_toxic))), model
    )
    assert [
        predicted
        for _, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    ] == [1, 1, 1, 0, 0, 0]


def test_scores_edge_case_rows(spark, model):
    documents = create_edge_case_documents(spark)
    label_rows = [(1, 1), (1, 0), (2, 0), (3, 1), (4, 1), (5, 0), (6, None), (None, 1)]
    labels = with_conflicting_columns(create_labels_df(spark, label_rows))
    for toxicity_model in (model, train_toxicity_model(documents, labels)):
        scored_df = score_toxicity(documents, toxicity_model)
        assert scored_df.columns == documents.columns
        assert scored_df.where(F.col("score").between(0, 1)).count() == len(
            EDGE_CASE_ROWS
        )
        assert (
            collect_sorted_rows(
                scored_df.where("doc_id IN (3, 4, 5)"), "score", "predicted"
            )
            == [(0.0, 0)] * 3
        )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_predicts_constant_label_when_trained_on_fewer_than_two_classes(
    spark, labels, predicted
):
    documents = create_documents_df(
        spark, [(seed, prose(seed, 30)) for seed in range(4)]
    )
    model = train_toxicity_model(documents, create_labels_df(spark, labels))
    assert (
        collect_sorted_rows(score_toxicity(documents, model), "predicted")
        == [(predicted,)] * 4
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
