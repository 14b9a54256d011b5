"""Toxicity classification based on compression distance.

Each window of a text is compressed with a toxic and a non-toxic dictionary. A window is flagged if the toxic
dictionary saves at least a threshold number of bytes over the other. Logistic regression then maps the total
and maximum savings of the flagged windows, along with the text length, to a toxicity probability.

The dictionaries are trained on a bounded sample. The threshold and the regression are calibrated on all labelled
texts, using out-of-sample features: each text is evaluated with dictionaries that were not trained on it.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import materialize_table, text_bytes
from tripflow.llm.dictionaries import (
    DictionaryPair,
    DictionaryTrainer,
    WindowComparer,
    tokenize_words,
)
from tripflow.llm.examples import SampleBounds, split_examples
from tripflow.operators.joins import broadcast_if_small

TRAINING_SAMPLE = SampleBounds(rows=4000, text_bytes=16 * 2**20, share=1.0)

_NUM_FOLDS = 10
_WINDOW_THRESHOLDS = (2, 4, 8)
# Calibration uses a feature histogram with this bin width, so its size is independent of the number of texts.
_BIN_WIDTH = 0.25
_NUM_FEATURES = 3
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. ``curve`` holds the three feature weights followed by the intercept."""

    dictionaries: DictionaryPair
    window_threshold: int
    curve: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_bounds: SampleBounds = TRAINING_SAMPLE,
) -> ToxicityModel:
    """Train a toxicity model on the texts in ``documents`` using ``labels`` (``doc_id``, ``toxic``).

    Null labels, null ids and null or empty texts are ignored. A document is toxic if any of its labels is.
    With only one class, predictions are biased towards it; with no examples, every text is predicted non-toxic.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
        .dropna()
    )
    texts = documents.filter(F.col("text") != "").select(
        "doc_id", text_bytes().alias("text")
    )
    labelled = texts.join(
        broadcast_if_small(materialize_table(doc_labels, "toxicity-labels")), "doc_id"
    )
    examples, holdout = split_examples(
        materialize_table(labelled, "toxicity-examples"), sample_bounds
    )

    trainer = DictionaryTrainer(examples)
    dictionaries = trainer.train(np.ones(len(examples), bool))
    fold_ids = trainer.families % _NUM_FOLDS
    histogram = _count_bins(dictionaries, holdout)
    for fold in range(_NUM_FOLDS):
        histogram.update(
            _bin_examples(
                trainer.train(fold_ids != fold), compress(examples, fold_ids == fold)
            )
        )

    fits = {
        threshold: _fit_calibration_curve(histogram, threshold)
        for threshold in _WINDOW_THRESHOLDS
    }
    threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(dictionaries, threshold, fits[threshold][1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated toxicity probability, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the text and covers all of its windows. Null texts and texts without words score 0.
    All rows are preserved regardless of id, including duplicates. Existing columns with these names are
    overwritten, and empty input produces empty output.
    """

    def predict_probability(comparer: WindowComparer, words: list[bytes]) -> float:
        features = _measures(
            comparer.savings(words), len(words), model.window_threshold
        )
        return (
            float(_sigmoid(features @ model.curve[:-1] + model.curve[-1]))
            if words
            else 0.0
        )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        comparer = WindowComparer(model.dictionaries)
        return pa.array(
            [
                predict_probability(comparer, tokenize_words(text.as_py()))
                for text in texts
            ],
            pa.float64(),
        )

    scored = documents.withColumn("score", score(text_bytes()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _measures(savings: np.ndarray, num_words: int, threshold: int) -> np.ndarray:
    flagged = savings[savings >= threshold]
    return np.log1p([flagged.sum(), flagged.max(initial=0), num_words])


def _bin_examples(
    dictionaries: DictionaryPair, examples: Iterable[tuple[int, bytes]]
) -> Iterator[tuple[int, ...]]:
    """Yield ``(threshold, label, *binned_features)`` for each example and candidate threshold."""
    comparer = WindowComparer(dictionaries)
    for label, text in examples:
        savings = comparer.savings(words := tokenize_words(text))
        for threshold in _WINDOW_THRESHOLDS:
            yield threshold, label, *map(
                round, _measures(savings, len(words), threshold) / _BIN_WIDTH
            )


def _count_bins(dictionaries: DictionaryPair, labelled: DataFrame) -> Counter:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["label"], batch["text"]))
        if histogram := Counter(
            _bin_examples(
                dictionaries, ((label.as_py(), text.as_py()) for label, text in rows)
            )
        ):
            yield pa.record_batch(
                {"cell": list(histogram), "texts": list(histogram.values())}
            )

    bin_counts = (
        labelled.mapInArrow(count_partition, "cell array<long>, texts long")
        .groupBy("cell")
        .sum("texts")
    )
    return Counter({tuple(key): count for key, count in bin_counts.collect()})


def _fit_calibration_curve(
    histogram: Counter, threshold: int
) -> tuple[float, np.ndarray]:
    """Fit ridge logistic regression to one threshold's bins by damped Newton steps, returning the loss and weights."""
    # Add an empty text as a non-toxic pseudo-example, which also sets the default when there are no labels.
    histogram = histogram + Counter([(threshold, 0, *[0] * _NUM_FEATURES)])
    table = np.array(
        [
            (count, *key[1:])
            for key, count in sorted(histogram.items())
            if key[0] == threshold
        ],
        np.float64,
    )
    counts, labels = table[:, 0], table[:, 1]
    features = np.column_stack([table[:, 2:] * _BIN_WIDTH, np.ones(len(table))])

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(_NUM_FEATURES + 1)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _L2_PENALTY * weights
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights = min(
            weights - np.outer([1, 0.5, 0.1], np.linalg.solve(hessian, gradient)),
            key=loss,
        )
    return loss(weights), weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
