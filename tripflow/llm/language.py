"""Language identification using averaged subword embeddings and a linear softmax (Joulin et al., 2016).

The model is trained by stochastic gradient descent on a bounded sample. The remaining labelled texts calibrate
the softmax temperature, so a score estimates the probability that the prediction is correct. Low-scoring texts
are rejected. Subwords not seen in training have zero embeddings, so unknown scripts score near chance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import broadcast_model, text_bytes
from tripflow.llm.examples import SampleBounds, split_examples

UNDETERMINED = "und"
MIN_SCORE = 0.65
TRAINING_SAMPLE = SampleBounds(rows=4000, text_bytes=16 * 2**20)

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_EMBEDDING_DIM = 16
_LEARNING_RATE = 2.0
_MIN_STEPS, _MIN_EPOCHS = 8000, 3
# Smoothing: every average includes this many zero vectors, which lowers confidence on very short texts.
_BLANK_SUBWORDS = 16
_CHUNK_CHARS = 2**18
_INVERSE_TEMPERATURE_GRID = np.geomspace(1 / 16, 16, 49)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. Inference needs only ``subword_logits``, the embeddings times the softmax weights."""

    languages: tuple[str, ...]
    subword_logits: np.ndarray
    sharpness: float = 1.0

    def logits(self, text: bytes) -> np.ndarray | None:
        """Return the uncalibrated logits for the full text, or None if it has no letters."""
        total, count = np.zeros(len(self.languages)), 0
        for buckets in iter_subword_buckets(text):
            total += np.ones(len(buckets), np.float32) @ self.subword_logits.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / (count + _BLANK_SUBWORDS) if count else None

    def judge(self, text: bytes, min_score: float) -> tuple[str, float, bool]:
        """Return the predicted language, its calibrated probability, and whether the text is rejected."""
        logits = self.logits(text)
        if logits is None or not self.languages:
            return UNDETERMINED, 0.0, logits is None
        score = float(np.exp(_log_softmax(logits * self.sharpness).max()))
        return self.languages[logits.argmax()], score, score < min_score


def iter_subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all subwords in chunks of bounded size.

    A subword is a character n-gram (n = 1 to 4) of a lower-cased run of letters padded with a space at each end.
    """
    padded = f" {text.decode(errors='replace').lower()} "
    for start in range(0, len(padded), _CHUNK_CHARS):
        chunk = padded[start : start + _CHUNK_CHARS + _MAX_SUBWORD_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        code_points = np.where(is_letter, code_points, _SPACE)
        hashes = code_points * _HASH_MULTIPLIER
        in_word = is_letter
        subword_hashes = []
        for length in range(1, _MAX_SUBWORD_LENGTH + 1):
            subword_hashes.append(hashes[:_CHUNK_CHARS][in_word[:_CHUNK_CHARS]])
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length:]
            ) * _HASH_MULTIPLIER
            in_word = (
                is_letter[:-1] | is_letter[1:]
                if length == 1
                else in_word[:-1] & is_letter[length - 1 : -1]
            )
        yield np.concatenate(subword_hashes) >> 32 - _BUCKET_BITS


def train_language_model(
    documents: DataFrame, sample_bounds: SampleBounds = TRAINING_SAMPLE, seed: int = 0
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, fitting on a sample and calibrating on the remaining rows.

    Rows with a null ``lang`` or no letters in their text are ignored, and training texts are deduplicated.
    If there are no valid rows, the model has no languages.
    """
    valid_df = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    examples, holdout_df = split_examples(
        valid_df.select(F.col("lang").alias("label"), text_bytes().alias("text")),
        sample_bounds,
    )
    model = _fit(examples, seed)
    return (
        replace(model, sharpness=_fit_inverse_temperature(model, holdout_df))
        if examples
        else model
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and a ``rejected`` flag for scores below ``min_score``.

    Predictions use the full text and no other column. Null texts and texts without letters are labelled ``und``,
    score 0 and are rejected. A model with no languages labels every text ``und`` but rejects only those texts.
    Ties go to the first language alphabetically. All rows are kept, including duplicates. Existing columns with
    these three names are overwritten, and empty input gives empty output.
    """
    prediction = _predict_language(documents, model, min_score)
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_rejected(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, leaving all columns unchanged."""
    return documents.filter(~_predict_language(documents, model, min_score)["rejected"])


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_score: float
) -> Column:
    model_broadcast = broadcast_model(documents.sparkSession, model)
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_broadcast.value.judge(text.as_py(), min_score) for text in texts],
            result_type,
        )

    return predict_udf(text_bytes())


def _fit(examples: Sequence[tuple[str, bytes]], seed: int) -> LanguageModel:
    """Run SGD with one text per step and linear learning rate decay, cycling through languages to balance classes."""
    languages = tuple(sorted({language for language, _ in examples}))
    bags = [
        [_bag_of_subwords(text) for label, text in examples if label == language]
        for language in languages
    ]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((_EMBEDDING_DIM, len(languages)), np.float32)

    num_steps = (
        max(_MIN_STEPS, _MIN_EPOCHS * len(examples)) if len(languages) > 1 else 0
    )
    for step in range(num_steps):
        language = step % len(languages)
        buckets, frequencies = bags[language][rng.integers(len(bags[language]))]
        subword_embeddings = embeddings.take(buckets, axis=0)
        text_embedding = frequencies @ subword_embeddings
        error = np.exp(_log_softmax(text_embedding @ weights))
        error[language] -= 1
        error *= _LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] = subword_embeddings - np.outer(
            frequencies, weights @ error
        )
        weights -= np.outer(text_embedding, error)
    return LanguageModel(languages, embeddings @ weights)


def _bag_of_subwords(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct subword buckets and their smoothed relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate(list(iter_subword_buckets(text))), return_counts=True
    )
    return buckets, (counts / (counts.sum() + _BLANK_SUBWORDS)).astype(np.float32)


def _fit_inverse_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Grid-search the inverse temperature that minimises cross-entropy on ``holdout_df``. Return 1 if it is empty."""
    model_broadcast = broadcast_model(holdout_df.sparkSession, model)

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        label_loss, uniform_loss, num_rows = np.zeros(
            (3, len(_INVERSE_TEMPERATURE_GRID))
        )
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                losses = -_log_softmax(
                    np.outer(
                        _INVERSE_TEMPERATURE_GRID,
                        model_broadcast.value.logits(text.as_py()),
                    )
                )
                label_loss += losses[:, model_broadcast.value.languages.index(label)]
                uniform_loss += losses.mean(axis=1)
            num_rows += len(batch)
        yield pa.record_batch(
            {
                "sharpness": _INVERSE_TEMPERATURE_GRID,
                "of_label": label_loss,
                "of_any": uniform_loss,
                "rows": num_rows,
            }
        )

    losses = holdout_df.mapInArrow(
        sum_partition_losses,
        "sharpness double, of_label double, of_any double, rows double",
    )
    # Label smoothing: one pseudo-row with a uniform label stops an error-free calibration set pushing all scores to 1.
    loss = F.sum("of_label") + F.sum("of_any") / F.sum("rows")
    best = (
        losses.filter("rows > 0")
        .groupBy("sharpness")
        .agg(loss.alias("loss"))
        .orderBy("loss", "sharpness")
        .first()
    )
    return best.sharpness if best else 1.0


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
