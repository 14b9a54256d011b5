"""Split labelled texts into a bounded training sample and a holdout set for classifier calibration."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import uniform_hash

MAX_LABELS = 512


@dataclass(frozen=True)
class SampleBounds:
    """Sample size limits: at most ``rows`` texts and about ``text_bytes`` bytes, divided equally among labels.

    ``share`` caps the sampling fraction per label, so that even rare labels have rows left for calibration.
    """

    rows: int
    text_bytes: int
    share: float = 0.75


def split_examples(
    labelled: DataFrame, bounds: SampleBounds
) -> tuple[list[tuple[object, bytes]], DataFrame]:
    """Return a stratified sample of distinct (non-null ``label``, ``text`` bytes) pairs, and the holdout rows.

    Sampling uses a hash of the text, so the split is deterministic and duplicates never leak between the two sets.
    The sample contains at least one example per label.
    """
    hashed = labelled.select("label", "text", uniform_hash("text").alias("draw"))
    total_bytes = F.sum(F.octet_length("text") + 1)
    aggregates = [
        F.count("*").alias("rows"),
        total_bytes.alias("bytes"),
        F.min("draw").alias("least"),
    ]
    label_stats = hashed.groupBy("label").agg(*aggregates).take(MAX_LABELS + 1)
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    if not label_stats:
        return [], labelled

    rates = {}
    for row in label_stats:
        budget_rate = min(bounds.rows / row.rows, bounds.text_bytes / row.bytes) / len(
            label_stats
        )
        rates[row.label] = max(min(budget_rate, bounds.share), row.least)
    draw = F.col("draw")
    candidates = hashed.filter(draw <= _lookup_by_label(rates)).distinct()
    ranked = candidates.orderBy(
        ~draw.isin([row.least for row in label_stats]),
        draw / _lookup_by_label(rates),
        "label",
    )
    sample = ranked.limit(bounds.rows).toArrow().to_pydict()
    thresholds = dict.fromkeys(rates, 1.0) | dict(zip(sample["label"], sample["draw"]))
    return list(zip(sample["label"], sample["text"])), hashed.filter(
        draw > _lookup_by_label(thresholds)
    ).drop("draw")


def _lookup_by_label(values: dict[object, float]) -> Column:
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col("label")
    ]
