"""Exact passage deduplication: remove passages that repeat word for word, keeping the first occurrence of each."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripflow.llm.corpus import WORD_PATTERN, doc_id_sort_key
from tripflow.llm.suffixes import BUCKET_LIMIT, find_repeated_spans

MIN_WORDS = 50
_WORD_REGEX = re.compile(WORD_PATTERN)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "repeated_words": pa.int64(),
        "removed_words": pa.int64(),
        "spans": _SPANS_TYPE,
    }
)


def find_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``repeated_words``, ``removed_words``, ``removed_spans`` and the remaining ``text`` per row.

    A word is repeated if it belongs to a sequence of ``min_words`` words that also occurs elsewhere. It is removed if
    that sequence occurs in a document with a smaller id or earlier in the same text. Words must match exactly, but
    whitespace between them may differ. Spans are end-exclusive code point offsets into the original text.

    Null, empty and short texts are unchanged. Texts with the same id are ordered by hash, and null ids sort last.
    Rows with the same id and text get the same result and are not deduplicated against each other. Other columns are
    ignored, and empty input gives empty output.
    """
    return _with_removal_results(
        documents.select("doc_id", "text"), min_words, bucket_limit
    ).select(
        "row.doc_id",
        F.coalesce("cut.repeated_words", F.lit(0)).alias("repeated_words"),
        F.coalesce("cut.removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("cut.spans", F.array()).alias("removed_spans"),
        F.coalesce("cut.text", "row.text").alias("text"),
    )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Replace each document's text with its deduplicated text, as defined by ``find_repeated_passages``.

    A document is dropped if all its words are removed. ``n_chars``, if present, is recomputed for modified
    texts. All other rows and columns are unchanged.
    """
    remaining_text = F.col("cut.text")
    row = F.col("row").withField("text", F.coalesce(remaining_text, "row.text"))
    if "n_chars" in documents.columns:
        length = F.length(remaining_text).cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    deduplicated_df = _with_removal_results(documents, min_words, BUCKET_LIMIT).select(
        F.explode(F.when(~remaining_text.eqNullSafe(""), F.array(row)))
    )
    return deduplicated_df.select("col.*")


def _with_removal_results(
    documents: DataFrame, min_words: int, bucket_limit: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its removal result in ``cut``, which is null if nothing repeats.

    Only texts with repeated spans are sent to the Python UDF.
    """
    doc_key = F.struct(
        doc_id_sort_key().alias("id"), F.xxhash64("text").alias("content")
    ).alias("doc")
    spans = find_repeated_spans(
        documents.select(doc_key, "text"), min_words, bucket_limit
    )
    span = F.array("start", "end", F.col("later").cast("int"))
    doc_spans_df = spans.groupBy("doc").agg(
        F.flatten(F.collect_list(span)).alias("spans")
    )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans)
        results = [
            (
                _remove_spans(text.as_py(), doc_spans.values.to_numpy())
                if doc_spans.is_valid
                else None
            )
            for text, doc_spans in pairs
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    joined_df = documents.select(doc_key, F.struct("*").alias("row")).join(
        doc_spans_df, "doc", "left"
    )
    text = F.when(F.col("spans").isNotNull(), F.col("row.text").cast("binary"))
    return joined_df.select("row", remove_spans_udf(text, "spans").alias("cut"))


def _remove_spans(
    content: bytes, spans: np.ndarray
) -> tuple[str | None, int, int, list[tuple[int, int]]]:
    """Remove later occurrences from a text, given its repeated word spans as flattened (start, end, later) triples.

    The returned text is None if nothing is removed.
    """
    is_repeated, is_removed = np.zeros((2, spans.max()), bool)
    for start, end, is_later_occurrence in spans.reshape(-1, 3).tolist():
        is_repeated[start:end] = True
        if is_later_occurrence:
            is_removed[start:end] = True
    if not is_removed.any():
        return None, is_repeated.sum(), 0, []

    # Remove each passage with its trailing whitespace. At either end of the text, remove its leading whitespace too.
    text = content.decode(errors="replace")
    word_starts = np.append(
        np.fromiter(map(re.Match.start, _WORD_REGEX.finditer(text)), np.int64),
        len(text),
    )
    word_starts[0] = 0
    boundaries = word_starts[
        np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    ].tolist()
    if boundaries[-1] == len(text):
        boundaries[-2] = len(text[: boundaries[-2]].rstrip(" \t\n\v\f\r"))
    remaining_text = "".join(
        text[start:end]
        for start, end in zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
    )
    return (
        remaining_text,
        is_repeated.sum(),
        is_removed.sum(),
        list(zip(boundaries[::2], boundaries[1::2])),
    )
