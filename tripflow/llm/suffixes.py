"""Repeated word sequence detection using a sparse suffix array (Grabowski and Raniszewski, 2015).

Each window of ``min_words`` words is sampled at its minimiser: the start of the seed (a word n-gram) with the
smallest hash. Identical windows have the same minimiser, so only the suffixes at these positions, about 1 in 18,
are needed. Suffixes with the same seed are sorted, and the longest common prefix (LCP) of adjacent suffixes gives
the right extent of each match. Comparing backwards from the sampled positions gives the left extent.

Each suffix stores only its context (the ``stretch``): the words covered by the windows that sampled it. Contexts
are deduplicated before the shuffle, so the cost of sorting a passage is independent of how many documents contain
it. Oversized seed buckets are split using longer seeds, up to whole windows, so no match is ever dropped.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import materialize_table, text_bytes, text_words
from tripflow.operators.joins import join_salted

BUCKET_LIMIT = 64
# Fraction of a window's positions that are minimiser candidates. The remaining words determine the seed length.
_SEED_CANDIDATE_RATIO = 0.7
_SPLIT_FACTOR = 6
_HASH_BASE = 0x9E3779B97F4A7C15
_ROWS_PER_BATCH = 1024


def sparse_suffixes(text: bytes, min_words: int) -> np.ndarray:
    """Return one row per sampled suffix of a text.

    Each row holds the seed hash, the context hash, the context's start index and length in words, and the offset
    of the suffix within the context.
    """
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < min_words:
        return np.empty((0, 5), np.int64)
    powers, inverses = (
        np.full(len(word_hashes), base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
    )

    num_candidates = _num_seed_candidates(min_words)
    seed_words = min_words - num_candidates + 1
    seed_hashes = (prefix_sums[seed_words:] - prefix_sums[:-seed_words]) * inverses[
        : len(word_hashes) - seed_words + 1
    ]
    # Pack the position into the low 32 bits so the sliding minimum breaks ties in favour of the leftmost seed.
    minima = seed_hashes >> 32 << 32 | np.arange(len(seed_hashes), dtype=np.uint64)
    window_size = 1
    while step := min(window_size, num_candidates - window_size):
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step

    minimisers = (minima & 0xFFFFFFFF).astype(np.int64)
    starts = np.flatnonzero(np.diff(minimisers, prepend=-1))
    ends = np.append(starts[1:], len(minimisers)) + min_words - 1
    context_hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    positions = minimisers[starts]
    hashes = seed_hashes[positions].view(np.int64), context_hashes.view(np.int64)
    return np.column_stack([*hashes, starts, ends - starts, positions - starts])


def find_repeated_spans(
    texts: DataFrame, min_words: int, max_bucket_size: int = BUCKET_LIMIT
) -> DataFrame:
    """Find repeated spans in a DataFrame with a ``text`` column and a sortable ``doc`` key.

    Returns ``doc``, the ``start`` and ``end`` word offsets, and ``later``. Together the spans cover exactly the
    windows of ``min_words`` words that occur more than once, and those flagged ``later`` cover exactly the windows
    that also occur earlier. Spans may overlap.
    """
    suffixes = materialize_table(_select_suffixes(texts, min_words), "suffixes")
    shared_seeds = materialize_table(
        suffixes.groupBy("seed").count().filter("count > 1"), "shared-seeds"
    )
    suffixes = materialize_table(
        join_salted(
            suffixes, shared_seeds.select("seed"), ["seed"], "left_semi", shared_seeds
        ),
        "suffixes",
    )

    span_dfs = []
    num_candidates = _num_seed_candidates(min_words)
    while True:
        distinct, duplicate_spans = _deduplicate_suffixes(suffixes)
        sizes = materialize_table(
            distinct.groupBy("seed").count().filter("count > 1"), "seed-sizes"
        )
        entries = join_salted(distinct, sizes, ["seed"], counts=sizes)
        entries = materialize_table(
            entries if "words" in entries.columns else _with_words(entries, texts),
            "rival-suffixes",
        )
        span_dfs += [
            duplicate_spans,
            _match_suffixes(
                entries.filter(F.col("count") <= max_bucket_size), min_words
            ),
        ]

        oversized_entries = entries.filter(F.col("count") > max_bucket_size)
        if oversized_entries.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        num_candidates = ceil(num_candidates / _SPLIT_FACTOR)
        suffixes = _split_suffixes(oversized_entries, min_words, num_candidates)


def _num_seed_candidates(min_words: int) -> int:
    return ceil(min_words * _SEED_CANDIDATE_RATIO)


def _select_suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(offset, _ROWS_PER_BATCH)
                suffixes_per_doc = [
                    sparse_suffixes(text.as_py(), min_words) for text in chunk["text"]
                ]
                doc_keys = chunk["doc"].take(
                    np.repeat(np.arange(len(chunk)), list(map(len, suffixes_per_doc)))
                )
                seed_hashes, context_hashes, *span_columns = np.concatenate(
                    suffixes_per_doc
                ).T
                columns = [
                    seed_hashes,
                    context_hashes,
                    doc_keys,
                    *(column.astype(np.int32) for column in span_columns),
                ]
                yield pa.record_batch(
                    columns, ["seed", "stretch", "doc", "start", "length", "lead"]
                )

    schema = f"seed long, stretch long, doc {_doc_type(texts)}, start int, length int, lead int"
    return texts.select("doc", text_bytes().alias("text")).mapInArrow(
        sample_suffixes, schema
    )


def _deduplicate_suffixes(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first suffix for each seed and context, and the spans of all contexts that occur more than once."""
    other_columns = [
        name
        for name in suffixes.columns
        if name not in ("seed", "stretch", "doc", "start")
    ]
    first = F.min(F.struct("doc", "start", *other_columns)).alias("first")
    groups = materialize_table(
        suffixes.groupBy("seed", "stretch").agg(first, F.count("*").alias("count")),
        "stretches",
    )
    duplicates = groups.filter("count > 1").select(
        "seed", "stretch", F.struct("first.doc", "first.start").alias("first")
    )
    duplicate_spans = join_salted(
        suffixes, duplicates, ["seed", "stretch"], counts=groups
    ).select(
        "doc",
        "start",
        (F.col("start") + F.col("length")).alias("end"),
        (F.struct("doc", "start") > F.col("first")).alias("later"),
    )
    return groups.select("seed", "first.*"), duplicate_spans


def _with_words(suffixes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``words`` column with each suffix's context, splitting each text only once."""
    fields = [name for name in suffixes.columns if name != "doc"]
    suffixes_per_doc = suffixes.groupBy("doc").agg(
        F.collect_list(F.struct(*fields)).alias("wanted")
    )

    def attach_words(words: Column) -> Column:
        return F.transform(
            "wanted",
            lambda suffix: suffix.withField(
                "words", F.slice(words, suffix.start + 1, suffix.length)
            ),
        )

    joined = texts.dropDuplicates(["doc"]).join(suffixes_per_doc, "doc")
    return joined.select(
        "doc", F.inline(F.flatten(F.transform(F.array(text_words()), attach_words)))
    )


def _split_suffixes(suffixes: DataFrame, min_words: int, max_windows: int) -> DataFrame:
    """Split each context into groups of at most ``max_windows`` windows, using the words they all share as the seed.

    Windows are grouped by the offset of the suffix within them, so identical windows stay together. When
    ``max_windows`` is 1, the seed is the whole window and each seed has a single context.
    """
    lead, group = F.col("lead"), F.col("group")
    min_lead = lead - (F.col("length") - min_words)
    groups = F.sequence(
        (min_lead / max_windows).cast("int"), (lead / max_windows).cast("int")
    )
    low = F.greatest(min_lead, group * max_windows)
    high = F.least(lead, (group + 1) * max_windows - 1)
    words = F.slice("words", lead - high + 1, high - low + min_words)
    seed = F.slice("words", lead - group * max_windows + 1, min_words - max_windows + 1)
    return suffixes.withColumn("group", F.explode(groups)).select(
        F.xxhash64(group, seed).alias("seed"),
        F.xxhash64(high, words).alias("stretch"),
        "doc",
        (F.col("start") + lead - high).alias("start"),
        (high - low + min_words).alias("length"),
        high.alias("lead"),
        words.alias("words"),
    )


def _match_suffixes(suffixes: DataFrame, min_words: int) -> DataFrame:
    member = F.struct(
        "doc",
        (F.col("start") + F.col("lead")).alias("position"),
        "lead",
        F.array_join("words", " ").cast("binary").alias("words"),
    )
    buckets = (
        suffixes.groupBy("seed")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("members")
    )
    schema = f"doc {_doc_type(suffixes)}, start int, end int, later boolean"
    return buckets.mapInArrow(partial(_match_buckets, min_words), schema)


def _match_buckets(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        offsets, matches = members.field("lead").to_pylist(), set()
        for start, end in pairwise(
            np.cumsum([0, *batch["members"].value_lengths().to_pylist()]).tolist()
        ):
            contexts = [
                words.split() for words in members.field("words")[start:end].to_pylist()
            ]
            matches.update(
                (start + i, *match)
                for i, *match in _find_bucket_matches(
                    contexts, offsets[start:end], min_words
                )
            )
        if matches:
            indices, left_lengths, right_lengths, is_later = np.array(
                list(matches), np.int32
            ).T
            positions = members.field("position").to_numpy()[indices]
            columns = [
                members.field("doc").take(indices),
                positions - left_lengths,
                positions + right_lengths,
                is_later.astype(bool),
            ]
            yield pa.record_batch(columns, ["doc", "start", "end", "later"])


def _find_bucket_matches(
    contexts: Sequence[list], offsets: Sequence[int], min_words: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield (member index, left length, right length, is later) for both sides of each match of at least ``min_words``."""
    suffixes = [words[offset:] for words, offset in zip(contexts, offsets)]
    reversed_prefixes = [
        words[:offset][::-1] for words, offset in zip(contexts, offsets)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp_array = [
        _common_prefix_length(suffixes[i], suffixes[j])
        for i, j in pairwise(suffix_array)
    ]
    for rank, i in enumerate(suffix_array):
        right_length = len(suffixes[i])
        for j, lcp in zip(suffix_array[rank + 1 :], lcp_array[rank:]):
            right_length = min(right_length, lcp)
            if offsets[i] + right_length < min_words:
                break
            if (
                left_length := _common_prefix_length(
                    reversed_prefixes[i], reversed_prefixes[j]
                )
            ) + right_length >= min_words:
                yield i, left_length, right_length, i > j
                yield j, left_length, right_length, j > i


def _common_prefix_length(left: list, right: list) -> int:
    return next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )


def _doc_type(df: DataFrame) -> str:
    return df.schema["doc"].dataType.simpleString()
