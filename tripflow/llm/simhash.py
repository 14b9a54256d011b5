"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import connected_components, with_min_doc_id
from tripflow.llm.corpus import (
    build_keyed_rows,
    materialize_table,
    select_rows_by_key,
    text_bytes,
)
from tripflow.llm.pigeonring import find_hamming_edges
from tripflow.operators.joins import join_salted

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint zero and get no special handling. Rows with duplicate or null ids are grouped by their own text;
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprints = _compute_fingerprints(
        documents.select("doc_id", "text"), shingle_words
    )
    groups = materialize_table(
        _group_fingerprints(fingerprints, "doc_id", max_distance), "simhash-groups"
    )
    component_ids = with_min_doc_id(groups, "component_id").select(
        "fingerprint", "component_id"
    )
    return join_salted(
        fingerprints, component_ids, ["fingerprint"], counts=groups
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by row hash, and null ids sort last.
    """
    groups = _group_fingerprints(
        _compute_fingerprints(documents, shingle_words), "row_key", max_distance
    )
    representatives = groups.groupBy("component").agg(F.min("row_key").alias("row_key"))
    return select_rows_by_key(
        documents, representatives.select("row_key", F.lit(1).alias("copies"))
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    rows = build_keyed_rows(documents).select("row_key", "row.doc_id", "row.text")
    return materialize_table(
        rows.select(
            "row_key", "doc_id", simhash_udf(text_bytes()).alias("fingerprint")
        ),
        "simhash-prints",
    )


def _group_fingerprints(
    fingerprints: DataFrame, id_column: str, max_distance: int
) -> DataFrame:
    """Return one row per distinct ``fingerprint`` with its ``count``, minimum ``id_column`` and ``component``."""
    aggregated = fingerprints.groupBy("fingerprint").agg(
        F.min(id_column).alias(id_column), F.count("*").alias("count")
    )
    distinct = materialize_table(aggregated, "simhash-distinct")
    components = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    joined = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))
