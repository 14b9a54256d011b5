"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008), using only DataFrame operations.

A spot signature is a stop word plus the chain of content words that follows it. Stop words are frequent in prose
and rare in menus and advertisements, so the signature set represents a page's main text. Sets are compared by
Jaccard similarity, which is bounded by the ratio of their sizes. This bound prunes individual comparisons and
partitions the corpus so that a set is only compared with sets in the same or an adjacent length class.
"""

from collections.abc import Collection
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.basics import ColumnOrName, as_column
from tripflow.llm.components import connected_components, with_min_doc_id
from tripflow.llm.corpus import evaluate_once, materialize_table
from tripflow.operators.joins import join_salted

# Articles, conjunctions, prepositions and auxiliary verbs of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it of on or that the this to was were will with
    auf das dem den der des die ein eine für im ist mit nicht sich sind und von zu
    au avec dans de des du en est et la le les pas pour que qui sont sur un une
    al con de del el en es la las los para por que se son un una y
    """.split())
CHAIN_LENGTH = 2
SPOT_DISTANCE = 1
MIN_SIMILARITY = 0.8
# Tolerance on the pruning bounds so that floating-point error cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9
_BUCKET_KEYS = ["signature", "length_class"]


def spot_signatures(
    text: ColumnOrName,
    anchors: Collection[str] = STOP_WORDS,
    chain_length: int = CHAIN_LENGTH,
    distance: int = SPOT_DISTANCE,
) -> Column:
    """Return the sorted, distinct 64-bit signature hashes of the full text. The result is never null or empty.

    Words are lowercased runs of letters and digits. A signature is one of the ``anchors`` plus every
    ``distance``-th non-anchor word after it, up to ``chain_length`` words. If a text has no anchors, every word
    starts a chain. A text with no words is hashed as a single signature, and null is treated as an empty string.
    """
    full_text = F.coalesce(as_column(text), F.lit(""))
    anchor_words = sorted(anchors)

    def hash_chain(head: Column, content: Column, start: Column) -> Column:
        positions = (start + step * distance - 1 for step in range(1, chain_length + 1))
        return F.xxhash64(head, *(F.get(content, pos) for pos in positions))

    def hash_all_chains(words: Column, content: Column) -> Column:
        anchor_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(anchor_words), pos))
        )
        # The i-th anchor, at word index pos, is preceded by pos - i content words.
        anchored = F.transform(
            anchor_positions, lambda pos, i: hash_chain(words[pos], content, pos - i)
        )
        unanchored = F.transform(
            words, lambda word, pos: hash_chain(word, words, pos + 1)
        )
        return F.when(F.size(content) < F.size(words), anchored).when(
            F.size(words) > 0, unanchored
        )

    def extract_signatures(words: Column) -> Column:
        return evaluate_once(
            F.filter(words, lambda word: ~word.isin(anchor_words)),
            lambda content: hash_all_chains(words, content),
        )

    signatures = evaluate_once(
        F.regexp_extract_all(F.lower(full_text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        extract_signatures,
    )
    return F.sort_array(
        F.array_distinct(F.coalesce(signatures, F.array(F.xxhash64(full_text))))
    )


def signature_digest(signatures: ColumnOrName) -> Column:
    """Return the 32-character MD5 hex digest of a signature set. Equal sets have equal digests."""
    return F.md5(as_column(signatures).cast("string"))


def length_class(size: Column, threshold: float = MIN_SIMILARITY) -> Column:
    """Return the length class for a set of ``size``. Pairs that meet ``threshold`` are in the same or adjacent classes."""
    return F.floor(F.log(size) / -log(threshold - _EPSILON))


def likeness(left: ColumnOrName, right: ColumnOrName, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, short-circuiting to 0 if their size ratio is below ``threshold``."""
    sizes = F.size(left), F.size(right)
    jaccard = evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return F.when(F.least(*sizes) / F.greatest(*sizes) < threshold, 0.0).otherwise(
        jaccard
    )


def are_near_duplicates(
    left: ColumnOrName, right: ColumnOrName, threshold: float = MIN_SIMILARITY
) -> Column:
    """Check whether two signature sets meet ``threshold``. Only sets in the same or adjacent length classes are compared."""
    class_diff = length_class(F.size(left), threshold) - length_class(
        F.size(right), threshold
    )
    return (F.abs(class_diff) <= 1) & (likeness(left, right, threshold) >= threshold)


def fingerprint_documents(
    documents: DataFrame, text_column: str = "text", prefix: str = ""
) -> DataFrame:
    """Add ``signatures``, ``fingerprint`` and ``length_class`` columns for ``text_column``, named with ``prefix``.

    Rows are processed independently, so null ids, duplicate ids and duplicate rows have no effect, and empty input
    returns no rows. Existing columns with the output names are replaced and all others are preserved. See
    ``spot_signatures`` for text edge cases.
    """
    signatures_column = f"{prefix}signatures"
    return documents.withColumn(
        signatures_column, spot_signatures(text_column)
    ).withColumns(
        {
            f"{prefix}fingerprint": signature_digest(signatures_column),
            f"{prefix}length_class": length_class(F.size(signatures_column)),
        }
    )


def cluster_similar_documents(
    documents: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``class_id``, the smallest id in its connected component.

    Every pair that meets ``threshold`` is connected. Signature sets are deduplicated and first compared with one
    pivot per bucket, which clusters large groups of near duplicates in linear time. After that, only sets in
    different components are compared. Rows with duplicate or null ids are clustered by their own text, and
    ``class_id`` is null if every id in the cluster is null.
    """
    fingerprints = materialize_table(
        fingerprint_documents(documents.select("doc_id", "text")).drop("text"),
        "spot-prints",
    )
    sets = materialize_table(
        fingerprints.select("fingerprint", "signatures").dropDuplicates(
            ["fingerprint"]
        ),
        "spot-sets",
    )
    entries = materialize_table(_build_prefix_index(sets, threshold), "spot-entries")

    pivots = entries.groupBy(*_BUCKET_KEYS).agg(
        F.min("node").alias("left"), F.count("*").alias("count")
    )
    pivots = materialize_table(pivots, "spot-pivots")
    pivot_pairs = join_salted(entries, pivots, _BUCKET_KEYS, counts=pivots).select(
        "left", F.col("node").alias("right")
    )
    edges = materialize_table(
        _verify_candidates(pivot_pairs, sets, threshold), "spot-links"
    )
    labelled = materialize_table(
        _with_component(entries, connected_components(edges)), "spot-entries"
    )
    components = connected_components(
        edges.union(
            _verify_candidates(_cross_component_candidates(labelled), sets, threshold)
        )
    )

    members = _with_component(
        fingerprints.select("doc_id", F.col("fingerprint").alias("node")), components
    )
    return with_min_doc_id(members, "class_id").select(
        "doc_id", F.col("node").alias("fingerprint"), "class_id"
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in its own length class and in the next (flagged as ``guest``).

    Prefix filtering: two sets that meet the threshold must share a signature in the rarest ``1 - threshold``
    fraction of each set.
    """
    exploded = sets.select(
        F.col("fingerprint").alias("node"), F.explode("signatures").alias("signature")
    )
    counts = materialize_table(
        exploded.groupBy("signature").count().filter("count > 1"), "spot-counts"
    )
    shared_signatures = F.sort_array(
        F.collect_list(
            F.when(F.col("count").isNotNull(), F.struct("count", "signature"))
        )
    )
    with_counts = join_salted(exploded, counts, ["signature"], "left", counts)
    ranked = with_counts.groupBy("node").agg(
        shared_signatures.alias("shared"), F.count("*").alias("size")
    )
    prefix_length = F.greatest(
        F.size("shared") - F.ceil(F.col("size") * (threshold - _EPSILON)) + 1, F.lit(0)
    ).cast("int")
    return (
        ranked.select(
            "node",
            "size",
            F.explode(F.slice("shared.signature", 1, prefix_length)).alias("signature"),
        )
        .withColumn("guest", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "length_class",
            length_class(F.col("size"), threshold) + F.col("guest").cast("int"),
        )
        .drop("size")
    )


def _cross_component_candidates(entries: DataFrame) -> DataFrame:
    """Return pairs of sets in the same bucket but different components, without generating within-component pairs.

    For each pair of components in a bucket, the larger is partitioned across tasks and the smaller is replicated.
    """
    counts = materialize_table(
        entries.groupBy(*_BUCKET_KEYS, "component").count(), "spot-buckets"
    )
    is_larger = F.struct("count", "component") > F.struct("other_count", "other")
    component_pairs = join_salted(
        counts, counts.toDF(*_BUCKET_KEYS, "other", "other_count"), _BUCKET_KEYS
    ).filter(is_larger)
    left_entries = join_salted(
        entries,
        component_pairs.drop("count", "other_count"),
        [*_BUCKET_KEYS, "component"],
        counts=counts,
    )
    right_entries = entries.withColumnsRenamed(
        {"component": "other", "node": "right", "guest": "other_guest"}
    )
    pairs = join_salted(
        materialize_table(left_entries, "spot-facing"),
        right_entries,
        [*_BUCKET_KEYS, "other"],
    )
    return pairs.filter(~(F.col("guest") & F.col("other_guest"))).select(
        F.col("node").alias("left"), "right"
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    joined = distinct_pairs = materialize_table(
        pairs.filter(F.col("left") != F.col("right")).distinct(), "spot-pairs"
    )
    for side in ("left", "right"):
        counts = materialize_table(
            distinct_pairs.groupBy(side).count(), "spot-partners"
        )
        joined = join_salted(
            joined, sets.toDF(side, f"{side}_set"), [side], counts=counts
        )
    return joined.filter(
        are_near_duplicates("left_set", "right_set", threshold)
    ).select("left", "right")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return join_salted(df, components, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )
