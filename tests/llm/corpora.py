"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import BIGINT, STRING, schema_of
from tripflow.session import create_small_dataframe

DOCUMENTS_SCHEMA = schema_of(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
_SYLLABLES = {
    "en": "th er ing ou st wh ly ea",
    "de": "sch ei ung keit zu ü ach pf",
    "fr": "eau é oi que aux ç ier è",
}
_STOPWORDS = {"en": "the of and is", "de": "der die und ist", "fr": "le les et est"}
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "row row_key id content copies repeat size target before range block start score rejected predicted fingerprint "
    "component signatures slot shard doc cut spans seed count label draw col held_out a.b"
)


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate deterministic text that mixes synthetic words with the stopwords of ``lang``."""
    rng = random.Random(f"{lang}{seed}")

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOPWORDS[lang].split())
        return "".join(
            rng.choices(_SYLLABLES[lang].split(), k=rng.randint(2, 4))
        ) + "." * (rng.random() < 0.1)

    return " ".join(generate_word() for _ in range(words))


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus a non-comparable map column."""
    extra_columns = (
        F.lit("extra").alias(name) for name in _CONFLICTING_COLUMNS.split()
    )
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("notes")
    )


EDGE_CASE_ROWS = [
    (1, prose(1, 80), "en", "web"),
    (1, prose(1, 80), "en", "web"),
    (1, prose(2, 70, "de"), "de", "web"),
    (2, prose(1, 80), None, None),
    (None, prose(3, 60), "en", "books"),
    (None, prose(4, 60, "de"), "de", None),
    (3, None, "en", "web"),
    (4, "", "de", "books"),
    (5, " \t\n", None, "blank"),
    (-(2**63), "12 + 34 = 46", "en", "web"),
    (2**63 - 2, prose(5, 60_000), "en", "books"),
    (6, "Ünï 🙂 字 \0 a\N{NO-BREAK SPACE}b", None, "web"),
    (None, None, None, None),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate ids and rows, and conflicting columns."""
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in the same order as ``collect_sorted_rows`` (nulls last)."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def brute_force_components(nodes, edges) -> dict:
    """Map each node to its connected component, computed by brute force."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
