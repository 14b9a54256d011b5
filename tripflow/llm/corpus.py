"""Shared helpers for corpus operators: tokenization, row keys and intermediate tables."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import scratch_path

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    """Encode ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def text_words() -> Column:
    """Split ``text_or_empty`` into words."""
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key. Documents without an id sort last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for each array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so downstream plans see its actual size and columns.

    Shuffle files are cleaned up immediately, so a multi-step job only needs shuffle disk space for its largest step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_setting)
    return spark.read.schema(df.schema).parquet(path)


class _PickleByValue:
    """Wrapper that unpickles as ``value``, even where the value's class cannot be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model and its code to the Python workers, which cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def build_keyed_rows(documents: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct to avoid column name collisions, and add a ``row_key``.

    Keys sort by ``doc_id``. A content hash distinguishes rows with duplicate or null ids, unless all columns match.
    """
    content_hash = F.xxhash64(F.col("row").cast("string"))
    wrapped = documents.select(
        F.struct("*").alias("row"), doc_id_sort_key().alias("id")
    )
    return wrapped.select(
        "row", F.struct("id", content_hash.alias("content")).alias("row_key")
    )


def select_rows_by_key(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return the document for each unique ``row_key`` in ``selected_keys``, repeated ``copies`` times."""
    # Spark keeps only the first row per key in each task before the shuffle, so duplicates cannot cause skew.
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    deduplicated = (
        build_keyed_rows(documents)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        deduplicated.join(selected_keys, "row_key")
        .select("row", copies)
        .select("row.*")
    )
