"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input schema. See the operators' docstrings for edge-case handling. Stages that run Python
code lower the session's Arrow batch size.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.corpus import materialize_table
from tripflow.llm.language import drop_rejected, train_language_model
from tripflow.llm.mixing import mix_sources
from tripflow.llm.passages import remove_repeated_passages
from tripflow.llm.queries import (
    held_out,
    read_table,
    build_training_mix,
    pack_training_sequences,
)
from tripflow.llm.simhash import drop_near_duplicates
from tripflow.session import build_session

# Limit the Arrow batches sent to Python workers. Each task holds several copies of a batch (64 MB by default).
_ARROW_BATCH_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are rejected by a model trained on the corpus's ``lang`` labels."""
    spark.conf.set(*_ARROW_BATCH_CONFIG)
    return drop_rejected(docs, train_language_model(docs.filter(~held_out())))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash (3-word shingles, Hamming distance <= 2), keeping the smallest id per cluster."""
    spark.conf.set(*_ARROW_BATCH_CONFIG)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence and dropping documents this empties."""
    spark.conf.set(*_ARROW_BATCH_CONFIG)
    return remove_repeated_passages(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the target source weights. Copies keep the original id."""
    return mix_sources(docs, build_training_mix())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and return the token ids as segments of packed sequences."""
    spark.conf.set(*_ARROW_BATCH_CONFIG)
    return pack_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
