"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.language import identify_languages, train_language_model
from tripflow.llm.mixing import MixConfig, plan_mix, round_robin_weights
from tripflow.llm.neighbours import find_nearest_neighbours
from tripflow.llm.packing import pack_documents
from tripflow.llm.passages import find_repeated_passages
from tripflow.llm.sharding import build_slot_table, write_shards
from tripflow.llm.simhash import near_duplicate_groups
from tripflow.llm.token_files import read_token_files, write_token_files
from tripflow.llm.tokens import tokenizer_path
from tripflow.llm.toxicity import score_toxicity, train_toxicity_model
from tripflow.session import scratch_path

NUM_SHARDS = 64
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def build_training_mix() -> MixConfig:
    """Build a mix with round-robin source weights of 3, 1 and 2, a budget of 1.5x the corpus and at most 2 copies."""
    return MixConfig(round_robin_weights([3, 1, 2]), budget=1.5, max_copies=2)


def pack_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``documents`` into sequences of 2,048 word-level tokens, using id 1 as the end-of-document token."""
    pieces = pack_documents(
        documents, tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    sequence_columns = ["sequence_id", "offset", "sequence_tokens"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *sequence_columns,
        "copy",
        "token_ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, calibrated score and low-confidence flag."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out()))
    return identify_languages(
        documents.select("doc_id", held_out().alias("held_out"), "text"), model
    ).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for every 50th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.5 threshold."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), "text"
    )
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(documents, model).drop("text")


def get_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, with its source's size and target."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text"),
        build_training_mix(),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of 50 or more words that occurs earlier in the corpus."""
    return find_repeated_passages(read_table(spark, data_dir, "documents"))


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write byte-level token files with end-of-document id 2 and read back each document's offset, length and checksum."""
    output_dir = scratch_path(spark, "token-files")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file, end_id=2
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to 64 shards and read back each document's shard, size and checksum."""
    documents = read_table(spark, data_dir, "documents")
    sharded = write_shards(
        documents, scratch_path(spark, "shards"), build_slot_table(range(NUM_SHARDS))
    )
    size = F.octet_length("text").cast("long").alias("n_bytes")
    return sharded.select("doc_id", "shard", size, F.crc32("text").alias("text_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and the checksum of its token ids."""
    return pack_training_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")
