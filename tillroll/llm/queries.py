"""The operators of this package over the tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    compression, decontamination, jaccard, licences, neardup, packing, quality, repeats, shards, toxicity,
)

SEQUENCE_TOKENS = 2048
SHARDS = 8
NEAR_DUPLICATE_WORDS = 4
REPEATED_BYTES = 400
LEAST_WORDS = 50


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, folder), packing.default_ranks_file(), SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to, and the one document kept of each."""
    groups = neardup.near_duplicates(documents(spark, folder), shingle_words=NEAR_DUPLICATE_WORDS)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether its compression is that of prose."""
    measured = compression.compression_measures(documents(spark, folder).select("doc_id", "text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compression.within_bands()))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight contiguous shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"))
    return (shards.byte_balanced_shards(rows, "size", "doc_id", SHARDS)
            .withColumn("grown_shard", F.lit(None).cast("int")))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur elsewhere too."""
    cut = repeats.without_repeats(documents(spark, folder).select("doc_id", "text"), width=REPEATED_BYTES)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by heuristics that learn from each other, and whether it stays."""
    return quality.quality_scores(documents(spark, folder).select("doc_id", "text")).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learnt from four in five of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, folder).select("doc_id", "text")
    labelled = toxicity.labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return (toxicity.toxicity_scores(docs, labelled)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in a document, word for word or nearly so."""
    return decontamination.benchmark_passages(
        documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's sentences name."""
    return licences.licence_scan(documents(spark, folder).select("doc_id", "text")).drop("text")


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 80% equal sets of five-word sequences."""
    return jaccard.overlapping_documents(documents(spark, folder))
