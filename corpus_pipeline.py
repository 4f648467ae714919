"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns where each piece of a
document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, neardup, packing, quality, repeats
from tillroll.llm.queries import SEQUENCE_TOKENS
from tillroll.llm.storage import written

# Passages of more than 50 words are to go; 51 words of English prose have about 310 bytes, short ones 250.
PASSAGE_BYTES = 250


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.quality_scores(docs).where("kept").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, as ids may be missing or repeat.
    """
    rows = written(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = neardup.near_duplicates(rows, "row").select("row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = (groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("first"))
            .select("first.row"))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long strings that occur elsewhere too; those left without a word go."""
    cut = repeats.without_repeats(docs, width=PASSAGE_BYTES)
    text = F.col("kept").cast("string")
    # A cut inside a character leaves bytes that are none.
    text = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
    changed = F.col("n_removed") > 0
    return (cut.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
            .where(~changed | F.col("text").rlike(r"\S")).select(docs.columns))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found; rows have numbers of their own, as ids may be missing.

    The numbers of leaking rows are written first. Spark then knows how few they are and leaves the texts in place.
    """
    rows = written(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    leaks = decontamination.benchmark_passages(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), "row")
    leaking = written(leaks.select("row").distinct(), "leaking-rows")
    return rows.join(leaking, "row", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.token_pieces(docs, packing.default_ranks_file(), SEQUENCE_TOKENS).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, ["doc_id", "piece", "length"])


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
