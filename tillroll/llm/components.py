"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id, label`` for each end of the links ``a, b``: the smallest id that it reaches.

    Alternates two rewrites of the links. The first ties every larger
    neighbour of an id to its smallest neighbour, the second every smaller
    one; both keep components whole, and they end in one star for each. The
    number of turns grows with the logarithm of the number of ids.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("label")).distinct(), "edges")
    seen = None
    while True:
        both = edges.select("id", "label").union(edges.select("label", "id"))
        low = both.groupBy("id").agg(F.min("label").alias("low")).withColumn("low", F.least("id", "low"))
        large = (both.where(F.col("label") > F.col("id")).join(low, "id")
                 .select(F.col("label").alias("id"), F.col("low").alias("label")).distinct())
        low = large.groupBy("id").agg(F.min("label").alias("low"))
        small = large.join(low, "id")
        edges = written(
            small.select("id", F.col("low").alias("label"))
            .union(small.select(F.col("label").alias("id"), F.col("low").alias("label")))
            .where("id <> label").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "label").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
