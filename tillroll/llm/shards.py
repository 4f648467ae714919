"""Contiguous shards of nearly equal bytes, from a global prefix sum of row sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written


def byte_balanced_shards(rows: DataFrame, size: str, order_by: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, from 0).

    Rows keep the order of ``order_by``, nulls first; equal keys keep the
    order in which they are read. A row belongs to the shard in which the
    middle of its bytes falls when all bytes are cut into equal targets, so
    a shard differs from its target by less than one row at either end.
    ``size`` is a column of positive whole numbers, null counting as 0.
    An empty input gives no rows; where a few rows hold nearly all bytes some
    shards stay empty.

    The rows are range-partitioned once, each partition is summed by itself,
    and only the partitions' totals (one row for each) are summed in order.
    """
    spark = rows.sparkSession
    part, seq, length = "__part", "__seq", "__length"
    ordered = (rows.withColumn(length, F.coalesce(F.col(size).cast("long"), F.lit(0)))
               .withColumn(seq, F.monotonically_increasing_id())
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), order_by, seq)
               .withColumn(part, F.spark_partition_id()))
    ordered = written(ordered, "shard-order")

    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = (ordered.groupBy(part).agg(F.sum(length).alias("b"), F.count("*").alias("n"))
              .withColumn("__bytes_before", F.coalesce(F.sum("b").over(before), F.lit(0)))
              .withColumn("__rows_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("__all_bytes", F.sum("b").over(Window.partitionBy()))
              .drop("b", "n"))

    within = Window.partitionBy(part).orderBy(F.col(order_by).asc_nulls_first(), seq)
    start = F.sum(length).over(within) - F.col(length) + F.col("__bytes_before")
    middle = (2 * start + F.col(length)).cast("decimal(30,0)")
    placed = (ordered.join(totals, part)
              .withColumn("__row", F.row_number().over(within) - 1 + F.col("__rows_before"))
              .withColumn("shard", F.when(F.col("__all_bytes") == 0, 0).otherwise(F.least(
                  F.floor(middle * shards / (2 * F.col("__all_bytes"))), F.lit(shards - 1))).cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("__row").alias("__first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("__row") - F.col("__first"))
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot"))
