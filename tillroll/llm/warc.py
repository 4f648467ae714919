"""WARC archives: writing, reading and comparing replicas by hash trees.

Each file of an archive is a tree: records are hashed, then ranges of
``RANGE_BYTES`` with the records that start in them, then ranges ``FANOUT``
times as wide, up to the whole file. Two replicas are compared from the top,
and only branches that differ are followed down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written

RANGE_BYTES = 1 << 18
FANOUT = 16
RECORD_END = "\r\n\r\n"
RECORD_START = "WARC/1.0\r\n"


def resource_record(uri: Column, payload: Column, date: str, content_type: str = "text/html") -> Column:
    """A WARC record, without its closing blank lines, that holds ``payload`` as a resource."""
    digest = F.sha2(F.concat_ws("\n", uri, payload), 256)
    record_id = F.concat_ws("-", *[F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    body = F.coalesce(payload, F.lit(""))
    return F.concat(
        F.lit(f"{RECORD_START}WARC-Type: resource\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:uuid:"), record_id,
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")), F.lit(f"\r\nContent-Type: {content_type}\r\n"),
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body)


def write_archive(records: DataFrame, path: str, record: str, file: str, order_by: str) -> None:
    """Write one WARC file for each value of ``file``, its records in the order of ``order_by``."""
    (records.repartition(file).sortWithinPartitions(file, order_by).select(record, file)
     .write.partitionBy(file).option("lineSep", RECORD_END).text(path))


def write_archive_parts(records: DataFrame, path: str, record: str) -> None:
    """Write a compressed WARC file for each partition, with its records as they lie; nothing is shuffled."""
    records.select(record).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str, file_pattern: str = r"([^/]+)$") -> DataFrame:
    """``file, offset, length, digest, uri`` of every record of the WARC files below ``path``.

    ``file_pattern`` finds the name under which replicas share a file in its
    path. A payload that itself holds the start of a record after a blank
    line counts as two records; every byte belongs to one record.
    """
    start = len(RECORD_END + RECORD_START)
    rows = (spark.read.option("lineSep", RECORD_END + RECORD_START).text(path)
            .select(F.regexp_extract("_metadata.file_path", file_pattern, 1).alias("file"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("seq"),
                    (F.octet_length("value") + start).cast("long").alias("length"),
                    F.sha2(F.col("value").cast("binary"), 256).alias("digest"),
                    F.regexp_extract("value", r"WARC-Target-URI: ([^\r]*)", 1).alias("uri")))
    rows = written(rows, "records")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("file", "block").agg(F.sum("length").alias("n"))
              .select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("file", "block").orderBy("seq")
    return (rows.join(blocks, ["file", "block"])
            .withColumn("offset", F.greatest(
                F.col("base") + F.sum("length").over(within) - F.col("length") - len(RECORD_START), F.lit(0)))
            .select("file", "offset", "length", "digest", "uri"))


def hash_tree(records: DataFrame, levels: int) -> DataFrame:
    """``file, level, range, hash``: level 0 covers ranges of ``RANGE_BYTES``, each further one ``FANOUT`` of the last."""
    def joined(place: str, digest: str) -> Column:
        return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, digest))),
                                               lambda x: F.concat_ws(":", x[place], x[digest])), "\n"), 256)

    level = (records.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES))
             .groupBy("file", "range").agg(joined("offset", "digest").alias("hash")))
    tree = level.select("file", F.lit(0).alias("level"), "range", "hash")
    for k in range(1, levels):
        level = (level.withColumn("above", F.floor(F.col("range") / FANOUT))
                 .groupBy("file", "above").agg(joined("range", "hash").alias("hash"))
                 .withColumnRenamed("above", "range"))
        tree = tree.unionByName(level.select("file", F.lit(k).alias("level"), "range", "hash"))
    return written(tree, "tree")


def differing_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that only one of two replicas has: ``file, replica, offset, length, digest, uri``.

    ``replica`` is "first" or "second". An altered record gives a row for
    each. Records that have only moved, because an earlier one grew or
    shrank, give none. Of equal records in a file, as many are given as one
    replica has more than the other, the last ones. Two empty replicas are equal.
    """
    first, second = written(first, "first"), written(second, "second")
    longest = first.union(second).agg(F.max("offset")).first()[0] or 0
    levels = 1
    while longest >= RANGE_BYTES * FANOUT ** (levels - 1):
        levels += 1
    one, two = hash_tree(first, levels), hash_tree(second, levels)
    suspects = None
    for level in reversed(range(levels)):
        here = [t.where(F.col("level") == level).select("file", "range", "hash") for t in (one, two)]
        if suspects is not None:
            above = suspects.withColumnRenamed("range", "above")
            here = [t.withColumn("above", F.floor(F.col("range") / FANOUT)).join(above, ["file", "above"], "left_semi")
                    for t in here]
        a, b = (t.select("file", "range", F.col("hash").alias(name)) for t, name in zip(here, "ab", strict=True))
        suspects = a.join(b, ["file", "range"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select("file", "range")
    suspects = written(suspects, "suspects")
    # Ranges that agree hold the same records on both sides, so equal ones are counted in the others alone.
    equal = Window.partitionBy("file", "digest").orderBy("offset")
    left, right = (r.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES))
                   .join(suspects, ["file", "range"], "left_semi").withColumn("copy", F.row_number().over(equal))
                   for r in (first, second))
    record = ["file", "digest", "copy"]
    only = [x.join(y.select(record), record, "left_anti").withColumn("replica", F.lit(name))
            for x, y, name in ((left, right, "first"), (right, left, "second"))]
    return only[0].unionByName(only[1]).select("file", "replica", "offset", "length", "digest", "uri")
