"""Keep order aggregates current while order lines arrive, surviving restarts.

Order lines are read from a folder as files land in it, in any order. The
jobs use Structured Streaming's own state and checkpoint, so a stop and a
restart with the same checkpoint folder resume exactly where the last
committed micro-batch ended: no line is lost or counted twice.

* Per-day and per-month totals: a stateful aggregate in ``complete`` mode.
  Its keys are calendar days or months, so the state stays small without
  a watermark, and a late line still updates its own day or month. Each
  micro-batch replaces the result table with the full current totals; a
  replayed batch writes the same totals again.
* Per-product yearly units: a stateful aggregate keyed by product id in
  ``update`` mode. Each batch's changed rows are written to a folder named
  after the batch id (a replay overwrites its own folder), and the current
  table is the latest row per product. Names are attached when reading,
  so the fixed product table never enters the stream and a hot product is
  one state row.
* Continuous load: the file sink, whose own commit log makes every batch
  land exactly once in the typed order table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import Period
from tillroll.operators import products as pr_ops
from tillroll.operators.orders import DAY, keep_period, money, with_day
from tillroll.schemas import RAW_ORDER_SCHEMA
from tillroll.sources.conform import conform_orders
from tillroll.sources.tables import overwrite_table, qualified


def order_stream(spark: SparkSession, source_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines of the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def daily_totals_stream(lines: DataFrame, measure: str = "before_discount") -> DataFrame:
    """Streaming (order_day, lines, daily_total) over lines with a valid day."""
    days = with_day(lines.select("order_date", measure)).where(F.col(DAY).isNotNull())
    return days.groupBy(DAY).agg(F.count(F.lit(1)).alias("lines"),
                                 F.sum(money(measure)).alias("daily_total"))


def monthly_units_stream(lines: DataFrame) -> DataFrame:
    """Streaming (year, month, lines, qty_ordered) over lines with a valid day."""
    days = with_day(lines.select("order_date", "qty_ordered")).where(F.col(DAY).isNotNull())
    return (days.groupBy(F.year(DAY).alias("year"), F.month(DAY).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("qty_ordered"), F.lit(0)).cast("bigint").alias("qty_ordered")))


def sku_units_stream(lines: DataFrame, base: int, current: int) -> DataFrame:
    """Streaming per-product units of two years: (sku_id, units_base, units_current, lines)."""
    counted = with_day(keep_period(lines, Period.years([base, current]))
                       .select("order_date", "sku_id", "qty_ordered"))
    year = F.year(DAY)
    return counted.groupBy("sku_id").agg(
        F.sum(F.when(year == base, F.col("qty_ordered"))).alias("units_base"),
        F.sum(F.when(year == current, F.col("qty_ordered"))).alias("units_current"),
        F.sum(F.when(year == base, F.lit(1)).otherwise(F.lit(0))).alias("lines_base"),
        F.sum(F.when(year == current, F.lit(1)).otherwise(F.lit(0))).alias("lines_current"),
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def keep_snapshot(aggregate: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, replacing ``table`` every batch.

    Each batch's totals are written aside and swapped in, so readers of the
    table never see it half written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, table, swap=True)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


SNAPSHOT_EVERY = 50


def keep_change_log(aggregate: DataFrame, log_dir: str, checkpoint: str,
                    available_now: bool = True, key: str = "sku_id",
                    snapshot_every: int = SNAPSHOT_EVERY,
                    publish: Callable[[DataFrame], object] | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode, logging each batch's changed rows.

    Rows land in ``<log_dir>/changes/batch_id=<id>``; a replayed batch
    overwrites its own folder, so the log holds every committed batch
    exactly once. Every ``snapshot_every`` batches the current value of
    every key is also written to ``<log_dir>/snapshots/upto=<id>``, so
    readers never scan more than that many change folders. ``publish`` gets
    the current value of every key after each batch, for instance to replace a
    table; a replayed batch publishes the same values again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/changes/batch_id={batch_id}")
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            spark = batch.sparkSession
            current = latest_rows(spark, log_dir, key, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{log_dir}/snapshots/upto={batch_id}")
        if publish:
            publish(latest_rows(batch.sparkSession, log_dir, key, upto=batch_id))

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def _newest_snapshot(spark: SparkSession, log_dir: str, upto: int | None) -> int | None:
    """Batch id of the newest complete snapshot at or below ``upto`` (folder names only)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{log_dir}/snapshots")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if upto is None or i <= upto]
    return max(ids) if ids else None


def latest_rows(spark: SparkSession, log_dir: str, key: str,
                upto: int | None = None) -> DataFrame:
    """Current value per key: its row from the newest batch in the change log.

    Starts from the newest snapshot (if any) and reads only the change
    folders after it; ``upto`` limits the batches considered.
    """
    changes = spark.read.parquet(f"{log_dir}/changes")
    values = [c for c in changes.columns if c not in (key, "batch_id")]
    snap = _newest_snapshot(spark, log_dir, upto)
    if snap is not None:
        changes = changes.where(F.col("batch_id") > snap)
        base = spark.read.parquet(f"{log_dir}/snapshots/upto={snap}") \
            .select(key, *values, F.lit(snap).cast(changes.schema["batch_id"].dataType)
                    .alias("batch_id"))
        changes = base.unionByName(changes.select(key, *values, "batch_id"))
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def yoy_from_sku_state(sku_state: DataFrame, products: DataFrame,
                       base: int, current: int) -> DataFrame:
    """(sku_name, sales_<base>, sales_<current>, sales_difference) from per-product state."""
    rows = sku_state.select(
        "sku_id",
        F.explode(F.array(
            F.struct(F.lit(base).alias("year"), F.col("units_base").alias("units"),
                     F.col("lines_base").alias("lines")),
            F.struct(F.lit(current).alias("year"), F.col("units_current").alias("units"),
                     F.col("lines_current").alias("lines")))).alias("r"))
    per_year = rows.select("sku_id", "r.*").where(F.col("lines") > 0)
    return pr_ops.yoy(pr_ops.attach_names(per_year, products), base, current)


def keep_yoy_table(lines: DataFrame, products: DataFrame, table: str, log_dir: str, checkpoint: str,
                   base: int, current: int, available_now: bool = True) -> StreamingQuery:
    """Keep the catalog table ``table`` at the units per product name of two years and their change."""
    def publish(state: DataFrame) -> None:
        overwrite_table(yoy_from_sku_state(state, products, base, current), table, swap=True)

    return keep_change_log(sku_units_stream(lines, base, current), log_dir, checkpoint, available_now, publish=publish)


def load_orders(lines: DataFrame, table: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Append every arriving line, conformed to the typed order schema, to the catalog table ``table``.

    The table is created by the first run. The file sink commits each batch in
    a log of its own beside the table's files, so a restart neither loses nor
    repeats a batch; readers of the table see committed files only.
    """
    writer = (conform_orders(lines).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.toTable(qualified(lines.sparkSession, table))
