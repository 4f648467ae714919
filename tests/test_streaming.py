"""Streaming aggregates equal the batch results, across a stop and a restart."""

from __future__ import annotations

import os
import uuid

from builders import ORDER_DDL, order_row, product_row
from oracle import same_rows
from tillroll.operators import daytype, products
from tillroll.sources.conform import conform_orders
from tillroll.streaming import orders as streams

# Two arrival waves; the second holds lines for days already seen (late
# lines), a repeated line, a malformed date and a null quantity.
WAVE_1 = [order_row("P1", "2021-10-02", 2, 10.0), order_row("P2", "2021-10-04", 1, 5.0),
          order_row("P1", "2022-01-03", 3, 7.5)]
WAVE_2 = [order_row("P1", "2021-10-02", 2, 10.0), order_row("P1", "2021-10-02 08:00:00", 4, 2.25),
          order_row("P3", "2021-10-xx", 9, 1.0), order_row("P2", "2022-01-09", None, None),
          order_row("PX", "2021-12-31", 5, 3.0)]
PRODUCTS = [product_row("P1", "Mug"), product_row("P2", "Lamp")]


def _run(spark, scratch, start):
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    src, ckpt = os.path.join(base, "arriving"), os.path.join(base, "ckpt")
    for wave in (WAVE_1, WAVE_2, []):
        if wave:
            spark.createDataFrame(wave, ORDER_DDL).repartition(2) \
                .write.mode("append").parquet(src)
        query = start(streams.order_stream(spark, src, max_files_per_trigger=1), ckpt, base)
        query.awaitTermination()
    return base


def _batch(spark):
    return spark.createDataFrame(WAVE_1 + WAVE_2, ORDER_DDL)


def test_daily_totals_stream_matches_batch(spark, scratch):
    table = f"daily_live_{uuid.uuid4().hex[:8]}"
    _run(spark, scratch, lambda lines, ckpt, base: streams.keep_snapshot(
        streams.daily_totals_stream(lines), table, ckpt))
    got = [tuple(r) for r in spark.table(table).select("order_day", "lines", "daily_total")
           .collect()]
    want = [tuple(r) for r in daytype.daily_totals(_batch(spark), None)
            .select("order_day", "lines", "daily_total").collect()]
    assert same_rows(got, want)


def test_yoy_stream_matches_batch(spark, scratch):
    def start(lines, ckpt, base):
        return streams.keep_change_log(streams.sku_units_stream(lines, 2021, 2022),
                                       os.path.join(base, "log"), ckpt, snapshot_every=2)

    base = _run(spark, scratch, start)
    prods = spark.createDataFrame(PRODUCTS, "product_id string, sku_name string, "
                                  "original_price string, discounted_price string, category string")
    state = streams.latest_rows(spark, os.path.join(base, "log"), "sku_id")
    got = [tuple(r) for r in streams.yoy_from_sku_state(state, prods, 2021, 2022).collect()]
    named = products.attach_names(products.sku_year_units(_batch(spark), [2021, 2022]), prods)
    want = [tuple(r) for r in products.yoy(named, 2021, 2022).collect()]
    assert same_rows(got, want)
    assert (None, 0, 0, 0) in got


def test_yoy_table_stays_right_when_a_batch_is_replayed(spark, scratch):
    table, prods = f"yoy_live_{uuid.uuid4().hex[:8]}", spark.createDataFrame(
        PRODUCTS, "product_id string, sku_name string, original_price string, discounted_price string, category string")

    def start(lines, ckpt, base):
        return streams.keep_yoy_table(lines, prods, table, os.path.join(base, "log"), ckpt, 2021, 2022)

    base = _run(spark, scratch, start)
    commits = os.path.join(base, "ckpt", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # the last batch was written but not committed
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    start(streams.order_stream(spark, os.path.join(base, "arriving"), 1), os.path.join(base, "ckpt"), base).awaitTermination()
    want = products.yoy(products.attach_names(products.sku_year_units(_batch(spark), [2021, 2022]), prods), 2021, 2022)
    assert same_rows([tuple(r) for r in spark.table(table).collect()], [tuple(r) for r in want.collect()])


def test_stream_load_lands_every_line_once(spark, scratch):
    holder = {}

    def start(lines, ckpt, base):
        holder.setdefault("table", f"lines_live_{uuid.uuid4().hex[:8]}")
        return streams.load_orders(lines, holder["table"], ckpt)

    _run(spark, scratch, start)
    got = [tuple(r) for r in spark.table(holder["table"]).collect()]
    want = [tuple(r) for r in conform_orders(_batch(spark)).collect()]
    assert same_rows(got, want)


def test_snapshots_bound_the_change_log_reads(spark, scratch):
    # One file per batch and a snapshot every two batches: the current
    # values must not depend on where snapshots fall.
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    src, log = os.path.join(base, "arriving"), os.path.join(base, "log")
    for i, wave in enumerate((WAVE_1, WAVE_2, WAVE_1)):
        spark.createDataFrame(wave, ORDER_DDL).coalesce(1).write.mode("append").parquet(src)
        q = streams.keep_change_log(
            streams.sku_units_stream(streams.order_stream(spark, src, 1), 2021, 2022),
            log, os.path.join(base, "ckpt"), snapshot_every=2)
        q.awaitTermination()
    assert os.path.isdir(os.path.join(log, "snapshots", "upto=1"))
    got = [tuple(r) for r in streams.latest_rows(spark, log, "sku_id").collect()]
    batch = spark.createDataFrame(WAVE_1 + WAVE_2 + WAVE_1, ORDER_DDL)
    counted = products.sku_year_units(batch, [2021, 2022])
    want = {}
    for r in counted.collect():
        entry = want.setdefault(r.sku_id, [None, None, 0, 0])
        entry[0 if r.year == 2021 else 1] = r.units
        entry[2 if r.year == 2021 else 3] = r.lines
    assert sorted(got, key=str) == sorted(((k, *v) for k, v in want.items()), key=str)
