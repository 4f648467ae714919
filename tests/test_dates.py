"""Day and timestamp parsing of order date text, and period filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import order_row
from tillroll.functions.dates import Period, order_day, strict_order_ts
from tillroll.plans import scalars

# Date texts made up for the test; BAD ones are deliberately malformed.
GOOD = ["2021-10-05", "2021-10-02 23:30:00", "2020-02-29", None]
BAD = ["2021-10-xx", "2021/10/05", "05-10-2021", "2021-1-5", "2021-11-31", " 2021-10-05",
       "2021-10", "0000-00-00", "0000-01-01", "2021-02-29", "+2021-10-05", "2021-10-05T10:00:00"]


def test_lenient_day(spark):
    df = spark.createDataFrame([(t,) for t in GOOD + BAD], "t string")
    got = dict((r.t, r.d) for r in df.select("t", order_day("t").alias("d")).collect())
    assert got["2021-10-05"] == dt.date(2021, 10, 5)
    assert got["2021-10-02 23:30:00"] == dt.date(2021, 10, 2)
    assert got["2020-02-29"] == dt.date(2020, 2, 29)
    assert got["2021-10-05T10:00:00"] == dt.date(2021, 10, 5)
    for t in BAD[:-1]:
        assert got[t] is None, t


def test_strict_timestamp_on_well_formed_text(spark, make_tables):
    folder = make_tables([order_row("P1", t, 1, 1.0) for t in GOOD])
    got = dict((r.order_date, r.order_ts) for r in
               scalars.timestamp_from_text(spark, folder).collect())
    assert got == {"2021-10-05": dt.datetime(2021, 10, 5),
                   "2021-10-02 23:30:00": dt.datetime(2021, 10, 2, 23, 30),
                   "2020-02-29": dt.datetime(2020, 2, 29), None: None}


@pytest.mark.parametrize("bad", ["2021-10-xx", "2021-11-31", " 2021-10-05", "2021-10-05T10:00:00",
                                 "2021-10-05 25:00:00"])
def test_strict_timestamp_fails_on_any_malformed_text(spark, bad):
    df = spark.createDataFrame([("2021-10-05",), (bad,)], "t string")
    with pytest.raises(Exception, match="malformed order_date"):
        df.select(strict_order_ts("t")).collect()


def test_period_merges_consecutive_months():
    p = Period.months(2021, [12, 10, 11, 3])
    assert p.ranges == ((dt.date(2021, 3, 1), dt.date(2021, 4, 1)),
                        (dt.date(2021, 10, 1), dt.date(2022, 1, 1)))
    assert Period.years([2021, 2022]).ranges == ((dt.date(2021, 1, 1), dt.date(2023, 1, 1)),)
    with pytest.raises(ValueError):
        Period.months(2021, [13])


def test_text_prefilter_agrees_with_the_parsed_day(spark):
    # Every text whose parsed day is in the period passes the string range,
    # and every text passing it whose day parses is in the period.
    texts = [f"2021-{m:02d}-{d:02d}{s}" for m in (9, 10, 12) for d in (1, 15, 30)
             for s in ("", " 12:00:00")] + ["2022-01-01", "2021-10", "2021-12-31x", "2021-1-05"]
    p = Period.months(2021, [10, 11, 12])
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", p.text_prefilter("t").alias("pre"), p.contains(order_day("t")).alias("exact"),
        order_day("t").isNotNull().alias("parses"))
    for r in df.collect():
        assert bool(r.exact) == (bool(r.pre) and r.parses), r.t
    assert df.where(F.col("exact")).count() == 13


def test_lenient_day_against_a_plain_python_rule(spark):
    """Brute force over generated texts: the rule written out in Python."""
    import random
    import re

    rng = random.Random(11)
    alphabet = "0123456789-- :x/"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 19))) for _ in range(3000)]
    texts += [f"{y:04d}-{m:02d}-{d:02d}{tail}" for y in (0, 1, 1999, 2020, 2021, 9999)
              for m in (0, 1, 2, 12, 13) for d in (0, 1, 28, 29, 30, 31, 32) for tail in ("", " x")]

    def expected(t):
        head = t[:10]
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
            return None
        try:
            return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", order_day("t").alias("d")).collect()}
    assert all(got[i] == expected(t) for i, t in enumerate(texts))


def test_timestamps_do_not_shift_in_any_time_zone(spark):
    from tillroll.functions.dates import wall_clock

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # A time that New York skips when its clocks go forward.
        rows = spark.createDataFrame([("2021-03-14 02:30:00",), ("2021-02-30",), ("2021-1-5",)], "t string")
        assert [r[0] for r in rows.select(wall_clock("t").cast("string")).collect()] == [
            "2021-03-14 02:30:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_malformed_text_fails_a_count_too(spark, make_tables):
    import pytest

    from builders import ORDER_DDL

    width = len(ORDER_DDL.split(","))
    row = ["OD1", "CU1", "2021-01", *[None] * (width - 3)]
    with pytest.raises(Exception, match="malformed"):
        scalars.timestamp_from_text(spark, make_tables([tuple(row)])).count()
