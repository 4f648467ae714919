"""Calendar expressions over the order date text.

Order dates arrive as text, usually ``YYYY-MM-DD`` and sometimes with a
time after it, plus a small share of malformed values. The lenient parse
(:func:`order_day`) reads the first ten characters and yields null for
anything that is not a real date in exactly that form; the strict parse
(:func:`strict_order_ts`) fails the job instead.

A :class:`Period` is a set of half-open day ranges. Besides the exact test
on the parsed day it offers a *text* pre-filter: a plain string range on
the raw column that every matching row satisfies. Parquet can prune row
groups with it, which a test on a parsed value cannot do.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact day form; year 0000 is no calendar date (years run from 0001).
DAY_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

WEEKEND = "Weekend"
WEEKDAY = "Weekday"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_day(text: Column | str) -> Column:
    """Calendar day written in the first ten characters, else null.

    ``2021-10-02 23:30:00`` gives 2021-10-02; ``2021-1-5``, ``2021-11-31``,
    `` 2021-10-05`` and ``0000-00-00`` give null. No time zone applies.
    """
    head = F.substring(_col(text), 1, 10)
    # The shape test pins the exact form (fixed-width digits, no sign, no
    # spaces); the cast then only has to reject impossible dates, and it is
    # far cheaper than a pattern-driven formatter.
    return F.when(head.rlike(DAY_TEXT), head.try_cast("date"))


def wall_clock(text: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a timestamp without zone, null for other text."""
    c = _col(text)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def strict_order_ts(text: Column | str) -> Column:
    """Timestamp from ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``; other text fails.

    Null stays null. Any other value raises an error when the row is
    evaluated, so a query over malformed data returns no rows at all.
    """
    c = _col(text)
    parsed = wall_clock(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit("malformed order_date: "), c)))
            .cast("timestamp_ntz"))


def day_type(day: Column | str) -> Column:
    """``Weekend`` for Saturday and Sunday, ``Weekday`` otherwise (null for null)."""
    d = _col(day)
    return F.when(d.isNull(), F.lit(None)) \
        .when(F.dayofweek(d).isin(1, 7), F.lit(WEEKEND)).otherwise(F.lit(WEEKDAY))


def day_of_week(day: Column | str) -> Column:
    """0 for Sunday, 1 for Monday, ... 6 for Saturday."""
    return F.dayofweek(_col(day)) - 1


def month_name(day: Column | str) -> Column:
    """Full English month name, e.g. ``October``."""
    return F.date_format(_col(day), "MMMM")


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name, e.g. ``Saturday``."""
    return F.date_format(_col(day), "EEEE")


@dataclass(frozen=True)
class Period:
    """A union of half-open day ranges ``[start, end)``."""

    ranges: tuple[tuple[dt.date, dt.date], ...]

    @staticmethod
    def months(year: int, months: list[int] | tuple[int, ...]) -> "Period":
        """The listed months of one year; runs of consecutive months merge."""
        ranges: list[tuple[dt.date, dt.date]] = []
        for m in sorted(set(months)):
            if not 1 <= m <= 12:
                raise ValueError(f"month out of range: {m}")
            start = dt.date(year, m, 1)
            end = dt.date(year + 1, 1, 1) if m == 12 else dt.date(year, m + 1, 1)
            if ranges and ranges[-1][1] == start:
                ranges[-1] = (ranges[-1][0], end)
            else:
                ranges.append((start, end))
        return Period(tuple(ranges))

    @staticmethod
    def year(year: int) -> "Period":
        return Period(((dt.date(year, 1, 1), dt.date(year + 1, 1, 1)),))

    @staticmethod
    def years(years: list[int] | tuple[int, ...]) -> "Period":
        return Period.months_of_years({y: range(1, 13) for y in years})

    @staticmethod
    def months_of_years(spec: dict[int, object]) -> "Period":
        ranges: list[tuple[dt.date, dt.date]] = []
        for y in sorted(spec):
            for r in Period.months(y, list(spec[y])).ranges:
                if ranges and ranges[-1][1] == r[0]:
                    ranges[-1] = (ranges[-1][0], r[1])
                else:
                    ranges.append(r)
        return Period(tuple(ranges))

    def contains(self, day: Column | str) -> Column:
        """Exact test on a parsed day (false or null outside)."""
        d = _col(day)
        tests = [(d >= F.lit(s)) & (d < F.lit(e)) for s, e in self.ranges]
        out = tests[0]
        for t in tests[1:]:
            out = out | t
        return out

    def text_prefilter(self, text: Column | str) -> Column:
        """Condition on the raw date text, pushed down to Parquet.

        A valid text starts with the day itself in fixed-width digits, so
        its string order is its calendar order: a row whose parsed day lies
        in ``[s, e)`` has ``s <= text < e`` as strings, and conversely a row
        passing this test whose text parses has its day in the period. The
        exact period test is therefore this filter plus "the day parses".
        """
        t = _col(text)
        tests = [(t >= F.lit(s.isoformat())) & (t < F.lit(e.isoformat())) for s, e in self.ranges]
        out = tests[0]
        for x in tests[1:]:
            out = out | x
        return out

    def month_numbers(self) -> list[tuple[int, int]]:
        """(year, month) pairs covered by the period."""
        out = []
        for s, e in self.ranges:
            y, m = s.year, s.month
            while dt.date(y, m, 1) < e:
                out.append((y, m))
                y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out


def english_month(m: int) -> str:
    """English name of month number ``m`` (1 = January)."""
    return calendar.month_name[m]
