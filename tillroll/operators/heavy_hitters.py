"""Approximate best sellers: a mergeable weighted heavy-hitter summary.

Each task folds its rows into a Misra-Gries summary of at most
``capacity`` counters per group (here: per year): after each batch the
counters are summed per key, and when more than ``capacity`` keys are
held, the (capacity+1)-th largest value is subtracted from all of them
and only the ``capacity`` largest are kept. Spark then merges the task
summaries with an ordinary sum per key.

Guarantee: a key's estimate is never above its true weight and at most
T / (capacity + 1) below it, T being the group's total weight, whatever
the partitioning. With capacity = ceil(1/eps) every estimate is within
eps * T; the k keys with the largest estimates then include every key
whose true weight exceeds the k-th true weight by more than eps * T, and
none whose true weight falls short of it by more than eps * T.

The per-task work is vectorised pandas over Arrow batches; the shuffle
carries at most ``capacity`` rows per group and task, however many
distinct keys and rows the data holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summariser(group: str, key: str, weight: str, capacity: int):
    """The per-task function; everything it needs is defined inside it.

    Being a closure, it is shipped to the executors by value, so workers
    need pandas but not this package.
    """
    def prune(summary: pd.DataFrame) -> pd.DataFrame:
        # Misra-Gries reduction per group: keep the `capacity` largest
        # counters, each lowered by the next largest one.
        parts = []
        for _, part in summary.groupby(group, sort=False, dropna=False):
            if len(part) > capacity:
                part = part.sort_values("weight", ascending=False, kind="stable")
                cut = part["weight"].iloc[capacity]
                part = part.iloc[:capacity].copy()
                part["weight"] = part["weight"] - cut
            parts.append(part)
        return pd.concat(parts, ignore_index=True) if parts else summary

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            w = pd.to_numeric(pdf[weight], errors="coerce")
            part = pd.DataFrame({group: pdf[group], key: pdf[key],
                                 "weight": w.fillna(0).astype("int64"),
                                 "weighed": w.notna().astype("int64")})
            if acc is not None:
                part = pd.concat([acc, part], ignore_index=True)
            acc = (part.groupby([group, key], dropna=False, sort=False, as_index=False)
                   [["weight", "weighed"]].sum())
            acc = prune(acc)
        if acc is not None and len(acc):
            yield acc

    return run


def approx_top(rows: DataFrame, group: str, key: str, weight: str, k: int,
               epsilon: float) -> DataFrame:
    """The ``k`` keys of largest estimated weight per group, with 1-based rank.

    Columns: group, rank, key, weight (the estimate; null when every weight
    of the key was null and nothing else was counted for it).
    """
    capacity = max(k, math.ceil(1.0 / epsilon))
    schema = T.StructType([
        rows.schema[group], rows.schema[key],
        T.StructField("weight", T.LongType(), True),
        T.StructField("weighed", T.LongType(), True),
    ])
    summaries = rows.select(group, key, weight).mapInPandas(
        _summariser(group, key, weight, capacity), schema)
    merged = summaries.groupBy(group, key).agg(F.sum("weight").alias("weight"),
                                               F.sum("weighed").alias("weighed"))
    estimate = F.when(F.col("weighed") > 0, F.col("weight"))
    w = Window.partitionBy(group).orderBy(estimate.desc_nulls_last(), F.col(key).asc_nulls_first())
    ranked = merged.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, "rank", key, estimate.alias("weight"))
