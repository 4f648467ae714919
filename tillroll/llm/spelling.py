"""Spelling variants: frequent words that differ by one letter from a more frequent one.

Two words one edit apart have nearly the same letters: the squared distance
of their letter counts is 1 if a letter was inserted or deleted and at most 2
if one was replaced. A matrix product gives these distances for two blocks of
words at once, and only pairs that pass are compared letter by letter.

Blocks hold words with equal counts in five groups of letters, hence also of
equal length. One edit changes these counts by one in a group or two, so a
block meets only its few neighbours. Blocks grow with the vocabulary, and
large ones are dealt to several tasks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import written

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
GROUPS = 5
GROUP_BITS = 12
COLUMNS = 32  # of the letter counts; letters that share one only let more pairs pass
BLOCK = 4096  # words of a block that one task holds
AT_ONCE = 1024  # words compared with a block in one product
HELD_WORDS = 1_000_000  # distinct words a task counts before it passes them on
COMPARED_LETTERS = 1 << 22


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, A to Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    found.update(LETTERS.findall(lower_ascii(value.as_py())))
                if len(found) >= HELD_WORDS:
                    yield out()
                    found = Counter()
        yield out()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def column_counts(codes: np.ndarray, columns: int) -> np.ndarray:
    """How many letters of each row fall into each column, by code point modulo ``columns``."""
    at = codes % columns + np.arange(len(codes), dtype=np.uint32)[:, None] * np.uint32(columns)
    return np.bincount(at.ravel(), minlength=len(codes) * columns).reshape(len(codes), columns)


def block_names(groups: np.ndarray) -> np.ndarray:
    """One number for each row of group counts."""
    shifts = np.arange(GROUPS, dtype=np.int64) * GROUP_BITS
    return ((groups & (2**GROUP_BITS - 1)) << shifts).sum(axis=1)


def placed(words: DataFrame) -> DataFrame:
    """``word, n, block, visits``: each word's block and those that may hold words one edit away.

    Of two neighbouring blocks only one visits the other.
    """
    steps = [np.eye(GROUPS, dtype=np.int64)[g] * -1 for g in range(GROUPS)]
    steps += [steps[a] - steps[b] for a, b in combinations(range(GROUPS), 2)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = np.array([column_counts(letter_codes([w]), GROUPS)[0] for w in batch.column(0).to_pylist()],
                              np.int64).reshape(-1, GROUPS)
            visits = np.stack([block_names(groups + step) for step in steps], axis=1)
            ends = np.arange(0, visits.size + 1, len(steps), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(block_names(groups)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(visits.ravel()))], ["word", "n", "block", "visits"])

    return words.select("word", "n").mapInArrow(place, "word string, n long, block long, visits array<long>")


def one_edit_apart(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether row by row one letter was replaced, inserted or deleted; all rows of a side have equal length."""
    if one.shape[1] == two.shape[1]:
        return (one != two).sum(axis=1) == 1
    if one.shape[1] > two.shape[1]:
        one, two = two, one
    length = one.shape[1]
    if two.shape[1] != length + 1:
        return np.zeros(len(one), bool)
    before = np.concatenate([one != two[:, :-1], np.ones((len(one), 1), bool)], axis=1).argmax(axis=1)
    after = np.concatenate([(one != two[:, 1:])[:, ::-1], np.ones((len(one), 1), bool)], axis=1).argmax(axis=1)
    return before + after >= length


def near_in_blocks(rows: DataFrame) -> DataFrame:
    """``word, near, near_n`` for words one edit apart, both ways round.

    ``rows`` holds ``block, part, side, word, n``: side 0 for the block's own
    words, 1 for the same words as visitors, 2 for visitors from other blocks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, own = None, []  # the block at hand and its words
        for batch in batches:
            where = np.stack([batch.column(c).to_numpy() for c in ("block", "part", "side")])
            cuts = [0, *(np.flatnonzero((where[:, 1:] != where[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                block, side = tuple(where[:2, a]), where[2, a]
                if block != at:
                    at, own = block, []
                some = list(zip(batch.column("word").slice(a, b - a).to_pylist(),
                                batch.column("n").slice(a, b - a).to_pylist(), strict=True))
                if side == 0:
                    own, prepared = own + some, None
                elif own:
                    prepared = prepared or measured([w for w, _ in own])
                    yield from near(own, prepared, some, side)

    def measured(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = letter_codes(words)
        counts = column_counts(codes, COLUMNS).astype(np.float32 if codes.shape[1] < 1000 else np.float64)
        return codes, counts, (counts * counts).sum(axis=1)

    def near(own: list, prepared: tuple, visitors: list, side: int) -> Iterator[pa.RecordBatch]:
        visitors = sorted(visitors, key=lambda v: len(v[0]))
        codes, counts, squares = prepared
        start = 0
        while start < len(visitors):
            length = len(visitors[start][0])
            some = [v for v in visitors[start:start + AT_ONCE] if len(v[0]) == length]
            start += len(some)
            if abs(length - codes.shape[1]) > 1:
                continue
            their_codes, their_counts, their_squares = measured([w for w, _ in some])
            apart = their_squares[:, None] + squares[None, :] - 2 * (their_counts @ counts.T)
            left, right = np.nonzero(apart <= 2)
            step = max(COMPARED_LETTERS // length, 1)
            kept = [one_edit_apart(their_codes[left[k:k + step]], codes[right[k:k + step]])
                    for k in range(0, len(left), step)]
            kept = np.concatenate(kept) if kept else np.zeros(0, bool)
            pairs = [(some[i], own[j]) for i, j in zip(left[kept], right[kept], strict=True)]
            if side == 2:
                pairs += [(two, one) for one, two in pairs]
            yield pa.RecordBatch.from_arrays(
                [pa.array([one[0] for one, _ in pairs], pa.string()), pa.array([two[0] for _, two in pairs], pa.string()),
                 pa.array([two[1] for _, two in pairs], pa.int64())], ["word", "near", "near_n"])

    keys = ["block", "part"]
    return (rows.repartition(*keys).sortWithinPartitions(*keys, "side")
            .mapInArrow(compare, "word string, near string, near_n long"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for each two of the distinct words ``word, n`` that are one edit apart, both ways round."""
    words = written(placed(words), "placed-words")
    parts = words.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    own = words.join(parts, "block").select(
        "block", F.pmod(F.xxhash64("word"), "parts").alias("part"), F.lit(0).alias("side"), "word", "n")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    same = words.join(parts, "block").select("block", every_part, F.lit(1).alias("side"), "word", "n")
    others = (words.select(F.explode("visits").alias("block"), "word", "n").join(parts, "block")
              .select("block", every_part, F.lit(2).alias("side"), "word", "n"))
    return near_in_blocks(own.unionByName(same).unionByName(others))


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3,
                      times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of all texts.

    Words are runs of Latin letters, A to Z in lower case, with at least
    ``least_letters`` letters and ``least_count`` occurrences ``n``; repeated
    rows count each time, null texts hold none. ``n_near`` other words are one
    inserted, deleted or replaced letter away. The most frequent of these (the
    first in code-point order among equals) is the word's ``form`` if it is at
    least ``times`` (2 or more) as frequent. Following forms to the end leads to ``root``.
    """
    words = written(word_counts(docs, text).where(
        (F.col("n") >= least_count) & (F.char_length("word") >= least_letters)), "frequent-words")
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    held = -F.col("best.n") >= times * F.col("n")
    forms = written(words.join(best, "word", "left").select(
        "word", F.when(held, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(held, -F.col("best.n")).alias("form_n")), "forms")

    # Each step to a form multiplies the count, which bounds the number of steps; each turn doubles those taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = int(math.log(most, times)) + 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
