"""Documents whose sets of word n-grams overlap, by a tree over count vectors.

The n-grams of a document are hashed into groups, and its counts per group
make it a point. Two sets share at most the sum of the lesser counts, so a
tree of boxes around points, each with its highest counts, rules out whole
branches for a document. What is left is compared on the full sets.

One tree over a large corpus would rule out little, as long texts spread evenly
over all groups. Documents therefore meet by their rarest n-grams first: two
sets alike by 80% share one among the rarest 20% of each. How common an n-gram
is comes from counts of all texts in a million cells. They only set an order,
in which passages that many documents share come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bytetext import LOWER_VALUES, Hasher, blocks, mixed, text_bytes
from tillroll.llm.components import smallest_reachable
from tillroll.llm.neardup import confirmed, shingle_sets
from tillroll.llm.storage import written

GROUPS = 256
CELL_BITS, PART_BITS = 20, 10  # the cells of n-gram counts, summed in parts of 2**10
FAN = 16  # children of a node
BLOCK = 1024  # documents of a bucket that a task puts into a tree, or looks up in one
AT_ONCE = 16  # documents looked up together


def document_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The n-gram sets of the texts in blocks, each with the number of its first text."""
    hasher = Hasher(LOWER_VALUES)
    data, offsets = text_bytes(column)
    for a, b in blocks(offsets):
        yield a, shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], words, hasher)


def cell_ranks(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """How common the n-grams of each cell are over all texts, as 0 to 255 on a logarithmic scale."""
    cells = 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for _, sets in document_sets(batch.column(0), words):
                at = np.concatenate(sets) >> np.uint64(64 - CELL_BITS)
                total += np.bincount(at.astype(np.int64), minlength=cells)
        if total.any():
            yield parts(range(cells >> PART_BITS), total.reshape(-1, 1 << PART_BITS))

    def parts(numbers: list | range, counts: np.ndarray | list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int64)
        yield parts(list(total), list(total.values()))

    summed = docs.select(text).mapInArrow(count, "part int, counts binary").repartition("part").mapInArrow(
        add, "part int, counts binary")
    ranks = np.zeros((cells >> PART_BITS, 1 << PART_BITS), np.uint8)
    ranked = summed.toArrow()  # 8 MB, whatever the corpus
    for part, counts in zip(ranked.column(0).to_pylist(), ranked.column(1).to_pylist(), strict=True):
        ranks[part] = np.minimum(4 * np.log2(1 + np.frombuffer(counts, np.int64)), 255)
    return ranks.ravel()


def rarest(values: np.ndarray, ranks: np.ndarray, percent: int) -> np.ndarray:
    """As many of the rarest n-grams as must include one of any set that is alike by ``percent`` %."""
    if not len(values):
        return values.view(np.int64)
    some = len(values) - -(-percent * len(values) // 100) + 1
    ordered = ranks[(values >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    ordered |= mixed(values) >> np.uint64(8)
    return np.partition(ordered, some - 1)[:some].view(np.int64)


def points(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """``id, n_shingles, set_a, set_b, counts, keys``: each document's point and its rarest n-grams.

    ``set_a, set_b`` name the whole set and are null for one without words.
    """
    ranks = cell_ranks(docs, text, words)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, sets in document_sets(batch.column(text), words):
                sizes = np.array([len(s) for s in sets], np.int64)
                keys = [rarest(s, ranks, percent) for s in sets]
                ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
                at = np.concatenate(sets) & np.uint64(GROUPS - 1)
                at += np.repeat(np.arange(len(sets), dtype=np.uint64) * np.uint64(GROUPS), sizes)
                counts = np.bincount(at.astype(np.int64), minlength=GROUPS * len(sets)).astype(np.int32)
                names = [pa.array([int(f(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets], pa.int64())
                         for f in (lambda s: s, mixed)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(doc_id).slice(a, len(sets)), pa.array(sizes), *names,
                     pa.array([c.tobytes() for c in counts.reshape(-1, GROUPS)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                    ["id", "n_shingles", "set_a", "set_b", "counts", "keys"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        locate, f"id {kind}, n_shingles long, set_a long, set_b long, counts binary, keys array<long>")


def may_link(one: np.ndarray, one_sizes: np.ndarray, two: np.ndarray, two_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the lesser counts, row by row, add up to the overlap that a link needs."""
    shared = np.minimum(one, two).sum(axis=1, dtype=np.int64)
    return (100 + percent) * shared >= percent * (one_sizes + two_sizes)


class CountTree:
    """Points in boxes, those in larger boxes; a box has its highest counts and its smallest set size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]
        while len(sizes) > FAN:
            starts = np.arange(0, len(sizes), FAN)
            counts, sizes = np.maximum.reduceat(counts, starts), np.minimum.reduceat(sizes, starts)
            self.levels.append((counts, sizes))

    def search(self, counts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row looked up and a point that may be linked."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for start in range(0, len(sizes), AT_ONCE):
            rows = np.arange(start, min(start + AT_ONCE, len(sizes)))
            top = len(self.levels[-1][1])
            left, right = np.repeat(rows, top), np.tile(np.arange(top), len(rows))
            for level, (highest, least) in enumerate(self.levels[::-1]):
                if level:
                    left, right = np.repeat(left, FAN), (right[:, None] * FAN + np.arange(FAN)).ravel()
                    left, right = left[right < len(least)], right[right < len(least)]
                near = may_link(counts[left], sizes[left], highest[right], least[right], percent)
                left, right = left[near], right[near]
            found.append((left, right))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def counts_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, GROUPS)


def pairs_in_cells(rows: DataFrame, percent: int) -> DataFrame:
    """``a, b`` that may be linked and are in different components, from rows ``key, low, high, side, id, label, ...``.

    A cell ``key, low, high`` holds a block of points, side 0, and one of documents to look up among them, side 1.
    """
    cell = ["key", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            at = np.stack([held.column(c).to_numpy() for c in cell])
            cuts = [0, *(np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield within(held.slice(a, b - a))
            held = held.slice(cuts[-1])
        if held is not None and held.num_rows:
            yield within(held)

    def within(rows: pa.RecordBatch) -> pa.RecordBatch:
        counts, sizes = counts_of(rows.column("counts")), rows.column("n_shingles").to_numpy()
        labels, side = rows.column("label").dictionary_encode().indices.to_numpy(), rows.column("side").to_numpy()
        own, others = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        own = own[np.lexsort((sizes[own], labels[own]))]  # near copies side by side make tight boxes
        left, right = others[:0], own[:0]
        if len(own) and len(others):
            left, right = CountTree(counts[own], sizes[own]).search(counts[others], sizes[others], percent)
            left, right = others[left], own[right]
        apart = labels[left] != labels[right]
        ids = rows.column("id")
        return pa.RecordBatch.from_arrays([ids.take(pa.array(x[apart])) for x in (left, right)], ["one", "two"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(search, f"one {kind}, two {kind}")
            .select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).distinct())


def pairs_possible(pairs: DataFrame, located: DataFrame, percent: int) -> DataFrame:
    """Those of the ``a, b`` pairs whose points leave room for a link."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (counts_of(batch.column(f"counts_{s}")) for s in "ab")
            near = may_link(one, batch.column("n_a").to_numpy(), two, batch.column("n_b").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    kind = pairs.schema["a"].dataType.simpleString()
    for side in "ab":
        pairs = pairs.join(located.select(
            F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("counts").alias(f"counts_{side}")), side)
    return pairs.mapInArrow(check, f"a {kind}, b {kind}")


def cells(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Which blocks of which buckets are still to be compared, as ``key, low, high, side, id, label``.

    Members in the component of a bucket's first member need no comparison with each other, only with the
    rest, and the rest with itself; each of the two is dealt into blocks.
    """
    here = buckets.join(labels, "id", "left").select("key", "id", F.coalesce("label", "id").alias("label"))
    here = here.join(here.groupBy("key").agg(F.min_by("label", "id").alias("main")), "key")
    main = F.col("label") == F.col("main")
    blocks_of = lambda condition: F.ceil(F.count_if(condition) / BLOCK)
    sizes = here.groupBy("key").agg(blocks_of(main).alias("mains"), blocks_of(~main).alias("others")).where("others > 0")
    here = here.join(sizes, "key").withColumn("is_main", main).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.when(F.col("is_main"), F.col("mains")).otherwise(F.col("others"))))
    every = lambda first, last: F.explode(F.sequence(first, last))
    main_rows, rest = here.where("is_main"), here.where("not is_main")

    def dealt(rows: DataFrame, low: Column, high: Column, side: int) -> DataFrame:
        return rows.select("key", low.alias("low"), high.alias("high"), F.lit(side).alias("side"), "id", "label")

    own, others = F.col("own"), every(F.lit(0).cast("long"), F.col("others") - 1)
    return (dealt(main_rows, -own - 1, others, 0)
            .unionByName(dealt(rest, every(-F.col("mains"), F.lit(-1).cast("long")), own, 1))
            .unionByName(dealt(rest, own, others, 0).where("low <= high"))
            .unionByName(dealt(rest, others, own, 1).where("low <= high")))


def overlapping_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-grams have a Jaccard similarity of ``percent`` % or more.

    Returns, for every document, ``doc_id, n_shingles, component_id``: the
    size of its set and the smallest id that links reach, its own included.
    White space and the case of A-Z don't count. A document with fewer words
    is one n-gram; one without words is linked with nothing. Rows that repeat
    an id share a component. A row with a null id joins nothing together; it
    gets the component of a document with an equal set, or else null.

    No link is missed. Equal sets are looked at once. Documents that share a
    rare n-gram are compared with the first and the last of them, which joins
    most copies; a tree then finds links between those still apart.
    """
    located = written(points(docs, doc_id, text, words, percent), "points")
    classes = written(
        located.where("set_a is not null and id is not null").groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "n_shingles", "counts", "keys")).alias("first")).select("set_a", "set_b", "first.*"),
        "distinct-points")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null")
    bucket = Window.partitionBy("key")
    buckets = written(
        classes.select("id", F.explode("keys").alias("key"))
        .select("key", "id", F.min("id").over(bucket).alias("first"), F.max("id").over(bucket).alias("last"),
                F.count("*").over(bucket).alias("n")).where("first <> last"), "rare-buckets")
    ends = (buckets.select("id", F.explode(F.array("first", "last")).alias("end")).where("id <> end")
            .select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct())
    links = written(confirmed(pairs_possible(ends, classes, percent), texts, words, percent), "links")
    labels = smallest_reachable(links)

    rest = cells(buckets.where("n > 3").select("key", "id"), labels)
    pairs = written(pairs_in_cells(rest.join(classes.select("id", "n_shingles", "counts"), "id"), percent), "pairs")
    labels = smallest_reachable(links.unionByName(confirmed(pairs, texts, words, percent)))

    known = classes.select("set_a", "set_b", "id").join(labels, "id", "left").select(
        "set_a", "set_b", F.coalesce("label", "id").alias("component_id"))
    return (located.select("id", "n_shingles", "set_a", "set_b").join(known, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
