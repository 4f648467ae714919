"""Removing long strings that occur more than once in a corpus, byte for byte.

A suffix array of the whole corpus would sort every suffix of every text.
Only suffixes that share their first ``width`` bytes with another one matter
here, so they are sorted bucket by bucket, and most of them never:

* A sample of positions covers every window of ``width`` bytes: the place of
  the window's least fingerprint. As the choice depends on content alone, equal
  windows have their sample at the same place, which is what a difference
  cover gives by position, with fewer samples.
* Fingerprints that occur once in the corpus rule out all their windows.
* The stretches around the other samples are dealt out by fingerprint. In each
  bucket they are ordered once by what follows the sample and once by what
  precedes it, backwards. A suffix that starts before the sample is then
  settled by two ranks: that of the bytes up to the sample, and that of the
  sample's own suffix. No long comparison is made twice, and all are exact.

A window that occurs earlier in the same text is known to repeat without
this, and only its first occurrence goes on to a bucket. Fingerprints that very
many texts share would make a bucket too large for a task. Their windows go on
as 64-bit names instead, dealt out by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bytetext import Hasher, mixed, text_bytes
from tillroll.llm.storage import written

CROWD = 50_000  # texts with one fingerprint from which on its windows are named instead
FEW = 16  # stretches of a bucket that are compared pair by pair
COMPARED_BYTES = 1 << 24
NAMED, FINISHED = -1, -2  # in place of a sample's position
FINGERPRINTS = "key_a long, key_b long, fingerprint long, twice boolean"
STRETCHES = "key_a long, key_b long, bucket long, start long, sample long, bytes binary"
SPANS = "key_a long, key_b long, start long, stop long"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def print_width(width: int) -> int:
    """Bytes under a fingerprint: long ones are rarer, short ones need fewer samples to cover all windows."""
    return max(width // 4, 1)


def covering_sample(prints: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one sample: first window, one past the last, and the sample's place.

    A window's sample is its least fingerprint by the upper 32 bits, the first one among equals.
    """
    lower = np.uint64(2**32 - 1)
    least = sliding_least(prints & ~lower | np.arange(len(prints), dtype=np.uint64), width - print_width(width) + 1)
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    first = np.concatenate([[0], cuts])
    return first, np.concatenate([cuts, [len(least)]]), (least[first] & lower).astype(np.int64)


def repeated_here(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of a text occur in it more than once, and which have occurred earlier in it."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    several, earlier = np.zeros(len(names), bool), np.zeros(len(names), bool)
    earlier[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return several, earlier


def bounds(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], chosen.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def common_length(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many leading columns agree, row by row."""
    differs = one != two
    return np.where(differs.any(axis=1), differs.argmax(axis=1), one.shape[1])


class Stretches:
    """Strings of a few buckets with their samples below each other: what follows these, and what precedes them backwards."""

    def __init__(self, texts: list[bytes], samples: np.ndarray, width: int):
        self.texts, self.samples, self.width = texts, samples, width
        self.before, self.after = samples, np.array([len(t) for t in texts]) - samples
        self.back = np.zeros((len(texts), int(self.before.max(initial=0)) + 1), np.uint8)
        self.ahead = np.zeros((len(texts), int(self.after.max(initial=0)) + 1), np.uint8)
        for k, (text, at) in enumerate(zip(texts, samples, strict=True)):
            values = np.frombuffer(text, np.uint8)
            self.back[k, :at] = values[:at][::-1]
            self.ahead[k, :len(values) - at] = values[at:]

    def paired(self, one: np.ndarray, two: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row, start and stop of what each pair of rows has in common around the sample, if that is a window or more."""
        step = COMPARED_BYTES // (self.back.shape[1] + self.ahead.shape[1])
        for k in range(0, len(one), step):
            a, b = one[k:k + step], two[k:k + step]
            left = np.minimum(common_length(self.back[a], self.back[b]), np.minimum(self.before[a], self.before[b]))
            right = np.minimum(common_length(self.ahead[a], self.ahead[b]), np.minimum(self.after[a], self.after[b]))
            long = left + right >= self.width
            for row in (a[long], b[long]):
                yield row, self.samples[row] - left[long], self.samples[row] + right[long]

    def ranked(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for all rows of a large bucket, by ranks instead of pairs.

        Two windows that start ``k`` bytes before their samples are equal if
        these bytes are, and the rest of the window from the sample on.
        """
        ranks = []
        for matrix in (self.back[rows], self.ahead[rows]):
            order = np.argsort(np.ascontiguousarray(matrix).view(f"V{matrix.shape[1]}").ravel(), kind="stable")
            ranks.append((order, common_length(matrix[order[1:]], matrix[order[:-1]])))
        first, last = self.before[rows] - (self.before + self.after)[rows] + self.width, self.before[rows]
        repeated = np.zeros((len(rows), int(last.max()) + 2), np.int8)
        group = np.zeros((2, len(rows)), np.int64)
        for k in range(int(first.min()), int(last.max()) + 1):
            here = np.flatnonzero((first <= k) & (k <= last))
            for side, (order, common) in enumerate(ranks):
                group[side, order[1:]] = np.cumsum(common < (self.width - k if side else k))
                group[side, order[0]] = 0
            both = group[0, here] * len(rows) + group[1, here]
            order = np.argsort(both)
            same = np.flatnonzero(both[order][1:] == both[order][:-1])
            repeated[here[order[same]], k] = repeated[here[order[same + 1]], k] = 1
        edges = np.diff(repeated, axis=1, prepend=0)
        row, most = np.nonzero(edges < 0)  # one past the farthest start before the sample
        least = np.nonzero(edges > 0)[1]
        own = rows[row]
        return own, self.samples[own] - most + 1, self.samples[own] - least + self.width


def repeated_spans(docs: DataFrame, text: str, width: int) -> DataFrame:
    """``key_a, key_b, start, stop``: bytes covered by repeated windows, for each distinct text.

    The spans of a text may overlap. :func:`text_keys` gives a text's keys.
    """
    long_texts = docs.select(*text_keys(text), F.col(text).alias("text")).where(F.octet_length("text") >= width)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows, prints, twice = [], [], []
            for i in range(batch.num_rows):
                every = mixed(hasher.windows(data[offsets[i]:offsets[i + 1]], print_width(width)))
                distinct = np.unique(every[covering_sample(every, width)[2]])
                every.sort()
                rows.append(np.full(len(distinct), i))
                prints.append(distinct)
                twice.append(np.searchsorted(every, distinct, "right") - np.searchsorted(every, distinct) > 1)
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key_a").take(at), batch.column("key_b").take(at),
                     pa.array(np.concatenate(prints).view(np.int64)), pa.array(np.concatenate(twice))],
                    ["key_a", "key_b", "fingerprint", "twice"])

    sampled = written(long_texts.mapInArrow(sample, FINGERPRINTS), "fingerprints")
    repeated = (sampled.groupBy("fingerprint")
                .agg(F.min("key_a").alias("low"), F.max("key_a").alias("high"), F.max("twice").alias("twice"),
                     F.count("*").alias("n"))
                .where("twice or low <> high")
                .select("fingerprint", F.when(F.col("n") > CROWD, F.col("fingerprint")).alias("crowd")))
    wanted = (sampled.select("key_a", "key_b", "fingerprint").join(repeated, "fingerprint").groupBy("key_a", "key_b")
              .agg(F.collect_set("fingerprint").alias("wanted"), F.collect_set("crowd").alias("crowds")))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``STRETCHES``: the bytes of neighbouring windows and where their sample lies in them.

        Windows of a crowded fingerprint have names for bytes, and spans that are known already end at ``bucket``.
        """
        hasher = Hasher()
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows, held = [], 0

            def out() -> pa.RecordBatch:
                at, *columns, blobs = zip(*rows, strict=True)
                return pa.RecordBatch.from_arrays(
                    [batch.column("key_a").take(pa.array(at)), batch.column("key_b").take(pa.array(at)),
                     *(pa.array(c, pa.int64()) for c in columns), pa.array(blobs, pa.binary())],
                    [c.split()[0] for c in STRETCHES.split(", ")])

            for i in range(batch.num_rows):
                part = data[offsets[i]:offsets[i + 1]]
                prints = mixed(hasher.windows(part, print_width(width)))
                first, stop, places = covering_sample(prints, width)
                prints = prints[places].view(np.int64)
                names = mixed(hasher.windows(part, width))
                several, earlier = repeated_here(names)
                for start, end in zip(*bounds(several), strict=True):
                    rows.append((i, end - 1 + width, start, FINISHED, b""))
                crowds = set(batch.column("crowds")[i].as_py())
                for k in np.flatnonzero(np.isin(prints, batch.column("wanted")[i].values.to_numpy())):
                    for start, end in zip(*bounds(~earlier[first[k]:stop[k]]), strict=True):
                        start, end = first[k] + start, first[k] + end
                        if prints[k] in crowds:
                            rows.append((i, prints[k], start, NAMED, names[start:end].tobytes()))
                        else:
                            rows.append((i, prints[k], start, places[k] - start, part[start:end - 1 + width].tobytes()))
                        held += len(rows[-1][-1])
                if held > 1 << 23:
                    yield out()
                    rows, held = [], 0
            if rows:
                yield out()

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            bucket = held.column("bucket").to_numpy()
            cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1)]
            if len(cuts) > 1:
                yield from spans_of(held.slice(0, cuts[-1]), cuts[:-1])
                held = held.slice(cuts[-1])
        if held is not None and held.num_rows:
            yield from spans_of(held, [0])

    def spans_of(rows: pa.RecordBatch, cuts: list[int]) -> Iterator[pa.RecordBatch]:
        starts = rows.column("start").to_numpy()
        around = Stretches(rows.column("bytes").to_pylist(), rows.column("sample").to_numpy(), width)
        one, two, found = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
        for a, b in zip(cuts, [*cuts[1:], rows.num_rows], strict=True):
            if b - a > FEW:
                found.append(around.ranked(np.arange(a, b)))
            elif b - a > 1:
                pairs = np.triu_indices(b - a, 1)
                one.append(a + pairs[0])
                two.append(a + pairs[1])
        found += around.paired(np.concatenate(one), np.concatenate(two))
        if found:
            row, start, stop = (np.concatenate(x) for x in zip(*found, strict=True))
            spans = np.unique(np.stack([row, starts[row] + start, starts[row] + stop]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key_a").take(pa.array(spans[0])), rows.column("key_b").take(pa.array(spans[0])),
                 pa.array(spans[1]), pa.array(spans[2])], ["key_a", "key_b", "start", "stop"])

    def named_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, offsets = text_bytes(batch.column("bytes"))
            counts = np.diff(offsets) // 8
            owner = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            places = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(names.tobytes(), np.int64)), batch.column("key_a").take(owner),
                 batch.column("key_b").take(owner), pa.array(batch.column("start").take(owner).to_numpy() + places)],
                ["name", "key_a", "key_b", "start"])

    # Of equal texts one is enough.
    texts = long_texts.dropDuplicates(["key_a", "key_b"]).join(wanted, ["key_a", "key_b"])
    around = written(texts.mapInArrow(stretches, STRETCHES), "stretches")
    inside = around.where(F.col("sample") == FINISHED).select("key_a", "key_b", "start", F.col("bucket").alias("stop"))
    sorted_out = (around.where("sample >= 0").repartition("bucket").sortWithinPartitions("bucket")
                  .mapInArrow(sort_buckets, SPANS))
    named = around.where(F.col("sample") == NAMED).mapInArrow(named_windows, "name long, key_a long, key_b long, start long")
    crowded = named.join(named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1"), "name").select(
        "key_a", "key_b", "start", (F.col("start") + width).alias("stop"))
    copies = (docs.select(*text_keys(text), F.octet_length(text).alias("stop"))
              .where(F.col("stop") >= width).groupBy("key_a", "key_b")
              .agg(F.count("*").alias("n"), F.max("stop").cast("long").alias("stop")).where("n > 1")
              .select("key_a", "key_b", F.lit(0).cast("long").alias("start"), "stop"))
    return written(inside.unionByName(sorted_out).unionByName(crowded).unionByName(copies), "spans")


def text_keys(text: str) -> list:
    """Two independent 64-bit hashes that together stand for a text."""
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), F.col(text)).alias("key_b")]


def without_repeats(docs: DataFrame, text: str = "text", width: int = 400) -> DataFrame:
    """Cut every byte that lies in a string of ``width`` bytes which also starts elsewhere.

    Strings never cross documents; another start in the same document counts,
    overlapping ones included, and all occurrences go. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes of the UTF-8
    text. A null text counts as empty. Other columns stay, but for those
    with one of these names; the order of rows does not.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    own = [c for c in docs.columns if c not in added]
    named = [f"c{i}" for i in range(len(own))]
    at = own.index(text)
    spans = (repeated_spans(docs, text, width).groupBy("key_a", "key_b")
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    keyed = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(own, named, strict=True)], *text_keys(text))
    joined = keyed.join(spans, ["key_a", "key_b"], "left").select(*named, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(named[at]))
            sizes, kept, removed, count = np.diff(offsets), [], [], []
            for i, found in enumerate(batch.column("spans")):
                part = data[offsets[i]:offsets[i + 1]]
                pieces, end, n = [], 0, 0
                if found.is_valid:
                    starts, stops = (found.values.field(k).to_numpy() for k in ("start", "stop"))
                    for start, stop in zip(starts, stops, strict=True):
                        if start > end or n == 0:
                            pieces.append(part[end:start])
                            n += 1
                        end = max(end, stop)
                pieces.append(part[end:])
                kept.append(b"".join(p.tobytes() for p in pieces))
                removed.append(len(part) - len(kept[-1]))
                count.append(n)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in named), pa.array(sizes), pa.array(removed, pa.int64()),
                 pa.array(count, pa.int64()), pa.array(kept, pa.binary())], [*named, *added])

    types = [f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(own, named, strict=True)]
    out = joined.mapInArrow(cut, ", ".join([*types, "n_bytes long, n_removed long, n_spans long, kept binary"]))
    return out.toDF(*own, *added)
