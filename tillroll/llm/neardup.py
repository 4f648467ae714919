"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles. Its signature is a row of
symbols, each the low bits of the shingle that one hash function puts first,
so two documents agree in a symbol with the probability of their Jaccard
similarity. The signature is split into chunks. If two signatures differ in
fewer than two symbols for each chunk on average, then by the pigeonhole
principle some chunk differs in one symbol at most; looking every chunk up
once without each of its symbols therefore finds every such pair.

With 10 chunks of 4 symbols all pairs that differ in up to 19 of 40 symbols
meet. A pair of similarity 0.8 differs in 8 on average and in more than 19
with a probability of 2 in 100,000.

A parity sketch sets each pair a second limit, which no link exceeds: every
shingle flips one of its bits, so two sketches differ in at most as many bits
as there are shingles in one set alone. All pairs left are then confirmed on
their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bytetext import LOWER_VALUES, Hasher, blocks, mixed, shingles, text_bytes, word_bounds
from tillroll.llm.components import smallest_reachable
from tillroll.llm.storage import written

CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 10, 4, 16
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MOST_DIFFERENT = 2 * CHUNKS - 1
MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH_BITS = 2048
PIVOTS = 4  # members of a bucket that all others are compared with first
BLOCK = 1024  # members of a bucket that are compared with as many others in one go


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int, hasher: Hasher) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A-Z in lower case."""
    starts, ends, heads = word_bounds(data, offsets)
    words = hasher.ranges(data, starts, ends)
    return [np.unique(shingles(words[a:b], size)) for a, b in zip(heads[:-1], heads[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed symbols, lookup keys and parity sketches of non-empty sets, a row for each."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = np.concatenate(sets)
    symbols = np.empty((len(sets), SYMBOLS), np.uint16)
    for k, factor in enumerate(MULTIPLIERS):
        symbols[:, k] = np.minimum.reduceat(values * factor, starts).astype(np.uint16)
    chunks = symbols.reshape(len(sets), CHUNKS, CHUNK_SYMBOLS).astype(np.uint64)
    keys = np.empty((len(sets), CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for left_out in range(CHUNK_SYMBOLS):
        h = (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(left_out))[None, :]
        for k in range(CHUNK_SYMBOLS):
            if k != left_out:
                h = h << np.uint64(SYMBOL_BITS) | chunks[:, :, k]
        keys[:, :, left_out] = mixed(h)
    bits = (values >> np.uint64(24) & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    bits += SKETCH_BITS * np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    odd = np.bincount(bits, minlength=SKETCH_BITS * len(sets)).reshape(len(sets), SKETCH_BITS) & 1
    sketches = np.packbits(odd.astype(np.uint8), axis=1).view(np.int64)
    return symbols.view(np.int64), keys.reshape(len(sets), -1).view(np.int64), sketches


def signed_documents(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """``id, n_shingles, set_a, set_b, signature, keys, sketch`` for every document.

    ``set_a, set_b`` name the whole set. They and what follows are null for
    a document without words.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(LOWER_VALUES)
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            for a, b in blocks(offsets):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                                    shingle_words, hasher)
                full = [s for s in sets if len(s)]
                counts = np.array([len(s) for s in sets], np.int64)
                missing = counts == 0
                row = np.where(missing, 0, np.cumsum(~missing) - 1)
                packed, keys, sketches = signatures(full or [np.zeros(1, np.uint64)])
                names = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in full]
                                 or [[0, 0]], np.uint64).view(np.int64)
                listed = lambda m: pa.ListArray.from_arrays(
                    pa.array(np.arange(0, m.size + 1, m.shape[1], dtype=np.int32)),
                    pa.array(m.ravel())).take(pa.array(row, mask=missing))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(doc_id).slice(a, b - a), pa.array(counts),
                     pa.array(names[row, 0], mask=missing), pa.array(names[row, 1], mask=missing),
                     listed(packed), listed(keys), listed(sketches)],
                    ["id", "n_shingles", "set_a", "set_b", "signature", "keys", "sketch"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(sign, (
        f"id {kind}, n_shingles long, set_a long, set_b long, signature array<long>, keys array<long>, "
        "sketch array<long>"))


def signs_of(batch: pa.RecordBatch, side: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes, symbols and parity sketches of the batch's documents."""
    symbols, sketches = (batch.column(f"{c}{side}").flatten().to_numpy() for c in ("signature", "sketch"))
    return (batch.column(f"n_shingles{side}").to_numpy(), symbols.view(np.uint16).reshape(-1, SYMBOLS),
            sketches.view(np.uint64).reshape(-1, SKETCH_BITS // 64))


def may_link(one: tuple, two: tuple, percent: int) -> np.ndarray:
    """Whether sizes and sketches leave room for a link, row by row; either side may be a single row."""
    apart = np.bitwise_count(one[2] ^ two[2]).sum(axis=-1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * (one[0] + two[0])


def block_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs that may link a cell's two blocks, each only in the first bucket that both share."""
    cell = ["key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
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
        signs, labels = signs_of(rows), rows.column("label").dictionary_encode().indices.to_numpy()
        block, low, high = (rows.column(c).to_numpy() for c in ("block", "low", "high"))
        position = rows.column("position")[0].as_py()
        right = np.flatnonzero(block == high)
        others, left, found = tuple(x[right] for x in signs), [], []
        for i in np.flatnonzero(block == low):
            near = may_link(tuple(x[i] for x in signs), others, percent) & (labels[right] != labels[i])
            if low[0] == high[0]:
                near &= right > i
            near = right[near]
            same = signs[1][near] == signs[1][i]
            chunks = same.reshape(-1, CHUNKS, CHUNK_SYMBOLS)
            shared = (chunks.sum(axis=2, keepdims=True) - chunks == CHUNK_SYMBOLS - 1).reshape(-1, SYMBOLS)
            near = near[(SYMBOLS - same.sum(axis=1) <= MOST_DIFFERENT) & (shared.argmax(axis=1) == position)]
            left.append(np.full(len(near), i))
            found.append(near)
        ids, none = rows.column("id"), [np.empty(0, np.int64)]
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(np.concatenate(none + x))) for x in (left, found)], ["a", "b"])

    kind = cells.schema["id"].dataType.simpleString()
    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, f"a {kind}, b {kind}")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of the ``a, b`` pairs whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(LOWER_VALUES)
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            (left, lo), (right, ro) = (text_bytes(batch.column(c)) for c in ("text_a", "text_b"))
            known: tuple = (None, None)
            for a, b in blocks(ro):
                others = shingle_sets(right[ro[a]:ro[b]], ro[a:b + 1] - ro[a], shingle_words, hasher)
                for i in range(a, b):
                    one = left[lo[i]:lo[i + 1]].tobytes()
                    if one != known[0]:  # pairs of the same document often follow each other
                        known = one, shingle_sets(left[lo[i]:lo[i + 1]], np.array([0, len(one)]),
                                                  shingle_words, hasher)[0]
                    both = np.sort(np.concatenate([known[1], others[i - a]]))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked[i] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).filter(pa.array(linked)) for c in ("a", "b")], ["a", "b"])

    kind = pairs.schema["a"].dataType.simpleString()
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns, for every document, ``doc_id, n_shingles, component_id``: the
    smallest id that links reach, its own included. White space and the case
    of A-Z don't count. A document with fewer words than a shingle is one
    shingle; one without words is linked with nothing. Rows that repeat an id
    share a component. A row with a null id joins nothing together; it gets
    the component of a document with an equal set, or else null.

    Documents with equal sets are linked through the smallest id among them.
    In each bucket of the index the members are first compared with a few
    pivots, which joins a large group of copies by a few pairs for each
    member. Buckets whose members are still apart are then cut into blocks,
    and tasks compare two blocks at a time; only pairs that may link leave them.
    """
    signed = written(signed_documents(docs, doc_id, text, shingle_words), "signatures")
    classes = written(
        signed.where("set_a is not null and id is not null").groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "n_shingles", "signature", "keys", "sketch")).alias("first")).select("set_a", "set_b", "first.*"),
        "distinct-sets")
    signs = classes.select("id", "n_shingles", "signature", "sketch")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null")
    members = classes.select("id", F.posexplode("keys").alias("position", "key"))
    shared_keys = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(members.join(shared_keys, "key"), "buckets")

    first = Window.partitionBy("key").orderBy(F.xxhash64("id"), "id")
    pivots = (members.withColumn("place", F.row_number().over(first)).where(F.col("place") <= PIVOTS)
              .select("key", F.col("id").alias("pivot")))
    pairs = members.join(pivots, "key").where("id <> pivot").select(
        F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    links = written(confirmed(similar(pairs, signs, percent), texts, shingle_words, percent), "links")
    labels = smallest_reachable(links)

    # Buckets of up to PIVOTS members have had all their pairs compared.
    here = (members.where(F.col("n") > PIVOTS).join(labels, "id", "left")
            .withColumn("label", F.coalesce("label", "id")))
    split = (here.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"))
             .where("least <> most").select("key"))
    blocks_here = F.ceil(F.col("n") / BLOCK)
    cells = (here.join(split, "key").withColumn("block", F.pmod(F.xxhash64("id"), blocks_here))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks_here - 1)))
             .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "position", "id", "label"))
    pairs = written(block_pairs(cells.join(signs, "id"), percent), "pairs")
    links = links.unionByName(confirmed(pairs, texts, shingle_words, percent))
    labels = smallest_reachable(links)

    known = classes.select("set_a", "set_b", "id").join(labels, "id", "left").select(
        "set_a", "set_b", F.coalesce("label", "id").alias("component_id"))
    return (signed.select("id", "n_shingles", "set_a", "set_b").join(known, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def similar(pairs: DataFrame, signs: DataFrame, percent: int) -> DataFrame:
    """The ``a, b`` pairs whose signatures and sketches allow a link."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = signs_of(batch, "_a"), signs_of(batch, "_b")
            near = may_link(one, two, percent) & ((one[1] != two[1]).sum(axis=1) <= MOST_DIFFERENT)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    kind = pairs.schema["a"].dataType.simpleString()
    for side in "ab":
        pairs = pairs.join(signs.toDF(side, *(f"{c}_{side}" for c in signs.columns[1:])), side)
    return pairs.mapInArrow(check, f"a {kind}, b {kind}")
