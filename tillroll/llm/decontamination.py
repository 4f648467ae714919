"""Finding passages of a benchmark in a corpus, paraphrases included.

Latent semantic retrieval: passages are TF-IDF vectors over hashed words, and
a randomised singular value decomposition over all passages of the corpus
gives a space of few dimensions in which related passages lie close. Windows
of every document are compared there with all benchmark items. Other text in
a window can hide a short item from that comparison, so windows with one of an
item's rarest words count as close too; no passage that holds enough of an item
is without all of them. Whatever is close is then read word by word: the
longest common subsequence must cover most of the item, and the item's answer
must be there as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bytetext import LOWER_VALUES, Hasher, blocks, text_bytes, word_bounds
from tillroll.llm.toxicity import LETTERS

TERM_BITS = 14
TERMS = 2**TERM_BITS
RANK, EXTRA = 64, 8
# The strongest directions tell languages and common words apart, not passages; they are left out.
COMMON = 8
HOP = 16  # windows start at every 16th word
# A window half of which is something else still has a cosine of about 0.3 to 0.9 with the item in it.
LEAST_COSINE = 0.2
SLICES = 64


def hashed_words(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters, A-Z in lower case) and where each text's begin."""
    starts, ends, heads = word_bounds(data, offsets, LETTERS)
    return hasher.ranges(data, starts, ends), heads


def hops(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of up to ``HOP`` words starts, and where each text's runs begin among them."""
    counts = -(-np.diff(heads) // HOP)
    first = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(heads[:-1], counts) + HOP * within, first


def hop_sums(table: np.ndarray, term: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of the table's rows for the terms of each run; the table's last row is zero."""
    sizes = np.diff(np.concatenate([starts, [len(term)]]))
    padded = np.full((len(starts), HOP), len(table) - 1)
    padded[np.arange(HOP) < sizes[:, None]] = term
    sums = np.zeros((len(starts), table.shape[1]), np.float32)
    for k in range(HOP):
        sums += table[padded[:, k]]
    return sums


def each_block(batches: Iterator[pa.RecordBatch], hasher: Hasher) -> Iterator[tuple]:
    """Batch, first row and words of one block of texts after another."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(0))
        for a, b in blocks(offsets):
            words, heads = hashed_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], hasher)
            if len(words):
                yield batch, a, words, heads


def term_counts(docs: DataFrame) -> np.ndarray:
    """How often each hashed term occurs in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for _, _, words, _ in each_block(batches, Hasher(LOWER_VALUES)):
            total += np.bincount(words & np.uint64(TERMS - 1), minlength=TERMS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["term", "n"])

    counts = np.zeros(TERMS)
    found = docs.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts[found["term"]] = found["n"]
    return counts


def latent_terms(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """A row for each hashed term: its place in the leading singular directions of all passages.

    With ``A`` the passages by terms matrix and ``R`` random, one pass over
    the corpus gives ``A' A R``, whose columns span those directions. Each
    task adds up its passages; the sums are terms by dimensions in size.
    Directions are scaled to the same variance, else the words that a
    language uses most would decide every comparison.
    """
    spark = docs.sparkSession
    start = np.random.default_rng(11).normal(size=(TERMS, RANK + EXTRA)).astype(np.float32) * weights[:, None]
    shared = spark.sparkContext.broadcast(np.vstack([start, np.zeros_like(start[:1])]).astype(np.float32))
    height = TERMS // SLICES

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((RANK + EXTRA, TERMS))
        for _, _, words, heads in each_block(batches, Hasher(LOWER_VALUES)):
            term = (words & np.uint64(TERMS - 1)).astype(np.int64)
            starts, _ = hops(heads)
            owner = np.repeat(np.arange(len(starts)), np.diff(np.concatenate([starts, [len(term)]])))
            for k, column in enumerate(np.ascontiguousarray(hop_sums(shared.value, term, starts).T)):
                total[k] += np.bincount(term, column[owner], minlength=TERMS)
        total = np.ascontiguousarray(total.T, np.float32)
        part = int(np.random.default_rng(total.view(np.uint32)[::997].ravel()).integers(32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SLICES, dtype=np.int32)), pa.array(np.full(SLICES, part, np.int32)),
             pa.array([total[k * height:(k + 1) * height].tobytes() for k in range(SLICES)], pa.binary())],
            ["slice", "part", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(height * (RANK + EXTRA), np.float32)
        for sums in group["sums"]:
            total += np.frombuffer(sums, np.float32)
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "part": group["part"].iloc[:1], "sums": [total.tobytes()]})

    schema = "slice int, part int, sums binary"
    sums = docs.mapInArrow(multiply, schema)
    for keys in (["slice", "part"], ["slice"]):
        sums = sums.groupBy(*keys).applyInPandas(add, schema)
    product = np.zeros((TERMS, RANK + EXTRA), np.float32)
    for row in sums.collect():
        product[row["slice"] * height:(row["slice"] + 1) * height] = np.frombuffer(
            row["sums"], np.float32).reshape(height, -1)
    left, strength, _ = np.linalg.svd(product * weights[:, None], full_matrices=False)
    kept = strength[:RANK] > 1e-6 * max(strength[0], 1e-30)
    if kept.sum() > 2 * COMMON:
        kept[:COMMON] = False
    scale = np.where(kept, 1 / np.sqrt(np.where(kept, strength[:RANK], 1)), 0)
    return (left[:, :RANK] * scale * weights[:, None]).astype(np.float32)


def word_marks(words: np.ndarray) -> np.ndarray:
    """One of 256 bits for each word, in four columns."""
    place = (words >> np.uint64(TERM_BITS)) & np.uint64(255)
    return np.where((place >> np.uint64(6))[:, None] == np.arange(4, dtype=np.uint64),
                    (np.uint64(1) << (place & np.uint64(63)))[:, None], np.uint64(0))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each element of ``a`` is part of one longest common subsequence with ``b``."""
    table = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i in range(len(a) - 1, -1, -1):
        match = np.where(b == a[i], table[i + 1, 1:] + 1, table[i + 1, :-1])
        table[i, :-1] = np.maximum.accumulate(match[::-1])[::-1]
    used, i, j = np.zeros(len(a), bool), 0, 0
    while i < len(a) and j < len(b):
        if a[i] == b[j] and table[i, j] == table[i + 1, j + 1] + 1:
            used[i] = True
            i, j = i + 1, j + 1
        elif table[i + 1, j] >= table[i, j + 1]:
            i += 1
        else:
            j += 1
    return used


def rare_words(questions: list[np.ndarray], weights: np.ndarray, least_share: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted words and the question of each: so many of its rarest that a passage without them lacks too much of it."""
    found = []
    for k, words in enumerate(questions):
        rarest = np.argsort(-weights[(words & np.uint64(TERMS - 1)).astype(np.int64)], kind="stable")
        chosen = np.unique(words[rarest[:int((1 - least_share) * len(words) + 1e-9) + 1]])
        found.append((chosen, np.full(len(chosen), k)))
    words, owners = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(words, kind="stable")
    return words[order], owners[order]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       least_share: float = 0.7, least_answer: float = 0.5) -> DataFrame:
    """``doc_id, item_id, cosine, share, answer_share`` for each benchmark item found in a document.

    ``benchmark`` has columns ``item_id``, ``text`` and, if there is one,
    ``answer``; without an answer the item's last sentence stands for it. It
    is a set of questions of known size that every task gets whole. ``share``
    is the part of the item's words in the longest common subsequence with
    the document's words there, ``answer_share`` that of the answer. Case
    doesn't count, that of accented letters included. Items
    without words and null or empty texts match nothing; equal items are all
    reported.
    """
    spark = docs.sparkSession
    columns = ["item_id", "text", "answer"] if "answer" in benchmark.columns else ["item_id", "text"]
    items = (benchmark.select("item_id", *(F.lower(c).alias(c) for c in columns[1:]))
             .where("text is not null").toPandas())
    texts = docs.select(F.lower(F.col(f"`{text}`")).alias("t"), F.col(f"`{doc_id}`").alias("i"))
    kind = docs.schema[doc_id].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, item_id {item_kind}, cosine double, share double, answer_share double"

    def words_of(values: list[str]) -> list[np.ndarray]:
        data, offsets = text_bytes(pa.array(values, pa.string()))
        words, heads = hashed_words(data, offsets, Hasher(LOWER_VALUES))
        return np.split(words, heads[1:-1]) if values else []

    whole = words_of(list(items["text"]))
    answers = list(items["answer"].fillna("")) if "answer" in columns else [
        t.rstrip(" .?!\n").replace("?", ".").rpartition(".")[2] for t in items["text"]]
    questions = [(item, w, np.isin(np.arange(len(w)), np.arange(len(w) - len(a), len(w))) if "answer" not in columns
                  else np.isin(w, a), a)
                 for item, w, a in zip(items["item_id"], whole, words_of(answers), strict=True) if len(w)]
    if not questions:
        return spark.createDataFrame([], schema)

    counts = term_counts(texts)
    weights = np.log(1 + counts.sum() / HOP / np.maximum(counts, 1)).astype(np.float32)
    space = latent_terms(texts, weights)
    shared = spark.sparkContext.broadcast(np.vstack([space, np.zeros_like(space[:1])]))
    places: dict[int, list[int]] = {}
    for k, (_, words, _, _) in enumerate(questions):
        places.setdefault(-(-len(words) // HOP) + 1, []).append(k)
    latent = np.stack([space[(w & np.uint64(TERMS - 1)).astype(np.int64)].sum(axis=0) for _, w, _, _ in questions])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    marks = np.stack([np.bitwise_or.reduce(word_marks(w), axis=0) for _, w, _, _ in questions])
    missing = np.array([(1 - least_share) * len(w) for _, w, _, _ in questions])
    rare, rare_in = rare_words([w for _, w, _, _ in questions], weights, least_share)
    may_be_rare = np.zeros(1 << 20, bool)  # by the upper 20 bits, which spares most words a search
    may_be_rare[rare >> np.uint64(44)] = True
    column = np.empty(len(questions), np.int64)  # place of each question among those of its width
    widths = np.empty(len(questions), np.int64)
    for width, members in places.items():
        column[members], widths[members] = np.arange(len(members)), width

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, words, heads in each_block(batches, Hasher(LOWER_VALUES)):
            term = (words & np.uint64(TERMS - 1)).astype(np.int64)
            starts, first = hops(heads)
            sums = hop_sums(shared.value, term, starts)
            held = np.bitwise_or.reduceat(word_marks(words), starts, axis=0)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            ends = heads[1:][owner]
            hits = np.flatnonzero(may_be_rare[words >> np.uint64(44)])
            low, high = (np.searchsorted(rare, words[hits], side) for side in ("left", "right"))
            times = high - low
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            item_hit = rare_in[np.repeat(low, times) + within]
            hop_hit = np.repeat(np.searchsorted(starts, hits, "right") - 1, times)
            best: dict[tuple[int, int], tuple] = {}
            for width, members in places.items():
                windows, present = sums.copy(), held.copy()
                for k in range(1, min(width, len(sums))):
                    same = (owner[k:] == owner[:-k])[:, None]
                    windows[:-k] += np.where(same, sums[k:], 0)
                    present[:-k] |= np.where(same, held[k:], np.uint64(0))
                windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-12)
                cosine = windows @ latent[members].T
                close = cosine >= LEAST_COSINE
                here = widths[item_hit] == width
                for k in range(width):
                    at = hop_hit[here] - k
                    same = (at >= 0) & (owner[at] == owner[hop_hit[here]])
                    close[at[same], column[item_hit[here][same]]] = True
                near, item_near = np.nonzero(close)
                # An item with a word too many that is nowhere in the window needs no closer look.
                absent = np.bitwise_count(marks[members][item_near] & ~present[near]).sum(axis=1)
                likely = absent <= missing[members][item_near] + 1e-9
                for at, k in zip(near[likely], item_near[likely], strict=True):
                    item, question, last, _ = questions[members[k]]
                    passage = words[starts[at]:min(starts[at] + width * HOP, ends[at])]
                    if np.isin(question, passage).mean() < least_share:
                        continue
                    used = common_subsequence(question, passage)
                    found = (float(used.mean()), float(used[last].mean()) if last.any() else 1.0, float(cosine[at, k]))
                    if found[0] >= least_share and found[1] >= least_answer:
                        key = int(owner[at]), members[k]
                        best[key] = max(found, best.get(key, found))
            if best:
                at = pa.array([row + r for r, _ in best])
                share, answer, cosines = zip(*best.values(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(at), pa.array([questions[k][0] for _, k in best]).cast(item_type),
                     pa.array(cosines), pa.array(share), pa.array(answer)],
                    [doc_id, "item_id", "cosine", "share", "answer_share"])

    item_type = pa.int64() if item_kind == "bigint" else pa.int32() if item_kind == "int" else pa.string()
    return texts.mapInArrow(search, schema)
