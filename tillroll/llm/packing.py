"""Packing tokenized documents into as few training sequences as possible.

Documents are cut into pieces no longer than a sequence. Pieces of equal
length are interchangeable, so the packing is planned on the number of
pieces of each length: a table of at most ``capacity`` rows, however many
documents there are. Every piece then finds its place by its length and its
number among the pieces of that length.
"""

from __future__ import annotations

import base64
import bisect
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import written

# How the byte-pair vocabulary splits text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 600_000
RUNS = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


class WordEncoder(dict):
    """Token ids of a text as little-endian 32-bit bytes, remembering those of frequent words.

    The vocabulary never merges across a space that a visible character
    follows, so such texts are encoded word by word; others as a whole.
    """

    def __init__(self, ranks: bytes, vocabulary: bytes):
        import re

        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in pairs})
        self.joined_spaces = re.compile(r" (?:\s|$)").search
        # The words of special tokens, and runs so long that the encoder above would exhaust its stack.
        self.awkward = re.compile(r"<\||\s{10000}").search
        self.vocabulary, self.whole = vocabulary, None

    def ids(self, text: str) -> bytes:
        if self.awkward(text):
            if self.whole is None:
                from tokenizers import Tokenizer

                self.whole = Tokenizer.from_str(self.vocabulary.decode())
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.ids(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.joined_spaces(text) or self.awkward(text):
            return self.ids(text)
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join([self[word] for word in rest])


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces of ``capacity`` at most.

    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds
    little-endian unsigned 32-bit ids. Only a document longer than
    ``capacity`` is cut, and only its first piece may then be shorter than
    that. A null text counts as empty and gives one piece of length 1. The
    full vocabulary lies beside ``ranks_file`` under the same name with the ending ``json``.
    """
    with open(ranks_file, "rb") as ranks, open(os.path.splitext(ranks_file)[0] + ".json", "rb") as vocabulary:
        # Spark keeps a broadcast value in each Python worker, so what its encoder remembers of one
        # task serves the next.
        shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks.read(), "vocabulary": vocabulary.read()})
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, piece int, start long, length long, ids binary"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordEncoder(shared.value["ranks"], shared.value["vocabulary"])
        encoder = shared.value["encoder"]

        def batch_of(owners: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            row, piece, start, length, ids = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [owners.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                [doc_id, "piece", "start", "length", "ids"])

        for batch in batches:
            owners, rows, held = batch.column(doc_id), [], 0
            for row, value in enumerate(batch.column(text)):
                ids = encoder.encode(value.as_py() or "") + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or min(total, capacity)
                piece = 0
                while start < total:
                    rows.append((row, piece, start, stop - start, ids[4 * start:4 * stop]))
                    piece, start, stop = piece + 1, stop, stop + capacity
                held += len(ids)
                if held > 1 << 23:
                    yield batch_of(owners, rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(owners, rows)

    return docs.select(doc_id, text).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int, order_by: list[str], nodes: int = 8_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0
    and fill at most ``capacity``. ``order_by`` names columns that tell the
    pieces apart. ``nodes`` bounds the search of :func:`plan_sequences`. An
    empty input gives no rows.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64(*order_by), F.lit(salts)).cast("int"))

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(counts, capacity, nodes), RUNS)

    before = Window.partitionBy("length").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = (salted.groupBy("length", "__salt").agg(F.count("*").alias("n"))
             .select("length", "__salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before")))
    ranked = (salted.join(bases, ["length", "__salt"])
              .withColumn("__rank", F.col("__before") - 1 + F.row_number().over(
                  Window.partitionBy("length", "__salt").orderBy(*order_by))))
    nth = F.col("__rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(runs.withColumnRenamed("length", "__length")),
                        (F.col("length") == F.col("__length"))
                        & F.col("__rank").between(F.col("first_rank"), F.col("last_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("per_sequence")))
            .withColumn("offset", F.col("first_offset") + nth % F.col("per_sequence") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def plan_sequences(counts: dict[int, int], capacity: int, nodes: int = 8_000) -> list[tuple]:
    """Bin completion over the number of pieces of each length; returns rows of ``RUNS``.

    Each step takes the longest length left and one filling for the rest of
    its sequence, and repeats that sequence as often as the counts allow;
    going back, it also tries to use it only once. Fillings that another one
    dominates are left out, and so are steps whose waste exceeds what the
    best solution so far allows. The first descent always takes the best fit
    and is the first such solution. The search ends when the lower bound is
    met, when no step is left or after ``nodes`` steps.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    total = int((left * np.arange(capacity + 1)).sum())
    bound = fewest_sequences(left, capacity)
    best, best_steps = None, []
    steps, branches, wasted, used = [], [], 0, 0

    while True:
        longest = int(np.flatnonzero(left)[-1]) if left.any() else 0
        if longest:
            branches.append(completions(left, longest, capacity))
        else:
            if best is None or used < best:
                best, best_steps = used, list(steps)
            if best <= bound:
                break
            branches.append(iter(()))
        step = None
        while branches and step is None:
            if nodes > 0 or best is None:
                step = next((s for s in branches[-1] if best is None
                             or wasted + s[2] * s[1] + total <= (best - 1) * capacity), None)
            if step is None:
                branches.pop()
                if steps:
                    parts, times, waste = steps.pop()
                    for length, n in parts:
                        left[length] += n * times
                    wasted -= times * waste
                    used -= times
        if step is None:
            break
        nodes -= 1
        parts, times, waste = step
        for length, n in parts:
            left[length] -= n * times
        wasted += times * waste
        used += times
        steps.append(step)

    rows, placed, sequence = [], dict.fromkeys(counts, 0), 0
    for parts, times, _ in best_steps:
        offset = 0
        for length, n in parts:
            rows.append((length, placed[length], placed[length] + n * times - 1, n, sequence, offset))
            placed[length] += n * times
            offset += n * length
        sequence += times
    return rows


def completions(left: np.ndarray, longest: int, capacity: int) -> Iterator[tuple]:
    """Steps that fill a sequence around a piece of length ``longest``: (parts, times, unused room).

    Every filling comes as often as the counts allow, then once.
    """
    # The search changes the counts before it comes back for more.
    counts = left[:longest + 1].copy()
    around = np.minimum(counts, capacity)
    around[longest] = min(int(counts[longest]) - 1, capacity)
    once = []
    for room, filling in fillings(around, capacity - longest):
        need = {longest: 1}
        for length, n in filling:
            need[length] = need.get(length, 0) + n
        parts = sorted(need.items(), reverse=True)
        times = min(int(counts[length]) // n for length, n in parts)
        if times > 1:
            once.append((parts, 1, room))
        yield parts, times, room
    yield from once


def fewest_sequences(left: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half a sequence never share one, and small ones fill what those leave."""
    lengths = np.arange(capacity + 1)
    number, tokens = np.cumsum(left), np.cumsum(left * lengths)
    half = capacity // 2
    best = 0
    for small in range(half + 1):
        alone = number[-1] - number[capacity - small]
        large = number[capacity - small] - number[half]
        room = large * capacity - (tokens[capacity - small] - tokens[half])
        rest = tokens[half] - (tokens[small - 1] if small else 0) - room
        best = max(best, int(alone + large + max(0, -(-rest // capacity))))
    return best


def fillings(left: np.ndarray, gap: int, tries: int = 300) -> Iterator[tuple[int, tuple]]:
    """Ways to fill ``gap`` from the lengths left: (unused room, ((length, number), ...)).

    The first is the best fit of up to 40 that take each length as often as
    it fits or not at all. All others are only looked for when asked for:
    least waste first, without dominated ones. A filling is dominated if its
    unused room would let one of its pieces give way to a longer one that is
    left. ``tries`` bounds the choices looked at, so with very many lengths
    some fillings are never seen.
    """
    seen = []
    for room, taken in full_fillings(left, gap, tries, partly=False):
        seen.append((room, len(taken), taken))
        if room == 0 and len(taken) <= 2 or len(seen) >= 40:
            break
    room, _, first = min(seen)
    yield room, first
    if room == 0 and sum(n for _, n in first) <= 1:
        return  # one piece that fills the gap is as good as anything that fits in its place
    seen.extend((room, len(taken), taken) for room, taken in full_fillings(left, gap, tries, partly=True))
    for room, _, taken in sorted(set(seen)):
        spare = left.copy()
        for size, number in taken:
            spare[size] -= number
        if taken != first and not any(spare[size + 1:size + room + 1].any() for size, _ in taken):
            yield room, taken


def full_fillings(left: np.ndarray, gap: int, tries: int, partly: bool) -> Iterator[tuple[int, tuple]]:
    """Fillings that leave no room for another piece, long pieces first; always at least one.

    With ``partly``, a length may also be taken less often than it fits.
    """
    present = np.flatnonzero(left[:gap + 1])
    sizes, numbers = present.tolist(), left[present].tolist()
    shorter = [0, *np.cumsum(present * left[present]).tolist()]
    # A choice: room, index of the next size, pieces taken, and the shortest size of which some were left out.
    stack = [(gap, len(sizes) - 1, (), gap + 1)]
    found = False
    while stack and (tries > 0 or not found):
        room, at, taken, spared = stack.pop()
        tries -= 1
        at = min(at, bisect.bisect_right(sizes, room) - 1)
        if room - shorter[at + 1] >= spared:
            continue
        if at < 0:
            found = True
            yield room, taken
            continue
        size, most = sizes[at], min(numbers[at], room // sizes[at])
        # Of the shortest size, fewer than possible would leave room for another.
        for number in [most] if at == 0 else range(most + 1) if partly else (0, most):
            stack.append((room - number * size, at - 1, (*taken, (size, number)) if number else taken,
                          size if number < most else spared))


def default_ranks_file() -> str:
    """The 50k byte-pair ranks below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
