"""The prefix tree of conversations: which share their first turns, and what sharing saves.

Turns are named by hashes, so a conversation is a row of numbers. Equal
conversations are counted first. Ranges of the ordered rest, the shards, then
go to tasks, each as a padded matrix with a row for each conversation. Once its rows
are sorted, a node of the tree is a run of rows that agree in the columns up
to its depth: it starts where any of these columns changes.

Only nodes on the way to a shard's first or last row can lie in several
shards. Their parts are added up, less what two neighbouring shards both count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.bytetext import BASE, mixed
from tillroll.llm.storage import written

COLUMNS = 8  # turns compared in one matrix; longer conversations go on in the next
NONE = np.iinfo(np.int64).min  # fills the matrix behind a conversation's last turn
ROOT = 1
NODES = ("key long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, open boolean, parent_open boolean, shard int, "
         "first_keys array<long>, first_lengths array<long>, last_keys array<long>")


def turn_sequences(turns: DataFrame, everyone: DataFrame | None) -> DataFrame:
    """``conv_id, ids, lengths``: the names of each conversation's turns in order, and their code points."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.greatest(F.xxhash64(role, text), F.lit(NONE + 1))
    turn = F.struct("turn", name.alias("id"), F.char_length(text).cast("long").alias("length"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if everyone is not None:
        rows = rows.unionByName(everyone.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    return (rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.length").alias("lengths")))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """``ids, lengths, conv_id, n, ends``: equal conversations as one row.

    It holds their smallest id, their number and the SHA-256 of all their
    ids. The hash takes ids in ascending order, so all ids of one sequence
    pass through one task, which holds only a batch of them at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(x) for x in (ids, lengths)]
                + [pa.array(first), pa.array(counts), pa.array([h.hexdigest() for h in hashes])],
                ["ids", "lengths", "conv_id", "n", "ends"])

        last, ids, lengths, first, counts, hashes = None, [], [], [], [], []
        for batch in batches:
            path, conv = batch.column("path").to_numpy(), batch.column("conv_id").to_numpy()
            cuts = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1), len(path)] if len(path) else [0]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                listed = ",".join(map(str, conv[a:b].tolist())).encode()
                if path[a] == last:
                    counts[-1] += b - a
                    hashes[-1].update(b"," + listed)
                    continue
                if len(first) == 10_000:
                    yield out()
                    ids, lengths, first, counts, hashes = [], [], [], [], []
                last = path[a]
                ids.append(batch.column("ids").slice(a, 1))
                lengths.append(batch.column("lengths").slice(a, 1))
                first.append(conv[a])
                counts.append(b - a)
                hashes.append(hashlib.sha256(listed))
        if first:
            yield out()

    named = sequences.withColumn("path", F.xxhash64("ids"))
    return (named.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        digest, "ids array<long>, lengths array<long>, conv_id long, n long, ends string"))


class Shard:
    """The nodes of distinct sequences, built depth by depth."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, offsets: np.ndarray, conv: np.ndarray, n: np.ndarray):
        self.ids, self.lengths, self.offsets = ids, lengths, offsets
        self.turns = np.diff(offsets)
        self.end = np.zeros(len(conv), np.int64)  # the node at which each row ends
        self.parents, self.keys = [np.array([-1])], [np.array([ROOT], np.uint64)]
        self.sizes, self.convs, self.members = [np.zeros(1, np.int64)], [conv.min(keepdims=True)], [n.sum(keepdims=True)]
        self.count, depth = 1, 0
        while (self.turns > depth).any():
            self.descend(depth, conv, n)
            depth += COLUMNS
        self.depth = np.repeat(np.arange(len(self.parents)), [len(p) for p in self.parents])
        levels = [0, *np.cumsum([len(p) for p in self.parents])]
        self.parent, self.key, self.size, self.conv, self.n = (
            np.concatenate(x) for x in (self.parents, self.keys, self.sizes, self.convs, self.members))
        self.children = np.bincount(self.parent[1:], minlength=self.count)
        self.leaves = (self.children == 0).astype(np.int64)
        self.saved = (self.n - 1) * self.size
        for a, b in list(zip(levels[:-1], levels[1:], strict=True))[:0:-1]:
            np.add.at(self.leaves, self.parent[a:b], self.leaves[a:b])
            np.add.at(self.saved, self.parent[a:b], self.saved[a:b])

    def descend(self, depth: int, conv: np.ndarray, n: np.ndarray) -> None:
        """Add the nodes of the next ``COLUMNS`` depths, from the nodes where rows stand now."""
        rows = np.flatnonzero(self.turns > depth)
        width = min(COLUMNS, int(self.turns.max()) - depth)
        inside = depth + np.arange(width) < self.turns[rows, None]
        at = np.where(inside, self.offsets[rows, None] + depth + np.arange(width), 0)
        matrix = np.where(inside, self.ids[at], NONE)
        order = np.lexsort((*matrix.T[::-1], self.end[rows]))
        rows, inside, at, matrix = rows[order], inside[order], at[order], matrix[order]
        changes = np.ones((len(rows), width + 1), bool)
        changes[1:, 0] = self.end[rows][1:] != self.end[rows][:-1]
        changes[1:, 1:] = matrix[1:] != matrix[:-1]
        changes = np.logical_or.accumulate(changes, axis=1)
        for k in range(width):
            starts = np.flatnonzero(changes[:, k + 1])
            real = inside[starts, k]
            number = self.count + np.cumsum(real) - 1
            first = starts[real]
            parent = self.end[rows[first]]
            self.parents.append(parent)
            above = self.keys[-1][parent - (self.count - len(self.keys[-1]))]
            self.keys.append(mixed(above * np.uint64(BASE) + matrix[first, k].view(np.uint64)))
            self.sizes.append(self.lengths[at[first, k]])
            self.convs.append(np.minimum.reduceat(conv[rows], starts)[real])
            self.members.append(np.add.reduceat(n[rows], starts)[real])
            self.count += len(first)
            here = inside[:, k]
            self.end[rows[here]] = number[np.cumsum(changes[:, k + 1]) - 1][here]

    def way(self, row: int) -> np.ndarray:
        """The nodes from the root to a row's end."""
        nodes = [int(self.end[row])]
        while nodes[-1] > 0:
            nodes.append(int(self.parent[nodes[-1]]))
        return np.array(nodes[::-1])


def shard_nodes(sequences: DataFrame) -> DataFrame:
    """``NODES`` of each partition; the root's row also has the ways to the first and the last sequence."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        ids, lengths = (table.column(c).combine_chunks() for c in ("ids", "lengths"))
        offsets = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]).astype(np.int64)
        flat = ids.flatten().to_numpy()
        shard = Shard(np.append(flat, 0), np.append(lengths.flatten().to_numpy(), 0), offsets,
                      table.column("conv_id").to_numpy(), table.column("n").to_numpy())
        # As big-endian bytes with the sign turned, sequences compare as their numbers do.
        ordered = (flat ^ NONE).astype(">i8").tobytes()
        named = [ordered[8 * a:8 * b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        first, last = (shard.way(named.index(f(named))) for f in (min, max))
        is_open = np.zeros(shard.count, bool)
        is_open[first] = is_open[last] = True
        ends = np.full(shard.count, -1)
        ends[shard.end] = np.arange(len(shard.end))
        top = np.maximum(shard.parent, 0)
        keys = shard.key.view(np.int64)
        once = lambda values: pa.array([values.tolist()] + [None] * (shard.count - 1), pa.list_(pa.int64()))
        root = np.arange(shard.count) == 0
        yield from pa.Table.from_arrays(
            [pa.array(keys), pa.array(keys[top], mask=root), pa.array(shard.depth), pa.array(shard.conv),
             pa.array(shard.conv[top], mask=root), pa.array(shard.n), pa.array(shard.children), pa.array(shard.leaves),
             pa.array(shard.saved), table.column("ends").take(pa.array(ends, mask=ends < 0)), pa.array(is_open),
             pa.array(is_open[top]), pa.array(np.full(shard.count, table.column("shard")[0].as_py(), np.int32)),
             once(keys[first]), once(shard.size[first]), once(keys[last])],
            [c.split()[0] for c in NODES.split(", ")]).to_batches(max_chunksize=10_000)

    ranges = sequences.repartitionByRange("ids").withColumn("shard", F.spark_partition_id())
    return ranges.mapInArrow(build, NODES)


def counted_twice(nodes: DataFrame) -> DataFrame:
    """What neighbouring shards both count, as negative parts of the nodes they share."""
    ways = nodes.where("depth = 0").select(
        "first_keys", "first_lengths", F.lag("last_keys").over(Window.orderBy("shard")).alias("before"))
    shared = F.size(F.array_intersect("first_keys", "before"))
    below = F.expr("aggregate(slice(first_lengths, place + 1, shared - place), 0L, (sum, x) -> sum + x)")
    return (ways.where("before is not null").withColumn("shared", shared)
            .select("*", F.posexplode(F.slice("first_keys", F.lit(1), "shared")).alias("place", "key"))
            .select("key", F.lit(0).cast("long").alias("n_convs"),
                    (-(F.col("place") + 1 < F.col("shared")).cast("long")).alias("n_children"),
                    (-(F.size("before") == F.col("shared")).cast("long")).alias("n_leaves"), below.alias("saved_tokens")))


def prefix_tree(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, null first; a null role or text counts as
    empty, and rows without a conversation id are left out. ``everyone`` may
    name further conversations, which have no turns. Columns:

    * ``conv_id``: the smallest member, a conversation that begins this way
    * ``depth``: the number of turns, 0 for the root, which every conversation shares
    * ``parent_conv_id``: the smallest member of the beginning one turn shorter
    * ``n_convs``, ``n_children``: members, and beginnings one turn longer
    * ``n_leaves``: beginnings that nothing continues, at or below this one
    * ``saved_tokens``: code points of text that need not be repeated at and below this one
    * ``ends_sha256``: hash of the ids, in order and joined by commas, of members that end here

    Without conversations there is no root either. Turns are told apart by a 64-bit hash.
    """
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = written(shard_nodes(distinct_sequences(turn_sequences(turns, everyone))), "prefix-nodes")
    known = ["depth", "conv_id", "parent", "ends_sha256"]
    fixed = nodes.where("open").select("key", *known, *sums).unionByName(counted_twice(nodes), allowMissingColumns=True)
    tops = written(fixed.groupBy("key").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"),
        F.max("ends_sha256").alias("ends_sha256"), *[F.sum(c).alias(c) for c in sums]), "shared-nodes")
    out = ["conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")]
    below = nodes.where("not open and parent_open").select("key", *known, *sums).unionByName(tops.select("key", *known, *sums))
    parents = tops.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.where("not open and not parent_open").select(out)
            .unionByName(below.join(parents, "parent", "left").select(out)))
