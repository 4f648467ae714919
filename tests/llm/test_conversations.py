"""The prefix tree of conversations against one built by dictionaries; all turns are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from tillroll.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def expected(paths: dict[int, tuple]) -> dict[tuple, list]:
    members = collections.defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        ends = ",".join(map(str, sorted(c for c in members[node] if len(paths[c]) == len(node))))
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        out[node] = [min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below), sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below),
                     hashlib.sha256(ends.encode()).hexdigest()]
    return out


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                       "saved_tokens", "ends_sha256").collect()), key=str)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_tree_matches_dictionaries(spark, shards):
    rng = random.Random(shards)
    paths, turns = {}, []
    for conv in range(150):
        length = rng.choice([1, 2, 3, 5, 9, 20])
        path = tuple((rng.choice(["user", ""]), "é" * rng.randint(0, 2)) for _ in range(length))
        if conv % 3 == 0:  # a third of all conversations are alike
            path = (("user", "hello"),) * 3
        if conv % 10 == 1:  # some begin alike for long
            path = (("user", "hello"),) * 11 + path
        paths[conv] = path
        numbers = [None, *range(1, len(path))]
        turns += [(conv, n, r or None, t or None) for n, (r, t) in zip(numbers, path, strict=True)]
    rng.shuffle(turns)
    turns.append((None, 1, "user", "of no conversation"))
    paths[900] = paths[901] = ()  # known, but without turns
    everyone = spark.createDataFrame([(900,), (901,), (3,)], "conv_id long")
    given = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps small shards apart
        got = rows(conversations.prefix_tree(spark.createDataFrame(turns, TURNS), everyone))
    finally:
        for k, v in given.items():
            spark.conf.set(k, v)
    assert got == sorted(map(tuple, expected(paths).values()), key=str)


def test_no_conversations_have_no_root(spark):
    assert rows(conversations.prefix_tree(spark.createDataFrame([], TURNS))) == []


def test_very_long_and_repeated_turns(spark):
    turns = [(1, t, "user", "x" * 9) for t in range(3000)] + [(2, t, "user", "x" * 9) for t in range(2999)] + [(2, 5, "user", "x" * 9)]
    got = rows(conversations.prefix_tree(spark.createDataFrame(turns, TURNS)))
    assert len(got) == 3001 and all(r[3] == 2 for r in got)
    assert [r for r in got if r[1] == 0][0][3:7] == (2, 1, 1, 3000 * 9)
