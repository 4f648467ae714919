"""Documents linked by overlapping n-gram sets, against all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from test_text_operators import made_up, near_groups

from tillroll.llm import jaccard


def groups(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def edited(base: str, rng: random.Random, edits: int) -> str:
    words = base.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [jaccard.BLOCK, 8])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)  # with 8, buckets are dealt to several tasks
    rng = random.Random(2)
    base, passage = made_up(6, seed=1, words=150), made_up(1, seed=7, words=60)[0]
    texts = [edited(base[0], rng, k % 10) for k in range(90)] + [edited(base[1], rng, k % 5) for k in range(20)]
    texts += [t + " " + passage for t in made_up(30, seed=3, words=40)] + base
    texts += [None, "", " \n", "word", "WORD", "one two three four five six", "one two three four five seven",
              "ha " * 500, "Ha " * 700, " ".join(made_up(40, seed=8)), edited(" ".join(made_up(40, seed=8)), rng, 60)]
    want = near_groups(texts)
    assert 8 < len({label for _, label in want.values()} & set(range(110))) < 100
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
    assert groups(jaccard.overlapping_documents(docs.repartition(4))) == want


def test_missing_and_repeated_ids(spark):
    one, two = made_up(2, seed=4)
    docs = spark.createDataFrame([(None, one), (5, one), (None, two), (7, "x"), (7, "y z"), (8, "y z")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in jaccard.overlapping_documents(docs).collect() if r["component_id"])
    assert got == [(0, 5), (5, 5), (7, 7), (7, 7), (8, 7)]
    assert jaccard.overlapping_documents(docs.limit(0)).count() == 0


def test_tree_finds_all_that_a_scan_finds():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 20, (8, jaccard.GROUPS))
    counts = (centres[rng.integers(0, 8, 500)] + rng.integers(0, 3, (500, jaccard.GROUPS))).astype(np.int32)
    sizes = counts.sum(axis=1)
    left, right = jaccard.CountTree(counts, sizes).search(counts[:70], sizes[:70], 80)
    want = {(i, j) for i in range(70) for j in range(500)
            if 180 * np.minimum(counts[i], counts[j]).sum() >= 80 * (sizes[i] + sizes[j])}
    assert set(zip(left.tolist(), right.tolist(), strict=True)) == want and len(want) < 35_000
