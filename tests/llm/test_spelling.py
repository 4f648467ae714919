"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest

from tillroll.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts, least_letters=5, least_count=3):
    n = collections.Counter()
    for t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            n[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    words = {w: c for w, c in n.items() if c >= least_count and len(w) >= least_letters}
    form, near = {}, {}
    for w, c in words.items():
        others = sorted((-words[o], o) for o in words if one_edit(w, o))
        near[w] = len(others)
        form[w] = others[0][1] if others and -others[0][0] >= 2 * c else None
    out = {}
    for w, c in words.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, c, near[w], words[form[w]] if form[w] else None)
    return out


def found(df):
    rows = df.select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("block", [spelling.BLOCK, 3])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # with 3, blocks are dealt to several tasks
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉé", k=rng.randint(4, 6))) for _ in range(500)]
    counted = [w for w in words for _ in range(rng.choice([1, 3, 4, 7, 20, 50]))]
    rng.shuffle(counted)
    long = "ab" * 3000
    texts = [" ".join(counted[k::40]) for k in range(40)]
    texts += [texts[0], None, "", "12 - 34", "House house hOuse houses houses houses,houses;houses_houses",
              f"{long} {long} {long}", " ".join([long + "c"] * 9), "ÉTUDE étude Étude " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    want = expected(texts)
    assert len({w for w, v in want.items() if v[0]}) > 50 and any(v[0] and v[1] != v[0] for v in want.values())
    assert found(spelling.spelling_variants(docs)) == want


def test_no_documents_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
