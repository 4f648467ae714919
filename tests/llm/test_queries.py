"""The corpus queries over a small folder, column by column against plain Python. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import pytest

from tillroll.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(11)
    words = ["alpha", "Beta", "gamma#", "délta", "<b>", "x|y", "omega", "one", "two", "three"]
    prose = [" ".join(rng.choice(words) + str(rng.randint(0, 40)) for _ in range(n)) for n in (70, 90, 120, 60)]
    shared = " ".join(f"passage{k}" for k in range(50))
    return [None, "", " \n\t ", "one", *prose, prose[0], f"{prose[1]} {shared}", f"{shared}\n{prose[2]}",
            "same line\n" * 40, "a b c " * 30, "é" * 900]


TEXTS = dict(enumerate(made_up_texts(), 1))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path


def test_shards_hold_every_text_without_gaps(spark, folder):
    rows = queries.balanced_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in TEXTS.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_compression_query_counts_words_symbols_and_repetition(spark, folder):
    for r in queries.compression_quality(spark, folder).collect():
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed), r.doc_id
        assert not (failed and r.kept)


def test_passage_query_keeps_the_bytes_that_occur_once(spark, folder):
    width, texts = queries.REPEATED_BYTES, {i: (t or "").encode() for i, t in TEXTS.items()}
    often = collections.Counter(t[k:k + width] for t in texts.values() for k in range(len(t) - width + 1))
    for r in queries.repeated_passages_removed(spark, folder).collect():
        text = texts[r.doc_id]
        gone = {k + j for k in range(len(text) - width + 1) if often[text[k:k + width]] > 1 for j in range(width)}
        left = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (
            len(text), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(left).hexdigest()), r.doc_id


def test_near_copy_query_keeps_the_first_of_each_group(spark, folder):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()

    sets = {i: shingles(t) for i, t in TEXTS.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
