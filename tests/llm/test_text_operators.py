"""Operators on documents against brute force, on small texts made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest

from tillroll.llm import compression, decontamination, licences, neardup, packing, quality, repeats, shards, toxicity, warc

DOCS = "doc_id long, text string, source string"


def made_up(n: int, seed: int = 0, words: int = 120) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeilmnorst", k=rng.randint(2, 8))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=words)) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = made_up(12)
    passage = made_up(1, seed=5, words=90)[0]
    return [*base, base[0], base[1] + " one more", base[2] + "\n" + passage, "é" + passage + base[3], None, "", " \n ",
            "word", "ha " * 600, base[4].upper(), base[0], base[5].replace(" ", "  ")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("crowd, few", [(repeats.CROWD, repeats.FEW), (repeats.CROWD, 1), (1, 1)])
def test_repeats_match_a_search_over_all_strings(docs, texts, monkeypatch, crowd, few):
    monkeypatch.setattr(repeats, "CROWD", crowd)  # with 1, windows of every shared fingerprint are named
    monkeypatch.setattr(repeats, "FEW", few)  # with 1, every bucket is settled by ranks
    width, seen = 60, collections.Counter()
    raw = [(t or "").encode() for t in texts]
    for b in raw:
        seen.update(b[k:k + width] for k in range(len(b) - width + 1))
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs, width=width).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(raw):
        gone = bytearray(len(b))
        for k in range(len(b) - width + 1):
            if seen[b[k:k + width]] > 1:
                gone[k:k + width] = b"\1" * width
        assert bytes(got[i]["kept"]) == bytes(x for x, y in zip(b, gone, strict=True) if not y)
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert got[i]["source"] == "s"


def near_groups(texts):
    """Size of the shingle set and smallest linked position of each text, by comparing all pairs."""
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, one in enumerate(sets) for b, two in enumerate(sets)
             if a < b and one and two and 100 * len(one & two) >= 80 * len(one | two)]
    label, before = list(range(len(texts))), None
    while label != before:
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(docs).collect()}
    assert got == near_groups(texts)


def test_a_crowd_of_edited_copies_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)
    rng, words, texts = random.Random(3), made_up(1, seed=9, words=150)[0].split(), []
    for k in range(120):
        edited = list(words)
        for at in rng.sample(range(150), k % 9):
            edited[at] = f"edit{rng.random()}"
        texts.append(" ".join(edited))
    expected = near_groups(texts)
    assert 10 < len({label for _, label in expected.values()}) < 110
    crowd = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(crowd).collect()}
    assert got == expected


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(1)
    for size in (10, 200, 3000):
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        two = one.copy()
        two[:size // 10] = rng.integers(0, 2**63, size // 10, dtype=np.uint64)
        sketches = neardup.signatures([np.unique(one), np.unique(two)])[2].view(np.uint64)
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(np.setxor1d(one, two))


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, packing.default_ranks_file(), 128)
    rows = packing.pack_pieces(pieces, 128, ["doc_id", "piece"]).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = vocabulary.encode(t or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(bytes(p["ids"]) for p in parts), "<u4").tolist() == ids
        assert all(p["length"] == 128 for p in parts[1:])
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128


@pytest.mark.parametrize("lengths, fewest", [
    ([6, 4, 7, 3, 5, 5], 3), ([10] * 3, 3), ([1] * 25, 3), ([6, 6, 6], 3), ([5, 4, 3, 3, 3, 2], 2), ([], 0),
])
def test_packing_finds_the_fewest_sequences(lengths, fewest):
    runs = packing.plan_sequences(dict(collections.Counter(lengths)), 10)
    filled = collections.Counter()
    for length, first, last, per, sequence, _ in runs:
        for k in range(last - first + 1):
            filled[sequence + k // per] += length
    assert len(filled) == fewest and all(v <= 10 for v in filled.values()) and sum(filled.values()) == sum(lengths)


def fewest_by_brute_force(lengths, capacity):
    """The fewest sequences for every subset of the pieces, and the least the last of them then holds."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        ways = []
        for i, length in enumerate(lengths):
            if subset >> i & 1:
                number, held = best[subset ^ 1 << i]
                ways.append((number, held + length) if held + length <= capacity else (number + 1, length))
        best.append(min(ways))
    return best[-1][0]


def test_packing_equals_brute_force_on_small_cases():
    rng = random.Random(5)
    cases = [([2, 2, 2, 3, 3, 3, 3, 4], 11)]
    for _ in range(300):
        capacity = rng.randint(5, 24)
        cases.append(([rng.randint(1, rng.choice([capacity, capacity // 2])) for _ in range(rng.randint(1, 9))], capacity))
    for lengths, capacity in cases:
        runs = packing.plan_sequences(dict(collections.Counter(lengths)), capacity)
        sequences = {sequence + k // per for _, first, last, per, sequence, _ in runs for k in range(last - first + 1)}
        assert len(sequences) == fewest_by_brute_force(lengths, capacity), (lengths, capacity)


def test_shards_are_contiguous_and_balanced(spark):
    sizes = [(None if i == 3 else i, random.Random(i).randint(1, 50)) for i in range(400)] + [(7, 9)] * 5
    rows = shards.byte_balanced_shards(spark.createDataFrame(sizes, "id long, size long"), "size", "id", 8).collect()
    total = collections.Counter()
    for r in rows:
        total[r["shard"]] += r["size"]
    assert max(total.values()) - min(total.values()) <= 100
    order = [-1 if r["id"] is None else r["id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order) and len(rows) == len(sizes)
    for k in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert slots == list(range(len(slots)))


def test_compression_tells_prose_from_repetition(docs):
    rows = {r["doc_id"]: r for r in
            compression.compression_measures(docs).withColumn("ok", compression.within_bands()).collect()}
    assert rows[20]["n_words"] == 600 and rows[20]["n_repeat_words"] == 600 and not rows[20]["ok"]
    assert rows[16]["whole_ratio"] is None and not rows[16]["ok"]


def test_quality_learns_from_heuristics_alone(spark):
    good = made_up(150, seed=3)
    poor = [t.replace(" ", "### ") for t in made_up(40, seed=4)] + ["buy now " * 80] * 10
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*good, *poor, None, ""])], DOCS)
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_scores(rows).collect()}
    assert sum(kept[i] for i in range(150)) >= 148
    assert sum(kept[i] for i in range(150, 202)) <= 1


def test_factorization_machine_on_held_out_texts():
    texts = made_up(600, seed=8, words=40)
    labels = np.array([i % 3 == 0 for i in range(600)], float)
    texts = [t + " nasty words" if label else t for t, label in zip(texts, labels, strict=True)]
    machine = toxicity.fit_machine(texts[:400], labels[:400])
    import pyarrow as pa
    data, offsets = toxicity.text_bytes(pa.array(texts[400:]))
    found = toxicity.terms(data, offsets, toxicity.Hasher(toxicity.LOWER_VALUES))
    assert ((machine.probability(*found, 200) >= 0.5) == labels[400:]).mean() > 0.98


def test_copies_of_a_labelled_text_are_learnt_once(spark):
    rows = [(t, 0) for t in made_up(50)] + [("the same text", 1)] * 500 + [("the same text", 0)] * 20
    sample = toxicity.training_sample(spark.createDataFrame(rows, "text string, toxic int"), 1000).collect()
    assert sorted(map(tuple, sample)) == sorted(set(rows))


def test_benchmark_items_are_found_with_small_changes(spark):
    items = made_up(6, seed=9, words=40)
    changed = items[1].split()
    changed[5] = "other"
    pages = made_up(60, seed=10)
    pages[3] += " " + items[0] + " " + pages[4]
    pages[9] = " ".join(changed) + " " + pages[9]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*pages, None, ""])], DOCS)
    benchmark = spark.createDataFrame([*enumerate(items), (6, None), (7, "")], "item_id long, text string")
    found = decontamination.benchmark_passages(rows, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(3, 0), (9, 1)}


def test_benchmark_items_far_from_their_window_are_found_by_rare_words(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "LEAST_COSINE", 2)  # nothing is that close
    items = [" ".join(t.split()[:5 + k % 11]) for k, t in enumerate(made_up(60, seed=21))]
    pages = made_up(60, seed=22)
    expected = set()
    for k, item in enumerate(items):
        words, part = pages[k].split(), item.split()
        if len(part) > 9:
            part[4] = "other"
        pages[k] = " ".join(words[:k] + part + words[k:])
        expected.add((k, k))
    rows = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, t, t.split()[-1]) for k, t in enumerate(items)],
                                      "item_id long, text string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_passages(rows, benchmark).collect()}
    assert found == expected


def test_benchmark_items_are_found_among_rarer_words_and_in_capitals(spark):
    items = [" ".join(t.split()[:15]) for t in made_up(20, seed=21)]
    accented = "où été à é è ê déjà élève école même très près après forêt fenêtre"
    pages = made_up(200, seed=22)
    for k, item in enumerate(items):
        around = [f"{letter}{'xyz'[k % 3]}{'uvw'[k // 7]}q" for letter in "bcdfgh"] * 8
        pages[k] = " ".join(around[:16] + item.split() + around[:33])
    pages[30] = f"{pages[30]} {accented.upper()} {pages[31]}"
    rows = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (30, accented)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_passages(rows, benchmark).collect()}
    assert found == {(k, k) for k in [*range(20), 30]}


def test_licences_need_their_sentences_in_order(spark):
    rows = spark.createDataFrame([
        (1, "Some text\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.", "s"),
        (2, "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer. Redistribution and use in source and binary forms, with or without\nmodification, "
            "are permitted provided that the following conditions are met:", "s"),
        (3, None, "s"), (4, "a licence for something", "s")], DOCS)
    got = {r["doc_id"]: (r["licence_sentences"], r["licences"]) for r in licences.licence_scan(rows).collect()}
    assert got[1] == (["mit_notice", "apache_notice"], ["MIT", "Apache-2.0"])
    assert got[2] == (["bsd_source", "bsd_grant"], [])
    assert got[3] == got[4] == ([], [])


GNU = """ * This {what} is free software{mark} you can redistribute it and/or modify
 * it under the terms of the GNU {kind}General Public License as published by
 * the Free Software Foundation{stop} either version {version} of the License, or
 * (at your option) any later version."""
NOTICES = {
    "GPL-3.0-or-later": GNU.format(what="program", mark=":", kind="", stop=",", version=3),
    "GPL-2.0-or-later": GNU.format(what="program", mark=";", kind="", stop=";", version=2),
    "AGPL-3.0-or-later": """# it is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as
# published by the Free Software Foundation, either version 3 of the
# License, or (at your option) any later version.""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0-or-later": GNU.format(what="library", mark=":", kind="Lesser ", stop=",", version=3),
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "All rights reserved": "Copyright (c) 2020 Some Company. All rights reserved.",
}


def test_licences_are_known_by_their_wrapped_notices(spark):
    rows = spark.createDataFrame([(k, f"Some file\n\n{t}\n\nSome code") for k, t in NOTICES.items()],
                                 "licence string, text string")
    got = {r["licence"]: r for r in licences.licence_scan(rows).collect()}
    assert {k: r["licences"] for k, r in got.items()} == {k: [k] for k in NOTICES}
    assert got["MIT"]["licence_sentences"] == ["mit_grant", "mit_keep_notice", "as_is"]
    one_line = rows.selectExpr("licence", "regexp_replace(text, '\\\\n[ *#]*', ' ') text").where("licence like '%GPL%'")
    assert all(r["licences"] == [r["licence"]] for r in licences.licence_scan(one_line).collect())


def test_licence_sentences_of_the_caller_are_found(spark):
    rows = spark.createDataFrame([(1, "Hello. Do what you want with it. Bye.")], "doc_id long, text string")
    own = licences.licence_scan(rows, sentences={"free": "do what you want with it"}, rules=(("Free", ("free",)),))
    assert own.first()["licences"] == ["Free"]


def test_audit_finds_exactly_the_damaged_records(spark, scratch):
    from pyspark.sql import functions as F

    # Made-up pages; the second replica is damaged on purpose.
    pages = spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in enumerate([*made_up(300), None, ""])],
                                  "page_id long, url string, html string").withColumn("file", F.col("page_id") % 3)
    damaged = F.when(F.col("page_id") == 40, F.lit("shorter")).when(
        F.col("page_id") == 77, F.translate("html", "a", "b")).otherwise(F.col("html"))
    archives = []
    for name, html in (("one", F.col("html")), ("two", damaged)):
        path = os.path.join(scratch, f"archive-{name}")
        record = warc.resource_record(F.col("url"), html, "2024-01-01T00:00:00Z").alias("record")
        warc.write_archive(pages.select("page_id", "file", record), path, "record", "file", "page_id")
        archives.append(warc.read_archive(spark, path, r"file=([^/]+)/"))
    rows = warc.differing_records(*archives).collect()
    assert sorted((r["uri"], r["replica"]) for r in rows) == [
        (f"http://x/{i}", side) for i in (40, 77) for side in ("first", "second")]
    folder = os.path.join(scratch, "archive-one", "file=1")
    content = b"".join(open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.endswith(".txt"))
    for r in archives[0].where("file = '1'").collect():
        assert content[r["offset"]:].startswith(b"WARC/1.0\r\n")


def test_audit_counts_equal_records(spark):
    schema = "file string, offset long, length long, digest string, uri string"
    far = 3 * warc.RANGE_BYTES
    whole = [("f", 0, 50, "a", "u"), ("f", 50, 50, "b", "v"), ("f", 100, 50, "a", "u"), ("f", far, 50, "a", "u"),
             ("g", 0, 50, "a", "u")]
    for lost in (0, 2, 3):
        part = [r for k, r in enumerate(whole) if k != lost]
        one, two = (spark.createDataFrame(rows, schema) for rows in (whole, part))
        for first, second, name in ((one, two, "first"), (two, one, "second")):
            rows = warc.differing_records(first, second).collect()
            assert [(r["file"], r["digest"], r["replica"]) for r in rows] == [("f", "a", name)]


def test_empty_tables_give_no_rows(spark, no_docs):
    benchmark = spark.createDataFrame([(1, "some words to find")], "item_id long, text string")
    labelled = spark.createDataFrame([], "text string, toxic int")
    for result in (repeats.without_repeats(no_docs), compression.compression_measures(no_docs),
                   neardup.near_duplicates(no_docs), quality.quality_scores(no_docs),
                   toxicity.toxicity_scores(no_docs, labelled), licences.licence_scan(no_docs),
                   decontamination.benchmark_passages(no_docs, benchmark),
                   packing.pack_pieces(packing.token_pieces(no_docs, packing.default_ranks_file(), 64), 64, ["doc_id"]),
                   shards.byte_balanced_shards(no_docs.selectExpr("doc_id", "1L size"), "size", "doc_id", 8)):
        assert result.count() == 0


def test_columns_with_the_names_of_results_are_replaced(spark):
    rows = spark.createDataFrame([(1, "a few words", 5, True, 0.5)], "doc_id long, text string, n_bytes int, kept boolean, score double")
    assert repeats.without_repeats(rows).first()["n_bytes"] == 11
    assert repeats.without_repeats(rows).first()["kept"] == b"a few words"
    assert toxicity.toxicity_scores(rows, rows.selectExpr("text", "1 toxic")).columns.count("score") == 1


@pytest.mark.parametrize("few", [repeats.FEW, 1])
def test_repeats_in_periodic_and_patched_texts(spark, monkeypatch, few):
    monkeypatch.setattr(repeats, "FEW", few)
    rng, width = random.Random(6), 24
    blocks = ["".join(rng.choices("ab", k=rng.randint(3, 40))) for _ in range(12)] + ["ab" * 30, "\0" * 50, "a" * 70]
    texts = ["".join(rng.choices(blocks, k=rng.randint(1, 5))) + "".join(rng.choices("cdefgh", k=rng.randint(0, 50))) for _ in range(80)]
    seen = collections.Counter(t[k:k + width] for t in texts for k in range(len(t) - width + 1))
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.without_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), width=width).collect()}
    for i, t in enumerate(texts):
        gone = {k + j for k in range(len(t) - width + 1) if seen[t[k:k + width]] > 1 for j in range(width)}
        assert got[i] == "".join(c for k, c in enumerate(t) if k not in gone)
