"""Stages of the corpus pipeline on small texts made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, n_chars long"


def made_up(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeilmnorst", k=rng.randint(2, 8))) for _ in range(words))


def test_one_row_of_repeated_and_unnamed_copies_is_left(spark):
    repeated, unnamed, mixed, single = (made_up(k) for k in range(4))
    rows = [(5, repeated), (5, repeated), (None, unnamed), (None, unnamed), (None, mixed), (9, mixed), (8, mixed),
            (7, single), (None, made_up(4))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], DOCS).repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    kept = corpus_pipeline.without_repeated_passages(spark, kept, "")
    assert kept.columns == docs.columns
    expected = [(5, repeated), (None, unnamed), (8, mixed), (7, single), (None, made_up(4))]
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == sorted((t, i) for i, t in expected)


def test_a_shared_passage_of_51_short_words_goes(spark):
    rng = random.Random(11)
    passage = " ".join("".join(rng.choices("aeilmnorst", k=4 + k % 2)) for k in range(51))
    assert 250 <= len(passage) < 300
    pages = [made_up(k) for k in range(20, 26)]
    texts = [f"{pages[0]}\n{passage}\n{pages[1]}", f"{pages[2]}\t{passage}\t{pages[3]}", pages[4], pages[5]]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], DOCS)
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert kept == {0: f"{pages[0]}\n\n{pages[1]}", 1: f"{pages[2]}\t\t{pages[3]}", 2: pages[4], 3: pages[5]}


def test_a_leaking_document_without_an_id_goes(spark, scratch):
    # Made-up question and documents.
    item = "Which of the seven lighthouses on the northern coast was built first and by whom? The one at Marrow Point, by Ada Quill."
    folder = f"{scratch}/leaks"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = "The baker opened early and sold bread, rolls and small cakes to people on their way to the harbour market. " * 3
    docs = spark.createDataFrame([(None, clean + item), (None, clean), (4, item + " " + clean), (5, clean)], "doc_id long, text string")
    kept = corpus_pipeline.without_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(5, clean), (None, clean)]


def test_texts_stay_in_place_when_leaking_documents_go(spark, scratch):
    # Made-up question and documents.
    item = "Which of the four canals was dug before the great flood and by whom? The Heron Cut, by Tomas Vell."
    folder = f"{scratch}/few-leaks"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [made_up(k, 400) for k in range(40, 80)]
    texts[7] += " " + item
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")  # less than the texts have
    try:
        kept = corpus_pipeline.without_benchmark_leaks(spark, docs, folder)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan, plan
        assert sorted(r["doc_id"] for r in kept.collect()) == [k for k in range(40) if k != 7]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
