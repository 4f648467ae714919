"""Texts that once stopped a task: endless runs, many licence lines, words of special tokens. All are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tillroll.llm import licences, packing


def test_pieces_of_awkward_texts_hold_the_vocabularys_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["stop <|endoftext|> here<|endoftext|>", "<|end of|> text", "a" + " " * 1_000_000 + "b", "\n" * 20_000, "a <| b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got: dict = {}
    for r in packing.token_pieces(docs, packing.default_ranks_file(), 2048).orderBy("doc_id", "piece").collect():
        got.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    for i, text in enumerate(texts):
        assert got[i] == [*vocabulary.encode(text, add_special_tokens=False).ids, 0]


def test_thousands_of_licence_lines(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
           "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.\n")
    docs = spark.createDataFrame([(gpl + "All rights reserved.\n" * 20_000,), ("All rights reserved.\n" * 20_000 + gpl,)], "text string")
    first, last = licences.licence_scan(docs).collect()
    assert first["licences"] == last["licences"] and len(first["licence_sentences"]) > 20_000
    assert any("GPL" in name for name in first["licences"])
