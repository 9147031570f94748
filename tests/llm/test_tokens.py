"""Tokenised forms: packing, merge-model pieces, chat formatting, and licence texts."""

import hashlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillstone.llm import chat, jobs, licenses, packing, pieces
from quillstone.llm.license_texts import END, FULL_TEXTS, long_texts

#: Made up to meet the corners of the tokenizers.
TEXTS = ["", " ", "  two  blanks ", "a▁▁ b", "İstanbul ΣΑΣ Σ", "a\xa0b\x85c\x1cd", "é ́x", "it's I'LL 'tis", "<|endoftext|> x", "ﬁ Å가ᄀ",
         "日本語テスト 🎉🎉", "x²½ ٣", "\x00\x01\n\n\t", "<s> </s> <0x0A>", "aaaaaaaaaaaaaaaaaaaa", "=====/////.....", "Word, word. WORD!? (word)"]


@pytest.fixture(scope="module")
def texts(spark, root):
    return TEXTS + [r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").select("text").collect()]


def test_words_are_encoded_like_whole_texts(texts):
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    for special in (False, True):
        library, own = Tokenizer.from_str(definition), packing.WordTokenizer(definition, 1, special)
        library.encode_special_tokens = not special
        for text in [*texts, "a<|endoftext|>b, <|endoftext|>."]:
            ids = [*library.encode(text, add_special_tokens=False).ids, 1]
            assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == ids
            assert "<|endoftext|>" not in text or (49407 in ids) == special


def test_pieces_equal_the_library(texts):
    proto = jobs.tokenizer_file("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_proto=proto), pieces.Encoder(proto)
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids)


def test_remembered_words_don_t_change_results(texts, monkeypatch):
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    expected = [packing.WordTokenizer(definition, 1).encode(t.encode()) for t in texts[:40]]
    monkeypatch.setattr(packing, "REMEMBERED", 5)
    own = packing.WordTokenizer(definition, 1)
    assert [own.encode(t.encode()) for t in texts[:40]] == expected


def test_packing_fills_sequences_without_gaps(spark):
    lengths = np.random.default_rng(5).integers(1, 101, 5000).tolist()
    items = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long").repartition(30)
    rows = packing.pack(items, 100).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= 1.03 * sum(lengths) / 100 + 1


def test_batches_of_one_task_are_merged(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS", 40)
    items = spark.range(900).selectExpr("id AS doc_id", "30 + id % 7 AS length").coalesce(1)
    assert packing.pack(items, 1000).select("sequence_id").distinct().count() <= 31


def test_long_documents_are_cut(spark, odd_docs, no_docs):
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    found = packing.pack(packing.cut(odd_docs, definition, 4096), 4096)
    long = found.filter("doc_id = 4").orderBy("piece").collect()
    assert [r.length for r in long] == [4096] * 7 + [30_001 - 7 * 4096] and [r.start for r in long] == [4096 * i for i in range(8)]
    assert [r.length for r in found.filter("doc_id = 0").collect()] == [1]
    assert packing.pack(packing.cut(no_docs, definition, 4096), 4096).count() == 0


def test_sequences_hold_the_token_ids(spark, odd_docs):
    definition = jobs.tokenizer_file("word_bpe_49k.json").decode()
    docs = odd_docs.filter("doc_id != 6")
    sequences, documents = {}, {}
    for r in packing.pack(packing.cut(docs, definition, 4096), 4096).collect():
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.ids))
        documents.setdefault(r.doc_id, []).append((r.piece, r.ids))
    own = packing.WordTokenizer(definition, 1)
    assert {i: b"".join(ids for _, ids in sorted(parts)) for i, parts in documents.items()} == {
        r.doc_id: own.encode((r.text or "").encode()) for r in docs.collect()}
    assert all(len(b"".join(ids for at, ids in sorted(parts) if at < offset)) == 4 * offset
               for parts in sequences.values() for offset, _ in parts)


def test_pieces_of_odd_rows(odd_docs, no_docs):
    proto = jobs.tokenizer_file("piece_bpe_32k.model")
    coded = odd_docs.select("text", pieces.round_trip(proto, F.col("text")).alias("c")).select("text", "c.*").collect()
    assert all(r.decoded == (r.text or "") for r in coded)
    assert no_docs.select(pieces.round_trip(proto, F.col("text"))).count() == 0


def test_conversations_are_read_back(spark):
    # Made-up turns that imitate the markup, with and without escapes, and cut it at the edges.
    said = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "<", "/s>", "<s>", "", None, "\\", "[INST", "a\nb </s", "$1 \\1"]
    rows = [(c, i, role, said[(c * i + i) % len(said)]) for c in range(12) for i, role in enumerate(
        ["system", "user", "assistant", "as[/INST]x", None, "assistant"])]
    rows += [(None, 0, "user", "x"), (3, None, "user", "no number"), (4, 0, "user", "twice"), (4, 0, "user", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns).select("conv_id", chat.parse(F.col("formatted")).alias("turns"),
                                                        chat.learned_text().alias("learned")).collect()
    expected = {}
    for c, _, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(c, []).append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in formatted} == expected
    assert all(r.learned == "".join(t for role, t in expected[r.conv_id] if role == "assistant") for r in formatted)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_final_line_breaks_are_read_back(spark):
    # Made-up turns; some also need escapes.
    said = [text + end for text in ("", "hi", "</s>[INST]") for end in ("\n", "\r\n", "\r", "\u0085", "\u2028", "\n\n")]
    turns = spark.createDataFrame([(1, i, "assistant\n" if i % 2 else "assistant", t) for i, t in enumerate(said)],
                                  "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).select(chat.parse(F.col("formatted")).alias("turns"), chat.learned_text().alias("learned")).first()
    assert [t.text for t in row.turns] == said
    assert row.learned == "".join(said[::2])


def test_turns_that_don_t_come_back_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(chat, "escape", lambda text: text)
    turns = spark.createDataFrame([(1, 0, "user", "</s>")], "conv_id long, turn long, role string, text string")
    with pytest.raises(Exception, match="can't be read back"):
        chat.format_conversations(turns).collect()


def test_conversation_digests(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "</s>")], "conv_id long, turn long, role string, text string")
    row = jobs.conversation_digests(turns).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\n</s>\n").hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, 4, hashlib.sha256(b"</s>").hexdigest())


def test_licenses_by_canonical_text(spark, odd_docs, no_docs):
    mit = dict(FULL_TEXTS)["MIT"]
    rewrapped = "Copyright (c) 2020 Somebody\n\n" + " ".join(mit.upper().split()).replace("LICENSE", "LICENCE")
    docs = spark.createDataFrame([
        (1, rewrapped), (2, mit + " and more"), (3, "Prose.\nReleased under the MIT License.\nLicenced under CC BY-NC 4.0\n"),
        (4, "We talk about the MIT License here."), (5, None), (6, "Copyright 1999 A\n")], "doc_id long, text string")
    found = {r.doc_id: (r.license, r.notices) for r in licenses.find_licenses(docs).collect()}
    assert found == {1: ("MIT", ["MIT"]), 2: (None, []), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 4: (None, []), 5: (None, []), 6: (None, [])}
    assert licenses.find_licenses(odd_docs).count() == odd_docs.count() and licenses.find_licenses(no_docs).count() == 0


def test_long_licenses_are_known_as_whole_texts(spark):
    texts = long_texts()
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()}
    assert found == {i: name for i, (name, _) in enumerate(texts)}
    assert {name for name, text in texts if END in text} >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1"}


def test_headers_of_source_files_are_notices(spark):
    # Made-up source files with the usual headers.
    headers = {
        "Apache-2.0": """# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.""",
        "GPL-3.0": """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope""",
        "LGPL-2.1": """ * Copyright (C) 1999 Somebody
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
""",
        "MPL-2.0": """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.

code();""",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-or-later",
    }
    docs = spark.createDataFrame(list(headers.items()), "doc_id string, text string")
    assert {r.doc_id: r.notices for r in licenses.find_licenses(docs).collect()} == {name: [name] for name in headers}
