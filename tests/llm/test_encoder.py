"""Ids assembled from distinct words equal the tokenizer's ids of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rillet.llm import encoder
from rillet.llm.words import text_chunks

ODD = ["", " ", None, "a", "It's I'LL don't  x\ty\r\nz", " a b　c\x85d\x1ce", "ΑΣ ΑΣ. ΣΑΣ İstanbul",
       "é ́e a ́", "<|endoftext|> a<|endoftext|>b <|startoftext|>", "<|end oftext|>", "😀👩‍👩‍👧 ١٢٣",
       "\x00\x01 \x7f", "a" * 3000 + " b", " x  ﻿y"]


def check(texts, size):
    path = encoder.tokenizer_file("word_bpe_49k.json")
    own = encoder.WordEncoder(path)
    for part in text_chunks(pa.array(texts), size):
        ids, bounds = own.encode(part, 1)
        whole = own.tokenizer.encode_batch_fast([t or "" for t in texts[part.rows]], add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids + [1] for e in whole]
        assert bounds[-1] == len(ids)


def test_odd_texts():
    for size in (1, 100, 1 << 20):
        check(ODD, size)


def test_corpus_texts(data_root):
    check(pq.read_table(f"{data_root}/sf0.01/documents.parquet")["text"].to_pylist(), 1 << 20)


def test_forgetting_words(monkeypatch):
    monkeypatch.setattr(encoder, "MOST_WORDS", 3)
    check(ODD, 1)
