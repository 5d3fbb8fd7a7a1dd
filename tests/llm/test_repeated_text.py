"""Removal of repeated strings against a table of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import repeated_text


def expected(rows, length):
    count = Counter(b[i:i + length] for _, b in rows for i in range(len(b) - length + 1))
    out = []
    for doc_id, b in rows:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if count[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("length", [32, 50, 200])
def test_removal_equals_table_of_strings(spark, length):
    rng = random.Random(length)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(n) for n in (length // 2, length - 9, length, length + 1, 3 * length)]
    texts = ["", None, "a" * (length - 1), "a" * length, "b" * (length + 1), "ab" * length, text(5000)]
    for _ in range(60):
        texts.append("".join(rng.choice([text(rng.randrange(80)), rng.choice(passages)]) for _ in range(rng.randrange(5))))
    texts += [texts[-1], texts[6]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = repeated_text.remove_repeated(docs.withColumn("runs", F.lit(1)), length).collect()
    assert sorted(tuple(r) for r in got) == expected([(i, (t or "").encode()) for i, t in enumerate(texts)], length)


def test_empty_table(spark):
    assert repeated_text.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_common_phrase_with_different_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUSY", 3)
    monkeypatch.setattr(repeated_text, "STRINGS_PER_GROUP", 100)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    phrase, longer = text(40), text(90)
    texts = [text(70) + phrase + text(70) if k % 3 else text(50) + longer for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = repeated_text.remove_repeated(docs, 50).collect()
    assert sorted(tuple(r) for r in got) == expected([(i, t.encode()) for i, t in enumerate(texts)], 50)


def test_strings_of_a_busy_anchor_are_spread():
    rng = np.random.default_rng(1)
    runs = [(k, 10 * k, 7, True, rng.integers(0, 1 << 60, 100, np.uint64)) for k in range(200)]
    dealt = repeated_text.deal(runs, 16)
    sizes = [len(b) // 8 for b in dealt.column("hashes").to_pylist()]
    assert len(sizes) == 16 and sum(sizes) == 20_000 and max(sizes) < 2 * min(sizes)
    together = repeated_text.deal([(*r[:3], False, r[4]) for r in runs], 16)
    assert len(together) == 1 and together.column("hashes")[0].as_py() == b"".join(r[4].tobytes() for r in runs)
