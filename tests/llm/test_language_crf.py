"""Forward-backward against sums over all labelings, and accuracy on invented languages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from rillet.llm import language_crf


@pytest.mark.parametrize("block", [1, 2, 3, 64])
def test_probabilities_equal_sum_over_labelings(monkeypatch, block):
    monkeypatch.setattr(language_crf, "BLOCK", block)
    rng = np.random.default_rng(3)
    sizes = [4, 0, 1, 6, 2, 0, 7]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    factors, moves = rng.random((bounds[-1], 3)), rng.random((3, 3))
    got = language_crf.probabilities(factors, bounds, moves)
    for low, high in zip(bounds[:-1], bounds[1:]):
        want = np.zeros((high - low, 3))
        for path in itertools.product(range(3), repeat=high - low):
            weight = np.prod([factors[low + t, y] for t, y in enumerate(path)]) * np.prod(
                [moves[a, b] for a, b in zip(path, path[1:])])
            want[np.arange(len(path)), list(path)] += weight
        if high > low:
            assert np.allclose(got[low:high], want / want.sum(axis=1, keepdims=True))


def invented(rng, lang, n):
    """Words of an invented language: each has its own syllables and endings."""
    parts, end = {"aa": (["ka", "lo", "mi", "ta"], "en"), "bb": (["zu", "pé", "ri", "lo"], "ó"), "cc": (["sh", "dra", "mi", "we"], "")}[lang]
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) + end for _ in range(n))


def test_languages_of_texts_and_of_words(spark):
    rng = random.Random(8)
    kinds = ["aa", "bb", "cc"]
    rows = [(i, invented(rng, kinds[i % 3], rng.randrange(5, 120)), kinds[i % 3]) for i in range(300)]
    rows += [(1000 + i, rows[0][1], "aa") for i in range(150)]
    rows += [(2000, None, "aa"), (2001, "", "bb"), (2002, "12 — 34 …", "cc"), (2003, "x", None), (None, "ka lo", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "0 AS score", "1 AS runs")
    model = language_crf.fit(docs.where("doc_id % 4 <> 2"))
    assert model.languages == kinds
    # Languages go on more often than they change.
    assert all(model.moves[k, k] == model.moves[k].max() for k in range(3))
    got = {r.doc_id: r for r in language_crf.label_words(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held = [got[i].lang_pred == lang for i, _, lang in rows[:300] if i % 4 == 2]
    assert np.mean(held) > 0.97
    assert all((got[i].lang_pred, got[i].score, got[i].runs) == ("und", 0.0, []) for i in (2000, 2001, 2002))

    first, second = invented(rng, "aa", 30), invented(rng, "bb", 20)
    mixed = spark.createDataFrame([(1, f"{first}. {second}!"), (2, second * 400)], "doc_id long, text string")
    one, long = language_crf.label_words(mixed, model).orderBy("doc_id").collect()
    assert one.lang_pred == "aa" and 0.5 < one.score < 0.7
    assert [r.lang for r in one.runs] == ["aa", "bb"]
    assert one.runs[0].start == 0 and abs(one.runs[1].start - len(first.encode()) - 2) < 25
    assert one.runs[1].end == len(f"{first}. {second}".encode())
    assert long.lang_pred == "bb" and long.score > 0.95


def test_without_known_languages(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, None)], "doc_id long, text string, lang string")
    model = language_crf.fit(docs)
    assert {r.lang_pred for r in language_crf.label_words(docs, model).collect()} == {"und"}
    assert language_crf.label_words(docs.limit(0), model).collect() == []
    one = language_crf.fit(docs.selectExpr("doc_id", "text", "'xx' AS lang"))
    assert [r.lang_pred for r in language_crf.label_words(docs, one).orderBy("doc_id").collect()] == ["xx", "und"]
