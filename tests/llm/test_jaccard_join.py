"""Similar document groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rillet.llm import jaccard_join


def expected(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    low = {}
    for i, (doc_id, _) in enumerate(rows):
        low[root(i)] = min(low.get(root(i), doc_id), doc_id)
    return sorted((d, len(sets[i]), low[root(i)]) for i, (d, _) in enumerate(rows))


def invented_corpus(seed):
    """Made-up texts: near copies of a few bases, a shared passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice("xyz") + str(rng.randrange(40))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", "  \n", "One", "one", "ONE two", "one  two", "É é", "é é", "x " * 400]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([8, 30, 90, 300]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    for _ in range(25):
        texts.append(passage + " " + " ".join(word() for _ in range(rng.randrange(9))))
    for _ in range(3):
        long = [word() + str(i % 700) for i in range(1500)]
        for edits in (0, 30, 90):
            copy = list(long)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[-1], texts[20]]
    rng.shuffle(texts)
    return [(7 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("n, percent, max_frequent", [(3, 90, 1 << 20), (5, 80, 1), (3, 90, 2000), (2, 60, 400)])
def test_groups_equal_brute_force(spark, n, percent, max_frequent):
    rows = invented_corpus(n * percent)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    got = jaccard_join.similar_groups(docs.selectExpr("*", "1 AS node", "2 AS keys"), n, percent, max_frequent)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, n, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similar_groups(docs).collect() == []
