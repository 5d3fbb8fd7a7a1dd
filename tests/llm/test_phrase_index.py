"""Phrase search against a direct scan of the words."""

from __future__ import annotations

import random
import re

import pytest

from rillet.llm import phrase_index


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, n, slack):
    out = []
    for doc_id, text in docs:
        w, hits, found = words(text), set(), set()
        for item_id, phrase in items:
            p = words(phrase)
            for k in range(max(1, len(p) - n + 1)) if p else []:
                window = p[k:k + n]
                for s in range(len(w) - len(window) + 1):
                    if all(term in w[max(0, s + j - slack):s + j + slack + 1] for j, term in enumerate(window)):
                        hits.update(range(s, s + len(window)))
                        found.add(str(item_id))
        out.append((doc_id, len(w), sorted(hits), sorted(found)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("n, slack", [(4, 0), (10, 0), (1, 0), (3, 1)])
def test_search_equals_direct_scan(spark, n, slack):
    rng = random.Random(n)
    text = lambda k: " ".join(rng.choice(["Un", "deux", "été", "a-b", "x", "7", "ß."]) for _ in range(k))
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    items = [(i, text(rng.choice([2, 5, 12]))) for i in range(12)] + [(98, None), (99, " - ")]
    docs += [(100, items[3][1]), (101, f"x {items[4][1]} y"), (101, f"x {items[4][1]} y"),
             (102, None), (103, ""), (104, "--"), (None, items[5][1]), (105, "a " * 5000)]
    index = phrase_index.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    got = phrase_index.find_phrases(index, spark.createDataFrame(items, "item_id long, text string"), n, slack)
    rows = sorted(((r.doc_id, r.n_words, sorted(r.hits), r.items) for r in got.collect()), key=repr)
    assert rows == expected(docs, items, n, slack)


def test_blocks_of_items_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two"), (2, "three four"), (3, "two three")], "item_id long, text string")
    index = phrase_index.build_index(docs)
    monkeypatch.setattr(phrase_index, "BLOCK_CHARS", 3)
    got = {r.doc_id: (sorted(r.hits), r.items) for r in phrase_index.find_phrases(index, items, 2).collect()}
    assert got == {1: ([0, 1, 2, 3], ["1", "2", "3"]), 2: ([0, 1], ["3"])}
    assert phrase_index.find_phrases(index, items.limit(0), 2).count() == 2
    empty = phrase_index.build_index(docs.limit(0))
    assert phrase_index.find_phrases(empty, items, 2).collect() == []
