"""Positional inverted index over a corpus, and phrase search for benchmark texts in it.

The index is split by documents: each row holds the terms of a few megabytes of
text in hash order, with the positions of every term.  A search therefore needs
no shuffle.  It starts from each phrase's rarest term, moves its positions by
the term's offset in the phrase, and keeps the starts at which the next rarest
terms are found too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import column, limit_batches, stored
from rillet.llm.words import ALNUM, split_words, text_chunks

#: Test items are searched in blocks of about this many characters: some 30 MB of phrases in a task.
BLOCK_CHARS = 2_000_000
SEGMENT_BYTES = 1 << 20
SEGMENTS_AT_ONCE = 16
INDEX = ("segment long, doc_ids array<long>, bounds binary, terms binary, counts binary, "
         "positions binary")


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of every word of ``docs`` (doc_id, text).

    Per segment: document ids, the first position of each document, distinct
    term hashes in ascending order, and for each term the ascending positions
    at which it stands.
    """

    def index(batches):
        for batch in batches:
            ids = column(batch, "doc_id")
            for part in text_chunks(column(batch, "text"), SEGMENT_BYTES):
                words = split_words(part, ALNUM)
                order = np.argsort(words.hashes, kind="stable").astype(np.int32)
                terms, counts = np.unique(words.hashes, return_counts=True)
                yield pa.RecordBatch.from_pylist([{
                    "segment": 0, "doc_ids": ids[part.rows].to_pylist(),
                    "bounds": words.bounds.astype(np.int32).tobytes(), "terms": terms.tobytes(),
                    "counts": counts.astype(np.int32).tobytes(), "positions": order.tobytes(),
                }], schema=pa.schema([
                    ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("bounds", pa.binary()),
                    ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())]))

    limit_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)
    return stored(rows.withColumn("segment", F.monotonically_increasing_id()), "phrase-index", "zstd")


def phrase_blocks(items: DataFrame, n: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Phrases of the test items, in blocks of bounded size: term hashes, item of each phrase, item ids.

    Every run of ``n`` words is a phrase; shorter items are one phrase, padded
    with zeros.
    """

    def block(ids, texts):
        phrases, owner = [np.zeros((0, n), np.uint64)], [np.zeros(0, np.int64)]
        for part in text_chunks(pa.array(texts, pa.large_string())):
            words = split_words(part, ALNUM)
            for k in range(len(words.bounds) - 1):
                found = words.hashes[words.bounds[k]:words.bounds[k + 1]]
                if 0 < len(found) < n:
                    found = np.concatenate([found, np.zeros(n - len(found), np.uint64)])
                if len(found):
                    windows = np.lib.stride_tricks.sliding_window_view(found, n)
                    phrases.append(windows)
                    owner.append(np.full(len(windows), part.rows.start + k))
        return np.concatenate(phrases), np.concatenate(owner), ids

    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1] or "")
        if size > BLOCK_CHARS:
            yield block(ids, texts)
            ids, texts, size = [], [], 0
    yield block(ids, texts)


def occurrences(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, bounds: np.ndarray,
                phrases: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase, document, start) of every occurrence in one segment.

    With ``slack``, each term may stand up to that many words away from its place.
    """
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases):
        return none, none, none
    used = phrases != 0
    at = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    live = np.flatnonzero((~used | (terms[at] == phrases)).all(axis=1))
    if not len(live):
        return none, none, none
    at, used = at[live], used[live]
    order = np.argsort(np.where(used, counts[at], np.iinfo(np.int32).max), axis=1, kind="stable")
    first = np.cumsum(counts, dtype=np.int64) - counts
    # One ascending key per posting: the term's rank, then the position.
    keys = (np.repeat(np.arange(len(terms)), counts).astype(np.int64) << 32) + positions

    rarest = order[:, 0]
    size = counts[at[np.arange(len(live)), rarest]].astype(np.int64)
    which = np.repeat(np.arange(len(live)), size)
    inside = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
    start = positions[first[at[which, rarest[which]]] + inside].astype(np.int64)
    doc = np.searchsorted(bounds, start, "right") - 1
    start -= rarest[which]
    if slack:
        shifts = np.arange(-slack, slack + 1)
        which, doc = np.repeat(which, len(shifts)), np.repeat(doc, len(shifts))
        start = (start[:, None] + shifts).ravel()
    keep = (start >= bounds[doc]) & (start + used.sum(axis=1)[which] <= bounds[doc + 1])
    which, doc, start = which[keep], doc[keep], start[keep]
    for k in range(1, phrases.shape[1]):
        term = order[which, k]
        base = at[which, term].astype(np.int64) << 32
        low = base + np.maximum(start + term - slack, bounds[doc])
        high = base + np.minimum(start + term + slack, bounds[doc + 1] - 1)
        found = np.searchsorted(keys, low)
        near = keys[np.minimum(found, len(keys) - 1)]
        keep = ~used[which, term] | ((near >= low) & (near <= high))
        which, doc, start = which[keep], doc[keep], start[keep]
    return live[which], doc, start


def find_phrases(index: DataFrame, items: DataFrame, n: int = 10, slack: int = 0) -> DataFrame:
    """Occurrences of the items' phrases of ``n`` words in the indexed documents.

    Words are runs of digits, letters and other non-ASCII characters, with A-Z
    lower-cased.  An item of fewer than ``n`` words, but not none, is one
    phrase.  ``slack`` 0 finds exact phrases; above it, every term may stand
    that many words off its place (proximity).  Returns one row per document:
    ``doc_id``, ``n_words``, ``hits`` (positions of words inside an
    occurrence) and ``items`` (distinct ids, as text, of items with an
    occurring phrase).  NULL texts have no words; repeated documents are
    reported each; an item without an id is named by the empty text.
    """
    sc = index.sparkSession.sparkContext
    found = None
    for phrases, owner, names in phrase_blocks(items, n):
        shared = sc.broadcast((phrases, owner, names))

        def search(batches, shared=shared):
            phrases, owner, names = shared.value
            length = (phrases != 0).sum(axis=1)
            for batch in batches:
                for k in range(len(batch)):
                    row = batch.slice(k, 1).to_pylist()[0]
                    bounds = np.frombuffer(row["bounds"], np.int32)
                    which, doc, start = occurrences(
                        np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32),
                        np.frombuffer(row["positions"], np.int32), bounds, phrases, slack)
                    end = start + length[which]
                    change = np.zeros(bounds[-1] + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, end, -1)
                    hit = np.flatnonzero(np.cumsum(change)[:-1])
                    cut = np.searchsorted(hit, bounds)
                    touched: dict[int, set[str]] = {}
                    for d, item in np.unique(np.stack([doc, owner[which]]), axis=1).T:
                        touched.setdefault(int(d), set()).add(names[item])
                    count = len(row["doc_ids"])
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["segment"]] * count, pa.int64()), pa.array(range(count), pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(bounds).astype(np.int64)),
                        pa.array([hit[cut[d]:cut[d + 1]] - bounds[d] for d in range(count)], pa.list_(pa.int64())),
                        pa.array([sorted(touched.get(d, ())) for d in range(count)], pa.list_(pa.string())),
                    ], ["segment", "place", "doc_id", "n_words", "hits", "items"])

        part = index.mapInArrow(search, "segment long, place long, doc_id long, n_words long, "
                                        "hits array<long>, items array<string>")
        if found is not None:  # the first block has a row for every document
            part = part.where(F.size("hits") > 0)
        limit_batches(index.sparkSession, SEGMENTS_AT_ONCE)
        part = stored(part, "phrase-matches")
        limit_batches(index.sparkSession)
        shared.destroy()
        found = part if found is None else found.union(part)
    return found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("segment", "place")
