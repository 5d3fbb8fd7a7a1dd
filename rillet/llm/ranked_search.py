"""Ranked lexical search over impact lists with the Best Position Algorithm.

The index is split by documents: each row holds the postings of some megabytes
of text.  Within it, a query's terms each have a list of documents by falling
impact.  A search reads the lists at their first unseen position and looks up
every document it meets in full.  As documents are also met through other
lists, the run of seen positions at the head of a list grows beyond what was
read from it; the impacts just behind these runs bound every unseen document.
The search stops once that bound lies strictly below the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import column, limit_batches, stored
from rillet.llm.words import ALNUM, split_words, text_chunks

SEGMENT_WORDS = 2_000_000
ITEM_BLOCK_BYTES = 4 << 20
FIRST_READ = 8
INDEX = ("n_docs long, n_words long, terms binary, sizes binary, doc_ids binary, lengths binary, "
         "places binary, counts binary")


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of every word of ``docs`` (doc_id, text).

    Per segment: distinct term hashes in ascending order, how many documents
    hold each, those documents and their counts, the documents' ids and lengths.
    Impacts are left to the search, as they follow from the whole corpus: further
    documents can be indexed and united with the table.  Texts without words,
    and rows without an id, are left out.
    """

    def segment(ids: list[np.ndarray], words: list[np.ndarray], lengths: list[np.ndarray]) -> pa.RecordBatch:
        length = np.concatenate(lengths)
        terms, term = np.unique(np.concatenate(words), return_inverse=True)
        keys, counts = np.unique(term * len(length) + np.repeat(np.arange(len(length)), length), return_counts=True)
        sizes = np.bincount(keys // len(length), minlength=len(terms))
        return pa.RecordBatch.from_pylist([{
            "n_docs": len(length), "n_words": int(length.sum()), "terms": terms.tobytes(),
            "sizes": sizes.astype(np.int32).tobytes(), "doc_ids": np.concatenate(ids).tobytes(),
            "lengths": length.astype(np.int64).tobytes(), "places": (keys % len(length)).astype(np.int32).tobytes(),
            "counts": counts.astype(np.int32).tobytes(),
        }], schema=pa.schema([("n_docs", pa.int64()), ("n_words", pa.int64())] + [
            (name, pa.binary()) for name in ("terms", "sizes", "doc_ids", "lengths", "places", "counts")]))

    def index(batches):
        ids, hashes, lengths, size = [], [], [], 0
        for batch in batches:
            doc_ids = column(batch, "doc_id").to_numpy()
            for part in text_chunks(column(batch, "text")):
                words = split_words(part, ALNUM)
                length = np.diff(words.bounds)
                ids.append(doc_ids[part.rows][length > 0])
                hashes.append(words.hashes)
                lengths.append(length[length > 0])
                size += len(words.hashes)
                if size >= SEGMENT_WORDS:
                    yield segment(ids, hashes, lengths)
                    ids, hashes, lengths, size = [], [], [], 0
        if size:
            yield segment(ids, hashes, lengths)

    limit_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(index, INDEX)
    return stored(rows, "impact-index", "zstd")


@dataclass
class Items:
    """Some search items: distinct term hashes, and for each item which of them it holds."""

    ids: pa.Array
    terms: np.ndarray
    weights: np.ndarray
    held: np.ndarray
    bounds: np.ndarray


@dataclass
class Lists:
    """Impact lists of one segment for the terms of some items.

    ``docs`` and ``impacts`` follow each other term by term, by falling impact.
    ``own_terms`` and ``own_impacts`` are the same postings document by document.
    """

    bounds: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray
    own_bounds: np.ndarray
    own_terms: np.ndarray
    own_impacts: np.ndarray


def array(row: dict, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(row[name], kind)


def impact_lists(row: dict, terms: np.ndarray, n_docs: int, n_words: int) -> Lists:
    """The lists of a segment for ``terms``; impacts are those of BM25 in whole numbers."""
    known, sizes = array(row, "terms", np.uint64), array(row, "sizes", np.int32).astype(np.int64)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    size = np.where(known[at] == terms, sizes[at], 0)
    bounds = np.concatenate([[0], np.cumsum(size)])
    from_ = np.repeat((np.cumsum(sizes) - sizes)[at] - bounds[:-1], size) + np.arange(bounds[-1])
    docs, tf = array(row, "places", np.int32)[from_], array(row, "counts", np.int32)[from_].astype(np.int64)
    norm = 50 + 50 * array(row, "lengths", np.int64) * n_docs // n_words
    impacts = 1_000_000_000 * tf // (1000 * tf + 20 * norm[docs])
    term = np.repeat(np.arange(len(terms)), size)
    order, own = np.lexsort((-impacts, term)), np.argsort(docs, kind="stable")
    own_bounds = np.searchsorted(docs[own], np.arange(len(norm) + 1))
    return Lists(bounds, docs[order], impacts[order], own_bounds, term[own], impacts[own])


def look_up(lists: Lists, docs: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Full scores of some documents, from their own postings; none may be without any."""
    size = lists.own_bounds[docs + 1] - lists.own_bounds[docs]
    first = np.cumsum(size) - size
    at = np.repeat(lists.own_bounds[docs] - first, size) + np.arange(size.sum())
    return np.add.reduceat(weight[lists.own_terms[at]] * lists.own_impacts[at], first)


def best_positions(lists: Lists, terms: np.ndarray, weight: np.ndarray, k: int, least: int = 0
                   ) -> tuple[np.ndarray, np.ndarray, int]:
    """Documents that may be among the ``k`` best for ``terms``, their scores, and how many were looked up.

    ``weight`` has one entry per term of the lists, zero for those not searched.
    ``least`` is a score that ``k`` documents elsewhere are known to reach:
    those strictly below it are not needed.
    """
    terms = terms[(lists.bounds[terms + 1] > lists.bounds[terms]) & (weight[terms] > 0)]
    heads, ends = lists.bounds[terms].copy(), lists.bounds[terms + 1]
    seen = np.zeros(len(lists.own_bounds) - 1, bool)
    found, scores, read = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], FIRST_READ
    while True:
        # Best position of each list: everything before it has been seen.
        bound = 0
        for i in range(len(terms)):
            head, end, step = heads[i], ends[i], read
            while head < end:
                unseen = ~seen[lists.docs[head:min(head + step, end)]]
                if unseen.any():
                    head += int(unseen.argmax())
                    break
                head, step = min(head + step, end), 4 * step
            heads[i] = head
            if head < end:
                bound += int(weight[terms[i]] * lists.impacts[head])
        done = np.concatenate(scores)
        if len(done) >= k:
            least = max(least, int(np.partition(done, -k)[-k]))
        if bound == 0 or bound < least:
            return np.concatenate(found), done, int(seen.sum())
        new = np.unique(np.concatenate([lists.docs[h:min(h + read, e)] for h, e in zip(heads, ends)]))
        new = new[~seen[new]]
        seen[new] = True
        found.append(new)
        scores.append(look_up(lists, new, weight))
        read *= 2


def term_weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def item_blocks(items: DataFrame) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Items in blocks of about ``ITEM_BLOCK_BYTES`` of text: ids, all terms, and the terms of each item."""
    texts = stored(items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")), "search-items")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BLOCK_BYTES)
    for block in range(blocks):
        own = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        hashes, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text_chunks(own["text"].combine_chunks()):
            words = split_words(part, ALNUM)
            hashes.append(words.hashes)
            owner.append(np.repeat(np.arange(part.rows.start, part.rows.stop), np.diff(words.bounds)))
        terms, held = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs = np.unique(np.column_stack([np.concatenate(owner), held]), axis=0)
        yield own["item_id"].combine_chunks(), terms, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(own) + 1))


def rank_documents(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of an index for every item (item_id, text).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    go by ascending ``doc_id``, and only scores above zero count.  Rows that
    share an ``item_id``, NULL included, are one item; an item without words finds
    nothing.  Documents that repeat an id are ranked one by one.  Items are
    searched a few megabytes at a time, each block in all segments.
    """
    spark = index.sparkSession
    limit_batches(spark, 4)
    totals = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    n_docs, n_words = totals.docs or 0, totals.words or 0
    best = spark.createDataFrame([], schema)

    for ids, terms, held, bounds in item_blocks(items) if n_docs else ():
        wanted = spark.sparkContext.broadcast(terms)

        def frequencies(batches):
            total = np.zeros(len(wanted.value), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    known, sizes = array(row, "terms", np.uint64), array(row, "sizes", np.int32)
                    at = np.minimum(np.searchsorted(known, wanted.value), len(known) - 1)
                    total += np.where(known[at] == wanted.value, sizes[at], 0)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "df"])

        found = (index.select("terms", "sizes").mapInArrow(frequencies, "term long, df long")
                 .groupBy("term").agg(F.sum("df").alias("df")).toArrow())
        weights = np.zeros(len(terms), np.int64)
        for term, df in zip(found["term"].to_pylist(), found["df"].to_pylist()):
            weights[term] = term_weight(n_docs, df)
        asked = spark.sparkContext.broadcast(Items(ids, terms, weights, held, bounds))

        def search(batches):
            own = asked.value
            none = np.zeros(0, np.int64)
            top = [(none, none)] * len(own.ids)
            for batch in batches:
                for row in batch.to_pylist():
                    lists, doc_ids = impact_lists(row, own.terms, n_docs, n_words), array(row, "doc_ids", np.int64)
                    for i in range(len(own.ids)):
                        mine, weight = own.held[own.bounds[i]:own.bounds[i + 1]], np.zeros(len(own.terms), np.int64)
                        weight[mine] = own.weights[mine]
                        # What earlier segments of this task reached is a bound for this one.
                        least = int(top[i][1][-1]) if len(top[i][1]) == k else 0
                        docs, scores, _ = best_positions(lists, mine, weight, k, least)
                        both = np.concatenate([top[i][0], doc_ids[docs]]), np.concatenate([top[i][1], scores])
                        order = np.lexsort((both[0], -both[1]))[:k]
                        top[i] = both[0][order], both[1][order]
            size = [len(d) for d, _ in top]
            yield pa.RecordBatch.from_arrays(
                [own.ids.take(pa.array(np.repeat(np.arange(len(size)), size))),
                 pa.array(np.concatenate([none, *(d for d, _ in top)])), pa.array(np.concatenate([none, *(s for _, s in top)]))],
                ["item_id", "doc_id", "score"])

        best = best.union(stored(index.mapInArrow(search, schema).where("score > 0"), "search-results"))
        wanted.unpersist()
        asked.unpersist()

    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
