"""Removal of byte strings that occur more than once in a corpus.

Every string of a fixed length contains one anchor, its sixteen bytes with the
smallest hash.  Equal strings have equal anchors, so only strings whose anchor
occurs more than once need to be compared.  Neighbouring strings with one anchor
form a run.  Runs that are equal as a whole, as in copied documents, are settled
by one hash each; of every kind, one is then compared string by string with the
other runs of its anchor.  A common phrase with ever new text around it gives its
anchor one run per document; the strings of such a busy anchor are dealt out by
their own hashes, so that many tasks share them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import column, limit_batches, stored
from rillet.llm.words import Texts, mix, text_chunks

GRAM = 16
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: An anchor with more kinds of runs than this is busy.
BUSY = 1_000
#: Mean number of strings compared at once, and how many a task holds before it hands them on.
STRINGS_PER_GROUP, HELD = 2_000_000, 2_000_000
COMPARED = ["doc_ids", "firsts", "sizes", "hashes"]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the sixteen bytes from every position."""
    lanes = np.ndarray((max(len(data) - 7, 0),), "<u8", np.ascontiguousarray(data), strides=(1,))
    return mix(lanes[:-8] ^ mix(lanes[8:] + FACTOR)) if len(data) >= GRAM else np.zeros(0, np.uint64)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position, joined from those of shorter strings."""
    out, size = gram_hashes(data), GRAM
    while size * 2 <= length:
        out, size = mix(out[:-size] * FACTOR ^ out[size:]), size * 2
    rest = length - size
    return out if not rest else mix(out[:-rest] * FACTOR ^ out[rest:])


def anchor_runs(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive strings with one anchor: its hash, the text, first and last start in the text.

    The anchor is a place: where a hash repeats within a string, the leftmost counts.
    """
    low, size, grams = gram_hashes(texts.data), 1, length - GRAM + 1
    if len(texts.data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    place = np.arange(len(low), dtype=np.int32)

    def lower(step: int) -> tuple[np.ndarray, np.ndarray]:
        right = low[step:] < low[:-step]
        return np.where(right, low[step:], low[:-step]), np.where(right, place[step:], place[:-step])

    while size * 2 <= grams:
        (low, place), size = lower(size), size * 2
    if grams > size:
        low, place = lower(grams - size)
    start = np.arange(len(low))
    text = np.searchsorted(texts.offsets, start, "right") - 1
    whole = start + length <= texts.offsets[text + 1]
    start, text, low, place = start[whole], text[whole], low[whole], place[whole]
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    base = texts.offsets[text[first]]
    return low[first].view(np.int64), text[first], start[first] - base, start[last] - base if len(first) else first


def deal(runs: list[tuple], groups: int) -> pa.RecordBatch:
    """Deal runs (doc_id, first start, anchor, busy, string hashes) out to groups, one row for each.

    All runs of an anchor go to one group; of a busy one, every string goes to the group of its hash.
    """
    doc, first, anchor, busy = (np.array(c) for c in list(zip(*runs))[:4])
    hashes, size = np.concatenate([r[4] for r in runs]), np.array([len(r[4]) for r in runs])
    pieces = np.where(busy, size, 1)
    run = np.repeat(np.arange(len(runs)), pieces)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = (np.cumsum(size) - size)[run] + inside
    group = mix(np.where(busy[run], hashes[begin], anchor.view(np.uint64)[run])) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    run, inside, begin, group = run[order], inside[order], begin[order], group[order]
    size = np.where(busy[run], 1, size[run])
    ends = np.cumsum(size)
    hashes = hashes[np.repeat(begin - ends + size, size) + np.arange(ends[-1])]
    cuts = np.append(np.flatnonzero(np.diff(group, prepend=group[:1] + np.uint64(1))), len(group))
    columns = [[values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for values in (doc[run], first[run] + inside, size)]
    bounds = np.append(0, ends)[cuts]
    columns.append([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])])
    return pa.RecordBatch.from_arrays(
        [pa.array(group[cuts[:-1]].view(np.int64)), *(pa.array(c, pa.binary()) for c in columns)], ["group", *COMPARED])


def compare(table: pa.Table, length: int) -> pa.Table:
    """(doc_id, start, end) of the ranges covered by strings that stand more than once in a group."""
    doc, begin, size, hashes = (
        np.frombuffer(b"".join(table[c].to_pylist()), np.uint64 if c == "hashes" else np.int64) for c in COMPARED)
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = count[which] > 1
    run = np.repeat(np.arange(len(size)), size)[again]
    start = begin[run] + np.flatnonzero(again) - (np.cumsum(size) - size)[run]
    order = np.lexsort((start, doc[run]))
    doc, start = doc[run][order], start[order]
    # Strings that touch or overlap cover one range.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + length)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[:len(first)] - 1
    return pa.table([doc[first], start[first], start[last] + length], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end) of byte ranges covered by strings that occur elsewhere too; they may overlap."""

    def anchors(batches):
        for batch in batches:
            ids = column(batch, "doc_id")
            for part in text_chunks(column(batch, "text")):
                anchor, text, first, last = anchor_runs(part, length)
                # A run is shorter than a string, so its first and last string cover all of it.
                found, base = window_hashes(part.data, length), part.offsets[text]
                kind = mix(found[base + first] * FACTOR ^ found[base + last]) if len(text) else anchor
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array((kind + (last - first).astype(kind.dtype)).view(np.int64)),
                     ids[part.rows].take(pa.array(text)), pa.array(first), pa.array(last)],
                    ["anchor", "kind", "doc_id", "first", "last"])

    def hashes(batches):
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                found = window_hashes(np.frombuffer(row["text"].encode(), np.uint8), length)
                held += [(row["doc_id"], r["first"], r["anchor"], r["busy"], found[r["first"]:r["last"] + 1]) for r in row["runs"]]
                size += len(found)
                if size > HELD:
                    yield deal(held, groups)
                    held, size = [], 0
        if held:
            yield deal(held, groups)

    runs = docs.mapInArrow(anchors, "anchor long, kind long, doc_id long, first long, last long")
    same = Window.partitionBy("anchor")
    alike = Window.partitionBy("anchor", "kind")
    shared = stored(
        runs.select("*", F.count("*").over(alike).alias("copies"), F.row_number().over(alike.orderBy("doc_id", "first")).alias("copy"))
        .select("*", F.count("*").over(same).alias("n"), (F.min("kind").over(same) != F.max("kind").over(same)).alias("mixed"),
                (F.count_if(F.col("copy") == 1).over(same) > BUSY).alias("busy"))
        .where("n > 1"), "shared-anchors")
    whole = shared.where("copies > 1").select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    asked = stored(shared.where("mixed AND copy = 1").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "first", "last", "busy")).alias("runs")), "compared-runs")
    strings = asked.select(F.explode("runs").alias("r")).agg(F.sum(F.col("r.last") - F.col("r.first") + 1)).first()[0]
    groups = 1 + (strings or 0) // STRINGS_PER_GROUP
    schema = "group long, " + ", ".join(f"{c} binary" for c in COMPARED)
    return whole.union(
        docs.join(asked.hint("merge"), "doc_id").mapInArrow(hashes, schema)
        .groupBy("group").applyInArrow(lambda table: compare(table, length), "doc_id long, start long, end long"))


def remove_repeated(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id``, unique, and ``text``, taken as UTF-8.  Strings never
    cross documents; the other start may lie in the same document, and overlaps
    count.  All occurrences go, judged on the text as given.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes
    that stay.  NULL and texts shorter than ``length`` stay as they are, as do rows
    without an id; rows that repeat an id must repeat its text.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def cut(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                data = np.frombuffer(row["text"].encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for span in row["spans"] or ():
                    change[span["start"]] += 1
                    change[span["end"]] -= 1
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((row["doc_id"], len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k == 4 else pa.int64()) for k, c in enumerate(zip(*rows))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    spans = stored(repeated_spans(docs, length).groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    # The spans grow with the corpus, so no size of it has them broadcast.
    return docs.join(spans.hint("merge"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
