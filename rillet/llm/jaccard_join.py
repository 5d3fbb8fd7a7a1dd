"""Exact Jaccard join of documents on word n-grams, with token-combination prefixes.

A document is the set of its distinct word shingles.  Two sets with a Jaccard
similarity of at least t share at least t of either set, so when both list
their shingles in one global order, short prefixes of the lists must meet.
Shingles outside the frequent class are indexed alone.  Frequent ones would put
thousands of unrelated documents under one key; for them the prefix is extended
and pairs of shingles from the same sub-class are indexed instead.  Candidates
that pass a size test and a bound on the symmetric difference are verified on
the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import column, components, limit_batches, stored
from rillet.llm.words import NOT_SPACE, mix, shingles, split_words, text_chunks

BITMAP = [f"bits{k}" for k in range(16)]
LARGE_SET, WIDE_BITS = 1_000, 8_192
FLUSH = 4_000_000


def document_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text of a batch."""
    for part in text_chunks(texts):
        hashes, bounds = shingles(split_words(part, NOT_SPACE), n)
        for k in range(len(bounds) - 1):
            yield part.rows.start + k, np.unique(hashes[bounds[k]:bounds[k + 1]])


def frequent_shingles(docs: DataFrame, n: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and frequency ranks of the shingles found in many documents.

    A shingle is frequent when its documents are at least one ``limit``-th of
    all shingle occurrences, so there are never more than ``limit`` of them,
    however large the corpus.  Tasks leave out shingles they saw once; the
    class only steers the index, results do not depend on it.
    """

    def count(batches):
        held, size, total = np.empty(FLUSH, np.uint64), 0, 0

        def repeated():
            own = held[:size]
            own.sort()
            first = np.flatnonzero(np.diff(own, prepend=~own[:1]))
            counts = np.diff(first, append=size)
            keep = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(own[first[keep]].view(np.int64)), pa.array(counts[keep])], ["shingle", "n"])

        for batch in batches:
            for _, found in document_sets(column(batch, "text"), n):
                total += len(found)
                if size + len(found) > FLUSH and size:
                    yield repeated()
                    size = 0
                # A set larger than the buffer holds every shingle once.
                if len(found) <= FLUSH:
                    held[size:size + len(found)] = found
                    size += len(found)
        if size:
            yield repeated()
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([total], pa.int64())], ["shingle", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    total = counts.where("shingle IS NULL").first()
    least = max(2, -(-(total.n if total else 0) // limit))
    common = counts.where(F.col("shingle").isNotNull() & (F.col("n") >= least)).toArrow()
    hashes = common["shingle"].to_numpy().view(np.uint64)
    order = np.lexsort((hashes, common["n"].to_numpy()))
    rank = np.empty(len(hashes), np.int32)
    rank[order] = np.arange(len(hashes), dtype=np.int32)
    by_hash = np.argsort(hashes)
    return hashes[by_hash], rank[by_hash]


def signatures(found: np.ndarray, common: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one set: any two sets similar enough share at least one.

    Rare shingles precede frequent ones.  ``missing`` shingles of a set may be
    absent from a similar one, so a prefix of ``missing + 1`` rare shingles
    must contain a shared one.  A prefix that reaches into the frequent class
    is extended until the shared shingles cannot all lie in different
    sub-classes: then two of them form a shared pair.  The number of
    sub-classes follows the size of the larger set, so pairs stay
    proportional to the prefix.
    """
    size = len(found)
    missing = size - -(-percent * size // 100)
    at = np.searchsorted(common, found)
    at[at == len(common)] = 0
    frequent = common[at] == found if len(common) else np.zeros(size, bool)
    rare = found[~frequent]
    if len(rare) > missing or size < 2:
        return found[:1] if size < 2 else rare[:missing + 1]
    tail = found[frequent][np.argsort(rank[at[frequent]])]
    keys = [rare]
    for power in {size.bit_length(), (size * 100 // percent).bit_length()}:
        classes = max(1, (100 - percent) * (1 << power) // 800)
        kind = tail % np.uint64(classes)
        new = np.zeros(len(tail), np.int64)
        new[np.unique(kind, return_index=True)[1]] = 1
        length = len(rare) + 1 + np.arange(len(tail))
        enough = np.flatnonzero(length - missing > np.cumsum(new))
        used = slice(0, enough[0] + 1 if len(enough) else len(tail))
        order = np.lexsort((tail[used], kind[used]))
        token, group = tail[used][order], kind[used][order]
        for step in range(1, len(token)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            pair = token[:-step][same] * np.uint64(0x9E3779B97F4A7C15) ^ token[step:][same]
            keys.append(mix(pair + np.uint64(power)))
    return np.concatenate(keys)


def parity(found: np.ndarray, bits: int) -> np.ndarray:
    """Which of ``bits`` positions an odd number of shingles fall on, as longs."""
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def index_documents(docs: DataFrame, n: int, percent: int, max_frequent: int) -> DataFrame:
    """Per document: set size, set name, index keys, and parity maps of the set.

    A parity map tells for each bit whether an odd number of shingles fall on
    it.  All sets have 1024 bits; large ones, which would flood those, also a
    wide map.
    """
    common, rank = frequent_shingles(docs, n, max_frequent)
    shared = docs.sparkSession.sparkContext.broadcast((common, rank))

    def index(batches):
        common, rank = shared.value
        for batch in batches:
            ids = column(batch, "doc_id")
            rows, size, name, bits, wide, keys = [], [], [], [], [], []
            for row, found in document_sets(column(batch, "text"), n):
                rows.append(row)
                size.append(len(found))
                name.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)) if len(found) else None)
                bits.append(parity(found, 1024))
                wide.append(parity(found, WIDE_BITS) if len(found) > LARGE_SET else None)
                keys.append(signatures(found, common, rank, percent).view(np.int64))
            if not rows:
                continue
            bits = np.array(bits)
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(size, pa.int64()), pa.array(name, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys))),
                 pa.array(wide, pa.list_(pa.int64()))] + [pa.array(bits[:, k]) for k in range(16)],
                ["doc_id", "n_shingles", "node", "keys", "wide", *BITMAP])

    schema = "doc_id long, n_shingles long, node long, keys array<long>, wide array<long>, " + \
        ", ".join(f"{b} long" for b in BITMAP)
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, schema), "sets")


def within(differing: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with so many differing shingles can be similar."""
    return differing * (100 + percent) <= (a + b) * (100 - percent)


def may_be_similar(percent: int) -> Column:
    """No similar pair fails this: the sizes fit, and every differing parity bit is a differing shingle."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    differing = sum((F.bit_count(F.col(f"a.{k}").bitwiseXOR(F.col(f"b.{k}"))) for k in BITMAP), F.lit(0))
    return (percent * F.greatest(a, b) <= 100 * F.least(a, b)) & within(differing, a, b, percent)


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set names whose sets are similar, counted on whole sets."""
    large = sets.where("wide IS NOT NULL").select("node", "n_shingles", "wide").dropDuplicates(["node"])
    differing = F.aggregate(F.zip_with("l.wide", "r.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, x: total + x)
    pairs = (pairs.distinct().alias("p").join(large.alias("l"), F.col("p.a") == F.col("l.node"), "left")
             .join(large.alias("r"), F.col("p.b") == F.col("r.node"), "left"))
    pairs = stored(pairs.where(differing.isNull() | within(differing, F.col("l.n_shingles"), F.col("r.n_shingles"), percent))
                   .select("p.a", "p.b"), "candidates")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = stored(sets.select("node", "doc_id").join(nodes, "node", "left_semi")
                    .groupBy("node").agg(F.min("doc_id").alias("doc_id")), "candidate-texts")

    def expand(batches):
        for batch in batches:
            texts = column(batch, "text")
            found = [s for _, s in document_sets(texts, n)]
            if found:
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
                values = pa.array(np.concatenate(found).view(np.int64))
                name = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values)],
                    ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen.select("doc_id"), "doc_id", "left_semi")
    full = stored(texts.mapInArrow(expand, "node long, shingles array<long>")
                  .join(nodes, "node", "left_semi").dropDuplicates(["node"]), "candidate-sets")
    both = (pairs.join(full.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(full.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return stored(both.where(100 * shared >= percent * union).select("a", "b"), "similar")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, max_frequent: int = 1 << 21) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest ``doc_id`` reachable over links.  Words are
    runs of characters other than ASCII white space, with A-Z lower-cased; a
    text with fewer than ``n`` words is one shingle.  NULL, empty and blank
    texts have no shingle and link with nothing.  Equal texts, repeated rows
    and repeated ids always share a group; an empty table gives no rows.
    ``percent`` is 51 to 100.

    Sets that share a key are first compared with one of them, the most copied
    text; the remaining pairs are looked at only between groups that are still
    apart, so thousands of near copies do not produce all their pairs.
    """
    if not 51 <= percent <= 100:
        raise ValueError("percent must be between 51 and 100")
    limit_batches(docs.sparkSession)
    sets = index_documents(docs, n, percent, max_frequent)
    named = sets.where("node IS NOT NULL")
    facts = named.select("node", "n_shingles", *BITMAP).dropDuplicates(["node"])
    once = named.groupBy("node").agg(F.first("keys").alias("keys"), F.count("*").alias("copies"))
    keyed = once.select("node", "copies", F.explode(F.array_distinct("keys")).alias("key"))
    sharing = Window.partitionBy("key")
    shared = keyed.select("key", "node", F.count("*").over(sharing).alias("members"), F.max(
        F.struct("copies", F.xxhash64("node", "key"), "node")).over(sharing)["node"].alias("hub"))
    members = stored(shared.where("members > 1").drop("members"), "shared-keys")

    spokes = members.where("node <> hub").select("node", "hub").distinct().alias("s")
    stars = (spokes.join(facts.alias("a"), F.col("s.node") == F.col("a.node"))
             .join(facts.alias("b"), F.col("s.hub") == F.col("b.node")).where(may_be_similar(percent)))
    first = verified(stars.select(F.least("s.node", "s.hub").alias("a"), F.greatest("s.node", "s.hub").alias("b")),
                     docs, sets, n, percent)
    merged = members.join(components(first), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    apart = merged.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = (merged.join(apart.where("low <> high").select("key"), "key", "left_semi")
            .select("key", "node", "component").join(facts, "node"))
    pairs = rest.alias("a").join(
        rest.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.component") != F.col("b.component")) & may_be_similar(percent))
    second = verified(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), docs, sets, n, percent)

    linked = sets.select("doc_id", "n_shingles", "node").join(components(first.union(second)), "node", "left")
    linked = linked.withColumn("component", F.coalesce("component", "node"))
    smallest = linked.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return linked.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
