"""Toxic passages as maximum-scoring segments of token log-odds.

Each word scores its log-odds of standing in a toxic rather than a clean
document, under a Dirichlet prior; words without clear evidence score slightly
below zero.  One linear scan finds every maximal segment.  How surprising the
best segments of a text are follows from extreme-value statistics, which take
its length into account, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import column, limit_batches, stored
from rillet.llm.words import ALNUM, LOWER, Texts, Words, hash_spans, mix, shingles, split_words, text_chunks

STEM_BYTES = 6
PRIOR = 2.0
CLEAR = 4.0  # standard errors: about 100,000 words are tested, and few may pass by chance
DRIFT = 0.1
COPY_WORDS = 5


@dataclass
class Model:
    """Hashes and scores of telling words and stems, and the calibration of segment scores."""

    hashes: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    size: float = 0.0
    slope: float = 1.0
    offset: float = 0.0


def features(texts: Texts) -> tuple[Words, np.ndarray]:
    """Words, and the hash of each word's first bytes."""
    words = split_words(texts, ALNUM)
    ends = np.minimum(words.ends, words.starts + STEM_BYTES)
    return words, hash_spans(LOWER[texts.data], words.starts, ends) ^ np.uint64(1)


def word_scores(model: Model, texts: Texts) -> tuple[Words, np.ndarray]:
    """The telling words of the texts, else their stems; all others score zero."""
    words, stems = features(texts)
    score = np.zeros(len(stems))
    if len(model.hashes):
        for hashes in (stems, words.hashes):
            at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
            found = model.hashes[at] == hashes
            score[found] = model.scores[at[found]]
    return words, score


def maximal_segments(places: np.ndarray, scores: np.ndarray, drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """All maximal scoring segments (score, first word, last word), in linear time.

    ``places`` are the words that score above zero; every other word costs
    ``drift``.  No segment can be made longer or shorter without losing score.
    """
    found: list[tuple[float, float, int, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= drift * (place - last - 1)
        low, high, first = total, total + score, place
        while found:
            # Skip back to the nearest segment that began lower; join unless it ended higher.
            k = len(found) - 1
            while k >= 0 and found[k][0] >= low:
                k -= 1
            if k < 0 or found[k][1] >= high:
                break
            low, first = found[k][0], found[k][2]
            del found[k:]
        found.append((low, high, first, place))
        total, last = total + score, place
    return [(high - low, first, end) for low, high, first, end in found]


def surprise(segments: list[float], length: int, model: Model) -> float:
    """Negative log of the chance of segments this good in a clean text of this length."""
    best, total = 0.0, 0.0
    for r, score in enumerate(sorted(segments, reverse=True), 1):
        total += model.decay * score - model.size - math.log(max(length, 1))
        if total <= 0:
            break
        best = max(best, total - (r - 1) * math.log(total) + math.lgamma(r + 1) + math.lgamma(r) if total > r else 0)
    return best


def evidence(model: Model, texts: pa.Array) -> list[tuple[float, float, int, list[tuple[int, int]]]]:
    """Per text: surprise, best segment score, words, and byte spans of the segments."""
    out = []
    for part in text_chunks(texts):
        words, score = word_scores(model, part)
        hot = np.flatnonzero(score > 0)
        cut = np.searchsorted(hot, words.bounds)
        for k in range(len(words.bounds) - 1):
            own, base = hot[cut[k]:cut[k + 1]], words.bounds[k]
            segments = maximal_segments(own - base, score[own]) if len(own) else []
            length = int(words.bounds[k + 1] - base)
            out.append((surprise([s for s, _, _ in segments], length, model), max([0.0, *(s for s, _, _ in segments)]),
                        length, [(int(words.starts[base + a] - part.offsets[k]), int(words.ends[base + b] - part.offsets[k]))
                                 for _, a, b in segments]))
    return out


def without_copies(examples: DataFrame) -> DataFrame:
    """One text of each label (``text``, ``toxic``) for every group of copies, with a ``content`` number.

    Copies are no independent evidence, and would stand on both sides of any
    split.  Texts count as copies if the smallest hash of their five-word
    shingles agrees, under either of two hash functions; of near copies with
    four fifths in common, 96% do.
    """

    def mark(batches):
        for batch in batches:
            marks = [np.zeros((0, 2), np.uint64)]
            for part in text_chunks(column(batch, "text")):
                hashes, bounds = shingles(split_words(part, ALNUM), COPY_WORDS)
                least = np.zeros((len(bounds) - 1, 2), np.uint64)
                filled = bounds[:-1] < bounds[1:]
                for k, values in enumerate((hashes, mix(hashes))):
                    least[filled, k] = np.minimum.reduceat(values, bounds[:-1][filled]) if filled.any() else 0
                marks.append(least)
            marks = np.concatenate(marks).view(np.int64)
            yield pa.RecordBatch.from_arrays([column(batch, "text"), column(batch, "toxic"), pa.array(marks[:, 0]), pa.array(marks[:, 1])],
                                             ["text", "toxic", "content", "other"])

    texts = examples.select("text", "toxic").mapInArrow(mark, "text string, toxic int, content long, other long")
    for key in ("content", "other"):
        texts = texts.groupBy("toxic", key).agg(F.min(F.struct(F.xxhash64("text"), "content", "other", "text")).alias("kept")).select(
            "toxic", "kept.content", "kept.other", "kept.text")
    return texts.select("text", "toxic", "content")


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Model:
    """Learn word scores and calibration from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL is skipped).  At most
    ``max_examples`` documents are used, chosen by a hash of their id, and copies
    among them count once.  Two thirds, parted by content, give the word scores,
    the rest the calibration.  Without both kinds of documents, the model finds
    nothing toxic.
    """
    limit_batches(docs.sparkSession)
    chosen = stored(labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long"))
                    .agg(F.max("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "toxicity-labels")
    known = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    examples = stored(without_copies(known).select(
        "text", "toxic", (F.pmod(F.xxhash64("content"), F.lit(3)) < 2).alias("first")), "toxicity-examples")

    def count(batches):
        for batch in batches:
            toxic = column(batch, "toxic").to_numpy()
            held: tuple[list, list] = ([], [])
            for part in text_chunks(column(batch, "text")):
                words, stems = features(part)
                for k, label in enumerate(toxic[part.rows]):
                    own = slice(words.bounds[k], words.bounds[k + 1])
                    held[label].append(np.unique(np.concatenate([words.hashes[own], stems[own]])))
            for label in (0, 1):
                if held[label]:
                    values, n = np.unique(np.concatenate(held[label]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values.view(np.int64)), pa.array(n * label), pa.array(n * (1 - label))], ["word", "y1", "y0"])

    kinds = dict(examples.where("first").groupBy("toxic").count().toArrow().to_pandas().values.tolist())
    none = np.zeros(0)
    if len(kinds) < 2:
        return Model(none.astype(np.uint64), none, offset=-6.0)
    share = kinds[1] / (kinds[0] + kinds[1])
    one, zero = F.col("y1") + PRIOR * share, F.col("y0") + PRIOR * (1 - share)
    telling = (examples.where("first").select("text", "toxic").mapInArrow(count, "word long, y1 long, y0 long")
               .groupBy("word").agg(F.sum("y1").alias("y1"), F.sum("y0").alias("y0"))
               .withColumn("score", F.log(one / zero) - math.log(share / (1 - share)))
               .where(F.col("score") > CLEAR * F.sqrt(1 / one + 1 / zero)).select("word", "score").toArrow())
    hashes = telling["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = Model(hashes[order], telling["score"].to_numpy()[order])

    def measure(batches):
        for batch in batches:
            found = evidence(model, column(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [column(batch, "toxic"), pa.array([best for _, best, _, _ in found]), pa.array([n for _, _, n, _ in found]),
                 pa.array([e for e, _, _, _ in found])], ["toxic", "best", "length", "surprise"])

    def measured(rows):
        got = rows.select("text", "toxic").mapInArrow(measure, "toxic int, best double, length long, surprise double")
        return [c.to_numpy() for c in got.toArrow().itercolumns()]

    rest = examples.where("NOT first")
    toxic, best, length, _ = measured(rest)
    clean = (toxic == 0) & (length > 0)
    # Best scores of clean texts follow a Gumbel law: the spread of the middle half gives its decay,
    # the median its size.  A few wrong labels move neither.
    if clean.sum() > 1:
        low, high = np.quantile(best[clean], [0.25, 0.75])
        model.decay = min(1.0, math.log(math.log(4) / math.log(4 / 3)) / (high - low)) if high > low else 1.0
        model.size = float(np.median(model.decay * best[clean] - np.log(length[clean]))) + math.log(math.log(2))
    toxic, _, _, x = measured(rest)
    model.slope, model.offset = logistic(x, toxic)
    return model


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, slightly held back; the slope is never negative."""
    design, weight = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    hold = np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + hold, design.T @ (y - p) - hold @ weight)
        weight = weight + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(weight[0]), 1e-6), float(weight[1])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``passages``, the byte spans of each text's toxic segments.

    NULL and empty texts have no passage and get the score of a clean text.
    Columns of ``docs`` with these two names are replaced.
    """
    limit_batches(docs.sparkSession)
    docs = docs.drop("score", "passages")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        model = shared.value
        for batch in batches:
            found = evidence(model, column(batch, "text"))
            x = np.array([e for e, _, _, _ in found], float)
            score = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
            passages = [[{"start": a, "end": b} for a, b in spans] for _, _, _, spans in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array(passages, span)],
                                             [*batch.schema.names, "score", "passages"])

    added = docs.limit(0).selectExpr("*", "0D AS score", "CAST(NULL AS array<struct<start:long,end:long>>) AS passages")
    return docs.mapInArrow(run, added.schema)
