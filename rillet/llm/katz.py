"""Katz back-off language model, kept as tables of n-grams and back-off weights.

Counts are Good-Turing discounted, with one set of discounts per order, and
what a history loses goes to the words never seen after it, in proportion to
their probability after the history without its first word.  So the
probabilities after every history add up to one.

N-grams are named by 64-bit hashes.  The history of an n-gram is the shorter
n-gram that ends one word earlier, and the n-gram it backs off to is the shorter
one that ends at the same word.  Every table is dealt out by n-gram and sums
over a history are added up in parts, so no task holds all that follows a word.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tables import column, limit_batches
from rillet.llm.words import NOT_SPACE, Texts, mix, split_words, text_chunks
from rillet.session import run_folder

CHUNK_BYTES = 12 << 20
RELIABLE = 5
#: The end of a text; also stands in for the words before its first one.
END = np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Factor for counts 0 to ``RELIABLE``: Good-Turing below, none above; 1 where the data is too thin.

    ``counts_of_counts[r]`` is the number of n-grams that occur r times.
    """
    n, out = np.zeros(RELIABLE + 2), np.ones(RELIABLE + 1)
    n[:min(len(counts_of_counts), len(n))] = counts_of_counts[:len(n)]
    if (n[1:] > 0).all():
        r = np.arange(1, RELIABLE + 1)
        beyond = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        factor = ((r + 1) * n[2:] / (r * n[1:-1]) - beyond) / (1 - beyond) if beyond < 1 else np.ones(RELIABLE)
        out[1:] = np.where((factor > 0) & (factor < 1), factor, 1)
    return out


def text_grams(texts: Texts, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Of every token: its text, the n-grams that end with it, and their histories, by order from 1."""
    words = split_words(texts, NOT_SPACE)
    hashes = np.where(words.hashes == END, np.uint64(2), words.hashes)
    tokens = np.insert(hashes, np.concatenate([np.repeat(words.bounds[:-1], order - 1), words.bounds[1:]]), END)
    size = np.diff(words.bounds) + order
    text = np.repeat(np.arange(len(size)), size)
    real = np.arange(len(tokens)) - np.repeat(np.cumsum(size) - size, size) >= order - 1
    keys, pasts = [tokens], [np.zeros_like(tokens)]
    for _ in range(1, order):
        pasts.append(np.roll(keys[-1], 1))
        keys.append(mix(pasts[-1] * FACTOR ^ tokens))
    return text[real], [k[real].view(np.int64) for k in keys], [p[real].view(np.int64) for p in pasts]


def count_grams(docs: DataFrame, order: int) -> DataFrame:
    """(order, key, past, shorter, n) of every n-gram: its history, the n-gram it backs off to, and its count."""

    def count(batches):
        for batch in batches:
            for part in text_chunks(column(batch, "text"), CHUNK_BYTES):
                _, keys, pasts = text_grams(part, order)
                for k in range(order):
                    key, first, n = np.unique(keys[k], return_index=True, return_counts=True)
                    shorter = keys[k - 1][first] if k else np.zeros_like(key)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), k + 1, np.int32)), pa.array(key), pa.array(pasts[k][first]),
                         pa.array(shorter), pa.array(n)], ["order", "key", "past", "shorter", "n"])

    found = docs.select("text").mapInArrow(count, "order int, key long, past long, shorter long, n long")
    return found.groupBy("order", "key").agg(
        F.first("past").alias("past"), F.first("shorter").alias("shorter"), F.sum("n").alias("n"))


class Model:
    """A trained model in a folder, with a part for each order in every table.

    ``counts`` has the n-grams as counted, ``chances`` the probability of each
    n-gram's last word after its history, with that word's own count
    (``seen``), and ``weights`` what each history passes on to shorter ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.order, self.tokens, self.types, self.unseen = spark.read.parquet(f"{folder}/summary").first()

    def table(self, name: str, order: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}/order={order}")


def train(docs: DataFrame, order: int = 3, folder: str | None = None) -> Model:
    """Train on the ``text`` of all ``docs`` and write the model to ``folder``, by default a new one."""
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "language-model")
    limit_batches(spark, 4_000)
    for k in range(1, order + 1):  # so that every order can be read, also without any text
        spark.createDataFrame([], "key long, past long, shorter long, n long").write.parquet(f"{folder}/counts/order={k}")
    count_grams(docs, order).write.mode("append").partitionBy("order").parquet(f"{folder}/counts")
    counts = [spark.read.parquet(f"{folder}/counts/order={k}") for k in range(1, order + 1)]

    lower = None
    for k, grams in enumerate(counts, 1):
        often = dict(grams.where(F.col("n") <= RELIABLE + 1).groupBy("n").count().collect())
        factor = discounts(np.array([often.get(r, 0) for r in range(RELIABLE + 2)]))
        kept = F.col("n") * F.coalesce(F.get(F.array(*map(F.lit, factor.tolist())), F.col("n").cast("int")), F.lit(1.0))
        if k == 1:
            tokens, types, left = grams.agg(F.sum("n"), F.count("*"), F.sum(kept)).first()
            tokens, left = tokens or 0, left or 0.0
            # Without a discount, one more token stands for the unseen words.
            size = tokens + 1 if left > tokens * (1 - 1e-9) or not tokens else tokens
            unseen = 1 - left / size
            chances = grams.select("key", (kept / size).alias("chance"), F.col("n").alias("seen"))
        else:
            # A history whose counts were all left whole gives one more occurrence to the unseen.
            size = F.sum("n") + F.when(F.sum(kept) > F.sum("n") * (1 - 1e-9), 1).otherwise(0)
            known = grams.join(lower.withColumnRenamed("key", "shorter"), "shorter")
            known.groupBy("past").agg(
                size.alias("size"), ((1 - F.sum(kept) / size) / F.greatest(1 - F.sum("chance"), F.lit(1e-300))).alias("weight")
            ).write.parquet(f"{folder}/weights/order={k}")
            weights = spark.read.parquet(f"{folder}/weights/order={k}")
            chances = known.join(weights, "past").select("key", (kept / F.col("size")).alias("chance"), "seen")
        chances.write.parquet(f"{folder}/chances/order={k}")
        lower = spark.read.parquet(f"{folder}/chances/order={k}")
    spark.createDataFrame([(order, tokens, types, unseen)], "order int, tokens long, types long, unseen double").coalesce(1) \
        .write.parquet(f"{folder}/summary")
    return Model(spark, folder)


def score(docs: DataFrame, model: Model, trained: bool = False) -> DataFrame:
    """Score ``docs`` (doc_id, text), one row each, as in ``score_documents``.

    ``trained`` says that the model was trained on all of them: then it has all their
    longest n-grams, and nothing needs to be looked up but those.
    """
    order = model.order
    names = [f"key{order}"] if trained else [f"key{k}" for k in range(1, order + 1)] + [f"past{k}" for k in range(2, order + 1)]

    def tokens(batches):
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = column(batch, "doc_id")
            for part in text_chunks(column(batch, "text")):
                text, keys, pasts = text_grams(part, order)
                found = keys[-1:] if trained else keys + pasts[1:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place + text), ids[part.rows].take(pa.array(text)), *map(pa.array, found)], ["place", "doc_id", *names])
                place += len(part.offsets) - 1

    limit_batches(docs.sparkSession, 4_000)
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokens, ", ".join(f"{c} long" for c in ["place", "doc_id", *names]))
    if trained:
        rows = rows.join(model.table("chances", order).withColumnRenamed("key", names[0]), names[0]).withColumn("log", F.log10("chance"))
    else:
        rows = rows.join(model.table("chances", 1).withColumnRenamed("key", "key1"), "key1", "left").withColumns({
            "seen": F.coalesce("seen", F.lit(0)), "log": F.log10(F.coalesce("chance", F.lit(model.unseen)))}).drop("key1", "chance")
        for k in range(2, order + 1):
            chances = model.table("chances", k).select(F.col("key").alias(f"key{k}"), "chance")
            weights = model.table("weights", k).select(F.col("past").alias(f"past{k}"), "weight")
            rows = rows.join(chances, f"key{k}", "left").join(weights, f"past{k}", "left").withColumn("log", F.coalesce(
                F.log10("chance"), F.col("log") + F.log10(F.coalesce("weight", F.lit(1.0))))).drop(f"key{k}", f"past{k}", "chance", "weight")
    return rows.groupBy("place", "doc_id").agg(
        F.count("*").alias("n_tokens"), F.count_if(F.col("seen") > 0).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.sum(F.log10((F.col("seen") + 1) / F.lit(model.tokens + model.types + 1))).alias("base_score"), F.sum("log").alias("score"),
    ).drop("place")


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Train on all documents but the held-out ones, and score all of them.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a condition on ``docs``.  Tokens are
    the words between ASCII white space, with A-Z lower-cased, and one end per
    text; NULL texts have only the end.  Words are judged by the ``order`` - 1 tokens
    before them.  Returns one row per document:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score`` (this model), both
    the log10 probability of the whole text.  All words unseen in training are
    one word to both models.  Repeated rows count and are scored each time.
    """
    held = F.coalesce(held_out, F.lit(False))
    model = train(docs.where(~held), order)
    parts = [score(docs.where(held if out else ~held), model, trained=not out).select(
        "doc_id", F.lit(out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score") for out in (False, True)]
    return reduce(DataFrame.union, parts)
