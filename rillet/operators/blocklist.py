"""Screening cleaned messages against a stored blocklist.

The blocklist is a table, so it can change without a code change.  Words are
cleaned like messages, blank ones dropped and repeats removed.  A message is
blocked when it contains any word as a substring.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import clean_text
from rillet.llm.words import text_chunks
from rillet.session import run_folder


def clean_words(words: DataFrame, word_col: str = "word") -> DataFrame:
    cleaned = clean_text(F.col(word_col))
    return words.select(cleaned.alias("word")).where(F.col("word") != "").distinct()


def screen_with_blocklist(cleaned: DataFrame, words: DataFrame, word_col: str = "word") -> DataFrame:
    """Add ``blocked``: whether the cleaned ``value`` contains any cleaned blocklist word.

    The list reaches every task as one array, so messages are not shuffled.
    """
    listed = clean_words(words, word_col).agg(F.collect_list("word")).scalar()
    found = F.exists("_words", lambda w: F.instr("value", w) > 0)
    return cleaned.withColumn("_words", listed).withColumn(
        "blocked", F.coalesce(found, F.lit(False))).drop("_words")


# The filter has about 32 bits for each entry, at most 32 MB in all.
LARGEST_FILTER = 28
BASE, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Function of (starts, ends) that gives the 64-bit hash of each byte span of ``data``.

    Equal bytes have equal hashes wherever they are, and a span costs the same whatever its length.
    """
    powers = np.full((2, len(data) + 1), [[BASE], [pow(int(BASE), -1, 1 << 64)]], np.uint64)
    powers[:, 0] = 1
    up, down = np.multiply.accumulate(powers, axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * up[:-1], dtype=np.uint64)])
    return lambda starts, ends: (sums[ends] - sums[starts]) * down[starts]


def entry_filter(entries: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of 2 ** ``bits`` bits with two bits set for every entry, by its hash."""

    def slots(batches):
        for batch in batches:
            for part in text_chunks(batch.column(0)):
                found = span_hasher(part.data)(part.offsets[:-1], part.offsets[1:])
                at = (np.concatenate([found, found * SECOND]) >> np.uint64(64 - bits)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at >> 3), pa.array(1 << (at & 7))], ["at", "bit"])

    # Spark merges the bits; the driver gets each byte of the bitmap once, however long the list is.
    merged = entries.select("entry").mapInArrow(slots, "at long, bit long").groupBy("at").agg(
        F.bit_or("bit").alias("byte")).toArrow()
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    bitmap[merged["at"].to_numpy()] = merged["byte"].to_numpy()
    return bitmap


def entry_hits(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """(text_id, entry) for every text that contains an entry; texts are (text_id, value), entries (entry).

    Made for long lists.  Every part of a text that is as long as some entry is
    looked up in a bitmap of all entries, and only the few parts found there
    are compared with the entries themselves.  So the rows to shuffle grow with
    the hits, not with the length of the texts or of the list.
    """
    spark = texts.sparkSession
    lengths = entries.groupBy(F.octet_length("entry").alias("length")).count().collect()
    bits = min(max(sum(r["count"] for r in lengths).bit_length() + 5, 10), LARGEST_FILTER)
    sizes = sorted(r.length for r in lengths)
    known = spark.sparkContext.broadcast(entry_filter(entries, bits))

    def look_up(batches):
        bitmap, shift = known.value, np.uint64(64 - bits)
        listed = lambda found: bitmap[found >> shift >> np.uint64(3)] >> (found >> shift & np.uint64(7)).astype(np.uint8) & 1 > 0
        for batch in batches:
            for part in text_chunks(batch.column(1)):
                ids, body, hashes = batch.column(0)[part.rows], part.data.tobytes(), span_hasher(part.data)
                longest_first = -np.diff(part.offsets)
                for size in sizes:
                    # Texts come longest first; the rest are too short for this size.
                    end = part.offsets[np.searchsorted(longest_first, -size, "right")]
                    starts = np.arange(max(end - size + 1, 0))
                    found = hashes(starts, starts + size)
                    kept = np.flatnonzero(listed(found))
                    kept = kept[listed(found[kept] * SECOND)]
                    text = np.searchsorted(part.offsets, kept, "right") - 1
                    inside = kept + size <= part.offsets[text + 1]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(text[inside])), pa.array([body[k:k + size] for k in kept[inside].tolist()], pa.binary())],
                        ["text_id", "part"])

    parts = texts.select("text_id", "value").sortWithinPartitions(F.octet_length("value").desc()).mapInArrow(
        look_up, "text_id long, part binary").distinct()
    return parts.join(entries.withColumn("part", F.encode("entry", "UTF-8")), "part").select("text_id", "entry")


def entry_usage(cleaned: DataFrame, entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """For each blocklist entry, the messages that contain it, and those that contain no other entry.

    ``cleaned`` has cleaned text as ``value``; entries are cleaned here, blank
    ones dropped and repeats removed.  Messages with equal text are compared
    once and counted each.  Entries that hit nothing are returned with zeros.
    """
    spark = cleaned.sparkSession
    listed = clean_words(entries, entry_col).withColumnRenamed("word", "entry")
    out = run_folder(spark, "blocklist")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    listed = store(listed, "entries")
    # Stored, so that every use sees the same numbers.  Texts are short, but each is searched for
    # every length of entry: a given number of partitions is not merged into a few large ones.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = store(cleaned.groupBy("value").agg(F.count(F.lit(1)).alias("messages")).repartition(n)
                  .withColumn("text_id", F.monotonically_increasing_id()), "texts")
    hits = store(entry_hits(texts.select("text_id", "value"), listed), "hits")
    per_text = hits.groupBy("text_id").agg(F.count(F.lit(1)).alias("entries"), F.min("entry").alias("only"))
    weights = texts.select("text_id", "messages")
    total = hits.join(weights, "text_id").groupBy("entry").agg(F.sum("messages").alias("message_count"))
    sole = (per_text.where("entries = 1").join(weights, "text_id").groupBy(F.col("only").alias("entry"))
            .agg(F.sum("messages").alias("sole_count")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return listed.join(total, "entry", "left").join(sole, "entry", "left").select(
        "entry", count("message_count"), count("sole_count"))
