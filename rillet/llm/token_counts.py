"""Token counts behind a cache keyed by the digests of content and tokenizer."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import column, limit_batches
from rillet.llm.words import text_chunks
from rillet.session import run_folder

CACHE = "version string, digest string, n_tokens long"


@lru_cache(maxsize=1)
def piece_processor(path: str):
    """The sentencepiece model at ``path``, loaded once per Python worker."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_tokens(docs: DataFrame, model: str, cache: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    ``model`` is a sentencepiece model file that every worker can open.
    Counts are stored in the folder ``cache`` under the digest of the content
    and that of the model, so a text is encoded once per model, however often
    it occurs and however many runs share the cache; without ``cache`` the run
    starts its own.  Content is normalised before hashing: NULL reads as the
    empty text (0 tokens); everything else counts as it is, because such
    models keep white space and case.  Existing columns ``n_bytes`` and
    ``n_tokens`` are replaced.
    """
    spark = docs.sparkSession
    with open(model, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    limit_batches(spark)
    cache = cache or run_folder(spark, "token-counts")
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)

    def encode(batches):
        processor = piece_processor(model)
        for batch in batches:
            texts = column(batch, "text")
            size = [len(ids) for part in text_chunks(texts)
                    for ids in processor.encode(texts[part.rows].to_pylist(), num_threads=1)]
            yield pa.RecordBatch.from_arrays([column(batch, "digest"), pa.array(np.array(size, np.int64))],
                                             ["digest", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    misses = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text")).join(
        known, "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInArrow(encode, "digest string, n_tokens long").select(
        F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache)

    # Two runs may have added the same miss; equal digests have equal counts.
    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version).groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens"))
    kept = [c for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    rows = docs.select(F.struct(*kept).alias("row"), F.sha2(text, 256).alias("digest"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.join(counts, "digest").select("row.*", "n_bytes", "n_tokens")
