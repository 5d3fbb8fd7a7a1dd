"""Preparation of a training corpus: from raw documents to packed token sequences.

Every stage takes all documents the one before it kept, as (spark, docs,
data_dir), and returns the documents it keeps with unchanged columns; the last
one returns token sequences.  Stages are written as Parquet in the session's
shared checkpoint folder and read again, so a lost executor repeats part of one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import jaccard_join, packing, phrase_index, secrets, toxicity
from rillet.llm.encoder import tokenizer_file
from rillet.llm.tables import stored
from rillet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels, stays below one half.

    Empty and NULL texts stay.
    """
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model).where("score < 0.5").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Texts are near copies if they share four fifths of their five-word
    shingles.  Texts without words, and rows without an id, all stay; rows
    that repeat an id count as one document and stay or go together.
    """
    groups = jaccard_join.similar_groups(docs, n=5, percent=80)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of any benchmark item.

    An item of fewer words may be common speech, so it only counts in a
    document of which one occurrence makes up more than half.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    # Items go by their number of words, so the search tells how long the ones it finds are.
    items = read_table(spark, data_dir, "benchmark").select(words.alias("item_id"), "text")
    found = phrase_index.find_phrases(phrase_index.build_index(docs), items, n=10)
    telling = F.exists("items", lambda size: (size.cast("int") >= 10) | (size.cast("int") * 2 > F.col("n_words")))
    leaked = stored(found.where(telling).select("doc_id").distinct(), "contaminated")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark and ``n_chars`` brought up to date."""
    masked = secrets.scan(docs).withColumn("text", secrets.redacted(F.col("text"), F.col("findings")))
    changed = F.when(F.size("findings") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2048 tokens, one row per piece of a document, with the token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
