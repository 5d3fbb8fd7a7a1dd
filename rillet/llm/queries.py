"""Corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    hard_negatives, jaccard_join, katz, knn_join, language_crf, packing, phrase_index, ranked_search, records,
    repeated_text, secrets, token_counts, toxicity,
)
from rillet.llm.encoder import tokenizer_file
from rillet.session import run_folder
from rillet.sources.tables import read_table

END_ID = 1


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, all spans, and a digest of the basic ones."""
    found = secrets.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    basic = F.filter("findings", lambda f: f["kind"].isin(secrets.BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in secrets.BASE_KINDS],
        F.sha2(secrets.described(basic), 256).alias("base_sha256"),
        secrets.described(F.col("findings")).alias("spans"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return katz.score_documents(docs, fold("doc_id", 7) == 2)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0))
    return toxicity.score_documents(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 4096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def write_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, read them back, and describe what was read."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = run_folder(spark, "token-records")
    manifest = records.write_records(docs, tokenizer_file("word_bpe_49k.json"), folder, END_ID)
    return records.read_records(manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), END_ID).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    points = knn_join.whole_numbers(read_table(spark, data_dir, "embeddings"))
    return knn_join.nearest(points, points.where("vec_id % 50 = 0"))


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    index = phrase_index.build_index(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = phrase_index.find_phrases(index, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that occur more than once."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeated(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return jaccard_join.similar_groups(docs, n=3, percent=90)


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    index = ranked_search.build_index(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ranked_search.rank_documents(index, read_table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language_crf.fit(docs.where(~held_out))
    return language_crf.label_words(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of another label that score nearly as high as the positives of every fiftieth vector.

    Every seventh vector takes part under the next label, so that labels and
    neighbourhoods do not coincide.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    points = hard_negatives.labelled_vectors(read_table(spark, data_dir, "embeddings"), label)
    return hard_negatives.mine(points, points.where("vec_id % 50 = 0"))
