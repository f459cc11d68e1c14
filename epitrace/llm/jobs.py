"""The corpus operators applied to the tables of a folder.

Each job takes the session and a folder with one <table>.parquet for each table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, exact_dedup, html_extraction, licenses, ngram_scores, packing, sharding, simhash_dedup, substring_dedup, toxicity, whitening

TOXIC_FROM = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def bpe_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard."""
    rows = sharding.shard_by_bytes(_table(spark, root, "documents"), shards=8)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each exact text stays."""
    return exact_dedup.dedup_exact(_table(spark, root, "documents"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of 1,024 tokens from all documents."""
    return packing.pack(_table(spark, root, "documents"), bpe_file(), window=1024)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to passages of 20 words seen earlier, and a digest of the rest."""
    rows = substring_dedup.remove_repeats(_table(spark, root, "documents"), window=20)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def held_out() -> Column:
    """Labelled rows kept for evaluation: a quarter of all, by checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out labels."""
    docs = _table(spark, root, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, root, "labels").where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def scan_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents, by family."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    rows = html_extraction.extract_main_text(_table(spark, root, "pages"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def score_fluency(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = _table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return ngram_scores.score_texts(docs)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings on their 16 main components, one row for each vector and component."""
    rows, model = whitening.whiten(_table(spark, root, "embeddings"), components=16)
    shares = [] if model is None else model.explained.tolist()
    return rows.select(
        "vec_id", F.posexplode("whitened").alias("at", "value"), F.col("deviation").cast("long").alias("deviation")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.centre.n if model else 0).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def keep_civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on their labels, doesn't reject."""
    model = toxicity.train_toxicity(docs, _table(spark, root, "labels").where(~held_out()))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each exact text."""
    return exact_dedup.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.keep_one_each(docs, shingle_words=4, max_bits=4)


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, _table(spark, root, "benchmark"))


def pack_kept(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 1,024 tokens from the documents that are left."""
    return packing.pack(docs, bpe_file(), window=1024)
