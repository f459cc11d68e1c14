"""Exact text deduplication against a persistent digest index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import shared_folder, stored

_SCHEMA = "text_sha256 STRING, keep_id BIGINT, group_size BIGINT"


class DigestIndex:
    """One row per distinct text seen so far, bucketed and sorted by digest below `folder`.

    The index outlives the session: opening the same folder again, with the same number
    of buckets, continues it. New digests are found by a sort-merge anti join that reads
    the index in place, without a shuffle, and are appended.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.folder, self.buckets = spark, folder, buckets
        self.table = "digest_index_" + f"{hash_name(folder)}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({_SCHEMA}) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def append_new(self, digests: DataFrame) -> None:
        """Reduce `digests` (doc_id, text_sha256) to one row per text; append those the index lacks."""
        groups = digests.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        known = self.spark.table(self.table).select("text_sha256").hint("merge")
        new = groups.join(known, "text_sha256", "left_anti").repartition(self.buckets, "text_sha256")
        new.select("text_sha256", "keep_id", "group_size").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def rows(self) -> DataFrame:
        """All indexed texts, read without bucketing so that a join can split a hot digest."""
        return self.spark.read.schema(_SCHEMA).parquet(self.folder)


def hash_name(folder: str) -> str:
    """A table name part that stands for the folder."""
    import hashlib

    return hashlib.md5(folder.encode()).hexdigest()


def digest(text: Column) -> Column:
    """SHA-256 of the unchanged text in UTF-8; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the digest of each text."""
    return docs.select("doc_id", digest(F.col("text")).alias("text_sha256"))


def dedup_exact(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Say for every row whether it stays: the row with the largest doc_id of each text does.

    With an index of earlier batches, a text known from them keeps its earlier row, and all
    its copies in `docs` go. Returns doc_id, keep_id, group_size (rows of the batch that
    brought the text) and kept. Rows repeated with one doc_id are all kept or all dropped.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, shared_folder(spark, "digest-index"))
    digests = stored(text_digests(docs), "digests")
    index.append_new(digests)
    return digests.join(index.rows(), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The rows of `docs` that stay, with all their columns.

    A row goes by its id and text together: other texts under the same id aren't touched.
    """
    dropped = dedup_exact(docs, index).where(~F.col("kept")).select("doc_id", "text_sha256")
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (digest(docs["text"]) == dropped["text_sha256"])
    return docs.join(dropped, same, "left_anti")
