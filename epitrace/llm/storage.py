"""Intermediate tables in the folder that all executors share.

A table that several steps read, or that an iteration builds on, is written once and
read back: Spark then knows its size, and a lost executor costs no recomputation of
what came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below `spark.checkpoint.dir`, or below the warehouse where that is unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh shared folder and return the stored table."""
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_by(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Write `df` in `parts` buckets of `key` and return the stored table, which joins by `key` without a shuffle."""
    spark, folder = df.sparkSession, shared_folder(df.sparkSession, name)
    table = folder.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(parts, key).write.bucketBy(parts, key).option("path", folder).saveAsTable(table)
    return spark.table(table)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def few_rows_sent_at_once(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark hand rows to Python 16 at a time, for rows of up to some megabytes each.

    Otherwise all rows of a partition travel in one batch, which both sides hold whole.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16")


def rows_read_singly(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark read stored rows one by one, for rows of many megabytes each.

    Otherwise it reads thousands at once. Besides, a union of tables in buckets keeps these together only
    when it gets single rows; Spark 4.1 mixes them up when it gets columns.
    """
    return _setting(spark, "spark.sql.parquet.enableVectorizedReader", "false")


def shuffles_dropped_early(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete shuffle files as soon as the query that wrote them ends.

    Otherwise they stay until the driver collects garbage, so an iteration holds those of
    all its rounds. A later query that still needs them computes them again.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose id and text aren't in `dropped` (doc_id, text_key: the text's xxhash64).

    Other texts under a dropped id stay.
    """
    same = docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_key"])
    return docs.join(dropped, same, "left_anti")
