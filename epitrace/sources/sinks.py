"""Storing results that only one run needs.

They are written as Parquet and read back by later steps, so a lost executor costs at most
the current step and every later one starts from a short plan. They go to fresh folders below
the cluster's checkpoint folder (``spark.checkpoint.dir``) or the session's warehouse.
Results that outlive a run have names and versions: see :mod:`epitrace.sources.versions`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for results without a folder of their own: the session's
    checkpoint folder, or its warehouse where none is set."""
    return (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir"))


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the stored table, cutting the lineage."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize(df: DataFrame, name: str = "node") -> DataFrame:
    """Store ``df`` in a fresh shared folder and return the stored table.

    Every branch of a later plan reads the same files, whose size Spark knows, and a later
    call computes from the input as it is then.
    """
    return store(df.sparkSession, df, new_run_folder(df.sparkSession, name))
