"""Turn the raw documents into training sequences, in five stored stages.

Every stage takes what its predecessor kept; all but the last return the columns of
`documents`. The result of each is written as Parquet and read back, so a stage starts
from a table and a lost executor repeats no earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitrace.llm import jobs
from epitrace.llm.storage import stored

STAGES = [
    ("toxicity", jobs.keep_civil),
    ("exact dedup", jobs.keep_distinct),
    ("near dedup", jobs.keep_dissimilar),
    ("decontamination", jobs.keep_unleaked),
    ("packing", jobs.pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
