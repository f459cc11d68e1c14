"""Index dates kept current as lab and condition rows arrive.

The state is one row per person id with the first positive-lab and first
diagnosis dates seen so far. A late row that moves a first date earlier
changes the state, so no row is dropped for lateness; the state is bounded by
the number of persons, not by the number of events. Each micro-batch stores the
persons whose dates changed. Ids without a person row leave when the result is
published, so no micro-batch reads the person table. Newly confirmed patients per
index day are counted from the published dates, so a person whose index moves
counts only on the new day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrace.config import StudyConfig
from epitrace.operators import cohort as C
from epitrace.sources.versions import ResultStore
from epitrace.sources.tables import Tables
from epitrace.streaming.streams import (
    BATCH_BYTES, read_latest, run_to_end, stream_table, table_exists, write_version,
)

INDEX_TABLE = "index_date"
NEW_CASES_TABLE = "new_cases_by_day"


def new_cases_by_day(index: DataFrame) -> DataFrame:
    """Newly confirmed patients per index day."""
    return index.groupBy(F.col(C.INDEX_DATE).alias("index_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_patients")
    )


def read_index_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained per-person index table."""
    return ResultStore(spark, out_dir).read(INDEX_TABLE)


def run_index_date_stream(spark: SparkSession, root: str, out_dir: str,
                          config: StudyConfig | None = None, batch_bytes: int = BATCH_BYTES) -> None:
    """Consume ``measurement`` and ``condition_occurrence`` as streams, keeping
    ``out_dir/index_date`` and ``out_dir/new_cases_by_day`` current."""
    config = config or StudyConfig()
    tables = Tables(spark, root)
    events = C.qualifying_events(
        stream_table(spark, root, "measurement", batch_bytes),
        stream_table(spark, root, "condition_occurrence", batch_bytes),
        tables["concept_set_members"], config,
    )
    firsts = events.groupBy("person_id").agg(
        F.min(F.when(F.col("event_kind") == "lab", F.col("event_date"))).alias(C.INDEX_COLUMNS[0]),
        F.min(F.when(F.col("event_kind") == "diagnosis", F.col("event_date"))).alias(C.INDEX_COLUMNS[1]),
    )
    dates = os.path.join(out_dir, "first_dates")

    def publish(changed: DataFrame, batch_id: int) -> None:
        index = changed.select("person_id", *C.INDEX_COLUMNS[:2],
                               F.least(*C.INDEX_COLUMNS[:2]).alias(C.INDEX_DATE))
        write_version(index, dates, batch_id)

    run_to_end(firsts, os.path.join(out_dir, "_progress", "index_date"), publish)
    if table_exists(spark, dates):
        results = ResultStore(spark, out_dir)
        latest = read_latest(spark, dates, ["person_id"])
        index = results.publish(INDEX_TABLE, latest.join(tables["person"], "person_id", "left_semi"))
        results.publish(NEW_CASES_TABLE, new_cases_by_day(index))
