"""Input checks run before any job: schema, row, repeat and missing-key counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrace.sources.schemas import EVENT_DATES, SCHEMAS
from epitrace.sources.tables import read_table


def table_profile(df: DataFrame, name: str, event_date: str | None) -> DataFrame:
    """One row of counts for one table.

    Rows are first grouped by every column (NULL equals NULL), which gives exact
    repeats with map-side combining; the remaining counts are taken over the
    groups, weighted by group size.
    """
    key = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    undated = (
        F.sum(F.when(F.col(event_date).isNull(), F.col("_n")).otherwise(0))
        if event_date
        else F.lit(None)
    )
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)), F.lit(0))
        .cast("bigint").alias("null_key_count"),
        F.count_distinct(F.col(key)).cast("bigint").alias("_distinct_keys"),
        undated.cast("bigint").alias("undated_count"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        "distinct_row_count",
        "null_key_count",
        (F.col("row_count") - F.col("_distinct_keys") - F.col("null_key_count"))
        .cast("bigint").alias("repeated_key_count"),
        F.when(F.lit(event_date is not None), F.coalesce("undated_count", F.lit(0)))
        .cast("bigint").alias("undated_count"),
    )


def validate_inputs(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """Profile every input table, failing on any schema mismatch.

    Schemas are checked when the tables are read, before the report is planned,
    so a mismatch fails the job instead of producing a row.
    """
    names = names or tuple(SCHEMAS)
    parts = [
        table_profile(read_table(spark, root, name, strict=True), name.lower(), EVENT_DATES.get(name))
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)
