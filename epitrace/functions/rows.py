"""Choosing one row per key with an explicit order, and numbering rows within groups.

``min(struct(...))`` is an ordinary aggregate: it combines map-side before the
shuffle, so a key holding a large share of the rows costs one small partial
result per map task rather than one huge sorted group, and the choice does not
depend on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitrace.sources.sinks import materialize


def asc_nulls_last(col: str | Column) -> list[Column]:
    """Sort keys that order ``col`` ascending with NULL after every value."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), c]


def desc_date_nulls_last(col: str | Column) -> list[Column]:
    """Sort keys that order a date column descending with NULL last."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull(), -F.unix_date(c)]


def pick_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row least by ``order``, with columns ``values``.

    ``order`` holds ascending sort keys (see :func:`asc_nulls_last`). Ties on
    every sort key are broken by the values themselves, so the pick is
    deterministic.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(
        *keys, *[F.col(f"_pick._v{i}").alias(v) for i, v in enumerate(values)]
    )


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str = "number") -> DataFrame:
    """Number each group's rows from 1 by ``order``, whatever the size of a group.

    Rows are dealt out by ranges of (group, order), so a large group spans many tasks;
    each part's numbers start after the rows that the group has in earlier parts. The dealt
    rows are stored, which keeps parts the same for both uses. Group values must not be NULL.
    """
    dealt = materialize(df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*groups, "_part").count().select(
        *groups, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    return dealt.withColumn(name, own).join(starts, [*groups, "_part"]).withColumn(
        name, F.col(name) + F.col("_before")).drop("_part", "_before")
