"""Contiguous shards of nearly equal byte size, equal texts together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored


def _oversized(largest: list, total: int, shards: int) -> tuple[list[str], int]:
    """Groups larger than an equal share of what the others leave; each gets a shard of its own."""
    own, rest = [], total
    for group in largest:
        free = shards - len(own)
        if free < 2 or group["bytes"] * free <= rest:
            break
        own.append(group["digest"])
        rest -= group["bytes"]
    return own, rest


def shard_by_bytes(
    docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", ranges: int = 4096
) -> DataFrame:
    """Assign every row a shard so that shard sizes in bytes are nearly equal.

    Texts are ordered by digest and the order is cut at equal byte targets: totals of
    `ranges` digest ranges give each range its global offset, a running sum inside the
    range gives each text its place. Copies of one text share a digest, so they share a
    shard; a shard is off its target by at most half of its two border texts with their
    copies. A text whose copies exceed an equal share gets a shard alone.

    Returns id, `size` (UTF-8 bytes plus one), `text_crc32`, `shard` and `slot`, the row's
    gapless number inside its shard. A null text counts as empty; repeated ids are
    separate rows; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("digest"),
    )
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    largest = groups.orderBy(F.desc("bytes"), "digest").limit(shards).collect()
    own, rest = _oversized(largest, total, shards)
    cut = shards - len(own)

    shared = groups.where(~F.col("digest").isin(own)).withColumn("range", _digest_range(ranges))
    totals = shared.groupBy("range").agg(F.sum("bytes").alias("range_bytes"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("range", F.coalesce(F.sum("range_bytes").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("range").orderBy("digest").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("offset") + F.sum("bytes").over(inside) - F.col("bytes") / 2
    placed = shared.join(offsets, "range").select(
        "digest", F.least(F.floor(middle * cut / F.lit(max(rest, 1))), F.lit(cut - 1)).cast("int").alias("shard")
    )
    alone = groups.where(F.col("digest").isin(own)).select(
        "digest", (F.lit(cut - 1) + F.array_position(F.array(*map(F.lit, own)), F.col("digest"))).cast("int").alias("shard")
    ) if own else None
    placed = stored(placed.unionByName(alone) if own else placed, "text-shards")
    return _numbered(stored(rows.join(placed, "digest").drop("digest"), "sharded-rows")).withColumnRenamed("id", id_col)


def _digest_range(ranges: int) -> Column:
    """The digest's place among `ranges` equal ranges, in digest order."""
    return F.floor(F.conv(F.substring("digest", 1, 8), 16, 10).cast("long") * ranges / F.lit(2**32)).cast("int")


def _numbered(rows: DataFrame, parts: int = 256) -> DataFrame:
    """Add `slot`: each shard is numbered in `parts` independent pieces, shifted by their counts."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id"))
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")
    )
