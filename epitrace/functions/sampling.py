"""Reproducible sampling by a seeded hash of the key.

A row is kept when the first 8 hex digits of ``md5(seed + ':' + key)``, read as
an unsigned 32-bit integer ``h``, satisfy ``h / 2**32 < fraction``. The choice
depends only on the key, never on partitioning or row order, and the same rule
is easy to state in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_unit(key: str | Column, seed: int) -> Column:
    """The key's 32-bit hash value ``h`` as a bigint in [0, 2**32)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keep_in_sample(key: str | Column, fraction: float, seed: int) -> Column:
    """True for keys selected by the seeded hash sample of ``fraction``."""
    if fraction >= 1.0:
        return F.lit(True)
    if fraction <= 0.0:
        return F.lit(False)
    return hash_unit(key, seed) < F.lit(fraction * 2**32)
