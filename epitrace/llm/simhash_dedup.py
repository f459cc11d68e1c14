"""Near-duplicate texts by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored, without

_BYTES = 8
_CHUNK = 1 << 19


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of its shingle hashes have it.

    Words are runs without ASCII white space, A-Z in lower case; shingles count as often as
    they occur. A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + n + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[shingle_words - 1 :] or ends[-1:]
    n, counts = len(last), np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = zip(starts[at : at + _CHUNK], last[at : at + _CHUNK], strict=False)
        hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in part], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, _BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key (the text's xxhash64) and fingerprint (a signed long) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield batch[["doc_id", "text_key"]].assign(fingerprint=np.array(prints, np.int64))

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(run, "doc_id long, text_key long, fingerprint long")


def _position_sets(shared: int) -> list[tuple[int, ...]]:
    """Sets of up to three byte positions, one of which lies in any `shared` equal positions.

    The positions are cut into shared - size + 1 or fewer classes such that some class holds
    enough of them; taking all subsets of each class would do, a greedy cover needs fewer.
    """
    size = min(3, shared)
    left, chosen = set(combinations(range(_BYTES), shared)), []
    options = list(combinations(range(_BYTES), size))
    while left:
        best = max(options, key=lambda s: sum(set(s) <= set(x) for x in left))
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def _posting_key(number: int, positions: tuple[int, ...]) -> Column:
    """The set's number and the fingerprint's bytes at its positions, in one long."""
    key = F.lit(number).cast("long")
    for p in positions:
        key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)))
    return key


def _span(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints of a posting which chains of close pairs connect.

    Every fingerprint is compared with those not reached yet: equal positional bytes are
    tallied, pairs below the guaranteed minimum are left, the others are verified bit by bit.
    """
    left, queue = prints, []
    while left.size:
        if not queue:
            queue, left = [left[0]], left[1:]
        one = queue.pop()
        differ = left ^ one
        tally = (differ.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
        near = (tally >= _BYTES - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
        if near.any():
            yield one, left[near]
            queue.extend(left[near])
            left = left[~near]


def close_links(prints: DataFrame, max_bits: int, block: int = 4096) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within `max_bits` bits.

    Two fingerprints that differ in few bits share most of their eight bytes, so some set of
    three positions has equal bytes in both: an index by set and bytes holds every pair in a
    posting. A posting of over `block` fingerprints is dealt out as pairs of blocks, so no
    task holds more than two blocks at a time, and each task returns a spanning set of links,
    not all pairs.
    """
    if not 0 <= max_bits < _BYTES:
        raise ValueError("max_bits must lie between 0 and 7: otherwise no byte is sure to be equal")
    sets = _position_sets(_BYTES - max_bits)
    keys = F.array(*(_posting_key(n, s) for n, s in enumerate(sets)))
    postings = prints.select("fingerprint", F.explode(keys).alias("posting"))
    long = postings.groupBy("posting").count().where(F.col("count") > block)
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    dealt = (
        postings.join(long, "posting", "left")
        .withColumn("blocks", blocks.cast("long"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("posting", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("cell"), "fingerprint")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.empty((0, 3), np.int64)

        def links(rows: np.ndarray) -> pd.DataFrame:
            edges = np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1
            bounds = np.concatenate([[0], edges, [len(rows)]])
            found = []
            for at in np.flatnonzero(np.diff(bounds) > 1):
                for one, others in _span(np.ascontiguousarray(rows[bounds[at] : bounds[at + 1], 2]), max_bits):
                    found.append(np.stack([np.full(others.size, one), others], axis=1))
            return pd.DataFrame(np.concatenate(found) if found else np.empty((0, 2), np.int64), columns=["a", "b"])

        for batch in batches:
            rows = np.concatenate([kept, batch[["posting", "cell", "fingerprint"]].to_numpy(np.int64)])
            same = (rows[:, :2] == rows[-1, :2]).all(axis=1)
            start = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
            kept = rows[start:]
            if start:
                yield links(rows[:start])
        if len(kept):
            yield links(kept)

    return (
        dealt.repartition("posting", "cell").sortWithinPartitions("posting", "cell")
        .mapInPandas(run, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id, the smallest doc_id that chains of
    fingerprints within `max_bits` bits reach, text_key (the text's xxhash64) and component, which
    tells components apart even where ids repeat, for every row.

    Null and empty texts have fingerprint 0 and link like any other. Equal fingerprints are
    one node of the graph, so copies cost one row each. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = connected_components(close_links(nodes.select("fingerprint"), max_bits))
    classes = nodes.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    classes = stored(classes, "fingerprint-classes")
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(classes.join(smallest, "component").select("fingerprint", "component_id", "component"), "named-classes")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "component"
    )


def keep_one_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of `docs` without near-duplicates: the smallest doc_id of each component stays.

    Of several close texts under that id, one stays. Rows go by id and text, so texts of other
    components under the same id stay, as do rows without an id.
    """
    found = stored(near_duplicates(docs, shingle_words, max_bits).drop("fingerprint"), "near-duplicates")
    first = found.where("doc_id = component_id")
    repeated = first.groupBy("doc_id", "component").agg(F.min("text_key").alias("stays"), F.max("text_key").alias("other")).where("stays <> other")
    also = first.join(repeated, ["doc_id", "component"]).where("text_key <> stays")
    return without(docs, found.where("doc_id <> component_id").unionByName(also, allowMissingColumns=True).select("doc_id", "text_key"))
