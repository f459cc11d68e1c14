"""Remove passages that occurred earlier in the corpus, word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEED_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "part int, seeds array<long>, docs array<long>, texts array<int>, starts array<int>, lengths array<int>, windows array<long>"
#: Words that are compared at once before they are sent.
SLICE_WORDS = 1_000_000
#: Windows that one task should compare.
PART_WINDOWS = 2_000_000
#: Documents that are looked through for anchors of very many windows.
SAMPLE_DOCS = 20_000


class _Hashes(dict):
    """Words (bytes) to 64-bit hashes, remembered up to a size."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


def _rolled(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` consecutive word hashes."""
    n, total = len(words) - size + 1, np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * np.uint64(factor) + words[i : i + n]
    total ^= total >> np.uint64(29)
    total *= _MIX
    return total ^ (total >> np.uint64(32))


def seeds_and_windows(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a text: its anchor, the least hash of the short runs in it, and its own hash.

    Equal windows have equal anchors, wherever they stand.
    """
    short = _rolled(words, _SEED_WORDS, 0xD6E8FEB86659FD93)
    anchors, width = short, window - _SEED_WORDS + 1
    done = 1
    while done < width:  # sliding minimum by doubling
        step = min(done, width - done)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        done += step
    return anchors, _rolled(words, window, 0xA0761D6478BD642F)


def _ranges(docs: np.ndarray, texts: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Window starts, sorted within texts, as runs (doc_id, text_key, first, last)."""
    new = _breaks(docs, texts, starts) if len(docs) else np.empty(0, int)
    ends = np.append(new[1:], len(docs)) - 1 if len(docs) else new
    return pd.DataFrame({"doc_id": docs[new], "text_key": texts[new], "first": starts[new], "last": starts[ends]})


def _breaks(docs: np.ndarray, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where a window doesn't follow the one before it in the same text."""
    return np.flatnonzero(np.concatenate([[True], (np.diff(docs) != 0) | (np.diff(texts) != 0) | (np.diff(starts) != 1)]))


def _slices(batch: pd.DataFrame, window: int, memo: _Hashes) -> Iterator[tuple[np.ndarray, ...]]:
    """All windows of a batch, some texts at a time: doc_id, text key, start, anchor, window hash."""
    found, held = [], 0
    for doc_id, key, text in batch.drop_duplicates(["doc_id", "text_key"])[["doc_id", "text_key", "text"]].itertuples(index=False):
        words = (text or b"").split()
        if len(words) < window:
            continue
        anchors, whole = seeds_and_windows(np.fromiter(map(memo.__getitem__, words), np.uint64, len(words)), window)
        count = len(whole)
        found.append((np.full(count, doc_id), np.full(count, key, np.int32), np.arange(count, dtype=np.int32), anchors, whole))
        held += count
        if held >= SLICE_WORDS:
            yield tuple(map(np.concatenate, zip(*found, strict=True)))
            found, held = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def frequent_anchors(docs: DataFrame, window: int) -> dict[int, int]:
    """Over how many parts the windows of each very frequent anchor are to be dealt.

    Estimated from a sample of documents, so the answer is small at any size of the corpus. It
    decides only where windows are compared.
    """
    total = docs.count()
    every = 1 + total // SAMPLE_DOCS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = _Hashes()
        for batch in batches:
            for *_, anchor, whole in _slices(batch, window, memo):
                anchors, times = np.unique(anchor[np.unique(whole, return_index=True)[1]], return_counts=True)
                often = times > 1
                yield pd.DataFrame({"anchor": anchors[often].view(np.int64), "times": times[often]})

    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(every)) == 0)
    counts = sample.mapInPandas(count, "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times"))
    rows = counts.where(F.col("times") * every > PART_WINDOWS // 4).collect()
    return {r["anchor"] % 2**64: 1 + 8 * r["times"] * every // PART_WINDOWS for r in rows}


def repeated_windows(docs: DataFrame, window: int, parts: int) -> DataFrame:
    """Runs (doc_id, text_key, first, last) of window starts whose words occur earlier in the corpus.

    Seeds are winnowed anchors: consecutive windows with one anchor travel as one run, to the
    part of the anchor. There the hashes of all their windows are compared, which needs no pairs
    of documents; every window but its earliest occurrence is a repeat. Of the copies that
    one slice of rows holds only the earliest travels, so a passage shared by very many
    documents never piles up in one part. The windows of an anchor that very many different
    passages share are dealt over several parts by their own hash. Rows equal in doc_id and
    text count as one.
    """
    spread = frequent_anchors(docs, window)
    frequent = np.array(sorted(spread), np.uint64)
    shares = np.array([spread[int(a)] for a in frequent], np.uint64)

    def dealt(anchor: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """The part of each window."""
        turn = np.zeros(len(anchor), np.uint64)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, anchor), len(frequent) - 1)
            hot = frequent[at] == anchor
            turn[hot] = (whole[hot] >> np.uint64(20)) % shares[at[hot]]
        return ((anchor + turn) % np.uint64(parts)).astype(np.int64)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = _Hashes()
        for batch in batches:
            for doc, text, start, anchor, whole in _slices(batch, window, memo):
                order = np.lexsort((start, text, doc, whole))
                again = np.zeros(len(whole), bool)
                again[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
                local = np.flatnonzero(again)
                local = local[np.lexsort((start[local], text[local], doc[local]))]
                if len(local):
                    yield _row(int(doc[local[0]]) % parts, [], doc[local], text[local], start[local], [], [])
                first = np.flatnonzero(~again)
                doc, text, start, anchor, whole = doc[first], text[first], start[first], anchor[first], whole[first]
                to = dealt(anchor, whole)
                new = np.union1d(_breaks(doc, text, start), np.flatnonzero((np.diff(anchor) != 0) | (np.diff(to) != 0)) + 1)
                lengths = np.diff(np.append(new, len(whole)))
                runs = np.argsort(to[new], kind="stable")
                bounds = np.searchsorted(to[new][runs], np.arange(parts + 1))
                for p in range(parts):
                    own = runs[bounds[p] : bounds[p + 1]]
                    if len(own):
                        at = _spread(new[own], lengths[own])
                        yield _row(p, anchor[new[own]].view(np.int64), doc[new[own]], text[new[own]], start[new[own]], lengths[own], whole[at].view(np.int64))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows["seeds"].map(len) == 0  # repeats found within a batch
        found = [_ranges(*map(np.asarray, places)) for places in zip(*(rows[c][known] for c in ("docs", "texts", "starts")), strict=True)]
        rows = rows[~known]
        return pd.concat([*found, compare(rows)] if len(rows) else found)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.concatenate(rows["lengths"].tolist()).astype(np.int64)
        within = _spread(np.zeros(len(lengths), np.int64), lengths)
        anchor, doc, text, start = (np.repeat(np.concatenate(rows[c].tolist()), lengths) for c in ("seeds", "docs", "texts", "starts"))
        start, whole = start + within, np.concatenate(rows["windows"].tolist())
        order = np.lexsort((start, text, doc, whole, anchor))
        anchor, whole, doc, text, start = (x[order] for x in (anchor, whole, doc, text, start))
        new = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(whole) != 0)])
        earliest = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        later = np.flatnonzero((doc != doc[earliest]) | (text != text[earliest]) | (start != start[earliest]))
        later = later[np.lexsort((start[later], text[later], doc[later]))]
        return _ranges(doc[later], text[later], start[later])

    seeds = docs.select("doc_id", "text_key", F.col("text").cast("binary").alias("text")).mapInPandas(send, _RUNS)
    return seeds.groupBy("part").applyInPandas(meet, "doc_id long, text_key int, first int, last int")


def _spread(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for `lengths[i]` numbers, one i after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(first - before, lengths) + np.arange(int(lengths.sum()))


def _row(part: int, seeds, docs, texts, starts, lengths, windows) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "seeds": [seeds], "docs": [docs], "texts": [texts], "starts": [starts], "lengths": [lengths], "windows": [windows]})


def remove_repeats(docs: DataFrame, window: int = 20, parts: int | None = None) -> DataFrame:
    """Remove every word covered by `window` consecutive words that occur earlier in the corpus.

    Words are runs without ASCII white space. "Earlier" means a smaller doc_id, or an earlier
    place in the same document; all windows are judged on the input. Returns doc_id, n_words,
    n_removed and `kept_text`, the other words joined by one space. Null, empty and short texts
    lose nothing. Rows equal in doc_id and text are judged as one, and each gets its result.
    `parts` sets in how many groups passages are compared; by default it follows from the
    bytes of text, so that no group outgrows a task. Windows are compared by 128 bits of hash.
    """
    if window < _SEED_WORDS:
        raise ValueError(f"window must be at least {_SEED_WORDS} words")
    if parts is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = 8 + size // (6 * PART_WINDOWS)
    docs = docs.select("doc_id", "text", F.hash("text").alias("text_key"))
    repeats = repeated_windows(docs, window, parts)
    by_doc = repeats.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
                words = (text or b"").split()
                n = len(words)
                if runs is not None and len(runs):
                    edges = np.zeros(n + 1, np.int32)
                    for run in runs:
                        edges[run["first"]] += 1
                        edges[run["last"] + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((doc_id, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"])

    whole = docs.select("doc_id", "text_key", F.col("text").cast("binary").alias("text"))
    return whole.join(by_doc, ["doc_id", "text_key"], "left").mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string")
