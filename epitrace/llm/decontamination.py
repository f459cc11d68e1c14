"""Find benchmark items, also reworded ones, inside documents.

Passages are TF-IDF vectors over hashed words, reduced by a randomised singular value
decomposition. Passages close to an item in that latent space are candidates; a longest
common subsequence of words and a look for the item's rarest words decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored, without

_DIMS = 1 << 14
#: Words of a text that are searched at a time.
_SLICE = 1 << 11
_PUNCTUATION = ".,;:!?\"'()[]{}<>*#%&$/\\-_|~`"


class _Hashed(dict):
    """Words, without punctuation around them, to feature numbers; remembered up to a size."""

    def __missing__(self, word: str) -> int:
        if len(self) > 800_000:
            self.clear()
        value = self[word] = crc32(word.strip(_PUNCTUATION).encode()) % _DIMS
        return value


def _words(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _plain(words: list[str]) -> list[str]:
    """The words without punctuation around them."""
    return [w for w in (word.strip(_PUNCTUATION) for word in words) if w]


def _numbers(words: list[str], memo: _Hashed) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), np.int32, len(words))


@dataclass
class Latent:
    """Inverse document frequencies and the latent vector of every word feature."""

    idf: np.ndarray
    vectors: np.ndarray

    def passages(self, numbers: np.ndarray, size: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words and unit vectors of all windows of `size` words, one each `step` words."""
        blocks = np.arange(0, len(numbers), step)
        sums = np.add.reduceat(self.vectors[numbers], blocks, axis=0)
        width = max(1, size // step)
        total = sums.copy()
        for shift in range(1, min(width, len(blocks))):
            total[:-shift] += sums[shift:]
        keep = max(1, len(blocks) - width + 1)
        total = total[:keep]
        return blocks[:keep], total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def numbered_passages(docs: DataFrame, passage_words: int) -> DataFrame:
    """The word features of every document as 16-bit numbers, its last passage filled up with `_DIMS`."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = _Hashed()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = _words(text)
                out = np.full(-(-len(words) // passage_words) * passage_words, _DIMS, np.uint16)
                out[: len(words)] = _numbers(words, memo)
                rows.append(out.tobytes())
            yield pd.DataFrame({"numbers": rows})

    return docs.select("text").mapInPandas(number, "numbers binary")


def word_frequencies(numbered: DataFrame) -> tuple[np.ndarray, int]:
    """Documents that hold each word feature, over all documents, and their number."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_DIMS + 1, np.int64)
        for batch in batches:
            for numbers in batch["numbers"]:
                seen = np.zeros(_DIMS + 1, bool)
                seen[np.frombuffer(numbers, np.uint16)] = True
                seen[-1] = True  # counts the documents
                total += seen
        at = np.flatnonzero(total)
        yield pd.DataFrame({"feature": at, "n": total[at]})

    out = np.zeros(_DIMS + 1, np.int64)
    rows = numbered.mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # at most one row a feature
        out[row["feature"]] = row["n"]
    return out[:-1], int(out[-1])


def fit_latent(docs: DataFrame, rank: int = 96, passage_words: int = 16, columns: int = 256) -> Latent:
    """Latent word vectors by a distributed randomised SVD of the TF-IDF passages of all documents.

    For the passages A, one pass multiplies A'A with a random matrix of `columns` columns that
    holds one entry a word feature, so a passage adds one number for each pair of its words.
    The product and the random matrix give the leading `rank` eigenvectors of A'A (Nyström's
    method), which are scaled to equal spread.
    """
    numbered = stored(numbered_passages(docs, passage_words), "numbered-passages")
    frequency, n = word_frequencies(numbered)
    idf = np.log((n + 1) / (frequency + 0.5)).clip(0).astype(np.float32)
    rng = np.random.default_rng(7)
    column = rng.permutation(_DIMS) % columns
    entry = (rng.choice([-1, 1], _DIMS) / np.sqrt(np.bincount(column)[column])).astype(np.float32)
    product = _times_gram(numbered, idf, column, entry, passage_words, columns)

    random = np.zeros((_DIMS, columns))
    random[np.arange(_DIMS), column] = entry
    inner, turn = np.linalg.eigh(random.T @ product)
    known = inner > max(inner.max(), 1e-6) * 1e-6
    half = product @ (turn[:, known] / np.sqrt(inner[known]))  # A'A is close to half times its transpose
    values, turn = np.linalg.eigh(half.T @ half)
    values, turn = values[-rank:], turn[:, -rank:]
    most = values.max(initial=1e-6)
    scale = np.where(values > most * 1e-6, 1 / np.sqrt(np.maximum(values, most * 1e-6) * np.maximum(values, most * 1e-3)), 0)
    return Latent(idf, (idf[:, None] * (half @ (turn * scale))).astype(np.float32))


def _times_gram(
    numbered: DataFrame, idf: np.ndarray, column: np.ndarray, entry: np.ndarray, passage_words: int, columns: int
) -> np.ndarray:
    """A'A, for all passages A, times the matrix that holds `entry` of each word feature in its `column`."""
    idf, column, entry = np.append(idf, np.float32(0)), np.append(column, 0), np.append(entry, np.float32(0))
    at_once, features = 1024, 128

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((_DIMS + 1) * columns)
        # Arrays sent to a task have types of their own, with which `add.at` takes ten times as long.
        weight, sign, to = idf.view(np.float32), entry.view(np.float32), column.view(np.int64)
        for batch in batches:
            sums = np.zeros(len(total), np.float32)
            passages = np.frombuffer(b"".join(batch["numbers"]), np.uint16).reshape(-1, passage_words)
            for at in range(0, len(passages), at_once):
                words = passages[at : at + at_once].astype(np.int64)
                weights = weight[words]
                weights /= np.sqrt((weights**2).sum(axis=1, keepdims=True)).clip(1e-9)
                places = (words * columns)[:, :, None] + to[words][:, None, :]
                np.add.at(sums, places.ravel(), (weights[:, :, None] * (weights * sign[words])[:, None, :]).ravel())
            total += sums
        total = total.astype(np.float32).reshape(-1, columns)
        parts = range(0, _DIMS, features)
        yield pd.DataFrame({"part": parts, "sums": [total[part : part + features].tobytes() for part in parts]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": parts["part"].head(1), "sums": [sum(np.frombuffer(x, np.float32) for x in parts["sums"]).tobytes()]})

    out = np.zeros((_DIMS, columns))
    rows = numbered.mapInPandas(multiply, "part int, sums binary").groupBy("part").applyInPandas(add, "part int, sums binary")
    for row in rows.collect():  # as large as the vocabulary, whatever the corpus
        out[row["part"] : row["part"] + features] = np.frombuffer(row["sums"], np.float32).reshape(-1, columns)
    return out


def common_words(item: list[str], passage: list[str]) -> int:
    """Length of the longest common subsequence of two word lists, by bit-parallel rows."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for word in passage:
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, latent: Latent | None = None, min_cosine: float = 0.5,
    min_share: float = 0.6, passage_words: int = 16, step: int = 8, items_at_once: int = 2000,
) -> DataFrame:
    """doc_id, item_id, cosine, common_share and answer_share of every benchmark item in a document.

    A last column, text_key, holds the xxhash64 of the document's text.

    A candidate is a passage whose latent cosine with a passage of the item is at least
    `min_cosine`. It counts if `min_share` of the item's words occur around it in the item's
    order, and half of the item's five rarest words, which carry its answer, do too. Items
    go in blocks of `items_at_once`, so the benchmark may be of any size. Null and empty
    texts match nothing, nor do items of fewer than five words; repeated items count once.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, -(-items.count() // items_at_once))
    latent = latent or fit_latent(docs)
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        links = _search(docs, part, latent, min_cosine, min_share, passage_words, step)
        found = links if found is None else found.unionByName(links)
    return found


def _search(
    docs: DataFrame, items: pd.DataFrame, latent: Latent, min_cosine: float, min_share: float, size: int, step: int
) -> DataFrame:
    memo, words, vectors, owner = _Hashed(), [], [], []
    for text in items["text"]:
        words.append(_plain(_words(text)))
        if len(words[-1]) >= 5:
            _, unit = latent.passages(_numbers(words[-1], memo), size, step)
            unit = unit[sorted({*range(0, len(unit), max(1, size // step)), len(unit) - 1})]  # side by side is enough
            vectors.append(unit)
            owner += [len(words) - 1] * len(unit)
    targets = np.concatenate(vectors) if vectors else np.zeros((0, latent.vectors.shape[1]), np.float32)
    owner, ids, longest = np.array(owner, np.int64), items["item_id"].tolist(), max(map(len, words), default=0)
    rare = [sorted(set(w), key=lambda x: (-latent.idf[memo[x]], x))[:5] for w in words]
    answers = np.array([(_numbers(r, memo).tolist() * 5)[:5] if r else [0] * 5 for r in rare]).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast((latent.vectors, targets))  # 16,384 words and `items_at_once` items

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, (word_vectors, targets) = _Hashed(), shared.value
        space = Latent(latent_idf, word_vectors)

        def leaks(written: list[str]) -> dict[int, tuple[float, float, float]]:
            numbers, best = _numbers(written, memo), {}
            for at in range(0, len(numbers), _SLICE):
                seen = np.zeros(_DIMS, bool)
                seen[numbers[max(0, at - longest) : at + _SLICE + size + longest]] = True
                answered = np.flatnonzero((seen[answers].mean(axis=1) >= 0.5)[owner])  # others fail the answer check
                if not answered.size:
                    continue
                starts, unit = space.passages(numbers[at : at + _SLICE + size], size, step)
                cosines = unit @ targets[answered].T
                for p, t in zip(*np.nonzero(cosines >= min_cosine), strict=True):
                    item, start = owner[answered[t]], at + starts[p]
                    wanted = words[item]
                    around = _plain(written[max(0, start - len(wanted)) : start + size + len(wanted)])
                    answer = len(set(rare[item]) & set(around)) / len(rare[item])
                    share = common_words(wanted, around) / len(wanted) if answer >= 0.5 else 0
                    if share >= min_share:
                        best[item] = max(best.get(item, (0, 0, 0)), (share, answer, float(cosines[p, t])))
            return best

        for batch in batches:
            rows = [
                (doc_id, ids[item], cosine, share, answer, key)
                for doc_id, text, key in zip(batch["doc_id"], batch["text"], batch["text_key"], strict=True)
                for item, (share, answer, cosine) in sorted(leaks(_words(text)).items())
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "common_share", "answer_share", "text_key"])

    latent_idf = latent.idf
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        search, "doc_id long, item_id long, cosine double, common_share double, answer_share double, text_key long"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item; other texts under the id of one that does stay."""
    return without(docs, stored(find_leaks(docs, benchmark).select("doc_id", "text_key").distinct(), "leaked-documents"))
