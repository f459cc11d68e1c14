"""Toxicity scores that see through disguised spelling.

Words written with digits and symbols, spaced letters or repeated letters are restored by
a noisy-channel decoder: a Viterbi search over the letters each character may stand for,
under a character language model counted over the whole corpus. A logistic model over
words and word beginnings, learned from labelled rows, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Symbols of the character model: word boundary, a-z, any other letter.
_N, _EDGE, _OTHER = 28, 0, 27
#: Letters that a written character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
_FILLERS = " .-_*'~"
_LOG_LOOKALIKE, _LOG_REPEAT, _LOG_FILLER = math.log(0.2), math.log(0.05), math.log(0.2)
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-][^\W_]){3,}(?![^\W_])")
_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile(r"[$€+]?[\d.,:/-]*[+!]*")
_EDGES = " \t\n\r\"'()[]{}<>.,;:?*#%&/\\=-_~"


def _symbols() -> np.ndarray:
    """The model's symbol for every byte of lower-case UTF-8 text."""
    table = np.full(256, _EDGE, np.int64)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    table[128:] = _OTHER
    return table


def character_model(docs: DataFrame) -> np.ndarray:
    """log P(letter | two letters before) over all texts, as an array of 28 x 28 x 28."""
    table = _symbols()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_N**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                s = table[np.frombuffer(b" %b " % (text or b"").lower(), np.uint8)]
                total += np.bincount(s[:-2] * _N * _N + s[1:-1] * _N + s[2:], minlength=_N**3)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"code": at, "n": total[at]})

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "code long, n long")
    counts = np.full(_N**3, 0.1)
    for row in rows.groupBy("code").agg(F.sum("n").alias("n")).collect():  # at most 28^3 rows
        counts[row["code"]] += row["n"]
    counts = counts.reshape(_N, _N, _N)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(written: str, model: np.ndarray, repeats: bool = True) -> str:
    """The likeliest plain word behind a written one, by Viterbi search over its letter lattice.

    A space may separate two words or two letters of one. With `repeats`, letters may have been
    written more often than the word has them.
    """
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(_EDGE, _EDGE): (0.0, None)}  # words as (beginning, last letter)
    for c in written.lower():
        options = [(c, 0.0)] if c.isalpha() else [(x, _LOG_LOOKALIKE) for x in LOOKALIKES.get(c, "")]
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}

        def offer(state: tuple[int, int], score: float, word: tuple | None) -> None:
            if state not in after or after[state][0] < score:
                after[state] = (score, word)

        for (a, b), (score, word) in best.items():
            for letter, cost in options:
                s = ord(letter) - 96 if "a" <= letter <= "z" else _OTHER
                offer((b, s), score + cost + model[a, b, s], (word, letter))
                if repeats and word and word[1] == letter:
                    offer((a, b), score + cost + _LOG_REPEAT, word)
            if c in _FILLERS or not options:
                offer((a, b), score + _LOG_FILLER, word)
            if c == " ":
                offer((b, _EDGE), score + _LOG_FILLER + model[a, b, _EDGE], (word, " "))
        best = after
    word = max(((score + model[a, b, _EDGE], word) for (a, b), (score, word) in best.items()), key=lambda x: x[0])[1]
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


def _word_features(written: str, model: np.ndarray) -> tuple[str, ...]:
    """The words that a written one may stand for, and their beginnings of four and five letters.

    Its runs of letters count as they stand. If it holds anything else, or a look-alike at an
    end, what the decoder reads in the whole counts as well; only plain numbers stay numbers.
    """
    written = written.strip(_EDGES).lower()
    runs = _LETTERS.findall(written)
    words = {restore(run, model) if re.search(r"(.)\1\1", run) else run for run in runs}
    if runs != [written] and not _NUMBER.fullmatch(written):
        words.update(w for repeats in (False, True) for w in restore(written, model, repeats).split())
    return tuple(f for word in words if len(word) > 2 for f in (word, *(f"{word[:n]}*" for n in (4, 5) if len(word) >= n)))


def _tokens(text: str) -> set[str]:
    """Distinct written words; letters set apart one by one are joined to one word, and to a phrase, as well."""
    found = set(text.split())
    for m in _SPACED.finditer(text):
        found.update((re.sub(r"[^\w]|_", ".", m[0]), re.sub(r"[^\w]|_", " ", m[0])))
    return found


class _Memo(dict):
    """Remembers a function of words, and forgets all of them when it has grown large."""

    def __init__(self, of, most: int = 400_000):
        super().__init__()
        self.of, self.most = of, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.of(word)
        return value


@dataclass
class ToxicityModel:
    """A character model, feature weights and an intercept; a few hundred kilobytes."""

    characters: np.ndarray
    weights: dict[str, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null and empty texts get the intercept's."""
        characters, weights, intercept = self.characters, self.weights, self.intercept

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            memo = _Memo(lambda w: tuple(f for f in _word_features(w, characters) if f in weights))

            def one(text: str | None) -> float:
                hits = {f for w in _tokens(text or "") for f in memo[w]}
                return 1 / (1 + math.exp(-min(50.0, max(-50.0, intercept + sum(map(weights.get, sorted(hits)))))))

            for batch in batches:
                yield pd.Series([one(text) for text in batch], dtype="float64")

        return scores(text)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Weighted ridge logistic regression by Newton steps; the intercept is not shrunk."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w, shrink = np.zeros(x1.shape[1]), np.append(np.full(x.shape[1], ridge), 1e-6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1 * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x1 + np.diag(shrink), x1.T @ (weight * (p - y)) + shrink * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int = 4000, max_features: int = 400, ridge: float = 0.3
) -> ToxicityModel:
    """Learn a model from labelled rows (doc_id, toxic) of `docs`.

    The character model counts all texts. The classifier is fitted on at most
    `max_rows_per_class` rows of each label, picked by hash, weighted back to the labels'
    true shares; repeated texts count once. Without toxic labels every text scores low.
    """
    characters = character_model(docs)
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows_per_class)
        picked = part if picked is None else picked.unionByName(part)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = _Memo(lambda w: _word_features(w, characters))
        for batch in batches:
            found = [sorted({f for w in _tokens(text) for f in memo[w]}) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"].astype("int32"), "features": found})

    from .storage import stored

    chosen = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")  # bounded by max_rows_per_class
    rows = stored(chosen.select("toxic", "text").dropDuplicates(["text"]).mapInPandas(features, "toxic int, features array<string>"), "toxicity-features")
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    totals = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    bad, good = max(totals.get(1, 0), 1), max(totals.get(0, 0), 1)
    lift = (F.col("bad") / bad - 3 * F.col("good") / good).alias("lift")
    top = counts.where("bad >= 2").select("feature", lift).where("lift > 0").orderBy(F.desc("lift"), "feature").limit(max_features)
    names = [row["feature"] for row in top.collect()]
    prior = math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + sizes.get(1, 0) + 20))
    if not names:
        return ToxicityModel(characters, {}, prior)
    hits = rows.select("toxic", F.array_intersect("features", F.lit(names)).alias("hits")).collect()  # bounded as `picked`
    place = {name: i for i, name in enumerate(names)}
    x, y = np.zeros((len(hits), len(names))), np.array([row["toxic"] for row in hits], float)
    for i, row in enumerate(hits):
        x[i, [place[f] for f in row["hits"]]] = 1
    weight = np.where(y == 1, sizes.get(1, 0) / bad, sizes.get(0, 0) / good)
    weights, intercept = _logistic(x, y, weight / weight.mean(), ridge)
    return ToxicityModel(characters, dict(zip(names, weights.tolist(), strict=True)), intercept)
