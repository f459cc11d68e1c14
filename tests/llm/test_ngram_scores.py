"""N-gram scores against counting in plain Python. All texts are made up."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from epitrace.llm import ngram_scores
from epitrace.llm.ngram_trie import MISSING, EliasFano, TrieLevel

SCHEMA = "doc_id long, text string, held_out boolean, score string"  # one name clashes


@pytest.mark.parametrize("largest, size", [(50, 30), (10_000, 300), (2**52, 1000), (5, 1)])
def test_elias_fano_finds_what_it_holds(largest, size):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, largest, size))
    coded = EliasFano(values)
    assert (coded[np.arange(len(values))] == values).all()
    places = {int(v): i for i, v in enumerate(values)}
    wanted = np.r_[values, values + 1, rng.integers(0, largest, 200)]
    assert coded.find(wanted).tolist() == [places.get(int(w), -1) for w in wanted]


def test_trie_searches_within_the_context():
    contexts = np.array([3, 3, 9, 9, 9], np.uint64)
    words = np.array([1, 7, 2, 7, 8], np.uint32)
    level = TrieLevel(contexts, words, np.arange(5, dtype=np.uint16))
    asked = level.codes_of(np.array([9, 3, 3, 4, 9], np.uint64), np.array([7, 7, 2, 7, 9], np.uint32))
    assert asked.tolist() == [3, 1, MISSING, MISSING, MISSING]


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "<end>"]


def _expected(rows: list[tuple], order: int, strength: float) -> dict[int, tuple]:
    """Token counts and both scores of each text, from counts of all n-grams."""
    counts = Counter()
    for _, text, held_out in rows:
        if held_out:
            continue
        words = ["<start>"] * (order - 1) + _words(text)
        counts["<start>",] += 1
        for n in range(2, order):
            counts[("<start>",) * n] += 1
        for at in range(order - 1, len(words)):
            counts.update(tuple(words[at - n : at + 1]) for n in range(order))
    single = {k: c for k, c in counts.items() if len(k) == 1 and k != ("<start>",)}
    total, types = sum(single.values()), len(single)
    out = {}
    for doc_id, text, _ in rows:
        words, base, score = ["<start>"] * (order - 1) + _words(text), 0.0, 0.0
        for at in range(order - 1, len(words)):
            p = (single.get((words[at],), 0) + 1) / (total + types + 1)
            base += math.log10(p)
            for n in range(1, order):
                gram = tuple(words[at - n : at + 1])
                p = (counts[gram] + strength * p) / (counts[gram[:-1]] + strength)
            score += math.log10(p)
        known = sum((w,) in single for w in words[order - 1 :])
        out[doc_id] = (len(words) - order + 1, known, total, base, score)
    return out


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_plain_counting(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_scores, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(ngram_scores, "SHARD_BYTES", 3000)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "B", "c", "dé", "Ée", "f\x1cg"], [9, 5, 3, 2, 1, 1], k=rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", " \t\n ", "unseen words only", "a a a\x0ba ", texts[0], texts[0], "a b " * 20_000]
    rows = [(i, t, i % 5 == 1 or t == "unseen words only") for i, t in enumerate(texts)]
    got = ngram_scores.score_texts(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), order=order, strength=20.0)
    expected = _expected(rows, order, 20.0)
    found = {r.doc_id: r for r in got.collect()}
    assert found.keys() == expected.keys()
    for doc_id, (tokens, known, total, base, score) in expected.items():
        r = found[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score == pytest.approx(score, abs=0.001 * tokens)


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, "a b", False, "x"), (1, "a b", False, "x"), (None, "c", None, "x")]
    assert ngram_scores.score_texts(spark.createDataFrame(rows, SCHEMA)).count() == 3
    assert ngram_scores.score_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    only = ngram_scores.score_texts(spark.createDataFrame([(1, "a", True, "x")], SCHEMA)).first()
    assert (only.n_known, only.train_tokens, only.score) == (0, 0, 0.0)


def test_frequent_words_get_small_numbers():
    hashes, times = np.array([5, 8, 13], np.uint64), np.array([1, 7, 2])

    def question(block: int, at: list[int]) -> dict:
        parts = {"contexts": np.diff(hashes[at], prepend=np.uint64(0)), "followers": np.ones(len(at), np.int64), "counts": times[at]}
        return {"shard": 0, "block": block, **{name: ngram_scores.packed(part) for name, part in parts.items()}}

    answers = ngram_scores.answer_shard(1, 1.0, False, [question(0, [0, 1, 2]), question(1, [1, 2])])
    assert [ngram_scores.unpacked(a["codes"], np.uint32).tolist() for a in answers] == [[2, 0, 1], [0, 1]]


def test_a_block_takes_little_memory_for_each_token():
    """Counts of all n-grams are answered as 1 and no probability is known."""
    rng, tokens, vocabulary = np.random.default_rng(3), 400_000, 20_000
    hashes = rng.integers(1, 2**63, vocabulary, np.uint64)
    ids = rng.integers(1, vocabulary, tokens).astype(np.int32)
    ids[999::1000] = 0
    parts = {"lengths": np.full(tokens // 1000, 1000), "tokens": ids, "words": hashes}
    row = {"held_out": [False] * (tokens // 1000), **{name: ngram_scores.packed(part) for name, part in parts.items()}}
    ones = ngram_scores.packed(np.ones(vocabulary, np.int64))
    row["answers_1"] = [{"level": 1, "shard": 0, "codes": ngram_scores.packed(np.arange(vocabulary, dtype=np.uint32)), "counts": ones}]
    asked = sum(len(ngram_scores.unpacked(q["words"], np.uint32)) for q in ngram_scores.Positions(row, 1, 20.0, (tokens, vocabulary), 1).questions(2))
    nothing = ngram_scores.packed(np.full(asked, MISSING))
    row["answers_2"] = [{"level": 2, "shard": 0, "codes": nothing, "counts": ngram_scores.packed(np.ones(asked, np.int64))}]
    tracemalloc.start()
    try:
        ngram_scores.Positions(row, 1, 20.0, (tokens, vocabulary), 2)
        assert tracemalloc.get_traced_memory()[1] < 105 * tokens
    finally:
        tracemalloc.stop()


def test_a_shard_takes_little_memory_for_each_ngram():
    """Made-up questions of four blocks, with few n-grams in common."""
    rng, each = np.random.default_rng(4), 100_000

    def question(block: int) -> dict:
        contexts, times = np.unique(rng.integers(0, 4 * each, each), return_counts=True)
        parts = {
            "contexts": np.diff(contexts.astype(np.uint64), prepend=np.uint64(0)), "seen": np.full(len(contexts), 9), "followers": times,
            "words": rng.integers(0, 9999, each).astype(np.uint32), "counts": np.ones(each, np.int64), "shorter": np.full(each, 9000, np.uint16),
        }
        return {"shard": 0, "block": block, **{name: ngram_scores.packed(part) for name, part in parts.items()}}

    questions = [question(block) for block in range(4)]
    tracemalloc.start()
    try:
        assert sum(len(ngram_scores.unpacked(a["codes"], np.uint16)) for a in ngram_scores.answer_shard(3, 20.0, False, questions)) == 4 * each
        assert tracemalloc.get_traced_memory()[1] < 80 * 4 * each
    finally:
        tracemalloc.stop()
