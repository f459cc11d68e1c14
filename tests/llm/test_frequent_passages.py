"""Passage removal where very many different passages share one phrase. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from epitrace.llm import substring_dedup


@pytest.fixture(scope="module")
def phrase() -> list[str]:
    """Five words whose hash is so small that they are the anchor of nearly every window they stand in."""
    words = [f"w{i}" for i in range(200_000)]
    hashes = np.array([xxh3_64_intdigest(w.encode()) for w in words], np.uint64)
    at = int(np.argmin(substring_dedup._rolled(hashes, 5, 0xD6E8FEB86659FD93)))
    return words[at : at + 5]


def test_different_passages_around_one_phrase_stay(spark, phrase, monkeypatch):
    monkeypatch.setattr(substring_dedup, "PART_WINDOWS", 40_000)
    monkeypatch.setattr(substring_dedup, "SLICE_WORDS", 50_000)
    rng = random.Random(2)
    texts = [" ".join([*(str(rng.random()) for _ in range(15)), *phrase, *(str(rng.random()) for _ in range(15))]) for _ in range(19_000)]
    rows = [*enumerate(texts), (50_000, "new " + texts[7] + " end"), (50_001, texts[18_000])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    keyed = frame.selectExpr("doc_id", "hash(text) AS text_key", "CAST(text AS BINARY) AS text")
    assert len(substring_dedup.frequent_anchors(keyed, 20)) == 1
    changed = {r.doc_id: r.kept_text for r in substring_dedup.remove_repeats(frame).where("n_removed > 0").collect()}
    assert changed == {50_000: "new end", 50_001: ""}  # of 304,000 windows with one anchor, only the copies go
