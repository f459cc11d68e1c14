"""Every stage of the corpus pipeline, alone and together, on texts made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from epitrace.llm import jobs

SCHEMA = "doc_id long, text string, text_key string, component_id int"  # two more columns whose names clash


def _words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


A, B, ITEM = _words(80, 1), _words(80, 2), _words(30, 3)
LEAKED = f"{_words(60, 4)} {ITEM} {_words(60, 5)}"


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], SCHEMA)


def _left(df) -> list[tuple]:
    assert df.columns == ["doc_id", "text", "text_key", "component_id"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    plain = [(i, f"{_words(30, i)} {'gormless idiot' if i % 3 == 0 else 'gentle person'} {_words(25, 900 + i)}") for i in range(1000, 1150)]
    rows = [*plain, (1, A), (5, A), (5, B), (6, B + " end"), (7, LEAKED), (7, _words(70, 6)), (8, None), (9, "")]
    _frame(spark, rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in plain], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_near_duplicates_go_by_id_and_text(spark, folder):
    docs = _frame(spark, [(1, A), (5, A), (5, B), (9, B), (3, ITEM), (3, ITEM.upper()), (3, LEAKED + " end"), (None, _words(70, 8))])
    left = _left(jobs.keep_dissimilar(spark, docs, folder))
    assert [x for x in left if x[0] != 3] == sorted([(1, A), (5, B), (None, _words(70, 8))], key=repr)
    three = [text for i, text in left if i == 3]  # two that are close, and another
    assert len(three) == 2 and LEAKED + " end" in three


def test_leaks_go_by_id_and_text(spark, folder):
    docs = _frame(spark, [(1, A), (1, LEAKED), (None, LEAKED), (None, B), (2, None), (3, "")])
    assert _left(jobs.keep_unleaked(spark, docs, folder)) == sorted([(1, A), (None, B), (2, None), (3, "")], key=repr)


def test_toxic_texts_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = _left(jobs.keep_civil(spark, docs, folder))
    assert left == sorted(((r.doc_id, r.text) for r in docs.collect() if "idiot" not in (r.text or "")), key=repr)


def test_stages_take_empty_tables(spark, folder):
    none = _frame(spark, [(1, A)]).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_all_stages_in_order(spark, folder):
    packed = {r.doc_id: r.doc_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    civil = {i for i in range(1000, 1150) if i % 3}
    # Of the copies the largest id stays, of close texts the smallest; an empty text differs from none of its kind.
    assert civil | {5, 7} <= set(packed) <= civil | {5, 7, 8, 9}
    assert len(set(packed) & {8, 9}) == 1
