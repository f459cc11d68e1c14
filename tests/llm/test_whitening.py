"""Whitening against the dense decomposition of the same vectors. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from epitrace.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"  # one name clashes


def _frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA)


def _expected(vectors, count):
    steps = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    fit = np.unique(steps, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    near = fit - total / n
    values, turns = np.linalg.eigh(near.T @ near / n)
    values, turns = values[::-1][:count], turns[:, ::-1][:, :count]
    return (steps * n - total) / n @ turns / np.sqrt(values), ((n * steps - total) ** 2).sum(axis=1)


@pytest.mark.parametrize("width", [5, 40])
def test_whitened_vectors_match_dense_decomposition(spark, width):
    rng = np.random.default_rng(width)
    made = (rng.standard_normal((300, width)) * np.linspace(1, 4, width)).tolist()
    made += [made[0]] * 150  # one vector holds a third of all rows
    rows, model = whitening.whiten(_frame(spark, made), components=4)
    got = rows.toPandas().sort_values("vec_id")
    expected, deviation = _expected(made, 4)
    assert model.identity_error < 1e-9
    assert np.allclose(np.abs(np.stack(got["whitened"])), np.abs(expected), atol=1e-8)
    assert [int(d) for d in got["deviation"]] == deviation.tolist()


def test_odd_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [3.0, -1.0], [0.5, 0.25]]
    odd = [None, [], [1.0], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [1e30, 0.0]]
    rows, model = whitening.whiten(_frame(spark, good + odd))
    assert sorted(r.vec_id for r in rows.collect()) == [0, 1, 2] and model.centre.n == 3


def test_vectors_without_variance_have_no_components(spark):
    rows, model = whitening.whiten(_frame(spark, [[1.0, 2.0]] * 3))
    assert [list(r.whitened) for r in rows.collect()] == [[], [], []] and len(model.eigenvalues) == 0


def test_empty_table(spark):
    rows, model = whitening.whiten(_frame(spark, []))
    assert rows.count() == 0 and model is None
