"""Whitening against numpy's eigenvalues and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import types as T

from tributary.llm import whitening


@pytest.mark.parametrize("case", ["spread", "clustered", "diagonal", "rank one", "two wide", "one wide"])
def test_components_match_a_library(case):
    rng = np.random.default_rng(3)
    size = {"two wide": 2, "one wide": 1}.get(case, 40)
    base = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = {
        "clustered": np.concatenate([[5, 5, 5 - 1e-13, 5 - 1e-9], np.linspace(1, 2, size - 4)]) if size > 4 else None,
        "rank one": np.eye(size)[0] * 7,
    }.get(case, np.linspace(1, 9, size) ** 2)
    matrix = np.diag(values) if case == "diagonal" else (base * values) @ base.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    expected = expected[expected > 1e-12 * expected[0]]
    assert np.allclose(found, expected, rtol=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-13
    assert np.abs(vectors @ matrix - found[:, None] * vectors).max() < 1e-12 * expected[0]


SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
    # Columns whose names the operator uses itself.
    T.StructField("id", T.StringType()), T.StructField("x", T.StringType()), T.StructField("n", T.StringType()),
])


def table(spark, rows):
    return spark.createDataFrame([(i, v, "a", "b", "c") for i, v in rows], SCHEMA)


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) * [3, 2, 1.5, 1, 0.2, 0.1]).astype(np.float32).tolist()
    rows = [
        *enumerate(vectors), (900, vectors[0]), (900, vectors[0]), (None, vectors[1]), (901, None), (902, []),
        (903, [None, *vectors[0][1:]]), (904, [math.nan, *vectors[0][1:]]), (905, [math.inf, *vectors[0][1:]]),
        (906, [-0.0] * 6),
    ]
    result = whitening.whiten(table(spark, rows)).collect()
    sound = [(i, [math.floor(256 * c) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = {tuple(x) for _, x in sound}
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    expected = sorted((str(i), k, n, sum((n * a - s) ** 2 for a, s in zip(x, sums))) for i, x in sound for k in (1, 2, 3, 4))
    assert sorted((str(r.vec_id), r.component, r.n, r.deviation) for r in result) == expected

    data = np.array(sorted(fit), float)
    spread = np.cov(data.T, bias=True)
    values, axes = np.linalg.eigh(spread)
    by_id = {i: np.array(x) for i, x in sound}
    signs = {}
    for r in result:
        if r.vec_id is None:
            continue
        at = (by_id[r.vec_id] - data.mean(axis=0)) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, 1 if at * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * at, abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-10)
        assert 0 <= r.identity_error < 1e-10


def test_tables_without_variance(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [(1, None)])).collect() == []
    assert whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    line = whitening.whiten(table(spark, [(1, [0.0, 0.0]), (2, [1.0, 2.0])])).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9))) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whitening.whiten(table(spark, [(1, [1.0]), (2, [1.0, 2.0])]))


def test_embeddings_of_a_feed(spark, odd_dir):
    result = whitening.whitened_embeddings(spark, odd_dir)
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = result.collect()
    assert len(rows) == 4 * len({r.vec_id for r in rows}) and {r.component for r in rows} == {1, 2, 3, 4}
    assert max(r.identity_error for r in rows) < 1e-9
