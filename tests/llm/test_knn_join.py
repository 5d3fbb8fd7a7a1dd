"""Nearest neighbours against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from rillet.llm import knn_join


def expected(rows, asked, k):
    width = max(len(v) for _, v in rows)
    fill = lambda v: np.array(list(v) + [0] * (width - len(v)))
    out = []
    for q, v in asked:
        scored = sorted((-int(fill(v) @ fill(x)), i) for i, x in rows if i != q)[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scored, 1)]
    return sorted(out)


@pytest.mark.parametrize("n, k, pivots, task", [(400, 5, 24, 50), (400, 3, 4, 50_000), (4, 5, 24, 2), (1, 5, 3, 10)])
def test_neighbours_equal_full_comparison(spark, monkeypatch, n, k, pivots, task):
    monkeypatch.setattr(knn_join, "ROWS_PER_TASK", task)
    monkeypatch.setattr(knn_join, "QUERIES_PER_TASK", 3)
    rng = np.random.default_rng(n + k)
    centre = rng.integers(-40, 40, (5, 8))
    rows = [(int(i), (centre[i % 5] + rng.integers(-6, 6, 8)).tolist()) for i in range(n)]
    rows = [(i, rows[7][1] if i % 11 == 3 and n > 7 else v) for i, v in rows]
    points = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = knn_join.nearest(points, points.where("vec_id % 10 = 0"), k, pivots)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, [r for r in rows if r[0] % 10 == 0], k)


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    table = spark.createDataFrame(
        [(0, [0.5, -0.001]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [inf, 0.0]), (5, [1.0, 1.0]),
         (None, [1.0, 1.0])],
        "vec_id long, embedding array<float>")
    rows = sorted((r.vec_id, r.vector) for r in knn_join.whole_numbers(table).collect())
    assert rows == [(0, [128, -1]), (5, [256, 256])]
    empty = knn_join.whole_numbers(table.where("vec_id = 1"))
    assert knn_join.nearest(empty, empty).collect() == []
