"""Hard negatives against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import hard_negatives


def expected(rows, asked, positives=5, negatives=3):
    width = max(len(v) for _, _, v in rows + asked)
    fill = lambda v: np.array(list(v) + [0] * (width - len(v)))
    out = []
    for a, label, v in asked:
        scored = sorted((-int(fill(v) @ fill(x)), i, y) for i, y, x in rows)
        own = [(-s, i) for s, i, y in scored if y == label and i != a][:positives]
        for score, p in own:
            near = [(-s, i) for s, i, y in scored if y != label and 50 * score <= -100 * s <= 95 * score][:negatives]
            out += [(a, p, r, i, score, s) for r, (s, i) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("n, leaf, task", [(600, 40, 30), (600, 100_000, 100_000), (7, 3, 2), (1, 5, 10)])
def test_negatives_equal_full_comparison(spark, monkeypatch, n, leaf, task):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TASK", task)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TASK", 9)
    rng = np.random.default_rng(n + leaf)
    centre = rng.integers(-40, 40, (9, 6))
    rows = [(int(i), int(rng.integers(4)), (centre[i % 9] + rng.integers(-9, 9, 6)).tolist()) for i in range(n)]
    # A third of all rows are one vector.
    rows = [(i, y, rows[0][2] if i % 3 == 1 else v) for i, y, v in rows]
    points = spark.createDataFrame(rows, "vec_id long, label long, vector array<long>").withColumn("score", F.lit("x"))
    asked = [r for r in rows if r[0] % 10 == 0]
    anchors = points.where("vec_id % 10 = 0").drop("score")
    got = hard_negatives.mine(points, anchors.union(anchors), leaf_rows=leaf)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, asked)


def test_far_subtrees_are_left_out(spark):
    rng = np.random.default_rng(4)
    rows = [(i, 0, (1000 * np.eye(12, dtype=int)[i % 12] + rng.integers(-5, 5, 12)).tolist()) for i in range(1200)]
    tree, placed = hard_negatives.build_tree(
        spark.createDataFrame(rows, "vec_id long, label long, vector array<long>"), leaf_rows=60)
    vectors = np.array([v for _, _, v in rows], float)
    asked = tree.lifted(vectors[:12], False)
    far = np.sqrt((vectors[:12] ** 2).sum(axis=1) + tree.longest - 2 * 900_000)
    row, leaf = tree.reach(asked, np.zeros(12), far)
    assert tree.n_leaves > 12 and len(row) < 12 * tree.n_leaves / 3
    held = {(r.vec_id, r.leaf) for r in placed.collect()}
    reached = set(zip(row.tolist(), leaf.tolist()))
    assert all((a, leaf) in reached for i, leaf in held for a in range(12) if vectors[a] @ vectors[i] >= 900_000)


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    table = spark.createDataFrame(
        [(0, 1, [0.5, -0.001]), (1, 1, None), (2, 1, [nan, 1.0]), (3, 1, [None, 1.0]), (4, 1, [inf, 0.0]),
         (5, None, [1.0, 1.0]), (None, 1, [1.0, 1.0]), (7, 2, [1.0])],
        "vec_id long, label int, embedding array<float>")
    found = hard_negatives.labelled_vectors(table, F.col("label") + 1)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 2, [128, -1]), (7, 3, [256])]
    none = found.where("vec_id = 1")
    assert hard_negatives.mine(none, none).collect() == []
    assert hard_negatives.mine(none, found).collect() == []
    assert hard_negatives.mine(found, none).collect() == []
