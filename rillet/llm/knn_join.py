"""Exact nearest-neighbour join by inner product over a Voronoi partition.

Vectors of equal length order the same by distance and by inner product.  One
extra coordinate brings every data vector to the length of the longest, and is
zero for queries, so the triangle inequality holds.  Queries are grouped by
their nearest pivot.  From the distances of the data to the pivots follows, for
each group, a radius within which every query has its neighbours; only data
inside it is copied to the group, where scores are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tables import column, stored

POINT = "vec_id long, vector array<long>"
ROWS_PER_TASK = 50_000
QUERIES_PER_TASK = 2_000


def whole_numbers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with every component x as floor(scale * x).

    Rows without an id, and vectors that are NULL or hold NULL, NaN or infinite
    components, are left out.
    """
    ok = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ok).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def matrix(values: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix of doubles, short rows filled up with zeros."""
    size = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), width))
    out[np.arange(width) < size[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
    return out


def nearest(points: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 24) -> DataFrame:
    """The ``k`` points with the highest inner product for every query, its own id left out.

    Both tables are (vec_id, vector) with whole-number components; scores are
    exact up to 2**53.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and a query with fewer other points
    gets all of them.  Vectors of different lengths are compared as if filled
    up with zeros.  ``pivots`` only changes how the work is split.
    """
    points, queries = stored(points, "points"), stored(queries, "queries")
    sc = points.sparkSession.sparkContext
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    facts = points.agg(F.count("*").alias("n"), F.max(square).alias("longest"), F.max(F.size("vector")).alias("width")).first()
    other = queries.agg(F.max(F.size("vector"))).first()[0]
    result = "query_id long, vec_id long, score long"
    if not facts.n or other is None:
        return points.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, longest = max(facts.width, other), float(facts.longest)

    def lifted(vectors: np.ndarray, data: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0)) if data else np.zeros(len(vectors))
        return np.column_stack([vectors, rest])

    chosen = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()["vector"].combine_chunks()
    centres = sc.broadcast(lifted(matrix(chosen, width), True))

    def distances(values: pa.Array, data: bool) -> np.ndarray:
        p, x = centres.value, lifted(matrix(values, width), data)
        return np.sqrt(np.maximum((x ** 2).sum(axis=1)[:, None] + (p ** 2).sum(axis=1) - 2 * x @ p.T, 0))

    def group(batches):
        for batch in batches:
            cell = distances(column(batch, "vector"), False)
            yield pa.RecordBatch.from_arrays(
                [column(batch, "vec_id"), column(batch, "vector"), pa.array(cell.argmin(axis=1)), pa.array(cell.min(axis=1))],
                ["vec_id", "vector", "cell", "distance"])

    def closest(batches):
        best = np.full((k + 1, len(centres.value)), np.inf)
        for batch in batches:
            near = np.concatenate([best, distances(column(batch, "vector"), True)])
            best = np.partition(near, k, axis=0)[:k + 1]
        where = np.isfinite(best)
        yield pa.RecordBatch.from_arrays([pa.array(np.nonzero(where)[1]), pa.array(best[where])], ["cell", "distance"])

    grouped = stored(queries.mapInArrow(group, f"{POINT}, cell long, distance double"), "query-cells")
    cells = grouped.groupBy("cell").agg(F.max("distance").alias("reach"), F.count("*").alias("n")).toArrow().to_pydict()
    # k + 1 points this close to a pivot, the query's own perhaps among them, bound its k-th neighbour.
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    bound = dict(points.mapInArrow(closest, "cell long, distance double").withColumn("rank", rank)
                 .where(F.col("rank") == k + 1).select("cell", "distance").toArrow().to_pandas().values.tolist())
    radius = np.full(len(centres.value), -1.0)
    blocks = np.zeros(len(centres.value), np.int64)
    for cell, reach, n in zip(cells["cell"], cells["reach"], cells["n"]):
        radius[cell] = (2 * reach + bound.get(cell, np.inf)) * (1 + 1e-9) + 1e-3
        blocks[cell] = -(-n // QUERIES_PER_TASK)
    parts = -(-facts.n // ROWS_PER_TASK)

    def replicate(batches):
        for batch in batches:
            row, cell = np.nonzero(distances(column(batch, "vector"), True) <= radius)
            again = np.repeat(np.arange(len(row)), blocks[cell])
            block = np.arange(len(again)) - np.repeat(np.cumsum(blocks[cell]) - blocks[cell], blocks[cell])
            copies = batch.take(pa.array(row[again]))
            ids = column(copies, "vec_id")
            yield pa.RecordBatch.from_arrays(
                [ids, column(copies, "vector"), pa.array(cell[again]), pa.array(block),
                 pa.array(np.abs(ids.to_numpy(zero_copy_only=False)).astype(np.int64) // 7 % parts)],
                ["vec_id", "vector", "cell", "block", "part"])

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        q, x = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        rows = {c: [np.zeros(0, np.int64)] for c in ("query_id", "vec_id", "score")}
        if len(q) and len(x):
            data = matrix(right["vector"].combine_chunks(), width)
            asked = matrix(left["vector"].combine_chunks(), width)
            for at in range(0, len(q), 64):
                score = asked[at:at + 64] @ data.T
                score[q[at:at + 64, None] == x] = -np.inf
                least = np.partition(score, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
                i, j = np.nonzero((score >= least[:, None]) & np.isfinite(score))
                order = np.lexsort((x[j], -score[i, j], i))
                i, j = i[order], j[order]
                first = np.arange(len(i)) - np.searchsorted(i, i) < k
                rows["query_id"].append(q[at + i[first]])
                rows["vec_id"].append(x[j[first]])
                rows["score"].append(score[i, j][first].astype(np.int64))
        return pa.table({c: np.concatenate(v) for c, v in rows.items()})

    split = F.array(*[F.lit(int(max(n, 1))) for n in blocks])[F.col("cell").cast("int")]
    asked = grouped.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), split).alias("block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    copies = points.mapInArrow(replicate, f"{POINT}, cell long, block long, part long")
    keys = ["cell", "block", "part"]
    best = asked.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(solve, result)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
