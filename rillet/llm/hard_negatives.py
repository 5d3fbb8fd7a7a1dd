"""Hard negatives mined with a multiway hyperplane tree over all vectors.

Every node of the tree has some split points; a vector belongs to the nearest
one.  The node keeps, for each split point, the range of its distances to the
vectors under every sibling.  A search for scores within a window is a search
for distances within a ring around the anchor: by the triangle inequality, a
subtree is left out if one of its ranges cannot meet the ring.  In the leaves
that remain, all scores are computed.

Scores are inner products.  One extra coordinate brings every vector to the
length of the longest and is zero for anchors, so a higher score is a smaller
distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.knn_join import matrix
from rillet.llm.tables import column, stored

POINT = "vec_id long, label long, vector array<long>"
SAMPLE = 4096
FANOUT = 8
ROWS_PER_TASK = 100_000
ANCHORS_PER_TASK = 20_000
SLACK = 1e-3


def labelled_vectors(table: DataFrame, label: Column, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with every component x as floor(scale * x).

    Rows without an id, a label or a vector, and those whose vector holds NULL, NaN or
    infinite components, are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(
        F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"),
        F.when(whole, F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))).alias("vector"),
    ).dropna()


@dataclass
class Node:
    """Split points, the node or leaf below each, and distance ranges [split point, sibling]."""

    points: np.ndarray
    nodes: list[int]
    leaves: list[int]
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self):
        m = len(self.points)
        self.low, self.high = np.full((m, m), np.inf), np.full((m, m), -np.inf)


@dataclass
class Tree:
    """The nodes, the common length of all vectors, and a sample of them for first bounds."""

    width: int
    longest: float
    ids: np.ndarray
    labels: np.ndarray
    sample: np.ndarray
    nodes: list[Node]
    n_leaves: int = 0

    def lifted(self, vectors: np.ndarray, data: bool) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0)) if data else np.zeros(len(vectors))
        return np.column_stack([vectors, rest])

    def grow(self, points: np.ndarray, share: float, leaf_rows: int) -> int:
        """Add a node over some sampled vectors that stand for ``share`` rows each; return its number."""
        rng = np.random.default_rng(len(self.nodes))
        picked = points[rng.permutation(len(points))[:3 * FANOUT]]
        # The first at random, then always the one farthest from those chosen.
        chosen, gap = [0], distances(picked, picked[:1])[:, 0]
        while len(chosen) < FANOUT and gap.max() > SLACK:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(picked, picked[chosen[-1:]])[:, 0])
        node = Node(picked[chosen], [-1] * len(chosen), [-1] * len(chosen))
        self.nodes.append(node)
        number = len(self.nodes) - 1
        nearest = distances(points, node.points).argmin(axis=1)
        for j in range(len(chosen)):
            own = points[nearest == j]
            if len(chosen) > 1 and len(own) * share > leaf_rows and len(own) >= 4 * FANOUT:
                node.nodes[j] = self.grow(own, share, leaf_rows)
            else:
                node.leaves[j], self.n_leaves = self.n_leaves, self.n_leaves + 1
        return number

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """The leaf of every vector, and what it adds to the ranges: (node, split point, sibling, low, high)."""
        leaf, ranges = np.zeros(len(vectors), np.int64), []
        open_ = [(0, np.arange(len(vectors)))] if len(vectors) else []
        while open_:
            k, rows = open_.pop()
            far = distances(vectors[rows], self.nodes[k].points)
            nearest = far.argmin(axis=1)
            for j in np.unique(nearest).tolist():
                mine = nearest == j
                low, high = far[mine].min(axis=0), far[mine].max(axis=0)
                ranges += [(k, i, j, float(low[i]), float(high[i])) for i in range(len(low))]
                if self.nodes[k].nodes[j] >= 0:
                    open_.append((self.nodes[k].nodes[j], rows[mine]))
                else:
                    leaf[rows[mine]] = self.nodes[k].leaves[j]
        return leaf, ranges

    def reach(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, leaf) of every leaf that may hold a vector at a distance from ``near`` to ``far``."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        open_ = [(0, np.arange(len(anchors)))] if len(anchors) else []
        while open_:
            k, rows = open_.pop()
            node = self.nodes[k]
            to = distances(anchors[rows], node.points)
            for j in range(len(node.points)):
                least = np.maximum(to - node.high[:, j], node.low[:, j] - to).max(axis=1)
                most = (to + node.high[:, j]).min(axis=1)
                mine = rows[(least <= far[rows] + SLACK) & (most >= near[rows] - SLACK)]
                if len(mine) and node.nodes[j] >= 0:
                    open_.append((node.nodes[j], mine))
                elif len(mine):
                    found.append((mine, np.full(len(mine), node.leaves[j])))
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T, 0))


def build_tree(points: DataFrame, width: int = 0, leaf_rows: int = ROWS_PER_TASK, sample: int = SAMPLE
               ) -> tuple[Tree, DataFrame]:
    """The tree, for vectors of at least ``width`` components, and all ``points`` stored with their ``leaf``.

    Split points come from ``sample`` vectors chosen by a hash of their id; the
    ranges cover every vector.  Many equal vectors share one leaf, which the
    search then splits by rows.
    """
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)
    facts = points.agg(F.count("*").alias("n"), F.max(square).alias("longest"), F.max(F.size("vector")).alias("width")).first()
    chosen = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow().combine_chunks()
    width = max(width, facts.width or 0)
    vectors = matrix(chosen["vector"].combine_chunks(), width)
    tree = Tree(width, float(facts.longest or 0), chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), vectors, [])
    if facts.n:
        tree.grow(tree.lifted(vectors, True), facts.n / len(vectors), leaf_rows)
    shared = points.sparkSession.sparkContext.broadcast(tree)

    def place(batches):
        tree = shared.value
        for batch in batches:
            leaf, _ = tree.place(tree.lifted(matrix(column(batch, "vector"), tree.width), True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    def measure(batches):
        tree = shared.value
        for batch in batches:
            _, ranges = tree.place(tree.lifted(matrix(column(batch, "vector"), tree.width), True))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ranges)], ["node", "i", "j", "low", "high"])

    placed = stored(points.mapInArrow(place, f"{POINT}, leaf long"), "tree-leaves")
    ranges = placed.select(*points.columns).mapInArrow(measure, "node long, i long, j long, low double, high double")
    for row in ranges.groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.nodes[row.node].low[row.i, row.j], tree.nodes[row.node].high[row.i, row.j] = row.low, row.high
    return tree, placed


def highest(score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones, the first."""
    if len(score) <= k:
        return np.arange(len(score))
    least = np.partition(score, -k)[-k]
    above = np.flatnonzero(score > least)
    return np.concatenate([above, np.flatnonzero(score == least)[:k - len(above)]])


def search(tree: Tree, placed: DataFrame, anchors: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """Compare anchors with all vectors in the leaves that their window of scores can reach.

    ``anchors`` has the columns of a point, and ``least`` and ``most``, the window of
    scores.  ``pick`` takes the anchors, the row number of one, its scores, and the
    ids and labels of the vectors, in order of id; it returns rows of ``schema``.
    Leaves are cut into groups no larger than an average leaf or than a task
    can hold, their anchors likewise, so a vector is read once per
    ``ANCHORS_PER_TASK`` anchors that reach it.
    """
    shared = placed.sparkSession.sparkContext.broadcast(tree)
    width = tree.width

    def route(batches):
        tree = shared.value
        for batch in batches:
            vectors = matrix(column(batch, "vector"), tree.width)
            whole = (vectors ** 2).sum(axis=1) + tree.longest
            ring = [np.sqrt(np.maximum(whole - 2 * column(batch, c).to_numpy().astype(float), 0)) for c in ("most", "least")]
            row, leaf = tree.reach(tree.lifted(vectors, False), *ring)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    widened = anchors.limit(0).withColumn("leaf", F.lit(0).cast("long")).schema
    routed = stored(anchors.mapInArrow(route, widened), "anchor-leaves")
    rows, asked = np.zeros(tree.n_leaves, np.int64), np.zeros(tree.n_leaves, np.int64)
    for table, count in ((placed, rows), (routed, asked)):
        for leaf, n in table.groupBy("leaf").count().collect():
            count[leaf] = n
    parts = np.maximum(-(-rows // min(ROWS_PER_TASK, -(-int(rows.sum()) // tree.n_leaves))), 1)
    blocks = np.maximum(-(-asked // ANCHORS_PER_TASK), 1)

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            data = matrix(right["vector"].combine_chunks(), width)
            asked = matrix(left["vector"].combine_chunks(), width)
            for at in range(0, len(asked), 64):
                for k, score in enumerate(asked[at:at + 64] @ data.T, at):
                    out += pick(left, k, score, ids, labels)
        return pa.Table.from_pylist(out, kinds)

    kinds = pa.schema([(c.split()[0], pa.int64()) for c in schema.split(", ")])
    number = lambda counts: F.array(*[F.lit(int(c)) for c in counts])[F.col("leaf").cast("int")]
    every = lambda counts: F.explode(F.sequence(F.lit(0), number(counts) - 1))
    deal = lambda counts: F.pmod(F.xxhash64("vec_id", F.lit(1)), number(counts)).cast("int")
    left = routed.select("*", deal(blocks).alias("block"), every(parts).alias("part"))
    right = placed.select("*", deal(parts).alias("part"), every(blocks).alias("block"))
    keys = ["leaf", "part", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, schema)


def mine(points: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
         low: int = 50, high: int = 95, leaf_rows: int = ROWS_PER_TASK) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's own positives.

    ``points`` and ``anchors`` are (vec_id, label, vector) with whole numbers.  The
    positives of an anchor are its ``positives`` best other rows of the same
    label.  For each, the best ``negatives`` rows of another label are returned
    whose score lies between ``low`` and ``high`` percent of the positive's: columns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``.  Ties go to the smaller id.  Rows that share an id each count
    as a positive or negative; an anchor's id is asked once, with its smallest
    label and vector.  Vectors of different lengths are compared as if filled up with zeros.
    """
    spark = points.sparkSession
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    points = stored(points.select("vec_id", "label", "vector"), "points")
    anchors = stored(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own"))
                     .select("vec_id", "own.label", "own.vector"), "anchors")
    tree, placed = build_tree(points, anchors.agg(F.max(F.size("vector"))).first()[0] or 0, leaf_rows)
    if not tree.nodes:
        return spark.createDataFrame([], result)
    shared = spark.sparkContext.broadcast(tree)

    def bound(batches):
        # The sample's own rows of the label bound the last positive from below.
        tree = shared.value
        for batch in batches:
            score = matrix(column(batch, "vector"), tree.width) @ tree.sample.T
            ids, labels = column(batch, "vec_id").to_numpy()[:, None], column(batch, "label").to_numpy()[:, None]
            score[(tree.labels != labels) | (tree.ids == ids)] = -(2.0 ** 62)
            least = np.partition(score, -positives, axis=1)[:, -positives] if len(tree.ids) >= positives else np.full(
                len(score), -(2.0 ** 62))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least.astype(np.int64))], [*batch.schema.names, "least"])

    def same_label(left, k, score, ids, labels):
        own = left["vec_id"][k].as_py()
        rows = np.flatnonzero((labels == left["label"][k].as_py()) & (ids != own))
        return [{"anchor_id": own, "positive_id": int(ids[r]), "score": int(score[r])}
                for r in rows[highest(score[rows], positives)]]

    first = anchors.mapInArrow(bound, f"{POINT}, least long").withColumn("most", F.lit(2 ** 62))
    order = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    found = search(tree, placed, first, same_label, "anchor_id long, positive_id long, score long")
    # Whole percentages of whole scores: the window is exact.
    found = stored(found.withColumn("place", order).where(F.col("place") <= positives)
                   .withColumns({"lo": F.ceil(F.expr(f"{low} * score / 100BD")).cast("long"),
                                 "hi": F.floor(F.expr(f"{high} * score / 100BD")).cast("long")})
                   .where("lo <= hi"), "positives")
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.min("lo").alias("least"), F.max("hi").alias("most"),
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "score", "lo", "hi"))).alias("asked"))

    def other_label(left, k, score, ids, labels):
        own = left["label"][k].as_py()
        rows = np.flatnonzero((labels != own) & (score >= left["least"][k].as_py()) & (score <= left["most"][k].as_py()))
        out = []
        for p in left["asked"][k].as_py():
            inside = rows[(score[rows] >= p["lo"]) & (score[rows] <= p["hi"])]
            out += [{"anchor_id": left["vec_id"][k].as_py(), "place": p["place"], "positive_id": p["positive_id"],
                     "positive_score": p["score"], "negative_id": int(ids[r]), "negative_score": int(score[r])}
                    for r in inside[highest(score[inside], negatives)]]
        return out

    near = search(tree, placed, anchors.join(wanted, "vec_id"), other_label,
                  "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    return near.withColumn("rank", order).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
