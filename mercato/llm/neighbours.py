"""Approximate nearest neighbours by cosine with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under its leaf.
A query walks the tree best bin first: a priority queue holds the branches not
yet taken, nearest centre first, and gives the leaves in the order to visit.
How many to visit is calibrated: the true neighbours of some queries are found
by brute force, and visits are widened until the leaves reached hold the
wanted share of them.  Vectors in the visited leaves are compared exactly, in
double precision.  Neighbouring leaves form a group that one task searches, and a
group returns one list of the nearest for each query that visits it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.lines import regrouped
from mercato.llm.text import read_table
from mercato.session import stored

NEAREST = 5
SAMPLE = 50_000
LEAF_ROWS = 250
BRANCHES = 8
CALIBRATION_QUERIES = 200
RECALL = 0.95
#: Groups of leaves at least, vectors of one at most, and queries that meet them at once.
GROUPS, GROUP_ROWS, GROUP_QUERIES = 8, 1 << 15, 1 << 14


@dataclass
class Tree:
    """Centres of all nodes; a node without children is a leaf, numbered in ``leaf``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, points: np.ndarray, leaf_points: int, rng: np.random.Generator) -> int:
        """Add the node of ``points`` and all below it; returns its number."""
        node = len(self.centres)
        self.centres.append(points.mean(axis=0) if len(points) else np.zeros(points.shape[1]))
        self.children.append(np.zeros(0, int))
        self.leaf.append(-1)
        groups = k_means(points, BRANCHES, rng) if len(points) > leaf_points else []
        if len(groups) > 1:
            self.children[node] = np.array([self.grow(points[g], leaf_points, rng) for g in groups])
        else:
            self.leaf[node] = self.leaves
            self.leaves += 1
        return node

    def distances(self, node: int, point: np.ndarray) -> np.ndarray:
        return ((np.stack([self.centres[c] for c in self.children[node]]) - point) ** 2).sum(axis=1)

    def file(self, points: np.ndarray) -> np.ndarray:
        """Leaf of each point, going down to the nearest centre at every level."""
        out = np.zeros(len(points), np.int64)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
                continue
            centres = np.stack([self.centres[c] for c in self.children[node]])
            nearest = ((centres**2).sum(axis=1) - 2 * points[rows] @ centres.T).argmin(axis=1)
            todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return out

    def visit(self, point: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves in best-bin-first order."""
        queue, out = [(0.0, 0)], []
        while queue and len(out) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                out.append(self.leaf[node])
            else:
                for d, child in zip(self.distances(node, point), self.children[node], strict=True):
                    heapq.heappush(queue, (float(d), int(child)))
        return out


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> list[np.ndarray]:
    """Rows of ``points`` in up to ``k`` groups, none empty."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        groups = [np.flatnonzero(nearest == j) for j in range(len(centres))]
        groups = [g for g in groups if len(g)]
        centres = np.stack([points[g].mean(axis=0) for g in groups])
    return groups


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as a double-precision matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame, nearest: int) -> DataFrame:
    """Usable vectors once each: ``first_id`` and ``ids``, the ``nearest`` + 1 smallest ids of its copies."""
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    order = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = usable.select("vec_id", "vector").distinct().withColumn("nth", order).where(F.col("nth") <= nearest + 1)
    return first.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).select(F.col("ids")[0].alias("first_id"), "ids", "vector")


def best(scores: np.ndarray, ids: list[list[int]], nearest: int, rows: np.ndarray) -> list[tuple[int, float]]:
    """The best (id, score) of one query, whose ``scores`` belong to ``rows``; equal scores in order of id."""
    top = np.flatnonzero(scores >= np.partition(scores, -nearest)[-nearest]) if len(scores) > nearest else np.arange(len(scores))
    return sorted(((i, float(scores[at])) for at in top for i in ids[rows[at]]), key=lambda x: (-x[1], x[0]))[:nearest]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` vectors by cosine of each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, all of one length.  A query's
    own id is never among its neighbours; ties go to the smaller id.  Vectors
    that are NULL, zero or hold NULL or non-finite components, and rows
    without an id, take no part; repeated rows count once.  Copies of a vector
    are searched and compared once.  The tree is fitted on at most ``SAMPLE``
    vectors, and all vectors are filed in it.
    """
    spark = vectors.sparkSession
    indexed = stored(distinct_vectors(vectors, nearest))
    own = distinct_vectors(queries, 0).select(F.col("first_id").alias("query"), "vector")
    asked = stored(queries.select("vec_id", "vector").distinct().join(regrouped(own), "vector").select("query", "vec_id"))
    own = stored(own)
    total = indexed.count()
    if not total or own.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    picked = indexed.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(SAMPLE).select("vector").toArrow()
    points = units(matrix(picked["vector"]))
    tree = Tree()
    tree.grow(points, max(BRANCHES, LEAF_ROWS * len(points) // total), np.random.default_rng(5))
    visits = calibrated_visits(tree, indexed, own, nearest, recall)

    groups = min(max(GROUPS, -(-total // GROUP_ROWS)), tree.leaves)

    def file(batches):
        for b in batches:
            leaf = tree.file(units(matrix(b.column("vector")))) if b.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(leaf * groups // tree.leaves), pa.array(leaf), b.column("ids"), b.column("vector")], names=["part", "leaf", "ids", "vector"])

    def route(batches):
        for b in batches:
            rows, parts, leaves = [], [], []
            for row, point in enumerate(units(matrix(b.column("vector")))) if b.num_rows else []:
                visited = np.sort(tree.visit(point, visits))
                part, first = np.unique(visited * groups // tree.leaves, return_index=True)
                rows += [row] * len(part)
                parts += part.tolist()
                leaves += [x.tolist() for x in np.split(visited, first[1:])]
            row = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts, pa.int64()), pa.array(leaves, pa.list_(pa.int64())), b.column("query").take(row), b.column("vector").take(row)],
                names=["part", "leaves", "query", "vector"],
            )

    def compare(here: pa.Table, asking: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if here.num_rows and asking.num_rows:
            here = here.sort_by("leaf")
            left, right, ids = matrix(asking["vector"]), matrix(here["vector"]), here["ids"].to_pylist()
            norms, leaf = np.linalg.norm(right, axis=1), here["leaf"].to_numpy()
            for query, vector, leaves in zip(asking["query"].to_pylist(), left, asking["leaves"].to_pylist(), strict=True):
                rows = np.flatnonzero(np.isin(leaf, leaves))
                if len(rows):
                    scores = right[rows] @ vector / (norms[rows] * np.linalg.norm(vector))
                    found += [(query, i, s) for i, s in best(scores, ids, nearest + 1, rows)]
        query, vec_id, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query": pa.array(query, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    kind = indexed.schema["vector"].dataType.simpleString()
    filed = stored(indexed.mapInArrow(file, f"part long, leaf long, ids array<long>, vector {kind}"))
    fullest = filed.groupBy("part").count().agg(F.max("count")).first()[0]
    chunks, blocks = -(-fullest // (2 * GROUP_ROWS)), -(-own.count() // GROUP_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    filed = filed.withColumn("chunk", F.pmod(F.xxhash64("vector"), F.lit(chunks))).withColumn("block", every(blocks))
    routed = own.mapInArrow(route, f"part long, leaves array<long>, query long, vector {kind}")
    routed = routed.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks))).withColumn("chunk", every(chunks))
    key = ["part", "chunk", "block"]
    found = filed.groupBy(*key).cogroup(routed.groupBy(*key)).applyInArrow(compare, "query long, vec_id long, score double")
    order = [F.desc("score"), F.asc("vec_id")]
    top = found.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("nth") <= nearest + 1)
    each = asked.withColumnRenamed("vec_id", "query_id").join(regrouped(top.drop("nth")), "query").where("vec_id != query_id")
    ranked = each.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def calibrated_visits(tree: Tree, indexed: DataFrame, own: DataFrame, nearest: int, recall: float) -> int:
    """Leaves to visit so that the wanted share of some queries' true neighbours is reached."""
    chosen = own.select("query", "vector", F.xxhash64("query").alias("h")).orderBy("h").limit(CALIBRATION_QUERIES).toArrow()
    asking = units(matrix(chosen["vector"]))

    def search(batches):
        for b in batches:
            if b.num_rows:
                points = units(matrix(b.column("vector")))
                leaf, scores = tree.file(points), asking @ points.T
                top = np.argsort(-scores, axis=1)[:, : nearest + 1]
                query = np.repeat(np.arange(len(asking)), top.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(leaf[top.ravel()]), pa.array(np.take_along_axis(scores, top, 1).ravel())], names=["query", "leaf", "score"])

    found = indexed.mapInArrow(search, "query long, leaf long, score double")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "leaf"))
    true = found.withColumn("nth", nth).where(F.col("nth") <= nearest + 1).toPandas()
    order = [{leaf: k for k, leaf in enumerate(tree.visit(p, tree.leaves))} for p in asking]
    needed = np.sort([order[q][leaf] + 1 for q, leaf, n in zip(true["query"], true["leaf"], true["nth"], strict=True) if n > 1] or [1])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest embeddings of every one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
