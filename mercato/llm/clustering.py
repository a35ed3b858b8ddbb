"""Exact k-means over vectors of whole numbers that rescans few of them.

For each vector the gap between its distances to the second nearest and to the
nearest centroid is known from its last scan.  A round can shrink that gap by
no more than the vector's centroid moved plus the farthest move of any other.
Each cluster adds these up as its drift, and keeps a heap of its vectors by gap
plus the drift at their last scan: while the smallest entry exceeds the drift of
today, no vector of the cluster can have changed sides.  Only vectors whose
entry has expired are popped, compared with all centroids, and pushed again.

Vectors lie in blocks, cached where their heaps are joined to them, so a round
moves heaps and not vectors.  A round returns what the changed vectors add to
and take from each cluster's sum, which gives the next centroids exactly.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import read_table
from mercato.session import stored

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
#: Components beyond this would let squared distances exceed 64 bits.
LARGEST = 1 << 27
BLOCK_ROWS = 4096
HEAPS = "block long, sizes array<int>, gaps array<double>, rows array<int>, changes array<long>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """(vectors, centroids) squared Euclidean distances, exact in whole numbers."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def rescan_expired(vectors: np.ndarray, heaps: list[list] | None, centroids: np.ndarray, drift: np.ndarray) -> tuple[list[list], np.ndarray]:
    """Bring the heaps of one block up to date; returns them and the (clusters, 1 + dimensions) change of counts and sums."""
    changes = np.zeros((len(centroids), 1 + vectors.shape[1]), np.int64)
    if heaps is None:
        heaps, rows, old = [[] for _ in centroids], np.arange(len(vectors)), np.full(len(vectors), -1)
    else:
        expired = []
        for cluster, heap in enumerate(heaps):
            while heap and heap[0][0] <= drift[cluster]:
                expired.append((heappop(heap)[1], cluster))
        rows, old = np.array(expired, np.int64).reshape(-1, 2).T
    if not len(rows):
        return heaps, changes
    distances = squared_distances(vectors[rows], centroids)
    new = distances.argmin(axis=1)
    near = np.sqrt(np.sort(distances, axis=1)[:, :2])
    # The last term outweighs what roots and sums of doubles can be off by.
    gaps = near[:, 1] - near[:, 0] - 1e-9 * (1 + near.sum(axis=1)) if len(centroids) > 1 else np.full(len(rows), np.inf)
    for entry, cluster in zip(zip((gaps + drift[new]).tolist(), rows.tolist(), strict=True), new.tolist(), strict=True):
        heappush(heaps[cluster], entry)
    counted = np.column_stack([np.ones(len(rows), np.int64), vectors[rows]])
    for cluster in range(len(centroids)):
        changes[cluster] = counted[(new == cluster) & (old != cluster)].sum(axis=0) - counted[(old == cluster) & (new != cluster)].sum(axis=0)
    return heaps, changes


def vector_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` as whole numbers in blocks: ``block``, ``ids`` and ``vector`` (the components of all its vectors in a row)."""

    def gather(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                whole = np.floor(part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (part.column("vec_id"), pa.array(whole))]
                yield pa.RecordBatch.from_arrays(lists, names=["ids", "vector"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(gather, f"ids array<{kind}>, vector array<int>").withColumn("block", F.monotonically_increasing_id())


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 3
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has ``vec_id`` and ``vector``; other columns are left out.
    Components become floor(``scale`` * x).  Returns ``vec_id``, ``cluster``,
    ``distance`` (squared, to its centroid), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid``.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, fewer if there are fewer vectors.  Ties go to the
    smaller cluster; a cluster without vectors keeps its centroid.  Vectors
    that are NULL, of another length or with a NULL, non-finite or very large
    component (beyond ``LARGEST`` once scaled) take no part.  Repeated rows
    count each; rows without an id are clustered but never chosen first.
    """
    spark = vectors.sparkSession
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    usable = vectors.select("vec_id", "vector").where((F.size("vector") == dimensions) & fits)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = usable.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()["vector"].to_pylist()
    if not first:
        kind = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.floor(np.array(first, np.float64) * scale).astype(np.int64)
    clusters = len(centroids)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(vector_blocks(usable, scale)).repartition(parts, "block").persist()
    blocks.count()
    totals, drift, heaps = np.zeros((clusters, 1 + dimensions), np.int64), np.zeros(clusters), None
    for nth in range(rounds + 1):
        heaps = stored(_next_heaps(blocks, heaps, centroids, drift))
        if nth == rounds:
            break
        totals += _summed_changes(heaps, totals.shape)
        some = totals[:, 0] > 0
        moved = centroids.copy()
        moved[some] = totals[some, 1:] // totals[some, :1]
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(clusters)])
        drift, centroids = drift + steps + others, moved
    assigned = stored(_assignments(blocks, heaps, centroids))
    blocks.unpersist()
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _next_heaps(blocks: DataFrame, heaps: DataFrame | None, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The heaps of every block against new ``centroids``, and one row of summed ``changes`` per task."""

    first = heaps is None

    def scan(batches):
        total = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                vectors = part.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, centroids.shape[1])
                updated, changes = rescan_expired(vectors, None if first else _heaps(part), centroids, drift)
                total += changes
                entries = [entry for heap in updated for entry in heap]
                lists = [[len(heap) for heap in updated], [gap for gap, _ in entries], [at for _, at in entries]]
                yield _heap_row(part.column("block"), *lists, None)
        yield _heap_row(pa.nulls(1, pa.int64()), None, None, None, total.ravel())

    rows = blocks.select("block", "vector")
    return (rows if first else rows.join(heaps, "block").drop("changes")).mapInArrow(scan, HEAPS)


def _summed_changes(heaps: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The changes of all tasks added up, in the tasks that read them first."""

    def add(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += batch.column("changes").flatten().to_numpy().reshape(-1, *shape).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.int64()))], names=["changes"])

    added = heaps.where("changes is not null").select("changes").mapInArrow(add, "changes array<long>")
    found = added.select(F.posexplode("changes").alias("at", "change")).groupBy("at").agg(F.sum("change").alias("change")).toPandas()
    total = np.zeros(shape, np.int64)
    total.flat[found["at"].to_numpy()] = found["change"].to_numpy()
    return total


def _heap_row(block: pa.Array, *lists: list | np.ndarray | None) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.float64(), pa.int32(), pa.int64())
    return pa.RecordBatch.from_arrays([block, *[pa.array([x], pa.list_(kind)) for x, kind in zip(lists, kinds, strict=True)]], names=["block", "sizes", "gaps", "rows", "changes"])


def _heaps(part: pa.RecordBatch) -> list[list]:
    """Heaps of one block, each a list of (gap, row) in heap order."""
    sizes, gaps, rows = (part.column(c).flatten().to_numpy() for c in ("sizes", "gaps", "rows"))
    entries, ends = list(zip(gaps.tolist(), rows.tolist(), strict=True)), np.cumsum(sizes)
    return [entries[end - size : end] for size, end in zip(sizes, ends, strict=True)]


def _assignments(blocks: DataFrame, heaps: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every vector."""

    def name(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                vectors = part.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, centroids.shape[1])
                cluster = np.empty(len(vectors), np.int32)
                cluster[part.column("rows").flatten().to_numpy()] = np.repeat(np.arange(len(centroids)), part.column("sizes").flatten().to_numpy())
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([part.column("ids").flatten(), pa.array(cluster), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.join(heaps.select("block", "sizes", "rows"), "block").mapInArrow(name, f"vec_id {kind}, cluster int, distance long")


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its centroid."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    found = cluster_vectors(vectors)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
