"""Group embedding vectors around centroids, with bounds that skip most distances.

Vectors are turned into whole numbers first, so every sum and distance is exact and the result does
not depend on how rows are split over tasks.

**Bounds.**  Each vector keeps, for every centroid, the distance it last had to it and the round of
that.  All positions that a centroid has had are kept too: a few kilobytes.  By the triangle
inequality the distance has since shrunk by no more than the centroid is away from where it stood
then.  That is the norm of its whole displacement, which is never more, and mostly much less, than
the sum of its moves round by round.  A centroid whose bound stays above the vector's distance to its
own centroid cannot be nearer; all others are measured exactly, ties included.

**Work.**  A round is one pass over the vectors, each on its own, and a sum by cluster.  The rows of
a round are kept on the executors' disks until the next round has read them.  If an executor is
lost, its rows are made again from the input, without a shuffle.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.session import ensure_checkpoint_dir
from plinth.sources.tables import read_table

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
#: Steps into which a component's unit is divided.
SCALE = 256
#: Scaled components are held within these limits; no squared distance can then pass a long.
LIMIT = (1 << 27) - 1
#: Wider than any rounding of the bounds, as a share of them.
MARGIN = 1e-6

_STATE = "vec_id long, vector array<int>, cluster int, distance long, bounds binary, rounds binary"


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, vector`` for every row of ``vectors`` whose ``embedding`` has exactly ``components``
    components, none null, NaN or infinite; each component x becomes floor(``SCALE`` * x)."""
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))  # NaN is above infinity
    return vectors.where((F.size("embedding") == components) & finite).select(F.col("vec_id").cast("long"), scaled.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, draw: str) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``<draw>:<vec_id>``: a random choice that can be repeated."""
    order = F.sha2(F.concat(F.lit(f"{draw}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()], np.int64)


def nearest(vectors: np.ndarray, history: list[np.ndarray], cluster: np.ndarray | None, bounds: np.ndarray | None,
            rounds: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector and its squared distance; new bounds and their rounds; distances measured.

    ``history`` has the centroids of every round, the present ones last.  ``cluster``, ``bounds`` and
    ``rounds`` are those of the last round, or None in the first.
    """
    now, t = history[-1], len(history) - 1
    n, k = len(vectors), len(now)
    best = np.full(n, np.iinfo(np.int64).max)
    if cluster is None:
        cluster, bounds, rounds = np.zeros(n, np.int32), np.zeros((n, k), np.float32), np.zeros((n, k), np.uint8)
        open_pairs = np.ones((n, k), bool)
    else:
        best = ((vectors - now[cluster]) ** 2).sum(axis=1)
        moved = np.sqrt(np.array([((now - then) ** 2).sum(axis=1) for then in history], np.float64)) * (1 + MARGIN)
        shrunk = bounds - moved[rounds, np.arange(k)]
        open_pairs = shrunk <= (np.sqrt(best.astype(np.float64)) * (1 + MARGIN))[:, None]
    rows, centroids = np.nonzero(open_pairs)
    distances = np.empty(len(rows), np.int64)
    for at in range(0, len(rows), 1 << 15):
        part = slice(at, at + (1 << 15))
        distances[part] = ((vectors[rows[part]] - now[centroids[part]]) ** 2).sum(axis=1)
    bounds, rounds = bounds.copy(), rounds.copy()
    bounds[rows, centroids] = np.sqrt(distances.astype(np.float64)) * (1 - MARGIN)
    rounds[rows, centroids] = t
    order = np.lexsort((centroids, distances, rows))
    first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
    cluster = cluster.copy()
    cluster[rows[first]], best[rows[first]] = centroids[first], distances[first]  # the vector's own centroid is always among them
    return cluster, best, bounds, rounds, len(rows)


def _assigned(vectors: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """One round for every vector; ``vectors`` are whole vectors, or the rows of the last round."""
    history, k = list(history), len(history[0])

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            data = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.int64)
            old = (None, None, None)
            if batch.num_columns > 2:
                unpack = lambda i, kind: np.frombuffer(b"".join(batch.column(i).to_pylist()), kind).reshape(-1, k)
                old = batch.column(2).to_numpy(), unpack(4, np.float32), unpack(5, np.uint8)
            cluster, distance, bounds, rounds, _ = nearest(data, history, *old)
            packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (bounds, rounds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(distance), *packed],
                                             ["vec_id", "vector", "cluster", "distance", "bounds", "rounds"])

    return vectors.mapInArrow(run, _STATE)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of the mean of each cluster's vectors; empty clusters keep their centroid."""

    def sums(batches):
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                cluster = batch.column(0).to_numpy()
                np.add.at(total, cluster, batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
                count += np.bincount(cluster, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    parts = state.select("cluster", "vector").mapInArrow(sums, "cluster int, n long, total array<long>")
    out = centroids.copy()
    for r in parts.select("cluster", "n", F.posexplode("total").alias("i", "x")).groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).collect():
        out[r.cluster, r.i] = r.x // r.n
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    draw: str = "2") -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of every usable vector, and the final centroids.

    Rows with a null, short, long or non-finite embedding are left out; repeated rows and ids each
    count.  With fewer vectors than ``clusters`` there are fewer centroids, and none for an empty
    table, which gives no rows.  Of equally near centroids the first one wins.  At most 255 rounds.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = whole_vectors(vectors, components)
    history = [first_centroids(usable, clusters, draw)]
    if not len(history[0]):
        return usable.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), history[0]
    state, before = _assigned(usable, history).persist(StorageLevel.DISK_ONLY), None
    for _ in range(rounds):
        history.append(_means(state, history[-1]))
        if before is not None:
            before.unpersist()
        before, state = state, _assigned(state, history).persist(StorageLevel.DISK_ONLY)
    result = state.select("vec_id", "cluster", "distance").checkpoint()
    state.unpersist()
    if before is not None:
        before.unpersist()
    return result, history[-1]


def clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance and cluster figures of every vector of the table ``embeddings``."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row for each centroid
    figures = [(i, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i, total in sums.items()]
    table = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
