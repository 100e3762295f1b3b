"""Clusters of vectors around whole-number centroids, by Walsh-Hadamard progressive search.

Components become whole numbers, and a Hadamard transform turns every vector into
as many coefficients, ordered from coarse (few changes of sign) to fine. Squared
distances between coefficients are exactly 64 times those between vectors. The
nearest centroid is found by adding up the coefficients' differences from coarse
to fine: a centroid whose sum already exceeds the whole distance of another one
is given up, and the rest are finished. All sums are exact, so results do not
depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.sources.storage import write_new_table

COMPONENTS = 64
CENTROIDS, ROUNDS, SEED = 40, 5, 2
#: A component x becomes floor(SCALE * x); beyond this limit x counts as the limit, so that sums fit in 64 bits.
SCALE, LIMIT = 256, 65_536
#: Coefficients that are added before centroids are given up.
STEPS = (4, 8, 16, 32, COMPONENTS)
#: Vectors that are compared with all centroids at a time.
ROWS = 2_048
LONGEST = (1 << 63) - 1


def _walsh() -> np.ndarray:
    """The Hadamard matrix with its rows ordered by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < COMPONENTS:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1))]


WALSH = _walsh()


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and its squared distance, both given as coefficients; ties go to the smaller number."""
    sums = np.zeros((len(points), len(centres)), np.int64)
    open_ = np.ones(sums.shape, bool)
    rows, done = np.arange(len(points)), 0
    least = np.full(len(points), LONGEST)
    for upto in STEPS:
        row, centre = np.nonzero(open_)
        gap = points[row, done:upto] - centres[centre, done:upto]
        sums[row, centre] += np.einsum("ij,ij->i", gap, gap)
        done = upto
        leader = np.where(open_, sums, LONGEST).argmin(1)
        if done < COMPONENTS:
            # What the leading centre still lacks gives a distance that the nearest one cannot exceed.
            gap = points[:, done:] - centres[leader, done:]
            least = np.minimum(least, sums[rows, leader] + np.einsum("ij,ij->i", gap, gap))
            open_ &= sums <= least[:, None]
    return leader, sums[rows, leader] // COMPONENTS


def _points(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The coefficients of a few rows at a time, with the place of the first."""
    for at in range(0, len(batch), ROWS):
        raw = b"".join(batch.column("point").slice(at, ROWS).to_pylist())
        yield at, np.frombuffer(raw, "<i4").reshape(-1, COMPONENTS).astype(np.int64)


def transformed(vectors: DataFrame) -> DataFrame:
    """vec_id and the coefficients, as little-endian 32-bit numbers, of every vector with 64 finite components."""
    out = T.StructType([vectors.schema["vec_id"], T.StructField("point", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("embedding").flatten().to_numpy().reshape(-1, COMPONENTS)
            whole = np.floor(np.clip(values, -LIMIT, LIMIT) * SCALE).astype(np.int64)
            points = (whole @ WALSH.T).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([p.tobytes() for p in points], pa.binary())], names=out.names)

    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == COMPONENTS) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", values.alias("embedding")).filter(F.coalesce(usable, F.lit(False))).mapInArrow(run, out)


def _first_centres(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = points.orderBy(order, "point").limit(count).select("point").collect()
    found = np.frombuffer(b"".join(r.point for r in rows), "<i4").reshape(-1, COMPONENTS).astype(np.int64)
    return found @ WALSH // COMPONENTS


def _means(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """``centres`` moved to the floored means of the vectors nearest to them; those without vectors stay."""
    coefficients = centres @ WALSH.T

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(coefficients), np.int64), np.zeros(coefficients.shape, np.int64)
        for batch in batches:
            for _, part in _points(batch):
                cluster, _ = nearest(part, coefficients)
                order = np.argsort(cluster, kind="stable")
                used, first = np.unique(cluster[order], return_index=True)
                sums[used] += np.add.reduceat(part[order], first)
                counts += np.bincount(cluster, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(COMPONENTS)]
    moved = centres.copy()
    for row in points.mapInArrow(add, "cluster long, n long, sums array<long>").groupBy("cluster").agg(F.sum("n"), *exact).collect():
        cluster, n, *sums = map(int, row)
        totals = np.array(sums, object) @ WALSH.astype(object) // COMPONENTS
        moved[cluster] = (totals // n).astype(np.int64)
    return moved


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """The cluster of every usable vector, after ``rounds`` moves of ``count`` centroids.

    ``vectors`` has vec_id and embedding. Vectors that are null, do not have 64
    components, or have a null or non-finite one are left out. The first centroids
    are vectors drawn by a hash of ``seed`` and their id; with fewer vectors there
    are as many centroids. Rows with equal ids are clustered one by one, and equal
    vectors always together; a null id is kept as one.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (the
    distances added up over the cluster and over all vectors), and centroid_sha256,
    the hash of the centroid's components as decimals with commas between them.
    """
    points = write_new_table(transformed(vectors), "vector_coefficients")
    centres = _first_centres(points, count, seed)
    for _ in range(rounds if len(centres) else 0):
        centres = _means(points, centres)
    coefficients = centres @ WALSH.T
    out = T.StructType([vectors.schema["vec_id"], *T.StructType.fromDDL("cluster int, distance long").fields])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in _points(batch):
                cluster, distance = nearest(part, coefficients)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(at, ROWS), pa.array(cluster, pa.int32()), pa.array(distance)], names=out.names)

    assigned = write_new_table(points.mapInArrow(assign, out), "vector_clusters")
    sums = {r.cluster: int(r.sum) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    total = min(LONGEST, sum(sums.values()))
    named = [(c, min(LONGEST, s), total, hashlib.sha256(",".join(map(str, centres[c].tolist())).encode()).hexdigest()) for c, s in sums.items()]
    # One row for each centroid, however many vectors there are.
    clusters = vectors.sparkSession.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
