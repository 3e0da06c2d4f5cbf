"""Clusters of vectors around centroids, with most distances ruled out by Ptolemy's inequality.

For a vector v, a centroid c and two pivots p and q, the six distances obey

    d(v, c) * d(p, q)  >=  | d(v, p) * d(c, q)  -  d(v, q) * d(c, p) |

so distances to a few pivots, which never move, give a lower bound of the
distance to any centroid.  Distances to pivots are computed once and stored with
the vectors.  In each round a task measures only the centroids whose bound
doesn't exceed the best distance found so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from flightlake.llm.common import limit_batches, written

#: Components must be smaller than this, so that a squared distance always fits a long.
LIMIT = 1 << 27
#: Share by which a bound is lowered, far above the rounding errors of its few products.
SLACK = 1e-12
#: Vectors that are compared at a time.
STEP = 4096


@dataclass
class Pivots:
    """Fixed points, and the distance between any two of them."""

    points: np.ndarray
    spans: np.ndarray

    @classmethod
    def among(cls, candidates: np.ndarray, most: int) -> Pivots:
        """Up to ``most`` distinct candidates, each as far as possible from those before it."""
        if not len(candidates):
            return cls(candidates, np.empty((0, 0)))
        chosen, gap = [0], distances(candidates, candidates[0])
        while len(chosen) < most and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, distances(candidates, candidates[chosen[-1]]))
        points = candidates[chosen]
        return cls(points, np.stack([np.sqrt(distances(points, p)) for p in points]))

    def away(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of every vector from every pivot."""
        return np.stack([np.sqrt(distances(vectors, p)) for p in self.points], axis=1)

    def bounds(self, vectors_away: np.ndarray, centroids_away: np.ndarray) -> np.ndarray:
        """A squared distance that each vector has at least from each centroid."""
        low = np.zeros((len(vectors_away), len(centroids_away)))
        for p in range(len(self.points)):
            for q in range(p):
                one = np.outer(vectors_away[:, p], centroids_away[:, q])
                other = np.outer(vectors_away[:, q], centroids_away[:, p])
                np.maximum(low, (np.abs(one - other) - SLACK * (one + other)) / self.spans[p, q], out=low)
        return low * low * (1 - SLACK)


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors from one point or from one point each."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


def nearest(vectors: np.ndarray, away: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector, the smallest on ties, and its squared distance."""
    low = pivots.bounds(away, pivots.away(centroids))
    best = low.argmin(axis=1)
    least = distances(vectors, centroids[best])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((low[:, number] <= least) & (best != number))
        found = distances(vectors[rows], centroid)
        closer = (found < least[rows]) | ((found == least[rows]) & (number < best[rows]))
        best[rows[closer]], least[rows[closer]] = number, found[closer]
    return best, least


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame, dims: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``point``, the vector in whole numbers, of vectors with exactly ``dims`` finite components."""
    value = F.col(vector_column)
    fits = (F.size(value) == dims) & F.forall(value, lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT / scale, F.lit(False)))
    rows = vectors.where(value.isNotNull() & F.coalesce(fits, F.lit(False)))
    return rows.select(F.col(id_column).alias("id"), F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2, pivots: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per usable vector: its id, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Components become floor(scale * x), so all sums and distances are exact and
    reruns agree.  The first centroids are the vectors whose ids have the
    smallest seeded digests; null ids come last, and rows with equal ids in the
    order of their components.  Each round assigns every vector to its nearest
    centroid and moves the centroid to the floor of their mean; one without
    vectors stays.  ``distance`` is squared, and inertia sums it.

    Vectors that are null, of another length, with a null or non-finite
    component or with one of ``LIMIT / scale`` or more have no row; an empty
    table gives no rows.  Other columns are ignored.  The driver holds no more
    than the centroids.
    """
    spark = vectors.sparkSession
    limit_batches(spark)
    rows = whole_vectors(vectors, dims, scale, id_column, vector_column)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"{id_column} {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["point"] for r in first], np.int64)
    fixed = Pivots.among(centroids, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = fixed.away(_matrix(batch.column(1), dims).astype(np.int64))
            starts = pa.array(np.arange(len(away) + 1, dtype=np.int32) * away.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, pa.array(away.ravel()))], names=["id", "point", "away"])

    table = written(rows.mapInArrow(measure, StructType([*rows.schema.fields, *StructType.fromDDL("away array<double>").fields])), "vectors")

    def assigned(batches: Iterator[pa.RecordBatch], around: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                points = _matrix(part.column("point"), dims).astype(np.int64)
                yield part.column("id"), points, *nearest(points, _matrix(part.column("away"), len(fixed.points)), around, fixed)

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], around: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(around), np.zeros(len(around), np.int64)
            for _, points, best, _ in assigned(batches, around):
                np.add.at(total, best, points)
                count += np.bincount(best, minlength=len(around))
            used = np.flatnonzero(count)
            cells = [np.repeat(used, dims), np.tile(np.arange(dims), len(used)), total[used].ravel(), np.repeat(count[used], dims)]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in cells], names=["cluster", "place", "total", "n"])

        parts = table.mapInArrow(sums, "cluster long, place long, total long, n long")
        moved = centroids.copy()
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            moved[r["cluster"], r["place"]] = r["total"] // r["n"]
        centroids = moved

    def labels(batches: Iterator[pa.RecordBatch], around: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
        for ids, _, best, least in assigned(batches, around):
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(least)], names=[id_column, "cluster", "distance"])

    result = written(table.mapInArrow(labels, StructType([StructField(id_column, rows.schema["id"].dataType), *StructType.fromDDL("cluster int, distance long").fields])), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(k, v, sum(inertia.values()), digests[k]) for k, v in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(about), "cluster").select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
