"""Exact k-means over whole-number vectors, with the Shallot search for nearest centroids.

Each vector remembers its nearest and second-nearest centroid, and bounds for its distance
from them and from all others. While the bounds settle which one is nearest, no distance is
measured. Otherwise the search starts from the closer of the two and scans that one's
neighbours by distance, within a ball that shrinks as soon as a closer second is found.
All that decides is compared in whole numbers, so the result is that of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.tables import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Larger components are left out: squared distances must fit in 64 bits.
LARGEST = 1 << 27
#: Vectors that are kept and searched as one block.
_BLOCK = 8192
#: Bounds are moved apart by this share, so that rounding never hides a tie.
_SLACK = 1e-9

#: A block of vectors, for each its nearest and second-nearest centroid with an upper bound
#: for the distance of the one and a lower bound for that of all others, and for each
#: cluster the sum and number of its vectors in the block.
_BLOCKS = "ids array<long>, vectors binary, near binary, second binary, upper binary, lower binary, sums array<long>"


class Centroids:
    """Centroids with what the search needs to know of the distances between them."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points.astype(np.int64)
        apart = np.sqrt(((self.points[:, None] - self.points[None]) ** 2).sum(axis=2).astype(np.float64))
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        moved = np.zeros(len(points)) if before is None else np.sqrt(((self.points - before) ** 2).sum(axis=1).astype(np.float64))
        self.moved = moved * (1 + _SLACK)
        rest = np.where(np.eye(len(points), dtype=bool), -1.0, self.moved[None, :])
        self.others_moved = np.maximum(rest.max(axis=1), 0)

    def squared(self, vectors: np.ndarray, number: np.ndarray) -> np.ndarray:
        apart = vectors - self.points[number]
        return np.einsum("ij,ij->i", apart, apart)

    def search(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest and second-nearest centroid of each vector and their squared distances,
        from two centroids to start with. Of equally near ones the smaller number is nearer."""
        one, two = self.squared(vectors, near), self.squared(vectors, second)
        if len(self.points) == 1:
            return near, second, one, np.full(len(one), np.iinfo(np.int64).max)
        swap = (two < one) | ((two == one) & (second < near))
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        start, radius = near.copy(), np.sqrt(one.astype(np.float64))
        left = np.arange(len(vectors))
        for k in range(len(self.points)):
            # a centroid nearer than the second one is within both distances of the start
            left = left[self.apart[start[left], k] * (1 - _SLACK) <= radius[left] + np.sqrt(two[left].astype(np.float64)) + _SLACK]
            if not len(left):
                break
            other = self.order[start[left], k]
            new = (other != near[left]) & (other != second[left])
            at, other = left[new], other[new]
            far = self.squared(vectors[at], other)
            first = (far < one[at]) | ((far == one[at]) & (other < near[at]))
            then = ~first & ((far < two[at]) | ((far == two[at]) & (other < second[at])))
            a = at[first]
            second[a], two[a], near[a], one[a] = near[a], one[a], other[first], far[first]
            second[at[then]], two[at[then]] = other[then], far[then]
        return near, second, one, two


def _vectors(block: dict, n: int) -> np.ndarray:
    wide = len(block["vectors"]) // n
    return np.frombuffer(block["vectors"], np.int32).reshape(n, wide // 4).astype(np.int64)


def _assigned(block: dict, centroids: Centroids) -> dict:
    """``block`` after one more assignment."""
    near, second = (np.frombuffer(block[c], np.int32).copy() for c in ("near", "second"))
    k, n = len(centroids.points), len(near)
    vectors = _vectors(block, n)
    upper = np.frombuffer(block["upper"]) + centroids.moved[near]
    lower = np.frombuffer(block["lower"]) - centroids.others_moved[near]
    # also settled if nearer than half the way to any other centroid
    halfway = centroids.apart[near, 1] / 2 if k > 1 else np.full(n, np.inf)
    unsettled = np.flatnonzero(upper * (1 + _SLACK) >= np.maximum(lower, halfway) * (1 - _SLACK))
    if len(unsettled):
        near[unsettled], second[unsettled], one, two = centroids.search(vectors[unsettled], near[unsettled], second[unsettled])
        upper[unsettled], lower[unsettled] = np.sqrt(one), np.sqrt(two)
    sums = [[*vectors[near == c].sum(axis=0).tolist(), int((near == c).sum())] for c in range(k)]
    state = {name: x.tobytes() for name, x in (("near", near), ("second", second), ("upper", upper), ("lower", lower))}
    return block | state | {"sums": [x for row in sums for x in row]}


def whole_vectors(rows: DataFrame, dim: int, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the components in whole numbers, of all ``rows`` whose
    ``embedding`` has ``dim`` finite components below ``LARGEST``."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size(scaled) == dim) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return rows.where(usable).select("vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def _blocks(vectors: DataFrame, k: int) -> DataFrame:
    schema = vectors.sparkSession.createDataFrame([], _BLOCKS).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(start, _BLOCK) for batch in batches for start in range(0, batch.num_rows, _BLOCK)):
            n = len(part)
            yield pa.RecordBatch.from_pylist([{
                "ids": part.column("vec_id").to_pylist(), "vectors": part.column("vector").flatten().to_numpy().astype(np.int32).tobytes(),
                "near": np.zeros(n, np.int32).tobytes(), "second": np.full(n, min(1, k - 1), np.int32).tobytes(),
                "upper": np.full(n, np.inf).tobytes(), "lower": np.zeros(n).tobytes(), "sums": [],
            }], to_arrow_schema(schema))

    return vectors.mapInArrow(pack, schema)


def clusters(rows: DataFrame, k: int = 8, rounds: int = 10, dim: int = 64, seed: int = 3) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256`` for each of
    ``rows`` whose ``embedding`` has ``dim`` finite components; others are left out.

    The first centroids are the ``k`` vectors whose ids, after ``seed`` and a colon, have
    the smallest SHA-256. With fewer vectors there are fewer clusters. Rows that share an id,
    or have none, count one by one. Vectors with a component of ``LARGEST`` / ``SCALE`` or
    more are left out too, as their distances don't fit in 64 bits.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, dim)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in vectors.orderBy(order, "vector").limit(k).collect()]
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids, blocks = Centroids(np.array(first)), stored(_blocks(vectors, len(first)), "vectors")
    schema = to_arrow_schema(blocks.schema)

    for _ in range(rounds):

        def assign(batches: Iterator[pa.RecordBatch], centroids: Centroids = centroids) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                yield pa.RecordBatch.from_pylist([_assigned(block, centroids)], schema)

        blocks = stored(blocks.mapInArrow(assign, blocks.schema), "vectors", instead_of=blocks)
        totals = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).collect()
        sums = np.array([int(row.total) for row in sorted(totals)], object).reshape(len(first), dim + 1)
        moved = [[x // row[-1] for x in row[:-1]] if row[-1] else old for row, old in zip(sums, centroids.points, strict=True)]
        centroids = Centroids(np.array(moved, np.int64), centroids.points)

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            near = np.frombuffer(_assigned(block, centroids)["near"], np.int32)
            distance = centroids.squared(_vectors(block, len(near)), near)
            yield pa.RecordBatch.from_arrays([pa.array(block["ids"], pa.int64()), pa.array(near), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(blocks.mapInArrow(last, "vec_id long, cluster int, distance long"), "clusters", instead_of=blocks)
    inertia = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in centroids.points.tolist()]
    about = [(c, total, sum(inertia.values()), digest[c]) for c, total in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of ``embeddings`` in eight clusters."""
    return clusters(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
