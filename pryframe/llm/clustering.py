"""K-means over integer vectors, with Orchard's search for the nearest centroid."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pryframe.sources.parquet import load_table
from pryframe.sources.workspace import materialize

COMPONENTS = 64
SCALE = 1024
#: Integers are held within plus and minus this, so that every squared distance fits in 64 bits.
LARGEST = 1 << 27

#: Vectors searched side by side; bounds the table of centroids each has been compared with.
_TOGETHER = 4096


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``point``, the vectors as integers ``floor(scale * x)``.

    Only vectors of exactly ``COMPONENTS`` components stay, none of them null, NaN or
    infinite.  Integers beyond ``LARGEST`` are set to it.  Repeated rows stay.
    """
    whole = F.size("embedding") == COMPONENTS
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rounded = F.transform(
        "embedding",
        lambda x: F.greatest(F.least(F.floor(scale * F.greatest(F.least(x.cast("double"), F.lit(1e12)), F.lit(-1e12))), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"),
    )
    return vectors.where(F.coalesce(whole & finite, F.lit(False))).select("vec_id", rounded.alias("point"))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Neighbours:
    """The centroids, and for each of them all others from near to far."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = centroids[:, None, :] - centroids[None, :, :]
        self.gap = np.einsum("ijk,ijk->ij", apart, apart)
        by_gap = self.gap.copy()
        np.fill_diagonal(by_gap, -1)  # each list starts with the centroid itself
        self.order = np.argsort(by_gap, axis=1, kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid; the smaller number wins a tie.

        A point walks down the list of its best centroid so far and goes over to the list
        of any closer one.  A centroid more than twice as far from the best one as the
        point is cannot be closer, nor can those behind it in the list, so the walk ends.
        """
        many = len(self.centroids)
        best = np.zeros(len(points), np.int64)
        distance = _distance(points, self.centroids[:1])
        seen = np.zeros((len(points), many), bool)
        seen[:, 0] = True
        place = np.ones(len(points), np.int64)
        walking = np.arange(len(points) if many > 1 else 0)
        while len(walking):
            other = self.order[best[walking], place[walking]]
            # gap <= 4 * distance, without leaving 64 bits
            near = (self.gap[best[walking], other] + 3) >> 2 <= distance[walking]
            walking, other = walking[near], other[near]
            place[walking] += 1
            fresh = ~seen[walking, other]
            asked, other = walking[fresh], other[fresh]
            seen[asked, other] = True
            found = _distance(points[asked], self.centroids[other])
            closer = (found < distance[asked]) | ((found == distance[asked]) & (other < best[asked]))
            moved = asked[closer]
            best[moved], distance[moved], place[moved] = other[closer], found[closer], 1
            walking = walking[place[walking] < many]
        return best, distance


def _searched(neighbours: Neighbours, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row offset, points, cluster and distance of each piece of a record batch."""
    points = batch.column("point").flatten().to_numpy().reshape(-1, COMPONENTS).astype(np.int64)
    for at in range(0, len(points), _TOGETHER):
        piece = points[at : at + _TOGETHER]
        yield at, piece, *neighbours.nearest(piece)


def _sums(neighbours: Neighbours) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and cluster: component sums, with the count and the summed distance behind them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = len(neighbours.centroids)
        total = np.zeros((many, COMPONENTS + 2), np.int64)
        for batch in batches:
            for _, points, cluster, distance in _searched(neighbours, batch):
                for c in np.unique(cluster):
                    mine = cluster == c
                    total[c, :COMPONENTS] += points[mine].sum(axis=0)
                    total[c, COMPONENTS] += mine.sum()
                    total[c, COMPONENTS + 1] += distance[mine].sum()
        cluster, component = np.divmod(np.arange(total.size), COMPONENTS + 2)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(cluster), "component": pa.array(component), "total": pa.array(total.ravel())})

    return sums


def _totals(points: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """Exact totals of each cluster, added up by Spark: components, count, distance.

    The driver gets ``COMPONENTS + 2`` numbers for each centroid, however many vectors there are.
    """
    parts = points.select("point").mapInArrow(_sums(Neighbours(centroids)), "cluster long, component long, total long")
    added = parts.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    out = [[0] * (COMPONENTS + 2) for _ in centroids]
    for row in added.collect():
        out[row.cluster][row.component] = int(row.total)
    return out


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 digests together with ``seed``."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = points.where("vec_id IS NOT NULL").orderBy(drawn, "point").limit(clusters).select("point").collect()
    return np.array([row.point for row in chosen], np.int64).reshape(-1, COMPONENTS)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every usable vector, with totals of its cluster.

    ``integer_vectors`` says which vectors count.  Centroids start as ``first_centroids``;
    each round assigns all vectors and moves every centroid to the floor of its vectors'
    mean, empty ones stay.  All sums are exact, so the result does not depend on how rows
    are dealt.  ``cluster_inertia`` and ``inertia`` are the summed squared distances of
    the cluster and of all vectors, ``centroid_sha256`` a digest of the final centroid.

    Fewer vectors than ``clusters`` give fewer clusters, none give no rows.  Vectors
    without an id are assigned but never start a centroid; rows that repeat an id stay.
    Other input columns are not returned.
    """
    spark = vectors.sparkSession
    points = materialize(integer_vectors(vectors), "points")
    centroids = first_centroids(points, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = [
            [total // sums[COMPONENTS] for total in sums[:COMPONENTS]] if sums[COMPONENTS] else old.tolist()
            for old, sums in zip(centroids, _totals(points, centroids))
        ]
        if moved == centroids.tolist():
            break  # no later round can change anything
        centroids = np.array(moved, np.int64)

    inertia = [sums[-1] for sums in _totals(points, centroids)] if len(centroids) else []
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(i, inertia[i], sum(inertia), digests[i]) for i in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    neighbours = Neighbours(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece, cluster, distance in _searched(neighbours, batch):
                ids = batch.column("vec_id").slice(at, len(piece))
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = points.mapInArrow(assigned, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of the embedding vectors after ten rounds."""
    vectors = load_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return cluster_vectors(vectors, clusters=8, rounds=10, seed=3)
