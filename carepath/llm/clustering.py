"""Centroid clustering in whole numbers, with distances summed from dictionaries of subvectors.

Vectors are cut into blocks of a few dimensions. Within a batch, every block is
encoded as a dictionary of its distinct subvectors and one code per vector,
which loses nothing. A round computes the squared distance of each dictionary
entry to each centroid's block once; a vector's distance is then the sum of the
entries its codes name. The sums for the next centroids come from the same
dictionaries, by counting how often each cluster uses each code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.embeddings import usable
from carepath.llm.shared import stored
from carepath.llm.whole_vectors import whole_components

BLOCK = 2


def subvector_codes(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a block, and the number of its distinct row for each of its rows."""
    names = np.zeros(len(part), np.int64)
    for column in part.T:
        values, at = np.unique(column, return_inverse=True)
        names = np.unique(names * len(values) + at, return_inverse=True)[1]
    first = np.unique(names, return_index=True)[1]
    return part[first], names


class EncodedBatch:
    """Vectors as one dictionary and one column of codes per block of dimensions."""

    def __init__(self, vectors: np.ndarray, block: int = BLOCK):
        self.starts = range(0, vectors.shape[1], block)
        self.rows = len(vectors)
        self.parts = [subvector_codes(vectors[:, s:s + block]) for s in self.starts]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the smaller number in a tie, and its squared distance."""
        total = np.zeros((self.rows, len(centroids)), np.int64)
        for start, (entries, codes) in zip(self.starts, self.parts):
            apart = entries[:, None, :] - centroids[None, :, start:start + entries.shape[1]]
            total += (apart * apart).sum(axis=2)[codes]
        best = total.argmin(axis=1)
        return best, total[np.arange(self.rows), best]

    def sums(self, clusters: np.ndarray, count: int) -> np.ndarray:
        """The componentwise sum of each cluster's vectors."""
        found = []
        for entries, codes in self.parts:
            uses = np.bincount(clusters * len(entries) + codes, minlength=count * len(entries))
            found.append(uses.reshape(count, -1) @ entries)
        return np.concatenate(found, axis=1)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(cluster, at, total, n): sums of component ``at`` over the vectors nearest to each centroid, and their number."""
    count, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            if batch.num_rows:
                encoded = EncodedBatch(_vectors(batch))
                clusters, _ = encoded.nearest(centroids)
                total += encoded.sums(clusters, count)
                members += np.bincount(clusters, minlength=count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(count), size)), pa.array(np.tile(np.arange(size), count)),
             pa.array(total.ravel()), pa.array(np.repeat(members, size))], names=["cluster", "at", "total", "n"])

    partial = vectors.select("x").mapInArrow(run, "cluster long, at long, total long, n long")
    return partial.where("n > 0").groupBy("cluster", "at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(id, cluster, distance): every vector's nearest centroid and squared distance."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                clusters, distance = EncodedBatch(_vectors(batch)).nearest(centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(clusters.astype(np.int32)), pa.array(distance)],
                    names=["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(run, f"id {kind}, cluster int, distance long")


def centroid_clusters(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                      rounds: int = 5, dimensions: int = 64, seed: int = 2, scale: int = 256) -> DataFrame:
    """Each vector's ``cluster``, its squared ``distance`` from the centroid, and the clusters' quality.

    Components become floor(scale * x). The first centroids are the vectors
    whose text ``seed:id`` has the smallest SHA-256; every round moves each
    centroid with members to the floor of their mean. ``cluster_inertia`` and
    ``inertia`` are the distances summed over the vector's cluster and over all;
    ``centroid_sha256`` names the final centroid.

    Vectors that are null, of another length than ``dimensions``, or hold null or
    non-finite components are left out; an empty table gives no rows. Rows
    repeating an id each count and give a row. With fewer vectors than
    ``clusters``, each starts a cluster; of equal centroids only the first has
    members. Null ids start clusters last.
    """
    vector = F.col(vector_col)
    kept = embeddings.where(usable(vector) & (F.size(vector) == dimensions))
    vectors = stored(kept.select(F.col(id_col).alias("id"), whole_components(vector, scale).alias("x")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    # What reaches the driver, here and in each round, is one vector per centroid.
    first = vectors.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds):
        moved = centroids.copy()
        for cluster, at, total, n in cluster_sums(vectors, centroids).collect():
            moved[cluster, at] = int(total) // n
        centroids = moved
    members = stored(assigned(vectors, centroids))
    inertia = {cluster: total for cluster, total in members.groupBy("cluster").agg(F.sum("distance")).collect()}
    names = embeddings.sparkSession.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), ",".join(map(str, centroids[k].tolist()))) for k in sorted(inertia)],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return members.join(F.broadcast(names), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"))
