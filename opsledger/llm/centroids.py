"""Clusters of embeddings, found by progressive search over Walsh-Hadamard coefficients.

The transform of a vector of 64 whole numbers is exact and keeps distances up to a factor of
64. Its first coefficients describe the vector coarsely, so differences to the centroids are
added up from coarse to fine, and a centroid is given up as soon as its sum exceeds the full
distance of another. Whatever is left after all 64 coefficients is compared exactly.

Tasks assign vectors in numpy and send one sum per centroid; only centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed
from opsledger.llm.vectors import is_usable, matrix, whole_components

SIZE = 64
STEPS = (8, 24, 40, 64)         # coefficients known after each step of the search
ROWS = 2048                     # vectors compared at once, which bounds the memory of a task


def _butterfly(rows: np.ndarray) -> np.ndarray:
    """The transform in natural order; applied twice it gives 64 times the input."""
    out, half = rows.astype(np.int64), 1
    while half < SIZE:
        pairs = out.reshape(len(rows), SIZE // half // 2, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows.shape)
        half *= 2
    return out


# coarse to fine: by how often the sign changes along the 64 places
_COARSE_FIRST = np.argsort((np.diff(_butterfly(np.eye(SIZE)), axis=0) != 0).sum(axis=0), kind="stable")


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of every row, from coarse to fine."""
    return _butterfly(rows)[:, _COARSE_FIRST]


def inverse(coefficients: np.ndarray) -> np.ndarray:
    """The rows with these coefficients."""
    natural = np.empty_like(coefficients)
    natural[:, _COARSE_FIRST] = coefficients
    return _butterfly(natural) // SIZE


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance of every row, both given by coefficients.

    Of equally near centroids the first counts.
    """
    begun = sum((rows[:, i, None] - centroids[None, :, i]) ** 2 for i in range(STEPS[0]))
    leader = centroids[begun.argmin(axis=1)]
    bound = ((rows - leader) ** 2).sum(axis=1)
    row, centroid = np.nonzero(begun <= bound[:, None])
    total = begun[row, centroid]
    for start, end in zip(STEPS, STEPS[1:]):
        total = total + ((rows[row, start:end] - centroids[centroid, start:end]) ** 2).sum(axis=1)
        left = total <= bound[row]
        row, centroid, total = row[left], centroid[left], total[left]
    order = np.lexsort((centroid, total, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return centroid[first], total[first] // SIZE


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            rows = matrix(part["coefficients"]).astype(np.int64)
            yield part, rows, *nearest(rows, centroids)


def _sums(centroids: np.ndarray):
    """Per task and centroid: how many vectors are nearest to it, and the sum of their coefficients."""
    def add_up(batches):
        count, total = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), SIZE), np.int64)
        for _, rows, cluster, _ in _assigned(batches, centroids):
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, rows)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "total"])
    return add_up


def _labels(centroids: np.ndarray):
    def label(batches):
        for part, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["id", "cluster", "distance"])
    return label


def _moved(centroids: np.ndarray, table: DataFrame) -> np.ndarray:
    """Centroids (as components) after one round: the mean of their vectors, rounded down."""
    sums = table.mapInArrow(_sums(transform(centroids)), "cluster int, n long, total array<long>") \
        .groupBy("cluster").agg(F.sum("n"), *[F.sum(F.get("total", F.lit(i))) for i in range(SIZE)])
    out = centroids.copy()
    for cluster, n, *total in sums.collect():       # one row per centroid
        out[cluster] = inverse(np.array([total], np.int64))[0] // n
    return out


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 40,
                    rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector of 64 components to one of ``clusters`` centroids.

    The first centroids are vectors picked by a hash of ``seed`` and their id; each round moves
    every centroid to the mean of its vectors, and one that has none stays. Returns ``id_col``,
    ``cluster``, ``distance`` (squared, of components scaled to whole numbers), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all), and ``centroid_sha256``.

    Rows whose vector is null, of another length or not finite are left out. Repeated rows are
    kept and count each; fewer vectors than ``clusters`` make as many clusters as vectors; an
    empty table gives an empty result. Other columns are not read.
    """
    id_type = rows.schema[id_col].dataType

    @F.arrow_udf("array<int>")
    def coefficients(vectors: pa.Array) -> pa.Array:
        values = transform(matrix(vectors)) if len(vectors) else np.empty((0, SIZE), np.int64)
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * SIZE, pa.array(values.ravel(), pa.int32()))

    kept = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(is_usable(F.col("vector"), SIZE))
    table = checkpointed(kept.select("id", coefficients(whole_components(F.col("vector"))).alias("coefficients")))
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = [r[0] for r in table.orderBy(by_hash, "coefficients").limit(clusters).select("coefficients").collect()]
    centroids = inverse(np.array(start, np.int64).reshape(-1, SIZE))
    for _ in range(rounds if start else 0):
        centroids = _moved(centroids, table)

    kind = id_type.simpleString()
    found = checkpointed(table.mapInArrow(_labels(transform(centroids)), f"id {kind}, cluster int, distance long"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")) \
        .join(rows.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(inertia), "cluster").select(      # one row per centroid
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia",
        found.agg(F.sum("distance")).scalar().alias("inertia"), "centroid_sha256")
