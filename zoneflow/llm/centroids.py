"""Clustering vectors around centroids, exactly and in whole numbers.

Vectors are rotated to their principal axes. Each is stored with its leading
coordinates and the length of what the other axes hold. The distance of the leading
coordinates plus the squared difference of these lengths is never more than
the true squared distance, so most centroids are ruled out without looking at the
whole vector. What is left is compared in integers, so results are the same
on every machine and in every order.

Each round sums vectors inside the tasks; a few rows per task travel, however
large a cluster is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.storage import materialise
from zoneflow.llm.vectors import matrix, whole_components

LEADING = 16
ROWS_AT_ONCE = 8192


class Axes:
    """Principal axes of the vectors, of which the leading ones are kept."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray):
        self.centre = sums / count
        _, axes = np.linalg.eigh(products / count - np.outer(self.centre, self.centre))
        self.leading = axes[:, ::-1][:, :LEADING]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of the rest."""
        moved = vectors - self.centre
        lead = moved @ self.leading
        return lead, np.sqrt(np.maximum((moved**2).sum(1) - (lead**2).sum(1), 0))


def _principal_axes(rows: DataFrame, size: int) -> Axes | None:
    """The axes of all vectors; None if there are none."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 2))
        for batch in batches:
            if len(batch):
                vectors = matrix(batch.column(0))
                total += np.column_stack([vectors.T @ vectors, vectors.sum(0), np.full(size, len(vectors))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total.tolist())], ["axis", "sums"])

    parts = rows.select("parts").mapInArrow(add, "axis long, sums array<double>")
    summed = parts.groupBy("axis").agg(*(F.sum(F.col("sums")[k]) for k in range(size + 2))).orderBy("axis").collect()
    total = np.array([r[1:] for r in summed]).reshape(-1, size + 2)
    return Axes(total[0, -1], total[:, -2], total[:, :-2]) if total.any() or (len(total) and total[0, -1]) else None


def assign(parts: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance."""
    to_lead, to_rest = axes.place(centroids)
    squares = (lead**2).sum(1)[:, None] + (to_lead**2).sum(1)
    least = squares - 2 * lead @ to_lead.T + (rest[:, None] - to_rest) ** 2
    likely = least.argmin(1)
    reach = ((parts - centroids[likely]) ** 2).sum(1)
    # rounding may lift a bound above the true distance, by far less than this share of the squares
    slack = 1e-9 * (squares + rest[:, None] ** 2 + to_rest**2 + 1)
    row, number = np.nonzero(least - slack <= reach[:, None])
    far = np.full(least.shape, np.iinfo(np.int64).max)
    far[row, number] = ((parts[row] - centroids[number]) ** 2).sum(1)
    nearest = far.argmin(1)
    return nearest, far[np.arange(len(far)), nearest]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: Axes) -> Iterator[tuple]:
    """(ids, vectors, centroid numbers, distances), a bounded number of rows at once."""
    for whole in batches:
        for at in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            parts = matrix(batch.column(1)).astype(np.int64)
            rest = batch.column(3).to_numpy()
            yield batch.column(0), parts, *assign(parts, matrix(batch.column(2)), rest, centroids, axes)


def _sums(centroids: np.ndarray, axes: Axes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, parts, nearest, _ in _assigned(batches, centroids, axes):
            for number in np.unique(nearest):
                own = parts[nearest == number]
                total[number] += np.append(own.sum(0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    return run


def _clusters(centroids: np.ndarray, axes: Axes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, far in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"])

    return run


def cluster(
    df: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, list[list[int]]]:
    """Each vector's cluster, and the final centroids.

    Components are taken as ``floor(scale * x)``. The first centroids are the vectors
    whose ids hash lowest with ``seed``; each round moves every centroid to the mean
    of its vectors, rounded down, and leaves one without vectors where it is. The
    first result has vec_id, cluster and distance (squared), a row for each row
    of ``df`` whose vector has ``size`` components, none of them null, infinite or
    too large for whole numbers (``vectors.LARGEST``). Repeated rows count each;
    rows without an id are clustered but start no centroid unless too few have
    one. With fewer than ``k`` vectors there are fewer centroids, with none no rows.
    """
    parts = F.when(F.size(vector) == size, whole_components(F.col(vector), scale))
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), parts.alias("parts")).where("parts is not null")
    axes = _principal_axes(rows, size)
    if axes is None:
        return df.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lead, rest = axes.place(matrix(batch.column(1)))
                leading = pa.FixedSizeListArray.from_arrays(pa.array(lead.ravel()), lead.shape[1]).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, leading, pa.array(rest)], ["vec_id", "parts", "lead", "rest"])

    placed = materialise(rows.mapInArrow(place, "vec_id long, parts array<int>, lead array<double>, rest double"), "rotated-vectors")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = placed.select("parts", lot.alias("lot")).orderBy(F.asc_nulls_last("lot"), "parts").limit(k).collect()
    centroids = np.array([r["parts"] for r in first], np.int64)
    for _ in range(rounds):
        sums = placed.mapInArrow(_sums(centroids, axes), "cluster long, sums array<long>")
        for number, *total, count in sums.groupBy("cluster").agg(*(F.sum(F.col("sums")[j]) for j in range(size + 1))).collect():
            if count:
                centroids[number] = [t // count for t in total]
    return placed.mapInArrow(_clusters(centroids, axes), "vec_id long, cluster int, distance long"), centroids.tolist()
