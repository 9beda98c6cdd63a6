"""Nearest neighbours by exact distances, in blocks.

Queries go in blocks of bounded size to all tasks. Each task compares them with
its vectors block by block and keeps the best of each block for every query; the
best of these are the result. So nothing is missed and no group of copies is ever
gathered in one place, while cost grows with queries times vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.vectors import matrix, usable

QUERIES_AT_ONCE = 4096
ROWS_AT_ONCE = 2048
PAIRS_AT_ONCE = 65536


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    squares = (queries**2).sum(1)[:, None] + (vectors**2).sum(1) - 2 * queries @ vectors.T
    return np.sqrt(np.maximum(squares, 0))


def _closest(queries: np.ndarray, rows: np.ndarray, names: np.ndarray, far: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, row, distance) of each query's ``k`` nearest ids; of equally far ones the smaller ids.

    ``far`` are distances as ``distances`` gives them, infinite for rows that do not count.
    """
    last = min(k + len(names) - len(np.unique(names)), far.shape[1]) - 1  # so many rows hold k ids
    reach = np.partition(far, last, axis=1)[:, last]
    # rounding may part equal distances: by the error that cancelled squares leave
    largest = (queries**2).sum(1) + (rows**2).sum(1).max()
    q, v = np.nonzero((far**2 <= (reach**2 + 1e-12 * largest)[:, None]) & np.isfinite(far))
    exact = np.concatenate(
        [np.zeros(0), *(np.sqrt(((queries[q[a : a + PAIRS_AT_ONCE]] - rows[v[a : a + PAIRS_AT_ONCE]]) ** 2).sum(1)) for a in range(0, len(q), PAIRS_AT_ONCE))]
    )

    def take(kept: np.ndarray) -> None:
        nonlocal q, v, exact
        q, v, exact = q[kept], v[kept], exact[kept]

    take(np.lexsort([exact, names[v], q]))
    take(np.flatnonzero(np.concatenate([[True], (q[1:] != q[:-1]) | (names[v[1:]] != names[v[:-1]])])[: len(q)]))  # once for each id
    take(np.lexsort([names[v], exact, q]))
    take(np.flatnonzero(np.arange(len(q)) - np.searchsorted(q, q) < k))
    return q, v, exact


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest rows to each query in each block of ``vectors``."""
    sent = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = sent.value
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                names, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
                for low in range(0, len(queries), 512):
                    some, own = queries[low : low + 512], ids[low : low + 512]
                    far = np.where(own[:, None] != names, distances(some, rows), np.inf)
                    q, v, exact = _closest(some, rows, names, far, k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(names[v]), pa.array(exact)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest(df: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``df`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables have integer ids and vectors; a query never finds rows with its
    own id. ``score`` is the Euclidean distance; ties go to the smaller id.
    Vectors without a direction and rows without an id take no part, and vectors
    of different lengths are never compared. Repeated rows of one id count once.
    """
    spark = df.sparkSession
    clean = lambda t: t.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector"))
    )
    vectors = clean(df)
    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    rows = clean(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).toLocalIterator()
    while block := list(islice(rows, QUERIES_AT_ONCE)):
        for size in sorted({len(r["vector"]) for r in block}):  # one for each model's vectors
            asked = [r for r in block if len(r["vector"]) == size]
            ids, own = np.array([r["vec_id"] for r in asked], np.int64), np.array([r["vector"] for r in asked], np.float64)
            found = found.union(_search(vectors.where(F.size("vector") == size), ids, own, k))
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
