"""Mining hard negatives: vectors of another label that score nearly as high as a positive.

Scores are inner products in whole numbers. Each vector is stored with the mean and
the deviation of each of its segments. The product of two means, plus or minus the
product of the deviations, bounds what a segment adds to a score. So a few numbers per
vector tell which vectors can reach the scores asked for. These are looked at again in
finer segments, and only what is then left is scored exactly.

Anchors and vectors are dealt into groups of bounded size, and every group of
anchors meets every group of vectors in a task of its own. Nothing passes through
the driver, and no label, however frequent, is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.storage import materialise
from zoneflow.llm.vectors import matrix, whole_components

LEVELS = (4, 16)  # segments of a vector, from coarse to fine
VECTORS_AT_ONCE, ANCHORS_AT_ONCE = 2048, 1024
NONE = -(2**62)  # below every score


def _cuts(size: int, segments: int) -> np.ndarray:
    return np.unique(np.linspace(0, size, segments + 1).astype(int))


def summarise(vectors: np.ndarray) -> np.ndarray:
    """For each level the means of all segments, then their deviations, both times the root of the segment's length."""
    found = []
    for segments in LEVELS:
        cuts = _cuts(vectors.shape[1], segments)
        lengths = np.diff(cuts)
        means = np.add.reduceat(vectors, cuts[:-1], axis=1) / lengths
        apart = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, cuts[:-1], axis=1)
        found += [means * np.sqrt(lengths), np.sqrt(apart)]
    return np.concatenate(found, axis=1)


def exact_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in floating point only where that is exact."""
    if np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * anchors.shape[1] < 2**53:
        return (anchors @ vectors.T).astype(np.int64)
    return anchors.astype(np.int64) @ vectors.astype(np.int64).T


class Group:
    """The rows of one group: ids, labels, vectors and their summaries."""

    def __init__(self, rows: pa.Table):
        column = lambda name: rows[name].combine_chunks()
        self.ids, self.labels = column("vec_id").to_numpy(), column("label").to_numpy()
        self.vectors, self.summaries = matrix(column("parts")), matrix(column("summary"))

    def within_reach(self, anchors: Group, wanted: np.ndarray, least: Callable, most: np.ndarray | float) -> np.ndarray:
        """Places of the vectors that may give an anchor a score it asks for.

        ``wanted`` tells which pairs count. An anchor asks for scores up to ``most``, and
        from ``least(bounds)`` on, given lower bounds of its scores with the vectors that count.
        """
        left, at = np.flatnonzero(wanted.any(0)), 0
        for segments in LEVELS:
            parts = len(_cuts(self.vectors.shape[1], segments)) - 1
            means, spreads = slice(at, at + parts), slice(at + parts, at + 2 * parts)
            at += 2 * parts
            middle = anchors.summaries[:, means] @ self.summaries[left, means].T
            around = anchors.summaries[:, spreads] @ self.summaries[left, spreads].T
            # summaries are stored in single precision
            around += 1e-6 * np.outer(np.linalg.norm(anchors.vectors, axis=1) + 1, np.linalg.norm(self.vectors[left], axis=1) + 1)
            counts = wanted[:, left]
            reach = counts & (middle + around >= least(np.where(counts, middle - around, -np.inf))[:, None]) & (middle - around <= most)
            left = left[reach.any(0)]
        return left


def _first(scores: np.ndarray, counts: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, vector) places of each anchor's ``k`` highest scores that count; of equal ones the smaller ids."""
    ranked = np.where(counts, scores, NONE)
    if ranked.shape[1] > k:
        counts = counts & (ranked >= np.partition(ranked, -k, axis=1)[:, -k][:, None])
    anchor, place = np.nonzero(counts)
    order = np.lexsort([ids[place], -ranked[anchor, place], anchor])
    anchor, place = anchor[order], place[order]
    kept = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
    return anchor[kept], place[kept]


def _find_positives(k: int) -> Callable:
    def run(asking: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(asking) and len(rows):
            anchors, group = Group(asking), Group(rows)
            same = (anchors.labels[:, None] == group.labels) & (anchors.ids[:, None] != group.ids)

            def least(bounds: np.ndarray) -> np.ndarray:  # k vectors score at least this
                return np.partition(bounds, -k, axis=1)[:, -k] if bounds.shape[1] >= k else np.full(len(bounds), -np.inf)

            left = group.within_reach(anchors, same, least, np.inf)
            scores, ids = exact_scores(anchors.vectors, group.vectors[left]), group.ids[left]
            a, v = _first(scores, same[:, left], ids, k)
            found = {"anchor_id": anchors.ids[a], "positive_id": ids[v], "positive_score": scores[a, v]}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return run


def _find_negatives(k: int, share: int) -> Callable:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(asking: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if len(asking) and len(rows):
            anchors, group = Group(asking), Group(rows)
            positives = asking["positives"].to_pylist()
            top = np.array([max(p["score"] for p in own) for own in positives])
            floor = np.array([min(share * p["score"] / 100 for p in own) for own in positives])
            other = anchors.labels[:, None] != group.labels
            left = group.within_reach(anchors, other, lambda _: floor, top[:, None])
            scores, ids = exact_scores(anchors.vectors, group.vectors[left]), group.ids[left]
            for turn in range(max(map(len, positives))):
                has = np.flatnonzero([len(own) > turn for own in positives])
                names_of, most = (np.array([positives[a][turn][part] for a in has]) for part in ("id", "score"))
                least = np.array([-(-share * positives[a][turn]["score"] // 100) for a in has])  # rounded up
                counts = other[has][:, left] & (scores[has] >= least[:, None]) & (scores[has] <= most[:, None])
                a, v = _first(scores[has], counts, ids, k)
                found.append(np.array([anchors.ids[has[a]], names_of[a], most[a], ids[v], scores[has[a], v]]))
        return pa.table(dict(zip(names, np.concatenate(found, axis=1), strict=True)))

    return run


def _meet(anchors: DataFrame, rows: DataFrame, run: Callable, result: str) -> DataFrame:
    """``run`` on every group of anchors with every group of rows whose vectors are as long."""
    blocks, parts = (max(-(-table.count() // size), 1) for table, size in ((anchors, ANCHORS_AT_ONCE), (rows, VECTORS_AT_ONCE)))
    deal = lambda groups: F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    met = ["size", "block", "part"]
    size = F.size("parts").alias("size")
    asking = anchors.select("*", size, deal(blocks).alias("block"), every(parts).alias("part")).groupBy(*met)
    return asking.cogroup(rows.select("*", size, every(blocks).alias("block"), deal(parts).alias("part")).groupBy(*met)).applyInArrow(run, result)


def _ranked(df: DataFrame, score: str, name: str, k: int, *of: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), name))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def mine(
    df: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Hard negatives of the rows that meet ``anchors``: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the rows of its own label that score highest with it.
    For each, its negatives are the highest-scoring rows of other labels whose
    score is at least ``share`` percent of the positive's and no higher than it. Ties go to
    smaller ids. Components are taken as ``floor(scale * x)``. Rows without an id or label, and vectors that
    are null, empty, or hold a null, infinite or too large component (``vectors.LARGEST``) take no part;
    vectors of different lengths never meet. Of several rows with one id the least counts.
    """
    named = df.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), whole_components(F.col(vector), scale).alias("parts"), anchors.alias("anchor")
    ).where("vec_id is not null and label is not null and size(parts) > 0")
    once = named.groupBy("vec_id").agg(F.min(F.struct("label", "parts", "anchor")).alias("row")).select("vec_id", "row.*")

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("parts").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                summary = pa.array(list(summarise(matrix(own.column("parts"))).astype(np.float32)), pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([*own.columns, summary], [*own.schema.names, "summary"])

    rows = materialise(once.mapInArrow(summarised, "vec_id long, label long, parts array<int>, anchor boolean, summary array<float>"), "summarised-vectors")
    asking, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    found = _meet(asking, rows, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _ranked(found, "positive_score", "positive_id", positives, "anchor_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asking = materialise(asking.join(best, asking["vec_id"] == best["anchor_id"]).drop("anchor_id"), "anchors-with-positives")
    pairs = _meet(
        asking, rows, _find_negatives(negatives, share), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    return _ranked(pairs, "negative_score", "negative_id", negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
