"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a word of random hash bits, the sides of random
planes that it lies on, and vectors are sorted by these words. Close vectors
share most bits, so in some pass they come to stand near each other, and each
vector is compared exactly with the next few. Verified pairs of all passes are
united to components. The more vectors there are, the more first bits a pair must
share to meet, so the number of passes grows with the table.

Where many vectors share a topic they also share first bits, and a pair must share
still more to meet. So each pass tells for every vector how likely it was to meet
a partner, by its distance from the planes and the bits it shares with the ends
of its window. Vectors for which this does not add up to the recall are sorted
again with fresh hashes, without the others, or all compared with each other
once that costs no more.

Two more steps make the result whole. Equal vectors are one node, counted and
not compared. And all links inside a component are counted exactly, in blocks
of bounded size, as a group may be larger than the windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.components import connected_components
from zoneflow.llm.storage import materialise
from zoneflow.llm.vectors import matrix, usable

LEAST_PASSES, WINDOW, BITS = 16, 32, 62
BLOCK = 1024
#: The normal distribution function from 0 on.
NORMAL = np.linspace(0, 6, 601), np.array([(1 + erf(x / sqrt(2))) / 2 for x in np.linspace(0, 6, 601)])


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1)[:, None]  # so that squares neither vanish nor overflow
    return scaled / np.sqrt((scaled**2).sum(1))[:, None]


def passes_for(vectors: int, least: float, recall: float) -> int:
    """After how many passes a pair with a cosine of just ``least`` has met with probability ``recall``.

    It meets in a pass if it shares the first bits that leave a window's worth of vectors.
    """
    shared = (1 - np.arccos(least) / np.pi) ** np.log2(max(vectors / WINDOW, 1))
    return max(LEAST_PASSES, int(np.ceil(np.log(1 - recall) / np.log1p(-shared)))) if shared < 1 else LEAST_PASSES


def _planes(turn: int, size: int) -> np.ndarray:
    return np.random.default_rng([turn, size]).normal(size=(size, BITS))


def hash_words(vectors: np.ndarray, turn: int) -> np.ndarray:
    """The bits of a pass, as integers that sort like the concatenated bits."""
    return (vectors @ _planes(turn, vectors.shape[1]) > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])


def _spanning(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """As many of the links (a, b) as connect the same nodes."""
    parent: dict[int, int] = {}

    def root(k: int) -> int:
        while (up := parent.setdefault(k, k)) != k:
            parent[k] = k = parent[up]
        return k

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append((x, y))
    return kept


def _meeting_chance(turns: np.ndarray, words: np.ndarray, rows: np.ndarray, crowd: np.ndarray, least: float) -> np.ndarray:
    """How likely each vector with a whole window on both sides meets a partner with a cosine of just ``least``.

    The nearer a vector lies to a plane, the likelier the partner is beyond it.
    The partner comes after the vector or before it by the first bit in which they
    differ, and inside the window if the window's end on that side differs earlier.
    Vectors linked to half of their window (``crowd``) count as sure: they have
    their component, and whoever links to it from outside looks for them.
    """
    _, exponent = np.frexp((words[:-WINDOW] ^ words[WINDOW:]).astype(np.float64))
    beyond = np.where(turns[:-WINDOW] == turns[WINDOW:], BITS - exponent + 1, 0)
    before, after = beyond[:-WINDOW, None], beyond[WINDOW:, None]
    turns, rows = turns[WINDOW:-WINDOW], rows[WINDOW:-WINDOW]
    place = np.empty((len(rows), BITS))
    for turn in np.unique(turns).tolist():
        place[turns == turn] = rows[turns == turn] @ _planes(turn, rows.shape[1])
    stays = np.interp(np.abs(place) * least / np.sqrt(max(1 - least**2, 1e-12)), *NORMAL)
    shares = np.cumprod(np.concatenate([np.ones((len(rows), 1)), stays], axis=1), axis=1)
    inside = np.arange(BITS) >= np.where(place > 0, before, after)
    chance = ((shares[:, :-1] - shares[:, 1:]) * inside).sum(1) + shares[:, -1] * (np.maximum(before, after)[:, 0] <= BITS)
    return np.where(crowd[WINDOW:-WINDOW] >= WINDOW, 1.0, chance)


def _pass_links(nodes: DataFrame, least: float, turns: range) -> DataFrame:
    """Verified links (a, b) between neighbours in the sorted order of each pass.

    Rows without ``b`` tell in ``missed`` the logarithm of the chance that ``a``
    missed a partner in a pass.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1)) if len(batch) else None
            for turn in turns if len(batch) else ():
                words = pa.array(hash_words(vectors, turn))
                own = pa.array(np.full(len(batch), turn, np.int32))
                yield pa.RecordBatch.from_arrays([own, words, *batch.columns], ["turn", "word", "node", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kept = ["a", "b", "missed"], None
        for batch in batches:
            if not len(batch):
                continue
            new = [*(batch.column(k).to_numpy() for k in range(3)), _unit(matrix(batch.column(3)))]
            kept = new if kept is None else [np.concatenate([x[-2 * WINDOW :], y]) for x, y in zip(kept, new, strict=True)]
            turn, words, ids, rows = kept
            pairs, crowd = [], np.zeros(len(rows), np.int64)
            for step in range(1, min(WINDOW, len(rows) - 1) + 1):
                close = (np.einsum("nd,nd->n", rows[:-step], rows[step:]) >= least) & (turn[:-step] == turn[step:])
                crowd[:-step] += close
                crowd[step:] += close
                at = np.flatnonzero(close)
                pairs.append((ids[at], ids[at + step]))
            found = _spanning(*(np.concatenate(x) for x in zip(*pairs, strict=True))) if pairs else []
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.float64())], names)
            if len(rows) > 2 * WINDOW:
                missed = np.log1p(-np.minimum(_meeting_chance(turn, words, rows, crowd, least), 1 - 1e-15))
                whole = ids[WINDOW:-WINDOW]
                yield pa.RecordBatch.from_arrays([pa.array(whole), pa.nulls(len(whole), pa.int64()), pa.array(missed)], names)

    kind = dict(nodes.dtypes)["vector"]
    placed = nodes.select("node", "vector").mapInArrow(place, f"turn int, word long, node long, vector {kind}")
    return placed.repartitionByRange("turn", "word").sortWithinPartitions("turn", "word").mapInArrow(compare, "a long, b long, missed double")


def _all_links(nodes: DataFrame, count: int, least: float) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` within reach of each other, found in pairs of blocks."""
    blocks = -(-count // BLOCK)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    dealt = nodes.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("own"), other)
    paired = dealt.select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "vector")

    def connect(group: pa.Table) -> pa.Table:
        ids, rows = group["node"].to_numpy(), _unit(matrix(group["vector"].combine_chunks()))
        reached = rows @ rows.T >= least
        np.fill_diagonal(reached, True)
        a, b = np.nonzero(reached)
        starts = np.searchsorted(a, np.arange(len(ids)))
        first = np.arange(len(ids))
        while ((new := np.minimum.reduceat(first[b], starts)) != first).any():
            first = new[new]
        at = np.flatnonzero(first != np.arange(len(ids)))
        return pa.table({"a": ids[at], "b": ids[first[at]]})

    return paired.groupBy("low", "high").applyInArrow(connect, "a long, b long")


def _links(nodes: DataFrame, count: int, least: float, recall: float) -> DataFrame:
    """Verified links (a, b) that connect near-duplicates, with ``recall`` for a lone pair however crowded its place is."""
    turns, links = range(passes_for(count, least, recall)), None
    while True:
        found = materialise(_pass_links(nodes, least, turns), "vector-links")
        new = found.where(F.col("b").isNotNull()).select("a", "b")
        links = new if links is None else links.union(new)
        sure = found.where(F.col("b").isNull()).groupBy("a").agg(F.sum("missed").alias("missed")).where(F.col("missed") <= float(np.log(1 - recall)))
        nodes = materialise(nodes.join(sure, F.col("node") == F.col("a"), "left_anti"), "crowded-vectors")
        count = nodes.count()
        if not count:
            return links
        turns = range(turns.stop, turns.stop + 2 * len(turns))
        if count <= BLOCK * len(turns):  # comparing all sends each vector once for each block
            return links.union(_all_links(nodes, count, least))


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """For each node of a component (root, node, copies, vector) the vectors within reach, itself included.

    Members are dealt into blocks, and each pair of blocks of a component is
    compared in one group of rows; single numbers come out.
    """
    sizes = members.groupBy(F.col("root").alias("of")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(sizes, F.col("root") == F.col("of")).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    paired = dealt.select("root", "own", "node", "copies", "vector", other).select(
        "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "copies", "vector"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(waiting).combine_chunks()
            keys = np.stack([table.column(k).to_numpy() for k in range(4)])
            nodes, copies = table.column(4).to_numpy(), table.column(5).to_numpy()
            rows = _unit(matrix(table.column(6).combine_chunks()))
            edges = np.concatenate([[0], np.flatnonzero((keys[:3, 1:] != keys[:3, :-1]).any(0)) + 1, [len(nodes)]])
            near = np.zeros(len(nodes), np.int64)
            for a, b in zip(edges.tolist(), edges[1:].tolist(), strict=False):
                side = keys[3, a:b]
                met = side[:, None] != side if keys[1, a] != keys[2, a] else np.ones((b - a, b - a), bool)
                reached = rows[a:b] @ rows[a:b].T >= least
                np.fill_diagonal(reached, True)
                near[a:b] = (reached & met) @ copies[a:b]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(near)], ["node", "near"])

        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            last = int(new[-1]) if len(new) else 0
            if waiting and [waiting[-1].column(k)[-1].as_py() for k in range(3)] != keys[:, 0].tolist():
                yield from flush()
                waiting = []
            if last:
                waiting.append(batch.slice(0, last))
                yield from flush()
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from flush()

    groups = paired.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    return groups.mapInArrow(count, "node long, near long").groupBy("node").agg(F.sum("near").alias("near"))


def near_duplicates(
    df: DataFrame, least: float = 0.9, vec_id: str = "vec_id", vector: str = "embedding", recall: float = 0.99
) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``df``.

    ``least`` must be positive; ``recall`` is the chance to find a lone pair that
    just reaches it, also among many vectors of one topic; closer ones are found
    more surely.

    ``n_links`` counts the other rows with a cosine of ``least`` or more within
    the row's component; ``component_id`` is the least id that links reach;
    ``kept`` marks the rows that have it. Vectors without a direction link with
    nothing. Vectors of different lengths are never compared.
    """
    key = F.struct(F.xxhash64("vector").alias("one"), F.xxhash64(F.lit(1), F.col("vector")).alias("two"))
    named = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    good = named.where(usable(F.col("vector"))).withColumn("key", key)
    distinct = good.groupBy("key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.any_value("vector").alias("vector"))
    nodes = materialise(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")

    sizes = nodes.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()
    links = df.sparkSession.createDataFrame([], "a long, b long")
    for size, count in sizes:  # one for each model's vectors
        links = links.union(_links(nodes.where(F.size("vector") == size), count, least, recall))
    roots = materialise(connected_components(links), "vector-components")

    members = nodes.join(roots, "node")
    near = _count_links(members, least)
    low = members.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = roots.join(low, "root").join(near, "node").select("node", "component_id", "near")
    known = nodes.join(linked, "node", "left").select(
        F.col("key").alias("of"), (F.coalesce("near", "copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    found = named.withColumn("key", F.when(usable(F.col("vector")), key)).join(known, F.col("key") == F.col("of"), "left")
    component = F.when(F.col("of").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
