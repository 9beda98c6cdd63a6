"""Counting keys over a whole corpus and telling each part of it its own keys' totals.

A corpus is dealt into chunks of some megabytes. Each chunk sends its distinct
keys with its own counts, sorted and cut into ranges; each range is totalled in
one place, where a key has one entry per chunk at most; and the totals go back in
the order in which the keys came, so the keys need not travel twice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
FIRST = np.uint64(1 << 63)
MESSAGE = "range long, chunk long, kind int, keys binary, counts binary"
ANSWER = "chunk long, kind int, range long, totals binary"
MESSAGE_NAMES, ANSWER_NAMES = (["range", "chunk", "kind", "keys", "counts"], ["chunk", "kind", "range", "totals"])


def deal(df: DataFrame, doc_id: str, text: str, *more: Column) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text, more) of every row, null texts as empty ones, and the number of chunks."""
    rows = df.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *more)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("long")
    return rows.select(chunk.alias("chunk"), "*").repartition(chunks, "chunk"), chunks


def distinct(keys: np.ndarray, size: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, cut to their first ``size`` bytes, and their counts."""
    return np.unique(shorten(keys, size), return_counts=True)


def shorten(keys: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` bytes of each key."""
    return keys >> np.uint64(64 - 8 * size)


def pack(values: np.ndarray, size: int = 8) -> bytes:
    """The ``size`` lowest bytes of integers, byte by byte.

    All first bytes come first, then all second ones, and so on. High bytes are
    mostly zero, and those of sorted keys repeat, so they compress to little.
    """
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unpack(packed: bytes, size: int = 8) -> np.ndarray:
    out = np.zeros((len(packed) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(packed, np.uint8).reshape(size, -1).T
    return out.view("<u8")[:, 0]


def messages(chunk: int, kind: int, keys: np.ndarray, counts: np.ndarray, ranges: int, size: int = 8) -> pa.Table:
    """What a chunk sends: its ``distinct`` keys, cut into ``ranges``."""
    edges = np.array([(k << (8 * size)) // ranges for k in range(1, ranges)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pa.table(
        [
            pa.array([k for k, _, _ in parts], pa.int64()),
            pa.array([chunk] * len(parts), pa.int64()),
            pa.array([kind] * len(parts), pa.int32()),
            pa.array([pack(keys[a:b], size) for _, a, b in parts], pa.binary()),
            pa.array([pack(counts[a:b]) for _, a, b in parts], pa.binary()),
        ],
        names=MESSAGE_NAMES,
    )


def _total(table: pa.Table) -> pa.Table:
    """The totals of one range and kind, in the order of each chunk's keys.

    The first chunk in which a key counts gets its total with the mark FIRST,
    so that marks add up to the number of distinct keys.
    """
    counts = [unpack(c.as_py()) for c in table["counts"]]
    sizes = [len(c) for c in counts]
    keys = [unpack(k.as_py(), len(k.as_py()) // n) for k, n in zip(table["keys"], sizes, strict=True)]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    counted = np.concatenate(counts)
    totals = np.bincount(place, counted)[place].astype("<u8")
    positive = np.flatnonzero(counted)
    totals[positive[np.unique(place[positive], return_index=True)[1]]] |= FIRST
    parts = np.split(totals, np.cumsum(sizes)[:-1])
    return pa.table([table["chunk"], table["kind"], table["range"], pa.array([pack(p) for p in parts], pa.binary())], names=ANSWER_NAMES)


def totals(sent: DataFrame) -> DataFrame:
    """The answers to all messages."""
    return sent.groupBy("range", "kind").applyInArrow(_total, ANSWER)


def answer(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The totals of a chunk's ``distinct`` keys of one kind, and which of them it counts first."""
    rows = sorted((r["range"], r["totals"]) for r in table.to_pylist() if r["kind"] == kind)
    marked = np.concatenate([np.zeros(0, np.uint64), *(unpack(t) for _, t in rows)])
    return (marked & ~FIRST).astype(np.int64), marked >= FIRST


def with_answers(dealt: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``run`` to each chunk's documents and answers."""
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)
