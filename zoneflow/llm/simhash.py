"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; each is the majority of that bit in the hashes of all
word shingles. Documents whose fingerprints differ in few bits are linked, and
links join documents to groups.

Equal fingerprints are one node, so a large group of copies costs nothing. The
rest are looked up in BK-trees: a node's children are keyed by their distance to
it, and a search for everything within a radius follows only the edges whose key
lies within that radius of the distance to the node. On 64 random bits such a
tree hardly prunes, so trees are built for shards. The bits are cut into two
blocks more than may differ; two fingerprints within reach then agree in two
blocks at least, and meet in the shard for these. No link is lost. A shard that
is still too large for one tree, as when a template gives thousands of documents
most of their words, is cut again in the same way by the bits that its members
need not share yet. Trees grow with the corpus, so shards travel by a shuffle to
the task that builds their tree and aren't broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from zoneflow.llm.columns import keep_except, schema_with
from zoneflow.llm.components import connected_components
from zoneflow.llm.storage import materialise

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
TREE_SIZE = 1 << 16


def fingerprint(text: str, shingle: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    body = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    places = list(map(slice, starts[:n].tolist(), ends[-n:].tolist()))
    counts = np.zeros(BITS, np.int64)
    for k in range(0, n, SHINGLES_AT_ONCE):
        part = places[k : k + SHINGLES_AT_ONCE]
        hashes = np.fromiter(map(xxh64_intdigest, map(body.__getitem__, part), repeat(42)), "<u8", len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 4, name: str = "fingerprint") -> DataFrame:
    """``df`` without ``text``, with its fingerprint. A null text counts as empty."""
    kept = keep_except(df, name, text)
    schema = schema_with(df.select(*(F.col(f"`{c}`") for c in kept)), T.StructField(name, T.LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("__text")]
            columns = [batch.column(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.int64())], schema.names)

    source = df.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    return source.mapInArrow(run, schema)


class BKTree:
    """Integers under Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def within(self, value: int, radius: int) -> Iterator[int]:
        """The places of all values that differ from ``value`` in at most ``radius`` bits."""
        waiting = [0] if self.values else []
        while waiting:
            at = waiting.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            children = self.children[at]
            if len(children) <= 2 * radius:
                waiting += [child for key, child in children.items() if abs(key - distance) <= radius]
            else:
                waiting += [children[key] for key in range(distance - radius, distance + radius + 1) if key in children]

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join everything in ``values`` that is connected within ``radius``; no more than needed."""
    tree, parent, groups = BKTree(), [], 0

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for new, value in enumerate(values):
        parent.append(new)
        groups += 1
        for at in tree.within(value, radius):
            if (top := root(at)) != root(new):
                parent[top] = root(new)
                groups -= 1
                yield values[at], value
            if groups == 1:
                break
        tree.add(value)


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """``mask`` with two more blocks of bits each, so that any two values that
    agree in ``mask`` and differ in at most ``max_bits`` bits agree in one of them."""
    free = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    edges = np.linspace(0, len(free), max_bits + 3).astype(int).tolist()
    blocks = [sum(free[low:high]) for low, high in zip(edges, edges[1:], strict=False)]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def shards(distinct: DataFrame, max_bits: int, tree_size: int) -> DataFrame:
    """(mask, key, fingerprint): each fingerprint in every shard where it may meet others.

    Members of a shard agree in the bits of ``mask``. None has more than
    ``tree_size`` members, which must be at least 2 to the power of ``max_bits``.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, values = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
            for mask in np.unique(masks):
                own = values[masks == mask]
                for finer in finer_masks(int(mask), max_bits):
                    columns = np.full(len(own), finer, np.uint64), own & np.uint64(finer), own
                    yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["mask", "key", "fingerprint"])

    small, waiting = [], distinct.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    while True:
        placed = waiting.mapInArrow(place, "mask long, key long, fingerprint long")
        sizes = placed.groupBy("mask", "key").agg(F.count("*").alias("members"))
        large = materialise(sizes.where(F.col("members") > tree_size).select("mask", "key"), "large-shards")
        if large.isEmpty():
            return reduce(DataFrame.union, small, placed)
        small.append(placed.join(large, ["mask", "key"], "left_anti").select("mask", "key", "fingerprint"))
        waiting = placed.join(large, ["mask", "key"], "left_semi").select("mask", "fingerprint")


def links(distinct: DataFrame, max_bits: int = 4, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect what ``distinct`` (fingerprint) has within ``max_bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by shard; a shard may go on in the next batch."""
        rest = np.zeros((3, 0), np.int64)
        for batch in _with_end(batches):
            if batch is None:
                ready, rest = rest, rest[:, :0]
            else:
                rows = np.concatenate([rest, np.stack([batch.column(k).to_numpy() for k in range(3)])], axis=1)
                new = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
                cut = int(new[-1]) if len(new) else 0
                ready, rest = rows[:, :cut], rows[:, cut:]
            starts = np.concatenate([[0], np.flatnonzero((ready[:2, 1:] != ready[:2, :-1]).any(0)) + 1, [ready.shape[1]]])
            shared = np.flatnonzero(np.diff(starts) > 1)
            found = [
                pair
                for low, high in zip(starts[shared].tolist(), starts[shared + 1].tolist(), strict=True)
                for pair in shard_links(ready[2, low:high].astype(np.uint64).tolist(), max_bits)
            ]
            if found:
                a, b = np.array(found, np.uint64).astype(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    placed = shards(distinct, max_bits, tree_size).repartition("mask", "key").sortWithinPartitions("mask", "key")
    return placed.mapInArrow(run, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """``batches``, then None."""
    yield from batches
    yield None


def near_duplicates(
    df: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every row of ``df``.

    ``component_id`` is the least ``doc_id`` that links reach, itself included.
    Rows are kept as they come, repeated ids too; null ids are never the least
    unless a group has no others. Texts without words have fingerprint 0 and
    are linked like any other.
    """
    rows = fingerprints(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
    rows = materialise(rows, "fingerprints")
    first = materialise(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(links(first.select("fingerprint"), max_bits))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy(F.col("root").alias("top")).agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, F.col("root") == F.col("top")).select("of", "component_id")
    return rows.join(groups, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")
