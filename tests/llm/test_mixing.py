import itertools

import pytest

from zoneflow.llm import mixing


def brute_targets(sizes, weights, cap):
    """Share by weight, fix what is full, share the excess again until nothing is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, itertools.cycle(weights)))
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: cap * sizes[s] for s in rest if share[s] > cap * sizes[s]}
        if not over:
            return full | share
        full |= over


def rows():
    for k in range(3000):
        yield k, "word " * (k % 7), "abcde"[k % 5] if k % 3 else "a"
    yield from ((9000 + k, "x y z", None) for k in range(10))
    yield 9100, None, "b"
    yield 9101, "", "zero"
    yield from ((7, "same row", "b"),) * 50


def test_targets_and_takings(documents):
    df = documents(list(rows()))
    found = mixing.mix(df, weights=(5, 2, 1)).collect()
    assert len(found) == df.count()
    sizes = {}
    for r in found:
        assert r["size"] == len((r["text"] or "").split())
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    want = brute_targets(sizes, (5, 2, 1), 3)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
    for s, target in want.items():
        assert abs(taken[s] - target) <= 12, s
    again = mixing.mix(df.repartition(5), weights=(5, 2, 1))
    unique = lambda rs: sorted((r["doc_id"], r["copies"]) for r in rs if r["doc_id"] != 7)
    assert unique(again.collect()) == unique(found)


def test_better_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F

    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    good = (F.col("doc_id") % 4) < 2
    mixed = mixing.mix(df, weights=(1, 3), quality=F.when(good, 4.0).otherwise(1.0))
    by = {(r["source"], r["good"]): r["taken"] for r in mixed.groupBy("source", good.alias("good")).agg(F.avg("copies").alias("taken")).collect()}
    assert by["0", True] > 1.5 * by["0", False]


def test_empty_table(documents):
    assert mixing.mix(documents([])).collect() == []
