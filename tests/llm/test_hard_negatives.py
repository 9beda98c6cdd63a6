import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain(rows, every, k=5, share=80):
    """Positives and negatives by comparing everything in plain integers."""
    whole = {name: (label, [math.floor(256 * x) for x in vector]) for name, vector, label in rows}
    found = set()
    for a in (n for n in whole if n % every == 0):
        score = {n: sum(x * y for x, y in zip(v, whole[a][1], strict=True)) for n, (_, v) in whole.items() if n != a and len(v) == len(whole[a][1])}
        best = lambda names: sorted(names, key=lambda n: (-score[n], n))[:k]
        for p in best(n for n in score if whole[n][0] == whole[a][0]):
            hard = best(n for n in score if whole[n][0] != whole[a][0] and share * score[p] <= 100 * score[n] <= 100 * score[p])
            found |= {(a, p, r, n, score[p], score[n]) for r, n in enumerate(hard, 1)}
    return found


def made(n=600, size=24, labels=4):
    """Made-up vectors around a few centres, with many copies of one."""
    pick = np.random.default_rng(9)
    rows = pick.normal(size=(12, size))[pick.integers(0, 12, n)] + pick.normal(size=(n, size)) * 0.4
    rows[100:300] = rows[100]
    return [(k, rows[k].tolist(), int(pick.integers(labels)) if k % 3 else 0) for k in range(n)]


@pytest.fixture(params=[(2048, 1024), (70, 9)], ids=["one group", "many groups"])
def groups(request, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTORS_AT_ONCE", request.param[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", request.param[1])


def test_negatives_equal_brute_force(spark, groups):
    rows = made() + [(k, np.arange(5.0).tolist(), k % 2) for k in range(1000, 1020)]
    bad = [(2000, None, 1), (2010, [1.0] * 24, None), (2020, [None] + [1.0] * 23, 1), (2030, [float("nan")] * 24, 1), (2040, [], 1), (None, [1.0] * 24, 1)]
    df = spark.createDataFrame([(*r, "own") for r in rows + bad + rows[:40]], SCHEMA)
    found = hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r[c] for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")) for r in found} == plain(rows, 10)


def test_large_components_stay_exact(spark):
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(np.random.default_rng(1).integers(100000, 500000, (80, 6)))]
    found = hard_negatives.mine(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()} == plain(rows, 10)


def test_nothing_to_mine(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0], 1, "")], SCHEMA)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") == 1).collect() == []
    assert hard_negatives.mine(df, F.col("vec_id") == 7).collect() == []
    assert hard_negatives.mine(df, F.col("vec_id") == 1).collect() == []


def test_summaries_bound_every_score():
    pick = np.random.default_rng(0)
    a, b = (np.floor(pick.normal(size=(40, 10)) * 256) for _ in range(2))
    own, other, at = hard_negatives.summarise(a), hard_negatives.summarise(b), 0
    for segments in (4, 10):
        means, spreads = slice(at, at + segments), slice(at + segments, at + 2 * segments)
        middle, around = own[:, means] @ other[:, means].T, own[:, spreads] @ other[:, spreads].T
        assert (np.abs(a @ b.T - middle) <= around + 1e-6).all()
        at += 2 * segments
