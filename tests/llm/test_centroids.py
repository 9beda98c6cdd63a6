import hashlib
import math

import numpy as np
import pytest

from zoneflow.llm import centroids, jobs
from zoneflow.llm.vectors import LARGEST

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, scale=1024, seed=3):
    """Clusters in plain Python integers: a list of (id, cluster, distance), and the centroids."""
    whole = [(name, [math.floor(scale * float(np.float32(x))) for x in vector]) for name, vector in rows]
    lot = lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest() if r[0] is not None else "~", r[1])
    middles = [v for _, v in sorted(whole, key=lot)[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(middles)), key=lambda c: (far(v, middles[c]), c))
    for _ in range(rounds):
        own = [[] for _ in middles]
        for _, v in whole:
            own[nearest(v)].append(v)
        middles = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else m for vs, m in zip(own, middles, strict=True)]
    return sorted((str(name), c := nearest(v), far(v, middles[c])) for name, v in whole), middles


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, with many copies of one and repeated ids."""
    pick = np.random.default_rng(5)
    made = pick.normal(size=(6, 20))[pick.integers(0, 6, 700)] * 0.2 + pick.normal(size=(700, 20)) * 0.1
    made[:230] = made[0]
    return [(k % 650, v.tolist()) for k, v in enumerate(made)] + [(None, made[300].tolist())]


def test_clusters_equal_plain_integers(spark, rows):
    bad = [(9001, None), (9002, [1.0] * 19), (9003, [None] + [1.0] * 19), (9004, [float("inf")] * 20), (9005, [float(LARGEST)] * 20), (9006, [])]
    df = spark.createDataFrame([(*r, "own") for r in rows + bad], SCHEMA).repartition(5)
    found, middles = centroids.cluster(df, k=8, rounds=4, size=20)
    expected, expected_middles = plain(rows, 8, 4)
    assert middles == expected_middles
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found.collect()) == expected


def test_large_components_stay_exact(spark):
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(np.random.default_rng(2).integers(-130000, 130000, (60, 4)))]
    found, _ = centroids.cluster(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), k=5, rounds=3, size=4)
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found.collect()) == plain(rows, 5, 3)[0]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")], SCHEMA)
    found, middles = centroids.cluster(df, size=2)
    assert middles == [[512, 512]] * 2 and {tuple(r) for r in found.collect()} == {(1, 0, 0), (2, 0, 0)}
    found, middles = centroids.cluster(df.limit(0), size=2)
    assert middles == [] and found.collect() == []


def test_job_adds_up_its_clusters(spark, small):
    rows = [tuple(r) for r in jobs.read(spark, small, "embeddings").select("vec_id", "embedding").collect()]
    expected, middles = plain(rows, 8, 10)
    found = jobs.cluster_vectors(spark, small).collect()
    assert sorted((str(r["vec_id"]), r["cluster"], r["distance"]) for r in found) == expected
    digest = lambda middle: hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest()
    for r in found:
        assert r["inertia"] == sum(far for _, _, far in expected)
        assert r["cluster_inertia"] == sum(far for _, c, far in expected if c == r["cluster"])
        assert r["centroid_sha256"] == digest(middles[r["cluster"]])
