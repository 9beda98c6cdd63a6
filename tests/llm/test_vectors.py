import numpy as np
import pytest

from zoneflow.llm import embedding_dedup, neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"
BAD = [(9001, None), (9002, [0.0] * 16), (9003, [None] + [1.0] * 15), (9004, [float("nan")] * 16), (9005, [float("inf")] + [0.0] * 15)]


def vectors(n=1500, size=16):
    """Made-up vectors: clusters, copies, near copies and odd rows."""
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(20, size))
    rows = centres[pick.integers(0, 20, n)] + pick.normal(size=(n, size)) * 0.6
    rows[100:140] = rows[100]
    rows[200:260] = rows[200] + pick.normal(size=(60, size)) * 0.05
    return rows.astype(np.float32)


def test_neighbours_reach_their_recall_with_exact_scores(spark):
    rows = vectors().astype(np.float64)
    df = spark.createDataFrame([(k, r.tolist(), "own") for k, r in enumerate(rows)] + [(*b, "own") for b in BAD] + [(None, rows[0].tolist(), "own")], SCHEMA)
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0 or vec_id > 9000")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, len(rows), 20))
    hits = 0
    for q, got in found.items():
        far = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        best = sorted((d, k) for k, d in enumerate(far.tolist()) if k != q)[:10]
        got.sort()
        assert [g[0] for g in got] == list(range(1, 11)) and all(g[2] == pytest.approx(far[g[1]], abs=1e-12) for g in got)
        assert [(g[2], g[1]) for g in got] == sorted((g[2], g[1]) for g in got)
        hits += len({k for _, k in best} & {g[1] for g in got})
    assert hits >= 0.9 * 10 * len(found)


def test_each_length_finds_its_own_neighbours_exactly(spark):
    pick = np.random.default_rng(8)
    rows = [pick.normal(size=24 if k % 10 else 8) for k in range(3000)]
    df = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 15 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 3000, 15):
        alike = [k for k in range(3000) if k != q and len(rows[k]) == len(rows[q])]
        assert found[q] == sorted(alike, key=lambda k: np.linalg.norm(rows[k] - rows[q]))[:10]


def test_few_candidates_are_all_found(spark):
    df = spark.createDataFrame([(k, [float(k), 1.0], "") for k in range(4)] + [(2, [2.0, 1.0], "")], SCHEMA)
    found = neighbours.nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 1.0), (2, 2.0), (3, 3.0)]
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_ties_go_to_the_smaller_ids(spark):
    pick = np.random.default_rng(4)
    rows = pick.normal(size=(900, 16))
    rows[pick.permutation(900)[:300]] = rows[0]  # made-up copies, many more than are asked for
    copies = [k for k in range(900) if (rows[k] == rows[0]).all()]
    order = pick.permutation(900).tolist()
    df = spark.createDataFrame([(k, rows[k].tolist(), "") for k in order], "vec_id long, embedding array<double>, score string").coalesce(1)
    asked = copies[:3] + copies[-1:]
    found = neighbours.nearest(df, df.where(df["vec_id"].isin(asked))).orderBy("query_id", "rank").collect()
    for q in asked:
        assert [r["vec_id"] for r in found if r["query_id"] == q] == [k for k in copies if k != q][:10]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)  # several blocks for a group
    rows = vectors().astype(np.float64)
    df = spark.createDataFrame([(k, r.tolist(), "own") for k, r in enumerate(rows)] + [(*b, "own") for b in BAD], SCHEMA)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    top = np.arange(len(rows))
    while (new := np.where(close, top, len(rows)).min(1)).tolist() != top.tolist():
        top = new
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(df).collect()}
    assert len(found) == len(rows) + len(BAD)
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k and found[k]["kept"] for k, _ in BAD)
    same = [found[k]["component_id"] == top[k] and found[k]["n_links"] == close[k].sum() - 1 for k in range(len(rows))]
    assert np.mean(same) > 0.97
    assert all(same[100:140]) and all(same[200:260])
    assert all(r["kept"] == (k == r["component_id"]) for k, r in found.items())


def test_pairs_within_a_crowded_topic_are_found(spark):
    """Made-up vectors that share a topic (a cosine of about 0.7), with lone pairs that just reach 0.9."""
    pick = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    topic = unit(pick.normal(size=64))
    across = lambda x: unit(x - (x @ topic)[:, None] * topic)
    own = across(pick.normal(size=(5000, 64)))
    aside = pick.normal(size=(500, 64))
    aside = across(aside - (aside * own[:500]).sum(1)[:, None] * own[:500])
    own[500:1000] = unit(0.69 * own[:500] + np.sqrt(1 - 0.69**2) * aside)
    rows = np.sqrt(0.7) * topic + np.sqrt(0.3) * own
    near = (rows[:500] * rows[500:1000]).sum(1) >= 0.9
    assert near.sum() > 450
    df = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["component_id"] for r in embedding_dedup.near_duplicates(df).collect()}
    assert np.mean([found[k] == found[k + 500] for k in np.flatnonzero(near).tolist()]) >= 0.98


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
