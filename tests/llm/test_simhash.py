import random
import re
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from zoneflow.llm import components, simhash


def brute_fingerprint(text, k=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(nodes, linked):
    """Least node that each node reaches."""
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def texts():
    pick = random.Random(11)
    vocabulary = ["Alpha", "beta", "GAMMA", "é", "ÀB", "x1", "word", " ", "more"]
    for _ in range(60):
        words = [pick.choice(vocabulary) + str(pick.randint(0, 50)) for _ in range(pick.choice([1, 3, 4, 5, 60, 400]))]
        yield " ".join(words)
        for _ in range(pick.randint(0, 3)):  # near copies
            words[pick.randrange(len(words))] = "changed"
            yield "\t ".join(words)
    yield from (None, "", "  \n", "same words here", "same words here")


def test_groups_equal_brute_force(documents):
    rows = [(k, t, None) for k, t in enumerate(texts())] + [(None, "same words here", None), (3, "repeated id", None)]
    found = simhash.near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    prints = [(k, brute_fingerprint(t)) for k, t, _ in rows]
    assert sorted((r["doc_id"] or -1, r["fingerprint"] % 2**64) for r in found) == sorted((k or -1, p) for k, p in prints)
    distinct = {p for _, p in prints}
    top = brute_roots(distinct, [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 4])
    least = {}
    for k, p in prints:
        if k is not None:
            least[top[p]] = min(least.get(top[p], k), k)
    assert all(r["component_id"] == least[top[r["fingerprint"] % 2**64]] for r in found)
    assert len(set(least)) < len(distinct)


def test_links_find_every_pair_within_reach(spark):
    pick = random.Random(13)
    values = [pick.getrandbits(64) for _ in range(300)]
    values += [v ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5))) for v in values for _ in range(2)]
    signed = sorted({v - 2**64 if v >> 63 else v for v in values})
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    roots = {r["node"]: r["root"] for r in components.connected_components(simhash.links(df)).collect()}
    want = brute_roots(signed, [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 4])
    assert {v: roots.get(v, v) for v in signed} == want


def test_large_shards_are_cut_without_losing_links(spark):
    pick = random.Random(17)
    base = [pick.getrandbits(64) for _ in range(3)]
    near = {b ^ sum(1 << k for k in pick.sample(range(64), pick.randint(0, 9))) for b in base for _ in range(150)}
    signed = sorted(v - 2**64 if v >> 63 else v for v in near)
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    sizes = simhash.shards(df, 4, tree_size=40).groupBy("mask", "key").count()
    assert sizes.agg(F.max("count")).first()[0] <= 40
    roots = {r["node"]: r["root"] for r in components.connected_components(simhash.links(df, tree_size=40)).collect()}
    want = brute_roots(signed, [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= 4])
    assert {v: roots.get(v, v) for v in signed} == want


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(200)]
    star = [(1000, 1001 + k) for k in range(300)]
    edges = spark.createDataFrame([*chain, *star, (5000, 5000), (7, 7), (6002, 6001), (6001, 6002)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert roots == {k: 0 for k in range(201)} | {k: 1000 for k in range(1000, 1301)} | {6001: 6001, 6002: 6001}
    assert components.connected_components(edges.where(F.lit(False))).count() == 0


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).collect() == []
