"""Reads of a database table in parts, with a list of keys standing in for the database."""

import random

import pytest

from zoneflow.sources.jdbc import key_bounds, key_predicates

pick = random.Random(7)
#: Made-up keys: even, crowded with one far away, mostly one key, negative, a single one.
KEYS = {
    "even": list(range(1000)),
    "far": [*range(5000, 6000), 9 * 10**18],
    "hot": [4] * 900 + list(range(100)),
    "negative": [pick.randrange(-(10**9), 10**9) for _ in range(1000)],
    "single": [3],
}


@pytest.mark.parametrize("name", KEYS)
def test_parts_hold_every_row_once(spark, name):
    keys, asked = KEYS[name], []

    def count(a, b):
        asked.append((a, b))
        return sum(a <= k <= b for k in keys)

    predicates = key_predicates("k", key_bounds(count, min(keys), max(keys), 8))
    assert len(asked) < 100
    # rows that came after counting, and rows without a key, belong to a part, too
    later = [None, None, min(keys) - 5, max(keys) + 5]
    rows = spark.createDataFrame([(k,) for k in keys + later], "k long").persist()
    sizes = [rows.where(p).count() for p in predicates]
    assert sum(sizes) == len(keys) + len(later)
    assert len(predicates) == (1 if name == "single" else 8)
    if name in ("even", "far", "negative"):
        assert max(sizes) <= 0.3 * len(keys)


def test_empty_range_is_one_part():
    assert key_predicates("k", key_bounds(lambda a, b: 0, 0, 0, 8)) == ["1 = 1"]
