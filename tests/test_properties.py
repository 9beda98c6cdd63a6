"""Properties of dedup and merges over generated rows."""

from hypothesis import given, settings
from hypothesis import strategies as st

from zoneflow.operators.dedup import latest_per_key, least_row_per_key
from zoneflow.operators.merge import upsert_by_key

KEYS = st.one_of(st.none(), st.sampled_from(["1", "01", " 1", "2", "x", ""]))
VALUES = st.one_of(st.none(), st.text(alphabet="ab é", max_size=3))
ROWS = st.lists(st.tuples(KEYS, VALUES, st.integers(min_value=1, max_value=3)), min_size=1, max_size=25)
SCHEMA = "k string, v string, load_id bigint"


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None)
@given(ROWS, st.integers(min_value=1, max_value=5))
def test_dedup_is_idempotent_and_partition_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    once = least_row_per_key(df, ["k"], within=["load_id"])
    assert _sorted(least_row_per_key(once, ["k"], within=["load_id"])) == _sorted(once)
    assert _sorted(least_row_per_key(df.repartition(parts), ["k"], within=["load_id"])) == _sorted(once)
    latest = latest_per_key(df, ["k"])
    assert _sorted(latest_per_key(latest, ["k"])) == _sorted(latest)
    # brute force: per key (None is a key) the greatest load, then the least row
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    want = []
    for g in groups.values():
        top = max(r[2] for r in g)
        want.append(min((r for r in g if r[2] == top), key=lambda r: tuple((v is not None, v) for v in r)))
    assert _sorted(latest) == sorted(want, key=repr)


@settings(max_examples=8, deadline=None)
@given(ROWS, ROWS)
def test_upsert_is_idempotent_on_non_null_keys(spark, target_rows, source_rows):
    target = latest_per_key(spark.createDataFrame(target_rows, SCHEMA), ["k"])
    source = latest_per_key(spark.createDataFrame(source_rows, SCHEMA), ["k"])
    once = upsert_by_key(target, source, ["k"])
    twice = upsert_by_key(once, source, ["k"])
    keyed = lambda rows: [r for r in rows if r[0] is not None]
    assert keyed(_sorted(twice)) == keyed(_sorted(once))
    non_null = [r[0] for r in once.collect() if r[0] is not None]
    assert len(non_null) == len(set(non_null))
