"""The one-pass replay of all loads against a load-by-load brute-force model."""

import json
from collections import Counter

import pytest

from sample_data import data_dir
from simulate import normalise, simulate, sort_key
from zoneflow.operators.conform import conform
from zoneflow.operators.dictionary import ColumnSpec, TableSpec
from zoneflow.operators.rules import Rule
from zoneflow.plans import load_jobs
from zoneflow.plans.history import TableHistory, dedup_landing
from zoneflow.sources.catalog import SourceCatalog

TABLE = "invoice_line_landing"


def _model(spark, root):
    cat = SourceCatalog(spark, root)
    spec = cat.spec(TABLE)
    landing = [r.asDict() for r in cat.table(TABLE).collect()]
    rules = [
        {"column": r["column_name"], "rule_name": r["rule_name"], "params": json.loads(r["add_info"] or "{}")}
        for r in cat.rule_catalog.where(f"suite_name = '{TABLE}' and rule_name is not null").collect()
    ]
    types = {c.name: c.spark_type for c in spec.columns}
    return spec, simulate(landing, spec.column_names, types, spec.keys, rules)


def _spark_rows(df, columns):
    out = []
    for r in df.collect():
        out.append(tuple(normalise(r[c]) for c in columns))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_load_by_load_model(spark, scale):
    root = data_dir(scale)
    spec, (per_load, silver, staged) = _model(spark, root)
    cols = spec.column_names

    got_counts = {r.load_id: r.asDict() for r in load_jobs.reconcile_counts(spark, root).collect()}
    assert set(got_counts) == set(per_load)
    for load, want in per_load.items():
        got = {k: v for k, v in got_counts[load].items() if k != "load_id"}
        assert got == want, load
        assert got["rows_landed"] == got["rows_duplicate"] + got["rows_quarantined"] + got["rows_unchanged"] + got["rows_staged"]

    def order(item):
        return sort_key([*item[0], item[1]])

    want_silver = sorted(((tuple(normalise(v) for v in row), str(b)) for row, b in silver.values()), key=order)
    got_silver = sorted(
        ((tuple(normalise(r[c]) for c in cols), r["batchID"]) for r in load_jobs.load_silver(spark, root).collect()),
        key=order,
    )
    assert got_silver == want_silver

    want_staged = sorted(((tuple(normalise(v) for v in row), str(b)) for row, b in staged), key=order)
    got_staged = sorted(
        ((tuple(normalise(r[c]) for c in cols), r["batchID"]) for r in load_jobs.stage_changed_rows(spark, root).collect()),
        key=order,
    )
    assert got_staged == want_staged


def test_growth_and_lineage_agree_with_silver(spark, small):
    growth = sorted(load_jobs.silver_growth_by_load(spark, small).collect(), key=lambda r: r.load_id)
    silver_rows = load_jobs.load_silver(spark, small).count()
    assert growth[-1].silver_rows == silver_rows
    running = 0
    for r in growth:
        running += r.inserted
        assert r.silver_rows == running
    lineage = load_jobs.silver_lineage_by_load(spark, small).collect()
    assert sum(r.rows for r in lineage) == silver_rows


def test_silver_as_of_each_load(spark, small):
    spec, (per_load, _, _) = _model(spark, small)
    cat = SourceCatalog(spark, small)
    history = cat.history("invoice_line_landing")
    landing = [r.asDict() for r in cat.table("invoice_line_landing").collect()]
    rules = [
        {"column": r["column_name"], "rule_name": r["rule_name"], "params": json.loads(r["add_info"] or "{}")}
        for r in cat.rule_catalog.where("suite_name = 'invoice_line_landing' and rule_name is not null").collect()
    ]
    types = {c.name: c.spark_type for c in spec.columns}
    for load in sorted(per_load)[:2]:
        _, silver, _ = simulate([r for r in landing if r["load_id"] <= load], spec.column_names, types, spec.keys, rules)
        got = history.as_of(load).silver().count()
        assert got == len(silver)


def test_silver_as_of_the_middle_and_the_last_load(spark, small):
    growth = sorted(load_jobs.silver_growth_by_load(spark, small).collect(), key=lambda r: r.load_id)
    middle = growth[(len(growth) + 1) // 2 - 1]
    assert load_jobs.silver_as_of_load(spark, small).count() == middle.silver_rows
    last = load_jobs.silver_as_of_load(spark, small, growth[-1].load_id)
    assert last.exceptAll(load_jobs.load_silver(spark, small)).isEmpty() and last.count() == growth[-1].silver_rows
    assert load_jobs.silver_as_of_load(spark, small, growth[0].load_id - 1).isEmpty()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_changes_of_the_last_load(spark, sample):
    catalog = SourceCatalog(spark, data_dir(sample))
    spec = catalog.spec("stock_item_landing")
    rows = conform(dedup_landing(catalog.table(spec.name), spec), spec, batch_col=None).collect()
    last = max(r.load_id for r in rows)
    content = lambda r: tuple(r[c] for c in spec.column_names)
    new, held = (Counter(content(r) for r in rows if (r.load_id == last) is now) for now in (True, False))
    assert Counter(map(tuple, load_jobs.detect_changes(spark, data_dir(sample)).collect())) == new - held


LINES = TableSpec("lines", tuple(
    ColumnSpec(name, i, kind, kind, i == 1) for i, (name, kind) in enumerate([("id", "bigint"), ("item", "int"), ("price", "int"), ("note", "string")], 1)
))
RULES = [Rule("id", 1, "check_values_to_not_be_null", "Completeness"), Rule("id", 2, "check_values_to_be_unique", "Uniqueness"),
         Rule("price", 1, "check_values_to_be_greater_than", "Validity", {"min_value": 0})]


def made_up_history(spark):
    """Lines made up for the tests: repeated ids, ids that are one number in two texts, ids and values that are missing or no number."""
    rows = [
        ("1", "5", "2", "b", 1), ("1", "5", "2", "a", 1), ("1", "4", "9", "z", 1), ("1", None, "3", "c", 2), ("2", "7", "1", None, 1), ("2", "7", "1", "x", 2),
        ("3", "1", "1", "", 1), ("03", "1", "1", "", 1), ("3", "2", "1", "", 2), ("4", "1", "1", "", 1), ("4", "6", "0", "", 2), ("04", "8", "1", "", 2),
        (None, "1", "1", "", 1), (None, "1", "1", "", 1), ("x", "2", "2", "", 1), ("y", "9", "2", "", 1), ("6", "9", "1", "", 1), ("5", "x", None, None, 2), ("5", "x", None, None, 2),
    ]
    return TableHistory(spark.createDataFrame(rows, "id string, item string, price string, note string, load_id long"), LINES, RULES)


def test_narrowed_history_has_the_same_values_from_fewer_columns(spark):
    whole = made_up_history(spark)
    narrow = whole.narrowed(["item"])
    assert narrow.landing.columns == ["id", "item", "price", "load_id"]
    got, want = (Counter(map(tuple, h.silver().select("id", "item").collect())) for h in (narrow, whole))
    assert got == want == Counter([(1, None), (2, 7), (3, 2), (4, 1), (5, None), (6, 9)])


def test_key_copies_are_found_where_the_replay_reads_the_rows(spark):
    h = made_up_history(spark)
    silver = h.silver()
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
    want = h.flagged.where("id IS NOT NULL")
    assert Counter(map(tuple, h.flagged_by_key.collect())) == Counter(map(tuple, want.collect()))
    assert {tuple(r) for r in silver.collect()} == {
        (1, None, 3, "c", "2"), (2, 7, 1, "x", "2"), (3, 2, 1, "", "2"), (4, 1, 1, "", "1"), (5, None, None, "", "2"), (6, 9, 1, "", "1")
    }


def test_rows_without_a_key_count_as_copies_in_other_columns(spark):
    h = made_up_history(spark)
    h.rules = [*RULES, Rule("item", 1, "check_values_to_be_unique", "Uniqueness")]
    # line 6 shares its item with a row whose id is no number
    assert {r.id for r in h.silver().collect()} == {1, 2, 3, 5}
