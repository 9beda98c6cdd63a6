"""Profiles and reports against plain-Python recomputation on small tables."""

from collections import Counter, defaultdict

import pytest

from sample_data import data_dir
from simulate import ASCII_SPACE, cast
from zoneflow.plans import load_jobs, profile_jobs, quality_jobs
from zoneflow.sources.catalog import SourceCatalog


def _tables(spark, root):
    cat = SourceCatalog(spark, root)
    out = {}
    for t in cat.tables():
        spec = cat.spec(t)
        out[t] = (spec, [r.asDict() for r in cat.table(t).collect()])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_column_and_cast_failure_profiles(spark, scale):
    root = data_dir(scale)
    tables = _tables(spark, root)
    prof = {(r.table_name, r.column_name): r for r in profile_jobs.column_profile(spark, root).collect()}
    fails = {(r.table_name, r.column_name): r for r in profile_jobs.cast_failure_profile(spark, root).collect()}
    for t, (spec, rows) in tables.items():
        for c in spec.columns:
            values = [r[c.name] for r in rows]
            present = [v for v in values if v is not None]
            p = prof[(t, c.name)]
            assert p.rows == len(values) and p.nulls == len(values) - len(present)
            assert p.blanks == sum(1 for v in present if v.strip(ASCII_SPACE) == "")
            assert p.distinct_values == len(set(present))
            assert p.min_length == (min(map(len, present)) if present else None)
            assert p.max_length == (max(map(len, present)) if present else None)
            if c.spark_type == "string":
                assert (t, c.name) not in fails
                continue
            bad = [v for v in present if v.strip(ASCII_SPACE) != "" and cast(v, c.spark_type) is None]
            f = fails[(t, c.name)]
            assert (f.failures, f.distinct_failures) == (len(bad), len(set(bad)))
            assert f.blanks == sum(1 for v in values if v is None or v.strip(ASCII_SPACE) == "")


def test_approximate_profiles_within_bounds(spark, small):
    spec, rows = _tables(spark, small)["invoice_line_landing"]
    for r in profile_jobs.approx_column_profile(spark, small).collect():
        exact = len({row[r.column_name] for row in rows if row[r.column_name] is not None})
        assert abs(r.approx_distinct - exact) <= 0.05 * exact
        assert r.rows == len(rows)
    for r in profile_jobs.approx_quantiles(spark, small).collect():
        t = "int" if r.column_name == "Quantity" else "double"
        values = sorted(v for v in (cast(row[r.column_name], t) for row in rows) if v is not None and v == v)
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_key_collisions(spark, small):
    tables = _tables(spark, small)
    want = {}
    for t in ("invoice_line_landing", "stock_item_landing", "supplier_landing", "color_landing"):
        spec, rows = tables[t]
        key = spec.keys[0]
        texts, counts = defaultdict(set), Counter()
        for r in rows:
            v = cast(r[key], spec.types[key].simpleString())
            if v is not None:
                texts[v].add(r[key])
                counts[v] += 1
        for v, s in texts.items():
            if len(s) >= 2:
                want[(t, v)] = (len(s), counts[v])
    got = {(r.table_name, r.key_value): (r.raw_variants, r.rows) for r in load_jobs.key_collision_after_cast(spark, small).collect()}
    assert got == want


def test_reports_agree_with_quarantine(spark, small):
    errors = load_jobs.quality_check_batch(spark, small)
    by_batch = Counter(r.batchID for r in errors.collect())
    report = quality_jobs.quality_report(spark, small).collect()
    unexpected = Counter()
    for r in report:
        if r.unexpected_count is not None:
            unexpected[r.batchID] += r.unexpected_count
    assert by_batch == +unexpected
    uv = Counter()
    for r in quality_jobs.unexpected_values(spark, small).collect():
        uv[(r.batchID, r.rule_id)] += r.occurrences
    for r in report:
        if r.unexpected_count:
            assert uv[(r.batchID, r.rule_id)] == r.unexpected_count
    summary = [r for r in quality_jobs.quarantine_summary(spark, small).collect() if r.table_name == "invoice_line_landing"]
    assert sum(r.error_rows for r in summary) == errors.count()
    outcomes = {r.load_id: r for r in load_jobs.reconcile_counts(spark, small).collect()}
    for load, o in outcomes.items():
        rows = [r for r in summary if r.batchID == str(load)]
        assert max((r.rows_quarantined for r in rows), default=0) <= o.rows_quarantined <= sum(r.rows_quarantined for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_edit_report(spark, scale):
    from simulate import sort_key

    root = data_dir(scale)
    spec, rows = _tables(spark, root)["invoice_line_landing"]
    cols = [*spec.column_names, "load_id", "landed_at"]
    kept = {}
    for r in rows:
        k = (r["load_id"], r["InvoiceLineID"])
        if k not in kept or sort_key([r[c] for c in cols]) < sort_key([kept[k][c] for c in cols]):
            kept[k] = r
    typed = [
        (cast(r["InvoiceLineID"] or "", "bigint"), r["load_id"], cast(r["LastEditedWhen"] or "", "timestamp"))
        for r in kept.values()
    ]
    loads_of = defaultdict(dict)
    for key, load, edited in typed:
        if key is None:
            continue
        cur = loads_of[key].get(load)
        loads_of[key][load] = edited if cur is None else (cur if edited is None else max(cur, edited))
        loads_of[key].setdefault(load, None)
    want = set()
    for key, load, edited in typed:
        if key is None or edited is None:
            continue
        earlier = [l for l in loads_of[key] if l < load]
        if not earlier:
            continue
        prev = max(earlier)
        prev_edited = loads_of[key][prev]
        if prev_edited is not None and edited < prev_edited:
            want.add((key, load, edited.replace(tzinfo=None), prev, prev_edited.replace(tzinfo=None)))
    got = {
        (r.InvoiceLineID, r.load_id, r.LastEditedWhen, r.previous_load_id, r.previous_edited)
        for r in load_jobs.late_edit_report(spark, root).collect()
    }
    assert got == want


def test_all_tables_report_covers_every_suite(spark, small):
    rows = quality_jobs.quality_report_all_tables(spark, small).collect()
    invoice = [r for r in rows if r.table_name == "invoice_line_landing"]
    assert len(invoice) == quality_jobs.quality_report(spark, small).count()
    cat = SourceCatalog(spark, small)
    assert {r.table_name for r in rows} == {t for t in cat.tables() if cat.suite(t)}
