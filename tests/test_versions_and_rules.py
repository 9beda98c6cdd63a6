"""Versions of silver, rules of the caller's own, and what each catalogue entry costs."""

import pytest
from pyspark.sql import functions as F

from zoneflow.operators.rules import rules_from_rows
from zoneflow.plans import load_jobs, quality_jobs
from zoneflow.sources.catalog import SourceCatalog


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_follow_each_other_and_end_in_silver(spark, small):
    versions = load_jobs.silver_history(spark, small).persist()
    current = versions.where("to_load is null").drop("to_load").withColumn("from_load", F.col("from_load").cast("string"))
    assert _bag(current) == _bag(load_jobs.load_silver(spark, small))
    spans = {}
    for r in versions.select("InvoiceLineID", "from_load", "to_load").collect():
        spans.setdefault(r[0], []).append((r[1], r[2]))
    for own in map(sorted, spans.values()):
        assert [end for _, end in own] == [*(start for start, _ in own[1:]), None]
    assert any(len(own) > 1 for own in spans.values())


def test_own_rule_adds_its_rows_to_those_of_the_suite(spark, small):
    found = quality_jobs.quality_check_user_rule(spark, small).persist()
    others = found.where("rule_id != 'ExtendedPrice:1'").drop("rule_id")
    assert _bag(others) == _bag(load_jobs.quality_check_batch(spark, small).drop("load_id", "landed_at"))
    rows = SourceCatalog(spark, small).history("invoice_line_landing").bronze
    names = ["Quantity", "UnitPrice", "TaxAmount", "ExtendedPrice"]
    wrong = [r for r in rows.select(*names).collect() if None not in tuple(r) and abs(r[0] * r[1] + r[2] - r[3]) > 0.005]
    assert found.where("rule_id = 'ExtendedPrice:1'").count() == len(wrong)
    with pytest.raises(ValueError, match="unknown rule"):
        rules_from_rows([quality_jobs.LINE_TOTAL_RULE])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_impact_counts_each_entry(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = quality_jobs.rule_catalog_impact(spark, root).collect()
    assert len(got) == SourceCatalog(spark, root).rule_catalog.count()
    assert all(r.rows_quarantined is None or r.rows_only_here <= r.rows_quarantined <= r.rows_checked for r in got)
    assert all(r.rows_quarantined == 0 for r in got if r.rule_name is None)
    if folder == "small":
        errors = quality_jobs.quality_check_user_rule(spark, root).where("rule_id != 'ExtendedPrice:1'")
        want = {r[0]: r[1] for r in errors.groupBy("rule_id").count().collect()}
        own = {f"{r.column_name}:{r.rule_seq}": r.rows_quarantined for r in got if r.suite_name == "invoice_line_landing"}
        assert {k: n for k, n in own.items() if n} == want
