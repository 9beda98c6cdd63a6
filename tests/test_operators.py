"""Merges, bag differences, dedup and audit folds on small built rows."""

from pyspark.sql import functions as F

from zoneflow.operators.audit import job_audit, task_audit
from zoneflow.operators.dedup import latest_per_key, least_row_per_key
from zoneflow.operators.merge import merge_insert_only, merge_update_columns, upsert_by_fingerprint, upsert_by_key
from zoneflow.operators.quality import quality_report, quarantine_rows, unexpected_values
from zoneflow.operators.references import orphaned_values
from zoneflow.operators.rules import Rule, flag_violations
from zoneflow.operators.setops import bag_difference
from zoneflow.operators.conform import fill_null_defaults


def test_upsert_composite_key(spark):
    target = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "k1 int, k2 int, v string")
    source = spark.createDataFrame([(1, 2, "c"), (2, 1, "d")], "k1 int, k2 int, v string")
    got = sorted(tuple(r) for r in upsert_by_key(target, source, ["k1", "k2"]).collect())
    assert got == [(1, 1, "a"), (1, 2, "c"), (2, 1, "d")]


def test_upsert_null_key_never_matches(spark):
    target = spark.createDataFrame([(None, "t"), (1, "a")], "k int, v string")
    source = spark.createDataFrame([(None, "s"), (1, "b")], "k int, v string")
    got = sorted((r.k is None, r.k, r.v) for r in upsert_by_key(target, source, ["k"]).collect())
    assert got == [(False, 1, "b"), (True, None, "s"), (True, None, "t")]


def test_upsert_by_fingerprint_keeps_edits_as_new_rows(spark):
    target = spark.createDataFrame([("a", 1, "h1")], "x string, y int, row_sha2 string")
    source = spark.createDataFrame([("a", 1, "h1"), ("a", 2, "h2")], "x string, y int, row_sha2 string")
    got = sorted(tuple(r) for r in upsert_by_fingerprint(target, source).collect())
    assert got == [("a", 1, "h1"), ("a", 2, "h2")]


def test_merge_update_columns_takes_source_nulls(spark):
    target = spark.createDataFrame([(1, "a", "x")], "k int, v string, w string")
    source = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    got = [tuple(r) for r in merge_update_columns(target, source, ["k"], ["v"]).collect()]
    assert got == [(1, None, "x")]


def test_merge_insert_only_never_updates(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "changed"), (2, "b")], "k int, v string")
    assert sorted(tuple(r) for r in merge_insert_only(target, source, ["k"]).collect()) == [(1, "a"), (2, "b")]


def test_bag_difference_with_nulls(spark):
    a = spark.createDataFrame([(1,), (1,), (1,), (None,)], "v int")
    b = spark.createDataFrame([(1,), (None,)], "v int")
    assert sorted(r.v for r in bag_difference(a, b, ["v"]).collect()) == [1, 1]


def test_least_and_latest_rows(spark):
    df = spark.createDataFrame(
        [("k", "b", 1), ("k", None, 1), ("k", "a", 2), (None, "z", 1), (None, "y", 1)], "key string, v string, load_id bigint"
    )
    least = sorted((r.key is None, r.v) for r in least_row_per_key(df, ["key"]).collect())
    assert least == [(False, None), (True, "y")]
    latest = sorted((r.key is None, r.v, r.load_id) for r in latest_per_key(df, ["key"]).collect())
    assert latest == [(False, "a", 2), (True, "y", 1)]


def test_fill_null_defaults(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, None, None)], "i int, d double, s string, b boolean, t timestamp"
    )
    r = fill_null_defaults(df).first()
    assert (r.i, r.d, r.s, r.b, r.t) == (0, 0.0, "", None, None)


def test_unique_rule_and_report(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string").withColumn("batchID", F.lit("1"))
    rules = [Rule("c", 1, "check_values_to_be_unique", "Uniqueness"), Rule("c", 2, "check_values_to_not_be_null", "Completeness")]
    flagged = flag_violations(df, rules, ["batchID"])
    rep = {r.rule_id: r for r in quality_report(flagged, rules).collect()}
    assert rep["c:1"].unexpected_count == 2 and rep["c:1"].element_count == 5
    assert abs(rep["c:1"].unexpected_percent - 200 / 3) < 1e-9 and rep["c:1"].status == "FAILED"
    assert rep["c:2"].unexpected_count == 2 and abs(rep["c:2"].unexpected_percent - 40.0) < 1e-9
    q = quarantine_rows(flagged, rules, ["c", "batchID"], with_rule_id=True).collect()
    assert sorted((r.c is None, r.error_desc) for r in q) == [
        (False, "Uniqueness"), (False, "Uniqueness"), (True, "Completeness"), (True, "Completeness"),
    ]
    uv = sorted((r.rule_id, r.value, r.occurrences) for r in unexpected_values(flagged, rules).collect() if r.value)
    assert uv == [("c:1", "a", 2)]


def test_quarantine_any_type(spark):
    df = spark.createDataFrame([("O'Brien", 1.5, 3000000000)], "s string, d double, l bigint").withColumn("batchID", F.lit("1"))
    rules = [
        Rule("s", 1, "check_values_to_be_in_set", "Validity", {"value_set": ["x"]}),
        Rule("d", 1, "check_values_to_be_less_than", "Validity", {"max_value": 1}),
        Rule("l", 1, "check_values_to_be_less_than", "Validity", {"max_value": 1}),
    ]
    assert quarantine_rows(flag_violations(df, rules, ["batchID"]), rules).count() == 3


def _event(task, status, t, counts=(0, 0, 0), err="NA", job="j", kind="ingest", load=1):
    import datetime as dt

    return (job, task, f"etl_{kind}_mongodb_tbl", "sys", "tbl", dt.datetime(2025, 1, 1, 0, 0, t), status, *counts, err, load)


SCHEMA = ("JobID string, TaskID string, TaskName string, SourceSystemName string, SourceTableName string, "
          "EventTime timestamp, TaskStatus string, RowsIngested bigint, RowsRejected bigint, RowsUpserted bigint, "
          "ErrorMessage string, load_id bigint")


def test_task_and_job_audit_folds(spark):
    # made-up audit events, out of order and with a repeated event
    events = [
        _event("t2", "Task Completed", 9, (0, 0, 5), kind="loadsilvertable"),
        _event("t1", "Task Started", 1),
        _event("t1", "Task Completed", 2, (10, 0, 0)),
        _event("t1", "Task Completed", 2, (10, 0, 0)),
        _event("t2", "Task Started", 3, kind="loadsilvertable"),
        _event("t3", "Task Started", 4, kind="dataqcheck"),
    ]
    df = spark.createDataFrame(events, SCHEMA)
    tasks = {r.TaskID: r for r in task_audit(df).collect()}
    assert tasks["t1"].TaskStatus == "Task Completed" and tasks["t1"].RowsIngested == 10
    assert tasks["t3"].TaskStatus == "Task Started" and tasks["t3"].TaskEndTime == tasks["t3"].TaskStartTime
    job = job_audit(df).first()
    assert (job.RowsIngested, job.RowsUpserted, job.JobStatus, job.JobName) == (10, 5, "Job Started", "daily_etl_jobsys_tbl")


def test_rule_file_and_json_metadata(spark, tmp_path):
    from zoneflow.operators.dictionary import read_dictionary_json, read_type_map_json, resolve_dictionary
    from zoneflow.operators.rules import rules_from_suite_file

    # a made-up rule file in the per-table layout
    text = """{"data_product_name": "x", "columns": [
      {"column_name": "Name", "dq_rule(s)": [
         {"rule_name": "check_values_to_not_be_null", "rule_dimension": "Completeness", "add_info": {}},
         {"rule_name": "check_values_to_match_regex", "rule_dimension": "Validity", "add_info": {"regex": "\\d{3}"}}]},
      {"column_name": "Other", "dq_rule(s)": null}]}"""
    rules = rules_from_suite_file(text, raw_backslashes=True)
    assert [(r.rule_id, r.name) for r in rules] == [
        ("Name:1", "check_values_to_not_be_null"), ("Name:2", "check_values_to_match_regex"),
    ]
    assert rules[1].params["regex"] == "\\d{3}"
    d = tmp_path / "dict.json"
    d.write_text('[{"TableName": "t", "ColumnName": "a", "ColumnOrdinal": "10", "ColumnDataType": "int", "ColumnPK": "X"},'
                 ' {"TableName": "t", "ColumnName": "b", "ColumnOrdinal": "2", "ColumnDataType": "smallint", "ColumnPK": null}]')
    m = tmp_path / "map.json"
    m.write_text('{"int": "int", "nvarchar": "string"}')
    resolved = resolve_dictionary(read_dictionary_json(spark, str(d)), read_type_map_json(spark, str(m)))
    got = sorted((r.column_name, r.ordinal, r.spark_type, r.is_key) for r in resolved.collect())
    assert got == [("a", 10, "int", True), ("b", 2, None, False)]


def test_connection_reader_options():
    from zoneflow.sources.landing import reader_options

    conn = {"connname": "c", "conntype": "sqlserver", "conninfo": {"url": "jdbc:sqlserver://host", "user": "u"}}
    fmt, opts, path = reader_options(conn, "Sales.Colors")
    assert (fmt, opts["dbtable"], path, "password" in opts) == ("jdbc", "Sales.Colors", None, False)


def test_rules_without_a_name_configure_nothing():
    from zoneflow.operators.rules import rules_from_rows

    rows = [
        {"column_name": "t", "rule_seq": 2, "rule_name": "check_values_to_not_be_null", "rule_dimension": None, "add_info": "{}"},
        {"column_name": "t", "rule_seq": 3, "rule_name": None, "rule_dimension": "Uniqueness", "add_info": "{}"},
    ]
    assert [r.rule_id for r in rules_from_rows(rows)] == ["t:2"]


def test_reconcile_counts_per_group(spark):
    from zoneflow.operators.reconcile import reconcile_counts

    landed = spark.createDataFrame([(1,), (1,), (1,), (2,)], "load_id int")
    kept = spark.createDataFrame([(1,), (1,), (2,)], "load_id int")
    staged = spark.createDataFrame([(2,)], "load_id int")
    got = sorted(tuple(r) for r in reconcile_counts({"landed": landed, "kept": kept, "staged": staged}, ["load_id"]).collect())
    assert got == [(1, 3, 2, 0), (2, 1, 1, 1)]
    total = reconcile_counts({"landed": landed, "staged": staged}).first()
    assert (total.rows_landed, total.rows_staged) == (4, 1)


def test_bag_difference_all_equals_chained_differences(spark):
    from zoneflow.operators.setops import bag_difference_all

    a = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (3,)], "v int")
    b1 = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v int")
    b2 = spark.createDataFrame([(1,), (2,), (None,), (4,)], "v int")
    chained = sorted((r.v is None, r.v) for r in bag_difference(bag_difference(a, b1, ["v"]), b2, ["v"]).collect())
    combined = sorted((r.v is None, r.v) for r in bag_difference_all(a, [b1, b2], ["v"]).collect())
    assert combined == chained == [(False, 1), (False, 3)]


def test_orphaned_values(spark):
    # made-up lines and items: item 3 landed but isn't in silver, item 4 never came
    lines = spark.createDataFrame([(1,), (3,), (3,), (4,), (None,)], "item int")
    items = spark.createDataFrame([(1,), (2,), (None,)], "item bigint")
    landed = spark.createDataFrame([("1",), ("2",), ("03",), ("x",), (None,)], "item string")
    typed = F.expr("try_cast(item AS int)")
    got = sorted(tuple(r) for r in orphaned_values(lines, "item", items, landed, typed).collect())
    assert got == [(3, 2, True), (4, 1, False)]
