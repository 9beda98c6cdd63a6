"""The per-load pipeline on small built tables, zone by zone."""

import tempfile
from contextlib import contextmanager

import pytest

from zoneflow.operators.audit import task_audit
from zoneflow.operators.dictionary import ColumnSpec, TableSpec
from zoneflow.operators.rules import Rule
from zoneflow.plans.pipeline import BRONZE, ERROR, STAGE, TASKS, LoadStopped, TablePipeline
from zoneflow.sources.zones import Zones

COLOR_SPEC = TableSpec(
    "colors",
    (
        ColumnSpec("ColorID", 1, "int", "int", True),
        ColumnSpec("ColorName", 2, "nvarchar", "string", False),
        ColumnSpec("ValidFrom", 3, "datetime2", "timestamp", False),
    ),
    ("ValidFrom",),
)
COLOR_RULES = [
    Rule("ColorID", 1, "check_values_to_not_be_null", "Completeness"),
    Rule("ColorID", 2, "check_values_to_be_unique", "Uniqueness"),
    Rule("ColorName", 1, "check_values_to_not_be_null", "Completeness"),
    Rule("ColorName", 2, "check_values_to_be_unique", "Uniqueness"),
    Rule("ColorName", 3, "check_values_to_be_in_set", "Validity", {"value_set": ["Red", "Green", "Yellow"]}),
]
JAN, FEB = "2024-01-01 00:00:00", "2024-02-01 00:00:00"
# made-up rows for the test: three loads of a small color table
B1 = [("1", "Red", JAN), ("1", "Red", JAN), ("2", "Green", JAN), ("3", "Blue", JAN), ("4", None, JAN),
      ("5", "Yellow", JAN), ("6", "Yellow", JAN), ("x", "Black", JAN)]
B2 = [("1", "Red", JAN), ("2", "Green", FEB), ("7", "Yellow", FEB)]


def _source(spark):
    rows = [(*r, 1) for r in B1] + [(*r, 2) for r in B2] + [(*r, 3) for r in B2]
    return spark.createDataFrame(rows, "ColorID string, ColorName string, ValidFrom string, load_id bigint")


def _pipeline(spark, spec, rules):
    return TablePipeline(Zones(spark, tempfile.mkdtemp(prefix="zones-")), spec, rules)


def test_colors_three_loads(spark):
    pipe = _pipeline(spark, COLOR_SPEC, COLOR_RULES)
    source = _source(spark)
    outcomes = pipe.run_all(source)
    assert [e for _, _, e in outcomes] == [None, None, None]
    assert len(pipe.current.table.current().parts) == 2

    tasks = task_audit(pipe.audit.events()).collect()
    assert all(t.TaskStatus == "Task Completed" for t in tasks) and len(tasks) == 18
    by = {}
    for t in tasks:
        kind = t.TaskName.split("_")[1]
        load = [r for r in outcomes if r[1] == t.JobID][0][0]
        by[(load, kind)] = (t.RowsIngested, t.RowsRejected, t.RowsUpserted)
    # landed, duplicates, bronze, error records, staged per load
    expected = {1: (8, 1, 7, 6, 2), 2: (3, 0, 3, 0, 2), 3: (3, 0, 3, 0, 0)}
    for load, (landed, dup, bronze, errors, staged) in expected.items():
        assert by[(load, "ingest")][0] == landed
        assert by[(load, "removeduplicate")][1] == dup
        assert by[(load, "schemaenforcement")][2] == bronze
        assert by[(load, "dataqcheck")][1] == errors
        assert by[(load, "stagecleanseddata")][2] == staged

    errors = pipe.errors().where("batchID = '1'")
    assert errors.count() == 6
    distinct_rows = errors.select("ColorID", "ColorName").distinct().count()
    assert distinct_rows == 5
    silver = sorted((r.ColorID, r.ColorName, r.batchID) for r in pipe.silver().collect())
    assert silver == [(1, "Red", "1"), (2, "Green", "2"), (7, "Yellow", "2")]
    # the updated row moved partition; the old partition holds no stale copy
    assert pipe.silver().count() == 3


def test_partition_emptied_by_a_move_is_gone(spark):
    pipe = _pipeline(spark, COLOR_SPEC, COLOR_RULES)
    # made-up rows: the only row of the January partition moves to February
    rows = [("1", "Red", JAN, 1), ("2", "Green", FEB, 1), ("1", "Red", FEB, 2)]
    source = spark.createDataFrame(rows, "ColorID string, ColorName string, ValidFrom string, load_id bigint")
    pipe.run_all(source)
    assert list(pipe.current.table.current().parts) == ['{"ValidFrom":"2024-02-01T00:00:00.000Z"}']
    got = sorted((r.ColorID, str(r.ValidFrom), r.batchID) for r in pipe.silver().collect())
    assert got == [(1, "2024-02-01 00:00:00", "2"), (2, "2024-02-01 00:00:00", "1")]


def test_rerun_replaces_its_own_batch(spark):
    pipe = _pipeline(spark, COLOR_SPEC, COLOR_RULES)
    source = _source(spark)
    pipe.run_all(source, [1])
    with pytest.raises(LoadStopped):
        pipe.run_load(source, 2, stop_after="dataqcheck")
    pipe.run_all(source, [2, 3])
    pipe.run_all(source, [2])  # a replayed load stages nothing
    zones = pipe.zones
    bronze = zones.read(BRONZE, pipe.place, pipe.bronze_schema)
    assert bronze.groupBy("batchID").count().orderBy("batchID").collect() == [
        (b, n) for b, n in [("1", 7), ("2", 3), ("3", 3)]
    ]
    assert zones.read(ERROR, pipe.place, pipe.error_schema).count() == 6
    assert zones.read(STAGE, pipe.place, pipe.stage_schema).count() == 0
    silver = sorted((r.ColorID, r.ColorName, r.batchID) for r in pipe.silver().collect())
    assert silver == [(1, "Red", "1"), (2, "Green", "2"), (7, "Yellow", "2")]
    statuses = [t.TaskStatus for t in task_audit(pipe.audit.events()).collect()]
    assert statuses.count("Task Completed") == 3 * 6 + 4 + 6


@pytest.mark.parametrize("task", TASKS)
def test_load_lost_in_any_task_is_resumed(spark, monkeypatch, task):
    pipe = _pipeline(spark, COLOR_SPEC, COLOR_RULES)
    source = _source(spark)
    pipe.run_all(source, [1], refresh_audit=False)
    audited = pipe.audit.task

    @contextmanager
    def lost(job_id, kind, load_id):
        with audited(job_id, kind, load_id) as handle:
            yield handle
            if kind == task:  # its rows are written, its end isn't recorded yet
                raise OSError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(pipe.audit, "task", lost)
        with pytest.raises(OSError, match="lost"):
            pipe.run_load(source, 2)
    pipe.resume_load(source, 2)
    silver = sorted((r.ColorID, r.ColorName, r.batchID) for r in pipe.silver().collect())
    assert silver == [(1, "Red", "1"), (2, "Green", "2"), (7, "Yellow", "2")]
    done = [t for t in task_audit(pipe.audit.events()).collect() if t.TaskStatus == "Task Completed"]
    assert len(done) == 12 and len({t.JobID for t in done}) == 2
    assert sum(t.RowsIngested for t in done) == len(B1) + len(B2)


SUPPLIER_SPEC = TableSpec(
    "suppliers",
    (
        ColumnSpec("SupplierID", 1, "int", "int", True),
        ColumnSpec("PhoneNumber", 2, "nvarchar", "string", False),
        ColumnSpec("PaymentDays", 3, "int", "int", False),
    ),
)
SUPPLIER_RULES = [
    Rule("SupplierID", 1, "check_values_to_not_be_null", "Completeness"),
    Rule("SupplierID", 2, "check_values_to_be_unique", "Uniqueness"),
    Rule("SupplierID", 3, "check_values_to_be_in_set", "Validity", {"value_set": [2, 3, 4]}),
    Rule("PhoneNumber", 1, "check_values_to_match_regex", "Validity", {"regex": r"\d{3}-\d{4}"}),
    Rule("PaymentDays", 1, "check_values_to_be_between", "Validity", {"min_value": 7, "max_value": 14}),
]


def test_suppliers_regex_and_range(spark):
    # made-up supplier rows for the test
    rows = [("1", "(212) 555-0100", "7", 1), ("2", "(212) 555-0101", "14", 1),
            ("3", "unknown", "30", 1), ("4", "call 555-0103 today", "10", 1)]
    source = spark.createDataFrame(rows, "SupplierID string, PhoneNumber string, PaymentDays string, load_id bigint")
    pipe = _pipeline(spark, SUPPLIER_SPEC, SUPPLIER_RULES)
    pipe.run_all(source)
    errors = pipe.errors().collect()
    assert len(errors) == 3
    assert sorted({r.SupplierID for r in errors}) == [1, 3]
    assert sorted(r.SupplierID for r in pipe.silver().collect()) == [2, 4]


def test_duplicate_staged_key_fails_the_load_and_leaves_silver(spark):
    spec = TableSpec("dups", (ColumnSpec("k", 1, "int", "int", True), ColumnSpec("v", 2, "nvarchar", "string", False)))
    # "042" and "42" are different raw keys that cast to the same key; no uniqueness rule catches them
    rows = [("1", "a", 1), ("042", "b", 2), ("42", "c", 2)]
    source = spark.createDataFrame(rows, "k string, v string, load_id bigint")
    pipe = _pipeline(spark, spec, [])
    outcomes = pipe.run_all(source)
    assert outcomes[0][2] is None and "more than once" in outcomes[1][2]
    assert [(r.k, r.v) for r in pipe.silver().collect()] == [(1, "a")]
    failed = [t for t in task_audit(pipe.audit.events()).collect() if t.TaskStatus == "Task Failed"]
    assert len(failed) == 1 and "loadsilvertable" in failed[0].TaskName


def test_keyless_table_by_fingerprint(spark):
    spec = TableSpec("log", (ColumnSpec("a", 1, "bigint", "bigint", False), ColumnSpec("b", 2, "nvarchar", "string", False)))
    # made-up log rows: copies within a load, a cast collision and a re-landed row
    rows = [("1", "x", 1), ("1", "x", 1), ("01", "x", 1), ("2", None, 1), ("2", None, 2), ("3", "y", 2)]
    source = spark.createDataFrame(rows, "a string, b string, load_id bigint")
    pipe = _pipeline(spark, spec, [])
    pipe.run_all(source)
    silver = pipe.silver()
    assert silver.columns == ["a", "b", "row_sha2", "batchID"]
    assert sorted((r.a, r.b, r.batchID) for r in silver.collect()) == [(1, "x", "1"), (2, "", "1"), (3, "y", "2")]


def test_relanded_row_with_null_key_part_is_not_staged_again(spark):
    spec = TableSpec(
        "levels",
        (ColumnSpec("item", 1, "bigint", "bigint", True), ColumnSpec("slot", 2, "int", "int", True),
         ColumnSpec("qty", 3, "int", "int", False)),
    )
    # made-up stock rows: the same row with an unreadable slot ("x" types to null) lands twice
    rows = [("42", "x", "5", 1), ("42", "x", "5", 2), ("43", "1", "1", 2)]
    source = spark.createDataFrame(rows, "item string, slot string, qty string, load_id bigint")
    pipe = _pipeline(spark, spec, [])
    pipe.run_all(source)
    got = sorted((r.item, r.slot is None, r.qty, r.batchID) for r in pipe.silver().collect())
    assert got == [(42, True, 5, "1"), (43, False, 1, "2")]
