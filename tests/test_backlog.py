"""Loads that wait together leave what they leave one after the other."""

from dataclasses import replace

import pytest
from test_silver import COLUMNS, IN_SET, LOADS, SPEC, bag, landed, pipeline

from zoneflow.operators.dictionary import ColumnSpec, TableSpec
from zoneflow.plans.pipeline import BRONZE, REPORT

KEYLESS = TableSpec("log", tuple(ColumnSpec(c.name, c.ordinal, c.source_type, c.spark_type, False) for c in COLUMNS))
BY_PART = TableSpec("items", COLUMNS, partition_by=("part",))
#: Made-up loads after those of LOADS: new, changed and equal rows, and copies whose key is null.
LATER = [("1", "1", "c", 6), ("7", "2", "a", 6), ("y", "1", "a", 6), ("7", "2", "a", 7), ("z", "1", "a", 7), ("y", "1", "a", 7), ("w", "1", "a", 7), ("1", "2", "b", 8)]


def counts(pipe):
    """What the audit says of each load's tasks."""
    ended = pipe.audit.events().where("TaskStatus != 'Task Started'")
    return bag(ended.select("load_id", "TaskName", "TaskStatus", "RowsIngested", "RowsRejected", "RowsUpserted", "ErrorMessage"))


@pytest.mark.parametrize("spec", [SPEC, KEYLESS, BY_PART], ids=["keyed", "keyless", "partitioned"])
def test_waiting_loads_leave_the_same_zones_and_audit(spark, spec):
    source = landed(spark, [row for row in LOADS + LATER if row[3] > 1])
    together, apart = pipeline(spark, spec), pipeline(spark, spec)
    for pipe in (together, apart):
        pipe.keep_stage_history = True
    outcomes = [together.run_all(source, loads, refresh_audit=False) for loads in ([2, 3, 4], [6, 7])]
    alone = [apart.run_all(source, [load], refresh_audit=False) for load in (2, 3, 4, 6, 7)]
    assert [(load, error) for run in outcomes for load, _, error in run] == [(load, error) for run in alone for load, _, error in run]
    for rows in (lambda p: p.silver(), lambda p: p.errors(), lambda p: p.staged_history(),
                 lambda p: p.zones.read(BRONZE, p.place, p.bronze_schema), lambda p: p.zones.read(REPORT, p.place)):
        assert bag(rows(together)) == bag(rows(apart))
    assert counts(together) == counts(apart)
    assert together.current.loads() == apart.current.loads()


def test_missed_loads_take_their_places_together(spark):
    source = landed(spark, LOADS + LATER)
    missed, every = pipeline(spark), pipeline(spark)
    missed.run_all(source, [1, 4, 8], refresh_audit=False)
    missed.run_all(source, [3, 6], refresh_audit=False)
    every.run_all(source, [1, 3, 4, 6, 8], refresh_audit=False)
    assert bag(missed.silver()) == bag(every.silver())


def test_number_of_jobs_does_not_grow_with_the_loads(spark):
    rows = [(str(k % 5), "1", "abc"[load % 3], load) for load in range(1, 21) for k in range(3)]
    used = []
    for loads in (range(1, 4), range(1, 21)):
        spark.sparkContext.setJobGroup(group := f"backlog-{len(loads)}", "")
        pipeline(spark).run_all(landed(spark, rows), list(loads), refresh_audit=False)
        used.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < used[1] < used[0] + 20
