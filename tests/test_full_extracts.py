"""Rows that a full extract lacks leave silver."""

import pytest
from pyspark.sql import functions as F

from test_silver import bag, landed, pipeline
from zoneflow.operators.audit import task_audit

#: Made-up extracts of (key, part, value, load). "d" is quarantined, "x" is no number and so a null key.
EXTRACTS = [
    ("1", "1", "a", 1), ("2", "1", "a", 1), ("3", "1", "b", 1), ("x", "1", "a", 1),
    ("1", "1", "a", 2), ("2", "1", "d", 2),
    ("1", "1", "b", 3), ("01", "1", "c", 3),  # one key in two versions: the load fails and removes nothing
    ("1", "1", "a", 4), ("3", "1", "b", 4), ("2", "1", "a", 4),
    ("3", "1", "b", 5),
]


#: Made-up extracts after those of EXTRACTS: null keys that stay, leave and return, and a key that returns unchanged.
LATER = [("3", "1", "b", 6), ("x", "1", "a", 6), ("y", "1", "a", 6), ("x", "1", "a", 7), ("4", "1", "a", 7), ("3", "1", "b", 8), ("4", "1", "d", 8),
         ("x", "1", "b", 9), ("3", "1", "b", 9), ("4", "1", "a", 9)]


def test_waiting_extracts_run_together_and_remove_what_each_lacks(spark):
    pipe = pipeline(spark)
    pipe.full_extracts = True
    spark.sparkContext.setJobGroup("extracts", "")
    outcomes = pipe.run_all(landed(spark, EXTRACTS + LATER), refresh_audit=False)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("extracts"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [load for load, _, error in outcomes if error] == [3]
    assert bag(pipe.silver().select("k", "v", "batchID")) == bag(spark.createDataFrame([(3, "b", "8"), (4, "a", "7"), (None, "b", "9")], "k int, v string, batchID string"))
    removed = pipe.audit.events().where(F.col("TaskName").contains("removedeletedrows") & (F.col("TaskStatus") == "Task Completed"))
    assert {r.load_id: r.RowsRejected for r in removed.collect()} == {1: 0, 2: 2, 4: 0, 5: 2, 6: 0, 7: 1, 8: 2, 9: 0}
    assert jobs < 20 * len(outcomes)  # one by one, each takes more
