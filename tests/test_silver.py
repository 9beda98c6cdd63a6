"""Silver changes in one step, only where keys live, and can be corrected afterwards."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from zoneflow.operators.dictionary import ColumnSpec, TableSpec
from zoneflow.operators.replay import loads_with_repeated_keys, replay
from zoneflow.operators.rules import Rule
from zoneflow.plans import silver as silver_module
from zoneflow.plans.pipeline import TablePipeline
from zoneflow.sources.published import PublishedTable
from zoneflow.sources.zones import Zones, checkpoint_root

COLUMNS = (ColumnSpec("k", 1, "int", "int", True), ColumnSpec("part", 2, "int", "int", False), ColumnSpec("v", 3, "nvarchar", "string", False))
SPEC = TableSpec("items", COLUMNS)
IN_SET = Rule("v", 1, "check_values_to_be_in_set", "Validity", {"value_set": ["a", "b", "c"]})


def pipeline(spark, spec=SPEC, rules=(IN_SET,), folder=None):
    checkpoint_root(spark)
    return TablePipeline(Zones(spark, folder or tempfile.mkdtemp(prefix="silver-")), spec, list(rules))


def landed(spark, rows):
    return spark.createDataFrame(rows, "k string, part string, v string, load_id bigint").persist()


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


#: Made-up loads. The second one fails, as it has key 2 in two spellings and versions. The fourth has key 1
#: twice, too: it passes after the third, which holds one of these versions, and fails without it.
LOADS = [
    ("1", "1", "a", 1), ("2", "1", "a", 1), ("x", "1", "a", 1), ("3", "1", "d", 1),
    ("2", "1", "b", 2), ("02", "1", "c", 2), ("4", "1", "a", 2),
    ("1", "1", "b", 3), ("5", "1", "c", 3), ("x", "1", "a", 3), ("y", "1", "a", 3), ("2", "1", "d", 3),
    ("1", "1", "b", 4), ("01", "1", "c", 4), ("6", "2", "a", 4),
    ("5", "1", "c", 5), ("2", "1", "c", 5), ("3", "1", "d", 5), ("x", "1", "a", 5),
]


def merged(rows):
    """Final rows as (k, v, load) and failed loads, one load after the other."""
    silver, failed = [], []
    for load in sorted({r[2] for r in rows}):
        held, staged = [r[:2] for r in silver], []
        for row in [r[:2] for r in rows if r[2] == load]:
            if row in held:
                held.remove(row)
            else:
                staged.append(row)
        keys = [k for k, _ in staged if k is not None]
        if len(keys) > len(set(keys)):
            failed.append(load)
        else:
            silver = [r for r in silver if r[0] not in keys] + [(*r, str(load)) for r in staged]
    return sorted(silver, key=repr), failed


@pytest.mark.parametrize("seed", range(5))
def test_replay_equals_merging_load_by_load(spark, seed):
    pick = random.Random(seed)
    rows = [(pick.choice([None, *range(9)]), pick.choice("ab"), load) for load in range(1, 13) for _ in range(pick.choice([2, 4, 6]))]
    clean = spark.createDataFrame([(k, v, str(load)) for k, v, load in rows], "k int, v string, batchID string").persist()
    found, failed = replay(clean, ["k"], ["k", "v"], loads_with_repeated_keys(clean, ["k"]))
    assert (bag(found), failed) == merged(rows)


def test_write_that_stops_between_partitions_changes_nothing(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    part = F.col("p").cast("string")
    first = spark.range(8).withColumn("p", F.col("id") % 4)
    table.publish(first, part)
    broken = first.withColumn("id", F.when(F.col("p") < 3, F.col("id") + 100).otherwise(F.raise_error(F.lit("lost")).cast("long")))
    with pytest.raises(Exception, match="lost"):
        table.publish(broken.coalesce(1), part, ["0", "1", "2", "3"])
    assert bag(table.read()) == bag(first)
    table.publish(first.withColumn("id", F.col("id") + 100), part, ["0", "1", "2", "3"])
    assert bag(table.read()) == [(k + 100, k % 4) for k in range(8)]


def test_load_stopped_before_its_listing_is_retried(spark, monkeypatch):
    rows = [("1", "1", "a", 1), ("2", "2", "b", 1), ("1", "2", "c", 2), ("3", "3", "a", 2)]
    pipe, source = pipeline(spark, SPEC.with_partitioning(["part"])), landed(spark, rows)
    pipe.run_all(source, [1])
    before = bag(pipe.silver())
    with monkeypatch.context() as patch:
        patch.setattr(PublishedTable, "_add", lambda *_: (_ for _ in ()).throw(OSError("power cut")))
        with pytest.raises(OSError, match="power cut"):
            pipe.run_load(source, 2)
    assert bag(pipe.silver()) == before
    pipe.resume_load(source, 2)
    assert bag(pipe.silver()) == [(1, 2, "c", "2"), (2, 2, "b", "1"), (3, 3, "a", "2")]


def test_small_load_touches_a_small_part_of_silver(spark, monkeypatch):
    monkeypatch.setattr(silver_module, "RANGE_BYTES", 2000)
    rows = [(str(k), "1", "a", load) for load in (1, 2) for k in range(3000)] + [("7", "1", "c", 3), ("9999", "1", "c", 3)]
    pipe = pipeline(spark)
    pipe.run_all(landed(spark, rows), [1, 2])
    pipe.run_all(landed(spark, [(str(k), "1", "b", 2) for k in range(3000)]), [2])  # by now silver is cut into ranges
    before = pipe.current.table.current()
    assert before.ranges == len(before.parts) >= 8
    keys = spark.createDataFrame([(7,), (9999,)], "k int")
    plan = pipe.current.rows(keys)
    assert len({f.split("__part=")[1].split("/")[0] for f in plan.inputFiles()}) <= 2
    pipe.run_all(landed(spark, rows), [3])
    after = pipe.current.table.current()
    assert 1 <= sum(after.parts[name] != folder for name, folder in before.parts.items()) <= 2
    assert {r.k: r.batchID for r in pipe.silver().where("k in (7, 8, 9999)").collect()} == {7: "3", 8: "2", 9999: "3"}
    assert pipe.silver().count() == 3001


def test_runs_remove_their_own_versions_and_name_others(spark, tmp_path):
    for k in range(4):  # as separate processes would
        PublishedTable(spark, str(tmp_path / "t")).publish(spark.range(k + 1))
    table = PublishedTable(spark, str(tmp_path / "t"))
    assert table.read().count() == 4 and len(table.superseded()) == 2
    for k in range(4):
        table.publish(spark.range(k + 1))
    assert table.read().count() == 4
    assert len(table.superseded()) == 4  # the four of before
