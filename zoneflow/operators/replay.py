"""What a table holds after all its loads, worked out for all of them at once.

Merging loads one by one leaves a plain trace: a key's row is that of the last load
which had one, and its batch is the last load that changed it. ``replay`` finds
this with one window over each key. Rows with a null in their key match nothing, so
of equal ones as many stay as the fullest load brought.

A load may hold a key twice, when different texts become one key. Its merge fails if
both rows are new, and then none of its rows count. Whether they are new depends on the
loads before, so such loads are looked at in turn, with nothing but the rows
of the keys in question.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.conform import BATCH
from zoneflow.operators.setops import bag_difference_all

LOADED = "__load"
CHANGED = "__changed"


def _last_versions(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each key's last row with the batch that last changed it; a load has a key once."""
    ordered = Window.partitionBy(*keys).orderBy(LOADED)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in columns))
    staged = F.lag(LOADED).over(ordered).isNull() | F.col(CHANGED) | ~same
    marked = rows.withColumn("__staged", staged).withColumn("__last", F.max(LOADED).over(whole))
    since = F.max(F.when(F.col("__staged"), F.col(LOADED))).over(whole)
    return marked.withColumn(BATCH, since.cast("string")).where(F.col(LOADED) == F.col("__last")).select(*columns, BATCH)


def _most_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of each content as many copies as its fullest load has, each with the load that brought it."""
    before = Window.partitionBy(*columns).orderBy(LOADED).rowsBetween(Window.unboundedPreceding, -1)
    per_load = rows.groupBy(*columns, LOADED).agg(F.count(F.lit(1)).alias("__n"))
    new = F.greatest(F.col("__n") - F.coalesce(F.max("__n").over(before), F.lit(0)), F.lit(0)).cast("int")
    brought = per_load.withColumn("__copies", F.array_repeat(F.col(LOADED).cast("string"), new))
    return brought.select(*columns, F.explode("__copies").alias(BATCH))


STAGED = "__staged"


def _trail_of_keys(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``trail`` for rows with complete keys."""
    ordered = Window.partitionBy(*keys).orderBy(F.col(LOADED).asc_nulls_first())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in columns))
    first = F.lag(F.lit(True)).over(ordered).isNull()
    marked = rows.withColumn(STAGED, F.col(LOADED).isNotNull() & (first | ~same)).withColumn("__last", F.max(LOADED).over(whole))
    since = F.max(F.when(F.col(STAGED), F.col(LOADED))).over(whole)
    kept = F.when(F.col(LOADED) == F.col("__last"), F.col("__since"))
    return marked.withColumn("__since", since).select(*columns, LOADED, STAGED, kept.cast("string").alias(BATCH))


def _trail_of_contents(rows: DataFrame, columns: Sequence[str], once: bool) -> DataFrame:
    """``trail`` for rows that are told apart by content alone; with ``once``, a content stays once."""
    before = Window.partitionBy(*columns).orderBy(F.col(LOADED).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    per_load = rows.groupBy(*columns, LOADED).agg(F.count(F.lit(1)).cast("int").alias("__n"))
    held = F.coalesce(F.max(F.lit(1) if once else F.col("__n")).over(before), F.lit(0)).cast("int")
    new = per_load.withColumn("__held", held).where(F.col(LOADED).isNotNull() & (F.col("__n") > F.col("__held")))
    copies = new.withColumn("__copy", F.explode(F.sequence(F.col("__held") + 1, F.col("__n"))))
    kept = F.when((F.col("__copy") == 1) | F.lit(not once), F.col(LOADED))
    return copies.select(*columns, LOADED, F.lit(True).alias(STAGED), kept.cast("string").alias(BATCH))


def trail(clean: DataFrame, held: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """What the loads of ``clean`` do, one after the other, to a table that holds ``held``.

    Returns ``columns`` and the load's number, ``STAGED`` on rows that the table does not hold when their load
    comes, and a ``batchID`` on the rows that are new or changed in the end: the load that
    last changed them. No load may hold a key twice.
    """
    rows = clean.select(*columns, F.col(BATCH).cast("long").alias(LOADED)).unionByName(
        held.select(*columns, F.lit(None).cast("long").alias(LOADED))
    )
    if not keys:
        return _trail_of_contents(rows, columns, once=True)
    loose = _trail_of_contents(rows.where(~complete_key(keys)), columns, once=False)
    return _trail_of_keys(rows.where(complete_key(keys)), keys, columns).unionByName(loose)


STAY, UNTIL = "__stay", "__until"


def trail_of_extracts(
    clean: DataFrame, quarantined: DataFrame, held: DataFrame, keys: Sequence[str], columns: Sequence[str], loads: Sequence[int]
) -> DataFrame:
    """``trail`` for full extracts: a key that is on no row of a load, quarantined ones included, leaves the table.

    ``loads`` are those that hold any row, in order. A key that leaves and returns has several stays, each
    with a trail of its own. ``UNTIL`` says how many of the loads had come when a stay ended or, for those that last,
    all had; rows of the table are in the trail, too, without a load.
    """
    order = clean.sparkSession.createDataFrame(list(enumerate(loads, 1)), "__place int, __of long")
    loaded = F.col(BATCH).cast("long").alias(LOADED)
    rows = clean.select(*columns, loaded, F.lit(True).alias("__counts")).unionByName(
        held.select(*columns, F.lit(None).cast("long").alias(LOADED), F.lit(True).alias("__counts"))
    )
    present = quarantined.select(*keys, loaded).distinct().withColumn("__counts", F.lit(False))
    placed = rows.unionByName(present, allowMissingColumns=True).join(F.broadcast(order), F.col(LOADED) == F.col("__of"), "left")
    placed = placed.withColumn("__place", F.coalesce("__place", F.lit(0)))
    # places without a gap keep the same distance from their rank
    stay = F.col("__place") - F.dense_rank().over(Window.partitionBy(*keys).orderBy("__place"))
    until = F.max("__place").over(Window.partitionBy(*keys, STAY))
    rows = placed.withColumn(STAY, stay).withColumn(UNTIL, until).where("__counts").select(*columns, STAY, UNTIL, LOADED)

    wide = [*columns, STAY, UNTIL]
    loose = rows.where(~complete_key(keys))
    kept = loose.where(F.col(LOADED).isNull()).withColumns({STAGED: F.lit(False), BATCH: F.lit(None).cast("string")})
    steps = _trail_of_keys(rows.where(complete_key(keys)), [*keys, STAY], wide)
    return steps.unionByName(_trail_of_contents(loose, wide, once=False)).unionByName(kept)


def rows_removed(steps: DataFrame, keys: Sequence[str], loads: Sequence[int]) -> dict[int, int]:
    """How many rows each of the ``loads`` takes out of the table, by ``trail_of_extracts``: one small row per load."""
    keyed = F.count_distinct(F.when(complete_key(keys), F.struct(*keys, STAY)))
    ended = steps.where(F.col(UNTIL) < len(loads)).groupBy(UNTIL).agg((keyed + F.count_if(~complete_key(keys))).alias("rows"))
    return {loads[row[UNTIL]]: row["rows"] for row in ended.collect()}


def loads_with_repeated_keys(clean: DataFrame, keys: Sequence[str]) -> list[int]:
    """The loads of ``clean`` that hold a key more than once."""
    if not keys:
        return []
    twice = clean.where(complete_key(keys)).groupBy(BATCH, *keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    return sorted(int(r[0]) for r in twice.select(BATCH).distinct().collect())


def complete_key(keys: Sequence[str]) -> Column:
    """Whether a row's key has no null; only such keys match."""
    return reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))


def replay(clean: DataFrame, keys: Sequence[str], columns: Sequence[str], doubtful: Sequence[int]) -> tuple[DataFrame, list[int]]:
    """The rows after merging all loads of ``clean`` in turn, and the loads whose merge fails.

    ``clean`` has ``columns`` and the load's number in ``batchID``. ``doubtful`` are the loads
    that hold a key more than once. Without ``keys`` a content stays once, with
    the first load that brought it.
    """
    rows = clean.select(*columns, F.col(BATCH).cast("long").alias(LOADED), F.lit(False).alias(CHANGED))
    if not keys:
        return rows.groupBy(*columns).agg(F.min(LOADED).cast("string").alias(BATCH)), []
    keyed, failed = rows.where(complete_key(keys)), []
    if doubtful:
        unsure = keyed.where(F.col(LOADED).isin(doubtful)).groupBy(LOADED, *keys).agg(F.count(F.lit(1)).alias("__n"))
        twice = unsure.where("__n > 1").drop("__n").checkpoint()
        single = keyed.join(twice, [LOADED, *keys], "left_anti").select(*rows.columns)
        for load in doubtful:
            own = twice.where(F.col(LOADED) == load).select(*keys)
            earlier = single.where((F.col(LOADED) < load) & ~F.col(LOADED).isin(failed)).join(own, list(keys), "left_semi")
            held = _last_versions(earlier, keys, columns)
            arrived = keyed.where(F.col(LOADED) == load).join(own, list(keys), "left_semi")
            staged = bag_difference_all(arrived, [held], columns).checkpoint()
            if staged.groupBy(*keys).count().where("count > 1").isEmpty():
                single = single.unionByName(staged.withColumns({LOADED: F.lit(load).cast("long"), CHANGED: F.lit(True)}))
            else:
                failed.append(load)
        keyed = single.where(~F.col(LOADED).isin(failed))
    loose = rows.where(~complete_key(keys) & ~F.col(LOADED).isin(failed))
    return _last_versions(keyed, keys, columns).unionByName(_most_copies(loose, columns)), failed
