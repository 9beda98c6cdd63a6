"""Row counts of a load's steps side by side.

Each step's frame is counted per group (for example per ``load_id``); the
counts are stacked in long form and pivoted to one column per step, so any
number of steps costs one aggregate per frame and no joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_counts(frames_by_step: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` with ``rows_<step>`` for each step (0 when
    a step has no rows in the group)."""
    steps = list(frames_by_step)
    if not steps:
        raise ValueError("no steps to reconcile")
    long = None
    for step, df in frames_by_step.items():
        counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows")).select(*by, F.lit(step).alias("step"), "rows")
        long = counts if long is None else long.unionByName(counts)
    wide = long.groupBy(*by).pivot("step", steps).agg(F.sum("rows"))
    return wide.select(*by, *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(f"rows_{s}") for s in steps])
