"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from zoneflow.llm.storage import materialise


def _hang(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: hang neighbours on the least node around each node."""
    around = edges.union(edges.select("b", "a")).toDF("a", "b") if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
    met = around.join(least, F.col("a") == F.col("of"))
    if both_ways:
        return met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return met.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the least node of its component: (node, root).

    Alternates large-star and small-star steps (Kiveris and others, 2014) until
    nothing changes; the number of rounds grows with the logarithm of the
    longest chain. Each round is written to shared storage. A node with very
    many neighbours only meets Spark's own joins and aggregates, which combine
    within tasks and split skewed sides. Nodes that only link to themselves are
    left out.
    """
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = materialise(down, "edges")
    before = None
    while True:
        seen = Observation()
        mark = F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))
        step = _hang(_hang(current, both_ways=True), both_ways=False)
        current = materialise(step.observe(seen, F.count("*").alias("edges"), mark.alias("mark")), "components")
        after = (seen.get["edges"], seen.get["mark"])
        if after == before or not after[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct()
            )
        before = after
