"""Mixing sources to target weights by weighted sampling.

Each source gets a share of the mix by its weight, at most ``max_epochs`` times
its own size; what a source can't take goes to the others by weight. A source
first gives all its documents as often as they fit whole, its complete epochs;
the rest is sampled without replacement (Efraimidis and Spirakis): every
document draws an exponential key, divided by its quality weight, and documents
are taken by rising key until the budget of words is met.

A source may hold most of the corpus, so its documents are never sorted in one
place. Keys are counted into bins of a few thousand documents each, the bins'
words are summed up in order, and only the documents of the one bin in which
the budget ends are sorted. That gives each source a cut-off key, and each
document decides by itself.

Keys are hashes of a document's id and text, so the same table gives the same
mix again. Rows with equal ids and texts draw equal keys; where the budget ends
among them, a matching share of them is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.columns import keep_except
from zoneflow.llm.storage import materialise

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS_PER_BIN = 4096
RESULTS = ("size", "source_size", "target", "copies")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for ordinary prose, half of it for texts of under 20 words, and half for
    texts whose words are on average shorter than 2 or longer than 15 characters."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(size < 20, 0.5).otherwise(1.0) * F.when(mean.between(3, 16), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """``sizes`` (one row per ``source``: its ``source_size``) with each source's ``target``.

    Weights go round in the order of the sources' code points, null last. A
    source is full when its cap is below its share; taking sources by rising
    ratio of cap to weight, the first that is not full fixes the level per
    unit of weight for all that follow.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn.cast("int")))
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
    )
    everything = Window.partitionBy()
    capped = F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
    level = F.first(F.when(F.col("level") <= F.col("ratio"), F.col("level")), ignorenulls=True).over(
        by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least("cap", F.coalesce(F.col("all_level"), F.lit(float("inf"))) * F.col("weight"))
    return levels.withColumn("all_level", level).select("source", "source_size", "documents", target.alias("target"))


def mix(
    df: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    quality: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """``df`` with ``size`` (words), ``source_size``, ``target`` (words) and ``copies``.

    ``copies`` says how often the mix takes the document: 0 to ``max_epochs``.
    ``quality`` is a positive weight per document (default: ``quality_weight``).
    Null texts have size 0; a null source is a source of its own. Input columns
    named like a result give way to it.
    """
    body, size = F.col(text), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), body), 11) + 0.5) / float(2**53)
    kept = [F.col(f"`{c}`") for c in keep_except(df, *RESULTS)]
    weight = F.coalesce(quality if quality is not None else quality_weight(body, F.col("__size")), F.lit(1.0))
    keyed = (
        df.select(F.struct(*kept).alias("__row"), body.alias(text), F.col(source).alias("__source"), size.alias("__size"), unit.alias("__unit"))
        if quality is None
        else df.select("*", F.struct(*kept).alias("__row"), F.col(source).alias("__source"), size.alias("__size"), unit.alias("__unit"))
    ).select("__row", "__source", "__size", (-F.log("__unit") / weight).alias("__key"))

    facts = materialise(keyed.select(F.col("__source").alias("source"), F.col("__size").alias("size"), F.col("__key").alias("key")), "mix-keys")
    sizes = facts.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    plan = materialise(_with_cut_offs(facts, source_targets(sizes, weights, max_epochs)), "mix-plan")

    cut = plan.select(
        F.col("source").alias("__of"), "source_size", "target", "epochs", "cut_key", "cut_share"
    )
    among_equals = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), 11) + 0.5) / float(2**53)
    sampled = (F.col("__key") < F.col("cut_key")) | ((F.col("__key") == F.col("cut_key")) & (among_equals < F.col("cut_share")))
    return keyed.join(cut, F.col("__source").eqNullSafe(F.col("__of"))).select(
        "__row.*",
        F.col("__size").alias("size"),
        "source_size",
        "target",
        (F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int")).cast("int").alias("copies"),
    )


def _with_cut_offs(facts: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with complete ``epochs``, and the key at which the sampled rest ends.

    Of the rows that have just this key, ``cut_share`` are taken.
    """
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)) + 1e-9), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    bins = F.ceil(F.col("documents") / DOCUMENTS_PER_BIN)
    binned = facts.join(
        plan.where("rest > 0").select(F.col("source").alias("of"), "rest", bins.alias("bins")),
        F.col("source").eqNullSafe(F.col("of")),
    ).select("of", "rest", "size", "key", F.floor((1 - F.exp(-F.col("key"))) * F.col("bins")).alias("bin"))

    def ending(sums: DataFrame, by: str) -> DataFrame:
        """The row of each source in which the running sum of ``words`` reaches ``rest``."""
        upto = F.sum("words").over(Window.partitionBy("of").orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return sums.withColumn("before", upto - F.col("words")).where(
            (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest"))
        )

    last_bin = ending(binned.groupBy("of", "rest", "bin").agg(F.sum("size").alias("words")), "bin")
    last_bin = last_bin.select(F.col("of").alias("in_source"), F.col("bin").alias("in_bin"), (F.col("rest") - F.col("before")).alias("left"))
    within = binned.join(last_bin, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("bin") == F.col("in_bin")))
    by_key = within.groupBy("of", F.col("left").alias("rest"), "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    share = (F.col("rest") - F.col("before")) / F.col("words")
    cut = ending(by_key, "key").select(
        F.col("of").alias("cut_of"),
        F.col("key").alias("cut_key"),
        F.when(F.col("rows") > 1, share).otherwise(F.round(share)).alias("cut_share"),
    )
    return plan.join(cut, F.col("source").eqNullSafe(F.col("cut_of")), "left")
