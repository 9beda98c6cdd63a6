"""Profiles of landed text columns.

Exact profiles unpivot a table to ``(column_name, value)`` rows and count
each distinct value per column first: Spark combines repeats inside each task
before the shuffle, so a value held by a third of all rows costs one row per
task, and no per-column distinct aggregate multiplies the data. Approximate
profiles use mergeable sketches (HyperLogLog, quantile summaries) in a
single aggregate without a shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.casting import text_to_type, trim_ascii


def unpivot_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``(column_name, value)`` row per input row and column, values as text."""
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*fields)))


def _blank(value: Column) -> Column:
    return value.isNotNull() & (trim_ascii(value) == "")


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, nulls, blanks, distinct non-null texts, min and max length."""
    per_value = unpivot_text(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    length = F.char_length("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(_blank(F.col("value")), F.col("n")).otherwise(0)).cast("long").alias("blanks"),
        F.count("value").cast("long").alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    )


def approx_column_profile(df: DataFrame, columns: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """Per column: approximate distinct non-null texts, exact rows and nulls,
    in one aggregate.

    Uses mergeable HyperLogLog sketches with ``2**lg_config_k`` buckets
    (each text with a mark before it, as sketches ignore empty ones; relative standard error about ``1.04 / sqrt(2**lg_config_k)``, 0.8% at the
    default; small counts are exact), kept as compact binary buffers.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c)), lg_config_k)).alias(f"__d{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__d{i}").cast("long").alias("approx_distinct"),
            F.col("__rows").cast("long").alias("rows"),
            F.col(f"__n{i}").cast("long").alias("nulls"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*entries)))


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per numeric column: exact non-null count and approximate quantiles.

    ``percentile_approx`` keeps the rank error within ``1/accuracy`` of the
    count; NaN is excluded with nulls.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        aggs.append(F.count(v).alias(f"__n{i}"))
        aggs.append(F.percentile_approx(v, list(fractions), accuracy).alias(f"__q{i}"))
    one = df.agg(*aggs)
    names = ["p" + str(round(f * 100)) for f in fractions]
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__n{i}").cast("long").alias("n"),
            *[F.col(f"__q{i}")[j].alias(n) for j, n in enumerate(names)],
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*entries)))


def cast_failure_profile(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Per non-string column: rows whose text fails the cast, distinct such
    texts, and blank or null rows.

    Only failing texts and blanks (as nulls) are counted by value, in one pass.
    """
    cols = [c for c, t in types.items() if not isinstance(t, T.StringType)]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, failures bigint, distinct_failures bigint, blanks bigint"
        )
    found = []
    for c in cols:
        raw = F.col(c).cast("string")
        told = lambda text, c=c: F.struct(F.lit(c).alias("column_name"), text.cast("string").alias("bad"))
        blank = F.coalesce(trim_ascii(raw) == "", F.lit(True))
        found.append(F.when(blank, told(F.lit(None))).when(text_to_type(raw, types[c]).isNull(), told(raw)))
    per_text = df.select(F.inline(F.array(*found))).where("column_name is not null").groupBy("column_name", "bad").agg(F.count(F.lit(1)).alias("n"))
    # every column has a row, also one without any failure
    every = df.sparkSession.createDataFrame([(c, None, 0) for c in cols], "column_name string, bad string, n bigint")
    failing = F.col("bad").isNotNull()
    return per_text.union(every).groupBy("column_name").agg(
        F.sum(F.when(failing, F.col("n")).otherwise(0)).alias("failures"),
        F.count("bad").alias("distinct_failures"),
        F.sum(F.when(failing, 0).otherwise(F.col("n"))).alias("blanks"),
    )


def top_groups(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``column`` (null is a group), ties by
    value ascending with null last: ``rank, <column>, rows, share``.

    Counting is pre-aggregated per task; the top ``k`` are taken per partition
    and merged, never by sorting all groups in one task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col(column).asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(column).asc_nulls_last())),
    )
    return ranked.select(F.col("rank").cast("int"), column, F.col("rows").cast("long"),
                         (F.col("rows") / total).cast("double").alias("share"))
