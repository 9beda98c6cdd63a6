"""Merging a batch into a current-state table.

Merges are expressed as joins and unions so that Spark plans them (sort-merge
or, where a side is small at run time, broadcast), and the merged result is
written as a whole (see :mod:`zoneflow.sources.zones`). Keys match with plain
``=``: a null key never matches, so null-key rows are never replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.fingerprint import FINGERPRINT


class DuplicateSourceKeyError(ValueError):
    """A merge source holds one key more than once."""


def _non_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a non-null key occurs twice in ``source`` (one small action)."""
    dup = (
        source.where(_non_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise DuplicateSourceKeyError(f"merge source holds key {dict(zip(keys, dup[0][: len(keys)]))} more than once")


def upsert_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str], check_unique: bool = False) -> DataFrame:
    """Matched target rows are replaced by the source row, new keys inserted,
    the rest kept. Columns follow ``target``'s order."""
    if check_unique:
        assert_unique_keys(source, keys)
    replaced = source.where(_non_null(keys)).select(*keys).distinct()
    kept = target.join(replaced, on=list(keys), how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_by_fingerprint(target: DataFrame, source: DataFrame, fingerprint: str = FINGERPRINT) -> DataFrame:
    """Keyless merge: add source rows whose fingerprint the target lacks.

    An edited row is a new row; nothing is replaced or deleted.
    """
    new = source.join(target.select(fingerprint), on=fingerprint, how="left_anti").dropDuplicates([fingerprint])
    return target.unionByName(new.select(*target.columns))


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows with keys the target has not seen; never update."""
    new = source.join(target.select(*keys), on=list(keys), how="left_anti")
    return target.unionByName(new.select(*target.columns))


def merge_update_columns(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` of matched target rows from the source, nulls included;
    insert nothing. The source must hold each key at most once."""
    renamed = source.select(
        *keys, F.lit(True).alias("__matched"), *[F.col(c).alias(f"__src_{c}") for c in columns]
    )
    joined = target.join(renamed, on=list(keys), how="left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    return joined.select(
        *[F.when(matched, F.col(f"__src_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in target.columns]
    )
