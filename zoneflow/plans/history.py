"""Whole-history view of a table's loads, computed in one pass.

The pipeline (:mod:`zoneflow.plans.pipeline`) moves one load at a time through
the zones, as it runs hourly. For backfills, reports and reconciliation the
same results follow from all loads at once, as a handful of shuffles instead
of one chain of jobs per load:

1. deduplicate each load on its raw key text (or content) -- one aggregate,
   pre-combined before the shuffle;
2. type every row as the bronze zone does and flag every rule of the suite
   per batch -- one projection plus one aggregate-and-join per uniqueness rule,
   or, for the key, a window that shares the shuffle of step 3;
3. replay the merges: when every clean row has a non-null key that occurs
   once in its load (the suite checks the key with not-null and unique rules),
   the silver row held before load ``L`` for key ``k`` is exactly the clean
   version of ``k`` from the previous load that had one. So a clean row is
   *staged* when it differs from that previous version (or has none), it is an
   *insert* when there is none, and final silver is each key's last clean
   version stamped with its last staged load -- one window over the key.

When the precondition in step 3 does not hold (a suite without those rules,
or composite keys), :meth:`TableHistory.replayable` is false and callers run
the per-load pipeline instead, which handles every case exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zoneflow.operators.conform import BATCH, conform
from zoneflow.operators.dedup import least_row_per_key
from zoneflow.operators.dictionary import TableSpec
from zoneflow.operators.quality import quality_report, quarantine_rows, unexpected_values
from zoneflow.operators.rules import NOT_NULL, UNIQUE, Rule, any_violation, flag_names, flag_violations

LOAD = "load_id"
LANDED_AT = "landed_at"


def dedup_landing(landing: DataFrame, spec: TableSpec, load_col: str = LOAD) -> DataFrame:
    """Per load, one row per raw key text (least row), or per content when
    the table has no key. Columns unchanged."""
    keys = spec.keys or spec.column_names
    return least_row_per_key(landing, keys, within=[load_col])


@dataclass
class TableHistory:
    """All loads of one landed table, through dedup, typing and the rule suite."""

    landing: DataFrame
    spec: TableSpec
    rules: Sequence[Rule]
    load_col: str = LOAD

    @cached_property
    def deduped(self) -> DataFrame:
        return dedup_landing(self.landing, self.spec, self.load_col)

    @cached_property
    def bronze(self) -> DataFrame:
        """Typed rows with ``batchID``; landing's extra columns kept."""
        return conform(self.deduped, self.spec, self.load_col)

    @cached_property
    def flagged(self) -> DataFrame:
        return flag_violations(self.bronze, self.rules, group_by=[BATCH])

    @cached_property
    def flagged_by_key(self) -> DataFrame:
        """``flagged`` as a replay needs it: only rows with a key, each key's together in the order of their loads.

        Rows without a key are never clean then. Where another column has to be unique they may still be
        copies, so ``flagged`` itself is taken.
        """
        if not self.replayable or any(r.name == UNIQUE and r.column not in self.spec.keys for r in self.rules):
            return self.flagged
        key = self.spec.keys[0]
        return flag_violations(self.bronze.where(F.col(key).isNotNull()), self.rules, group_by=[self.load_col], key=key)

    @property
    def quarantined(self) -> Column:
        return any_violation(self.rules)

    def errors(self, columns: Sequence[str] | None = None, with_rule_id: bool = False) -> DataFrame:
        """Error-zone rows: each failing bronze row once per failed rule."""
        cols = list(columns) if columns is not None else [c for c in self.flagged.columns if c not in flag_names(self.rules)]
        return quarantine_rows(self.flagged, self.rules, cols, with_rule_id)

    def report(self) -> DataFrame:
        return quality_report(self.flagged, self.rules, [BATCH])

    def unexpected(self) -> DataFrame:
        return unexpected_values(self.flagged, self.rules, [BATCH])

    @cached_property
    def clean(self) -> DataFrame:
        """Bronze rows failing no row-level rule: dictionary columns, load and batch."""
        return self.flagged_by_key.where(~self.quarantined).select(*self.spec.column_names, self.load_col, BATCH)

    # -- merge replay -----------------------------------------------------

    @property
    def replayable(self) -> bool:
        """True when clean keys are non-null and unique per load by construction."""
        if len(self.spec.keys) != 1:
            return False
        key = self.spec.keys[0]
        names = {r.name for r in self.rules if r.column == key}
        return NOT_NULL in names and UNIQUE in names

    def _require_replayable(self) -> None:
        if not self.replayable:
            raise ValueError(
                f"table {self.spec.name!r}: clean keys are not guaranteed unique per load; run the per-load pipeline"
            )

    def _changes(self, ordered: WindowSpec) -> tuple[Column, Column]:
        """Whether a row is its key's first version, and whether it differs from the one before."""
        same = F.lit(True)
        for c in self.spec.column_names:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(ordered))
        is_first = F.lag(self.load_col).over(ordered).isNull()
        return is_first, is_first | ~same

    @cached_property
    def replayed(self) -> DataFrame:
        """Clean rows with ``is_first`` (no earlier clean version of the key),
        ``staged`` (differs from the silver row held before its load),
        ``is_last`` (the key's latest clean version) and ``last_staged``
        (the key's latest load that staged it)."""
        self._require_replayable()
        key = self.spec.keys[0]
        ordered = Window.partitionBy(key).orderBy(self.load_col)
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        is_first, staged = self._changes(ordered)
        with_flags = self.clean.withColumns({"is_first": is_first, "staged": staged})
        return with_flags.withColumns(
            {
                "is_last": F.col(self.load_col) == F.max(self.load_col).over(whole),
                "last_staged": F.max(F.when(F.col("staged"), F.col(self.load_col))).over(whole),
            }
        )

    def staged(self) -> DataFrame:
        """Every load's staged rows: dictionary columns and ``batchID``."""
        return self.replayed.where("staged").select(*self.spec.column_names, BATCH)

    def silver(self) -> DataFrame:
        """Final current-state table: dictionary columns, then the batch that
        last changed each row."""
        return self.replayed.where("is_last").select(
            *self.spec.column_names, F.col("last_staged").cast("string").alias(BATCH)
        )

    def versions(self) -> DataFrame:
        """Every version a row had in silver, with the loads that began and ended it."""
        later = Window.partitionBy(*self.spec.keys).orderBy(self.load_col)
        return self.replayed.where("staged").select(
            *self.spec.column_names, F.col(self.load_col).alias("from_load"), F.lead(self.load_col).over(later).alias("to_load")
        )

    def as_of(self, load_id: int) -> TableHistory:
        """The history of the loads up to and including ``load_id``.

        Dedup, typing and rules work per load, so replaying only these loads
        gives exactly the state the table had after ``load_id``:
        ``history.as_of(L).silver()`` is silver as it stood then.
        """
        return TableHistory(self.landing.where(F.col(self.load_col) <= F.lit(load_id)), self.spec, self.rules, self.load_col)

    def narrowed(self, columns: Sequence[str]) -> TableHistory:
        """The history of ``columns``, without landed columns that neither they nor the rules need.

        A load keeps the least of the rows with one key, compared column by column. So columns to the right
        of the last needed one don't decide which values remain, and need not be moved. Changes in them no
        longer count: the loads that silver names as the last to change a row are those of ``columns`` alone.
        """
        if not self.spec.keys or any(r.own for r in self.rules):  # all columns tell rows apart, or any may be checked
            return self
        same = {*self.spec.keys, self.load_col}  # equal on all rows compared
        needed = {*columns, *(r.column for r in self.rules)} - same
        last = max((i for i, c in enumerate(self.landing.columns) if c in needed), default=-1)
        dropped = {c for c in self.landing.columns[last + 1 :] if c not in same}
        spec = replace(self.spec, columns=tuple(c for c in self.spec.columns if c.name not in dropped))
        return TableHistory(self.landing.drop(*dropped), spec, self.rules, self.load_col)

    def load_outcomes(self) -> DataFrame:
        """Per load: rows landed, duplicates, quarantined, unchanged and staged."""
        landed = self.landing.groupBy(self.load_col).agg(F.count(F.lit(1)).alias("rows_landed"))
        self._require_replayable()
        rows = self.flagged.select(*self.spec.column_names, self.load_col, self.quarantined.alias("__bad"))
        # quarantined rows take no part in the replay, so each stands alone
        apart = F.when(F.col("__bad"), F.monotonically_increasing_id())
        keyed = rows.withColumn("__apart", apart).withColumn("__key", F.when(~F.col("__bad"), F.col(self.spec.keys[0])))
        _, staged = self._changes(Window.partitionBy("__key", "__apart").orderBy(self.load_col))
        clean = ~F.col("__bad")
        kept = keyed.withColumn("__staged", staged).groupBy(self.load_col).agg(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_if("__bad").alias("rows_quarantined"),
            F.count_if(clean & ~F.col("__staged")).alias("rows_unchanged"),
            F.count_if(clean & F.col("__staged")).alias("rows_staged"),
        )
        return (
            landed.join(kept, self.load_col, "left")
            .select(
                F.col(self.load_col),
                F.col("rows_landed"),
                (F.col("rows_landed") - F.coalesce("rows_kept", F.lit(0))).alias("rows_duplicate"),
                F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
                F.coalesce("rows_unchanged", F.lit(0)).alias("rows_unchanged"),
                F.coalesce("rows_staged", F.lit(0)).alias("rows_staged"),
            )
        )

    def silver_growth(self) -> DataFrame:
        """Per load: keys inserted, rows updated and silver's size afterwards.

        The running size is a window over one summary row per load.
        """
        loads = self.landing.select(self.load_col).distinct()
        per_load = self.replayed.groupBy(self.load_col).agg(
            F.count_if(F.col("staged") & F.col("is_first")).alias("inserted"),
            F.count_if(F.col("staged") & ~F.col("is_first")).alias("updated"),
        )
        running = Window.orderBy(self.load_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            loads.join(per_load, self.load_col, "left")
            .select(
                self.load_col,
                F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
                F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
            )
            .withColumn("silver_rows", F.sum("inserted").over(running).cast("long"))
        )
