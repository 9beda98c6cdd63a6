"""The per-load pipeline: landing -> temp -> bronze -> error/stage -> silver.

One load of one table passes six audited tasks, each reading the zone the
previous one wrote:

=================== ============================================ ==============
task                what it does                                 audit counter
=================== ============================================ ==============
ingest              land the dictionary columns of the load       RowsIngested
removeduplicate     one row per raw key (or content) -> temp      RowsRejected
schemaenforcement   fill, cast, stamp -> bronze partition         RowsUpserted
dataqcheck          rule suite -> error partition and report      RowsRejected
stagecleanseddata   clean rows silver does not hold -> stage      RowsUpserted
loadsilvertable     upsert stage into silver                      RowsUpserted
=================== ============================================ ==============

Bronze, error and report tables are partitioned by ``batchID`` and each load
replaces its own partition, so a load can be rerun after a stop at any task
and the zones end as after one uninterrupted run. A task failure is audited
with its message and stops that load; failed quality rules do not fail the
load. Silver is current state only: no history, no deletes.

Loads that wait together, as in a backlog, pass each task together: the zones, the counts and
the audit of every load are those of one load after the other, but the number of Spark jobs
does not grow with the number of loads. Landing, temp and stage then hold all of them.
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.casting import typed_columns
from zoneflow.functions.fingerprint import FINGERPRINT
from zoneflow.operators.audit import COMPLETED, task_name
from zoneflow.operators.conform import BATCH, conform
from zoneflow.operators.dictionary import TableSpec, project_dictionary
from zoneflow.operators.merge import DuplicateSourceKeyError
from zoneflow.operators.quality import ReportColumns, quality_report, quarantine_rows, report_columns
from zoneflow.operators.replay import (
    LOADED,
    STAGED,
    UNTIL,
    complete_key,
    loads_with_repeated_keys,
    rows_removed,
    trail,
    trail_of_extracts,
)
from zoneflow.operators.rules import Rule, flag_violations
from zoneflow.operators.setops import bag_difference_all
from zoneflow.plans.audit_tables import refresh_audit_tables
from zoneflow.plans.history import LOAD, dedup_landing
from zoneflow.plans.silver import Silver, having_keys
from zoneflow.sources.auditlog import AuditLog
from zoneflow.sources.landing import find_connection, read_source
from zoneflow.sources.zones import Zones

LANDING, TEMP, BRONZE, ERROR, STAGE, SILVER, REPORT = "landing", "temp", "bronze", "error", "stage", "silver", "report"
ZONES = (LANDING, TEMP, BRONZE, ERROR, STAGE, SILVER)
STAGE_HISTORY = "stage_history"
TASKS = ("ingest", "removeduplicate", "schemaenforcement", "dataqcheck", "stagecleanseddata", "loadsilvertable")


class LoadStopped(RuntimeError):
    """Raised when a run is asked to stop after a given task (used to resume later)."""


@dataclass
class TablePipeline:
    """Everything needed to move loads of one table through the zones.

    ``spec.partition_by`` partitions silver; without it, silver lies in ranges of its
    keys. Each merge rewrites only the parts that the load touches.
    ``keep_stage_history`` keeps every load's staged rows by batch. With ``full_extracts``
    each load is all that the source holds, so rows whose key it lacks leave silver.
    """

    zones: Zones
    spec: TableSpec
    rules: Sequence[Rule]
    source_system: str = "WideWorldImporters"
    source_type: str = "mongodb"
    audit: AuditLog | None = None
    new_job_id: Callable[[], str] = field(default=lambda: str(uuid.uuid4()))
    keep_stage_history: bool = False
    full_extracts: bool = False
    _reported: tuple[list[Rule], ReportColumns | None] = field(default=((), None), init=False, repr=False, compare=False)

    def __post_init__(self):
        if self.audit is None:
            self.audit = AuditLog(self.zones, self.source_system, self.source_type, self.spec.name)

    # -- schemas of each zone ----------------------------------------------

    @property
    def spark(self) -> SparkSession:
        return self.zones.spark

    def landing_schema(self, source: DataFrame) -> T.StructType:
        types = {f.name: f.dataType for f in source.schema.fields}
        return T.StructType(
            [T.StructField(c, types.get(c, T.StringType())) for c in self.spec.column_names]
            + [T.StructField(LOAD, T.LongType())]
        )

    @property
    def bronze_schema(self) -> T.StructType:
        return T.StructType(list(self.spec.schema.fields) + [T.StructField(LOAD, T.LongType()), T.StructField(BATCH, T.StringType())])

    @property
    def error_schema(self) -> T.StructType:
        return T.StructType(list(self.bronze_schema.fields) + [T.StructField("error_desc", T.StringType())])

    @property
    def stage_schema(self) -> T.StructType:
        return T.StructType(list(self.spec.schema.fields) + [T.StructField(BATCH, T.StringType())])

    @property
    def keyless(self) -> bool:
        return not self.spec.keys

    @property
    def silver_schema(self) -> T.StructType:
        extra = [T.StructField(FINGERPRINT, T.StringType())] if self.keyless else []
        return T.StructType(list(self.spec.schema.fields) + extra + [T.StructField(BATCH, T.StringType())])

    @property
    def place(self) -> str:
        """The table's name in every zone: equal names from two source systems stay apart."""
        return f"{self.source_type}/{self.source_system}/{self.spec.name}"

    # -- built once, as building them for each small load takes longer than running them --

    @cached_property
    def _typed(self) -> dict[str, Column]:
        return typed_columns(self.spec.types)

    def _report_columns(self) -> ReportColumns:
        rules, columns = self._reported
        if columns is None or rules != list(self.rules):
            columns = report_columns({f.name: f.dataType for f in self.bronze_schema}, self.rules)
            self._reported = list(self.rules), columns
        return columns

    # -- the six tasks ----------------------------------------------------------

    @staticmethod
    def _of_load(rows: DataFrame, load_id: int) -> DataFrame:
        """A load's rows of a zone that holds few others.

        They are compared as text because Spark writes numbers into the code that it generates,
        and would compile the whole task anew for each load.
        """
        return rows.where(F.col(LOAD).cast("string") == str(load_id))

    def ingest(self, source: DataFrame, load_id: int, job_id: str) -> int:
        """Land the load's dictionary columns as delivered, replacing the previous load."""
        with self.audit.task(job_id, "ingest", load_id) as t:
            rows = source.where(F.col(LOAD) == F.lit(load_id))
            landed = project_dictionary(rows, self.spec).withColumn(LOAD, F.lit(load_id).cast("long"))
            n = self.zones.overwrite(landed, LANDING, self.place)
            t.done("RowsIngested", n)
        return n

    def deduplicate(self, load_id: int, job_id: str, landing_schema: T.StructType) -> int:
        with self.audit.task(job_id, "removeduplicate", load_id) as t:
            landed = self._of_load(self.zones.read(LANDING, self.place, landing_schema), load_id)
            seen = Observation()
            kept = self.zones.overwrite(
                dedup_landing(landed.observe(seen, F.count(F.lit(1)).alias("rows")), self.spec).select(
                    *landing_schema.fieldNames()
                ),
                TEMP,
                self.place,
            )
            rejected = int(seen.get["rows"]) - kept
            t.done("RowsRejected", rejected)
        return rejected

    def enforce_schema(self, load_id: int, job_id: str, landing_schema: T.StructType) -> int:
        with self.audit.task(job_id, "schemaenforcement", load_id) as t:
            temp = self._of_load(self.zones.read(TEMP, self.place, landing_schema), load_id)
            bronze = conform(temp, self.spec, LOAD, self._typed).select(*self.bronze_schema.fieldNames())
            n = self.zones.replace_batch(bronze, BRONZE, self.place, str(load_id))
            t.done("RowsUpserted", n)
        return n

    def quality_check(self, load_id: int, job_id: str) -> int:
        with self.audit.task(job_id, "dataqcheck", load_id) as t:
            bronze = self.zones.read_batch(BRONZE, self.place, self.bronze_schema, str(load_id))
            # flagged once, read by both the error write and the report
            flagged = flag_violations(bronze, self.rules, group_by=[BATCH]).persist()
            try:
                errors = quarantine_rows(flagged, self.rules, self.bronze_schema.fieldNames())
                n = self.zones.replace_batch(errors, ERROR, self.place, str(load_id))
                report = quality_report(flagged, self.rules, [BATCH], self._report_columns())
                self.zones.replace_batch(report, REPORT, self.place, str(load_id))
            finally:
                flagged.unpersist()
            t.done("RowsRejected", n)
        return n

    @property
    def current(self) -> Silver:
        return Silver(self.zones.published(SILVER, self.place), self.spec, self.silver_schema)

    def clean_rows(self, keys: DataFrame | None = None, errors: DataFrame | None = None) -> DataFrame:
        """Every load's rows that passed the suite, with ``batchID``; with ``keys``, only theirs."""
        bronze, errors = self.zones.read(BRONZE, self.place, self.bronze_schema), self.errors() if errors is None else errors
        if keys is not None:
            bronze, errors = (having_keys(self.current.keyed(rows), keys) for rows in (bronze, errors))
        return bag_difference_all(bronze, [errors], [*self.spec.column_names, BATCH])

    def stage_changes(self, load_id: int, job_id: str) -> int:
        with self.audit.task(job_id, "stagecleanseddata", load_id) as t:
            cols = [*self.spec.column_names, BATCH]
            bronze = self.zones.read_batch(BRONZE, self.place, self.bronze_schema, str(load_id))
            errors = self.zones.read_batch(ERROR, self.place, self.error_schema, str(load_id))
            # only silver rows sharing a key with the batch can equal one of its rows
            keys = bronze.select(*self.spec.keys).distinct() if self.spec.keys else None
            current = self.current.rows(keys).select(*self.spec.column_names)
            # (bronze - errors) - silver as bags: the clean rows silver does not hold
            staged = bag_difference_all(bronze, [errors, current], self.spec.column_names).withColumn(
                BATCH, F.lit(str(load_id))
            )
            n = self.zones.overwrite(staged.select(*cols), STAGE, self.place)
            if self.keep_stage_history:
                kept = self.zones.read(STAGE, self.place, self.stage_schema)
                self.zones.replace_batch(kept, STAGE_HISTORY, self.place, str(load_id))
            t.done("RowsUpserted", n)
        return n

    def load_silver(self, load_id: int, job_id: str) -> int:
        """Merge the staged rows.

        A load that comes after later ones takes its place before them, and a load that
        has been merged before gives way to what it holds now.
        """
        with self.audit.task(job_id, "loadsilvertable", load_id) as t:
            silver = self.current
            loads, refused = silver.loads()
            if self.full_extracts:
                if any(load > load_id for load in loads | refused):
                    raise ValueError(f"load {load_id} is older than silver; full extracts are loaded in order")
            elif any(load >= load_id for load in loads | refused):
                landed = silver.keyed(self.zones.read_batch(BRONZE, self.place, self.bronze_schema, str(load_id)))
                brought = silver.rows().where(F.col(BATCH) == str(load_id))
                keys = landed.select(*silver.keys).union(brought.select(*silver.keys)).distinct()
                n = silver.restate(self.clean_rows, keys, renewed=[load_id])
                t.done("RowsUpserted", n)
                return n
            stage = self.zones.read_batch(STAGE, self.place, self.stage_schema, str(load_id))
            try:
                n = self._count_and_check(stage)
            except DuplicateSourceKeyError:
                silver.record(loads - {load_id}, refused | {load_id})
                raise
            staged = silver.keyed(stage.withColumn(BATCH, F.lit(str(load_id))))
            # null keys match nothing, and a content that is there already stays
            matched = F.lit(False) if self.keyless else complete_key(self.spec.keys)
            keys, tried = staged.where(matched).select(*silver.keys), (loads | {load_id}, refused - {load_id})
            if self.full_extracts:
                with self.audit.task(job_id, "removedeletedrows", load_id) as removal:
                    deleted = self._deleted_keys(load_id).checkpoint()
                    rows = deleted.count()
                    silver.merge(keys.unionByName(deleted), staged, n + rows, *tried)
                    removal.done("RowsRejected", rows)
            else:
                silver.merge(keys, staged, n, *tried)
            t.done("RowsUpserted", n)
        return n

    def _deleted_keys(self, load_id: int) -> DataFrame:
        """The key of every silver row that a full extract lacks; none if the extract is empty.

        Quarantined rows are in the extract, too. Two nulls are equal.
        """
        silver = self.current
        extract = silver.keyed(self.zones.read_batch(BRONZE, self.place, self.bronze_schema, str(load_id)))
        held = silver.rows().select(*silver.keys)
        if extract.isEmpty():
            return held.limit(0)
        return having_keys(held, extract.select(*silver.keys).distinct(), "left_anti")

    def _count_and_check(self, stage: DataFrame) -> int:
        """Rows staged, and a failure when a key is staged more than once (one job)."""
        if self.keyless:
            return stage.count()
        keys = self.spec.keys
        # keys match by plain equality, so a key with a null part never collides
        complete = complete_key(keys)
        per_key = stage.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).withColumn(
            "__n_keyed", F.when(complete, F.col("__n"))
        )
        worst = F.max_by(F.struct(*keys), F.col("__n_keyed"))
        row = per_key.agg(F.sum("__n").alias("rows"), F.max("__n_keyed").alias("most"), worst.alias("key")).first()
        if row["most"] is not None and row["most"] > 1:
            raise DuplicateSourceKeyError(
                f"load stages key {row['key'].asDict()} more than once; silver left unchanged"
            )
        return int(row["rows"] or 0)

    # -- the same tasks for several loads together --------------------------------

    def _rows_per_load(self, zone: str, schema: T.StructType, loads: Sequence[int], column: str = BATCH) -> dict[int, int]:
        """How many rows each load has in a zone: one small row per load."""
        counted = self._of_loads(self.zones.read(zone, self.place, schema), loads, column).groupBy(column).count()
        return {int(load): rows for load, rows in counted.collect()}

    @staticmethod
    def _of_loads(rows: DataFrame, loads: Sequence[int], column: str = BATCH) -> DataFrame:
        return rows.where(F.col(column).isin([str(load) for load in loads] if column == BATCH else list(loads)))

    def ingest_together(self, source: DataFrame, jobs: dict[int, str]) -> None:
        """Land the dictionary columns of several loads as delivered, replacing what was landed before."""
        with self.audit.tasks(jobs, "ingest") as t:
            columns = project_dictionary(source, self.spec).columns
            landed = self._of_loads(source, list(jobs), LOAD).select(*columns, F.col(LOAD).cast("long"))
            self.zones.overwrite(landed, LANDING, self.place)
            t.done("RowsIngested", self._rows_per_load(LANDING, self.landing_schema(source), list(jobs), LOAD))

    def _check_together(self, jobs: dict[int, str], landing_schema: T.StructType) -> None:
        """From landing to bronze and the error zone."""
        loads = list(jobs)
        batches = [str(load) for load in loads]
        with self.audit.tasks(jobs, "removeduplicate") as t:
            landed = self._rows_per_load(LANDING, landing_schema, loads, LOAD)
            kept = dedup_landing(self.zones.read(LANDING, self.place, landing_schema), self.spec)
            self.zones.overwrite(kept.select(*landing_schema.fieldNames()), TEMP, self.place)
            left = self._rows_per_load(TEMP, landing_schema, loads, LOAD)
            t.done("RowsRejected", {load: rows - left[load] for load, rows in landed.items()})
        with self.audit.tasks(jobs, "schemaenforcement") as t:
            bronze = conform(self.zones.read(TEMP, self.place, landing_schema), self.spec, LOAD)
            self.zones.replace_batches(bronze.select(*self.bronze_schema.fieldNames()), BRONZE, self.place, batches)
            t.done("RowsUpserted", left)
        with self.audit.tasks(jobs, "dataqcheck") as t:
            bronze = self._of_loads(self.zones.read(BRONZE, self.place, self.bronze_schema), loads)
            flagged = flag_violations(bronze, self.rules, group_by=[BATCH]).persist()
            try:
                errors = quarantine_rows(flagged, self.rules, self.bronze_schema.fieldNames())
                self.zones.replace_batches(errors, ERROR, self.place, batches)
                self.zones.replace_batches(quality_report(flagged, self.rules, [BATCH]), REPORT, self.place, batches)
            finally:
                flagged.unpersist()
            t.done("RowsRejected", self._rows_per_load(ERROR, self.error_schema, loads))

    def _merge_together(self, jobs: dict[int, str], late: bool) -> None:
        """From bronze to silver, for loads that hold no key twice; ``late`` ones come after later loads or again."""
        loads, columns, silver = list(jobs), self.spec.column_names, self.current
        with self.audit.tasks(jobs, "stagecleanseddata") as t:
            bronze = self._of_loads(self.zones.read(BRONZE, self.place, self.bronze_schema), loads)
            errors = self._of_loads(self.errors(), loads)
            clean = bag_difference_all(bronze, [errors], [*columns, BATCH])
            if self.full_extracts:
                filled = sorted(self._rows_per_load(BRONZE, self.bronze_schema, loads))  # an empty extract removes nothing
                steps = trail_of_extracts(clean, errors, silver.rows(), self.spec.keys, columns, filled).checkpoint()
            else:
                keys = bronze.select(*self.spec.keys).distinct() if self.spec.keys else None
                steps = trail(clean, silver.rows(keys), self.spec.keys, columns).checkpoint()
            staged = steps.where(STAGED).select(*columns, F.col(LOADED).cast("string").alias(BATCH))
            self.zones.overwrite(staged, STAGE, self.place)
            if self.keep_stage_history:
                self.zones.replace_batches(staged, STAGE_HISTORY, self.place, [str(load) for load in loads])
            counts = self._rows_per_load(STAGE, self.stage_schema, loads)
            t.done("RowsUpserted", counts)
        with self.audit.tasks(jobs, "loadsilvertable") as t:
            merged, refused = silver.loads()
            if self.full_extracts:
                if late:
                    raise ValueError(f"loads {loads} are older than silver; full extracts are loaded in order")
                with self.audit.tasks(jobs, "removedeletedrows") as removal:
                    removed = rows_removed(steps, self.spec.keys, filled)
                    lasting = F.col(UNTIL) == len(filled)
                    rows = steps.where(lasting & F.col(BATCH).isNotNull()).select(*columns, BATCH)
                    deleted = steps.where(~lasting & F.col(LOADED).isNull()).select(*silver.keys)
                    keys = rows.where(complete_key(self.spec.keys)).select(*silver.keys).unionByName(deleted)
                    changes = sum(counts.values()) + sum(removed.values())
                    silver.merge(keys, rows, changes, merged | set(loads), refused - set(loads))
                    removal.done("RowsRejected", removed)
            elif late:
                brought = self._of_loads(silver.rows(), loads)
                keys = silver.keyed(bronze).select(*silver.keys).union(brought.select(*silver.keys)).distinct()
                silver.restate(self.clean_rows, keys, renewed=loads)
                now = self._of_loads(silver.rows(), loads).groupBy(BATCH).count()
                counts = {int(load): rows for load, rows in now.collect()}
            else:
                rows = silver.keyed(steps.where(F.col(BATCH).isNotNull()).select(*columns, BATCH))
                matched = F.lit(False) if self.keyless else complete_key(self.spec.keys)
                keys = rows.where(matched).select(*silver.keys)
                silver.merge(keys, rows, sum(counts.values()), merged | set(loads), refused - set(loads))
            t.done("RowsUpserted", counts)

    def run_together(self, source: DataFrame, loads: Sequence[int]) -> list[tuple[int, str | None, str | None]]:
        """Run several loads through the zones, task by task; the result of :meth:`run_all`.

        Whether a load that holds a key twice can be merged depends on the loads
        before it, so such a load is staged and merged on its own, in its turn.
        """
        jobs = {load: self.new_job_id() for load in sorted(loads)}
        errors = {}
        try:
            self.ingest_together(source, jobs)
            self._check_together(jobs, self.landing_schema(source))
            clean = self._of_loads(self.clean_rows(), list(jobs))
            twice = set(loads_with_repeated_keys(clean, self.spec.keys))
            latest = max(set.union(*self.current.loads()), default=None)
            # the last full extract may be loaded again on top of itself
            before = lambda load: latest is not None and (load < latest or load == latest and not self.full_extracts)
            for (alone, late), group in groupby(jobs, lambda load: (load if load in twice else None, before(load))):
                if alone is None:
                    self._merge_together({load: jobs[load] for load in group}, late)
                    continue
                for load in group:
                    try:
                        self.run_load(source, load, jobs[load], start_at="stagecleanseddata")
                    except DuplicateSourceKeyError as err:
                        errors[load] = f"{type(err).__name__}: {err}"
        finally:
            self.audit.flush()
        return [(load, job, errors.get(load)) for load, job in jobs.items()]

    # -- runs ---------------------------------------------------------------

    def open_source(self, connections: Sequence[dict]) -> DataFrame:
        """The table as its source system holds it, read through the connection named after the system.

        A system that has no connection or can't be read is audited as a failed ingest.
        """
        try:
            whole = [c.name for c in self.spec.columns if c.is_key and isinstance(c.data_type, T.IntegralType)]
            connection = find_connection(connections, self.source_system, self.source_type)
            return read_source(self.spark, connection, self.spec.name, whole[0] if whole else None)
        except Exception as err:
            with self.audit.task(self.new_job_id(), "ingest", None):
                raise err

    def run_load(self, source: DataFrame, load_id: int, job_id: str | None = None, stop_after: str | None = None,
                 start_at: str | None = None) -> str:
        """Run one load through the six tasks. Returns the job id.

        ``start_at`` skips the tasks before it (resuming a stopped load);
        ``stop_after`` stops after the named task with :class:`LoadStopped`.
        A failing task is audited and its exception re-raised.
        """
        job_id = job_id or self.new_job_id()
        schema = self.landing_schema(source)
        steps = {
            "ingest": lambda: self.ingest(source, load_id, job_id),
            "removeduplicate": lambda: self.deduplicate(load_id, job_id, schema),
            "schemaenforcement": lambda: self.enforce_schema(load_id, job_id, schema),
            "dataqcheck": lambda: self.quality_check(load_id, job_id),
            "stagecleanseddata": lambda: self.stage_changes(load_id, job_id),
            "loadsilvertable": lambda: self.load_silver(load_id, job_id),
        }
        try:
            for kind in TASKS[TASKS.index(start_at or TASKS[0]) :]:
                steps[kind]()
                if stop_after == kind:
                    raise LoadStopped(f"stopped after {kind} of load {load_id}")
        finally:
            self.audit.flush()
        return job_id

    def resume_load(self, source: DataFrame, load_id: int) -> str:
        """Go on with a stopped load at the first task that it did not complete.

        The load keeps its job, so each task counts once in the job's totals; the
        stopped task stays as it was and its repetition is a new task. If the
        table's latest job belongs to another load or is complete, the load
        starts from the beginning, as the zones no longer hold its rows.
        """
        events = self.audit.events().where(
            (F.col("SourceSystemName") == self.source_system)
            & F.col("TaskName").isin([task_name(kind, self.source_type, self.spec.name) for kind in TASKS])
        )
        latest = events.agg(F.max_by(F.struct("JobID", LOAD), "EventTime").alias("job")).first()["job"]
        if latest is None or latest[LOAD] != load_id:
            return self.run_load(source, load_id)
        completed = events.where((F.col("JobID") == latest["JobID"]) & (F.col("TaskStatus") == COMPLETED))
        done = {r[0] for r in completed.select("TaskName").distinct().collect()}  # six at most
        left = [kind for kind in TASKS if task_name(kind, self.source_type, self.spec.name) not in done]
        if not left:
            return self.run_load(source, load_id)
        return self.run_load(source, load_id, latest["JobID"], start_at=left[0])

    def run_all(self, source: DataFrame, loads: Sequence[int] | None = None, refresh_audit: bool = True) -> list[tuple[int, str | None, str | None]]:
        """Run every load of ``source`` in ascending ``load_id``.

        A load that stages a key twice is recorded as failed, leaves silver
        unchanged, and the next load still runs. Any other failure is raised:
        later loads must not overtake one that has to be retried. Returns
        ``(load_id, job_id, error)`` per load.

        Several loads run together. If that fails they are run again one by one, so that
        those before the faulty one still reach silver. Full extracts of tables without key columns always run one by one.
        """
        if loads is None:
            loads = source_loads(source)
        results = []
        if len(loads) > 1 and not (self.full_extracts and self.keyless):
            try:
                results, loads = self.run_together(source, loads), []
            except Exception as err:
                warnings.warn(f"{self.spec.name}: loads are run one by one, as together they failed: {err}", stacklevel=2)
        for load_id in loads:
            job_id = self.new_job_id()
            try:
                self.run_load(source, load_id, job_id)
                results.append((load_id, job_id, None))
            except DuplicateSourceKeyError as err:
                results.append((load_id, job_id, f"{type(err).__name__}: {err}"))
        if refresh_audit:
            refresh_audit_tables(self.zones)
        return results

    def silver(self) -> DataFrame:
        return self.current.rows()

    def staged_history(self) -> DataFrame:
        """Every load's staged rows (kept when ``keep_stage_history`` is set)."""
        return self.zones.read(STAGE_HISTORY, self.place, self.stage_schema)

    def errors(self) -> DataFrame:
        return self.zones.read(ERROR, self.place, self.error_schema)


def source_loads(source: DataFrame) -> list[int]:
    """Distinct load ids of a source, ascending (one small aggregate)."""
    return [r[0] for r in source.select(LOAD).distinct().orderBy(LOAD).collect()]


def run_tables(pipelines: dict[str, tuple[TablePipeline, DataFrame]], parallelism: int = 4) -> dict[str, object]:
    """Run several tables' loads concurrently (one Spark job stream per table).

    One table's failure is reported and does not stop the others.
    """
    def run(item):
        name, (pipe, source) = item
        try:
            return name, pipe.run_all(source, refresh_audit=False)
        except Exception as err:
            return name, err

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(pool.map(run, pipelines.items()))

