"""The append-only task audit log of pipeline runs.

Each task appends a start event and, when it ends, one completion event (with
its row counter) or one failure event (with the error text). Events are kept by the
day of their writing and never updated in place. The task and job audit tables are
folds of them (:mod:`zoneflow.plans.audit_tables`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from zoneflow.operators.audit import (
    COMPLETED,
    EVENT_SCHEMA,
    FAILED,
    JOB_AUDIT_SCHEMA,
    NO_ERROR,
    STARTED,
    TASK_AUDIT_SCHEMA,
    task_name,
)
from zoneflow.sources.zones import Zones

AUDIT_ZONE = "auditlog"
EVENTS_TABLE = "task_events"
TASK_AUDIT_TABLE = "task_audit"
JOB_AUDIT_TABLE = "job_audit"
DAY = "day="

COUNTERS = ("RowsIngested", "RowsRejected", "RowsUpserted")

_ARROW_TYPES = {"string": pa.string(), "timestamp": pa.timestamp("us", "UTC"), "bigint": pa.int64()}
_ARROW_EVENTS = pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in EVENT_SCHEMA])


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def create_audit_tables(zones: Zones) -> tuple[bool, bool]:
    """Create the empty task and job audit tables when absent; never replace
    an existing one. Returns which tables were created."""
    spark = zones.spark
    task = zones.create_if_absent(spark.createDataFrame([], TASK_AUDIT_SCHEMA), AUDIT_ZONE, TASK_AUDIT_TABLE)
    job = zones.create_if_absent(spark.createDataFrame([], JOB_AUDIT_SCHEMA), AUDIT_ZONE, JOB_AUDIT_TABLE)
    return task, job


@dataclass
class TaskHandle:
    counter: str | None = None
    rows: int = 0

    def done(self, counter: str, rows: int) -> None:
        if counter not in COUNTERS:
            raise ValueError(f"unknown counter {counter}")
        self.counter, self.rows = counter, int(rows)


@dataclass
class LoadCounts:
    counter: str | None = None
    rows: dict[int, int] = field(default_factory=dict)

    def done(self, counter: str, rows: dict[int, int]) -> None:
        if counter not in COUNTERS:
            raise ValueError(f"unknown counter {counter}")
        self.counter, self.rows = counter, rows


@dataclass
class AuditLog:
    """Writes task events for one table of one source system."""

    zones: Zones
    source_system: str
    source_type: str
    table: str
    clock: Callable[[], dt.datetime] = field(default=utc_now)
    new_id: Callable[[], str] = field(default=lambda: str(uuid.uuid4()))
    _pending: list = field(default_factory=list, repr=False)

    def flush(self) -> None:
        """Write buffered completion events."""
        if self._pending:
            rows, self._pending = self._pending, []
            self._append(rows)

    def _append(self, rows: list[tuple]) -> None:
        # one folder per system and table, so that tables loaded concurrently never share an output folder
        names = EVENT_SCHEMA.fieldNames()
        # as an Arrow table, events need no Python worker, which would take longer than the write
        events = pa.Table.from_pylist([dict(zip(names, row, strict=True)) for row in rows], _ARROW_EVENTS)
        df = self.zones.spark.createDataFrame(events, EVENT_SCHEMA)
        day = max(row[names.index("EventTime")] for row in rows).date()
        source = f"{self.source_type}.{self.source_system}.{self.table}"
        df.coalesce(1).write.mode("append").parquet(f"{self.zones.path(AUDIT_ZONE, EVENTS_TABLE)}/{DAY}{day}/source={source}")

    def _event(self, job_id, task_id, kind, status, counts, error, load_id) -> tuple:
        return (
            job_id, task_id, task_name(kind, self.source_type, self.table), self.source_system, self.table,
            self.clock(), status, *counts, error, load_id,
        )

    @contextmanager
    def task(self, job_id: str, kind: str, load_id: int):
        """Audit one task: a start event now, then completion or failure.

        The body calls ``handle.done(counter, rows)``; an exception is
        recorded with its message and re-raised. The start event is written
        before the body runs; a completion event is buffered and written with
        the next start event or by :meth:`flush`, so each task boundary costs
        one append.
        """
        task_id = self.new_id()
        self._pending.append(self._event(job_id, task_id, kind, STARTED, (0, 0, 0), NO_ERROR, load_id))
        self.flush()
        handle = TaskHandle()
        try:
            yield handle
        except Exception as err:
            message = f"{type(err).__name__}: {err}"
            self._pending.append(self._event(job_id, task_id, kind, FAILED, (0, 0, 0), message, load_id))
            self.flush()
            raise
        counts = tuple(handle.rows if c == handle.counter else 0 for c in COUNTERS)
        self._pending.append(self._event(job_id, task_id, kind, COMPLETED, counts, NO_ERROR, load_id))

    @contextmanager
    def tasks(self, jobs: dict[int, str], kind: str):
        """Audit the same task of several loads that run together, ``jobs`` by load, as :meth:`task` does for one.

        The body calls ``counts.done(counter, rows)`` with the rows of each load; a load without any may be left out.
        """
        ids = {load: self.new_id() for load in jobs}
        none = (0,) * len(COUNTERS)
        self._pending += [self._event(job, ids[load], kind, STARTED, none, NO_ERROR, load) for load, job in jobs.items()]
        self.flush()
        counts = LoadCounts()
        try:
            yield counts
        except Exception as err:
            message = f"{type(err).__name__}: {err}"
            self._pending += [self._event(job, ids[load], kind, FAILED, none, message, load) for load, job in jobs.items()]
            self.flush()
            raise
        for load, job in jobs.items():
            rows = tuple(counts.rows.get(load, 0) if c == counts.counter else 0 for c in COUNTERS)
            self._pending.append(self._event(job, ids[load], kind, COMPLETED, rows, NO_ERROR, load))

    def events(self) -> DataFrame:
        self.flush()
        return self.zones.read(AUDIT_ZONE, EVENTS_TABLE, EVENT_SCHEMA)


def event_days(zones: Zones) -> list[dt.date]:
    """The days on which events were written, in order."""
    names = zones.folders(AUDIT_ZONE, EVENTS_TABLE)
    return sorted(dt.date.fromisoformat(n.removeprefix(DAY)) for n in names if n.startswith(DAY))


def read_events(zones: Zones, since: dt.date | None = None) -> DataFrame:
    """All events, or those written on a day or later; other days' files are not even listed."""
    if since is None:
        return zones.read(AUDIT_ZONE, EVENTS_TABLE, EVENT_SCHEMA)
    folders = [f"{zones.path(AUDIT_ZONE, EVENTS_TABLE)}/{DAY}{day}" for day in event_days(zones) if day >= since]
    if not folders:
        return zones.spark.createDataFrame([], EVENT_SCHEMA)
    reader = zones.spark.read.schema(EVENT_SCHEMA).option("basePath", zones.path(AUDIT_ZONE, EVENTS_TABLE))
    return reader.parquet(*folders).select(*EVENT_SCHEMA.fieldNames())
