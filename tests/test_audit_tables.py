"""Audit tables follow new events without folding old ones again."""

import datetime as dt

import pytest

from zoneflow.operators.audit import JOB_AUDIT_SCHEMA, TASK_AUDIT_SCHEMA, TASK_KINDS, job_audit, task_audit
from zoneflow.plans import audit_tables
from zoneflow.plans.audit_tables import refresh_audit_tables
from zoneflow.sources.auditlog import AUDIT_ZONE, JOB_AUDIT_TABLE, TASK_AUDIT_TABLE, AuditLog, event_days, read_events
from zoneflow.sources.zones import Zones, scratch_folder


class Clock:
    """A clock that moves on by a second whenever it is read."""

    def __init__(self):
        self.now = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)

    def __call__(self):
        self.now += dt.timedelta(seconds=1)
        return self.now


def run(log, job, load, kinds=TASK_KINDS[:2]):
    for kind in kinds:
        with log.task(job, kind, load) as task:
            task.done("RowsIngested" if kind == "ingest" else "RowsUpserted", load)
    log.flush()


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def assert_current(zones):
    events = read_events(zones)
    assert bag(zones.read(AUDIT_ZONE, TASK_AUDIT_TABLE, TASK_AUDIT_SCHEMA)) == bag(task_audit(events))
    assert bag(zones.read(AUDIT_ZONE, JOB_AUDIT_TABLE, JOB_AUDIT_SCHEMA)) == bag(job_audit(events))


def test_refresh_reads_the_days_of_jobs_with_new_events(spark, monkeypatch):
    zones, clock = Zones(spark, scratch_folder(spark, "audit")), Clock()
    refresh_audit_tables(zones)
    assert_current(zones)
    log = AuditLog(zones, "shop", "mssql", "items", clock=clock)
    run(log, "stopped", 1, TASK_KINDS[:1])
    read = []
    monkeypatch.setattr(audit_tables, "read_events", lambda zones, since=None: read.append(since) or read_events(zones, since))
    for load in range(2, 5):
        clock.now += dt.timedelta(days=2)
        run(log, f"job {load}", load)
        refresh_audit_tables(zones)
        assert_current(zones)
    days = event_days(zones)
    assert len(days) == 4 and min(read[-2:]) == days[-2] - dt.timedelta(days=1)
    run(log, "stopped", 1, TASK_KINDS[1:2])  # goes on days later
    refresh_audit_tables(zones)
    assert read[-1] < days[0]
    assert_current(zones)


def test_refresh_rewrites_only_ranges_of_changed_jobs(spark, monkeypatch):
    zones, clock = Zones(spark, scratch_folder(spark, "audit")), Clock()
    log = AuditLog(zones, "shop", "mssql", "items", clock=clock)
    for load in range(12):
        run(log, f"job {load}", load, TASK_KINDS[:1])
    refresh_audit_tables(zones)
    with monkeypatch.context() as small:  # the table has outgrown its one range
        small.setattr(audit_tables, "RANGE_BYTES", 500)
        refresh_audit_tables(zones)
    clock.now += dt.timedelta(days=3)
    refresh_audit_tables(zones)  # the last day's jobs once more
    run(log, "job 12", 12, TASK_KINDS[:1])
    clock.now += dt.timedelta(days=3)
    refresh_audit_tables(zones)
    run(log, "job 13", 13, TASK_KINDS[:1])
    table = zones.published(AUDIT_ZONE, TASK_AUDIT_TABLE)
    before = table.current()
    refresh_audit_tables(zones)
    after = table.current()
    assert_current(zones)
    changed = [name for name, part in after.parts.items() if before.parts.get(name) != part]
    assert len(after.parts) > 2 and len(changed) == 2  # job 13's and, from the day of the last refresh, job 12's


def test_refresh_that_stopped_between_the_tables_is_made_up_for(spark, monkeypatch):
    zones, clock = Zones(spark, scratch_folder(spark, "audit")), Clock()
    log = AuditLog(zones, "shop", "mssql", "items", clock=clock)
    run(log, "a", 1)
    refresh_audit_tables(zones)
    clock.now += dt.timedelta(days=5)
    run(log, "b", 2)
    with monkeypatch.context() as broken:
        broken.setattr(audit_tables, "job_audit", lambda events: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_audit_tables(zones)
    clock.now += dt.timedelta(days=5)
    run(log, "c", 3)
    refresh_audit_tables(zones)
    assert_current(zones)
