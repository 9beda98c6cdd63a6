"""The task and job audit tables, kept current from new events.

A refresh folds the events of the days since the last one, together with what the
jobs in them wrote before, and replaces these jobs' rows only. Both tables lie in ranges of
the job's id, so a refresh takes as long after years of runs as after a week.

The day before the last refresh is read again, as an event may have been on its way. Folding
an event twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.operators.audit import JOB_AUDIT_SCHEMA, TASK_AUDIT_SCHEMA, job_audit, task_audit
from zoneflow.operators.dictionary import ColumnSpec, TableSpec
from zoneflow.plans.silver import Silver, having_keys
from zoneflow.sources.auditlog import AUDIT_ZONE, JOB_AUDIT_TABLE, TASK_AUDIT_TABLE, event_days, read_events
from zoneflow.sources.zones import Zones

RANGE_BYTES = 2**25
BY_JOB = (ColumnSpec("JobID", 1, "nvarchar", "string", True),)


def _table(zones: Zones, name: str, schema: T.StructType) -> Silver:
    return Silver(zones.published(AUDIT_ZONE, name), TableSpec(name, BY_JOB), schema, RANGE_BYTES)


def _before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=1)


def refresh_audit_tables(zones: Zones) -> None:
    """Bring the rows of every job with new events up to date; the first refresh folds all events."""
    tasks, jobs = _table(zones, TASK_AUDIT_TABLE, TASK_AUDIT_SCHEMA), _table(zones, JOB_AUDIT_TABLE, JOB_AUDIT_SCHEMA)
    folded = [max(table.loads()[0], default=None) for table in (tasks, jobs)]
    since = touched = None
    if None not in folded:
        since = _before(dt.date.fromordinal(min(folded)))
        touched = read_events(zones, since).select("JobID").distinct().checkpoint()
        # a job that was stopped and resumed later has events on older days as well
        began = jobs.rows(touched).agg(F.min(F.unix_timestamp("JobStartTime"))).first()[0]
        if began is not None:
            since = min(since, _before(dt.datetime.fromtimestamp(began, dt.timezone.utc).date()))
    days = event_days(zones)
    events = read_events(zones, since)
    if touched is not None:
        events = having_keys(events, touched)
    for table, fold in ((tasks, task_audit), (jobs, job_audit)):
        table.replace(touched, fold(events), [d.toordinal() for d in days[-1:]], [])
