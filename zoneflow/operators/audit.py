"""Audit trail: append-only task events folded into task and job audit rows.

Every task appends a ``Task Started`` event when it begins and at most one
``Task Completed`` (with its one counter set) or ``Task Failed`` (with the
error text) when it ends. Events are never updated in place, so concurrent
writers and retried appends are harmless: identical events count once, and the
current state of every task is a ``groupBy`` over its events, whatever their
row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STARTED = "Task Started"
COMPLETED = "Task Completed"
FAILED = "Task Failed"
JOB_STARTED = "Job Started"
JOB_COMPLETED = "Job Completed"
JOB_FAILED = "Job Failed"
NO_ERROR = "NA"

# The six tasks of one table load, in order.
TASK_KINDS = ("ingest", "removeduplicate", "schemaenforcement", "dataqcheck", "stagecleanseddata", "loadsilvertable")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("JobID", T.StringType()),
        T.StructField("TaskID", T.StringType()),
        T.StructField("TaskName", T.StringType()),
        T.StructField("SourceSystemName", T.StringType()),
        T.StructField("SourceTableName", T.StringType()),
        T.StructField("EventTime", T.TimestampType()),
        T.StructField("TaskStatus", T.StringType()),
        T.StructField("RowsIngested", T.LongType()),
        T.StructField("RowsRejected", T.LongType()),
        T.StructField("RowsUpserted", T.LongType()),
        T.StructField("ErrorMessage", T.StringType()),
        T.StructField("load_id", T.LongType()),
    ]
)

TASK_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("JobID", T.StringType()),
        T.StructField("TaskName", T.StringType()),
        T.StructField("TaskID", T.StringType()),
        T.StructField("TaskStartTime", T.TimestampType()),
        T.StructField("TaskEndTime", T.TimestampType()),
        T.StructField("RowsIngested", T.LongType()),
        T.StructField("RowsRejected", T.LongType()),
        T.StructField("RowsUpserted", T.LongType()),
        T.StructField("TaskStatus", T.StringType()),
        T.StructField("ErrorMessage", T.StringType()),
    ]
)

JOB_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("JobID", T.StringType()),
        T.StructField("JobName", T.StringType()),
        T.StructField("SourceSystemName", T.StringType()),
        T.StructField("SourceTableName", T.StringType()),
        T.StructField("RowsIngested", T.LongType()),
        T.StructField("RowsRejected", T.LongType()),
        T.StructField("RowsUpserted", T.LongType()),
        T.StructField("JobStartTime", T.TimestampType()),
        T.StructField("JobEndTime", T.TimestampType()),
        T.StructField("JobStatus", T.StringType()),
        T.StructField("ErrorMessage", T.StringType()),
    ]
)


def task_name(kind: str, source_type: str, table: str) -> str:
    return f"etl_{kind}_{source_type}_{table}"


def job_name(source_system: str, table: str) -> str:
    return f"daily_etl_job{source_system}_{table}"


def task_kind(name: Column) -> Column:
    """The part of a task name between ``etl_`` and the next ``_``."""
    return F.regexp_extract(name, r"^etl_([^_]*)_", 1)


def _is_end(status: Column) -> Column:
    return status.isin(COMPLETED, FAILED)


def task_states(events: DataFrame) -> DataFrame:
    """One row per task: the task audit columns plus its table, system, load
    and kind, and ``started``/``ended`` flags."""
    ev = events.dropDuplicates()
    end = F.when(_is_end(F.col("TaskStatus")), F.struct(
        F.col("EventTime").alias("t"),
        F.col("TaskStatus").alias("s"),
        F.col("RowsIngested").alias("ri"),
        F.col("RowsRejected").alias("rr"),
        F.col("RowsUpserted").alias("ru"),
        F.col("ErrorMessage").alias("e"),
    ))
    folded = ev.groupBy("TaskID").agg(
        F.min("JobID").alias("JobID"),
        F.min("TaskName").alias("TaskName"),
        F.min("SourceSystemName").alias("SourceSystemName"),
        F.min("SourceTableName").alias("SourceTableName"),
        F.min("load_id").alias("load_id"),
        F.min(F.when(F.col("TaskStatus") == STARTED, F.col("EventTime"))).alias("TaskStartTime"),
        F.max(end).alias("__end"),
    )
    ended = F.col("__end").isNotNull()
    return folded.select(
        "JobID",
        "TaskName",
        "TaskID",
        "TaskStartTime",
        F.when(ended, F.col("__end.t")).otherwise(F.col("TaskStartTime")).alias("TaskEndTime"),
        F.when(ended, F.col("__end.ri")).otherwise(F.lit(0)).cast("long").alias("RowsIngested"),
        F.when(ended, F.col("__end.rr")).otherwise(F.lit(0)).cast("long").alias("RowsRejected"),
        F.when(ended, F.col("__end.ru")).otherwise(F.lit(0)).cast("long").alias("RowsUpserted"),
        F.when(ended, F.col("__end.s")).otherwise(F.lit(STARTED)).alias("TaskStatus"),
        F.when(ended, F.col("__end.e")).otherwise(F.lit(NO_ERROR)).alias("ErrorMessage"),
        "SourceSystemName",
        "SourceTableName",
        "load_id",
        task_kind(F.col("TaskName")).alias("task_kind"),
        F.col("TaskStartTime").isNotNull().alias("started"),
        ended.alias("ended"),
    )


def task_audit(events: DataFrame) -> DataFrame:
    """One audit row per task folded from its events."""
    return task_states(events).select(*TASK_AUDIT_SCHEMA.fieldNames())


def job_audit(events: DataFrame) -> DataFrame:
    """One audit row per job with totals and status derived from its tasks.

    Rows ingested come from the ingest task, rows rejected from the
    deduplication and quality tasks, rows upserted from the silver task alone.
    """
    t = task_states(events)
    kind = F.col("task_kind")
    status = F.col("TaskStatus")
    failed = F.when(status == FAILED, F.struct(F.col("TaskEndTime").alias("t"), F.col("ErrorMessage").alias("e")))
    agg = t.groupBy("JobID").agg(
        F.min("SourceSystemName").alias("SourceSystemName"),
        F.min("SourceTableName").alias("SourceTableName"),
        F.sum(F.when(kind == "ingest", F.col("RowsIngested")).otherwise(0)).alias("RowsIngested"),
        F.sum(F.when(kind.isin("removeduplicate", "dataqcheck"), F.col("RowsRejected")).otherwise(0)).alias("RowsRejected"),
        F.sum(F.when(kind == "loadsilvertable", F.col("RowsUpserted")).otherwise(0)).alias("RowsUpserted"),
        F.min("TaskStartTime").alias("JobStartTime"),
        F.max("TaskEndTime").alias("JobEndTime"),
        F.min(failed).alias("__failed"),
        F.count_distinct(F.when((status == COMPLETED) & kind.isin(*TASK_KINDS), kind)).alias("__completed_kinds"),
    )
    return agg.select(
        "JobID",
        F.concat(F.lit("daily_etl_job"), F.col("SourceSystemName"), F.lit("_"), F.col("SourceTableName")).alias("JobName"),
        "SourceSystemName",
        "SourceTableName",
        F.col("RowsIngested").cast("long").alias("RowsIngested"),
        F.col("RowsRejected").cast("long").alias("RowsRejected"),
        F.col("RowsUpserted").cast("long").alias("RowsUpserted"),
        "JobStartTime",
        "JobEndTime",
        F.when(F.col("__failed").isNotNull(), F.lit(JOB_FAILED))
        .when(F.col("__completed_kinds") == len(TASK_KINDS), F.lit(JOB_COMPLETED))
        .otherwise(F.lit(JOB_STARTED))
        .alias("JobStatus"),
        F.coalesce(F.col("__failed.e"), F.lit(NO_ERROR)).alias("ErrorMessage"),
    )
