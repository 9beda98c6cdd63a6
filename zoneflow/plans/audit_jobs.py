"""Audit jobs over the appended task events of past loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators.audit import COMPLETED, FAILED, STARTED, task_states
from zoneflow.operators.audit import job_audit as fold_jobs
from zoneflow.operators.audit import task_audit as fold_tasks
from zoneflow.operators.merge import merge_insert_only as insert_new
from zoneflow.operators.merge import merge_update_columns as update_matched
from zoneflow.sources.catalog import TASK_EVENTS, SourceCatalog

LANDED_TABLES = (
    "invoice_line_landing",
    "stock_item_landing",
    "supplier_landing",
    "stock_level_landing",
    "delivery_log_landing",
    "color_landing",
)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return SourceCatalog(spark, root).table(TASK_EVENTS)


def task_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per task from its start and end events."""
    return fold_tasks(_events(spark, root))


def job_audit(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per job with totals and status from its tasks."""
    return fold_jobs(_events(spark, root))


def task_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every task of each table's most recent load."""
    tasks = task_states(_events(spark, root))
    latest = tasks.groupBy("SourceTableName").agg(F.max("load_id").alias("load_id"))
    return tasks.where("started").join(latest, ["SourceTableName", "load_id"]).select(
        "SourceTableName", "load_id", "TaskID", "TaskName", "TaskStatus"
    )


def stuck_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Tasks that started and never recorded completion or failure."""
    tasks = task_states(_events(spark, root))
    return tasks.where(F.col("started") & ~F.col("ended")).select(
        "JobID", "TaskID", "TaskName", "SourceTableName", "load_id", "TaskStartTime"
    )


def task_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and task kind: completed, failed and open tasks and closed-task durations."""
    tasks = task_states(_events(spark, root))
    closed = F.col("TaskStatus").isin(COMPLETED, FAILED)
    seconds = (F.unix_micros("TaskEndTime") - F.unix_micros("TaskStartTime")) / F.lit(1_000_000.0)
    return tasks.groupBy("SourceTableName", "task_kind").agg(
        F.count_if(F.col("TaskStatus") == COMPLETED).alias("completed"),
        F.count_if(F.col("TaskStatus") == FAILED).alias("failed"),
        F.count_if(F.col("TaskStatus") == STARTED).alias("open"),
        F.avg(F.when(closed, seconds)).alias("mean_seconds"),
        F.max(F.when(closed, seconds)).alias("max_seconds"),
    )


def failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failures per table and exact error message, with first and last occurrence."""
    failed = _events(spark, root).where(F.col("TaskStatus") == FAILED).dropDuplicates()
    return failed.groupBy("SourceTableName", "ErrorMessage").agg(
        F.count_distinct("TaskID").alias("failures"),
        F.min("EventTime").alias("first_failure"),
        F.max("EventTime").alias("last_failure"),
    )


def load_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per table: the latest load that reached silver and how many later loads have not."""
    tasks = task_states(_events(spark, root))
    silver_done = F.col("task_kind") == "loadsilvertable"
    done = F.when(silver_done & (F.col("TaskStatus") == COMPLETED), F.struct(F.col("load_id").alias("l"), F.col("TaskEndTime").alias("t")))
    per_load = tasks.groupBy("SourceTableName", "load_id").agg(F.max(done).alias("__done"))
    per_table = per_load.groupBy("SourceTableName").agg(F.max("__done").alias("__last"))
    joined = per_load.join(per_table, "SourceTableName")
    behind = F.col("__done").isNull() & (F.col("__last").isNull() | (F.col("load_id") > F.col("__last.l")))
    return joined.groupBy("SourceTableName").agg(
        F.first("__last.l").alias("last_good_load"),
        F.first("__last.t").alias("last_good_end"),
        F.count_distinct(F.when(behind, F.col("load_id"))).alias("loads_behind"),
    )


def audit_ingest_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows audited by each completed ingest task against the rows actually landed."""
    cat = SourceCatalog(spark, root)
    tasks = task_states(cat.table(TASK_EVENTS)).where(
        F.col("TaskName").startswith("etl_ingest_") & (F.col("TaskStatus") == COMPLETED)
    )
    landed = None
    for t in LANDED_TABLES:
        counts = cat.table(t).groupBy("load_id").agg(F.count(F.lit(1)).alias("landed")).select(
            F.lit(t).alias("SourceTableName"), "load_id", "landed"
        )
        landed = counts if landed is None else landed.unionByName(counts)
    known = F.col("SourceTableName").isin(*LANDED_TABLES)
    out = tasks.join(landed, ["SourceTableName", "load_id"], "left").select(
        "SourceTableName",
        "load_id",
        "TaskID",
        F.col("RowsIngested").alias("reported"),
        F.when(known, F.coalesce(F.col("landed"), F.lit(0))).cast("long").alias("landed"),
    )
    return out.withColumn("difference", F.col("reported") - F.col("landed"))


def merge_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Start events of unseen task ids inserted into the earlier loads' start events."""
    events = _events(spark, root)
    starts = events.where(F.col("TaskStatus") == STARTED).dropDuplicates()
    last = events.agg(F.max("load_id")).scalar()
    target = starts.where(F.col("load_id") < last)
    return insert_new(target, starts, ["TaskID"])


def merge_update_columns(spark: SparkSession, root: str) -> DataFrame:
    """Task records from start events, with end events' outcome columns applied."""
    events = _events(spark, root).dropDuplicates()
    starts = events.where(F.col("TaskStatus") == STARTED).select(
        "TaskID",
        "TaskName",
        F.col("EventTime").alias("TaskStartTime"),
        F.col("EventTime").alias("TaskEndTime"),
        "TaskStatus",
        "RowsIngested",
        "RowsRejected",
        "RowsUpserted",
        "ErrorMessage",
    )
    target = starts.dropDuplicates(["TaskID"])
    ends = events.where(F.col("TaskStatus").isin(COMPLETED, FAILED)).select(
        "TaskID",
        F.col("EventTime").alias("TaskEndTime"),
        "TaskStatus",
        "RowsIngested",
        "RowsRejected",
        "RowsUpserted",
        "ErrorMessage",
    )
    return update_matched(
        target, ends, ["TaskID"], ["TaskEndTime", "TaskStatus", "RowsIngested", "RowsRejected", "RowsUpserted", "ErrorMessage"]
    )


# DuckDB reference SQL over the events table, used by the tests.
TASK_FOLD_CTE = """
WITH ev AS (SELECT DISTINCT * FROM task_audit_events),
starts AS (
  SELECT TaskID, min(JobID) AS JobID, min(TaskName) AS TaskName, min(SourceTableName) AS SourceTableName,
         min(SourceSystemName) AS SourceSystemName, min(load_id) AS load_id,
         min(CASE WHEN TaskStatus = 'Task Started' THEN EventTime END) AS TaskStartTime
  FROM ev GROUP BY TaskID
),
ends AS (
  SELECT * FROM (
    SELECT TaskID, EventTime, TaskStatus, RowsIngested, RowsRejected, RowsUpserted, ErrorMessage,
           row_number() OVER (PARTITION BY TaskID ORDER BY EventTime DESC, TaskStatus DESC, RowsIngested DESC,
                              RowsRejected DESC, RowsUpserted DESC, ErrorMessage DESC) AS rn
    FROM ev WHERE TaskStatus IN ('Task Completed', 'Task Failed')
  ) WHERE rn = 1
),
tasks AS (
  SELECT s.JobID, s.TaskName, s.TaskID, s.TaskStartTime,
         coalesce(e.EventTime, s.TaskStartTime) AS TaskEndTime,
         coalesce(e.RowsIngested, 0) AS RowsIngested, coalesce(e.RowsRejected, 0) AS RowsRejected,
         coalesce(e.RowsUpserted, 0) AS RowsUpserted,
         coalesce(e.TaskStatus, 'Task Started') AS TaskStatus, coalesce(e.ErrorMessage, 'NA') AS ErrorMessage,
         s.SourceSystemName, s.SourceTableName, s.load_id,
         regexp_extract(s.TaskName, '^etl_([^_]*)_', 1) AS task_kind,
         s.TaskStartTime IS NOT NULL AS started, e.TaskID IS NOT NULL AS ended
  FROM starts s LEFT JOIN ends e USING (TaskID)
)
"""

TASK_AUDIT_SQL = TASK_FOLD_CTE + """
SELECT JobID, TaskName, TaskID, TaskStartTime, TaskEndTime, RowsIngested, RowsRejected, RowsUpserted,
       TaskStatus, ErrorMessage
FROM tasks
"""

JOB_AUDIT_SQL = TASK_FOLD_CTE + """
, failed AS (
  SELECT JobID, ErrorMessage FROM (
    SELECT JobID, ErrorMessage, row_number() OVER (PARTITION BY JobID ORDER BY TaskEndTime, ErrorMessage) AS rn
    FROM tasks WHERE TaskStatus = 'Task Failed'
  ) WHERE rn = 1
)
SELECT t.JobID,
       'daily_etl_job' || min(SourceSystemName) || '_' || min(SourceTableName) AS JobName,
       min(SourceSystemName) AS SourceSystemName, min(SourceTableName) AS SourceTableName,
       CAST(sum(CASE WHEN task_kind = 'ingest' THEN RowsIngested ELSE 0 END) AS BIGINT) AS RowsIngested,
       CAST(sum(CASE WHEN task_kind IN ('removeduplicate', 'dataqcheck') THEN RowsRejected ELSE 0 END) AS BIGINT) AS RowsRejected,
       CAST(sum(CASE WHEN task_kind = 'loadsilvertable' THEN RowsUpserted ELSE 0 END) AS BIGINT) AS RowsUpserted,
       min(TaskStartTime) AS JobStartTime, max(TaskEndTime) AS JobEndTime,
       CASE WHEN max(f.ErrorMessage) IS NOT NULL THEN 'Job Failed'
            WHEN count(DISTINCT CASE WHEN TaskStatus = 'Task Completed' AND task_kind IN
                 ('ingest', 'removeduplicate', 'schemaenforcement', 'dataqcheck', 'stagecleanseddata', 'loadsilvertable')
                 THEN task_kind END) = 6 THEN 'Job Completed'
            ELSE 'Job Started' END AS JobStatus,
       coalesce(max(f.ErrorMessage), 'NA') AS ErrorMessage
FROM tasks t LEFT JOIN failed f USING (JobID)
GROUP BY t.JobID
"""

STUCK_TASKS_SQL = TASK_FOLD_CTE + """
SELECT JobID, TaskID, TaskName, SourceTableName, load_id, TaskStartTime FROM tasks WHERE started AND NOT ended
"""

TASK_STATUS_LOOKUP_SQL = TASK_FOLD_CTE + """
, latest AS (SELECT SourceTableName, max(load_id) AS load_id FROM tasks GROUP BY SourceTableName)
SELECT t.SourceTableName, t.load_id, t.TaskID, t.TaskName, t.TaskStatus
FROM tasks t JOIN latest l ON t.SourceTableName = l.SourceTableName AND t.load_id = l.load_id
WHERE t.started
"""

TASK_DURATION_PROFILE_SQL = TASK_FOLD_CTE + """
SELECT SourceTableName, task_kind,
       CAST(count(*) FILTER (WHERE TaskStatus = 'Task Completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE TaskStatus = 'Task Failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE TaskStatus = 'Task Started') AS BIGINT) AS open,
       avg((epoch_us(TaskEndTime) - epoch_us(TaskStartTime)) / 1e6) FILTER (WHERE TaskStatus <> 'Task Started') AS mean_seconds,
       max((epoch_us(TaskEndTime) - epoch_us(TaskStartTime)) / 1e6) FILTER (WHERE TaskStatus <> 'Task Started') AS max_seconds
FROM tasks GROUP BY SourceTableName, task_kind
"""

FAILURE_SUMMARY_SQL = """
SELECT SourceTableName, ErrorMessage, CAST(count(DISTINCT TaskID) AS BIGINT) AS failures,
       min(EventTime) AS first_failure, max(EventTime) AS last_failure
FROM (SELECT DISTINCT * FROM task_audit_events WHERE TaskStatus = 'Task Failed')
GROUP BY SourceTableName, ErrorMessage
"""

LOAD_FRESHNESS_SQL = TASK_FOLD_CTE + """
, good AS (
  SELECT SourceTableName, load_id, max(TaskEndTime) AS end_time FROM tasks
  WHERE task_kind = 'loadsilvertable' AND TaskStatus = 'Task Completed' GROUP BY SourceTableName, load_id
),
last AS (
  SELECT SourceTableName, max(load_id) AS last_good_load FROM good GROUP BY SourceTableName
),
loads AS (SELECT DISTINCT SourceTableName, load_id FROM tasks)
SELECT l.SourceTableName, last.last_good_load, g.end_time AS last_good_end,
       CAST(count(DISTINCT l.load_id) FILTER (
         WHERE (last.last_good_load IS NULL OR l.load_id > last.last_good_load)
           AND NOT EXISTS (SELECT 1 FROM good g2 WHERE g2.SourceTableName = l.SourceTableName AND g2.load_id = l.load_id)
       ) AS BIGINT) AS loads_behind
FROM loads l
LEFT JOIN last ON last.SourceTableName = l.SourceTableName
LEFT JOIN good g ON g.SourceTableName = l.SourceTableName AND g.load_id = last.last_good_load
GROUP BY l.SourceTableName, last.last_good_load, g.end_time
"""

START_EVENTS_MERGED_SQL = """
WITH s AS (SELECT DISTINCT * FROM task_audit_events WHERE TaskStatus = 'Task Started'),
     t AS (SELECT * FROM s WHERE load_id < (SELECT max(load_id) FROM task_audit_events))
SELECT * FROM t
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.TaskID = s.TaskID)
"""

END_EVENTS_APPLIED_SQL = """
WITH ev AS (SELECT DISTINCT * FROM task_audit_events),
     t AS (SELECT TaskID, TaskName, EventTime AS TaskStartTime, EventTime AS TaskEndTime, TaskStatus,
                  RowsIngested, RowsRejected, RowsUpserted, ErrorMessage
           FROM ev WHERE TaskStatus = 'Task Started'),
     s AS (SELECT * FROM ev WHERE TaskStatus IN ('Task Completed', 'Task Failed'))
SELECT t.TaskID, t.TaskName, t.TaskStartTime,
       CASE WHEN s.TaskID IS NULL THEN t.TaskEndTime ELSE s.EventTime END AS TaskEndTime,
       CASE WHEN s.TaskID IS NULL THEN t.TaskStatus ELSE s.TaskStatus END AS TaskStatus,
       CASE WHEN s.TaskID IS NULL THEN t.RowsIngested ELSE s.RowsIngested END AS RowsIngested,
       CASE WHEN s.TaskID IS NULL THEN t.RowsRejected ELSE s.RowsRejected END AS RowsRejected,
       CASE WHEN s.TaskID IS NULL THEN t.RowsUpserted ELSE s.RowsUpserted END AS RowsUpserted,
       CASE WHEN s.TaskID IS NULL THEN t.ErrorMessage ELSE s.ErrorMessage END AS ErrorMessage
FROM t LEFT JOIN s USING (TaskID)
"""

INGEST_COUNT_CHECK_SQL = TASK_FOLD_CTE + """
, landed AS (
  SELECT 'invoice_line_landing' AS SourceTableName, load_id, count(*) AS n FROM invoice_line_landing GROUP BY load_id
  UNION ALL SELECT 'stock_item_landing', load_id, count(*) FROM stock_item_landing GROUP BY load_id
  UNION ALL SELECT 'supplier_landing', load_id, count(*) FROM supplier_landing GROUP BY load_id
  UNION ALL SELECT 'stock_level_landing', load_id, count(*) FROM stock_level_landing GROUP BY load_id
  UNION ALL SELECT 'delivery_log_landing', load_id, count(*) FROM delivery_log_landing GROUP BY load_id
  UNION ALL SELECT 'color_landing', load_id, count(*) FROM color_landing GROUP BY load_id
)
SELECT t.SourceTableName, t.load_id, t.TaskID, t.RowsIngested AS reported,
       CASE WHEN t.SourceTableName IN ('invoice_line_landing', 'stock_item_landing', 'supplier_landing',
                                       'stock_level_landing', 'delivery_log_landing', 'color_landing')
            THEN CAST(coalesce(l.n, 0) AS BIGINT) END AS landed,
       t.RowsIngested - CASE WHEN t.SourceTableName IN ('invoice_line_landing', 'stock_item_landing', 'supplier_landing',
                                       'stock_level_landing', 'delivery_log_landing', 'color_landing')
            THEN CAST(coalesce(l.n, 0) AS BIGINT) END AS difference
FROM tasks t LEFT JOIN landed l ON l.SourceTableName = t.SourceTableName AND l.load_id = t.load_id
WHERE starts_with(t.TaskName, 'etl_ingest_') AND t.TaskStatus = 'Task Completed'
"""
