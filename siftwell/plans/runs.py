"""Pipeline run reporting from per-stage attempt records: run metrics and KPIs,
the latest checkpoint per run, runs with their stages, failed-run history and
stage duration statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.operators.ordering import page
from siftwell.sources.tables import read_table


def seconds_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / 1e6


def final_attempts(stages: DataFrame) -> DataFrame:
    """Per (run, stage) the attempt with the highest number."""
    cols = [c for c in stages.columns if c not in ("run_id", "stage")]
    agg = stages.groupBy("run_id", "stage").agg(F.max_by(F.struct(*cols), F.col("attempt")).alias("_r"))
    return agg.select("run_id", "stage", "_r.*")


def run_metrics_frame(stages: DataFrame) -> DataFrame:
    fin = final_attempts(stages)
    per_final = fin.groupBy("run_id").agg(
        F.max(F.when(F.col("status") == "running", 1).otherwise(0)).alias("_running"),
        F.max(F.when(F.col("status") == "failed", 1).otherwise(0)).alias("_failed"),
        F.sum(F.when(F.col("status").isin("success", "warning"), 1).otherwise(0)).cast("int").alias("stages_done"),
        F.max(F.when(F.col("stage_order") == 1, F.col("records_in"))).alias("records_in"),
        F.max(F.when(F.col("stage") == "loading", F.col("records_out"))).alias("records_loaded"),
    )
    per_all = stages.groupBy("run_id").agg(
        F.first("dataset_type").alias("dataset_type"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("_end"),
        F.max(F.col("ended_at").isNull().cast("int")).alias("_open"),
    )
    j = per_all.join(per_final, "run_id")
    duration = F.when(F.col("_open") == 0, seconds_between("started_at", "_end"))
    j = j.withColumn("duration_s", duration)
    status = F.when(F.col("_running") == 1, "running").when(F.col("_failed") == 1, "failed").otherwise("completed")
    return j.select(
        "run_id", "dataset_type", status.alias("status"), "stages_done", "started_at", "duration_s",
        F.col("records_in").cast("bigint"), F.col("records_loaded").cast("bigint"),
        F.when(F.col("duration_s") > 0, F.round(F.col("records_in") / F.col("duration_s"), 2)).alias("rows_per_s"),
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_metrics_frame(read_table(spark, data_dir, "run_stages"))


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    m = run_metrics(spark, data_dir)
    return m.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum(F.when(F.col("status") == "completed", 1).otherwise(0)).cast("bigint").alias("completed"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("bigint").alias("failed"),
        F.sum(F.when(F.col("status") == "running", 1).otherwise(0)).cast("bigint").alias("running"),
        F.sum("records_in").cast("bigint").alias("records_processed"),
        F.round(F.avg("duration_s"), 2).alias("avg_duration_s"),
    ).select(
        "total_runs", "completed", "failed", "running",
        F.round(F.try_divide(100.0 * F.col("completed"), F.col("total_runs")), 2).alias("success_rate"),
        "records_processed", "avg_duration_s",
    )


def latest_stage_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stage attempt of each run (ties: higher stage_order, then attempt)."""
    st = read_table(spark, data_dir, "run_stages")
    order = F.struct("started_at", "stage_order", "attempt")
    agg = st.groupBy("run_id").agg(F.max_by(F.struct("stage", "stage_order", "attempt", "status", "started_at"), order).alias("_r"))
    return agg.select("run_id", "_r.stage", "_r.stage_order", "_r.attempt", "_r.status", "_r.started_at")


def run_with_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    st = read_table(spark, data_dir, "run_stages")
    item = F.struct("stage_order", "stage", "attempt", "status", "records_out")
    agg = st.groupBy("run_id").agg(F.first("dataset_type").alias("dataset_type"), F.collect_list(item).alias("_s"))
    ordered = F.array_sort(F.col("_s"), lambda a, b: F.when(a.stage_order != b.stage_order, F.when(a.stage_order < b.stage_order, -1).otherwise(1)).otherwise(
        F.when(a.attempt < b.attempt, -1).when(a.attempt > b.attempt, 1).otherwise(0)))
    return agg.select("run_id", "dataset_type", ordered.alias("stages"))


def failed_run_history(spark: SparkSession, data_dir: str, dataset_type: str = "orders", status: str = "failed", page_no: int = 1, size: int = 20) -> DataFrame:
    """One page of runs with the given dataset and status, newest first."""
    st = read_table(spark, data_dir, "run_stages")
    m = run_metrics_frame(st).where((F.col("dataset_type") == dataset_type) & (F.col("status") == status))
    fin = final_attempts(st).where(F.col("status") == "failed")
    failed = fin.groupBy("run_id").agg(F.max_by(F.struct("stage", "error_message"), F.col("stage_order")).alias("_f"))
    rows = m.join(failed, "run_id", "left").select(
        "run_id", "started_at", F.col("_f.stage").alias("failed_stage"), F.col("_f.error_message").alias("error_message")
    )
    total = m.agg(F.count(F.lit(1)).alias("total"))
    p = page(rows, [F.col("started_at").desc(), F.col("run_id").asc()], page_no, size)
    return p.crossJoin(total).select("position", "run_id", "started_at", "failed_stage", "error_message", "total")


def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    st = read_table(spark, data_dir, "run_stages").where(F.col("ended_at").isNotNull())
    st = st.withColumn("d", seconds_between("started_at", "ended_at"))
    return st.groupBy("dataset_type", "stage").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("bigint").alias("failures"),
        F.sum(F.when(F.col("attempt") > 1, 1).otherwise(0)).cast("bigint").alias("retries"),
        F.percentile("d", 0.5).alias("p50_s"),
        F.percentile("d", 0.95).alias("p95_s"),
        F.avg("d").alias("avg_s"),
    )


# DuckDB statement of what stage_duration_stats returns (tables registered as views).
STAGE_DURATION_STATS_SQL = """
SELECT dataset_type, stage,
       count(*) AS attempts,
       sum(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS failures,
       sum(CASE WHEN attempt > 1 THEN 1 ELSE 0 END) AS retries,
       quantile_cont(date_diff('microsecond', started_at, ended_at) / 1e6, 0.5) AS p50_s,
       quantile_cont(date_diff('microsecond', started_at, ended_at) / 1e6, 0.95) AS p95_s,
       avg(date_diff('microsecond', started_at, ended_at) / 1e6) AS avg_s
FROM run_stages
WHERE ended_at IS NOT NULL
GROUP BY dataset_type, stage
"""

# DuckDB statement of what latest_stage_per_run returns.
LATEST_STAGE_PER_RUN_SQL = """
SELECT run_id, stage, stage_order, attempt, status, started_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC, stage_order DESC, attempt DESC) AS rn
  FROM run_stages
) WHERE rn = 1
"""

_RUN_METRICS_BODY = """
WITH fin AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, stage ORDER BY attempt DESC) AS rn FROM run_stages) WHERE rn = 1
), pf AS (
  SELECT run_id,
         max(CASE WHEN status = 'running' THEN 1 ELSE 0 END) AS is_running,
         max(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS is_failed,
         CAST(sum(CASE WHEN status IN ('success', 'warning') THEN 1 ELSE 0 END) AS INTEGER) AS stages_done,
         max(CASE WHEN stage_order = 1 THEN records_in END) AS records_in,
         max(CASE WHEN stage = 'loading' THEN records_out END) AS records_loaded
  FROM fin GROUP BY run_id
), pa AS (
  SELECT run_id, any_value(dataset_type) AS dataset_type, min(started_at) AS started_at, max(ended_at) AS last_end,
         max(CASE WHEN ended_at IS NULL THEN 1 ELSE 0 END) AS is_open
  FROM run_stages GROUP BY run_id
), m AS (
  SELECT pa.run_id, dataset_type,
         CASE WHEN is_running = 1 THEN 'running' WHEN is_failed = 1 THEN 'failed' ELSE 'completed' END AS status,
         stages_done, started_at,
         CASE WHEN is_open = 0 THEN date_diff('microsecond', started_at, last_end) / 1e6 END AS duration_s,
         records_in, records_loaded
  FROM pa JOIN pf ON pa.run_id = pf.run_id
)
"""

# DuckDB statement of what run_metrics returns.
RUN_METRICS_SQL = _RUN_METRICS_BODY + """
SELECT run_id, dataset_type, status, stages_done, started_at, duration_s, records_in, records_loaded,
       CASE WHEN duration_s > 0 THEN round(records_in / duration_s, 2) END AS rows_per_s
FROM m
"""

# DuckDB statement of what run_kpis returns.
RUN_KPIS_SQL = _RUN_METRICS_BODY + """
SELECT count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'running') AS running,
       round(100.0 * count(*) FILTER (WHERE status = 'completed') / count(*), 2) AS success_rate,
       sum(records_in) AS records_processed,
       round(avg(duration_s), 2) AS avg_duration_s
FROM m
"""
