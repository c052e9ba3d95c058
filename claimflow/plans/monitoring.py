"""Monitoring queries over service logs, metric datapoints and status events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.timefns import utc_date
from claimflow.operators import events as ev
from claimflow.operators import logs as lg
from claimflow.operators import metrics as mt
from claimflow.operators import validate
from claimflow.operators.clean import distinct_lines
from claimflow.sources.tables import read_table

DAY_SPAN = (_dt.date(2024, 1, 1), _dt.date(2024, 3, 31))


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def error_counts_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.error_counts(_logs(spark, tables_dir), 300)


def recent_errors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return lg.recent_errors(_logs(spark, tables_dir), k)


def run_attempt_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the job's log says about the time that each finished attempt of a run took."""
    return ev.attempt_logs(ev.run_attempts(read_table(spark, tables_dir, "job_events")), _logs(spark, tables_dir))


def report_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.duration_stats(_logs(spark, tables_dir), 300)


def report_duration_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.duration_stats(_logs(spark, tables_dir), None)


def report_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.duration_percentiles(_logs(spark, tables_dir), 3600)


def records_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.records_per_hour(_logs(spark, tables_dir))


def processing_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.processing_time_stats(_logs(spark, tables_dir), 300)


def log_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.arrival_delay(_logs(spark, tables_dir))


def log_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lg.log_metrics(_logs(spark, tables_dir))


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.metric_series(read_table(spark, tables_dir, "metric_points"))


def alarm_states(
    spark: SparkSession, tables_dir: str, start: _dt.datetime = mt.SPAN_START, end: _dt.datetime = mt.SPAN_END
) -> DataFrame:
    rules = mt.rules_frame(spark)
    values = mt.rule_values(read_table(spark, tables_dir, "metric_points"), rules)
    return mt.alarm_states(values, rules, start, end)


def alarm_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.alarm_transitions(alarm_states(spark, tables_dir))


def processing_volume_daily(spark: SparkSession, tables_dir: str, first_day: _dt.date = DAY_SPAN[0], last_day: _dt.date = DAY_SPAN[1]) -> DataFrame:
    """Per UTC day: claims files and lines landed, records the job reports
    processing, and error lines; days with nothing included."""
    files = validate.claims_files(read_table(spark, tables_dir, "claim_files")).select(
        "source_file", utc_date(F.col("landed_at")).alias("day")
    )
    lines = distinct_lines(read_table(spark, tables_dir, "claim_rows").select("source_file", "line_no"))
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_lines"))
    landed = files.join(per_file, "source_file", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("files_landed"), F.sum(F.coalesce("_lines", F.lit(0))).alias("lines_landed")
    )
    logs = _logs(spark, tables_dir)
    processed = (
        lg.records_lines(logs.filter(F.col("log_group") == lg.JOB_GROUP))
        .groupBy(utc_date(F.col("ts")).alias("day"))
        .agg(F.sum(lg.records_value(F.col("message"))).alias("records_processed"))
    )
    errors = lg.error_lines(logs).groupBy(utc_date(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("error_lines"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    out = days.join(landed, "day", "left").join(processed, "day", "left").join(errors, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "day",
        F.coalesce("files_landed", zero).alias("files_landed"),
        F.coalesce("lines_landed", zero).cast("bigint").alias("lines_landed"),
        F.coalesce("records_processed", zero).cast("bigint").alias("records_processed"),
        F.coalesce("error_lines", zero).alias("error_lines"),
    )


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_events")


def job_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.job_run_outcomes(_events(spark, tables_dir))


def run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.run_health(job_run_outcomes(spark, tables_dir))


def error_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.error_event_summary(_events(spark, tables_dir))


def _files_with_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = validate.claims_files(read_table(spark, tables_dir, "claim_files"))
    return files.withColumn("file_path", validate.file_path(F.col("bucket"), F.col("source_file")))


def file_processing_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.file_timeliness(_files_with_path(spark, tables_dir), ev.file_event_times(_events(spark, tables_dir)))


def validation_vs_load_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.validation_vs_load(_files_with_path(spark, tables_dir), ev.file_event_times(_events(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect).

_DISTINCT_LOGS = "(SELECT DISTINCT * FROM log_lines)"

ERROR_COUNTS_5MIN_SQL = f"""
SELECT log_group, to_timestamp(floor(epoch(ts) / 300) * 300) AS bin_start, count(*) AS error_count
FROM {_DISTINCT_LOGS} WHERE contains(message, 'ERROR')
GROUP BY ALL ORDER BY bin_start DESC, log_group
"""

RECENT_ERRORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, ingested_at DESC, log_group, request_id NULLS LAST, message) AS INTEGER) AS rank,
  ts, log_group, request_id, message
FROM {_DISTINCT_LOGS} WHERE contains(message, 'ERROR')
ORDER BY rank LIMIT 100
"""

REPORT_DURATION_STATS_SQL = f"""
SELECT log_group, to_timestamp(floor(epoch(ts) / 300) * 300) AS bin_start, count(*) AS reports,
  avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms, min(duration_ms) AS min_duration_ms
FROM {_DISTINCT_LOGS} WHERE record_type = 'REPORT' AND duration_ms IS NOT NULL
GROUP BY ALL
"""

REPORT_DURATION_OVERALL_SQL = f"""
SELECT log_group, count(*) AS reports, avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms,
  min(duration_ms) AS min_duration_ms, avg(max_memory_mb) AS avg_max_memory_mb
FROM {_DISTINCT_LOGS} WHERE record_type = 'REPORT' AND duration_ms IS NOT NULL
GROUP BY ALL
"""

RECORDS_PER_HOUR_SQL = f"""
SELECT log_group, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS lines,
  sum(CAST(replace(regexp_extract(message, 'Processed ([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+) records', 1), ',', '') AS BIGINT))
    AS records_processed
FROM {_DISTINCT_LOGS} WHERE regexp_matches(message, 'Processed ([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+) records')
GROUP BY ALL
"""

PROCESSING_TIME_STATS_SQL = f"""
WITH p AS (
  SELECT log_group, ts, CAST(regexp_extract(message, 'Processing completed? in ([0-9]+(?:\\.[0-9]+)?) seconds', 1) AS DOUBLE) AS n
  FROM {_DISTINCT_LOGS} WHERE regexp_matches(message, 'Processing completed? in ([0-9]+(?:\\.[0-9]+)?) seconds')
)
SELECT log_group, to_timestamp(floor(epoch(ts) / 300) * 300) AS bin_start, count(*) AS lines,
  avg(n) AS avg_seconds, max(n) AS max_seconds, min(n) AS min_seconds
FROM p GROUP BY ALL
"""

METRIC_SERIES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN metric_name IN ('BucketSizeBytes', 'EstimatedCharges') THEN 86400 ELSE 300 END AS period_seconds
  FROM (SELECT DISTINCT * FROM metric_points)
)
SELECT metric_name, dimension, to_timestamp(floor(epoch(ts) / period_seconds) * period_seconds) AS period_start,
  CAST(period_seconds AS INTEGER) AS period_seconds, count(*) AS samples, sum(value) AS sum_value,
  avg(value) AS avg_value, max(value) AS max_value, min(value) AS min_value
FROM p GROUP BY ALL
"""

JOB_RUN_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM job_events WHERE job_id IS NOT NULL),
g AS (
  SELECT job_id,
    arg_min(input_file, (ts, input_file)) AS input_file,
    count(*) FILTER (WHERE event_type = 'job_status_update' AND status = 'STARTED') AS attempts,
    count(*) FILTER (WHERE event_type = 'etl_job_failed') AS failed_attempts,
    min(ts) AS started_at,
    max(ts) FILTER (WHERE event_type IN ('etl_job_completed', 'etl_job_failed')) AS ended_at,
    arg_max(status, (ts, event_id)) FILTER (WHERE event_type IN ('etl_job_completed', 'etl_job_failed')) AS final_status
  FROM e GROUP BY job_id
)
SELECT job_id, input_file, attempts, failed_attempts, started_at, ended_at, final_status,
  (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS latency_seconds
FROM g
"""

RUN_HEALTH_SQL = (
    "WITH o AS ("
    + JOB_RUN_OUTCOMES_SQL
    + """)
SELECT to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start, count(*) AS runs, sum(attempts) AS attempts,
  CASE WHEN sum(attempts) > 0 THEN 100.0 * sum(failed_attempts) / sum(attempts) END AS failed_attempt_pct,
  count(*) FILTER (WHERE final_status = 'SUCCEEDED') AS succeeded_runs,
  avg(latency_seconds) AS avg_latency_seconds, max(latency_seconds) AS max_latency_seconds
FROM o GROUP BY ALL
"""
)

ERROR_EVENT_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM job_events WHERE event_type IN ('error', 'etl_job_failed'))
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, event_type, map_extract_value(attributes, 'error_type') AS error_type,
  count(*) AS events, count(DISTINCT input_file) AS files, min(ts) AS first_ts, max(ts) AS last_ts
FROM e GROUP BY ALL
"""

_FILE_EVENTS_SQL = """
WITH f AS (SELECT object_key AS source_file, landed_at, 's3://' || bucket || '/' || object_key AS file_path
           FROM claim_files WHERE header IS NOT NULL),
e AS (SELECT DISTINCT ON (event_id) * FROM job_events WHERE input_file IS NOT NULL),
t AS (
  SELECT input_file,
    min(ts) FILTER (WHERE event_type = 'job_status_update') AS started_at,
    min(ts) FILTER (WHERE event_type IN ('validation_success', 'validation_failure')) AS validated_at,
    min(ts) FILTER (WHERE event_type = 'etl_job_completed') AS completed_at,
    arg_max(status, (ts, event_id)) FILTER (WHERE event_type IN ('validation_success', 'validation_failure')) AS validation_status,
    arg_max(status, (ts, event_id)) FILTER (WHERE event_type IN ('etl_job_completed', 'etl_job_failed')) AS load_status
  FROM e GROUP BY input_file)
"""

FILE_PROCESSING_TIMELINESS_SQL = (
    _FILE_EVENTS_SQL
    + """
SELECT source_file, landed_at, started_at, validated_at, completed_at,
  (epoch_us(completed_at) - epoch_us(landed_at)) / 3.6e9 AS hours_to_complete,
  coalesce((epoch_us(completed_at) - epoch_us(landed_at)) / 3.6e9 <= 24, false) AS within_24h
FROM f LEFT JOIN t ON t.input_file = f.file_path
"""
)

VALIDATION_VS_LOAD_OUTCOMES_SQL = (
    _FILE_EVENTS_SQL
    + """
SELECT source_file, validation_status, load_status,
  coalesce(validation_status = 'FAILED' AND load_status = 'SUCCEEDED', false) AS loaded_despite_failure
FROM f JOIN t ON t.input_file = f.file_path
"""
)

LOG_METRICS_SQL = f"""
WITH l AS (SELECT * FROM {_DISTINCT_LOGS}),
p AS (
  SELECT ts, log_group, 'ErrorCount' AS metric_name, 1.0 AS value, message FROM l
  WHERE log_group IN ('/claims/intake', '/claims/validator') AND contains(message, 'ERROR')
  UNION ALL
  SELECT ts, log_group, 'ProcessingTimeSeconds', CAST(regexp_extract(message, 'Processing completed? in ([0-9]+(?:\\.[0-9]+)?) seconds', 1) AS DOUBLE), message
  FROM l WHERE log_group = '/claims/etl' AND regexp_matches(message, 'Processing completed? in ([0-9]+(?:\\.[0-9]+)?) seconds')
  UNION ALL
  SELECT ts, log_group, 'RecordsProcessed',
    CAST(replace(regexp_extract(message, 'Processed ([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+) records', 1), ',', '') AS DOUBLE), message
  FROM l WHERE log_group = '/claims/etl' AND regexp_matches(message, 'Processed ([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+) records')
)
SELECT * FROM p
"""

PROCESSING_VOLUME_DAILY_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
f AS (SELECT object_key AS source_file, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM claim_files WHERE header IS NOT NULL),
l AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT source_file, line_no FROM claim_rows) GROUP BY source_file),
landed AS (SELECT day, count(*) AS files_landed, sum(coalesce(n, 0)) AS lines_landed FROM f LEFT JOIN l USING (source_file) GROUP BY day),
processed AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
    sum(CAST(replace(regexp_extract(message, 'Processed ([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+) records', 1), ',', '') AS BIGINT)) AS records_processed
  FROM {_DISTINCT_LOGS} WHERE log_group = '/claims/etl' AND regexp_matches(message, 'Processed ([0-9]{{1,3}}(?:,[0-9]{{3}})+|[0-9]+) records')
  GROUP BY ALL),
errors AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS error_lines FROM {_DISTINCT_LOGS}
           WHERE contains(message, 'ERROR') GROUP BY ALL)
SELECT day, coalesce(files_landed, 0) AS files_landed, coalesce(lines_landed, 0) AS lines_landed,
  coalesce(records_processed, 0) AS records_processed, coalesce(error_lines, 0) AS error_lines
FROM days LEFT JOIN landed USING (day) LEFT JOIN processed USING (day) LEFT JOIN errors USING (day)
"""

ALARM_STATES_SQL = """
WITH rules(rule, stat, metric_name, dimension, period, n, cmp, threshold, missing) AS (VALUES
  ('high_latency', 'avg', 'Duration', 'intake', 300, 3, '>', 240000.0, 'notBreaching'),
  ('low_volume', 'sum', 'Invocations', 'intake', 3600, 2, '<', 10.0, 'breaching'),
  ('job_failures', 'sum', 'FailedTasks', 'etl', 300, 1, '>=', 1.0, NULL),
  ('storage_errors', 'sum', '4xxErrors', 'storage', 300, 2, '>', 10.0, NULL),
  ('daily_cost', 'max', 'EstimatedCharges', 'USD', 86400, 1, '>', 100.0, NULL),
  ('intake_errors', 'sum', 'Errors', 'intake', 300, 2, '>=', 1.0, NULL),
  ('validator_errors', 'sum', 'Errors', 'validator', 300, 2, '>=', 1.0, NULL)),
p AS (SELECT DISTINCT * FROM metric_points),
v AS (
  SELECT r.rule, CAST(floor(epoch_us(p.ts) / (CAST(r.period AS BIGINT) * 1000000)) * r.period AS BIGINT) AS ps,
    CASE any_value(r.stat) WHEN 'sum' THEN sum(p.value) WHEN 'avg' THEN avg(p.value) ELSE max(p.value) END AS value
  FROM p JOIN rules r USING (metric_name, dimension) GROUP BY r.rule, ps),
g AS (
  SELECT r.*, unnest(generate_series(1704067200, 1711929600 - r.period, r.period)) AS ps FROM rules r),
b AS (
  SELECT g.rule, g.ps, (g.ps - 1704067200) // g.period AS idx, g.n,
    CASE g.missing WHEN 'breaching' THEN true WHEN 'notBreaching' THEN false END AS miss, v.value,
    CASE WHEN v.value IS NULL THEN (CASE g.missing WHEN 'breaching' THEN true WHEN 'notBreaching' THEN false END)
         WHEN g.cmp = '>' THEN v.value > g.threshold WHEN g.cmp = '>=' THEN v.value >= g.threshold
         WHEN g.cmp = '<' THEN v.value < g.threshold END AS breaching
  FROM g LEFT JOIN v ON v.rule = g.rule AND v.ps = g.ps),
w AS (
  SELECT *,
    CASE WHEN idx >= 1 THEN lag(breaching, 1) OVER (PARTITION BY rule ORDER BY ps) ELSE miss END AS b1,
    CASE WHEN idx >= 2 THEN lag(breaching, 2) OVER (PARTITION BY rule ORDER BY ps) ELSE miss END AS b2
  FROM b),
c AS (
  SELECT *,
    CAST(breaching IS TRUE AS INTEGER) + CAST(n > 1 AND b1 IS TRUE AS INTEGER) + CAST(n > 2 AND b2 IS TRUE AS INTEGER) AS n_true,
    CAST(breaching IS FALSE AS INTEGER) + CAST(n > 1 AND b1 IS FALSE AS INTEGER) + CAST(n > 2 AND b2 IS FALSE AS INTEGER) AS n_false
  FROM w)
SELECT rule, to_timestamp(ps) AS period_start, value, breaching,
  CASE WHEN n_true = n THEN 'ALARM' WHEN n_false > 0 THEN 'OK' ELSE 'INSUFFICIENT_DATA' END AS state
FROM c
"""

ALARM_NOTIFICATIONS_SQL = (
    "WITH s AS ("
    + ALARM_STATES_SQL
    + """), t AS (
  SELECT rule, period_start, lag(state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY rule ORDER BY period_start) AS old_state,
    state AS new_state
  FROM s)
SELECT rule, period_start, old_state, new_state, new_state = 'ALARM' AS notify FROM t WHERE old_state <> new_state
"""
)

RUN_ATTEMPT_LOGS_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM job_events),
attempt AS (
  SELECT e.event_id, e.job_id, e.input_file, CASE e.event_type WHEN 'etl_job_completed' THEN 'SUCCEEDED' ELSE 'FAILED' END AS outcome,
    (SELECT max(s.ts) FROM ev s WHERE s.event_type = 'job_status_update' AND s.status = 'STARTED' AND s.job_id = e.job_id AND s.input_file = e.input_file AND s.ts <= e.ts) AS started_at,
    e.ts AS ended_at
  FROM ev e WHERE e.event_type IN ('etl_job_completed', 'etl_job_failed')),
line AS (
  SELECT ts, CASE WHEN contains(message, 'ERROR')
    THEN trim(regexp_replace(regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') END AS kind
  FROM (SELECT DISTINCT * FROM log_lines) WHERE log_group = '/claims/etl'),
found AS (SELECT event_id, kind, count(*) AS n FROM attempt JOIN line ON ts BETWEEN started_at AND ended_at GROUP BY ALL)
SELECT a.*, coalesce((SELECT sum(n) FROM found f WHERE f.event_id = a.event_id), 0)::BIGINT AS lines,
  coalesce((SELECT sum(n) FROM found f WHERE f.event_id = a.event_id AND kind IS NOT NULL), 0)::BIGINT AS error_lines,
  (SELECT kind FROM found f WHERE f.event_id = a.event_id AND kind IS NOT NULL ORDER BY n DESC, kind LIMIT 1) AS top_error
FROM attempt a
"""
