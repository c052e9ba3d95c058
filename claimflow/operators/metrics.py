"""Metric period statistics and alarm evaluation.

Alarms follow the monitoring rules: a statistic per rule and epoch-aligned
period, a breach test, N consecutive periods, and a policy for periods
without data. Periods without points must still be evaluated (a quiet hour
trips the low-volume alarm), so the evaluation runs over a complete period
grid for the span, left-joined to the measured values.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions.timefns import epoch_bin, ts_literal

# Metrics reported once per day; every other metric has 5-minute periods.
DAILY_METRICS = ("BucketSizeBytes", "EstimatedCharges")
DAILY_SECONDS = 86_400
DEFAULT_SECONDS = 300

SPAN_START = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)
SPAN_END = _dt.datetime(2024, 4, 1, tzinfo=_dt.timezone.utc)


def distinct_points(points: DataFrame) -> DataFrame:
    """Each datapoint once (exact duplicates are re-sent copies)."""
    return points.dropDuplicates()


def period_of(metric_name: Column) -> Column:
    return F.when(metric_name.isin(*DAILY_METRICS), F.lit(DAILY_SECONDS)).otherwise(F.lit(DEFAULT_SECONDS))


def series_aggs() -> list[Column]:
    """Count, sum, average, maximum and minimum of `value`."""
    return [
        F.count(F.lit(1)).alias("samples"),
        F.sum("value").alias("sum_value"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
    ]


def metric_series(points: DataFrame) -> DataFrame:
    """Per metric, dimension and period: count, sum, average, max and min."""
    p = distinct_points(points).withColumn("period_seconds", period_of(F.col("metric_name")))
    return (
        p.groupBy("metric_name", "dimension", epoch_bin(F.col("ts"), F.col("period_seconds")).alias("period_start"), "period_seconds")
        .agg(*series_aggs())
        .select("metric_name", "dimension", "period_start", "period_seconds", "samples", "sum_value", "avg_value", "max_value", "min_value")
    )


@dataclass(frozen=True)
class AlarmRule:
    name: str
    statistic: str  # avg, sum or max
    metric_name: str
    dimension: str
    period_seconds: int
    periods: int  # consecutive periods that must breach
    comparison: str  # >, >=, <
    threshold: float
    missing: str | None  # "breaching", "notBreaching" or None (unknown)


# The monitored alarm rules.
ALARM_RULES = (
    AlarmRule("high_latency", "avg", "Duration", "intake", 300, 3, ">", 240000.0, "notBreaching"),
    AlarmRule("low_volume", "sum", "Invocations", "intake", 3600, 2, "<", 10.0, "breaching"),
    AlarmRule("job_failures", "sum", "FailedTasks", "etl", 300, 1, ">=", 1.0, None),
    AlarmRule("storage_errors", "sum", "4xxErrors", "storage", 300, 2, ">", 10.0, None),
    AlarmRule("daily_cost", "max", "EstimatedCharges", "USD", 86400, 1, ">", 100.0, None),
    AlarmRule("intake_errors", "sum", "Errors", "intake", 300, 2, ">=", 1.0, None),
    AlarmRule("validator_errors", "sum", "Errors", "validator", 300, 2, ">=", 1.0, None),
)


def rules_frame(spark: SparkSession, rules=ALARM_RULES) -> DataFrame:
    """The rule set as a small table (one row per rule)."""
    return spark.createDataFrame(
        [tuple(r.__dict__.values()) for r in rules],
        "rule string, statistic string, metric_name string, dimension string, period_seconds int, periods int, "
        "comparison string, threshold double, missing string",
    )


def _breach(value: Column) -> Column:
    c, t = F.col("comparison"), F.col("threshold")
    return F.when(c == ">", value > t).when(c == ">=", value >= t).when(c == "<", value < t).when(c == "<=", value <= t)


def _missing_value() -> Column:
    m = F.col("missing")
    return F.when(m == "breaching", F.lit(True)).when(m == "notBreaching", F.lit(False))


def rule_values(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule and period: the rule's statistic over its metric's points.

    Rules are a fixed, tiny configuration table, so they are broadcast; the
    points are aggregated partially per task before the shuffle."""
    p = distinct_points(points).join(F.broadcast(rules), ["metric_name", "dimension"])
    grouped = p.groupBy("rule", epoch_bin(F.col("ts"), F.col("period_seconds")).alias("period_start")).agg(
        F.first("statistic").alias("_stat"), F.sum("value").alias("_sum"), F.avg("value").alias("_avg"), F.max("value").alias("_max")
    )
    stat = F.col("_stat")
    return grouped.select(
        "rule",
        "period_start",
        F.when(stat == "sum", F.col("_sum")).when(stat == "avg", F.col("_avg")).when(stat == "max", F.col("_max")).alias("value"),
    )


def rule_values_from_series(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule and period from stored period statistics: windows are rolled
    up to the rule's period (sums of sums and counts, maxima of maxima), so
    the average stays exact."""
    s = series.join(F.broadcast(rules.withColumnRenamed("period_seconds", "period_seconds_r")), ["metric_name", "dimension"])
    grouped = s.groupBy("rule", epoch_bin(F.col("period_start"), F.col("period_seconds_r")).alias("period_start")).agg(
        F.first("statistic").alias("_stat"),
        F.sum("sum_value").alias("_sum"),
        F.sum("samples").alias("_n"),
        F.max("max_value").alias("_max"),
    )
    stat = F.col("_stat")
    return grouped.select(
        "rule",
        "period_start",
        F.when(stat == "sum", F.col("_sum")).when(stat == "avg", F.col("_sum") / F.col("_n")).when(stat == "max", F.col("_max")).alias("value"),
    )


def period_grid(rules: DataFrame, start: _dt.datetime = SPAN_START, end: _dt.datetime = SPAN_END) -> DataFrame:
    """Every period of every rule from `start` up to (not including) `end`."""
    start_us = int(start.timestamp()) * 1_000_000
    end_us = int(end.timestamp()) * 1_000_000
    step = F.col("period_seconds").cast("long") * 1_000_000
    offsets = F.sequence(F.lit(start_us), F.lit(end_us) - step, step)
    return rules.select("*", F.explode(offsets).alias("_us")).select(
        "*", F.timestamp_micros("_us").alias("period_start"), ((F.col("_us") - F.lit(start_us)) / step).cast("long").alias("_idx")
    ).drop("_us")


def alarm_states(values: DataFrame, rules: DataFrame, start: _dt.datetime = SPAN_START, end: _dt.datetime = SPAN_END) -> DataFrame:
    """State of each rule in each period over that period and the N-1 before:
    ALARM if all breach, OK if any is known not to, else INSUFFICIENT_DATA.
    Periods before the span count as missing."""
    grid = period_grid(rules, start, end).join(values, ["rule", "period_start"], "left")
    b = F.when(F.col("value").isNull(), _missing_value()).otherwise(_breach(F.col("value")))
    graded = grid.withColumn("breaching", b)
    order = Window.partitionBy("rule").orderBy("period_start")
    n = F.col("periods")
    n_true = F.lit(0)
    n_false = F.lit(0)
    for k in range(rules.agg(F.max("periods")).first()[0] or 0):
        bk = F.col("breaching") if k == 0 else F.when(F.col("_idx") >= k, F.lag("breaching", k).over(order)).otherwise(_missing_value())
        counted = n > k
        n_true = n_true + F.when(counted & (bk == F.lit(True)), 1).otherwise(0)
        n_false = n_false + F.when(counted & (bk == F.lit(False)), 1).otherwise(0)
    state = F.when(n_true == n, F.lit("ALARM")).when(n_false > 0, F.lit("OK")).otherwise(F.lit("INSUFFICIENT_DATA"))
    return graded.select("rule", "period_start", "value", "breaching", state.alias("state"))


def alarm_transitions(states: DataFrame) -> DataFrame:
    """One row per change of state, starting from INSUFFICIENT_DATA."""
    order = Window.partitionBy("rule").orderBy("period_start")
    prev = F.lag("state", 1, "INSUFFICIENT_DATA").over(order)
    return (
        states.select("rule", "period_start", prev.alias("old_state"), F.col("state").alias("new_state"))
        .filter(F.col("old_state") != F.col("new_state"))
        .withColumn("notify", F.col("new_state") == "ALARM")
    )
