"""What a metric should at least be, judged by its own past and its weekly rhythm.

Each hour of the week has its own smoothed level. How far hours usually fall below it
is kept as well, in proportion to the root of the level, as counts scatter that way.
"""

from __future__ import annotations

import datetime as _dt
from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.timefns import ts_literal

WEEK_HOURS = 168
#: Hours without an expectation: the rhythm isn't known yet.
LEARNING_HOURS = 4 * WEEK_HOURS


def hourly_values(points: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """``dimension, hour_start, value``: the sum of each hour from `start` up to `end`, 0 without points."""
    sums = points.groupBy("dimension", F.date_trunc("hour", "ts").alias("hour_start")).agg(F.sum("value").alias("value"))
    hours = F.explode(F.sequence(ts_literal(start), ts_literal(end - _dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR")))
    grid = points.select("dimension").distinct().select("dimension", hours.alias("hour_start"))
    return grid.join(sums, ["dimension", "hour_start"], "left").fillna(0.0, ["value"])


def expected_lows(hourly: DataFrame, smoothing: float = 0.25, rare: float = 0.01) -> DataFrame:
    """`hourly` with ``expected_low``, below which about a share of `rare` of earlier hours fell, and ``unusually_low``.

    One series is handled at a time, hour by hour, so a row depends on earlier ones alone.
    Unusually low values enter the level as the least to be expected.
    """

    def follow(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hour_start", ignore_index=True)
        level, seen, falls, lows = np.zeros(WEEK_HOURS), np.zeros(WEEK_HOURS), [], []
        for hour, value in enumerate(series["value"]):
            slot = hour % WEEK_HOURS
            scatter = max(level[slot], 1.0) ** 0.5
            low = level[slot] + falls[int(rare * len(falls))] * scatter if hour >= LEARNING_HOURS else None
            lows.append(low)
            if seen[slot]:
                insort(falls, (value - level[slot]) / scatter)
            seen[slot] += 1
            level[slot] += (max(value, low or 0.0) - level[slot]) * max(1 / seen[slot], smoothing)
        series["expected_low"] = pd.array(lows, "Float64").astype("float64")
        return series

    followed = hourly.groupBy("dimension").applyInPandas(follow, "dimension string, hour_start timestamp, value double, expected_low double")
    low = F.when(~F.isnan("expected_low"), F.col("expected_low"))
    return followed.withColumn("expected_low", low).withColumn("unusually_low", F.coalesce(F.col("value") < F.col("expected_low"), F.lit(False)))
