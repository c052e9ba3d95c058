"""Unusually low hours in series made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from claimflow.operators.seasonality import expected_lows, hourly_values

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_outages_stand_out_and_nights_do_not(spark):
    rng = np.random.default_rng(2)
    rows, outage = [], range(24 * 58 + 9, 24 * 58 + 17)
    for name, volume in (("busy", 400), ("quiet", 30)):
        for hour in range(24 * 91):
            share = (0.05 + (9 <= hour % 24 < 18)) * (0.2 if hour // 24 % 7 > 4 else 1)
            rows.append((name, START + dt.timedelta(hours=hour), float(0 if hour in outage else rng.poisson(volume * share))))
    hourly = spark.createDataFrame(rows, "dimension string, hour_start timestamp, value double")
    found = expected_lows(hourly).withColumn("hour", ((F.unix_timestamp("hour_start") - int(START.timestamp())) / 3600).cast("int")).toPandas()
    for _, series in found.groupby("dimension"):
        low, late = series.unusually_low, series.hour >= 24 * 28
        assert low[series.hour.isin(outage)].mean() >= 0.9
        assert low[late & ~series.hour.isin(outage)].mean() <= 0.03
        assert series.expected_low[late].notna().all() and not low[~late].any()
    earlier = expected_lows(hourly.where(F.col("hour_start") < START + dt.timedelta(days=50)))
    assert earlier.exceptAll(expected_lows(hourly)).count() == 0  # later hours change nothing


def test_hours_without_points_are_zero(spark):
    points = spark.createDataFrame([("a", START + dt.timedelta(minutes=m), 2.0) for m in (5, 59, 125)], "dimension string, ts timestamp, value double")
    assert [row["value"] for row in hourly_values(points, START, START + dt.timedelta(hours=4)).orderBy("hour_start").collect()] == [4.0, 0.0, 2.0, 0.0]
