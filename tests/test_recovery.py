"""Jobs and streams that break off, run again, or meet input they didn't expect."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from claimflow.functions.parsing import parse_cents, parse_exact_number
from claimflow.operators import metrics
from claimflow.sources.tables import read_or_empty

UTC = dt.timezone.utc
FILES = "object_key string, bucket string, object_size bigint, landed_at timestamp, header array<string>"


def _files(spark, *keys):
    return spark.createDataFrame([(k, "landing", 5000, dt.datetime(2024, 1, 1 + i, tzinfo=UTC), ["claim_id"]) for i, k in enumerate(keys)], FILES)


def test_only_a_missing_folder_reads_as_empty(spark):
    folder = tempfile.mkdtemp(prefix="stored-")
    assert read_or_empty(spark, f"{folder}/none", "a int").count() == 0
    with pytest.raises(Exception):
        read_or_empty(spark, f"{folder}/none", "a int", "nosuchformat")


def _notification(event_id, day, records):
    return event_id, dt.datetime(2024, 1, day, tzinfo=UTC), json.dumps({"Records": records})


def _record(key):
    return {"s3": {"bucket": {"name": "landing"}, "object": {"key": key, "size": 5000}}}


def test_long_numbers_keep_their_meaning(spark):
    texts = ["9" * 30, "-" + "9" * 30 + ".5", "0." + "0" * 13 + "1", "0.00", "12.345", "x"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(parse_cents("t").alias("c"), parse_exact_number("t").alias("e")).collect()
    assert found[0]["c"] > 10**17 and found[0]["e"] > 10**17 and found[1]["c"] < -(10**17) and found[1]["e"] < -(10**17)
    assert found[2]["e"] > 0 and found[2]["c"] == 0 == found[3]["e"] and str(found[4]["c"]) == "12.35" and found[5]["c"] is None


def test_alarm_rule_over_five_periods(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rules = metrics.rules_frame(spark, [metrics.AlarmRule("five", "sum", "Errors", "intake", 300, 5, ">", 0.0, None)])
    values = spark.createDataFrame([("five", start + dt.timedelta(minutes=5 * i), 1.0) for i in range(7)], "rule string, period_start timestamp, value double")
    states = metrics.alarm_states(values, rules, start, start + dt.timedelta(minutes=35)).orderBy("period_start")
    assert [row["state"] for row in states.collect()] == ["INSUFFICIENT_DATA"] * 4 + ["ALARM"] * 3
