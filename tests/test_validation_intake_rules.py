"""Hand-built cases for line validation, verdicts, intake admission, log
parsing and alarm evaluation. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from claimflow.operators import  metrics, validate
from tests.test_claim_rules import raw_rows

UTC = dt.timezone.utc
HEADER8 = ["claim_id", "patient_id", "provider_id", "service_date", "diagnosis_code", "procedure_code", "amount", "status"]


def files_frame(spark, entries):
    return spark.createDataFrame(
        [(k, "landing", size, dt.datetime(2024, 1, 2, tzinfo=UTC), header) for k, size, header in entries],
        "object_key string, bucket string, object_size bigint, landed_at timestamp, header array<string>",
    )


def checks_for(spark, rows, header=HEADER8):
    lines = raw_rows(spark, rows)
    files = files_frame(spark, [("claims/a.csv", 5000, header)])
    return {r.line_no: r for r in validate.row_checks(validate.validation_lines(lines, files), dt.date(2024, 4, 1)).collect()}


def test_line_messages_in_order(spark):
    out = checks_for(
        spark,
        [
            {"amount": "abc"},
            {"amount": "-245.00"},
            {"amount": "150000.5"},
            {"claim_id": "", "status": None},
            {"service_date": "01/15/2024"},
            {"service_date": "20240115"},
            {"service_date": "2024-13-01"},
            {"service_date": "2024-05-01"},
            {"provider_id": "PRV12345", "diagnosis_code": "A01.1 "},
            {"amount": " 12.50 "},
        ],
    )
    assert out[1].errors == ["Invalid format for amount: abc", "Invalid amount format: abc"]
    assert out[2].errors == ["Invalid format for amount: -245.00", "Amount must be positive"]
    assert out[3].errors == ["Invalid format for amount: 150000.5"]
    assert out[3].warnings == ["High amount detected: $150,000.50"]
    assert out[4].errors == ["Missing required field: claim_id", "Missing required field: status"]
    assert out[5].is_valid and out[6].is_valid
    assert out[7].errors == ["Invalid service date: 2024-13-01"]
    assert out[8].errors == ["Service date cannot be in the future"]
    assert out[9].errors == ["Invalid format for provider_id: PRV12345", "Invalid format for diagnosis_code: A01.1 "]
    assert out[10].errors == ["Invalid format for amount:  12.50 "]


def test_only_header_columns_are_checked(spark):
    header = [c for c in HEADER8 if c != "status"]
    out = checks_for(spark, [{"status": None}], header)
    assert out[1].is_valid and out[1].status_invalid is None


def test_error_rate_limit_and_recommendations(spark):
    def verdict(n_errors, n=100):
        rows = [{"amount": "abc"} if i < n_errors else {} for i in range(n)]
        files = files_frame(spark, [("claims/a.csv", 5000, HEADER8)])
        return validate.file_results(raw_rows(spark, rows), files).first()

    five, six = verdict(5), verdict(6)
    assert five.passed and not six.passed
    assert five.recommendations == ["Review data quality issues"]
    one = verdict(1)
    assert one.error_rate == 1.0 and one.recommendations == [] and one.overall_status == "PASSED"
    assert verdict(2).recommendations == ["Review data quality issues"]


def test_business_rules_count_rows(spark):
    rows = [
        {"claim_id": None},
        {"claim_id": ""},
        {"claim_id": "CLM00000009"},
        {"claim_id": "CLM00000009"},
        {"claim_id": "clm00000009", "status": "APPROVED"},
        {"status": "cancelled", "amount": "50000.00"},
        {"status": " approved ", "amount": "50000.01"},
        {"amount": "not-a-number"},
    ]
    files = files_frame(spark, [("claims/a.csv", 5000, HEADER8), ("claims/empty.csv", 2000, HEADER8)])
    out = {r.source_file: r for r in validate.file_results(raw_rows(spark, rows), files).collect()}
    a = out["claims/a.csv"]
    assert (a.duplicate_rows, a.invalid_status_rows, a.high_amount_rows) == (4, 3, 1)
    assert a.violations == [
        "Found 4 duplicate claim IDs",
        "Found 3 records with invalid status",
        "Found 1 procedures with amounts over $50,000",
    ]
    empty = out["claims/empty.csv"]
    assert empty.total_records == 0 and empty.error_rate == 0.0 and empty.overall_status == "PASSED"


def test_issue_samples_cap_and_order(spark):
    rows = [{"amount": "abc"} for _ in range(130)] + [{"amount": "200000.00"} for _ in range(3)]
    files = files_frame(spark, [("claims/a.csv", 5000, HEADER8)])
    r = validate.file_results(raw_rows(spark, rows), files, with_samples=True).first()
    assert [s.row for s in r.error_samples] == list(range(1, 101))
    assert [s.row for s in r.warning_samples] == [131, 132, 133]
    assert r.warning_records == 3


def notification(records):
    return json.dumps({"Records": records})


def rec(key, size, bucket="landing"):
    obj = {"key": key} if size is None else {"key": key, "size": size}
    return {"s3": {"bucket": {"name": bucket}, "object": obj}}


def test_alarm_states_across_gaps(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    end = dt.datetime(2024, 1, 1, 6, tzinfo=UTC)

    def at(hours, minutes=0):
        return start + dt.timedelta(hours=hours, minutes=minutes)

    points = [
        (at(0, 1), "Invocations", "intake", 50.0),
        (at(2, 1), "Invocations", "intake", 5.0),
        (at(4, 1), "Invocations", "intake", 50.0),
        (at(0, 1), "Duration", "intake", 300000.0),
        (at(0, 6), "Duration", "intake", 300000.0),
        (at(0, 11), "Duration", "intake", 300000.0),
        (at(0, 16), "Duration", "intake", 1000.0),
    ]
    df = spark.createDataFrame(
        [(ts, m, d, v, "Count", ts) for ts, m, d, v in points],
        "ts timestamp, metric_name string, dimension string, value double, unit string, received_at timestamp",
    )
    rules = metrics.rules_frame(spark)
    states = metrics.alarm_states(metrics.rule_values(df, rules), rules, start, end)
    low = [r.state for r in states.filter(F.col("rule") == "low_volume").orderBy("period_start").collect()]
    # hours: 50 ok, gap (breaching), 5 breaching, gap (breaching), 50 ok, gap
    assert low == ["OK", "OK", "ALARM", "ALARM", "OK", "OK"]
    lat = [r.state for r in states.filter(F.col("rule") == "high_latency").orderBy("period_start").limit(5).collect()]
    assert lat == ["OK", "OK", "ALARM", "OK", "OK"]
    jobs = states.filter(F.col("rule") == "job_failures").select("state").distinct().collect()
    assert [r.state for r in jobs] == ["INSUFFICIENT_DATA"]
    changes = metrics.alarm_transitions(states.filter(F.col("rule") == "low_volume")).collect()
    assert [(c.old_state, c.new_state, c.notify) for c in changes] == [
        ("INSUFFICIENT_DATA", "OK", False),
        ("OK", "ALARM", True),
        ("ALARM", "OK", False),
    ]
