"""Hand-built claim lines around every threshold of cleaning, enrichment,
risk tiers, de-duplication and the quality score. All rows are made up for
the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from claimflow.operators.clean import clean_claims, typed_lines
from claimflow.operators.enrich import add_categories, enrich_claims, patient_totals

RAW = "source_file string, line_no bigint, claim_id string, patient_id string, provider_id string, service_date string, diagnosis_code string, procedure_code string, amount string, status string, plan_code string"


def raw_rows(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        base = {
            "source_file": "claims/a.csv",
            "line_no": i,
            "claim_id": f"CLM{i:08d}",
            "patient_id": "PAT000001",
            "provider_id": "PRV000001",
            "service_date": "2024-01-15",
            "diagnosis_code": "A01.1",
            "procedure_code": "99213",
            "amount": "100.00",
            "status": "submitted",
            "plan_code": None,
        }
        base.update(r)
        full.append(tuple(base[k] for k in base))
    return spark.createDataFrame(full, RAW)


def test_amount_boundaries_and_rounding(spark):
    amounts = ["0.005", "999999.99", "0.004", "999999.995", "1000000.00", "abc", None, " 12.5 ", "+3", "1,234.00", "$5.00", "", "64.328"]
    df = clean_claims(raw_rows(spark, [{"amount": a} for a in amounts]))
    kept = {r.line_no: r.amount for r in df.collect()}
    assert kept == {
        1: Decimal("0.01"),
        2: Decimal("999999.99"),
        8: Decimal("12.50"),
        9: Decimal("3.00"),
        13: Decimal("64.33"),
    }
    assert dict(df.dtypes)["amount"] == "decimal(10,2)"


def test_keys_dates_and_standardizing(spark):
    rows = [
        {"claim_id": "   "},
        {"claim_id": ""},
        {"service_date": "2024-02-30"},
        {"service_date": "2024-1-5"},
        {"service_date": " 2024-01-05 "},
        {"service_date": "01/05/2024"},
        {"patient_id": None},
        {"provider_id": " prv000002 ", "status": " approved ", "diagnosis_code": "a01.1"},
    ]
    out = {r.line_no: r for r in clean_claims(raw_rows(spark, rows)).collect()}
    assert sorted(out) == [1, 5, 8]
    assert out[1].claim_id == ""
    assert out[5].service_date == dt.date(2024, 1, 5)
    assert (out[8].provider_id, out[8].status, out[8].diagnosis_code) == ("PRV000002", "APPROVED", "A01.1")


def test_repeated_delivery_counts_once(spark):
    rows = raw_rows(spark, [{}, {}])
    doubled = rows.unionByName(rows.filter(F.col("line_no") == 1))
    assert clean_claims(doubled).count() == 2
    assert typed_lines(doubled).count() == 2


def test_categories_and_bands(spark):
    rows = [
        {"diagnosis_code": "a01.1", "amount": "99.99"},
        {"diagnosis_code": "B20.0", "amount": "100.00"},
        {"diagnosis_code": None, "amount": "1000.00"},
        {"diagnosis_code": "S72.001", "amount": "10000.00"},
    ]
    out = {r.line_no: (r.diagnosis_category, r.amount_category) for r in add_categories(clean_claims(raw_rows(spark, rows))).collect()}
    assert out == {1: ("Infectious", "Low"), 2: ("Other", "Medium"), 3: ("Other", "High"), 4: ("Injury", "Very High")}


def _patient_claims(spark, patient, n, total_cents):
    per = total_cents // n
    amounts = [per] * (n - 1) + [total_cents - per * (n - 1)]
    return [{"patient_id": patient, "claim_id": f"CLM{patient[-3:]}{i:05d}", "amount": f"{a // 100}.{a % 100:02d}"} for i, a in enumerate(amounts)]


def test_risk_tiers_are_strict(spark):
    cases = {
        "PAT000101": (11, 5_000_001, "High"),
        "PAT000102": (11, 5_000_000, "Medium"),
        "PAT000103": (10, 6_000_000, "Medium"),
        "PAT000104": (6, 1_000, "Medium"),
        "PAT000105": (1, 2_000_001, "Medium"),
        "PAT000106": (5, 2_000_000, "Low"),
    }
    rows = []
    for patient, (n, cents, _) in cases.items():
        rows += _patient_claims(spark, patient, n, cents)
    tiers = {r.patient_id: r.risk_score for r in patient_totals(clean_claims(raw_rows(spark, rows))).collect()}
    assert tiers == {p: c[2] for p, c in cases.items()}


def test_enrichment_totals_match_group_totals(spark):
    rows = [{"provider_id": "PRV000001", "amount": "10.00"}, {"provider_id": "PRV000001", "amount": "20.01"}, {"provider_id": "PRV000002", "amount": "5.00"}]
    claims = clean_claims(raw_rows(spark, rows))
    out = {r.line_no: r for r in enrich_claims(claims, "run-1", dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)).collect()}
    assert out[1].provider_total_amount == Decimal("30.01") and out[1].provider_claim_count == 2
    assert out[1].provider_avg_amount == Decimal("15.005000")
    assert out[3].provider_claim_count == 1
    assert out[1].days_since_service == (dt.date(2024, 6, 1) - dt.date(2024, 1, 15)).days
