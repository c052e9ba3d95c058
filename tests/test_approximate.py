"""Approximate queries against exact answers computed the brute-force way."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from claimflow.plans import claims
from tests.conftest import tables_dir


def test_approx_unique_patients_within_tolerance(spark):
    folder = tables_dir("sf0.01")
    keys = ["service_year", "service_month", "diagnosis_category"]
    approx = claims.approx_monthly_unique_patients(spark, folder)
    exact = claims.monthly_claims_summary(spark, folder).select(*keys, F.col("claim_count").alias("exact_count"), "unique_patients")
    rows = approx.join(exact, keys).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.claim_count == r.exact_count
        if r.unique_patients <= 100:
            assert abs(r.approx_unique_patients - r.unique_patients) <= 1
        else:
            assert abs(r.approx_unique_patients - r.unique_patients) <= 0.05 * r.unique_patients


def _check_quantiles(values, got, qs, count):
    values = sorted(values)
    n = len(values)
    assert count == n
    for q, v in zip(qs, got):
        target = q * n
        if n <= 100:
            expected = values[max(0, math.ceil(target) - 1)]
            assert v == expected, (q, v, expected)
        else:
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_amount_quantiles_are_ranked_values(spark):
    folder = tables_dir("sf0.01")
    out = {r.diagnosis_category: r for r in claims.amount_quantiles_by_category(spark, folder).collect()}
    detail = claims.categorized(spark, folder).select("diagnosis_category", "amount").collect()
    groups: dict[str, list] = {}
    for r in detail:
        groups.setdefault(r.diagnosis_category, []).append(r.amount)
    assert set(groups) == set(out)
    for cat, values in groups.items():
        r = out[cat]
        _check_quantiles(values, [r.p50, r.p90, r.p99], [0.5, 0.9, 0.99], r.claims)
