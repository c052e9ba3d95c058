"""Claims queries against their reference statements over the landed tables."""

from __future__ import annotations

import pytest

from claimflow.plans import claims
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    ("cleaned_claims", claims.cleaned_claims, claims.CLEANED_CLAIMS_SQL),
    ("monthly_claims_summary", claims.monthly_claims_summary, claims.MONTHLY_CLAIMS_SUMMARY_SQL),
    ("daily_claims_summary", claims.daily_claims_summary, claims.DAILY_CLAIMS_SUMMARY_SQL),
    ("provider_monthly_summary", claims.provider_monthly_summary, claims.PROVIDER_MONTHLY_SUMMARY_SQL),
    ("provider_claim_stats", claims.provider_claim_stats, claims.PROVIDER_CLAIM_STATS_SQL),
    ("patient_risk_tiers", claims.patient_risk_tiers, claims.PATIENT_RISK_TIERS_SQL),
    ("dedupe_claims", claims.dedupe_claims, claims.DEDUPE_CLAIMS_SQL),
    ("hot_provider_daily_load", claims.hot_provider_daily_load, claims.HOT_PROVIDER_DAILY_LOAD_SQL),
    ("top_providers_monthly", claims.top_providers_monthly, claims.TOP_PROVIDERS_MONTHLY_SQL),
    ("resubmitted_claims", claims.resubmitted_claims, claims.RESUBMITTED_CLAIMS_SQL),
    ("provider_risk_mix", claims.provider_risk_mix, claims.PROVIDER_RISK_MIX_SQL),
    ("diagnosis_monthly_trend", claims.diagnosis_monthly_trend, claims.DIAGNOSIS_MONTHLY_TREND_SQL),
    ("claim_status_mix", claims.claim_status_mix, claims.CLAIM_STATUS_MIX_SQL),
    ("claims_etl", claims.claims_etl, claims.CLAIMS_ETL_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale, name, query, sql):
    from tests.conftest import tables_dir

    folder = tables_dir(scale)
    assert_same_rows(query(spark, folder), duckdb_rows(folder, sql))
