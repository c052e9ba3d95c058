"""Claims queries over the landed tables: cleaning, the batch detail, rollups
and analyst views. Each takes a session and the folder holding the tables.

Every query here also has a reference statement in plain SQL (the ``*_SQL``
constants) over the same tables, used by the test suite as an independent
statement of what the query returns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import analytics, rollups
from claimflow.operators.clean import clean_claims
from claimflow.operators.enrich import add_calendar, add_categories, enrich_claims, patient_totals, provider_totals
from claimflow.rules import DEFAULT_RUN_TS
from claimflow.sources.tables import read_table

DEFAULT_RUN_ID = "claims-etl-manual"


def _as_of(run_ts: _dt.datetime) -> _dt.date:
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=_dt.timezone.utc)
    return run_ts.astimezone(_dt.timezone.utc).date()


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claim lines turned into typed, standardized claims."""
    return clean_claims(read_table(spark, tables_dir, "claim_rows"))


def categorized(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cleaned claims with service calendar and categories (no totals), the
    input of every rollup."""
    return add_categories(add_calendar(cleaned(spark, tables_dir), _as_of(run_ts)))


def cleaned_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir)


def claims_etl(
    spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID, run_ts: _dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """The enriched claims detail the batch job writes (see plans.jobs for the
    job with its sinks). Cleaned claims are persisted (memory, spilling to
    disk): the provider and patient totals are measured before they are
    joined, and both read the same cleaned lines."""
    claims = cleaned(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return enrich_claims(claims, run_id, run_ts)


def daily_claims_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.daily_summary(categorized(spark, tables_dir))


def monthly_claims_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.monthly_summary(categorized(spark, tables_dir))


def provider_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.provider_monthly_summary(categorized(spark, tables_dir))


def provider_claim_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_totals(cleaned(spark, tables_dir))


def patient_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_totals(cleaned(spark, tables_dir))


def dedupe_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dedupe_claims(cleaned(spark, tables_dir))


def resubmitted_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.resubmitted_claims(cleaned(spark, tables_dir))


def top_providers_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_providers_monthly(provider_monthly_summary(spark, tables_dir), k)


def provider_risk_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    claims = cleaned(spark, tables_dir)
    return analytics.provider_risk_mix(claims, patient_totals(claims))


def diagnosis_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.diagnosis_monthly_trend(monthly_claims_summary(spark, tables_dir))


def hot_provider_daily_load(spark: SparkSession, tables_dir: str, provider: str = "PRV400117") -> DataFrame:
    return analytics.hot_provider_daily_load(cleaned(spark, tables_dir), provider)


def claim_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.status_mix(categorized(spark, tables_dir))


def approx_monthly_unique_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.approx_monthly_unique_patients(categorized(spark, tables_dir))


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.amount_quantiles(categorized(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect) over the tables registered as views.

CLEANED_CLAIMS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (source_file, line_no) * FROM claim_rows
), parsed AS (
  SELECT source_file, line_no,
    NULLIF(claim_id, '') AS claim_id, NULLIF(patient_id, '') AS patient_id,
    NULLIF(provider_id, '') AS provider_id, NULLIF(diagnosis_code, '') AS diagnosis_code,
    NULLIF(procedure_code, '') AS procedure_code, NULLIF(status, '') AS status,
    CASE WHEN regexp_full_match(trim(service_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(service_date) AS DATE) END AS service_date,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(amount) AS DECIMAL(20, 2)) END AS amount,
    plan_code
  FROM lines
)
SELECT source_file, line_no, upper(trim(claim_id)) AS claim_id, upper(trim(patient_id)) AS patient_id,
  upper(trim(provider_id)) AS provider_id, service_date, upper(trim(diagnosis_code)) AS diagnosis_code,
  upper(trim(procedure_code)) AS procedure_code, CAST(amount AS DECIMAL(10, 2)) AS amount,
  upper(trim(status)) AS status, plan_code
FROM parsed
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
  AND service_date IS NOT NULL AND amount > 0 AND amount < 1000000
"""

_CATEGORIZED_SQL = (
    "WITH c AS (" + CLEANED_CLAIMS_SQL + r"""),
cat AS (
  SELECT *, CAST(year(service_date) AS INTEGER) AS service_year,
    CAST(month(service_date) AS INTEGER) AS service_month,
    CASE substr(diagnosis_code, 1, 1)
      WHEN 'A' THEN 'Infectious' WHEN 'C' THEN 'Oncology' WHEN 'E' THEN 'Endocrine'
      WHEN 'I' THEN 'Circulatory' WHEN 'J' THEN 'Respiratory' WHEN 'K' THEN 'Digestive'
      WHEN 'M' THEN 'Musculoskeletal' WHEN 'N' THEN 'Genitourinary' WHEN 'S' THEN 'Injury'
      ELSE 'Other' END AS diagnosis_category
  FROM c
)
"""
)

MONTHLY_CLAIMS_SUMMARY_SQL = (
    _CATEGORIZED_SQL
    + """
SELECT service_year, service_month, diagnosis_category, count(*) AS claim_count,
  CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
  CAST(CAST(sum(amount) AS DECIMAL(38, 2)) / count(*) AS DECIMAL(14, 6)) AS avg_amount,
  count(DISTINCT patient_id) AS unique_patients
FROM cat GROUP BY ALL
"""
)

DAILY_CLAIMS_SUMMARY_SQL = (
    _CATEGORIZED_SQL
    + """
SELECT service_date, diagnosis_category, count(*) AS claim_count,
  CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
  CAST(CAST(sum(amount) AS DECIMAL(38, 2)) / count(*) AS DECIMAL(14, 6)) AS avg_amount,
  count(DISTINCT patient_id) AS unique_patients, count(DISTINCT provider_id) AS unique_providers,
  true AS is_summary
FROM cat GROUP BY ALL
"""
)

PROVIDER_MONTHLY_SUMMARY_SQL = (
    _CATEGORIZED_SQL
    + """
SELECT provider_id, service_year, service_month, count(*) AS claim_count,
  CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
  count(DISTINCT patient_id) AS unique_patients, count(DISTINCT diagnosis_category) AS diagnosis_variety
FROM cat GROUP BY ALL
"""
)

PROVIDER_CLAIM_STATS_SQL = (
    "WITH c AS ("
    + CLEANED_CLAIMS_SQL
    + """)
SELECT provider_id, CAST(sum(amount) AS DECIMAL(20, 2)) AS provider_total_amount,
  count(*) AS provider_claim_count,
  CAST(CAST(sum(amount) AS DECIMAL(38, 2)) / count(*) AS DECIMAL(14, 6)) AS provider_avg_amount
FROM c GROUP BY provider_id
"""
)

PATIENT_RISK_TIERS_SQL = (
    "WITH c AS ("
    + CLEANED_CLAIMS_SQL
    + """), t AS (
SELECT patient_id, count(*) AS patient_total_claims, CAST(sum(amount) AS DECIMAL(20, 2)) AS patient_total_amount
FROM c GROUP BY patient_id)
SELECT *, CASE WHEN patient_total_claims > 10 AND patient_total_amount > 50000 THEN 'High'
  WHEN patient_total_claims > 5 OR patient_total_amount > 20000 THEN 'Medium' ELSE 'Low' END AS risk_score
FROM t
"""
)

DEDUPE_CLAIMS_SQL = (
    "WITH c AS ("
    + CLEANED_CLAIMS_SQL
    + """)
SELECT source_file, line_no, claim_id, patient_id, provider_id, service_date, diagnosis_code,
  procedure_code, amount, status, plan_code
FROM c
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY service_date DESC NULLS LAST,
  amount DESC NULLS LAST, status DESC NULLS LAST, patient_id DESC NULLS LAST, provider_id DESC NULLS LAST,
  diagnosis_code DESC NULLS LAST, procedure_code DESC NULLS LAST, source_file DESC NULLS LAST,
  line_no DESC NULLS LAST) = 1
"""
)

HOT_PROVIDER_DAILY_LOAD_SQL = (
    "WITH c AS ("
    + CLEANED_CLAIMS_SQL
    + """)
SELECT service_date,
  count(*) FILTER (WHERE provider_id = 'PRV400117') AS provider_claims,
  CAST(coalesce(sum(amount) FILTER (WHERE provider_id = 'PRV400117'), 0) AS DECIMAL(20, 2)) AS provider_amount,
  count(*) FILTER (WHERE provider_id <> 'PRV400117') AS other_claims,
  CAST(coalesce(sum(amount) FILTER (WHERE provider_id <> 'PRV400117'), 0) AS DECIMAL(20, 2)) AS other_amount,
  CAST(count(*) FILTER (WHERE provider_id = 'PRV400117') AS DOUBLE) / count(*) AS provider_share
FROM c GROUP BY service_date
"""
)

TOP_PROVIDERS_MONTHLY_SQL = (
    "WITH p AS ("
    + PROVIDER_MONTHLY_SUMMARY_SQL
    + """), m AS (SELECT service_year, service_month, sum(total_amount) AS month_total FROM p GROUP BY ALL)
SELECT p.service_year, p.service_month,
  CAST(row_number() OVER (PARTITION BY p.service_year, p.service_month
       ORDER BY total_amount DESC, claim_count DESC, provider_id ASC) AS INTEGER) AS rank,
  provider_id, total_amount, claim_count,
  CAST(total_amount AS DOUBLE) / CAST(month_total AS DOUBLE) AS share_of_month
FROM p JOIN m USING (service_year, service_month)
QUALIFY rank <= 10
"""
)

RESUBMITTED_CLAIMS_SQL = (
    "WITH d AS ("
    + DEDUPE_CLAIMS_SQL
    + "), c AS ("
    + CLEANED_CLAIMS_SQL
    + """)
SELECT claim_id, count(*) AS lines, count(DISTINCT c.source_file) AS files, min(c.service_date) AS first_service_date,
  max(c.service_date) AS last_service_date, count(DISTINCT c.amount) AS distinct_amounts,
  count(DISTINCT c.status) AS distinct_statuses, count(DISTINCT c.patient_id) AS patients,
  any_value(d.status) AS kept_status
FROM c JOIN d USING (claim_id)
GROUP BY claim_id HAVING count(*) >= 2
"""
)

PROVIDER_RISK_MIX_SQL = (
    "WITH t AS ("
    + PATIENT_RISK_TIERS_SQL
    + "), c AS ("
    + CLEANED_CLAIMS_SQL
    + """), p AS (SELECT provider_id, patient_id, count(*) AS n FROM c GROUP BY ALL)
SELECT provider_id, sum(n) AS claims, count(*) AS patients,
  count(*) FILTER (WHERE risk_score = 'High') AS high_risk_patients,
  count(*) FILTER (WHERE risk_score = 'Medium') AS medium_risk_patients,
  count(*) FILTER (WHERE risk_score = 'Low') AS low_risk_patients
FROM p JOIN t USING (patient_id) GROUP BY provider_id
"""
)

DIAGNOSIS_MONTHLY_TREND_SQL = (
    "WITH m AS ("
    + MONTHLY_CLAIMS_SUMMARY_SQL
    + """)
SELECT m.service_year, m.service_month, m.diagnosis_category, m.claim_count, m.total_amount,
  p.claim_count AS prev_claim_count, p.total_amount AS prev_total_amount,
  CASE WHEN p.claim_count <> 0 THEN 100.0 * (m.claim_count - p.claim_count) / p.claim_count END AS claim_change_pct,
  CASE WHEN p.total_amount <> 0 THEN 100.0 * (CAST(m.total_amount AS DOUBLE) - CAST(p.total_amount AS DOUBLE))
       / CAST(p.total_amount AS DOUBLE) END AS amount_change_pct
FROM m LEFT JOIN m AS p ON p.diagnosis_category = m.diagnosis_category
  AND p.service_year * 12 + p.service_month = m.service_year * 12 + m.service_month - 1
"""
)

CLAIM_STATUS_MIX_SQL = (
    _CATEGORIZED_SQL
    + """, s AS (SELECT service_year, service_month, status, count(*) AS claims, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
      FROM cat GROUP BY ALL)
SELECT s.*, CAST(claims AS DOUBLE) / sum(claims) OVER (PARTITION BY service_year, service_month) AS share_of_month FROM s
"""
)

CLAIMS_ETL_SQL = (
    "WITH c AS ("
    + CLEANED_CLAIMS_SQL
    + """), pt AS (
  SELECT provider_id, CAST(sum(amount) AS DECIMAL(20, 2)) AS provider_total_amount, count(*) AS provider_claim_count,
    CAST(CAST(sum(amount) AS DECIMAL(38, 2)) / count(*) AS DECIMAL(14, 6)) AS provider_avg_amount
  FROM c GROUP BY provider_id
), pa AS (
  SELECT patient_id, count(*) AS patient_total_claims, CAST(sum(amount) AS DECIMAL(20, 2)) AS patient_total_amount FROM c GROUP BY patient_id
)
SELECT c.source_file, c.line_no, c.claim_id, c.patient_id, c.provider_id, c.service_date, c.diagnosis_code, c.procedure_code,
  c.amount, c.status, c.plan_code, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS processed_date, 'claims-etl-manual' AS job_run_id,
  CAST(year(c.service_date) AS INTEGER) AS service_year, CAST(month(c.service_date) AS INTEGER) AS service_month,
  CAST(quarter(c.service_date) AS INTEGER) AS service_quarter, CAST(DATE '2024-04-01' - c.service_date AS INTEGER) AS days_since_service,
  CASE substr(c.diagnosis_code, 1, 1)
    WHEN 'A' THEN 'Infectious' WHEN 'C' THEN 'Oncology' WHEN 'E' THEN 'Endocrine'
    WHEN 'I' THEN 'Circulatory' WHEN 'J' THEN 'Respiratory' WHEN 'K' THEN 'Digestive'
    WHEN 'M' THEN 'Musculoskeletal' WHEN 'N' THEN 'Genitourinary' WHEN 'S' THEN 'Injury'
    ELSE 'Other' END AS diagnosis_category,
  CASE WHEN c.amount < 100 THEN 'Low' WHEN c.amount < 1000 THEN 'Medium' WHEN c.amount < 10000 THEN 'High' ELSE 'Very High' END
    AS amount_category,
  pt.provider_total_amount, pt.provider_claim_count, pt.provider_avg_amount, false AS is_summary,
  pa.patient_total_claims, pa.patient_total_amount,
  CASE WHEN pa.patient_total_claims > 10 AND pa.patient_total_amount > 50000 THEN 'High'
    WHEN pa.patient_total_claims > 5 OR pa.patient_total_amount > 20000 THEN 'Medium' ELSE 'Low' END AS risk_score,
  '1.0' AS etl_version, 'healthcare_claims' AS data_source
FROM c JOIN pt USING (provider_id) JOIN pa USING (patient_id)
"""
)
