"""Enrichment of cleaned claims: calendar, age, categories, provider and
patient totals, and the patient risk tier.

Provider and patient totals are computed with a grouped aggregation (partial
aggregation on every map task, so a provider holding a third of all claims
costs no more than any other) and joined back through a size-checked join,
instead of a window whose partition would put the hot provider in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.categories import amount_category, diagnosis_category, risk_tier
from claimflow.functions.parsing import CENTS
from claimflow.functions.timefns import ts_literal
from claimflow.operators.joins import join_checked
from claimflow.rules import CLAIM_RULES, DATA_SOURCE, DEFAULT_RUN_TS, ETL_VERSION, ClaimRules

AVG_AMOUNT = T.DecimalType(14, 6)
# For amounts that aren't limited to the accepted range.
WIDE_AVG_AMOUNT = T.DecimalType(26, 6)

ETL_COLUMNS = [
    "source_file",
    "line_no",
    "claim_id",
    "patient_id",
    "provider_id",
    "service_date",
    "diagnosis_code",
    "procedure_code",
    "amount",
    "status",
    "plan_code",
    "processed_date",
    "job_run_id",
    "service_year",
    "service_month",
    "service_quarter",
    "days_since_service",
    "diagnosis_category",
    "amount_category",
    "provider_total_amount",
    "provider_claim_count",
    "provider_avg_amount",
    "is_summary",
    "patient_total_claims",
    "patient_total_amount",
    "risk_score",
    "etl_version",
    "data_source",
]


def mean_amount(amount: str = "amount") -> "F.Column":
    """Mean of a cents amount as decimal(14,6), rounded half up."""
    return F.avg(amount).cast(AVG_AMOUNT)


def add_calendar(df: DataFrame, as_of: _dt.date) -> DataFrame:
    return df.withColumns(
        {
            "service_year": F.year("service_date"),
            "service_month": F.month("service_date"),
            "service_quarter": F.quarter("service_date"),
            "days_since_service": F.datediff(F.lit(as_of), F.col("service_date")),
        }
    )


def add_categories(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "diagnosis_category": diagnosis_category(F.col("diagnosis_code")),
            "amount_category": amount_category(F.col("amount")),
        }
    )


def stamp_lineage(df: DataFrame, run_id: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Run lineage and fixed markers of the detail table."""
    return df.withColumns(
        {
            "processed_date": ts_literal(run_ts),
            "job_run_id": F.lit(run_id),
            "is_summary": F.lit(False),
            "etl_version": F.lit(ETL_VERSION),
            "data_source": F.lit(DATA_SOURCE),
        }
    )


def provider_totals(claims: DataFrame) -> DataFrame:
    """Per provider: amount total, claim count and average amount."""
    return claims.groupBy("provider_id").agg(
        F.sum("amount").cast(CENTS).alias("provider_total_amount"),
        F.count(F.lit(1)).alias("provider_claim_count"),
        mean_amount().alias("provider_avg_amount"),
    )


def patient_totals(claims: DataFrame, rules: ClaimRules = CLAIM_RULES) -> DataFrame:
    """Per patient: claim count, amount total and risk tier."""
    totals = claims.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("patient_total_claims"),
        F.sum("amount").cast(CENTS).alias("patient_total_amount"),
    )
    return totals.withColumn(
        "risk_score", risk_tier(F.col("patient_total_claims"), F.col("patient_total_amount"), rules)
    )


def enrich_claims(
    claims: DataFrame,
    run_id: str,
    run_ts: _dt.datetime = DEFAULT_RUN_TS,
    rules: ClaimRules = CLAIM_RULES,
) -> DataFrame:
    """Cleaned claims with every derived column of the detail table.

    `claims` should be persisted by the caller: it feeds the totals and the
    detail rows, and the totals are counted to decide how to join them.
    """
    as_of = (run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=_dt.timezone.utc)).astimezone(_dt.timezone.utc).date()
    base = stamp_lineage(add_categories(add_calendar(claims, as_of)), run_id, run_ts)
    with_providers = join_checked(base, provider_totals(claims), "provider_id", "left")
    with_patients = join_checked(with_providers, patient_totals(claims, rules), "patient_id", "left")
    return with_patients.select(*ETL_COLUMNS)
