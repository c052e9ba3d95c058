"""Derived labels: diagnosis category, amount band and patient risk tier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.rules import (
    AMOUNT_BANDS,
    CLAIM_RULES,
    DIAGNOSIS_CATEGORIES,
    OTHER_CATEGORY,
    TOP_AMOUNT_BAND,
    ClaimRules,
)


def diagnosis_category(code: Column) -> Column:
    """Category by the first letter of a cleaned diagnosis code; null and unknown are Other."""
    first = F.substring(code, 1, 1)
    expr = None
    for letter, name in DIAGNOSIS_CATEGORIES:
        expr = (F.when if expr is None else expr.when)(first == letter, F.lit(name))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def amount_category(amount: Column) -> Column:
    expr = None
    for bound, name in AMOUNT_BANDS:
        expr = (F.when if expr is None else expr.when)(amount < bound, F.lit(name))
    return expr.otherwise(F.lit(TOP_AMOUNT_BAND))


def risk_tier(claims: Column, total: Column, rules: ClaimRules = CLAIM_RULES) -> Column:
    """High when both frequency and spend are high; Medium when either is elevated; else Low.
    All comparisons are strict."""
    return (
        F.when((claims > rules.risk_high_claims) & (total > rules.risk_high_amount), F.lit("High"))
        .when((claims > rules.risk_medium_claims) | (total > rules.risk_medium_amount), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
