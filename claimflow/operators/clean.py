"""Claim lines: de-duplicated deliveries, typed lines and cleaned claims."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import AMOUNT, blank_to_null, clean_code, parse_cents, parse_iso_date
from claimflow.rules import CLAIM_RULES, RAW_COLUMNS, ClaimRules

LINE_KEY = ["source_file", "line_no"]
CODE_COLUMNS = ("claim_id", "patient_id", "provider_id", "diagnosis_code", "procedure_code", "status")
CLEANED_COLUMNS = [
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
]


def only_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Lines with the named value columns; the others are null and aren't read.

    De-duplicating whole rows needs all columns they have, so a query that uses
    few of them drops the rest first. Copies of a line stay equal, and
    every operator still finds its columns."""
    return rows.select(*LINE_KEY, *[F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS])


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): a line delivered twice is one line.

    Deliveries of a line are exact copies (rows equal in source_file and
    line_no are equal in every column), so de-duplicating whole rows gives
    one row per line. That runs as a hash aggregation keyed on the row (a
    key-only dedupe would need a sort-based aggregate to carry the other
    columns), hashes every column so one very large file spreads evenly,
    and yields identical subtrees that Spark reuses across branches.
    """
    return rows.distinct()


def typed_lines(rows: DataFrame) -> DataFrame:
    """Every distinct line with '' read as null, service_date and amount parsed
    (amount rounded to cents) and the other text columns as given. Nothing is dropped."""
    lines = distinct_lines(rows)
    text = [c for c in RAW_COLUMNS if c not in ("service_date", "amount")]
    return lines.select(
        "source_file",
        "line_no",
        *[blank_to_null(c).alias(c) for c in text],
        parse_iso_date(blank_to_null("service_date")).alias("service_date"),
        parse_cents(blank_to_null("amount")).alias("amount"),
    )


def cast_claims(lines: DataFrame) -> DataFrame:
    """Each line's columns in their claim types: '' read as null, service_date
    parsed (exactly yyyy-MM-dd, a real date), amount rounded half up to cents;
    values that do not parse become null. plan_code passes through."""
    return lines.select(
        "source_file",
        "line_no",
        *[blank_to_null(c).alias(c) for c in CODE_COLUMNS],
        parse_iso_date(blank_to_null("service_date")).alias("service_date"),
        parse_cents(blank_to_null("amount")).alias("amount"),
        "plan_code",
    )


def drop_missing_keys(claims: DataFrame) -> DataFrame:
    """Drop lines without a claim id, patient, provider or valid service date."""
    return claims.filter(
        F.col("claim_id").isNotNull()
        & F.col("patient_id").isNotNull()
        & F.col("provider_id").isNotNull()
        & F.col("service_date").isNotNull()
    )


def standardize_codes(claims: DataFrame) -> DataFrame:
    """Trim and upper-case ids and codes; an all-space id becomes ''."""
    return claims.withColumns({c: clean_code(c) for c in CODE_COLUMNS})


def filter_amount_range(claims: DataFrame, rules: ClaimRules = CLAIM_RULES) -> DataFrame:
    """Keep amounts strictly inside the range (null amounts go), as decimal(10,2)."""
    kept = claims.filter(
        (F.col("amount") > F.lit(rules.min_amount_exclusive)) & (F.col("amount") < F.lit(rules.max_amount_exclusive))
    )
    return kept.withColumn("amount", F.col("amount").cast(AMOUNT))


def clean_lines(lines: DataFrame, rules: ClaimRules = CLAIM_RULES) -> DataFrame:
    """Cleaned claims from already de-duplicated lines."""
    typed = cast_claims(lines)
    cleaned = filter_amount_range(standardize_codes(drop_missing_keys(typed)), rules)
    return cleaned.select(*CLEANED_COLUMNS)


def clean_claims(rows: DataFrame, rules: ClaimRules = CLAIM_RULES) -> DataFrame:
    """Typed, standardized claims: lines without an id, patient, provider, a
    valid yyyy-MM-dd date or an amount strictly inside the range are dropped.

    Lines are de-duplicated first, so parsing runs after the shuffle, spread
    over all tasks even when the input is a few large files.
    """
    return clean_lines(distinct_lines(rows), rules)
