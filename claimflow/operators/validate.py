"""File validation: schema, per-line format and value checks, error rates,
issue samples, business rules, verdicts, recommendations and reports.

Lines are checked as received (untrimmed, case-sensitive). Only columns in
the file's own header are checked. Every per-file figure comes from two
grouped aggregations over the checked lines (one for line counts, one for
duplicate ids), joined to the file catalog, which is one row per file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.parsing import blank_to_null, full_match, grouped_amount, parse_exact_number, parse_lenient_date
from claimflow.functions.timefns import key_digits, ts_literal, utc_compact
from claimflow.operators.clean import distinct_lines
from claimflow.rules import (
    CLAIM_RULES,
    DEFAULT_AS_OF,
    DEFAULT_RUN_TS,
    FIELD_PATTERNS,
    REQUIRED_FIELDS,
    RULES_CHECKED,
    VALID_STATUSES,
    ClaimRules,
)

SAMPLE_TYPE = "array<struct<row:bigint,errors:array<string>>>"


def claims_files(files: DataFrame) -> DataFrame:
    """The file catalog restricted to claims files (those with a header)."""
    return files.filter(F.col("header").isNotNull()).select(
        F.col("object_key").alias("source_file"), "bucket", "object_size", "landed_at", "header"
    )


def schema_check(files: DataFrame) -> DataFrame:
    """Per claims file: required, actual, missing and extra columns."""
    required = F.array(*[F.lit(c) for c in REQUIRED_FIELDS])
    header = F.col("header")
    missing = F.filter(required, lambda x: ~F.array_contains(header, x))
    return claims_files(files).select(
        "source_file",
        required.alias("required_fields"),
        header.alias("actual_fields"),
        missing.alias("missing_fields"),
        F.filter(header, lambda x: ~F.array_contains(required, x)).alias("extra_fields"),
        F.size(header).alias("field_count"),
        (F.size(missing) == 0).alias("is_valid"),
    )


def validation_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Each distinct line with its file's header; the catalog side is one row
    per file, which the planner broadcasts while it is small."""
    headers = claims_files(files).select("source_file", "header")
    return distinct_lines(rows).join(headers, "source_file", "left")


def _in_header(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("header"), F.lit(field)), F.lit(False))


def row_checks(lines: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, rules: ClaimRules = CLAIM_RULES) -> DataFrame:
    """Per line: ordered `errors`, `warnings`, `is_valid`, plus the flags the
    business rules count (`status_invalid`, `over_violation_amount`)."""
    present = {f: _in_header(f) for f in REQUIRED_FIELDS}
    value = {f: blank_to_null(f) for f in REQUIRED_FIELDS}
    given = {f: present[f] & value[f].isNotNull() for f in REQUIRED_FIELDS}
    number = parse_exact_number(F.col("amount"))
    date = parse_lenient_date(F.col("service_date"))

    errors = [F.when(present[f] & value[f].isNull(), F.lit(f"Missing required field: {f}")) for f in REQUIRED_FIELDS]
    errors += [
        F.when(given[f] & ~full_match(F.col(f), pattern), F.concat(F.lit(f"Invalid format for {f}: "), F.col(f)))
        for f, pattern in FIELD_PATTERNS
    ]
    errors += [
        F.when(given["amount"] & number.isNull(), F.concat(F.lit("Invalid amount format: "), F.col("amount"))),
        F.when(given["amount"] & (number <= 0), F.lit("Amount must be positive")),
        F.when(given["service_date"] & date.isNull(), F.concat(F.lit("Invalid service date: "), F.col("service_date"))),
        F.when(given["service_date"] & (date > F.lit(as_of)), F.lit("Service date cannot be in the future")),
    ]
    warnings = [
        F.when(
            given["amount"] & (number > F.lit(rules.high_amount_warning)),
            F.concat(F.lit("High amount detected: $"), grouped_amount(F.col("amount"), number)),
        )
    ]
    status_ok = F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))
    return lines.select(
        "source_file",
        "line_no",
        "claim_id",
        F.array_compact(F.array(*errors)).alias("errors"),
        F.array_compact(F.array(*warnings)).alias("warnings"),
        F.when(present["status"], ~status_ok).alias("status_invalid"),
        F.when(present["procedure_code"] & present["amount"], F.coalesce(number > F.lit(rules.high_amount_violation), F.lit(False))).alias(
            "over_violation_amount"
        ),
    ).withColumn("is_valid", F.size("errors") == 0)


def line_stats(checks: DataFrame) -> DataFrame:
    """Per file, in one aggregation: totals, valid lines, warning lines, invalid
    statuses and amounts above the business-rule limit."""
    return checks.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(F.size("warnings") > 0).alias("warning_records"),
        F.count_if(F.col("status_invalid")).alias("invalid_status_rows"),
        F.count_if(F.col("over_violation_amount")).alias("high_amount_rows"),
    )


def duplicate_rows(lines: DataFrame) -> DataFrame:
    """Per file: lines whose claim id (as given; null and '' being one missing
    value) is shared with another line of the file."""
    per_id = lines.groupBy("source_file", blank_to_null("claim_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("source_file").agg(F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicate_rows"))


def issue_samples(checks: DataFrame, k: int = CLAIM_RULES.issue_sample_size) -> DataFrame:
    """Per file: the first k lines with errors and the first k with warnings.

    The rank filter is applied per task before the shuffle (a window group
    limit), so at most k rows per file and task are exchanged.
    """
    by_line = Window.partitionBy("source_file").orderBy("line_no")

    def first_k(flag: Column, messages: str, name: str) -> DataFrame:
        return (
            checks.filter(flag)
            .select("source_file", "line_no", F.col(messages).alias("msgs"))
            .withColumn("_rn", F.row_number().over(by_line))
            .filter(F.col("_rn") <= k)
            .groupBy("source_file")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("line_no").alias("row"), F.col("msgs").alias("errors")))).alias(name))
        )

    errors = first_k(F.size("errors") > 0, "errors", "error_samples")
    warnings = first_k(F.size("warnings") > 0, "warnings", "warning_samples")
    return errors.join(warnings, "source_file", "full")


def _count(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def file_results(
    rows: DataFrame,
    files: DataFrame,
    as_of: _dt.date = DEFAULT_AS_OF,
    rules: ClaimRules = CLAIM_RULES,
    with_samples: bool = False,
) -> DataFrame:
    """One row per claims file (files without lines included) with schema,
    error-rate, business-rule and verdict columns."""
    lines = validation_lines(rows, files)
    checks = row_checks(lines, as_of, rules)
    stats = line_stats(checks)
    dups = duplicate_rows(lines)
    base = schema_check(files).join(claims_files(files).select("source_file", "bucket", "object_size", "landed_at"), "source_file")
    out = base.join(stats, "source_file", "left").join(dups, "source_file", "left")
    if with_samples:
        out = out.join(issue_samples(checks, rules.issue_sample_size), "source_file", "left")
    total = _count("total_records")
    valid = _count("valid_records")
    error_rate = F.when(total > 0, 100.0 * (total - valid).cast("double") / total.cast("double")).otherwise(F.lit(0.0))
    has = {f: F.array_contains(F.col("actual_fields"), F.lit(f)) for f in ("claim_id", "status", "procedure_code", "amount")}
    dup_n, status_n, high_n = _count("duplicate_rows"), _count("invalid_status_rows"), _count("high_amount_rows")
    violations = F.array_compact(
        F.array(
            F.when(has["claim_id"] & (dup_n > 0), F.format_string("Found %d duplicate claim IDs", dup_n)),
            F.when(has["status"] & (status_n > 0), F.format_string("Found %d records with invalid status", status_n)),
            F.when(
                has["procedure_code"] & has["amount"] & (high_n > 0),
                F.format_string("Found %d procedures with amounts over $50,000", high_n),
            ),
        )
    )
    out = out.withColumns(
        {
            "total_records": total,
            "valid_records": valid,
            "error_records": total - valid,
            "warning_records": _count("warning_records"),
            "duplicate_rows": dup_n,
            "invalid_status_rows": status_n,
            "high_amount_rows": high_n,
            "error_rate": error_rate,
            "passed": error_rate <= F.lit(rules.max_error_rate),
            "violations": violations,
            "rules_checked": F.array(*[F.lit(r) for r in RULES_CHECKED]),
        }
    )
    out = out.withColumns(
        {
            "schema_valid": F.col("is_valid"),
            "rules_valid": F.size("violations") == 0,
            "quality_valid": F.col("passed"),
        }
    )
    out = out.withColumn(
        "overall_status",
        F.when(F.col("schema_valid") & F.col("quality_valid") & F.col("rules_valid"), F.lit("PASSED")).otherwise(F.lit("FAILED")),
    )
    out = out.withColumn("recommendations", recommendations(rules))
    if with_samples:
        empty = F.array().cast(SAMPLE_TYPE)
        out = out.withColumns(
            {
                "error_samples": F.coalesce(F.col("error_samples"), empty),
                "warning_samples": F.coalesce(F.col("warning_samples"), empty),
            }
        )
    return out


def recommendations(rules: ClaimRules = CLAIM_RULES) -> Column:
    """Ordered advice from a verdict row's columns."""
    return F.array_compact(
        F.array(
            F.when(~F.col("schema_valid"), F.lit("Fix schema issues before reprocessing")),
            F.when(F.col("error_rate") > F.lit(rules.review_error_rate), F.lit("Review data quality issues")),
            F.when(~F.col("rules_valid"), F.lit("Address business rule violations")),
            F.when(F.col("warning_records") > 0, F.lit("Review warnings for potential data issues")),
        )
    )


def verdict_columns() -> list:
    """Columns of a file verdict, from a `file_results` row."""
    return [
        "source_file",
        F.col("object_size").alias("file_size"),
        F.col("total_records").alias("rows"),
        F.col("field_count").alias("columns"),
        "schema_valid",
        "quality_valid",
        "rules_valid",
        "overall_status",
        "valid_records",
        "error_records",
        "error_rate",
        "warning_records",
    ]


def file_path(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def report_rows(results: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS, environment: str = "prod") -> DataFrame:
    """Flat report columns per file plus the nested JSON document."""
    generated = ts_literal(run_ts)
    report_id = F.concat(F.lit("VAL_"), utc_compact(generated, "_"), F.lit("_"), key_digits(F.col("source_file")))
    path = file_path(F.col("bucket"), F.col("source_file"))
    flat = results.withColumns(
        {"file_path": path, "report_id": report_id, "generated_at": generated, "environment": F.lit(environment)}
    )
    has_samples = "error_samples" in results.columns
    quality_fields = [
        "total_records",
        "valid_records",
        "error_records",
        "error_rate",
        F.col("passed").alias("is_valid"),
    ]
    if has_samples:
        quality_fields += [F.col("error_samples").alias("errors"), F.col("warning_samples").alias("warnings")]
    quality_fields += ["warning_records"]
    document = F.struct(
        F.struct("report_id", "generated_at", "environment", "file_path", F.col("source_file").alias("object_key")).alias("metadata"),
        F.struct("required_fields", "actual_fields", "missing_fields", "extra_fields", "field_count", F.col("schema_valid").alias("is_valid")).alias(
            "schema"
        ),
        F.struct(*quality_fields).alias("quality"),
        F.struct("violations", "rules_checked", F.col("rules_valid").alias("is_valid")).alias("business_rules"),
        F.struct(
            "overall_status",
            "schema_valid",
            "quality_valid",
            "rules_valid",
            F.col("object_size").alias("file_size"),
            F.col("total_records").alias("rows"),
            F.col("field_count").alias("columns"),
            "valid_records",
            "error_records",
            "warning_records",
        ).alias("summary"),
        "recommendations",
    )
    return flat.withColumn("report", document)


REPORT_COLUMNS = [
    "file_path",
    "report_id",
    "generated_at",
    "environment",
    "overall_status",
    "total_records",
    "valid_records",
    "error_records",
    "error_rate",
    "violations",
    "recommendations",
]
