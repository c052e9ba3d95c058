"""Validation queries: per-file schema, line and business-rule checks,
verdicts, recommendations and reports, and validation requests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import intake, validate
from claimflow.operators.clean import only_columns
from claimflow.operators.error_sets import error_sets
from claimflow.rules import DEFAULT_AS_OF, DEFAULT_RUN_TS, RAW_COLUMNS
from claimflow.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "claim_rows"), read_table(spark, tables_dir, "claim_files")


def _results(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF, with_samples: bool = False, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Validation results per file; those that need few of the lines' `columns` read only them."""
    rows, files = _inputs(spark, tables_dir)
    rows = only_columns(rows, *columns)
    return validate.file_results(rows, files, as_of, with_samples=with_samples)


def file_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.schema_check(read_table(spark, tables_dir, "claim_files"))


def claim_row_issues(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows, files = _inputs(spark, tables_dir)
    return validate.row_checks(validate.validation_lines(rows, files), as_of).select(
        "source_file", "line_no", "errors", "warnings", "is_valid"
    )


def validation_error_sets(spark: SparkSession, tables_dir: str, min_share: float = 1 / 2000, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Kinds of validation errors that occur together on at least `min_share` of all lines."""
    return error_sets(claim_row_issues(spark, tables_dir, as_of), min_share)


def file_error_rates(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _results(spark, tables_dir, as_of).select(
        "source_file", "total_records", "valid_records", "error_records", "error_rate", "passed"
    )


def file_issue_samples(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _results(spark, tables_dir, as_of, with_samples=True).select(
        "source_file", "error_samples", "warning_samples", "warning_records"
    )


def duplicate_claim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _results(spark, tables_dir, columns=("claim_id",))
        .filter(F.array_contains("actual_fields", "claim_id"))
        .select("source_file", "duplicate_rows")
    )


def invalid_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _results(spark, tables_dir, columns=("status",))
        .filter(F.array_contains("actual_fields", "status"))
        .select("source_file", F.col("invalid_status_rows"))
    )


def high_amount_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _results(spark, tables_dir, columns=("amount",))
        .filter(F.array_contains("actual_fields", "procedure_code") & F.array_contains("actual_fields", "amount"))
        .select("source_file", "high_amount_rows")
    )


def file_business_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _results(spark, tables_dir).select(
        "source_file", "violations", "rules_checked", F.col("rules_valid").alias("is_valid")
    )


def file_verdicts(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _results(spark, tables_dir, as_of).select(*validate.verdict_columns())


def file_recommendations(spark: SparkSession, tables_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _results(spark, tables_dir, as_of).select("source_file", "recommendations")


def claims_validation_reports(
    spark: SparkSession, tables_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS, environment: str = "prod"
) -> DataFrame:
    """The flat columns of each file's report (see plans.jobs for the job that
    writes the nested documents and publishes events)."""
    as_of = run_ts.astimezone(_dt.timezone.utc).date() if run_ts.tzinfo else run_ts.date()
    return validate.report_rows(_results(spark, tables_dir, as_of), run_ts, environment).select(*validate.REPORT_COLUMNS)


def validation_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return intake.validation_targets(read_table(spark, tables_dir, "validation_requests"))


def request_reports(targets: DataFrame, reports: DataFrame, files: DataFrame) -> DataFrame:
    """Answer each request with the report of the claims file it names."""
    catalog = validate.claims_files(files).select(F.col("bucket").alias("_b"), F.col("source_file").alias("_k"), "source_file")
    known = catalog.join(reports, validate.file_path(F.col("_b"), F.col("_k")) == reports["file_path"]).select(
        "_b", "_k", "overall_status", "error_rate", "recommendations"
    )
    joined = targets.join(
        known, (targets["bucket"] == known["_b"]) & (targets["object_key"] == known["_k"]), "left"
    )
    return joined.select(
        "request_id",
        F.when(F.col("resolved"), validate.file_path(F.col("bucket"), F.col("object_key"))).alias("file_path"),
        "overall_status",
        "error_rate",
        "recommendations",
        F.col("_k").isNull().alias("failed"),
    )


def validation_request_reports(
    spark: SparkSession, tables_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS, environment: str = "prod"
) -> DataFrame:
    targets = validation_targets(spark, tables_dir)
    reports = claims_validation_reports(spark, tables_dir, run_ts, environment)
    return request_reports(targets, reports, read_table(spark, tables_dir, "claim_files"))


# ---------------------------------------------------------------------------
# Reference statements (DuckDB dialect).

FILE_SCHEMA_CHECK_SQL = """
SELECT object_key AS source_file,
  ['claim_id', 'patient_id', 'provider_id', 'service_date', 'diagnosis_code', 'procedure_code', 'amount', 'status'] AS required_fields,
  header AS actual_fields,
  list_filter(['claim_id', 'patient_id', 'provider_id', 'service_date', 'diagnosis_code', 'procedure_code', 'amount', 'status'],
              lambda x: NOT list_contains(header, x)) AS missing_fields,
  list_filter(header, lambda x: NOT list_contains(['claim_id', 'patient_id', 'provider_id', 'service_date', 'diagnosis_code',
              'procedure_code', 'amount', 'status'], x)) AS extra_fields,
  CAST(len(header) AS INTEGER) AS field_count,
  len(list_filter(['claim_id', 'patient_id', 'provider_id', 'service_date', 'diagnosis_code', 'procedure_code', 'amount', 'status'],
              lambda x: NOT list_contains(header, x))) = 0 AS is_valid
FROM claim_files WHERE header IS NOT NULL
"""

_LINES_SQL = """
WITH l AS (
  SELECT r.*, f.header, f.bucket FROM (SELECT DISTINCT ON (source_file, line_no) * FROM claim_rows) r
  JOIN claim_files f ON f.object_key = r.source_file AND f.header IS NOT NULL
)
"""

DUPLICATE_CLAIM_ROWS_SQL = (
    _LINES_SQL
    + """, g AS (SELECT source_file, NULLIF(claim_id, '') AS id, count(*) AS n FROM l GROUP BY ALL)
SELECT f.object_key AS source_file, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS duplicate_rows
FROM claim_files f LEFT JOIN g ON g.source_file = f.object_key
WHERE f.header IS NOT NULL AND list_contains(f.header, 'claim_id')
GROUP BY f.object_key
"""
)

INVALID_STATUS_COUNTS_SQL = (
    _LINES_SQL
    + """
SELECT f.object_key AS source_file,
  count(l.line_no) FILTER (WHERE NOT coalesce(l.status IN ('submitted', 'processed', 'approved', 'denied', 'pending'), false))
    AS invalid_status_rows
FROM claim_files f LEFT JOIN l ON l.source_file = f.object_key
WHERE f.header IS NOT NULL AND list_contains(f.header, 'status')
GROUP BY f.object_key
"""
)

HIGH_AMOUNT_PROCEDURES_SQL = (
    _LINES_SQL
    + r"""
SELECT f.object_key AS source_file,
  count(l.line_no) FILTER (WHERE regexp_full_match(trim(l.amount), '[+-]?[0-9]+(\.[0-9]+)?')
                            AND TRY_CAST(trim(l.amount) AS DECIMAL(38, 10)) > 50000) AS high_amount_rows
FROM claim_files f LEFT JOIN l ON l.source_file = f.object_key
WHERE f.header IS NOT NULL AND list_contains(f.header, 'procedure_code') AND list_contains(f.header, 'amount')
GROUP BY f.object_key
"""
)

VALIDATION_TARGETS_SQL = r"""
WITH p AS (
  SELECT request_id, received_at, body,
    CASE WHEN json_valid(body) THEN json_extract(body, '$.Records') END AS recs
  FROM validation_requests
), m AS (
  SELECT *, CASE WHEN json_array_length(recs) > 0 THEN json_extract_string(recs, '$[0].Sns.Message') END AS msg FROM p
), v AS (
  SELECT *, coalesce(json_valid(msg) AND json_type(CASE WHEN json_valid(msg) THEN msg END) = 'OBJECT', false) AS msg_ok FROM m
), r AS (
  SELECT *,
    CASE WHEN msg_ok THEN json_extract_string(CASE WHEN msg_ok THEN msg END, '$.input_file') END AS input_file,
    msg IS NOT NULL AND NOT msg_ok AS msg_fails,
    coalesce(json_valid(body) AND json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.bucket') IS NOT NULL
      AND json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.key') IS NOT NULL, false) AS direct
  FROM v
), s AS (
  SELECT *, CASE WHEN coalesce(starts_with(input_file, 's3://'), false) THEN 'message'
                 WHEN NOT msg_fails AND direct THEN 'direct' END AS source,
    substr(input_file, 6) AS rest
  FROM r
)
SELECT request_id, received_at,
  CASE source WHEN 'message' THEN split_part(rest, '/', 1)
              WHEN 'direct' THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.bucket') END AS bucket,
  CASE source WHEN 'message' THEN substr(rest, strpos(rest, '/') + 1)
              WHEN 'direct' THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.key') END AS object_key,
  source, source IS NOT NULL AS resolved
FROM s
"""


def _claim_row_issues_sql() -> str:
    """Reference statement of line validation, generated from the rules."""
    from claimflow.rules import FIELD_PATTERNS, REQUIRED_FIELDS

    def present(f: str) -> str:
        return f"coalesce(list_contains(header, '{f}'), false)"

    def given(f: str) -> str:
        return f"({present(f)} AND nullif({f}, '') IS NOT NULL)"

    number = r"(CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(amount) AS DECIMAL(38, 12)) END)"
    t = "trim(service_date)"
    iso = (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {t} "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN substr({t}, 7, 4) || '-' || substr({t}, 1, 2) || '-' || substr({t}, 4, 2) "
        f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN substr({t}, 1, 4) || '-' || substr({t}, 5, 2) || '-' || substr({t}, 7, 2) END)"
    )
    date = f"TRY_CAST({iso} AS DATE)"
    errors = [f"CASE WHEN {present(f)} AND nullif({f}, '') IS NULL THEN 'Missing required field: {f}' END" for f in REQUIRED_FIELDS]
    errors += [f"CASE WHEN {given(f)} AND NOT regexp_full_match({f}, '{p}') THEN 'Invalid format for {f}: ' || {f} END" for f, p in FIELD_PATTERNS]
    errors += [
        f"CASE WHEN {given('amount')} AND {number} IS NULL THEN 'Invalid amount format: ' || amount END",
        f"CASE WHEN {given('amount')} AND {number} <= 0 THEN 'Amount must be positive' END",
        f"CASE WHEN {given('service_date')} AND {date} IS NULL THEN 'Invalid service date: ' || service_date END",
        f"CASE WHEN {given('service_date')} AND {date} > DATE '2024-04-01' THEN 'Service date cannot be in the future' END",
    ]
    warning = f"CASE WHEN {given('amount')} AND {number} > 100000 THEN 'High amount detected: $' || format('{{:,.2f}}', CAST({number} AS DOUBLE)) END"
    return f"""
WITH l AS (
  SELECT r.*, f.header FROM (SELECT DISTINCT * FROM claim_rows) r
  LEFT JOIN claim_files f ON f.object_key = r.source_file AND f.header IS NOT NULL
), c AS (
  SELECT source_file, line_no,
    list_filter([{", ".join(errors)}], lambda x: x IS NOT NULL) AS errors,
    list_filter([{warning}], lambda x: x IS NOT NULL) AS warnings
  FROM l
)
SELECT source_file, line_no, errors, warnings, len(errors) = 0 AS is_valid FROM c
"""


CLAIM_ROW_ISSUES_SQL = _claim_row_issues_sql()

VALIDATION_ERROR_SETS_SQL = (
    "WITH RECURSIVE i AS ("
    + CLAIM_ROW_ISSUES_SQL
    + """), line AS (
  SELECT source_file, list_sort(list_distinct(list_transform(errors, lambda e: CASE WHEN e LIKE 'Invalid%' THEN split_part(e, ':', 1) ELSE e END))) AS kinds FROM i
), combination AS (SELECT kinds, source_file, count(*) AS n FROM line GROUP BY ALL),
subset AS (
  SELECT DISTINCT kinds, 0 AS done, []::VARCHAR[] AS chosen FROM combination
  UNION ALL
  SELECT kinds, done + 1, unnest([chosen, list_append(chosen, kinds[done + 1])]) FROM subset WHERE done < len(kinds)
), shown AS (
  SELECT chosen, sum(n) AS lines, count(DISTINCT source_file) AS files FROM subset JOIN combination USING (kinds)
  WHERE done = len(kinds) AND len(chosen) > 0 GROUP BY chosen)
SELECT chosen AS kinds, lines::BIGINT AS lines, files,
  lines / ((SELECT count(*) FROM line) * (SELECT product(one.lines / (SELECT count(*) FROM line)) FROM shown one WHERE len(one.chosen) = 1 AND list_contains(s.chosen, one.chosen[1]))) AS lift
FROM shown s WHERE len(chosen) > 1 AND lines >= (SELECT count(*) FROM line) / 2000.0
"""
)

FILE_ERROR_RATES_SQL = (
    "WITH i AS ("
    + CLAIM_ROW_ISSUES_SQL
    + """), s AS (SELECT source_file, count(*) AS total, count(*) FILTER (WHERE is_valid) AS valid FROM i GROUP BY source_file)
SELECT f.object_key AS source_file, coalesce(total, 0) AS total_records, coalesce(valid, 0) AS valid_records,
  coalesce(total, 0) - coalesce(valid, 0) AS error_records,
  CASE WHEN coalesce(total, 0) > 0 THEN 100.0 * (total - valid) / total ELSE 0.0 END AS error_rate,
  (CASE WHEN coalesce(total, 0) > 0 THEN 100.0 * (total - valid) / total ELSE 0.0 END) <= 5 AS passed
FROM claim_files f LEFT JOIN s ON s.source_file = f.object_key
WHERE f.header IS NOT NULL
"""
)

_REQUIRED_LIST = "['claim_id', 'patient_id', 'provider_id', 'service_date', 'diagnosis_code', 'procedure_code', 'amount', 'status']"

_VERDICT_BASE_SQL = (
    "WITH i AS ("
    + CLAIM_ROW_ISSUES_SQL
    + r"""), l AS (
  SELECT r.*, f.header FROM (SELECT DISTINCT * FROM claim_rows) r
  JOIN claim_files f ON f.object_key = r.source_file AND f.header IS NOT NULL
), s AS (
  SELECT source_file, count(*) AS total, count(*) FILTER (WHERE is_valid) AS valid,
    count(*) FILTER (WHERE len(warnings) > 0) AS warn
  FROM i GROUP BY source_file
), dup AS (
  SELECT source_file, sum(n) FILTER (WHERE n > 1) AS dup
  FROM (SELECT source_file, NULLIF(claim_id, '') AS id, count(*) AS n FROM l GROUP BY ALL) GROUP BY source_file
), st AS (
  SELECT source_file,
    count(*) FILTER (WHERE NOT coalesce(status IN ('submitted', 'processed', 'approved', 'denied', 'pending'), false)) AS bad_status,
    count(*) FILTER (WHERE regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?')
                      AND TRY_CAST(trim(amount) AS DECIMAL(38, 12)) > 50000) AS high
  FROM l GROUP BY source_file
), f AS (
  SELECT object_key AS source_file, object_size, header,
    len(list_filter(""" + _REQUIRED_LIST + r""", lambda x: NOT list_contains(header, x))) = 0 AS schema_valid
  FROM claim_files WHERE header IS NOT NULL
), v AS (
  SELECT f.*, coalesce(total, 0) AS total_records, coalesce(valid, 0) AS valid_records, coalesce(warn, 0) AS warning_records,
    coalesce(dup, 0) AS dup, coalesce(bad_status, 0) AS bad_status, coalesce(high, 0) AS high,
    CASE WHEN coalesce(total, 0) > 0 THEN 100.0 * (total - valid) / total ELSE 0.0 END AS error_rate
  FROM f LEFT JOIN s USING (source_file) LEFT JOIN dup USING (source_file) LEFT JOIN st USING (source_file)
), r AS (
  SELECT *, list_filter([
      CASE WHEN list_contains(header, 'claim_id') AND dup > 0 THEN 'Found ' || dup || ' duplicate claim IDs' END,
      CASE WHEN list_contains(header, 'status') AND bad_status > 0 THEN 'Found ' || bad_status || ' records with invalid status' END,
      CASE WHEN list_contains(header, 'procedure_code') AND list_contains(header, 'amount') AND high > 0
           THEN 'Found ' || high || ' procedures with amounts over $50,000' END], lambda x: x IS NOT NULL) AS violations
  FROM v
)
"""
)

FILE_BUSINESS_RULES_SQL = (
    _VERDICT_BASE_SQL
    + """
SELECT source_file, violations, ['duplicate_claims', 'valid_status', 'amount_ranges'] AS rules_checked, len(violations) = 0 AS is_valid
FROM r
"""
)

FILE_VERDICTS_SQL = (
    _VERDICT_BASE_SQL
    + """
SELECT source_file, object_size AS file_size, total_records AS rows, CAST(len(header) AS INTEGER) AS columns, schema_valid,
  error_rate <= 5 AS quality_valid, len(violations) = 0 AS rules_valid,
  CASE WHEN schema_valid AND error_rate <= 5 AND len(violations) = 0 THEN 'PASSED' ELSE 'FAILED' END AS overall_status,
  valid_records, total_records - valid_records AS error_records, error_rate, warning_records
FROM r
"""
)

FILE_RECOMMENDATIONS_SQL = (
    _VERDICT_BASE_SQL
    + """
SELECT source_file, list_filter([
    CASE WHEN NOT schema_valid THEN 'Fix schema issues before reprocessing' END,
    CASE WHEN error_rate > 1 THEN 'Review data quality issues' END,
    CASE WHEN len(violations) > 0 THEN 'Address business rule violations' END,
    CASE WHEN warning_records > 0 THEN 'Review warnings for potential data issues' END], lambda x: x IS NOT NULL) AS recommendations
FROM r
"""
)

FILE_ISSUE_SAMPLES_SQL = (
    "WITH i AS ("
    + CLAIM_ROW_ISSUES_SQL
    + """), e AS (
  SELECT source_file, list({'row': line_no, 'errors': errors} ORDER BY line_no) AS error_samples
  FROM (SELECT * FROM i WHERE len(errors) > 0 QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no) <= 100)
  GROUP BY source_file
), w AS (
  SELECT source_file, list({'row': line_no, 'errors': warnings} ORDER BY line_no) AS warning_samples
  FROM (SELECT * FROM i WHERE len(warnings) > 0 QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no) <= 100)
  GROUP BY source_file
), n AS (SELECT source_file, count(*) FILTER (WHERE len(warnings) > 0) AS warning_records FROM i GROUP BY source_file)
SELECT f.object_key AS source_file, coalesce(e.error_samples, []) AS error_samples,
  coalesce(w.warning_samples, []) AS warning_samples, coalesce(n.warning_records, 0) AS warning_records
FROM claim_files f LEFT JOIN e ON e.source_file = f.object_key LEFT JOIN w ON w.source_file = f.object_key
  LEFT JOIN n ON n.source_file = f.object_key
WHERE f.header IS NOT NULL
"""
)

VALIDATION_REQUEST_REPORTS_SQL = (
    "WITH t AS ("
    + VALIDATION_TARGETS_SQL
    + "), v AS ("
    + _VERDICT_BASE_SQL
    + """
  SELECT r.source_file, f.bucket,
    CASE WHEN schema_valid AND error_rate <= 5 AND len(violations) = 0 THEN 'PASSED' ELSE 'FAILED' END AS overall_status,
    error_rate,
    list_filter([
      CASE WHEN NOT schema_valid THEN 'Fix schema issues before reprocessing' END,
      CASE WHEN error_rate > 1 THEN 'Review data quality issues' END,
      CASE WHEN len(violations) > 0 THEN 'Address business rule violations' END,
      CASE WHEN warning_records > 0 THEN 'Review warnings for potential data issues' END], lambda x: x IS NOT NULL) AS recommendations
  FROM r JOIN claim_files f ON f.object_key = r.source_file)
SELECT t.request_id, CASE WHEN t.resolved THEN 's3://' || t.bucket || '/' || t.object_key END AS file_path,
  v.overall_status, v.error_rate, v.recommendations, v.source_file IS NULL AS failed
FROM t LEFT JOIN v ON v.bucket = t.bucket AND v.source_file = t.object_key
"""
)
