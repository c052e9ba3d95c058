"""Business rules of the claims pipeline, kept in one place.

Two rule profiles exist. The default profile holds the thresholds the batch
job and the validator enforce in code; the policy profile holds the limits
the pipeline configuration declares (wider status list, 30 days of future
dates, ten years of history, a 50,000 warning).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# The eight columns every claims file must carry, in report order.
REQUIRED_FIELDS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "service_date",
    "diagnosis_code",
    "procedure_code",
    "amount",
    "status",
)

# Text columns of a raw claim line (the required eight plus an optional extra).
RAW_COLUMNS = REQUIRED_FIELDS + ("plan_code",)

# Field formats the validator checks, in the order it reports them.
FIELD_PATTERNS = (
    ("claim_id", r"CLM[0-9]{8,12}"),
    ("patient_id", r"PAT[0-9]{6,10}"),
    ("provider_id", r"PRV[0-9]{6,8}"),
    ("diagnosis_code", r"[A-Z][0-9]{2}\.[0-9X]{1,3}"),
    ("procedure_code", r"[0-9]{5}"),
    ("amount", r"[0-9]+\.[0-9]{2}"),
)

# Claim statuses the validator accepts (exact, lower case).
VALID_STATUSES = ("submitted", "processed", "approved", "denied", "pending")

# Statuses the configured policy allows.
POLICY_STATUSES = VALID_STATUSES + ("cancelled",)

# Diagnosis category by the first letter of the ICD-10 code; anything else is Other.
DIAGNOSIS_CATEGORIES = (
    ("A", "Infectious"),
    ("C", "Oncology"),
    ("E", "Endocrine"),
    ("I", "Circulatory"),
    ("J", "Respiratory"),
    ("K", "Digestive"),
    ("M", "Musculoskeletal"),
    ("N", "Genitourinary"),
    ("S", "Injury"),
)
OTHER_CATEGORY = "Other"

# Amount bands: upper bound (exclusive) and label; above the last bound is Very High.
AMOUNT_BANDS = ((100, "Low"), (1000, "Medium"), (10000, "High"))
TOP_AMOUNT_BAND = "Very High"

# Columns the batch job requires before keeping a line, and the key fields profiled.
KEY_FIELDS = ("claim_id", "patient_id", "provider_id", "service_date")

# Business-rule names the validator reports as checked.
RULES_CHECKED = ("duplicate_claims", "valid_status", "amount_ranges")

ETL_VERSION = "1.0"
DATA_SOURCE = "healthcare_claims"

DEFAULT_RUN_TS = _dt.datetime(2024, 4, 1, tzinfo=_dt.timezone.utc)
DEFAULT_AS_OF = _dt.date(2024, 4, 1)


@dataclass(frozen=True)
class ClaimRules:
    """Thresholds of the batch job and the validator."""

    min_amount_exclusive: float = 0.0
    max_amount_exclusive: float = 1_000_000.0
    high_amount_warning: float = 100_000.0
    high_amount_violation: float = 50_000.0
    very_old_days: int = 2555
    max_error_rate: float = 5.0
    review_error_rate: float = 1.0
    issue_sample_size: int = 100
    risk_high_claims: int = 10
    risk_high_amount: float = 50_000.0
    risk_medium_claims: int = 5
    risk_medium_amount: float = 20_000.0
    duplicate_penalty_cap: float = 20.0
    completeness_floor: float = 95.0
    negative_penalty_cap: float = 10.0
    future_penalty_cap: float = 10.0


@dataclass(frozen=True)
class PolicyRules:
    """Limits and targets declared in the pipeline configuration."""

    min_amount: float = 0.01
    max_amount: float = 1_000_000.00
    warning_amount: float = 50_000.00
    future_days: int = 30
    history_years: int = 10
    statuses: tuple = POLICY_STATUSES
    min_completeness: float = 95.0
    min_accuracy: float = 98.0
    max_duplicate_rate: float = 1.0
    max_hours: float = 24.0
    weight_completeness: float = 0.3
    weight_accuracy: float = 0.4
    weight_consistency: float = 0.2
    weight_timeliness: float = 0.1


CLAIM_RULES = ClaimRules()
POLICY_RULES = PolicyRules()
