"""Column expressions that parse raw claim text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never raise on bad input, whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A signed decimal number: digits, an optional point followed by digits.
SIGNED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
COMPACT_DATE = r"^[0-9]{8}\z"

CENTS = T.DecimalType(20, 2)
AMOUNT = T.DecimalType(10, 2)
EXACT_NUMBER = T.DecimalType(38, 12)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The value, with the empty string read as null."""
    c = col(c)
    return F.when(c != "", c)


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole value matches `pattern` (no trailing-newline slack)."""
    return col(c).rlike(f"^(?:{pattern})\\z")


def _to_decimal(text: Column, kind: T.DecimalType) -> Column:
    """A signed decimal number as `kind`; one with too many digits becomes the
    largest (or smallest) value there is, so it keeps its sign and stays beyond
    every threshold. Other text is null."""
    largest = "9" * (kind.precision - kind.scale) + "." + "9" * kind.scale
    beyond = F.when(text.startswith("-"), F.lit("-" + largest).cast(kind)).otherwise(F.lit(largest).cast(kind))
    return F.when(text.rlike(SIGNED_NUMBER), F.coalesce(text.try_cast(kind), beyond))


def parse_cents(c: str | Column) -> Column:
    """Amount text to decimal(20,2): spaces around an optionally signed number,
    rounded half up to cents; anything else is null."""
    return _to_decimal(F.trim(col(c)), CENTS)


def parse_exact_number(c: str | Column) -> Column:
    """Amount text to a wide decimal without rounding to cents, so 0.004 stays
    positive, and so does any smaller number that isn't zero."""
    t = F.trim(col(c))
    value, least = _to_decimal(t, EXACT_NUMBER), F.lit("1e-12").cast(EXACT_NUMBER)
    return F.when((value == 0) & t.rlike("[1-9]"), F.when(t.startswith("-"), -least).otherwise(least)).otherwise(value)


def exceeds_cents(amount: Column) -> Column:
    """True where `parse_cents` gave the largest or smallest value in place of a longer number."""
    return F.abs(amount) >= F.lit("9" * 18 + ".99").cast(CENTS)


def grouped_amount(text: Column, number: Column) -> Column:
    """A positive amount like 1,234.50. `number` is its exact value; where that is too long, the digits come from `text`, cut after two decimals."""
    whole, cents = F.regexp_extract(text, "^[ +]*0*([0-9]+)", 1), F.regexp_extract(text, r"[.]([0-9]{1,2})", 1)
    from_text = F.concat(F.regexp_replace(whole, "(?<=[0-9])(?=([0-9]{3})+$)", ","), F.lit("."), F.rpad(cents, 2, "0"))
    return F.when(F.length(whole) > EXACT_NUMBER.precision - EXACT_NUMBER.scale, from_text).otherwise(F.format_number(number, 2))


def parse_iso_date(c: str | Column) -> Column:
    """Exactly yyyy-MM-dd after trimming and a real calendar date, else null."""
    t = F.trim(col(c))
    return F.when(t.rlike(ISO_DATE), t.try_cast(T.DateType()))


def parse_lenient_date(c: str | Column) -> Column:
    """A real date written as yyyy-MM-dd, MM/dd/yyyy or yyyyMMdd (trimmed), else null."""
    t = F.trim(col(c))
    iso = (
        F.when(t.rlike(ISO_DATE), t)
        .when(
            t.rlike(US_DATE),
            F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2)),
        )
        .when(
            t.rlike(COMPACT_DATE),
            F.concat(F.substring(t, 1, 4), F.lit("-"), F.substring(t, 5, 2), F.lit("-"), F.substring(t, 7, 2)),
        )
    )
    return iso.try_cast(T.DateType())


def clean_code(c: str | Column) -> Column:
    """Identifiers and codes as the batch job stores them: trimmed and upper case."""
    return F.upper(F.trim(col(c)))
