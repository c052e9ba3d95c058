"""Joins whose broadcast side is measured before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DEFAULT_LIMIT = 10 * 1024 * 1024
#: Largest table with one row per landed file that is broadcast.
FILE_TABLE_BYTES = 64 * 1024 * 1024


def _broadcast_limit(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_DEFAULT_LIMIT))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def measured_bytes(df: DataFrame) -> int:
    """Size of all rows, by the length of their values written as text."""
    row = F.octet_length(F.to_json(F.struct(*df.columns))) + 16
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "left", max_bytes: int | None = None) -> DataFrame:
    """Join `big` to a side computed from data (such as per-key totals).

    The small side is measured first. It is broadcast only when its measured
    size fits the session's broadcast threshold; beyond that the join stays a
    shuffle join, where adaptive execution splits hot keys of `big`. Callers
    should persist `small` (or its input) when it is expensive to compute
    twice. `max_bytes` overrides the threshold for sides whose size is bounded
    by construction (one row per input split, per file, per month).
    """
    limit = _broadcast_limit(big) if max_bytes is None else max_bytes
    if limit > 0:
        if measured_bytes(small) <= limit:
            return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
