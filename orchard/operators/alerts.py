"""Limit-violation alerts with a remembered previous violation.

A violation is a report whose actual value exceeds its limit. Per user, in
``(ts, seq)`` order, the first violation raises a ``first`` alert and each
later one a ``repeat`` alert carrying the previous violation. With a
time-to-live, a remembered violation is forgotten once the new one comes
``ttl`` or more after it; only violations write the memory, so reading it
never extends its life.

The batch form filters violations first (non-violating rows never touch the
memory) and takes the previous violation with the two-level previous-row
operator, so a very active user does not put all their rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.ordered import previous_row


def is_violation(actual: str, limit: str) -> Column:
    """``actual > limit``; a null on either side never violates."""
    return F.coalesce(F.col(actual) > F.col(limit), F.lit(False))


def violation_alerts(
    reports: DataFrame,
    user: str,
    ts: str,
    seq: str,
    actual: str,
    limit: str,
    ttl_ms: int | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """One row per violation with ``alert_kind`` and ``prev_<seq|ts|actual>``."""
    violations = reports.where(is_violation(actual, limit))
    with_prev = previous_row(violations, [user], [ts, seq], [seq, ts, actual], "prev_", bucket_seconds)
    remembered = F.col(f"prev_{seq}").isNotNull()
    if ttl_ms is not None:
        gap = F.unix_micros(ts) - F.unix_micros(f"prev_{ts}")
        remembered = remembered & (gap < F.lit(ttl_ms * 1000))
    out = with_prev.withColumn("alert_kind", F.when(remembered, "repeat").otherwise("first"))
    for c in (seq, ts, actual):
        out = out.withColumn(f"prev_{c}", F.when(remembered, F.col(f"prev_{c}")))
    return out
