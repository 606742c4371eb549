"""Dropping redelivered records.

Feeds redeliver records as exact copies that share their arrival id, so one
row per id is the whole record. Spark plans ``dropDuplicates`` as a hash
aggregate: copies that sit in the same input split collapse before the
shuffle, and the shuffle itself is on a uniformly hashed id, so no key skew
reaches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key`` (rows sharing it are copies)."""
    return df.dropDuplicates([key])


def distinct_copies(df: DataFrame) -> DataFrame:
    """Drop redelivered copies from a frame that still holds the arrival id.

    Copies are equal in every column, so after projecting and filtering
    (which treat copies alike) ``distinct`` is the same as one row per id.
    It plans as a hash aggregate with every column as key (no per-group
    buffers), and lets filters and column pruning reach the Parquet scan.
    """
    return df.distinct()
