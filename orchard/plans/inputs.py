"""Cleaned inputs shared by the queries: each record once, columns pruned early."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from orchard.operators.dedup import distinct_by, distinct_copies
from orchard.sources.tables import ARRIVAL_IDS, read_table


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every stored row of table ``name``, redeliveries included."""
    return read_table(spark, tables_dir, name)


def distinct_records(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Table ``name`` with each arrival id once (redelivered copies dropped).

    With ``columns`` (which must include the arrival id) and ``where``, the
    projection and filter run first, so both reach the scan, and the
    de-duplication is a plain ``distinct`` over the kept columns.
    """
    df = read_table(spark, tables_dir, name)
    if columns is None and where is None:
        return distinct_by(df, ARRIVAL_IDS[name])
    if where is not None:
        df = df.where(where)
    if columns is not None:
        if ARRIVAL_IDS[name] not in columns:
            raise ValueError(f"columns must include the arrival id {ARRIVAL_IDS[name]}")
        df = df.select(*columns)
    return distinct_copies(df)


def goods_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes with display names (a small dimension table)."""
    return read_table(spark, tables_dir, "goods_types")
