"""Row-at-a-time operators: map, flat map, filter, positional projection,
routing and merging of streams.

All are narrow transformations (no shuffle) built from column expressions,
so they run inside whole-stage code generation and work unchanged on
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions.times import col_of


def map_column(df: DataFrame, keep: Sequence[str], fn: Column, name: str) -> DataFrame:
    """One row in, one row out: ``keep`` columns plus ``fn`` as ``name``."""
    return df.select(*keep, fn.alias(name))


def flat_map_variants(
    df: DataFrame, keep: Sequence[str], variants: Sequence[Column], pos: str = "pos", name: str = "value"
) -> DataFrame:
    """One row in, one row per variant out, numbered from 0 in the given order.

    Rows whose variants are all null give no rows; equal variants are kept
    as separate rows.
    """
    exploded = df.select(*keep, F.posexplode(F.array(*variants)).alias(pos, name))
    return exploded.where(F.col(name).isNotNull()).select(*keep, F.col(pos).cast("int").alias(pos), name)


def keep_longer_than(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep rows whose text has more than ``n`` characters (Unicode code points)."""
    return df.where(F.length(column) > n)


def project_positions(df: DataFrame, positions: Sequence[int], fields: Sequence[str] | None = None) -> DataFrame:
    """Keep fields by position within ``fields`` (default: the frame's columns)."""
    names = list(fields) if fields is not None else df.columns
    return df.select(*[names[i] for i in positions])


def route_by(
    df: DataFrame, routes: Sequence[tuple[str, Column]], default: str, route_col: str = "route"
) -> DataFrame:
    """Tag each row with exactly one route: the first whose predicate holds, else ``default``.

    A route's rows are ``df.where(col(route_col) == name)``; a single write
    with ``partitionBy(route_col)`` sends every route to its own folder in one
    pass over the input.
    """
    expr = None
    for name, predicate in routes:
        cond = F.coalesce(predicate, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.select(expr.alias(route_col), *df.columns)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge frames of one type by column name, keeping every row and repeat."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def labelled(df: DataFrame, label: str, column: str = "label") -> DataFrame:
    """Tag every row with an output label as the first column."""
    return df.select(F.lit(label).alias(column), *df.columns)


def upper_text(c: Column | str) -> Column:
    """Upper case by Unicode rules; white space kept; null stays null."""
    return F.upper(col_of(c))
