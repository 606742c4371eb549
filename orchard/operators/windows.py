"""Time windows and count windows.

Time windows are ``[start, start + size)`` aligned to the epoch, built with
Spark's ``window``, and emit nothing when empty. Sliding windows first sum up
panes, which are as long as the greatest length that divides size and slide.
Each window then merges its panes, so no row is copied into all its windows.

Count windows number rows over the whole input in a total order with the
two-level positions of :mod:`orchard.operators.ordered`, so no step runs in a
single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import gcd

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orchard.functions import times
from orchard.operators.ordered import positions


def seconds(n: int) -> str:
    return f"{int(n)} seconds"


def window_bounds(df: DataFrame, ts: str, size_s: int, slide_s: int | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end``; a sliding window repeats each row once per window."""
    w = F.window(ts, seconds(size_s), seconds(slide_s or size_s))
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def windowed_agg(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    aggs: dict[str, Column],
    size_s: int,
    slide_s: int | None = None,
) -> DataFrame:
    """Aggregate per key and time window: ``window_start, window_end, *keys, *aggs``."""
    w = F.window(ts, seconds(size_s), seconds(slide_s or size_s))
    return (
        df.groupBy(w.alias("_w"), *keys)
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, *aggs)
    )


#: Panes are put in order in blocks of this many, so that no key's panes pass through one task.
PANES_PER_BLOCK = 8192


def windows_of_panes(panes: DataFrame, keys: Sequence[str], values: Sequence[str], n: int) -> DataFrame:
    """``keys, _first, _panes`` for every run of ``n`` pane numbers ``_first, _first + 1, ...`` that holds a pane of the key.

    ``panes`` has one row per key and ``_pane``; ``_panes`` lists ``_pane`` and
    ``values`` of those in the run, in order. Each run comes from its last pane.
    """
    pane, start = F.col("_pane"), F.col("_block") * PANES_PER_BLOCK
    blocks = F.sequence(times.floor_div(pane - F.lit(n - 1), PANES_PER_BLOCK), times.floor_div(pane, PANES_PER_BLOCK))
    in_order = Window.partitionBy(*keys, "_block").orderBy("_pane")
    near = panes.withColumn("_block", F.explode(blocks)).select(
        *keys, "_pane", "_block",
        F.lead("_pane").over(in_order).alias("_next"),
        F.collect_list(F.struct("_pane", *values)).over(in_order.rangeBetween(1 - n, 0)).alias("_near"),
    )
    first = F.greatest(pane - F.lit(n - 1), start)
    last = F.least(pane, F.col("_next") - F.lit(n), start + F.lit(PANES_PER_BLOCK - 1))
    runs = near.where(last >= first).select(*keys, "_near", F.explode(F.sequence(first, last)).alias("_first"))
    return runs.select(*keys, "_first", F.filter("_near", lambda p: p["_pane"] >= F.col("_first")).alias("_panes"))


def sliding_agg(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    aggs: dict[str, tuple[Column, Callable[[Column, Column], Column]]],
    size_s: int,
    slide_s: int,
) -> DataFrame:
    """Aggregate per key and sliding time window: ``window_start, window_end, *keys, *aggs``.

    Each aggregate comes with the function that merges its values of two panes.
    """
    pane_s = gcd(size_s, slide_s)
    pane = times.bucket_of(ts, pane_s * times.MICROS_PER_SECOND)
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(*[c.alias(n) for n, (c, _) in aggs.items()])
    runs = windows_of_panes(panes, keys, list(aggs), size_s // pane_s).where(F.pmod("_first", F.lit(slide_s // pane_s)) == 0)

    def merged(name: str, merge: Callable[[Column, Column], Column]) -> Column:
        values = F.col("_panes")[name]
        return F.aggregate(F.slice(values, 2, size_s // pane_s), values[0], merge).alias(name)

    start = F.col("_first") * F.lit(pane_s)
    return runs.select(
        F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + F.lit(size_s)).alias("window_end"),
        *keys, *[merged(n, merge) for n, (_, merge) in aggs.items()],
    )


def apply_per_window(
    df: DataFrame,
    ts: str,
    size_s: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Hand all rows of each non-keyed tumbling window to ``fn`` as one pandas frame.

    The general form of a whole-window function: one group per window, so a
    window's rows must fit one task's memory. Row-wise functions need no
    grouping and should be written as ``window_bounds`` plus a filter.
    """
    return window_bounds(df, ts, size_s).groupBy("window_start").applyInPandas(fn, schema)


def sorted_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate ``key -> value`` pairs of a group into a map with keys in ascending order."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(k.alias("key"), v.alias("value")))))


def tumbling_count_windows(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    value: str,
    size: int,
    bucket_seconds: int = 1,
) -> DataFrame:
    """Every ``size`` rows in ``order``, a map of key to summed value over those rows.

    Rows are numbered 0, 1, ... over the whole input; window ``w`` holds
    numbers ``size*w`` to ``size*w + size - 1``. An incomplete last window
    never fires. Returns ``window_no, <map>`` with the map named ``by_key``.
    """
    numbered = positions(df, [], order, "_pos", bucket_seconds)
    per_key = (
        numbered.select(((F.col("_pos") - 1) / size).cast("long").alias("window_no"), key, value)
        .groupBy("window_no", key)
        .agg(F.sum(value).cast("long").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_key.groupBy("window_no")
        .agg(sorted_map(key, "_sum").alias("by_key"), F.sum("_n").alias("_rows"))
        .where(F.col("_rows") == size)
        .drop("_rows")
    )


def sliding_count_windows(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    value: str,
    size: int,
    slide: int,
    bucket_seconds: int = 1,
) -> DataFrame:
    """After every ``slide`` rows, a map of key to summed value over the last ``size`` rows.

    Firing ``f`` (1, 2, ...) happens once ``slide*f`` rows exist and covers
    rows ``max(0, slide*f - size)`` to ``slide*f - 1``; early firings cover
    fewer rows. Returns ``firing_no, rows_covered, by_key``.
    """
    if slide <= 0 or size <= 0:
        raise ValueError("size and slide must be positive")
    length = gcd(size, slide)
    n = size // length
    pane = times.floor_div(F.col("_pos") - 1, length).alias("_pane")
    numbered = positions(df, [], order, "_pos", bucket_seconds)
    per_key = numbered.groupBy(pane, key).agg(F.sum(value).cast("long").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    panes = per_key.groupBy("_pane").agg(F.collect_list(F.struct(F.col(key).alias("key"), "_sum")).alias("_sums"), F.sum("_n").alias("_n"))
    end = F.col("_first") + F.lit(n)
    last = F.element_at("_panes", -1)
    fired = windows_of_panes(panes, [], ["_sums", "_n"], n).where(
        (F.pmod(end, F.lit(slide // length)) == 0) & (last["_pane"] == end - 1) & (last["_n"] == length)
    )
    sums = F.flatten(F.col("_panes")["_sums"])
    zero = F.lit(0).cast("long")
    fired = fired.select(
        (end * F.lit(length) / F.lit(slide)).cast("long").alias("firing_no"),
        F.aggregate(F.col("_panes")["_n"], zero, lambda a, b: a + b).cast("int").alias("rows_covered"),
        sums.alias("_sums"), F.array_sort(F.array_distinct(sums["key"])).alias("_keys"),
    )

    def total(k: Column) -> Column:
        return F.aggregate(F.filter("_sums", lambda e: e["key"] == k), zero, lambda a, e: a + e["_sum"])

    return fired.select("firing_no", "rows_covered", F.map_from_arrays("_keys", F.transform("_keys", total)).alias("by_key"))


def keyed_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Per key, count windows of ``size`` rows in ``order``: adds the 1-based ``window_no``.

    Only full windows fire, so the rows of a key's incomplete last window are
    left out. Positions come from the two-level running count, and the
    per-key totals that decide which windows are full are one row per key.
    """
    if not keys:
        raise ValueError("keyed count windows need at least one key; use tumbling_count_windows otherwise")
    numbered = positions(df, keys, order, "_pos", bucket_seconds)
    numbered = numbered.withColumn("window_no", ((F.col("_pos") - 1) / size).cast("long") + 1)
    if size == 1:
        return numbered.drop("_pos")
    totals = numbered.groupBy(*keys).agg(F.max("_pos").alias("_total"))
    full = numbered.join(totals, list(keys))
    return full.where(F.col("window_no") * size <= F.col("_total")).drop("_pos", "_total")
