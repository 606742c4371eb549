"""Joins of two event streams by key and time.

* window join: equi-join on key and tumbling window; every pair in a window.
* interval join: key equality plus ``lo < left.ts - right.ts < hi``. A range
  predicate alone gives Spark no equi-join key beyond the (few) currencies,
  which would make the join quadratic per currency; so both sides also carry
  a time bucket of the interval's width, the right side is repeated into the
  neighbouring buckets, and the exact bounds are checked after an equi-join
  on ``(key, bucket)``.
* window cogroup: both sides' rows per key and window, either side may be
  empty, as a tagged union and one aggregate.
* latest per window: the last right-side row per key and window, joined to
  every left row (left outer).

Pairs grow with the product of both sides. For a table partitioned by time,
the first two joins can return them in order of its partitions: the span of
time is then the first key of a sort-merge join, whose inputs are sorted
instead of the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.functions import times


def add_window_start(df: DataFrame, ts: str, size_s: int, name: str = "window_start") -> DataFrame:
    """Add the start of the epoch-aligned tumbling window of ``size_s`` seconds."""
    return df.withColumn(name, times.truncate(ts, size_s * times.MICROS_PER_SECOND))


def _pairs_by_span(left: DataFrame, right: DataFrame, left_us: Column, right_us: Column, span_s: int, cond: Callable[..., Column]) -> DataFrame:
    """Pairs that meet ``cond``, in order of ``span_start``: the epoch second at which the span of ``span_s`` seconds begins."""
    l = left.withColumn("span_start", times.floor_div(left_us, span_s * times.MICROS_PER_SECOND) * span_s)
    r = right.withColumn("_r_span", times.floor_div(right_us, span_s * times.MICROS_PER_SECOND) * span_s)
    return l.join(r.hint("merge"), (l["span_start"] == r["_r_span"]) & cond(l, r), "inner").drop("_r_span")


def window_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, ts: str, size_s: int, span_s: int | None = None
) -> DataFrame:
    """Every pair with equal keys whose timestamps fall in the same tumbling window.

    Both inputs must name their time column ``ts``; they come back as
    ``l_ts`` and ``r_ts``, with ``window_start`` shared. With ``span_s``, a
    multiple of ``size_s``, each task returns its pairs in order of
    ``span_start``, the start of their span of that many seconds.
    """
    lw = add_window_start(left.withColumnRenamed(ts, "l_ts"), "l_ts", size_s)
    rw = add_window_start(right.withColumnRenamed(ts, "r_ts"), "r_ts", size_s).withColumnRenamed(
        "window_start", "_r_window"
    )

    def cond(l: DataFrame, r: DataFrame) -> Column:
        return (l[left_key] == r[right_key]) & (l["window_start"] == r["_r_window"])

    if span_s is None:
        return lw.join(rw, cond(lw, rw), "inner").drop("_r_window")
    starts = F.unix_micros("window_start"), F.unix_micros("_r_window")
    return _pairs_by_span(lw, rw, *starts, span_s, cond).drop("_r_window")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    lower_ms: int,
    upper_ms: int,
    lower_inclusive: bool = False,
    upper_inclusive: bool = False,
    span_s: int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``lower < l_ts - r_ts < upper`` (milliseconds).

    Inputs name their time column ``ts``; output has ``l_ts`` and ``r_ts``.
    Each pair is found exactly once: the left row keeps its own bucket and
    the right row is copied into every bucket a matching left row can be in.
    With ``span_s``, a multiple of the interval's width, each task returns its
    pairs in order of ``span_start``, the start of the left row's span of that
    many seconds.
    """
    width_us = max(upper_ms - lower_ms, 1) * times.MICROS_PER_MILLI
    lb = left.withColumnRenamed("ts", "l_ts").withColumn("_bucket", times.bucket_of("l_ts", width_us))
    r = right.withColumnRenamed("ts", "r_ts")
    lo_us = lower_ms * times.MICROS_PER_MILLI
    hi_us = upper_ms * times.MICROS_PER_MILLI
    r_us = F.unix_micros("r_ts")
    first = times.floor_div(r_us + F.lit(lo_us), width_us)
    last = times.floor_div(r_us + F.lit(hi_us), width_us)
    rb = r.withColumn("_r_bucket", F.explode(F.sequence(first, last)))

    def cond(l: DataFrame, r: DataFrame) -> Column:
        gap = F.unix_micros(l["l_ts"]) - F.unix_micros(r["r_ts"])
        low_ok = gap >= F.lit(lo_us) if lower_inclusive else gap > F.lit(lo_us)
        high_ok = gap <= F.lit(hi_us) if upper_inclusive else gap < F.lit(hi_us)
        return (l[left_key] == r[right_key]) & (l["_bucket"] == r["_r_bucket"]) & low_ok & high_ok

    if span_s is None:
        return lb.join(rb, cond(lb, rb), "inner").drop("_bucket", "_r_bucket")
    starts = F.col("_bucket") * width_us, F.col("_r_bucket") * width_us
    return _pairs_by_span(lb, rb, *starts, span_s, cond).drop("_bucket", "_r_bucket")


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_value: str,
    right_value: str,
    size_s: int,
    key_name: str = "key",
) -> DataFrame:
    """Per key and tumbling window, both sides' values as sorted lists (possibly empty).

    Rows with a null key are left out.
    """
    l = left.where(F.col(left_key).isNotNull()).select(
        F.col(left_key).alias(key_name), "ts", F.col(left_value).alias("_l"), F.lit(None).cast(
            right.schema[right_value].dataType).alias("_r")
    )
    r = right.where(F.col(right_key).isNotNull()).select(
        F.col(right_key).alias(key_name), "ts", F.lit(None).cast(left.schema[left_value].dataType).alias("_l"),
        F.col(right_value).alias("_r"),
    )
    tagged = add_window_start(l.unionByName(r), "ts", size_s)
    return tagged.groupBy(key_name, "window_start").agg(
        F.array_sort(F.collect_list("_l")).alias(f"{left_value}s"),
        F.array_sort(F.collect_list("_r")).alias(f"{right_value}s"),
    )


def last_per_window(
    df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, payload: Sequence[str], size_s: int
) -> DataFrame:
    """Per key and tumbling window, the payload of the row with the greatest ``(ts, tiebreak)``."""
    w = add_window_start(df, ts, size_s)
    last = F.max_by(F.struct(*payload), F.struct(ts, tiebreak))
    return w.groupBy(*keys, "window_start").agg(last.alias("_last")).select(*keys, "window_start", "_last.*")


def nonzero_rate(rate: Column | str = "rate") -> Column:
    """Usable exchange rates: present and not zero."""
    c = times.col_of(rate)
    return c.isNotNull() & (c != 0)
