"""Cumulative day windows re-emitted every tick, and per-tick rankings.

A day window that fires every second without resetting re-emits each key's
running day total at every tick, idle ticks included. Computed as:

1. sum the amount per (day, key, tick): a partial-then-final hash aggregate,
   so however hot a key is, at most one row per tick and key leaves this step;
2. a running sum over the ticks of each (day, key), with ``lead`` giving the
   next tick that holds data (at most ticks-per-day rows per window
   partition, independent of data volume);
3. ``explode(sequence(tick, next_tick - 1 tick))`` fills idle ticks in
   parallel, row by row.

Rankings per second (:func:`top_k_per_day`) work on one hour's totals at a
time. Each key's running total is carried into every hour in which it still
holds, so an hour needs no other hour, and holds at most 3,600 rows per key
whatever the data volume. Ranking it in one vectorized pass avoids sorting the
filled (second x key) rows twice through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions import times


def day_tick_totals(
    df: DataFrame,
    key: str,
    amount: Column | str,
    ts: str = "ts",
    tick_seconds: int = 1,
) -> DataFrame:
    """Running day total per key at every tick with data.

    Returns ``day, tick_start, next_tick, <key>, day_total`` where ``next_tick``
    is the following tick with data for the key that day, or the day's end.
    Days are UTC calendar days; ticks are ``tick_seconds`` long and aligned to
    midnight.
    """
    tick_us = tick_seconds * times.MICROS_PER_SECOND
    per_tick = (
        df.select(
            times.utc_date(ts).alias("day"),
            times.truncate(ts, tick_us).alias("tick_start"),
            F.col(key),
            times.col_of(amount).alias("_amount"),
        )
        .groupBy("day", key, "tick_start")
        .agg(F.sum("_amount").alias("tick_sum"))
    )
    by_day = Window.partitionBy("day", key).orderBy("tick_start")
    day_end = F.timestamp_micros(
        (F.unix_date("day").cast("long") + F.lit(1)) * F.lit(times.MICROS_PER_DAY)
    )
    return per_tick.select(
        "day",
        "tick_start",
        F.coalesce(F.lead("tick_start").over(by_day), day_end).alias("next_tick"),
        key,
        F.sum("tick_sum").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("day_total"),
    )


def fill_ticks(totals: DataFrame, tick_seconds: int = 1) -> DataFrame:
    """Repeat each running total on every tick up to the next tick with data.

    The tick sequence is built on whole epoch seconds (integer arithmetic),
    then turned back into instants.
    """
    # The per-tick totals are small, so adaptive execution would pack them
    # into a few partitions; spreading them over a fixed number first keeps
    # the (much larger) filled output from being produced by one task.
    parts = int(totals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c for c in totals.columns if c not in ("tick_start", "next_tick", "day_total")][:2]
    totals = totals.repartition(parts, *keys)
    first = F.unix_seconds("tick_start")
    last = F.unix_seconds("next_tick") - F.lit(tick_seconds)
    ticks = F.explode(F.sequence(first, last, F.lit(tick_seconds).cast("long")))
    exploded = totals.withColumn("_tick_s", ticks)
    return exploded.withColumn("tick_start", F.timestamp_seconds("_tick_s")).drop("next_tick", "_tick_s")


SECONDS_PER_HOUR = 3_600
_RANKED_SCHEMA = "day date, tick_s long, rank int, key string, total_cents long, grand_cents long"


def _rank_one_hour(k: int):
    import numpy as np
    import pandas as pd

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        day = pdf["day"].iloc[0]
        keys = np.array(sorted(pdf["key"].unique()))
        col = np.searchsorted(keys, pdf["key"].to_numpy())
        first = int(pdf["tick_s"].min())
        n = SECONDS_PER_HOUR - first % SECONDS_PER_HOUR
        row = pdf["tick_s"].to_numpy().astype(np.int64) - first
        cents = np.zeros((n, len(keys)), dtype=np.int64)
        changed = np.zeros((n, len(keys)), dtype=bool)
        cents[row, col] = pdf["cents"].to_numpy()
        changed[row, col] = True
        # Forward-fill each key's running total from its last tick with data.
        last = np.where(changed, np.arange(n)[:, None], -1)
        np.maximum.accumulate(last, axis=0, out=last)
        present = last >= 0
        filled = np.take_along_axis(cents, np.maximum(last, 0), axis=0)
        filled[~present] = 0
        grand = filled.sum(axis=1)
        # Order by total descending, then key ascending; absent keys last.
        order_key = np.where(present, -filled * len(keys) + np.arange(len(keys))[None, :], np.iinfo(np.int64).max)
        kk = min(k, len(keys))
        top = np.argsort(order_key, axis=1, kind="stable")[:, :kk]
        top_present = np.take_along_axis(present, top, axis=1)
        ticks, ranks = np.nonzero(top_present)
        chosen = top[ticks, ranks]
        return pd.DataFrame(
            {
                "day": day,
                "tick_s": first + ticks.astype(np.int64),
                "rank": (ranks + 1).astype(np.int32),
                "key": keys[chosen],
                "total_cents": filled[ticks, chosen],
                "grand_cents": grand[ticks],
            }
        )

    return rank


def top_k_per_day(totals: DataFrame, key: str, k: int) -> DataFrame:
    """Top ``k`` keys at every second of each day, with the day's grand total.

    ``totals`` is the output of :func:`day_tick_totals` (running totals at the
    seconds with data). Within each hour the totals, those carried in
    included, are forward-filled over the seconds, ranked (total descending,
    key ascending) and summed in exact integer cents with numpy. Seconds run
    from the day's first second with data to its last second.

    Returns ``day, tick_start, rank, <key>, total_cents, grand_cents``.
    """
    first, last = F.unix_seconds("tick_start"), F.unix_seconds("next_tick") - 1
    hours = F.sequence(first - F.pmod(first, F.lit(SECONDS_PER_HOUR)), last, F.lit(SECONDS_PER_HOUR).cast("long"))
    src = totals.select(
        "day",
        F.explode(hours).alias("hour_s"),
        first.alias("first_s"),
        F.col(key).cast("string").alias("key"),
        (F.col("day_total") * F.lit(100)).cast("long").alias("cents"),
    ).select("day", "hour_s", F.greatest("first_s", "hour_s").alias("tick_s"), "key", "cents")
    ranked = src.groupBy("day", "hour_s").applyInPandas(_rank_one_hour(k), _RANKED_SCHEMA)
    return ranked.select(
        "day",
        F.timestamp_seconds("tick_s").alias("tick_start"),
        "rank",
        F.col("key").alias(key),
        "total_cents",
        "grand_cents",
    )


def cents_to_decimal(cents: str, precision: int = 28) -> Column:
    """Exact decimal with 2 places from a bigint number of cents."""
    return (F.col(cents).cast(f"decimal({precision},0)") / F.lit(100)).cast(f"decimal({precision},2)")
