"""Stream jobs run to the end of the tables received so far, as queries.

Each function reads its feeds as streams, writes the job's output table in a
fresh folder below the shared work folder, and returns that table. With fixed
folders in place of fresh ones the same jobs go on where they stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orchard.plans import coins, orders, rates, sales_windows, screen
from orchard.session import run_dir
from orchard.streaming import appends, incremental, jobs, sinks

FILES_PER_BATCH = jobs.FILES_PER_BATCH


def _recomputed(spark: SparkSession, tables_dir: str, run: Callable[..., StreamingQuery], **options: object) -> DataFrame:
    base = run_dir(spark, run.__name__)
    jobs.finish(run(spark, tables_dir, base, f"{base}/checkpoint", FILES_PER_BATCH, **options))
    return incremental.read_output(spark, base)


def _appended(spark: SparkSession, tables_dir: str, run: Callable[..., StreamingQuery], batch_form: Callable[..., DataFrame]) -> DataFrame:
    """The job's output table, which has the columns of the same query over stored tables."""
    base = run_dir(spark, run.__name__)
    jobs.finish(run(spark, tables_dir, f"{base}/table", f"{base}/checkpoint", max_files_per_trigger=FILES_PER_BATCH))
    return sinks.read_written(spark, f"{base}/table", batch_form(spark, tables_dir).schema)


def day_sales_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second top three categories of each day with the day's running total."""
    base = run_dir(spark, "day_sales_leaderboard")
    jobs.finish(jobs.run_day_sales_leaderboard(spark, tables_dir, base, f"{base}/checkpoint", FILES_PER_BATCH))
    schema = screen.day_sales_leaderboard(spark, tables_dir).schema
    return sinks.read_written(spark, f"{base}/board", schema).select(*schema.names)


def item_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running quantity of each category after every sale."""
    base = run_dir(spark, "item_running_sum")
    jobs.finish(incremental.run_item_running_sum(spark, tables_dir, base, f"{base}/checkpoint", FILES_PER_BATCH))
    return incremental.read_running_sums(spark, base)


def order_conversion_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and rates of one currency in the same 10-second window."""
    return _recomputed(spark, tables_dir, incremental.run_order_conversion_window_join)


def order_conversion_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and rates of one currency at most half a second apart."""
    return _recomputed(spark, tables_dir, incremental.run_order_conversion_interval_join)


def order_usd_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order, in dollars where its window has a rate."""
    return _recomputed(spark, tables_dir, incremental.run_order_usd_left_join)


def coin_violation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and repeat alerts, with the player's previous violation."""
    return _recomputed(spark, tables_dir, incremental.run_coin_violation_alerts)


def coin_violation_alerts_ttl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same alerts, with violations forgotten after three seconds."""
    return _recomputed(spark, tables_dir, incremental.run_coin_violation_alerts, ttl_ms=coins.ALERT_TTL_MS).drop("day", "coin_limit")


def order_sql_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that an SQL statement over the stream's view lets through."""
    return _appended(spark, tables_dir, appends.run_order_sql_filter, orders.order_sql_filter)


def rate_feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three feeds into yuan, merged into one labelled output."""
    return _appended(spark, tables_dir, appends.run_rate_feed_union, rates.rate_feed_union)


def record_route_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and rate records, each written to the output of its route."""
    return _appended(spark, tables_dir, appends.run_record_route_split, orders.record_route_split)


def sliding_window_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest quantity per window and category, written as two outputs and read back side by side."""
    base = run_dir(spark, "sliding_window_min_max")
    found = sales_windows.sliding_window_min_max(spark, tables_dir)
    keys = [c for c in found.columns if c not in ("min_qty", "max_qty")]
    held = found.persist()
    for value in ("min_qty", "max_qty"):
        held.select(*keys, value).write.parquet(f"{base}/{value}")
    held.unpersist()
    return spark.read.parquet(f"{base}/min_qty").join(spark.read.parquet(f"{base}/max_qty"), keys).select(*found.columns)
