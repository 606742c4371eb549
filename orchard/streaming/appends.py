"""Stateless stream jobs in append mode, and windowed aggregates kept by upsert.

Row-wise queries (SQL filters over a named view, unions of feeds, record
text, routing, window tagging) run unchanged on streaming DataFrames: each
micro-batch's rows go straight to a Parquet sink whose commit log makes the
output exactly-once. Routing writes one folder per route in a single pass.

Windowed aggregates that must not drop late rows run in update mode without
a watermark: Spark keeps each window's partial aggregate in the state store
and re-emits a window whenever a late row changes it; each batch upserts the
changed windows (:mod:`orchard.streaming.sinks`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.operators import nesting
from orchard.plans import orders, rates, sales_windows
from orchard.streaming import sinks
from orchard.streaming.sources import stream_table

DEFAULT_TRIGGER = {"availableNow": True}


def _append(df: DataFrame, target: str, checkpoint: str, trigger: dict | None, partition_by: list[str] | None = None):
    writer = df.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def order_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The order feed as a typed stream with each record's exact total."""
    return nesting.with_order_total(stream_table(spark, tables_dir, "shop_orders", max_files_per_trigger))


def run_order_sql_filter(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str, view: str = "order_stream",
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """SQL over the order stream registered as the view ``view``: orders totalling at least 20."""
    kept = orders.sql_filter_orders(spark, order_stream(spark, tables_dir, max_files_per_trigger), view)
    return _append(kept, target, checkpoint, trigger)


def run_order_sql_union_all(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """``UNION ALL`` of the two order feeds (one a named view, one inline), each with its own minimum."""
    return _append(
        orders.union_feeds(spark, order_stream(spark, tables_dir, max_files_per_trigger)), target, checkpoint, trigger
    )


def run_record_route_split(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Orders and CNY-to-USD rate ticks as one text stream, each route written to ``target/route=<name>``.

    Every row has exactly one route, so nothing reaches a main output.
    """
    texts = orders.connect_orders_and_rates(
        stream_table(spark, tables_dir, "shop_orders", max_files_per_trigger),
        stream_table(spark, tables_dir, "rate_ticks", max_files_per_trigger),
    )
    return _append(orders.route_records(texts), target, checkpoint, trigger, ["route"])


def run_rate_feed_union(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """The three into-yuan rate feeds merged into one output labelled ``rates_to_cny``."""
    merged = rates.merge_feeds(
        stream_table(spark, tables_dir, "rate_ticks", max_files_per_trigger), rates.FEEDS_TO_CNY, rates.FEEDS_TO_CNY_LABEL
    )
    return _append(merged, target, checkpoint, trigger, ["label"])


def run_global_window_apply(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str, category: str = "durian",
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Each 10-second window's rows of one category, re-emitted unchanged with the window bounds."""
    s = stream_table(spark, tables_dir, "goods_sales", max_files_per_trigger).where(F.col("category") == category)
    w = F.window("ts", f"{sales_windows.TUMBLING_SIZE_S} seconds")
    out = s.select(
        w.start.alias("window_start"), w.end.alias("window_end"), "sale_id", "ts", "category", "qty"
    )
    return _append(out, target, checkpoint, trigger)


def run_windowed_upsert(
    spark: SparkSession,
    tables_dir: str,
    keep: Column,
    keys: list[str],
    aggs: dict[str, Column],
    size_s: int,
    slide_s: int | None,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per key and time window aggregates of the distinct sales, kept exact by upsert.

    No watermark, so no row is dropped for lateness; a late row re-emits its
    windows and the batch upserts them. Read the table with
    ``sinks.read_latest(spark, target, ["window_start", *keys])``.
    """
    s = stream_table(spark, tables_dir, "goods_sales", max_files_per_trigger).dropDuplicates(["sale_id"]).where(keep)
    w = F.window("ts", f"{size_s} seconds", f"{slide_s or size_s} seconds")
    agg = s.groupBy(w.alias("_w"), *keys).agg(*[c.alias(n) for n, c in aggs.items()]).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, *aggs
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda b, i: sinks.write_changed(b, i, target))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def run_sliding_window_sum(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Per category, quantity in 60-second windows sliding every 10 seconds, from the live feed."""
    return run_windowed_upsert(
        spark, tables_dir, F.col("category").isNotNull() & F.col("qty").isNotNull(), ["category"],
        {"qty_sum": F.sum("qty").cast("long")}, sales_windows.SLIDING_SIZE_S, sales_windows.SLIDING_SLIDE_S,
        target, checkpoint, max_files_per_trigger, trigger,
    )


def run_tumbling_window_max(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Per category, the largest quantity in each 10-second window, from the live feed."""
    return run_windowed_upsert(
        spark, tables_dir, F.col("category").isNotNull() & F.col("qty").isNotNull(), ["category"],
        {"max_qty": F.max("qty")}, sales_windows.TUMBLING_SIZE_S, None,
        target, checkpoint, max_files_per_trigger, trigger,
    )
