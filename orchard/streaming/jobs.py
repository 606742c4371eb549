"""Structured Streaming jobs over the shop's feeds.

Each ``run_*`` function starts a streaming query that reads a raw table as a
stream (declared schema, a bounded number of files per micro-batch), keeps
its progress and state under ``checkpoint`` and writes to an output folder.
``trigger`` defaults to ``availableNow`` (process what has landed, then
stop); pass ``{"processingTime": "1 second"}`` to keep the job running.
Restarting a job with the same checkpoint resumes where it stopped.

Each ``*_query(spark, tables_dir)`` runs its job to completion in a fresh
folder under the session's shared work folder and returns the output table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from orchard.functions import money, times
from orchard.operators import joins, nesting
from orchard.operators.alerts import is_violation
from orchard.operators.day_window import cents_to_decimal, day_tick_totals, top_k_per_day
from orchard.plans import app_events, sales, sales_windows
from orchard.plans.inputs import goods_types
from orchard.session import run_dir
from orchard.sources.tables import SCHEMAS, read_table
from orchard.streaming import sinks
from orchard.streaming.sources import EARLIEST, raw_records, stream_table

DEFAULT_TRIGGER = {"availableNow": True}
FILES_PER_BATCH = 1_000

#: Columns of the tables that the jobs below keep.
CATEGORY_TOTALS = "day date, category string, revenue decimal(38,2), qty_sum long, sales long, last_ts timestamp"
DAY_TOTALS = "day date, category string, total_price decimal(28,2), sales long"
LATEST_VIOLATIONS = "user_name string, v struct<change_seq: long, ts: timestamp, coins: int, coin_limit: int>, violations long"
TICKS = "rate_seq long, feed string, from_ccy string, to_ccy string, rate decimal(10,2), ts timestamp"
RAW_LINES = "line_id long, shard string, value string, arrival_ts timestamp"
WALL_TOTALS = "day_start timestamp, category string, total decimal(28,2)"
WALL_BOARD = "batch_id long, refreshed_at timestamp, day_start timestamp, rank int, category string, category_total decimal(28,2), grand_total decimal(28,2)"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def finish(q: StreamingQuery) -> None:
    """Wait for a stream to end, and raise what ended it early."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- merges by key


def run_dedup_upsert(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    key: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge table ``name``'s stream into ``target`` keyed by ``key``: new keys inserted, known keys unchanged.

    The target is partitioned by the hour of ``ts`` (copies share it), so each
    batch is checked against the hours it touches only.
    """
    src = stream_table(spark, tables_dir, name, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(lambda b, i: sinks.insert_new_keys(b, i, target, key, "ts"))
    return _start(writer, checkpoint, trigger)


def _dedup_query(spark: SparkSession, tables_dir: str, name: str, key: str) -> DataFrame:
    base = run_dir(spark, f"{name}_dedup")
    finish(run_dedup_upsert(spark, tables_dir, name, key, f"{base}/table", f"{base}/checkpoint", None))
    return sinks.read_written(spark, f"{base}/table", sinks.stored(SCHEMAS[name])).select(*SCHEMAS[name].fieldNames())


def sales_dedup_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table after merging the whole sales stream by ``sale_id``."""
    return _dedup_query(spark, tables_dir, "goods_sales", "sale_id")


def order_dedup_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table after merging the whole order stream by ``order_seq``."""
    return _dedup_query(spark, tables_dir, "shop_orders", "order_seq")


def run_sales_clean_ingest(
    spark: SparkSession, tables_dir: str, clean: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Merge usable sales into ``clean`` and all others, with their faults, into ``quarantine``; redeliveries add nothing."""
    types = goods_types(spark, tables_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = sales.checked_sales(batch, types).persist()
        try:
            sinks.insert_new_keys(checked.where(F.size("faults") == 0), batch_id, clean, "sale_id", "ts")
            sinks.insert_new_keys(checked.where(F.size("faults") > 0), batch_id, quarantine, "sale_id", "ts")
        finally:
            checked.unpersist()

    src = stream_table(spark, tables_dir, "goods_sales", max_files_per_trigger)
    return _start(src.writeStream.foreachBatch(write), checkpoint, trigger)


def sales_clean_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean sales and the quarantined ones together, after ingesting the whole sales stream."""
    base = run_dir(spark, "sales_clean_ingest")
    finish(run_sales_clean_ingest(spark, tables_dir, f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint", None))
    # A table that no sale went to does not exist.
    out = sales.checked_sales(read_table(spark, tables_dir, "goods_sales").limit(0), goods_types(spark, tables_dir))
    for name in ("clean", "quarantine"):
        if (written := sinks.read_batches(spark, f"{base}/{name}")) is not None:
            out = out.unionByName(written.select(*out.columns))
    return out


SALES_DEDUP_SQL = "SELECT DISTINCT ON (sale_id) * FROM goods_sales"


# ------------------------------------------------------- upserted aggregates


def _aggregate_upsert(
    agg: DataFrame, target: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(lambda b, i: sinks.write_changed(b, i, target))
    return _start(writer, checkpoint, trigger)


def distinct_sales_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The sales stream with each ``sale_id`` once across all batches (ids kept in the state store)."""
    return stream_table(spark, tables_dir, "goods_sales", max_files_per_trigger).dropDuplicates(["sale_id"])


def run_category_day_totals(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-day, per-category revenue, quantity, count and last time up to date by upsert."""
    s = distinct_sales_stream(spark, tables_dir, max_files_per_trigger).where(
        F.col("category").isNotNull() & F.col("unit_price").isNotNull() & F.col("qty").isNotNull()
    )
    agg = s.groupBy(times.utc_date("ts").alias("day"), "category").agg(
        F.sum(F.col("unit_price") * F.col("qty")).cast("decimal(38,2)").alias("revenue"),
        F.sum("qty").cast("long").alias("qty_sum"),
        F.count(F.lit(1)).alias("sales"),
        F.max("ts").alias("last_ts"),
    )
    return _aggregate_upsert(agg, target, checkpoint, trigger)


def category_day_totals_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-day, per-category totals table after the whole sales stream."""
    base = run_dir(spark, "category_day_totals")
    finish(run_category_day_totals(spark, tables_dir, f"{base}/table", f"{base}/checkpoint", None))
    return sinks.read_latest(spark, f"{base}/table", ["day", "category"], CATEGORY_TOTALS).select(
        "day", "category", "revenue", "qty_sum", "sales", "last_ts"
    )


CATEGORY_DAY_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT ON (sale_id) * FROM goods_sales
           WHERE category IS NOT NULL AND unit_price IS NOT NULL AND qty IS NOT NULL)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, category,
       CAST(sum(unit_price * qty) AS DECIMAL(38,2)) AS revenue, CAST(sum(qty) AS BIGINT) AS qty_sum,
       count(*) AS sales, max(ts) AS last_ts
FROM s GROUP BY ALL
"""


def run_resumable_day_totals(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Restartable per-day category totals (sum of unit prices and sale count).

    Progress and running totals live in the checkpoint; each batch upserts
    the keys it changed, so a stop at any point loses and repeats nothing.
    """
    s = distinct_sales_stream(spark, tables_dir, max_files_per_trigger).where(
        F.col("category").isNotNull() & F.col("unit_price").isNotNull()
    )
    agg = s.groupBy(times.utc_date("ts").alias("day"), "category").agg(
        F.sum("unit_price").cast("decimal(28,2)").alias("total_price"),
        F.count(F.lit(1)).alias("sales"),
    )
    return _aggregate_upsert(agg, target, checkpoint, trigger)


def resumable_day_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restartable day totals after the whole sales stream."""
    base = run_dir(spark, "resumable_day_totals")
    finish(run_resumable_day_totals(spark, tables_dir, f"{base}/table", f"{base}/checkpoint", None))
    return sinks.read_latest(spark, f"{base}/table", ["day", "category"], DAY_TOTALS).select(
        "day", "category", "total_price", "sales"
    )


def run_latest_violation(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each player's latest violation and violation count, upserted per batch."""
    s = stream_table(spark, tables_dir, "coin_changes", max_files_per_trigger).dropDuplicates(["change_seq"])
    v = s.where(is_violation("coins", "coin_limit"))
    latest = F.max_by(F.struct("change_seq", "ts", "coins", "coin_limit"), F.struct("ts", "change_seq"))
    agg = v.groupBy("user_name").agg(latest.alias("v"), F.count(F.lit(1)).alias("violations"))
    return _aggregate_upsert(agg, target, checkpoint, trigger)


def latest_violation_upsert_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-violation table after the whole coin stream."""
    base = run_dir(spark, "latest_violation")
    finish(run_latest_violation(spark, tables_dir, f"{base}/table", f"{base}/checkpoint", None))
    return sinks.read_latest(spark, f"{base}/table", ["user_name"], LATEST_VIOLATIONS).select(
        "user_name", "v.change_seq", "v.ts", "v.coins", "v.coin_limit", "violations"
    )


# ------------------------------------------------------------ sources and sinks


def run_typed_stream_source(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None, delay: str = "1 hour",
) -> StreamingQuery:
    """Read arriving order files as typed records with ``ts`` as event time and store them."""
    s = stream_table(spark, tables_dir, "shop_orders", max_files_per_trigger, event_time="ts", delay=delay)
    return _start(s.writeStream.format("parquet").option("path", target), checkpoint, trigger)


def typed_stream_source_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored order record, as the typed order stream delivered it."""
    base = run_dir(spark, "typed_stream_source")
    finish(run_typed_stream_source(spark, tables_dir, f"{base}/table", f"{base}/checkpoint", FILES_PER_BATCH))
    return sinks.read_written(spark, f"{base}/table", SCHEMAS["shop_orders"])


def keep_tick(tick: dict) -> dict:
    """User code that reports each tick as it came."""
    return tick


def run_custom_sink(
    spark: SparkSession, tables_dir: str, callback: Callable[[dict], dict], received: str,
    checkpoint: str, max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Hand every rate tick to ``callback``, one call each, skipping ticks that are in ``received`` already."""
    s = stream_table(spark, tables_dir, "rate_ticks", max_files_per_trigger).select(
        "rate_seq", "feed", "from_ccy", "to_ccy", "rate", "ts"
    )
    writer = s.writeStream.foreachBatch(lambda b, i: sinks.deliver_each(b, i, received, "rate_seq", callback))
    return _start(writer, checkpoint, trigger)


def custom_sink_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate ticks the per-record callback received over the whole stream."""
    base = run_dir(spark, "custom_sink")
    finish(run_custom_sink(spark, tables_dir, keep_tick, f"{base}/received", f"{base}/checkpoint", None))
    ticks = sinks.read_written(spark, f"{base}/received", TICKS)
    return ticks.drop(sinks.RUN_COL, sinks.BATCH_COL)


def run_labelled_min_max(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Sliding-window minimum and maximum quantity per category, each label to its own location.

    Update mode re-emits a window whenever a late row changes it; each label's
    folder keeps the latest value per window and category.
    """
    s = distinct_sales_stream(spark, tables_dir, max_files_per_trigger).where(
        F.col("category").isNotNull() & F.col("qty").isNotNull()
    )
    w = F.window("ts", "60 seconds", "10 seconds")
    mm = s.groupBy(w.alias("w"), "category").agg(F.min("qty").alias("min_qty"), F.max("qty").alias("max_qty"))

    def write(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(F.col("w.start").alias("window_start"), "category", "min_qty", "max_qty")
        sinks.write_labelled(
            sales_windows.labelled_min_max(flat.withColumn("window_end", F.lit(None))), base, "label", batch_id
        )

    return _start(mm.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def labelled_sink_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sliding minima and maxima written with one output location per label, read back."""
    base = run_dir(spark, "labelled_sink")
    found = sales_windows.labelled_sink(spark, tables_dir)
    sinks.write_labelled(found, f"{base}/out", "label")
    out = sinks.read_written(spark, f"{base}/out", found.schema)
    return out.select("label", "window_start", "category", F.col("value").cast("int").alias("value"))


def run_raw_record_ingest(
    spark: SparkSession, tables_dir: str, start: str | datetime, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Store raw lines from a start position (``earliest``, ``latest`` or a timestamp)."""
    s = raw_records(spark, tables_dir, start, checkpoint + "_position", max_files_per_trigger)
    return _start(s.writeStream.format("parquet").option("path", target), checkpoint, trigger)


def raw_record_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines arriving from 2026-11-10 00:00 UTC on, as the ingest job stores them."""
    base = run_dir(spark, "raw_record_ingest")
    finish(run_raw_record_ingest(spark, tables_dir, app_events.INGEST_START, f"{base}/table", f"{base}/checkpoint", FILES_PER_BATCH))
    return sinks.read_written(spark, f"{base}/table", RAW_LINES)


def run_app_event_ingest(
    spark: SparkSession, tables_dir: str, start: str | datetime, events: str, quarantine: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Decode raw event lines from a start position; good rows to ``events``, bad lines to ``quarantine``.

    Each line id is processed once across batches; one pass over each batch
    feeds both outputs.
    """
    s = raw_records(spark, tables_dir, start, checkpoint + "_position", max_files_per_trigger)
    lines = s.select("line_id", "shard", "arrival_ts", F.col("value").alias("line")).dropDuplicates(["line_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        d = app_events.decoded(batch).persist()
        try:
            good = d.where(~F.col("is_bad")).select("line_id", "arrival_ts", *app_events.FIELD_NAMES)
            bad = d.where(F.col("is_bad")).select("line_id", "line")
            sinks.append_batch(good, batch_id, events)
            sinks.append_batch(bad, batch_id, quarantine)
        finally:
            d.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, trigger)


def app_event_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded good event rows after ingesting the whole feed from the earliest line."""
    base = run_dir(spark, "app_event_ingest")
    finish(
        run_app_event_ingest(
            spark, tables_dir, EARLIEST, f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint", FILES_PER_BATCH
        )
    )
    fields = app_events.decode_json_events(spark, tables_dir).select(*app_events.FIELD_NAMES).schema
    lines = SCHEMAS["app_event_lines"]
    schema = StructType([lines["line_id"], lines["arrival_ts"], *fields])
    return sinks.read_written(spark, f"{base}/events", schema).select(*schema.names)


# ------------------------------------------------------------- live joins


def run_interval_join_with_late_drop(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None, delay: str = "100 milliseconds",
) -> StreamingQuery:
    """Orders joined to rates set within half a second, as a live stream.

    Both sides tolerate ``delay`` of disorder; rows arriving behind the
    watermark are dropped by Spark's stream-stream join, which also frees
    the buffered rows the watermark has passed.
    """
    orders = stream_table(spark, tables_dir, "shop_orders", max_files_per_trigger, "ts", delay)
    orders = nesting.with_order_total(orders.dropDuplicatesWithinWatermark(["order_seq"])).where(
        F.col("currency").isNotNull()
    ).select("order_seq", "order_id", F.col("ts").alias("o_ts"), "currency", "total_amt")
    rates = stream_table(spark, tables_dir, "rate_ticks", max_files_per_trigger, "ts", delay)
    rates = rates.where(joins.nonzero_rate("rate")).select(
        "rate_seq", "from_ccy", "to_ccy", "rate", F.col("ts").alias("r_ts")
    )
    # A one-second bucket as a second equi-join key keeps each state lookup to
    # the neighbouring second instead of every buffered row of the currency.
    orders = orders.withColumn("o_bucket", F.unix_seconds("o_ts"))
    r_s = F.unix_seconds("r_ts")
    rates = rates.withColumn("r_bucket", F.explode(F.sequence(r_s - F.lit(1), r_s + F.lit(1))))
    cond = (
        (orders["currency"] == rates["from_ccy"])
        & (orders["o_bucket"] == rates["r_bucket"])
        & (orders["o_ts"] > rates["r_ts"] - F.expr("INTERVAL 500 MILLISECONDS"))
        & (orders["o_ts"] < rates["r_ts"] + F.expr("INTERVAL 500 MILLISECONDS"))
    )
    pairs = orders.join(rates, cond, "inner").select(
        "order_seq", "order_id", "rate_seq",
        times.whole_millis_between("o_ts", "r_ts").alias("gap_ms"),
        "to_ccy", "rate", "total_amt",
        money.plain_text(money.convert("total_amt", "rate")).alias("converted"),
    )
    return _start(pairs.writeStream.format("parquet").option("path", target), checkpoint, trigger)


# ------------------------------------------------------- streaming leaderboard


def run_day_sales_leaderboard(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """The per-second leaderboard from the live sales stream, resumable and idempotent.

    The stream keeps per-second sums per day and category in the state store
    and upserts the changed seconds into ``base/ticks`` (partitioned by day).
    Each batch then rebuilds the board of every day it touched (late rows
    included) from those days' sums only and replaces those days' partitions
    of ``base/board``, so the board always equals the batch query over the
    sales received so far.
    """
    s = distinct_sales_stream(spark, tables_dir, max_files_per_trigger).where(
        F.col("category").isNotNull() & F.col("unit_price").isNotNull()
    )
    per_tick = s.groupBy(
        times.utc_date("ts").alias("day"), "category", times.utc_second("ts").alias("ts")
    ).agg(F.sum("unit_price").alias("tick_sum"))
    ticks_path = f"{base}/ticks"
    board_path = f"{base}/board"

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Changed per-second sums, partitioned by day so a batch reads back only the days it touched.
        batch.withColumn(sinks.BATCH_COL, F.lit(int(batch_id)).cast("long")).repartition("day").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("day", sinks.BATCH_COL).parquet(ticks_path)
        days = [r[0] for r in batch.select("day").distinct().collect()]
        if not days:
            return
        stored = session.read.parquet(ticks_path).where(F.col("day").isin(days))
        newest = Window.partitionBy("day", "category", "ts").orderBy(F.col(sinks.BATCH_COL).desc())
        sums = stored.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")
        totals = day_tick_totals(sums, "category", "tick_sum")
        board = top_k_per_day(totals, "category", 3).select(
            "day", "tick_start", "rank", "category",
            cents_to_decimal("total_cents").alias("category_total"),
            cents_to_decimal("grand_cents").alias("grand_total"),
        )
        board.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(
            board_path
        )

    return _start(per_tick.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


# --------------------------------------------------------- stateful alerts

_ALERT_OUT = (
    "change_seq long, user_name string, ts timestamp, day int, coin_limit int, coins int, "
    "alert_kind string, prev_change_seq long, prev_ts timestamp, prev_coins int"
)
_ALERT_STATE = "last_seq long, last_ts_us long, last_coins int, pending string"


def _alert_step(ttl_ms: int | None):
    def step(key, frames, state: GroupState):
        import json

        if state.exists:
            last_seq, last_ts_us, last_coins, pending_json = state.get
            pending = json.loads(pending_json)
        else:
            last_seq = last_ts_us = last_coins = None
            pending = []
        for pdf in frames:
            for r in pdf.itertuples(index=False):
                pending.append(
                    [int(r.change_seq), int(pd.Timestamp(r.ts).value // 1000),
                     None if pd.isna(r.day) else int(r.day), int(r.coin_limit), int(r.coins)]
                )
        watermark_us = state.getCurrentWatermarkMs() * 1000
        pending.sort(key=lambda p: (p[1], p[0]))
        ready = [p for p in pending if p[1] <= watermark_us]
        keep = [p for p in pending if p[1] > watermark_us]
        out = []
        for seq, ts_us, day, limit, coins_ in ready:
            remembered = last_seq is not None and (ttl_ms is None or ts_us - last_ts_us < ttl_ms * 1000)
            out.append(
                {
                    "change_seq": seq, "user_name": key[0], "ts": pd.Timestamp(ts_us * 1000, tz="UTC"),
                    "day": day, "coin_limit": limit, "coins": coins_,
                    "alert_kind": "repeat" if remembered else "first",
                    "prev_change_seq": last_seq if remembered else None,
                    "prev_ts": pd.Timestamp(last_ts_us * 1000, tz="UTC") if remembered else None,
                    "prev_coins": last_coins if remembered else None,
                }
            )
            last_seq, last_ts_us, last_coins = seq, ts_us, coins_
        expired = (
            ttl_ms is not None and not keep and last_ts_us is not None
            and watermark_us >= last_ts_us + ttl_ms * 1000
        )
        if expired:
            # Nothing buffered and the stored violation has outlived its time to live.
            state.remove()
        else:
            state.update((last_seq, last_ts_us, last_coins, json.dumps(keep)))
            if keep:
                state.setTimeoutTimestamp(keep[0][1] // 1000 + 1)
            elif ttl_ms is not None and last_ts_us is not None:
                # Wake up once event time passes the expiry, to free the player's state.
                state.setTimeoutTimestamp((last_ts_us + ttl_ms * 1000) // 1000 + 1)
        if out:
            yield pd.DataFrame(out)

    return step


def run_violation_alerts(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str,
    ttl_ms: int | None = None, delay: str = "1 minute",
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Violation alerts from the live coin stream, one stored violation per player.

    Violations wait in the player's state until the event-time watermark
    (latest time seen minus ``delay``) passes them, then are released in
    ``(ts, change_seq)`` order, so reports up to ``delay`` out of order still
    give the same alerts as the batch query. With ``ttl_ms`` the stored
    violation only counts while the new one comes less than ``ttl_ms`` after it,
    and a timer removes a player's state once event time passes its expiry.
    """
    s = stream_table(spark, tables_dir, "coin_changes", max_files_per_trigger, "ts", delay)
    v = s.dropDuplicatesWithinWatermark(["change_seq"]).where(is_violation("coins", "coin_limit")).select(
        "change_seq", "user_name", "ts", "day", "coin_limit", "coins"
    )
    alerts = v.groupBy("user_name").applyInPandasWithState(
        _alert_step(ttl_ms), _ALERT_OUT, _ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return _start(alerts.writeStream.format("parquet").option("path", target), checkpoint, trigger)


# ----------------------------------------------------- wall-clock leaderboard


def run_wall_clock_leaderboard(
    spark: SparkSession,
    tables_dir: str,
    base: str,
    checkpoint: str,
    day_offset: str = "0 seconds",
    top: int = 3,
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The leaderboard on processing time, refreshed at every trigger.

    Each sale is stamped with the time it is processed; totals per category
    accumulate in a one-day processing-time window (shifted by
    ``day_offset``) kept in the state store. Every micro-batch (one per
    trigger, e.g. ``{"processingTime": "1 second"}``) upserts the changed
    totals into ``base/totals`` and appends one refresh to ``base/board``:
    the top categories of the current day window with the grand total,
    stamped with the refresh time. Unlike the event-time leaderboard, the
    result depends on when rows are processed.
    """
    s = distinct_sales_stream(spark, tables_dir, max_files_per_trigger).where(
        F.col("category").isNotNull() & F.col("unit_price").isNotNull()
    )
    stamped = s.withColumn("processed_at", F.current_timestamp())
    day = F.window("processed_at", "1 day", "1 day", day_offset)
    totals = stamped.groupBy(day.alias("w"), "category").agg(F.sum("unit_price").alias("total"))
    totals_path = f"{base}/totals"
    board_path = f"{base}/board"

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.col("w.start").alias("day_start"), "category", "total")
        sinks.write_changed(changed, batch_id, totals_path)
        # What was stored is read back, as every use of the batch would run its whole input again.
        stored = sinks.read_written(batch.sparkSession, totals_path, f"{WALL_TOTALS}, {sinks.BATCH_COL} long")
        days = stored.where(F.col(sinks.BATCH_COL) == batch_id).select("day_start").distinct()
        current = sinks.read_latest(batch.sparkSession, totals_path, ["day_start", "category"], WALL_TOTALS).join(
            days, "day_start", "left_semi"
        )

        cents = (F.col("total") * F.lit(100)).cast("long")
        ranked = current.withColumn(
            "rank", F.row_number().over(Window.partitionBy("day_start").orderBy(cents.desc(), F.col("category")))
        ).withColumn("grand", F.sum("total").over(Window.partitionBy("day_start")))
        board = ranked.where(F.col("rank") <= top).select(
            F.current_timestamp().alias("refreshed_at"),
            "day_start",
            F.col("rank").cast("int").alias("rank"),
            "category",
            F.col("total").cast("decimal(28,2)").alias("category_total"),
            F.round("grand", 2).cast("decimal(28,2)").alias("grand_total"),
        )
        sinks.append_batch(board, batch_id, board_path)

    return _start(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def leaderboard_wall_clock_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refreshes of the processing-time leaderboard after the sales stream has been read."""
    base = run_dir(spark, "wall_clock_leaderboard")
    finish(run_wall_clock_leaderboard(spark, tables_dir, base, f"{base}/checkpoint", max_files_per_trigger=FILES_PER_BATCH))
    return sinks.read_written(spark, f"{base}/board", WALL_BOARD)


# ------------------------------------------------ keyed-state window maximum

_WINDOW_MAX_OUT = "window_start timestamp, category string, max_map map<string,int>"
_WINDOW_MAX_STATE = "max_qty int"


def _window_max_step(key, frames, state: GroupState):
    category, window_start = key
    if state.hasTimedOut:
        (best,) = state.get
        state.remove()
        yield pd.DataFrame({"window_start": [window_start], "category": [category], "max_map": [{category: best}]})
        return
    best = state.get[0] if state.exists else None
    for pdf in frames:
        m = int(pdf["qty"].max())
        best = m if best is None else max(best, m)
    state.update((best,))
    end_ms = int(pd.Timestamp(window_start).value // 1_000_000) + sales_windows.TUMBLING_SIZE_S * 1000
    state.setTimeoutTimestamp(end_ms)


def run_value_state_window_max(
    spark: SparkSession, tables_dir: str, target: str, checkpoint: str, delay: str = "3 days",
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """The per-category 10-second maximum kept by hand in keyed state.

    State is keyed by (category, window) and holds the window's maximum so
    far; an event-time timer at the window's end emits ``{category: max}``
    and clears the state, so it is never a running maximum. ``delay`` must
    cover the feed's lateness for late rows to count (redelivered copies
    cannot change a maximum, so none are dropped here).
    """
    s = stream_table(spark, tables_dir, "goods_sales", max_files_per_trigger, "ts", delay)
    s = s.where(F.col("category").isNotNull() & F.col("qty").isNotNull()).select(
        "category", times.truncate("ts", sales_windows.TUMBLING_SIZE_S * times.MICROS_PER_SECOND).alias("window_start"),
        "qty", "ts",
    )
    out = s.groupBy("category", "window_start").applyInPandasWithState(
        _window_max_step, _WINDOW_MAX_OUT, _WINDOW_MAX_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return _start(out.writeStream.format("parquet").option("path", target), checkpoint, trigger)
