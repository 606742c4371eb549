"""Stream jobs whose final result is a batch query over everything received.

Joins by window or interval and running totals need rows from several
micro-batches, and late rows (up to days late) change results already
written. Instead of holding days of rows in join state, these jobs keep the
received rows in hour-partitioned tables and, for each micro-batch:

1. insert the batch's new rows (each arrival id once) into the stores;
2. work out which output hours the new rows can change (a small list);
3. recompute those hours with the batch query, reading only the store
   partitions they need (partition pruning on the hour);
4. replace those hours' partitions of the output (dynamic overwrite).

Re-running a batch recomputes the same hours from the same stores, so
retries and restarts change nothing, and the output always equals the batch
query over the rows received so far. Several feeds enter one query as a
tagged union, split again inside each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orchard.operators import joins, ordered
from orchard.operators.alerts import is_violation, violation_alerts
from orchard.plans import conversions
from orchard.sources.tables import ARRIVAL_IDS
from orchard.streaming import sinks
from orchard.streaming.sources import stream_table

OUT_HOUR = "out_hour"
SPAN = sinks.SPAN_SECONDS
SECONDS_PER_DAY = 24 * 3600

Compute = Callable[[dict[str, DataFrame], list[int]], DataFrame]
Affected = Callable[[dict[str, DataFrame]], DataFrame]


def hour_of(ts: str) -> F.Column:
    """Epoch second at the start of the six-hour span holding ``ts``."""
    s = F.unix_seconds(ts)
    return s - F.pmod(s, F.lit(SPAN))


def tagged_union(frames: dict[str, DataFrame]) -> DataFrame:
    """One stream carrying several record types: ``src`` plus one struct column per type."""
    parts = []
    for name in frames:
        cols = [F.lit(name).alias("src")]
        for other, odf in frames.items():
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in odf.columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(odf.schema).alias(other))
        parts.append(frames[name].select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_hourly_recompute(
    spark: SparkSession,
    tables_dir: str,
    feeds: list[str],
    affected: Affected,
    compute: Compute,
    base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    trigger: dict | None = None,
    summary: Callable[[DataFrame], DataFrame] | None = None,
    prepare: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    in_order: bool = False,
) -> StreamingQuery:
    """Keep ``base/out`` equal to ``compute`` over all rows of ``feeds`` received so far.

    ``affected(fresh)`` maps each feed's newly stored rows to a frame of
    ``out_hour`` values the batch can change; ``compute(stores, hours)``
    returns the output rows of those hours (with an ``out_hour`` column),
    reading the hour-partitioned stores (``ts_hour`` column) it needs. What
    ``summary`` makes of these rows, ``out_hour`` included, is kept in
    ``base/summary``. What ``prepare`` makes of a feed's rows, each by itself,
    is stored and shuffled in their place. ``in_order`` says that each task of
    ``compute`` returns its rows in order of ``out_hour``: they are then
    written as they come, however many there are.
    """
    streams = {name: stream_table(spark, tables_dir, name, max_files_per_trigger) for name in feeds}
    streams |= {name: narrow(streams[name]) for name, narrow in (prepare or {}).items()}
    schemas = {name: rows.schema for name, rows in streams.items()}
    tagged = tagged_union(streams)
    nothing = {name: spark.createDataFrame([], sinks.stored(schemas[name])).drop(sinks.RUN_COL, sinks.BATCH_COL) for name in feeds}
    empty = compute(nothing, [0]).limit(0)
    # Empty files that carry the schemas, so that tables without rows can be read.
    empty.coalesce(1).write.mode("overwrite").parquet(f"{base}/schema/out")
    if summary:
        summary(empty).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{base}/schema/summary")

    def replace(rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(OUT_HOUR).parquet(f"{base}/{name}")

    def by_span(rows: DataFrame) -> DataFrame:
        # One file per span, or several if it is busy, instead of one per span and task.
        return rows.hint("rebalance", F.col(OUT_HOUR))

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = {}
        for name in feeds:
            rows = batch.where(F.col("src") == name).select(f"{name}.*")
            fresh[name] = sinks.insert_new_keys(
                rows, batch_id, f"{base}/store/{name}", ARRIVAL_IDS[name], "ts", return_fresh=True
            )
        hours = sorted(r[0] for r in affected(fresh).select(OUT_HOUR).distinct().collect() if r[0] is not None)
        if not hours:
            return
        stores = {
            name: sinks.read_written(session, f"{base}/store/{name}", sinks.stored(schemas[name])).drop(sinks.RUN_COL, sinks.BATCH_COL)
            for name in feeds
        }
        out = compute(stores, hours)
        replace(out if in_order else by_span(out), "out")
        if summary:
            replace(by_span(summary(_written(session, base, "out").where(F.col(OUT_HOUR).isin(hours)))), "summary")

    writer = tagged.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _written(spark: SparkSession, base: str, name: str) -> DataFrame:
    return sinks.read_written(spark, f"{base}/{name}", spark.read.parquet(f"{base}/schema/{name}").schema)


def read_output(spark: SparkSession, base: str) -> DataFrame:
    """The recomputed output table without its partition column (empty before any row)."""
    return _written(spark, base, "out").drop(OUT_HOUR)


def _in_hours(df: DataFrame, hours: list[int], shift: int = 0) -> DataFrame:
    """Store rows whose hour is in ``hours`` (each widened by ``shift`` hours both ways)."""
    wanted = sorted({h + d * SPAN for h in hours for d in range(-shift, shift + 1)})
    return df.where(F.col(sinks.HOUR_COL).isin(wanted)).drop(sinks.HOUR_COL)


#: Of an order, the jobs below need the total only; its lines make up most of it.
ORDER_TOTALS = {"shop_orders": conversions.order_totals}


# --------------------------------------------------------------- window join


def _window_join_affected(fresh: dict[str, DataFrame]) -> DataFrame:
    o = fresh["shop_orders"].select(hour_of("ts").alias(OUT_HOUR))
    r = fresh["rate_ticks"].select(hour_of("ts").alias(OUT_HOUR))
    return o.unionByName(r)


def _window_join_compute(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
    # 10-second windows never cross an hour, so each hour is computed from its own rows.
    pairs = conversions.window_join_pairs(_in_hours(stores["shop_orders"], hours), _in_hours(stores["rate_ticks"], hours), SPAN)
    return pairs.withColumnRenamed("span_start", OUT_HOUR)


def run_order_conversion_window_join(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Orders and rates as streams, every pair in the same 10-second window, exact and resumable."""
    return run_hourly_recompute(
        spark, tables_dir, ["shop_orders", "rate_ticks"], _window_join_affected, _window_join_compute,
        base, checkpoint, max_files_per_trigger, trigger, prepare=ORDER_TOTALS, in_order=True,
    )


# ------------------------------------------------------------- interval join


def _interval_affected(fresh: dict[str, DataFrame]) -> DataFrame:
    o = fresh["shop_orders"].select(hour_of("ts").alias(OUT_HOUR))
    # A rate matches orders up to half a second either side, possibly in the neighbouring hour.
    r = fresh["rate_ticks"]
    lo = r.select(hour_of(F.col("ts") - F.expr("INTERVAL 500 MILLISECONDS")).alias(OUT_HOUR))
    hi = r.select(hour_of(F.col("ts") + F.expr("INTERVAL 500 MILLISECONDS")).alias(OUT_HOUR))
    return o.unionByName(lo).unionByName(hi)


def _interval_compute(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
    # Output hours follow the order; its rates may lie in the neighbouring hour.
    rates = _in_hours(stores["rate_ticks"], hours, shift=1)
    pairs = conversions.interval_join_pairs(_in_hours(stores["shop_orders"], hours), rates, SPAN)
    return pairs.withColumnRenamed("span_start", OUT_HOUR)


def run_order_conversion_interval_join(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Orders and rates as streams, every pair set within half a second, no row dropped for lateness."""
    return run_hourly_recompute(
        spark, tables_dir, ["shop_orders", "rate_ticks"], _interval_affected, _interval_compute,
        base, checkpoint, max_files_per_trigger, trigger, prepare=ORDER_TOTALS, in_order=True,
    )


# ------------------------------------------------------------ window cogroup


def _cogroup_compute(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
    orders = _in_hours(stores["shop_orders"], hours).select("order_seq", "currency", "ts")
    rates = _in_hours(stores["rate_ticks"], hours).select("rate_seq", "from_ccy", "ts")
    grouped = joins.window_cogroup(
        orders, rates, "currency", "from_ccy", "order_seq", "rate_seq", conversions.WINDOW_S, "currency"
    )
    return grouped.withColumn(OUT_HOUR, hour_of("window_start"))


def run_window_cogroup(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Per currency and 10-second window, both feeds' ids, kept exact as late rows arrive."""
    return run_hourly_recompute(
        spark, tables_dir, ["shop_orders", "rate_ticks"], _window_join_affected, _cogroup_compute,
        base, checkpoint, max_files_per_trigger, trigger, prepare=ORDER_TOTALS,
    )


# ----------------------------------------------------------- USD left join


def _usd_compute(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
    orders = _in_hours(stores["shop_orders"], hours)
    joined = conversions.orders_at_usd_rates(orders, _in_hours(stores["rate_ticks"], hours))
    return conversions.usd_exchange(joined).join(orders.select("order_seq", hour_of("ts").alias(OUT_HOUR)), "order_seq")


def run_order_usd_left_join(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Every order shown in dollars at its window's last USD rate (or in yuan), from the live feeds."""
    return run_hourly_recompute(
        spark, tables_dir, ["shop_orders", "rate_ticks"], _window_join_affected, _usd_compute,
        base, checkpoint, max_files_per_trigger, trigger, prepare=ORDER_TOTALS,
    )


# ------------------------------------------------------- daily USD roll-up


def _day_of(ts: str) -> F.Column:
    s = F.unix_seconds(ts)
    return s - F.pmod(s, F.lit(SECONDS_PER_DAY))


def _usd_days_affected(fresh: dict[str, DataFrame]) -> DataFrame:
    o = fresh["shop_orders"].select(_day_of("ts").alias(OUT_HOUR))
    r = fresh["rate_ticks"].select(_day_of("ts").alias(OUT_HOUR))
    return o.unionByName(r)


def _usd_days_compute(stores: dict[str, DataFrame], days: list[int]) -> DataFrame:
    # Output partitions are whole UTC days here; a day's rows are its 24 hours of the stores.
    hours = [d + h for d in days for h in range(0, SECONDS_PER_DAY, SPAN)]
    orders = _in_hours(stores["shop_orders"], hours)
    joined = conversions.orders_at_usd_rates(orders, _in_hours(stores["rate_ticks"], hours))
    daily = conversions.daily_usd_totals(joined)
    return daily.withColumn(OUT_HOUR, F.unix_date("day").cast("long") * F.lit(SECONDS_PER_DAY))


def run_daily_usd_order_revenue(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Per day, yuan orders in dollars and the unconverted rest, rebuilt for the days a batch touches."""
    return run_hourly_recompute(
        spark, tables_dir, ["shop_orders", "rate_ticks"], _usd_days_affected, _usd_days_compute,
        base, checkpoint, max_files_per_trigger, trigger, prepare=ORDER_TOTALS,
    )


# ---------------------------------------------------------- running totals


def _affected_sales(keep: Callable[[DataFrame], Column]) -> Affected:
    def affected(fresh: dict[str, DataFrame]) -> DataFrame:
        return fresh["goods_sales"].where(keep(fresh["goods_sales"])).select(hour_of("ts").alias(OUT_HOUR))

    return affected


def _running_from(
    stores: dict[str, DataFrame], hours: list[int], keep: Callable[[DataFrame], Column], sums: dict[str, Column]
) -> DataFrame:
    """Running sums per category over the sales from the earliest affected hour on, plus carries.

    A late sale changes the running values of every later sale of its
    category, so everything from the earliest affected hour is recomputed;
    what came before enters as one carried total per category.
    """
    first = min(hours)
    sales = stores["goods_sales"].where(keep(stores["goods_sales"]))
    before = sales.where(F.col(sinks.HOUR_COL) < first).groupBy("category").agg(
        *[F.sum(c).alias(f"_carry_{n}") for n, c in sums.items()]
    )
    recent = sales.where(F.col(sinks.HOUR_COL) >= first).drop(sinks.HOUR_COL)
    running = ordered.running_sums(recent, ["category"], ["ts", "sale_id"], {f"_run_{n}": c for n, c in sums.items()})
    out = running.join(before, "category", "left")
    for n in sums:
        out = out.withColumn(n, F.col(f"_run_{n}") + F.coalesce(F.col(f"_carry_{n}"), F.lit(0)))
    return out.withColumn(OUT_HOUR, hour_of("ts"))


def _qty_kept(df: DataFrame) -> Column:
    return F.col("category").isNotNull() & F.col("qty").isNotNull()


def _price_kept(df: DataFrame) -> Column:
    return F.col("category").isNotNull() & F.col("unit_price").isNotNull()


def _category_kept(df: DataFrame) -> Column:
    return F.col("category").isNotNull()


def _qty_within_spans(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
    sales = _in_hours(stores["goods_sales"].where(_qty_kept(stores["goods_sales"])), hours).withColumn(OUT_HOUR, hour_of("ts"))
    out = ordered.running_sums(sales, ["category", OUT_HOUR], ["ts", "sale_id"], {"running_qty": F.col("qty").cast("long")}, keys_present=True)
    return out.select("sale_id", "category", "ts", "qty", "running_qty", OUT_HOUR)


def _span_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(OUT_HOUR, "category").agg(F.sum("qty").cast("long").alias("total"))


def _reduced_count(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
    out = _running_from(stores, hours, _category_kept, {"reduced_count": F.lit(1).cast("long")})
    return out.select("sale_id", "category", "reduced_count", OUT_HOUR)


def _total_changelog(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
    out = _running_from(
        stores, hours, _price_kept, {"_total": F.col("unit_price"), "step": F.lit(1).cast("long")}
    )
    before = (F.col("_total") - F.col("unit_price")).cast("decimal(28,2)")
    changes = F.array(
        F.when(F.col("step") > 1, F.struct(F.lit(False).alias("is_add"), before.alias("total"))),
        F.struct(F.lit(True).alias("is_add"), F.col("_total").cast("decimal(28,2)").alias("total")),
    )
    return (
        out.select("category", "step", "sale_id", OUT_HOUR, F.explode(changes).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("category", "step", F.col("_c.is_add").alias("is_add"), "sale_id", F.col("_c.total").alias("total"),
                OUT_HOUR)
    )


def run_item_running_sum(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Per category running quantity after every sale, kept exact as late sales arrive.

    Stored totals begin anew in each six-hour span, next to one total per span
    and category, so a late sale rewrites its own span only.
    :func:`read_running_sums` adds what earlier spans contribute.
    """
    return run_hourly_recompute(
        spark, tables_dir, ["goods_sales"], _affected_sales(_qty_kept), _qty_within_spans,
        base, checkpoint, max_files_per_trigger, trigger, _span_totals,
        {"goods_sales": lambda sales: sales.select("sale_id", "ts", "category", "qty")},
    )


def read_running_sums(spark: SparkSession, base: str) -> DataFrame:
    """The table that :func:`run_item_running_sum` keeps: ``sale_id, category, ts, qty, running_qty``."""
    earlier = Window.partitionBy("category").orderBy(OUT_HOUR).rowsBetween(Window.unboundedPreceding, -1)
    carries = _written(spark, base, "summary").select(OUT_HOUR, "category", F.sum("total").over(earlier).alias("_carry"))
    rows = _written(spark, base, "out").join(carries, [OUT_HOUR, "category"], "left")
    return rows.select("sale_id", "category", "ts", "qty", (F.col("running_qty") + F.coalesce("_carry", F.lit(0))).alias("running_qty"))


def run_keyed_running_reduce(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """Per category count folded over the sales in order, kept exact as late sales arrive."""
    return run_hourly_recompute(
        spark, tables_dir, ["goods_sales"], _affected_sales(_category_kept), _reduced_count,
        base, checkpoint, max_files_per_trigger, trigger,
    )


def run_category_total_changelog(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None,
) -> StreamingQuery:
    """The withdraw/add changelog of per-category totals, final and exact under late sales."""
    return run_hourly_recompute(
        spark, tables_dir, ["goods_sales"], _affected_sales(_price_kept), _total_changelog,
        base, checkpoint, max_files_per_trigger, trigger,
    )


# ----------------------------------------------------------------- alerts


def _violations_affected(fresh: dict[str, DataFrame]) -> DataFrame:
    rows = fresh["coin_changes"]
    return rows.where(is_violation("coins", "coin_limit")).select(hour_of("ts").alias(OUT_HOUR))


def _alerts_compute(ttl_ms: int | None) -> Compute:
    def compute(stores: dict[str, DataFrame], hours: list[int]) -> DataFrame:
        # A late violation can change the alert after it, so all from the first touched hour on
        # are told anew; what came before enters as each player's last violation.
        first = min(hours)
        rows = stores["coin_changes"].where(is_violation("coins", "coin_limit"))
        old = rows.where(F.col(sinks.HOUR_COL) < first).drop(sinks.HOUR_COL)
        last = old.groupBy("user_name").agg(F.max_by(F.struct(*old.columns), F.struct("ts", "change_seq")).alias("_v")).select("_v.*")
        recent = rows.where(F.col(sinks.HOUR_COL) >= first).drop(sinks.HOUR_COL)
        alerts = violation_alerts(recent.unionByName(last), "user_name", "ts", "change_seq", "coins", "coin_limit", ttl_ms=ttl_ms)
        return alerts.withColumn(OUT_HOUR, hour_of("ts")).where(F.col(OUT_HOUR) >= first).select(
            "change_seq", "user_name", "ts", "day", "coin_limit", "coins", "alert_kind", "prev_change_seq", "prev_ts", "prev_coins", OUT_HOUR
        )

    return compute


def run_coin_violation_alerts(
    spark: SparkSession, tables_dir: str, base: str, checkpoint: str,
    max_files_per_trigger: int | None = 1, trigger: dict | None = None, ttl_ms: int | None = None,
) -> StreamingQuery:
    """First and repeat violation alerts from the live coin stream, each out with the batch that brings it.

    With ``ttl_ms`` a remembered violation expires that long after its event time.
    """
    return run_hourly_recompute(
        spark, tables_dir, ["coin_changes"], _violations_affected, _alerts_compute(ttl_ms),
        base, checkpoint, max_files_per_trigger, trigger,
    )
