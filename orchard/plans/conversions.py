"""Orders and sales converted with exchange rates: window join, interval
join, window cogroup and the "last rate of the window" left join.

Rates are units of the source currency per unit of the target, so amounts
are divided by them and rounded half-up to cents. Null and zero rates are
never used. Rate ticks carry a unique ``rate_seq`` and need no
de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions import money, times
from orchard.operators import joins, nesting
from orchard.operators.dedup import distinct_copies
from orchard.operators.ordered import running_max_before
from orchard.plans.inputs import distinct_records, raw

WINDOW_S = 10
INTERVAL_MS = 500


def order_totals(orders: DataFrame) -> DataFrame:
    """Orders with their exact totals, lines dropped."""
    return nesting.with_order_total(orders).select("order_seq", "order_id", "ts", "currency", "total_amt")


def orders_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders with their exact totals, lines dropped."""
    return distinct_copies(order_totals(raw(spark, tables_dir, "shop_orders")))


def usable_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate ticks with a usable (non-null, non-zero) rate."""
    return raw(spark, tables_dir, "rate_ticks").where(joins.nonzero_rate("rate"))


def _pairs_out(pairs: DataFrame, extra: list) -> DataFrame:
    return pairs.select(
        "order_seq",
        "order_id",
        "rate_seq",
        *extra,
        "to_ccy",
        "rate",
        "total_amt",
        money.plain_text(money.convert("total_amt", "rate")).alias("converted"),
    )


def window_join_pairs(orders: DataFrame, rates: DataFrame, span_s: int | None = None) -> DataFrame:
    """Orders (with totals) paired with every usable rate of their currency in the same 10-second window.

    With ``span_s`` in order of ``span_start``, as :func:`joins.window_join` says.
    """
    orders = orders.where(F.col("currency").isNotNull())
    rates = rates.where(joins.nonzero_rate("rate")).select("rate_seq", "from_ccy", "to_ccy", "rate", "ts")
    pairs = joins.window_join(orders, rates, "currency", "from_ccy", "ts", WINDOW_S, span_s)
    return _pairs_out(pairs, ["window_start", *(["span_start"] if span_s else [])])


def interval_join_pairs(orders: DataFrame, rates: DataFrame, span_s: int | None = None) -> DataFrame:
    """Orders (with totals) paired with every usable rate of their currency set within half a second.

    With ``span_s`` in order of ``span_start``, as :func:`joins.interval_join` says.
    """
    orders = orders.where(F.col("currency").isNotNull())
    rates = rates.where(joins.nonzero_rate("rate")).select("rate_seq", "from_ccy", "to_ccy", "rate", "ts")
    pairs = joins.interval_join(orders, rates, "currency", "from_ccy", -INTERVAL_MS, INTERVAL_MS, span_s=span_s)
    gap = times.whole_millis_between("l_ts", "r_ts").alias("gap_ms")
    return _pairs_out(pairs, [gap, *(["span_start"] if span_s else [])])


def order_conversion_window_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order paired with every rate of its currency in the same 10-second window."""
    return window_join_pairs(orders_with_totals(spark, tables_dir), raw(spark, tables_dir, "rate_ticks"))


def order_conversion_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order paired with every rate of its currency set within half a second, exclusive."""
    return interval_join_pairs(orders_with_totals(spark, tables_dir), raw(spark, tables_dir, "rate_ticks"))


def window_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency and 10-second window, the order and rate ids of both sides."""
    orders = distinct_records(spark, tables_dir, "shop_orders", ["order_seq", "currency", "ts"])
    rates = raw(spark, tables_dir, "rate_ticks").select("rate_seq", "from_ccy", "ts")
    return joins.window_cogroup(orders, rates, "currency", "from_ccy", "order_seq", "rate_seq", WINDOW_S, "currency")


def last_usd_rates(rates: DataFrame) -> DataFrame:
    """Per source currency and 10-second window, the last usable rate into US dollars.

    One row per currency and window: a small table however many orders use it.
    """
    usd = rates.where(joins.nonzero_rate("rate") & (F.col("to_ccy") == "USD"))
    return joins.last_per_window(usd, ["from_ccy"], "ts", "rate_seq", ["rate_seq", "rate"], WINDOW_S)


def orders_at_usd_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order (with total) and its window's last USD rate (null when there is none)."""
    orders = joins.add_window_start(orders, "ts", WINDOW_S)
    last = last_usd_rates(rates)
    cond = (orders["currency"] == last["from_ccy"]) & (orders["window_start"] == last["window_start"])
    return orders.join(last, cond, "left").select(
        "order_seq", "order_id", "ts", "currency", "total_amt", "rate_seq", "rate"
    )


def usd_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its window's last USD rate (null when there is none)."""
    return orders_at_usd_rates(orders_with_totals(spark, tables_dir), raw(spark, tables_dir, "rate_ticks"))


def usd_exchange(joined: DataFrame) -> DataFrame:
    """Orders shown in dollars at their rate, or in yuan without one."""
    exchange = F.when(
        F.col("rate").isNotNull(), F.concat(F.lit("$"), money.plain_text(money.convert("total_amt", "rate")))
    ).otherwise(F.concat(F.lit("￥"), money.plain_text("total_amt")))
    return joined.select(
        "order_seq", "order_id", "total_amt", "rate_seq", F.col("rate").alias("coefficient"), exchange.alias("exchange")
    )


def order_usd_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order in US dollars at its window's last USD rate, or in yuan without one."""
    return usd_exchange(usd_orders(spark, tables_dir))


def daily_usd_totals(joined: DataFrame) -> DataFrame:
    """Per UTC day, yuan orders converted at their rates plus the part left unconverted."""
    cny = joined.where(F.col("currency") == "CNY")
    usd = money.convert("total_amt", "rate", "decimal(29,2)")
    return cny.groupBy(times.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("rate").alias("matched_orders"),
        F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(38,2)").alias("usd_total"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("total_amt"))), F.lit(0))
        .cast("decimal(38,2)")
        .alias("unmatched_cny_total"),
    )


def daily_usd_order_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, yuan orders converted to dollars plus the part left unconverted."""
    return daily_usd_totals(usd_orders(spark, tables_dir))


def with_rate_in_force(rows: DataFrame, ticks: DataFrame) -> DataFrame:
    """Add the ``rate`` of the last tick at or before each row's ``ts``, however old; null before the first tick.

    Rows and ticks pass through one running maximum in order of time, which
    works in buckets of a minute, so neither side is matched with all of the other.
    """
    tick = ticks.select("ts", F.struct("ts", "rate_seq", "rate").alias("_tick"))
    both = tick.unionByName(rows, allowMissingColumns=True).withColumn("_asks", F.col("_tick").isNull())
    seen = running_max_before(both, ["ts", "_asks"], "_tick", "_latest", bucket_seconds=60)
    return seen.where("_asks").withColumn("rate", F.col("_latest.rate")).drop("_tick", "_asks", "_latest")


def daily_exchange_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the yuan orders in US dollars when placed and at the day's close, and the gain between.

    Orders placed before there was any rate are counted, but enter no sum.
    """
    ticks = usable_rates(spark, tables_dir).where((F.col("from_ccy") == "CNY") & (F.col("to_ccy") == "USD"))
    orders = orders_with_totals(spark, tables_dir).where(F.col("currency") == "CNY").select("ts", "total_amt")
    valued = with_rate_in_force(orders, ticks).withColumn("day", times.utc_date("ts"))
    last_moment = F.timestamp_micros(F.unix_micros(times.date_start(F.date_add("day", 1))) - 1)
    days = orders.select(times.utc_date("ts").alias("day")).distinct().withColumn("ts", last_moment)
    closing = with_rate_in_force(days, ticks).select("day", F.col("rate").alias("closing_rate"))

    def total(rate: str) -> Column:
        usd = F.when(F.col("rate").isNotNull(), money.convert("total_amt", rate))
        return F.coalesce(F.sum(usd), F.lit(0)).cast("decimal(38,2)")

    sums = valued.join(closing, "day").groupBy("day", "closing_rate").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("rate").isNull()).alias("unvalued_orders"),
        total("rate").alias("usd_when_placed"),
        total("closing_rate").alias("usd_at_close"),
    )
    gain = (F.col("usd_at_close") - F.col("usd_when_placed")).cast("decimal(38,2)")
    return sums.select("day", "orders", "unvalued_orders", "closing_rate", "usd_when_placed", "usd_at_close", gain.alias("gain"))


def convert_sale_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each yuan sale's amount in dollars at the last CNY-to-USD rate of its 10-second window.

    The per-window rate table has one row per window, so the join with the
    (much larger) sales is a broadcast or a cheap shuffle; AQE decides from
    its measured size.
    """
    sales = distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "ts", "unit_price", "qty"],
        (F.col("currency") == "CNY") & F.col("unit_price").isNotNull() & F.col("qty").isNotNull(),
    ).select("sale_id", "ts", money.line_amount("unit_price", "qty").alias("amount"))
    sales = joins.add_window_start(sales, "ts", WINDOW_S)
    rates = usable_rates(spark, tables_dir).where((F.col("from_ccy") == "CNY") & (F.col("to_ccy") == "USD"))
    last = joins.last_per_window(rates, [], "ts", "rate_seq", ["rate_seq", "rate"], WINDOW_S)
    return sales.join(last, "window_start", "left").select(
        "sale_id", "amount", "rate_seq", "rate", money.convert("amount", "rate", "decimal(29,2)").alias("usd_amount")
    )


# Conversion in DuckDB: exact integer cents; sign * ((200 * |cents| + rate_cents) // (2 * rate_cents))
# rounds half-up (away from zero) without going through doubles.
_ORDERS = """
o AS (
    SELECT order_seq, order_id, ts, currency,
           CAST(coalesce(list_sum([coalesce(g.unit_price * g.qty, 0) FOR g IN goods]), 0) AS DECIMAL(28,2)) AS total_amt
    FROM (SELECT DISTINCT ON (order_seq) * FROM shop_orders)
),
r AS (SELECT * FROM rate_ticks WHERE rate IS NOT NULL AND rate <> 0)
"""


def _convert_sql(amount: str, rate: str) -> str:
    cents = f"CAST(round({amount} * 100) AS HUGEINT)"
    rcents = f"CAST(round({rate} * 100) AS HUGEINT)"
    half_up = f"sign({cents}) * ((200 * abs({cents}) + {rcents}) // (2 * {rcents}))"
    return f"CAST({half_up} AS DECIMAL(38,0)) / 100"


def _text_sql(amount: str) -> str:
    return f"CAST(CAST({amount} AS DECIMAL(38,2)) AS VARCHAR)"


ORDER_CONVERSION_WINDOW_JOIN_SQL = f"""
WITH {_ORDERS}
SELECT o.order_seq, o.order_id, r.rate_seq,
       to_timestamp(CAST((epoch_us(o.ts) // 10000000) * 10 AS DOUBLE)) AS window_start,
       r.to_ccy, r.rate, o.total_amt, {_text_sql(_convert_sql('o.total_amt', 'r.rate'))} AS converted
FROM o JOIN r ON o.currency = r.from_ccy AND epoch_us(o.ts) // 10000000 = epoch_us(r.ts) // 10000000
"""

ORDER_CONVERSION_INTERVAL_JOIN_SQL = f"""
WITH {_ORDERS}
SELECT o.order_seq, o.order_id, r.rate_seq, (epoch_us(o.ts) - epoch_us(r.ts)) // 1000 AS gap_ms,
       r.to_ccy, r.rate, o.total_amt, {_text_sql(_convert_sql('o.total_amt', 'r.rate'))} AS converted
FROM o JOIN r ON o.currency = r.from_ccy
 AND o.ts > r.ts - INTERVAL 500 MILLISECOND AND o.ts < r.ts + INTERVAL 500 MILLISECOND
"""

WINDOW_COGROUP_SQL = """
WITH o AS (SELECT DISTINCT order_seq, currency, ts FROM shop_orders WHERE currency IS NOT NULL),
r AS (SELECT rate_seq, from_ccy, ts FROM rate_ticks WHERE from_ccy IS NOT NULL),
t AS (
    SELECT currency, epoch_us(ts) // 10000000 AS w, order_seq, CAST(NULL AS BIGINT) AS rate_seq FROM o
    UNION ALL
    SELECT from_ccy, epoch_us(ts) // 10000000 AS w, NULL, rate_seq FROM r
)
SELECT currency, to_timestamp(CAST(w * 10 AS DOUBLE)) AS window_start,
       coalesce(list(order_seq ORDER BY order_seq) FILTER (WHERE order_seq IS NOT NULL), []) AS order_seqs,
       coalesce(list(rate_seq ORDER BY rate_seq) FILTER (WHERE rate_seq IS NOT NULL), []) AS rate_seqs
FROM t GROUP BY currency, w
"""

_USD_JOIN = f"""
WITH {_ORDERS},
u AS (
    SELECT from_ccy, epoch_us(ts) // 10000000 AS w, arg_max(rate_seq, (epoch_us(ts), rate_seq)) AS rate_seq
    FROM r WHERE to_ccy = 'USD' GROUP BY ALL
),
j AS (
    SELECT o.*, u.rate_seq, r.rate
    FROM o LEFT JOIN u ON o.currency = u.from_ccy AND epoch_us(o.ts) // 10000000 = u.w
    LEFT JOIN r ON r.rate_seq = u.rate_seq
)
"""

ORDER_USD_LEFT_JOIN_SQL = (
    _USD_JOIN
    + f"""
SELECT order_seq, order_id, total_amt, rate_seq, rate AS coefficient,
       CASE WHEN rate IS NOT NULL THEN '$' || {_text_sql(_convert_sql('total_amt', 'rate'))}
            ELSE '￥' || {_text_sql('total_amt')} END AS exchange
FROM j
"""
)

DAILY_USD_ORDER_REVENUE_SQL = (
    _USD_JOIN
    + f"""
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS orders, count(rate) AS matched_orders,
       CAST(coalesce(sum({_convert_sql('total_amt', 'rate')}), 0) AS DECIMAL(38,2)) AS usd_total,
       CAST(coalesce(sum(total_amt) FILTER (WHERE rate IS NULL), 0) AS DECIMAL(38,2)) AS unmatched_cny_total
FROM j WHERE currency = 'CNY' GROUP BY 1
"""
)

DAILY_EXCHANGE_GAIN_SQL = f"""
WITH {_ORDERS},
t AS (SELECT ts, arg_max(rate, rate_seq) AS rate FROM r WHERE from_ccy = 'CNY' AND to_ccy = 'USD' GROUP BY ts),
p AS (
    SELECT CAST(o.ts AT TIME ZONE 'UTC' AS DATE) AS day, total_amt, t.rate
    FROM o ASOF LEFT JOIN t ON o.ts >= t.ts WHERE o.currency = 'CNY'
),
d AS (SELECT DISTINCT day, CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS day_end FROM p),
c AS (SELECT d.day, t.rate AS closing_rate FROM d ASOF LEFT JOIN t ON d.day_end > t.ts),
s AS (
    SELECT day, closing_rate, count(*) AS orders, count(*) FILTER (WHERE rate IS NULL) AS unvalued_orders,
           CAST(coalesce(sum({_convert_sql('total_amt', 'rate')}) FILTER (WHERE rate IS NOT NULL), 0) AS DECIMAL(38,2)) AS usd_when_placed,
           CAST(coalesce(sum({_convert_sql('total_amt', 'closing_rate')}) FILTER (WHERE rate IS NOT NULL), 0) AS DECIMAL(38,2)) AS usd_at_close
    FROM p JOIN c USING (day) GROUP BY day, closing_rate
)
SELECT *, CAST(usd_at_close - usd_when_placed AS DECIMAL(38,2)) AS gain FROM s
"""

CONVERT_SALE_AMOUNTS_SQL = f"""
WITH s AS (
    SELECT DISTINCT sale_id, ts, CAST(unit_price * qty AS DECIMAL(29,2)) AS amount FROM goods_sales
    WHERE currency = 'CNY' AND unit_price IS NOT NULL AND qty IS NOT NULL
),
r AS (SELECT * FROM rate_ticks WHERE rate IS NOT NULL AND rate <> 0 AND from_ccy = 'CNY' AND to_ccy = 'USD'),
u AS (
    SELECT epoch_us(ts) // 10000000 AS w, arg_max(rate_seq, (epoch_us(ts), rate_seq)) AS rate_seq
    FROM r GROUP BY 1
)
SELECT s.sale_id, s.amount, u.rate_seq, r.rate,
       CAST(CASE WHEN r.rate IS NOT NULL THEN {_convert_sql('s.amount', 'r.rate')} END AS DECIMAL(29,2)) AS usd_amount
FROM s LEFT JOIN u ON epoch_us(s.ts) // 10000000 = u.w LEFT JOIN r ON r.rate_seq = u.rate_seq
"""
