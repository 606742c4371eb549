"""Queries over the order feed: nesting, flattening, SQL filters, unions,
changelogs, order-id collisions and record text.

Order ids are a second's local timestamp plus three random digits, so they
are not unique; every query keys orders by their arrival id ``order_seq``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions import render, times
from orchard.operators import nesting, rows
from orchard.operators.dedup import distinct_copies
from orchard.plans.inputs import distinct_records, raw

# Minimum totals kept by the SQL filters.
SQL_FILTER_MIN_TOTAL = "20.00"
FEED_A_MIN_TOTAL = "25.00"
FEED_B_MIN_TOTAL = "20.00"
LARGE_ORDER_TOTAL = "2000.00"


def assemble_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with its line count, exact total and last line's quantity."""
    orders = nesting.order_summary(raw(spark, tables_dir, "shop_orders"))
    # Summaries of copies are equal, so copies collapse after the row-wise summary.
    return distinct_copies(
        orders.select("order_seq", "order_id", "ts", "currency", "line_count", "total_amt", "last_line_qty")
    )


def order_lines_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order line, with its 1-based position and exact line amount."""
    return distinct_copies(nesting.flatten_lines(raw(spark, tables_dir, "shop_orders"), ["order_seq", "order_id"]))


def order_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids held by two or more different orders, with their arrival ids ascending."""
    orders = distinct_records(spark, tables_dir, "shop_orders", ["order_id", "order_seq"])
    return (
        orders.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.array_sort(F.collect_list("order_seq")).alias("order_seqs"))
        .where(F.col("orders") >= 2)
    )


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of categories found in one order, with how much more often than by chance (``lift``; 1 is no link).

    Each order gives its few pairs of distinct categories, a category with
    itself included; these self-pairs count the orders of one category.
    """
    categories = F.array_sort(F.array_distinct(F.filter(F.col("goods.category"), lambda c: c.isNotNull())))
    baskets = distinct_copies(raw(spark, tables_dir, "shop_orders").select("order_seq", categories.alias("_all"))).where(F.size("_all") > 0)
    pairs = (
        baskets.select("_all", F.posexplode("_all").alias("_at", "category_a"))
        .select("category_a", F.explode(F.slice("_all", F.col("_at") + 1, F.size("_all"))).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    alone = pairs.where(F.col("category_a") == F.col("category_b"))
    orders_a = alone.select("category_a", F.col("orders_together").alias("orders_a"))
    orders_b = alone.select("category_b", F.col("orders_together").alias("orders_b"))
    n = baskets.agg(F.count(F.lit(1))).scalar()
    both = pairs.where(F.col("category_a") < F.col("category_b")).join(orders_a, "category_a").join(orders_b, "category_b")
    lift = F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.select("category_a", "category_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def orders_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order record as it arrived, redeliveries included, with its exact total."""
    return nesting.with_order_total(raw(spark, tables_dir, "shop_orders"))


def _view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def sql_filter_orders(spark: SparkSession, orders: DataFrame, view: str | None = None) -> DataFrame:
    """SQL over a named view of the order stream: orders with a total of at least 20.

    Works the same on a streaming frame, whose view then yields an append stream.
    """
    name = view or _view_name("orders")
    orders.createOrReplaceTempView(name)
    return spark.sql(
        f"SELECT order_seq, order_id, ts, currency, total_amt, goods FROM {name} "
        f"WHERE total_amt >= {SQL_FILTER_MIN_TOTAL}"
    )


def order_sql_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a total of at least 20, nested lines passed through unchanged."""
    return sql_filter_orders(spark, orders_with_totals(spark, tables_dir))


def order_table_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five order columns of the orders whose total exceeds 2000."""
    return (
        orders_with_totals(spark, tables_dir)
        .select("order_id", "ts", "total_amt", "goods", "currency")
        .where(F.col("total_amt") > F.lit(LARGE_ORDER_TOTAL).cast("decimal(28,2)"))
    )


def order_retract_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total-at-least-20 filter as a changelog: a filter never withdraws, so every flag adds."""
    kept = sql_filter_orders(spark, orders_with_totals(spark, tables_dir))
    return kept.select(F.lit(True).alias("is_add"), "order_seq", "order_id", "ts", "currency", "total_amt")


def union_feeds(spark: SparkSession, orders: DataFrame) -> DataFrame:
    """``UNION ALL`` of the two order feeds, each with its own minimum total.

    ``feed_a`` is registered as a named view, ``feed_b`` is passed inline.
    """
    feed_a = orders.where(F.col("channel") == "feed_a")
    feed_b = orders.where(F.col("channel") == "feed_b")
    name = _view_name("feed_a")
    feed_a.createOrReplaceTempView(name)
    return spark.sql(
        "SELECT order_seq, order_id, channel, ts, currency, total_amt FROM "
        f"{name} WHERE total_amt >= {FEED_A_MIN_TOTAL} "
        "UNION ALL "
        "SELECT order_seq, order_id, channel, ts, currency, total_amt FROM {feed_b} "
        f"WHERE total_amt >= {FEED_B_MIN_TOTAL}",
        feed_b=feed_b,
    )


def order_sql_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both order feeds with their own minimum totals (25 and 20), repeats kept."""
    return union_feeds(spark, orders_with_totals(spark, tables_dir))


def order_dedup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table keyed by arrival id: each order once, stored columns unchanged.

    This is the table the streaming merge
    (:func:`orchard.streaming.jobs.run_dedup_upsert`) converges to.
    """
    return distinct_records(spark, tables_dir, "shop_orders")


def typed_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored order record with the declared schema, nested lines included."""
    return raw(spark, tables_dir, "shop_orders")


def rendered_orders(orders: DataFrame) -> DataFrame:
    """``source, src_id, record_text`` for order records."""
    with_total = nesting.with_order_total(orders)
    return with_total.select(
        F.lit("order").alias("source"),
        F.col("order_seq").alias("src_id"),
        render.order_text("order_id", "ts", "total_amt", "goods", "currency").alias("record_text"),
    )


def rendered_rates(rates: DataFrame) -> DataFrame:
    """``source, src_id, record_text`` for rate ticks."""
    return rates.select(
        F.lit("rate").alias("source"),
        F.col("rate_seq").alias("src_id"),
        render.rate_text("from_ccy", "to_ccy", "rate", "ts").alias("record_text"),
    )


def render_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order and rate tick rendered as record text."""
    return rows.union_all(
        [rendered_orders(raw(spark, tables_dir, "shop_orders")), rendered_rates(raw(spark, tables_dir, "rate_ticks"))]
    )


def connect_orders_and_rates(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Merge two record types into one text stream, each mapped by its own function."""
    return rows.union_all([rendered_rates(rates.where(F.col("feed") == "cny-usd")), rendered_orders(orders)])


def order_rate_connect_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CNY-to-USD rate ticks and all orders as one stream of record text."""
    return connect_orders_and_rates(raw(spark, tables_dir, "shop_orders"), raw(spark, tables_dir, "rate_ticks"))


def route_records(records: DataFrame) -> DataFrame:
    """Route record text: ``orders`` when it starts with ``OrderInfo``, everything else ``rates``.

    The main output stays empty: every row has exactly one named route.
    """
    return rows.route_by(records, [("orders", F.col("record_text").startswith("OrderInfo"))], "rates")


def record_route_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected record text with each row's route."""
    return route_records(order_rate_connect_text(spark, tables_dir))


def order_channel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, feed and order currency: orders, orders without lines, and their exact total.

    Each order counts once (by ``order_seq``); totals in different
    currencies are never added together, and orders with a null currency
    form their own group.
    """
    summary = nesting.order_summary(raw(spark, tables_dir, "shop_orders")).select(
        "order_seq", "ts", "channel", "currency", "line_count", "total_amt"
    )
    orders = distinct_copies(summary)
    return orders.groupBy(times.utc_date("ts").alias("day"), "channel", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("line_count") == 0, 1)).alias("empty_orders"),
        F.sum("total_amt").cast("decimal(38,2)").alias("total_amt"),
    )


_TOTAL = """
coalesce(list_sum([coalesce(g.unit_price * g.qty, 0) FOR g IN goods]), 0)
"""

ASSEMBLE_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_seq) * FROM shop_orders)
SELECT order_seq, order_id, ts, currency, CAST(coalesce(len(goods), 0) AS INTEGER) AS line_count,
       CAST({_TOTAL} AS DECIMAL(28,2)) AS total_amt,
       CASE WHEN len(goods) > 0 THEN goods[len(goods)].qty END AS last_line_qty
FROM o
"""

ORDER_LINES_FLAT_SQL = """
WITH o AS (SELECT DISTINCT ON (order_seq) * FROM shop_orders),
l AS (SELECT order_seq, order_id, unnest(range(1, len(goods) + 1)) AS line_no, goods FROM o WHERE len(goods) > 0)
SELECT order_seq, order_id, CAST(line_no AS INTEGER) AS line_no, goods[line_no].goods_no AS goods_no,
       goods[line_no].category AS category, goods[line_no].unit_price AS unit_price,
       goods[line_no].currency AS currency, goods[line_no].qty AS qty,
       CAST(goods[line_no].unit_price * goods[line_no].qty AS DECIMAL(29,2)) AS line_amt
FROM l
"""

CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT ON (order_seq) * FROM shop_orders),
c AS (SELECT DISTINCT order_seq, category FROM (SELECT order_seq, unnest(goods).category AS category FROM o) WHERE category IS NOT NULL),
k AS (SELECT category, count(*) AS orders FROM c GROUP BY category),
p AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_together
    FROM c a JOIN c b ON a.order_seq = b.order_seq AND a.category < b.category GROUP BY ALL
)
SELECT category_a, category_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_seq) FROM c)
           / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM p JOIN k a ON a.category = category_a JOIN k b ON b.category = category_b
"""

ORDER_ID_COLLISIONS_SQL = """
WITH o AS (SELECT DISTINCT order_seq, order_id FROM shop_orders)
SELECT order_id, count(*) AS orders, list(order_seq ORDER BY order_seq) AS order_seqs
FROM o GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_SQL_FILTER_SQL = f"""
SELECT order_seq, order_id, ts, currency, CAST({_TOTAL} AS DECIMAL(28,2)) AS total_amt, goods
FROM shop_orders WHERE {_TOTAL} >= 20
"""

ORDER_TABLE_SELECT_SQL = f"""
SELECT order_id, ts, CAST({_TOTAL} AS DECIMAL(28,2)) AS total_amt, goods, currency
FROM shop_orders WHERE {_TOTAL} > 2000
"""

ORDER_RETRACT_CHANGELOG_SQL = f"""
SELECT true AS is_add, order_seq, order_id, ts, currency, CAST({_TOTAL} AS DECIMAL(28,2)) AS total_amt
FROM shop_orders WHERE {_TOTAL} >= 20
"""

ORDER_SQL_UNION_ALL_SQL = f"""
SELECT order_seq, order_id, channel, ts, currency, CAST({_TOTAL} AS DECIMAL(28,2)) AS total_amt
FROM shop_orders WHERE channel = 'feed_a' AND {_TOTAL} >= 25
UNION ALL
SELECT order_seq, order_id, channel, ts, currency, CAST({_TOTAL} AS DECIMAL(28,2)) AS total_amt
FROM shop_orders WHERE channel = 'feed_b' AND {_TOTAL} >= 20
"""

ORDER_DEDUP_UPSERT_SQL = "SELECT DISTINCT ON (order_seq) * FROM shop_orders"

TYPED_STREAM_SOURCE_SQL = "SELECT * FROM shop_orders"

_UTC_TEXT = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g')"
_MONEY = "coalesce(CAST(CAST({c} AS DECIMAL(38,2)) AS VARCHAR), 'null')"
_LINE_TEXT = (
    "'Goods [goodsType=' || coalesce(g.category, 'null') || ', unitPrice=' || "
    + _MONEY.format(c="g.unit_price")
    + " || ', currencyType=' || coalesce(g.currency, 'null') || ', num=' || "
    "coalesce(CAST(g.qty AS VARCHAR), 'null') || ']'"
)
_ORDER_TEXT = (
    "'OrderInfo [orderId=' || coalesce(order_id, 'null') || ', timeStamp=' || "
    + _UTC_TEXT.format(c="ts")
    + " || ', totalAmt=' || "
    + _MONEY.format(c=_TOTAL.strip())
    + " || ', goods=' || CASE WHEN goods IS NULL THEN 'null' ELSE '[' || array_to_string(["
    + _LINE_TEXT
    + " FOR g IN goods], ', ') || ']' END || ', currencyType=' || coalesce(currency, 'null') || ']'"
)
_RATE_TEXT = (
    "'ExchangeRateInfo [from=' || coalesce(from_ccy, 'null') || ', to=' || coalesce(to_ccy, 'null') || "
    "', coefficient=' || " + _MONEY.format(c="rate") + " || ', timeStamp=' || " + _UTC_TEXT.format(c="ts") + " || ']'"
)

RENDER_RECORDS_SQL = f"""
SELECT 'order' AS source, order_seq AS src_id, {_ORDER_TEXT} AS record_text FROM shop_orders
UNION ALL
SELECT 'rate' AS source, rate_seq AS src_id, {_RATE_TEXT} AS record_text FROM rate_ticks
"""

ORDER_RATE_CONNECT_TEXT_SQL = f"""
SELECT 'rate' AS source, rate_seq AS src_id, {_RATE_TEXT} AS record_text FROM rate_ticks WHERE feed = 'cny-usd'
UNION ALL
SELECT 'order' AS source, order_seq AS src_id, {_ORDER_TEXT} AS record_text FROM shop_orders
"""

ORDER_CHANNEL_DAILY_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_seq) * FROM shop_orders)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, channel, currency, count(*) AS orders,
       count(*) FILTER (WHERE coalesce(len(goods), 0) = 0) AS empty_orders,
       CAST(sum({_TOTAL}) AS DECIMAL(38,2)) AS total_amt
FROM o GROUP BY ALL
"""

RECORD_ROUTE_SPLIT_SQL = f"""
SELECT CASE WHEN starts_with(record_text, 'OrderInfo') THEN 'orders' ELSE 'rates' END AS route,
       source, src_id, record_text
FROM ({ORDER_RATE_CONNECT_TEXT_SQL})
"""
