"""The sales screen: day-to-date category totals, the per-second leaderboard
and daily product rankings.

The screen shows, every second, each category's sales since midnight (UTC)
and the three leading categories with the day's grand total. "Sales" sums
unit prices, ignoring quantity, as the screen always has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions import times
from orchard.operators.day_window import cents_to_decimal, day_tick_totals, fill_ticks, top_k_per_day
from orchard.plans.inputs import distinct_records, goods_types


def priced_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sales with a category and a unit price (category as stored)."""
    return distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "ts", "category", "unit_price"],
        F.col("category").isNotNull() & F.col("unit_price").isNotNull(),
    )


def cumulative_day_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's running day total re-emitted every second, idle seconds included.

    From the category's first second with a sale until 23:59:59 UTC, one row
    per second with the sum of unit prices of the day's sales before the
    second's end, plus the category's display name when the code matches a
    known category exactly.
    """
    totals = day_tick_totals(priced_sales(spark, tables_dir), "category", "unit_price")
    names = goods_types(spark, tables_dir).select("category", "display_name")
    # The lookup joins the per-second totals (at most one row per second and
    # category), not the raw sales; AQE broadcasts the 24-row side.
    named = totals.join(names, "category", "left")
    return fill_ticks(named).select(
        "day",
        "tick_start",
        "category",
        "display_name",
        F.col("day_total").cast("decimal(28,2)").alias("day_total"),
    )


def day_sales_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every second, the day's three best-selling categories so far and the grand total.

    Ranks by day total descending, ties by category ascending; the grand total
    sums every category's day total at that second, rounded half-up to cents.
    """
    totals = day_tick_totals(priced_sales(spark, tables_dir), "category", "unit_price")
    board = top_k_per_day(totals, "category", 3)
    return board.select(
        "day",
        "tick_start",
        "rank",
        "category",
        cents_to_decimal("total_cents").alias("category_total"),
        cents_to_decimal("grand_cents").alias("grand_total"),
    )


def category_display_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per normalised category code with its display names.

    The code is the stored category trimmed of surrounding white space and
    lower-cased, so ``" Apple "`` and ``apple`` add up together. Totals are
    aggregated before the lookup join, so the join sees one row per day and code.
    """
    sales = priced_sales(spark, tables_dir)
    code = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    daily = (
        sales.select(times.utc_date("ts").alias("day"), code.alias("category"), "unit_price")
        .groupBy("day", "category")
        .agg(F.sum("unit_price").alias("total_price"), F.count(F.lit(1)).alias("sales"))
    )
    return daily.join(goods_types(spark, tables_dir), "category", "left").select(
        "day",
        "category",
        "display_name",
        "name_en",
        F.col("total_price").cast("decimal(28,2)").alias("total_price"),
        F.col("sales").cast("long").alias("sales"),
    )


def day_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and category, the total known at midnight against the final one, with both rankings.

    A sale is late if it arrives after its day has ended. Categories without
    a sale on time have no closing rank.
    """
    sales = distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "ts", "arrival_ts", "category", "unit_price"],
        F.col("category").isNotNull() & F.col("unit_price").isNotNull(),
    ).select(times.utc_date("ts").alias("day"), "arrival_ts", "category", "unit_price")
    late = F.col("arrival_ts") >= times.date_start(F.date_add("day", 1))
    totals = sales.groupBy("day", "category").agg(
        F.sum(F.when(~late, F.col("unit_price"))).alias("closing"),
        F.sum("unit_price").alias("final"),
        F.count_if(late).alias("late_sales"),
    )
    closing = Window.partitionBy("day").orderBy(F.col("closing").desc_nulls_last(), "category")
    final = Window.partitionBy("day").orderBy(F.col("final").desc(), "category")
    return totals.select(
        "day",
        "category",
        F.coalesce("closing", F.lit(0)).cast("decimal(28,2)").alias("closing_total"),
        F.col("final").cast("decimal(28,2)").alias("final_total"),
        "late_sales",
        F.when(F.col("closing").isNotNull(), F.row_number().over(closing)).alias("closing_rank"),
        F.row_number().over(final).alias("final_rank"),
    )


def day_top_goods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the three products with the highest yuan revenue.

    Revenue is the exact sum of ``unit_price * qty`` over CNY sales. The hot
    product number is summed with a partial aggregate before the shuffle, and
    the top-3 filter runs as a partial window-group limit per partition.
    """
    sales = distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "ts", "goods_no", "unit_price", "qty"],
        (F.col("currency") == "CNY") & F.col("unit_price").isNotNull() & F.col("qty").isNotNull(),
    ).select(times.utc_date("ts").alias("day"), "goods_no", (F.col("unit_price") * F.col("qty")).alias("amt"))
    revenue = sales.groupBy("day", "goods_no").agg(F.sum("amt").alias("revenue"))
    order = Window.partitionBy("day").orderBy(F.col("revenue").desc(), F.col("goods_no").asc())
    return (
        revenue.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= 3)
        .select(
            "day",
            F.col("rank").cast("int").alias("rank"),
            "goods_no",
            F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        )
    )


def resumable_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and category, the sum of unit prices and the number of sales.

    This is the final table the restartable stream job
    (:func:`orchard.streaming.jobs.run_resumable_day_totals`) converges to.
    """
    return (
        priced_sales(spark, tables_dir)
        .select(times.utc_date("ts").alias("day"), "category", "unit_price")
        .groupBy("day", "category")
        .agg(
            F.sum("unit_price").cast("decimal(28,2)").alias("total_price"),
            F.count(F.lit(1)).alias("sales"),
        )
    )


# DuckDB statements computing the same results from the raw tables, used by the
# tests as an independent check. Ticks are whole epoch seconds.
CUMULATIVE_DAY_WINDOW_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, ts, category, unit_price FROM goods_sales
    WHERE category IS NOT NULL AND unit_price IS NOT NULL
), per AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, category,
           epoch_us(ts) // 1000000 AS sec, sum(unit_price) AS amt
    FROM s GROUP BY ALL
), firsts AS (
    SELECT day, category, min(sec) AS first_sec FROM per GROUP BY ALL
), grid AS (
    SELECT f.day, f.category, g.sec
    FROM firsts f,
         LATERAL (SELECT unnest(range(f.first_sec,
                  CAST(epoch(CAST(f.day AS TIMESTAMP)) AS BIGINT) + 86400)) AS sec) g
), cum AS (
    SELECT g.day, g.sec, g.category,
           sum(coalesce(p.amt, 0)) OVER (PARTITION BY g.day, g.category ORDER BY g.sec
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day_total
    FROM grid g LEFT JOIN per p ON p.day = g.day AND p.category = g.category AND p.sec = g.sec
)
SELECT c.day, to_timestamp(CAST(c.sec AS DOUBLE)) AS tick_start, c.category, t.display_name,
       CAST(c.day_total AS DECIMAL(28,2)) AS day_total
FROM cum c LEFT JOIN goods_types t ON t.category = c.category
"""

DAY_SALES_LEADERBOARD_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, ts, category, unit_price FROM goods_sales
    WHERE category IS NOT NULL AND unit_price IS NOT NULL
), per AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, category,
           epoch_us(ts) // 1000000 AS sec, sum(unit_price) AS amt
    FROM s GROUP BY ALL
), firsts AS (
    SELECT day, category, min(sec) AS first_sec FROM per GROUP BY ALL
), grid AS (
    SELECT f.day, f.category, g.sec
    FROM firsts f,
         LATERAL (SELECT unnest(range(f.first_sec,
                  CAST(epoch(CAST(f.day AS TIMESTAMP)) AS BIGINT) + 86400)) AS sec) g
), cum AS (
    SELECT g.day, g.sec, g.category,
           sum(coalesce(p.amt, 0)) OVER (PARTITION BY g.day, g.category ORDER BY g.sec
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS day_total
    FROM grid g LEFT JOIN per p ON p.day = g.day AND p.category = g.category AND p.sec = g.sec
), ranked AS (
    SELECT day, sec, category, day_total,
           row_number() OVER (PARTITION BY sec ORDER BY day_total DESC, category ASC) AS rank,
           sum(day_total) OVER (PARTITION BY sec) AS grand
    FROM cum
)
SELECT day, to_timestamp(CAST(sec AS DOUBLE)) AS tick_start, CAST(rank AS INTEGER) AS rank, category,
       CAST(day_total AS DECIMAL(28,2)) AS category_total,
       CAST(round(grand, 2) AS DECIMAL(28,2)) AS grand_total
FROM ranked WHERE rank <= 3
"""

DAY_CLOSE_RESTATEMENT_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, category, unit_price,
           CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) > CAST(ts AT TIME ZONE 'UTC' AS DATE) AS late
    FROM goods_sales WHERE category IS NOT NULL AND unit_price IS NOT NULL
), t AS (
    SELECT day, category, coalesce(sum(unit_price) FILTER (WHERE NOT late), 0) AS closing, sum(unit_price) AS final,
           count(*) FILTER (WHERE late) AS late_sales, count(*) FILTER (WHERE NOT late) AS on_time
    FROM s GROUP BY ALL
)
SELECT day, category, CAST(closing AS DECIMAL(28,2)) AS closing_total, CAST(final AS DECIMAL(28,2)) AS final_total, late_sales,
       CASE WHEN on_time > 0 THEN
           CAST(row_number() OVER (PARTITION BY day ORDER BY on_time = 0, closing DESC, category) AS INTEGER) END AS closing_rank,
       CAST(row_number() OVER (PARTITION BY day ORDER BY final DESC, category) AS INTEGER) AS final_rank
FROM t
"""

CATEGORY_DISPLAY_TOTALS_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, ts, category, unit_price FROM goods_sales
    WHERE category IS NOT NULL AND unit_price IS NOT NULL
), d AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
           lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
           sum(unit_price) AS total_price, count(*) AS sales
    FROM s GROUP BY ALL
)
SELECT d.day, d.category, t.display_name, t.name_en,
       CAST(d.total_price AS DECIMAL(28,2)) AS total_price, CAST(d.sales AS BIGINT) AS sales
FROM d LEFT JOIN goods_types t ON t.category = d.category
"""

DAY_TOP_GOODS_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, ts, goods_no, unit_price, qty FROM goods_sales
    WHERE currency = 'CNY' AND unit_price IS NOT NULL AND qty IS NOT NULL
), r AS (
    SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, goods_no, sum(unit_price * qty) AS revenue
    FROM s GROUP BY ALL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, goods_no ASC) AS rank FROM r
)
SELECT day, CAST(rank AS INTEGER) AS rank, goods_no, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM k WHERE rank <= 3
"""

RESUMABLE_DAY_TOTALS_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, ts, category, unit_price FROM goods_sales
    WHERE category IS NOT NULL AND unit_price IS NOT NULL
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, category,
       CAST(sum(unit_price) AS DECIMAL(28,2)) AS total_price, count(*) AS sales
FROM s GROUP BY ALL
"""
