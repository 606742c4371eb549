"""Queries over the sales feed: revenue reports, word operators, running
totals, changelogs and late-arrival reports.
"""

from __future__ import annotations

from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions import times
from orchard.operators import ordered, rows
from orchard.operators.iterate import iterate_until
from orchard.operators.windows import window_bounds
from orchard.plans.inputs import distinct_records, goods_types, raw
from orchard.session import run_dir

# Field order of a sale record, as the positional projection counts it.
SALE_RECORD_FIELDS = ["goods_no", "category", "unit_price", "currency", "qty"]

# Currencies that the shop sells in.
CURRENCIES = ["CNY", "USD", "EUR", "AUD"]

# Feedback loop: values below this bound go round again (the Fibonacci step
# of the feedback job).
FEEDBACK_LIMIT = 100

# Tolerated disorder of the sales feed: a row more than this behind the
# greatest event time already seen counts as late.
LATE_BOUND_MS = 100
GOODS_NO = r"\AGN[0-9]{10}\z"


def checked_sales(sales: DataFrame, types: DataFrame) -> DataFrame:
    """Sales with their known category code, or null, and the names of faulty columns in ``faults``.

    Codes are compared without surrounding spaces and in lower case.
    """
    code = F.translate(F.trim("category"), ascii_uppercase, ascii_lowercase)
    known = types.select(F.col("category").alias("_known"))
    checks = {
        "goods_no": F.col("goods_no").rlike(GOODS_NO),
        "category": F.col("category").isNotNull(),
        "unit_price": F.col("unit_price") >= 0,
        "currency": F.col("currency").isin(*CURRENCIES),
        "qty": F.col("qty") >= 0,
    }
    faults = F.array_compact(F.array(*[F.when(~F.coalesce(good, F.lit(False)), F.lit(name)) for name, good in checks.items()]))
    found = sales.withColumn("_code", code).join(known, F.col("_code") == F.col("_known"), "left")
    return found.withColumn("category", F.col("_known")).drop("_code", "_known").withColumn("faults", faults)


def category_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, quantity and sale count per UTC hour, category and currency.

    Amounts in different currencies are never added together.
    """
    sales = distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "ts", "category", "currency", "unit_price", "qty"],
        F.col("category").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("qty").isNotNull()
        & F.col("currency").isNotNull(),
    )
    return (
        sales.select(
            times.utc_hour("ts").alias("hour_start"),
            "category",
            "currency",
            (F.col("unit_price") * F.col("qty")).alias("amt"),
            "qty",
        )
        .groupBy("hour_start", "category", "currency")
        .agg(
            F.sum("amt").cast("decimal(38,2)").alias("revenue"),
            F.sum("qty").cast("long").alias("qty_sum"),
            F.count(F.lit(1)).alias("sales"),
        )
    )


def mispriced_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales at less than half or more than twice the usual price of their product in their currency.

    The usual price is the exact lower median. It is read off the counts of
    the distinct prices, so a product with very many sales costs no more than
    one with many prices, and only the few suspicious prices are joined back.
    """
    product = ["goods_no", "currency"]
    sales = distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "ts", "goods_no", "currency", "unit_price"],
        (F.col("unit_price") >= 0) & F.col("currency").isNotNull() & F.col("goods_no").rlike(GOODS_NO),
    )
    prices = sales.groupBy(*product, "unit_price").agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy(*product)
    up_to = every.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = prices.withColumn("product_sales", F.sum("n").over(every)).withColumn("_up_to", F.sum("n").over(up_to))
    usual = F.min(F.when(F.col("_up_to") * 2 >= F.col("product_sales"), F.col("unit_price"))).over(every)
    wrong = (F.col("unit_price") * 2 < F.col("usual_price")) | (F.col("unit_price") > F.col("usual_price") * 2)
    suspicious = ranked.withColumn("usual_price", usual).where(wrong).select(*product, "unit_price", "usual_price", "product_sales")
    return sales.join(suspicious, [*product, "unit_price"]).select(
        "sale_id", "ts", *product, "unit_price", "usual_price", "product_sales"
    )


def forecast_demand(hourly: DataFrame, categories: DataFrame, day: date) -> DataFrame:
    """``hour_start, category, forecast`` for each hour of ``day``, from sales that arrived before it.

    A category is expected to sell what it sold the day before, spread over
    the hours as all sales of the past week were. One category's sales in one
    hour are few and vary by chance; these two sums vary far less.
    """
    known = hourly.where((F.col("arrival_day") < F.lit(day)) & F.col("day").between(F.lit(day - timedelta(7)), F.lit(day - timedelta(1))))
    level = known.where(F.col("day") == F.lit(day - timedelta(1))).groupBy("category").agg(F.sum("qty").alias("level"))
    of_day = F.hour(F.to_utc_timestamp("hour_start", F.current_timezone()))
    by_hour = known.groupBy(of_day.alias("hour")).agg(F.sum("qty").alias("sold"))
    share = by_hour.select("hour", (F.col("sold") / F.sum("sold").over(Window.partitionBy())).alias("share"))
    grid = categories.select("category", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    start = F.timestamp_micros(F.unix_micros(times.date_start(F.lit(day))) + F.col("hour").cast("long") * times.MICROS_PER_HOUR)
    return grid.join(level, "category", "left").join(share, "hour", "left").select(
        start.alias("hour_start"), "category", F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias("forecast")
    )


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's expected quantity per hour of the day after the last sale, and of the last day itself as a trial.

    The sales are added up by hour and day of arrival once; that table has a
    row per category and hour, and a few more for late sales.
    """
    types = goods_types(spark, tables_dir)
    good = checked_sales(distinct_records(spark, tables_dir, "goods_sales"), types).where(F.size("faults") == 0)
    folder = f"{run_dir(spark, 'hourly_demand')}/hours"
    hourly = good.groupBy("category", times.utc_hour("ts").alias("hour_start"), times.utc_date("arrival_ts").alias("arrival_day")).agg(F.sum("qty").alias("qty"))
    hourly.withColumn("day", times.utc_date("hour_start")).write.parquet(folder)
    hourly = spark.read.schema("category string, hour_start timestamp, arrival_day date, qty long, day date").parquet(folder)
    last = hourly.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "hour_start timestamp, category string, actual long, forecast double")
    both = forecast_demand(hourly, types, last).union(forecast_demand(hourly, types, last + timedelta(1)))
    actual = hourly.groupBy("hour_start", "category").agg(F.sum("qty").alias("sold"))
    known = F.when(F.col("hour_start") < times.date_start(F.lit(last + timedelta(1))), F.coalesce("sold", F.lit(0)))
    return both.join(actual, ["hour_start", "category"], "left").select("hour_start", "category", known.cast("long").alias("actual"), "forecast")


def goods_project_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions 0, 2 and 4 of each sale record: goods number, unit price, quantity."""
    return rows.project_positions(raw(spark, tables_dir, "goods_sales"), [0, 2, 4], SALE_RECORD_FIELDS)


def word_upper_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's category word in upper case (null stays null)."""
    return rows.map_column(
        raw(spark, tables_dir, "goods_sales"), ["sale_id"], rows.upper_text("category"), "word_upper"
    )


def word_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category word as two rows: itself (pos 0) and its upper case (pos 1)."""
    sales = raw(spark, tables_dir, "goods_sales")
    return rows.flat_map_variants(
        sales, ["sale_id"], [F.col("category"), rows.upper_text("category")], "pos", "word"
    )


def word_long_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat-mapped words longer than five characters."""
    return rows.keep_longer_than(word_flat_map(spark, tables_dir), "word", 5)


def bounded_watermark_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark sales arriving more than 100 ms behind the greatest event time seen before them.

    Arrival order is ``(arrival_ts, sale_id)``. A row's watermark is the
    greatest ``ts`` among rows strictly earlier in arrival order, minus the
    bound; the first row has none.
    """
    sales = distinct_records(spark, tables_dir, "goods_sales", ["sale_id", "ts", "arrival_ts"])
    seen = ordered.running_max_before(sales, ["arrival_ts", "sale_id"], "ts", "_max_seen")
    watermark = F.timestamp_micros(F.unix_micros("_max_seen") - F.lit(LATE_BOUND_MS * times.MICROS_PER_MILLI))
    marked = seen.withColumn("watermark", watermark).withColumn(
        "is_late", F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False))
    )
    return marked.select(
        "sale_id",
        "ts",
        "arrival_ts",
        "watermark",
        "is_late",
        F.when(F.col("is_late"), times.whole_millis_between("watermark", "ts")).alias("lateness_ms"),
    )


def late_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: sales, late sales and the largest lateness in ms."""
    marked = bounded_watermark_late_rows(spark, tables_dir)
    return (
        marked.groupBy(times.utc_hour("arrival_ts").alias("arrival_hour"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count(F.when(F.col("is_late"), 1)).alias("late_sales"),
            F.max("lateness_ms").alias("max_lateness_ms"),
        )
    )


def item_running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every sale, the new running quantity total of its category.

    Order within a category is ``(ts, sale_id)``; negative quantities count
    as they are.
    """
    sales = distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "category", "ts", "qty"],
        F.col("category").isNotNull() & F.col("qty").isNotNull(),
    )
    out = ordered.running_sums(sales, ["category"], ["ts", "sale_id"], {"running_qty": F.col("qty").cast("long")}, keys_present=True)
    return out.select("sale_id", "category", "ts", "qty", "running_qty")


def keyed_running_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold each sale, as the pair (category, 1), into its category's previous result.

    The combiner adds counts, so a category's n-th sale carries count n; a
    combiner of this shape (an associative sum) runs as a two-level running
    sum rather than a serial fold.
    """
    sales = distinct_records(
        spark, tables_dir, "goods_sales", ["sale_id", "category", "ts"], F.col("category").isNotNull()
    )
    out = ordered.running_sums(sales, ["category"], ["ts", "sale_id"], {"reduced_count": F.lit(1).cast("long")}, keys_present=True)
    return out.select("sale_id", "category", "reduced_count")


def category_total_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of an updating per-category total of unit prices.

    Each sale withdraws its category's previous total (``is_add`` false),
    unless it is the category's first, then adds the new total. Replaying
    the log leaves each category's final total.
    """
    sales = distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        ["sale_id", "category", "ts", "unit_price"],
        F.col("category").isNotNull() & F.col("unit_price").isNotNull(),
    )
    running = ordered.running_sums(
        sales,
        ["category"],
        ["ts", "sale_id"],
        {"_total": F.col("unit_price"), "step": F.lit(1).cast("long")},
        keys_present=True,
    )
    total = F.col("_total").cast("decimal(28,2)")
    before = (F.col("_total") - F.col("unit_price")).cast("decimal(28,2)")
    changes = F.array(
        F.when(F.col("step") > 1, F.struct(F.lit(False).alias("is_add"), before.alias("total"))),
        F.struct(F.lit(True).alias("is_add"), total.alias("total")),
    )
    return (
        running.select("category", "step", "sale_id", F.explode(changes).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select("category", "step", F.col("_c.is_add").alias("is_add"), "sale_id", F.col("_c.total").alias("total"))
    )


def global_window_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Durian sales re-emitted unchanged with their 10-second window, all categories windowed together.

    The window function keeps rows whose category is exactly ``durian``; it
    looks at one row at a time, so it runs as a filter with no shuffle
    (:func:`orchard.operators.windows.apply_per_window` is the general form).
    """
    sales = raw(spark, tables_dir, "goods_sales").where(F.col("category") == "durian")
    return window_bounds(sales, "ts", 10).select(
        "window_start", "window_end", "sale_id", "ts", "category", "qty"
    )


def fibonacci_step(df: DataFrame) -> DataFrame:
    """One turn of the feedback loop: ``(prev, value) -> (value, prev + value)``."""
    return df.select(
        *[c for c in df.columns if c not in ("prev", "value")],
        F.col("value").alias("prev"),
        (F.col("prev") + F.col("value")).alias("value"),
    )


def stream_iterate_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale's quantity fed back through a Fibonacci step until it reaches 100.

    Seeds are distinct sales with a quantity, starting from ``(0, qty)``;
    every round replaces ``(prev, value)`` with ``(value, prev + value)``.
    Values below 100 go round again, the others leave with the number of
    rounds taken. Quantities that can never grow (0 or negative) leave as
    soon as that is certain, with ``reached`` false. Sales of one quantity
    take the same way, so each quantity goes round once for all of them.
    """
    sales = distinct_records(spark, tables_dir, "goods_sales", ["sale_id", "qty"], F.col("qty").isNotNull())
    seeds = sales.select("qty").distinct().select("qty", F.lit(0).cast("long").alias("prev"), F.col("qty").cast("long").alias("value"))
    out = iterate_until(
        seeds,
        fibonacci_step,
        lambda df: F.col("value") >= FEEDBACK_LIMIT,
        f"{run_dir(spark, 'feedback')}/out",
        stuck=lambda df: (F.col("value") <= 0) & (F.col("prev") <= 0),
    )
    return sales.join(out, "qty").select("sale_id", "qty", "rounds", "value", "reached")


SALES_CLEAN_INGEST_SQL = """
WITH s AS (
    SELECT DISTINCT ON (sale_id) g.* REPLACE (t.category AS category)
    FROM goods_sales g LEFT JOIN goods_types t
      ON t.category = translate(trim(g.category, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT sale_id, ts, arrival_ts, goods_no, category, unit_price, currency, qty, list_filter([
    CASE WHEN NOT regexp_full_match(goods_no, 'GN[0-9]{10}') THEN 'goods_no' END,
    CASE WHEN category IS NULL THEN 'category' END,
    CASE WHEN unit_price IS NULL OR unit_price < 0 THEN 'unit_price' END,
    CASE WHEN currency IS NULL OR currency NOT IN ('CNY', 'USD', 'EUR', 'AUD') THEN 'currency' END,
    CASE WHEN qty IS NULL OR qty < 0 THEN 'qty' END], lambda x: x IS NOT NULL) AS faults
FROM s
"""

CATEGORY_HOURLY_REVENUE_SQL = """
WITH s AS (
    SELECT DISTINCT sale_id, ts, category, unit_price, currency, qty FROM goods_sales
    WHERE category IS NOT NULL AND unit_price IS NOT NULL AND qty IS NOT NULL AND currency IS NOT NULL
)
SELECT to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS hour_start, category, currency,
       CAST(sum(unit_price * qty) AS DECIMAL(38,2)) AS revenue, CAST(sum(qty) AS BIGINT) AS qty_sum,
       count(*) AS sales
FROM s GROUP BY ALL
"""

MISPRICED_SALES_SQL = """
WITH s AS (SELECT DISTINCT sale_id, ts, goods_no, currency, unit_price FROM goods_sales
           WHERE unit_price >= 0 AND currency IS NOT NULL AND regexp_full_match(goods_no, 'GN[0-9]{10}')),
r AS (SELECT *, row_number() OVER (PARTITION BY goods_no, currency ORDER BY unit_price) AS place,
             count(*) OVER (PARTITION BY goods_no, currency) AS product_sales FROM s),
u AS (SELECT goods_no, currency, product_sales, unit_price AS usual_price FROM r WHERE place = (product_sales + 1) // 2)
SELECT sale_id, ts, goods_no, currency, unit_price, usual_price, product_sales
FROM s JOIN u USING (goods_no, currency) WHERE unit_price * 2 < usual_price OR unit_price > usual_price * 2
"""

GOODS_PROJECT_POSITIONS_SQL = "SELECT goods_no, unit_price, qty FROM goods_sales"

WORD_UPPER_MAP_SQL = "SELECT sale_id, upper(category) AS word_upper FROM goods_sales"

WORD_FLAT_MAP_SQL = """
SELECT sale_id, 0 AS pos, category AS word FROM goods_sales WHERE category IS NOT NULL
UNION ALL
SELECT sale_id, 1 AS pos, upper(category) AS word FROM goods_sales WHERE category IS NOT NULL
"""

WORD_LONG_FILTER_SQL = f"SELECT * FROM ({WORD_FLAT_MAP_SQL}) WHERE length(word) > 5"

BOUNDED_WATERMARK_LATE_ROWS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, ts, arrival_ts FROM goods_sales),
m AS (
    SELECT *, max(ts) OVER (ORDER BY arrival_ts, sale_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 100 MILLISECOND AS watermark
    FROM s
)
SELECT sale_id, ts, arrival_ts, watermark, coalesce(ts < watermark, false) AS is_late,
       CASE WHEN ts < watermark THEN (epoch_us(watermark) - epoch_us(ts)) // 1000 END AS lateness_ms
FROM m
"""

LATE_SALES_REPORT_SQL = f"""
SELECT to_timestamp(CAST((epoch_us(arrival_ts) // 3600000000) * 3600 AS DOUBLE)) AS arrival_hour,
       count(*) AS sales, count(*) FILTER (WHERE is_late) AS late_sales, max(lateness_ms) AS max_lateness_ms
FROM ({BOUNDED_WATERMARK_LATE_ROWS_SQL}) GROUP BY 1
"""

ITEM_RUNNING_SUM_SQL = """
WITH s AS (SELECT DISTINCT sale_id, category, ts, qty FROM goods_sales
           WHERE category IS NOT NULL AND qty IS NOT NULL)
SELECT sale_id, category, ts, qty,
       CAST(sum(qty) OVER (PARTITION BY category ORDER BY ts, sale_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_qty
FROM s
"""

KEYED_RUNNING_REDUCE_SQL = """
WITH s AS (SELECT DISTINCT sale_id, category, ts FROM goods_sales WHERE category IS NOT NULL)
SELECT sale_id, category,
       CAST(count(*) OVER (PARTITION BY category ORDER BY ts, sale_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS reduced_count
FROM s
"""

CATEGORY_TOTAL_CHANGELOG_SQL = """
WITH s AS (SELECT DISTINCT sale_id, category, ts, unit_price FROM goods_sales
           WHERE category IS NOT NULL AND unit_price IS NOT NULL),
r AS (
    SELECT sale_id, category, unit_price,
           row_number() OVER w AS step,
           sum(unit_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM s WINDOW w AS (PARTITION BY category ORDER BY ts, sale_id)
)
SELECT category, CAST(step AS BIGINT) AS step, false AS is_add, sale_id,
       CAST(total - unit_price AS DECIMAL(28,2)) AS total FROM r WHERE step > 1
UNION ALL
SELECT category, CAST(step AS BIGINT) AS step, true AS is_add, sale_id, CAST(total AS DECIMAL(28,2)) AS total FROM r
"""

GLOBAL_WINDOW_APPLY_SQL = """
SELECT to_timestamp(CAST((epoch_us(ts) // 10000000) * 10 AS DOUBLE)) AS window_start,
       to_timestamp(CAST((epoch_us(ts) // 10000000) * 10 + 10 AS DOUBLE)) AS window_end,
       sale_id, ts, category, qty
FROM goods_sales WHERE category = 'durian'
"""
