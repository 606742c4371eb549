"""Windowed sales statistics: sliding and tumbling time windows and count windows.

Time windows are epoch-aligned; sliding windows are 60 s long and start every
10 s, so each sale falls in six windows; tumbling windows are 10 s long.
Count windows number the sales over the whole feed in ``(ts, sale_id)``
order.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import rows
from orchard.operators.windows import sliding_agg, sliding_count_windows, tumbling_count_windows, windowed_agg
from orchard.plans.inputs import distinct_records

SLIDING_SIZE_S = 60
SLIDING_SLIDE_S = 10
TUMBLING_SIZE_S = 10
COUNT_WINDOW_SIZE = 10
COUNT_SLIDING_SIZE = 20
COUNT_SLIDING_SLIDE = 5


SALE_COLUMNS = ["sale_id", "ts", "goods_no", "category", "unit_price", "currency", "qty"]


def lesser(a: Column, b: Column) -> Column:
    return F.least(a, b)


def greater(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def counted_sales(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct sales with a category and a quantity (only ``columns`` kept)."""
    return distinct_records(
        spark,
        tables_dir,
        "goods_sales",
        columns or ["sale_id", "ts", "category", "qty"],
        F.col("category").isNotNull() & F.col("qty").isNotNull(),
    )


def sliding_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, total quantity in 60-second windows sliding every 10 seconds."""
    return sliding_agg(
        counted_sales(spark, tables_dir),
        "ts",
        ["category"],
        {"qty_sum": (F.sum("qty").cast("long"), add)},
        SLIDING_SIZE_S,
        SLIDING_SLIDE_S,
    )


def goods_sliding_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product number, quantity and sales in the same sliding windows.

    One product holds a large share of all sales; the partial aggregate
    merges its rows within each input split before the shuffle, so the hot
    key reaches the final aggregate as one row per split and ten seconds.
    """
    sales = distinct_records(spark, tables_dir, "goods_sales", ["sale_id", "ts", "goods_no", "qty"], F.col("qty").isNotNull())
    return sliding_agg(
        sales,
        "ts",
        ["goods_no"],
        {"qty_sum": (F.sum("qty").cast("long"), add), "sales": (F.count(F.lit(1)), add)},
        SLIDING_SIZE_S,
        SLIDING_SLIDE_S,
    )


def sliding_window_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and sliding window, the smallest and largest quantity."""
    return sliding_agg(
        counted_sales(spark, tables_dir),
        "ts",
        ["category"],
        {"min_qty": (F.min("qty"), lesser), "max_qty": (F.max("qty"), greater)},
        SLIDING_SIZE_S,
        SLIDING_SLIDE_S,
    )


def labelled_min_max(min_max: DataFrame) -> DataFrame:
    """Split window minima and maxima into two outputs labelled ``min`` and ``max``."""
    mins = rows.labelled(min_max.select("window_start", "category", F.col("min_qty").alias("value")), "min")
    maxs = rows.labelled(min_max.select("window_start", "category", F.col("max_qty").alias("value")), "max")
    return rows.union_all([mins, maxs])


def labelled_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sliding minima and maxima as one frame of labelled rows.

    :func:`orchard.streaming.sinks.write_labelled` writes each label to its
    own output location.
    """
    return labelled_min_max(sliding_window_min_max(spark, tables_dir))


def sliding_window_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and sliding window, the whole sale holding the smallest quantity.

    Ties go to the earliest sale by ``(ts, sale_id)``: records are compared
    column by column, and no two share the first three.
    """
    record = F.struct("qty", "ts", "sale_id", "goods_no", "unit_price", "currency")
    out = sliding_agg(
        counted_sales(spark, tables_dir, SALE_COLUMNS),
        "ts",
        ["category"],
        {"_rec": (F.min(record), lesser)},
        SLIDING_SIZE_S,
        SLIDING_SLIDE_S,
    )
    return out.select("window_start", "window_end", "category", *[F.col("_rec")[c].alias(c) for c in SALE_COLUMNS if c != "category"])


def sliding_window_count_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and sliding window, the accumulator's map ``{category: summed qty}``."""
    out = sliding_window_sum(spark, tables_dir)
    return out.select(
        "window_start", "window_end", "category", F.create_map("category", "qty_sum").alias("qty_map")
    )


def tumbling_window_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the largest quantity in each 10-second window."""
    return windowed_agg(
        counted_sales(spark, tables_dir), "ts", ["category"], {"max_qty": F.max("qty")}, TUMBLING_SIZE_S
    )


def value_state_window_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-second per-category maximum as a one-entry map ``{category: max qty}``.

    A per-window state cleared at each firing is exactly a windowed
    aggregate; the stream form keeps it in Spark's state store.
    """
    out = tumbling_window_max(spark, tables_dir)
    return out.select("window_start", "category", F.create_map("category", "max_qty").alias("max_map"))


def tumbling_count_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every 10 sales, a map of category to summed quantity over those 10."""
    sales = counted_sales(spark, tables_dir)
    out = tumbling_count_windows(sales, ["ts", "sale_id"], "category", "qty", COUNT_WINDOW_SIZE)
    return out.select("window_no", F.col("by_key").alias("qty_by_category"))


def sliding_count_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every 5 sales, a map of category to summed quantity over the last 20."""
    sales = counted_sales(spark, tables_dir)
    out = sliding_count_windows(
        sales, ["ts", "sale_id"], "category", "qty", COUNT_SLIDING_SIZE, COUNT_SLIDING_SLIDE
    )
    return out.select("firing_no", "rows_covered", F.col("by_key").alias("qty_by_category"))


_COUNTED = """
WITH s AS (SELECT DISTINCT sale_id, ts, category, qty FROM goods_sales
           WHERE category IS NOT NULL AND qty IS NOT NULL)
"""

_SLIDING_ROWS = """
, w AS (
    SELECT s.*, (epoch_us(ts) // 10000000) * 10 - k * 10 AS ws
    FROM s CROSS JOIN (SELECT unnest([0, 1, 2, 3, 4, 5]) AS k)
)
"""

SLIDING_WINDOW_SUM_SQL = (
    _COUNTED
    + _SLIDING_ROWS
    + """
SELECT to_timestamp(CAST(ws AS DOUBLE)) AS window_start, to_timestamp(CAST(ws + 60 AS DOUBLE)) AS window_end,
       category, CAST(sum(qty) AS BIGINT) AS qty_sum
FROM w GROUP BY ws, category
"""
)

GOODS_SLIDING_WINDOW_SUM_SQL = """
WITH s AS (SELECT DISTINCT sale_id, ts, goods_no, qty FROM goods_sales WHERE qty IS NOT NULL)
""" + _SLIDING_ROWS + """
SELECT to_timestamp(CAST(ws AS DOUBLE)) AS window_start, to_timestamp(CAST(ws + 60 AS DOUBLE)) AS window_end,
       goods_no, CAST(sum(qty) AS BIGINT) AS qty_sum, count(*) AS sales
FROM w GROUP BY ws, goods_no
"""

SLIDING_WINDOW_MIN_MAX_SQL = (
    _COUNTED
    + _SLIDING_ROWS
    + """
SELECT to_timestamp(CAST(ws AS DOUBLE)) AS window_start, to_timestamp(CAST(ws + 60 AS DOUBLE)) AS window_end,
       category, min(qty) AS min_qty, max(qty) AS max_qty
FROM w GROUP BY ws, category
"""
)

LABELLED_SINK_SQL = f"""
WITH mm AS ({SLIDING_WINDOW_MIN_MAX_SQL})
SELECT 'min' AS label, window_start, category, min_qty AS value FROM mm
UNION ALL
SELECT 'max' AS label, window_start, category, max_qty AS value FROM mm
"""

SLIDING_WINDOW_MIN_BY_SQL = """
WITH s AS (SELECT DISTINCT sale_id, ts, goods_no, category, unit_price, currency, qty FROM goods_sales
           WHERE category IS NOT NULL AND qty IS NOT NULL)
""" + _SLIDING_ROWS + """
, r AS (SELECT *, row_number() OVER (PARTITION BY ws, category ORDER BY qty, ts, sale_id) AS rn FROM w)
SELECT to_timestamp(CAST(ws AS DOUBLE)) AS window_start, to_timestamp(CAST(ws + 60 AS DOUBLE)) AS window_end,
       category, sale_id, ts, goods_no, unit_price, currency, qty
FROM r WHERE rn = 1
"""

SLIDING_WINDOW_COUNT_MAP_SQL = (
    _COUNTED
    + _SLIDING_ROWS
    + """
SELECT to_timestamp(CAST(ws AS DOUBLE)) AS window_start, to_timestamp(CAST(ws + 60 AS DOUBLE)) AS window_end,
       category, MAP([category], [CAST(sum(qty) AS BIGINT)]) AS qty_map
FROM w GROUP BY ws, category
"""
)

TUMBLING_WINDOW_MAX_SQL = (
    _COUNTED
    + """
SELECT to_timestamp(CAST((epoch_us(ts) // 10000000) * 10 AS DOUBLE)) AS window_start,
       to_timestamp(CAST((epoch_us(ts) // 10000000) * 10 + 10 AS DOUBLE)) AS window_end,
       category, max(qty) AS max_qty
FROM s GROUP BY ALL
"""
)

VALUE_STATE_WINDOW_MAX_SQL = (
    _COUNTED
    + """
SELECT to_timestamp(CAST((epoch_us(ts) // 10000000) * 10 AS DOUBLE)) AS window_start,
       category, MAP([category], [max(qty)]) AS max_map
FROM s GROUP BY epoch_us(ts) // 10000000, category
"""
)

TUMBLING_COUNT_WINDOW_SQL = (
    _COUNTED
    + """
, n AS (SELECT *, row_number() OVER (ORDER BY ts, sale_id) - 1 AS i FROM s),
  total AS (SELECT count(*) AS cnt FROM s),
  g AS (SELECT i // 10 AS window_no, category, CAST(sum(qty) AS BIGINT) AS q FROM n GROUP BY ALL)
SELECT CAST(window_no AS BIGINT) AS window_no,
       map_from_entries(list(struct_pack(k := category, v := q) ORDER BY category)) AS qty_by_category
FROM g, total WHERE (window_no + 1) * 10 <= total.cnt GROUP BY window_no
"""
)

SLIDING_COUNT_WINDOW_SQL = (
    _COUNTED
    + """
, n AS (SELECT *, row_number() OVER (ORDER BY ts, sale_id) - 1 AS i FROM s),
  total AS (SELECT count(*) AS cnt FROM s),
  f AS (SELECT f.firing_no FROM total, LATERAL (SELECT unnest(range(1, total.cnt // 5 + 1)) AS firing_no) f),
  c AS (SELECT f.firing_no, n.category, n.qty FROM f JOIN n
        ON n.i BETWEEN greatest(0, f.firing_no * 5 - 20) AND f.firing_no * 5 - 1),
  g AS (SELECT firing_no, category, CAST(sum(qty) AS BIGINT) AS q, count(*) AS k FROM c GROUP BY ALL)
SELECT CAST(firing_no AS BIGINT) AS firing_no, CAST(sum(k) AS INTEGER) AS rows_covered,
       map_from_entries(list(struct_pack(k := category, v := q) ORDER BY category)) AS qty_by_category
FROM g GROUP BY firing_no
"""
)
