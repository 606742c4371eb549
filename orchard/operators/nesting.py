"""Nested order lines: totals over the nested list and one row per line.

Both work inside each order row (``aggregate``, ``posexplode``), so neither
needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions import money


def with_order_total(orders: DataFrame, goods: str = "goods", name: str = "total_amt") -> DataFrame:
    """Add the exact order total computed from the nested lines."""
    return orders.withColumn(name, money.order_total(goods))


def order_summary(orders: DataFrame, goods: str = "goods") -> DataFrame:
    """Add ``line_count``, ``total_amt`` and ``last_line_qty`` (qty of the last line in list order)."""
    g = F.col(goods)
    return orders.withColumns(
        {
            "line_count": F.coalesce(F.size(g), F.lit(0)).cast("int"),
            "total_amt": money.order_total(goods),
            "last_line_qty": F.try_element_at(g, F.lit(-1))["qty"],
        }
    ).withColumn("line_count", F.when(g.isNull(), F.lit(0)).otherwise(F.col("line_count")))


def flatten_lines(orders: DataFrame, keep: list[str], goods: str = "goods") -> DataFrame:
    """One row per order line with its 1-based ``line_no``; orders without lines give none."""
    exploded = orders.select(*keep, F.posexplode(goods).alias("_pos", "_line"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "_line.goods_no",
        "_line.category",
        "_line.unit_price",
        "_line.currency",
        "_line.qty",
        money.line_amount("_line.unit_price", "_line.qty").alias("line_amt"),
    )
