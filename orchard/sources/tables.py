"""Declared schemas and batch readers for the shop's raw tables.

Schemas are declared, never inferred, so a batch read and a stream read of the
same files see the same columns and types. All times are instants
(``timestamp``); money is exact decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GOODS_LINE = T.StructType(
    [
        T.StructField("goods_no", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("qty", T.IntegerType()),
    ]
)

GOODS_SALES = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("goods_no", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("qty", T.IntegerType()),
    ]
)

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("goods", T.ArrayType(GOODS_LINE)),
    ]
)

RATE_TICKS = T.StructType(
    [
        T.StructField("rate_seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("from_ccy", T.StringType()),
        T.StructField("to_ccy", T.StringType()),
        T.StructField("rate", T.DecimalType(10, 2)),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

COIN_CHANGES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("coin_limit", T.IntegerType()),
        T.StructField("coins", T.IntegerType()),
    ]
)

APP_EVENT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

GOODS_TYPES = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("name_en", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "goods_sales": GOODS_SALES,
    "shop_orders": SHOP_ORDERS,
    "rate_ticks": RATE_TICKS,
    "coin_changes": COIN_CHANGES,
    "app_event_lines": APP_EVENT_LINES,
    "goods_types": GOODS_TYPES,
}

# The arrival id of each table: rows equal in it are redelivered copies.
ARRIVAL_IDS: dict[str, str] = {
    "goods_sales": "sale_id",
    "shop_orders": "order_seq",
    "rate_ticks": "rate_seq",
    "coin_changes": "change_seq",
    "app_event_lines": "line_id",
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema.

    Returns every stored row, redeliveries and nulls included; column pruning
    and filters applied later reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
