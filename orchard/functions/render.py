"""Record text: orders, order lines and exchange-rate ticks rendered the way
the shop's downstream consumers parse them (``Name [field=value, ...]``).

Times are ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, decimals plain with two places,
and nulls the text ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.functions import money, times
from orchard.functions.times import col_of

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def _time(c: Column) -> Column:
    return F.coalesce(times.utc_text(c, TIME_PATTERN), F.lit("null"))


def _money(c: Column) -> Column:
    return F.coalesce(money.plain_text(c), F.lit("null"))


def goods_text(line: Column) -> Column:
    """``Goods [goodsType=..., unitPrice=..., currencyType=..., num=...]``."""
    return F.concat(
        F.lit("Goods [goodsType="), _text(line["category"]),
        F.lit(", unitPrice="), _money(line["unit_price"]),
        F.lit(", currencyType="), _text(line["currency"]),
        F.lit(", num="), _text(line["qty"]),
        F.lit("]"),
    )


def order_text(order_id: Column | str, ts: Column | str, total: Column | str,
               goods: Column | str, currency: Column | str) -> Column:
    """``OrderInfo [orderId=..., timeStamp=..., totalAmt=..., goods=[...], currencyType=...]``.

    Lines are joined by ``", "``; a null list renders as ``null``.
    """
    g = col_of(goods)
    lines = F.when(g.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(g, goods_text), ", "), F.lit("]"))
    )
    return F.concat(
        F.lit("OrderInfo [orderId="), _text(col_of(order_id)),
        F.lit(", timeStamp="), _time(col_of(ts)),
        F.lit(", totalAmt="), _money(col_of(total)),
        F.lit(", goods="), lines,
        F.lit(", currencyType="), _text(col_of(currency)),
        F.lit("]"),
    )


def rate_text(from_ccy: Column | str, to_ccy: Column | str, rate: Column | str, ts: Column | str) -> Column:
    """``ExchangeRateInfo [from=..., to=..., coefficient=..., timeStamp=...]``."""
    return F.concat(
        F.lit("ExchangeRateInfo [from="), _text(col_of(from_ccy)),
        F.lit(", to="), _text(col_of(to_ccy)),
        F.lit(", coefficient="), _money(col_of(rate)),
        F.lit(", timeStamp="), _time(col_of(ts)),
        F.lit("]"),
    )
