"""Exact money arithmetic: order totals, line amounts and currency conversion.

Amounts stay decimal end to end, so a sum never depends on how rows were
partitioned. Conversion divides by the rate (units of the source currency per
unit of the target) and rounds half-up to cents, as ``round`` does on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orchard.functions.times import col_of

ORDER_TOTAL_TYPE = "decimal(28,2)"
LINE_AMOUNT_TYPE = "decimal(29,2)"


def line_amount(unit_price: Column | str, qty: Column | str) -> Column:
    """``unit_price * qty`` exactly; null when either is null."""
    return (col_of(unit_price) * col_of(qty)).cast(LINE_AMOUNT_TYPE)


def order_total(goods: Column | str) -> Column:
    """Exact sum of ``unit_price * qty`` over an order's nested lines.

    Lines with a null price or quantity add nothing; an empty or null list
    gives 0.00. Computed inside the row with ``aggregate``, so it needs no
    shuffle.
    """
    zero = F.lit(0).cast(ORDER_TOTAL_TYPE)
    summed = F.aggregate(
        col_of(goods),
        zero,
        lambda acc, g: (acc + F.coalesce(g["unit_price"] * g["qty"], F.lit(0))).cast(ORDER_TOTAL_TYPE),
    )
    return F.coalesce(summed, zero)


def convert(amount: Column | str, rate: Column | str, result_type: str = "decimal(29,2)") -> Column:
    """``amount / rate`` rounded half-up to 2 decimals.

    A null or zero rate gives null (callers exclude zero rates beforehand;
    this guard keeps the expression total).
    """
    rate_c = col_of(rate)
    safe_rate = F.when(rate_c != 0, rate_c)
    return F.round(col_of(amount) / safe_rate, 2).cast(result_type)


def plain_text(amount: Column | str) -> Column:
    """Decimal as plain text with exactly two decimals and no exponent (``0.03``).

    Casting a scale-2 decimal to string prints plain digits ("0.03", "-1.50");
    ``format_number`` would add thousands separators.
    """
    return col_of(amount).cast("decimal(38,2)").cast("string")
