"""Column expressions for prices and revenue.

Raw prices are 32-bit floats (1299.99 is stored as 1299.989990234375).  They are
rounded half up to two decimals before any arithmetic, and revenue is summed as
exact decimals or integer cents, never as floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schema import MONEY_SUM_TYPE, PRICE_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_decimal(price: Column | str) -> Column:
    """A float price rounded half up to two decimals, as ``decimal(12,2)``; null if it does not fit."""
    return _col(price).try_cast(PRICE_TYPE)


def price_cents(price: Column | str) -> Column:
    """A price rounded half up to two decimals, in integer cents."""
    return (price_decimal(price) * 100).cast("bigint")


def line_revenue(price: Column | str, quantity: Column | str) -> Column:
    """Exact ``price * quantity`` of one order line, as a decimal."""
    return _col(price).cast(PRICE_TYPE) * _col(quantity)


def money_sum(amount: Column) -> Column:
    """Exact sum of decimal amounts, typed ``decimal(22,2)``."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def money_sum_or_zero(amount: Column) -> Column:
    """Exact sum of decimal amounts, ``0.00`` when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM_TYPE)
