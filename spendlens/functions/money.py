"""Exact money arithmetic on DECIMAL(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def money(c: Column) -> Column:
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum of prices, returned as DECIMAL(18,2)."""
    return F.sum(c).cast(MONEY)


def or_zero(c: Column) -> Column:
    return F.coalesce(c, zero())


def percent_change(value: Column, base: Column) -> Column:
    """``100 * (value - base) / base`` truncated toward zero to 2 decimals.

    Computed exactly: the decimal difference scaled by 10000 is divided with
    ``div`` (integral division, truncating toward zero) and then moved two
    places. A zero base gives 0, as does a missing one.
    """
    safe_base = F.when(base == 0, F.lit(1).cast(MONEY)).otherwise(base)
    hundredths = F.call_function("div", (value - base) * F.lit(10000), safe_base)
    return F.when(base.isNull() | (base == 0), F.lit(0.0)).otherwise(
        hundredths.cast("double") / F.lit(100.0))


def two_places(c: Column) -> Column:
    """Money as text with exactly two decimals ('-14.67', '0.00')."""
    return c.cast(MONEY).cast("string")
