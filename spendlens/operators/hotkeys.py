"""Joins of rows with totals of their own key, where one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def splittable(totals: DataFrame) -> DataFrame:
    """``totals``, one small row per key, dealt anew over all columns before a join on the key.

    Adaptive execution splits a hot key among tasks only if both sides of the
    join come straight from a shuffle. An aggregate is laid out by its key
    already, would be joined in place, and one task would get all rows of a
    hot key.
    """
    return totals.repartition(*totals.columns)
